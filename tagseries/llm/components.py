"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; the component is its smallest node.

    Each round points larger neighbours at the smallest one around them, first from every
    node's larger side, then from its smaller side, until the links form one star per
    component. A round is written to the checkpoint folder, so a lost executor costs one
    round at most. Links of a node to itself, repeats and nulls do no harm.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = ordered.union(ordered.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        ordered = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = ordered.groupBy("a").agg(F.min("b").alias("low"))
        ordered = (ordered.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                   .union(low).distinct().checkpoint())
        state = ordered.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return ordered.union(ordered.select("b", "b").distinct()).toDF("node", "component")
