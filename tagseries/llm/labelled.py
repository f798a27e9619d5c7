"""A bounded sample of labelled texts, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, text: str, key: str, label: str, rows: int) -> DataFrame:
    """At most ``rows`` rows (key, text, label), one for each key and the same ones on every run.

    Rows are taken in the order of a hash of the key, which is unrelated to what
    they hold. A key labelled more than once counts with its largest label, and one with several
    texts with the first by sort order; null keys and null labels are left out.
    """
    chosen = (labels.select(F.col(key).alias("key"), F.col(label).alias("label")).where("key is not null and label is not null")
              .groupBy("key").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("key"), "key").limit(rows))
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "key").groupBy("key", "label").agg(F.min("text").alias("text"))
