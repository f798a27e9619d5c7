"""Merkle manifest of a dataset: one digest for a whole table, and a proof for every row.

Each group of rows (a language, say) is a tree whose leaves are row digests in
key order. At every level nodes are joined with the nodes at their siblings'
computed places, and the first of each run of siblings emits the parent. The
groups' roots, in group order, are the leaves of one more tree, whose root
stands for the table. Going back down, every node hands its children the
digests that lead from them to the root.

Joins are on a node's number within its level, so a group that holds most rows
is spread like any other. A tree that has shrunk to its root passes through the
levels of larger ones unchanged. Each level is a Parquet folder under the shared
work folder, so Spark knows its size, and joins the small upper levels without a shuffle.

Nulls in any column have a digest of their own, and a null group comes first.
Rows that repeat a key are ordered by digest; repeated rows are leaves of their
own. Texts count whole, however long. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagseries.operators.ordinals import with_ordinal
from tagseries.session import new_run_dir

#: Levels that are joined in one plan on the way down; plans of all levels would fill the driver's memory.
PLAN_LEVELS = 3


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: ``-`` for each null, else the value's length in UTF-8 bytes, a colon and the value."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest leads to by a ``path`` from ``manifest``."""
    return F.aggregate(path, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def proof_digest(path: Column) -> Column:
    """One digest of all the sibling digests on a path."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _saved(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _with_siblings(nodes: DataFrame, fan_out: int) -> DataFrame:
    """``nodes`` with the digests that stand ``before`` and ``after`` each one in its run of ``fan_out`` siblings."""
    others = []
    for step in range(1, fan_out):
        place = "at ^ 1" if fan_out == 2 else f"at - at % {fan_out} + (at + {step}) % {fan_out}"
        sibling = nodes.selectExpr(f"base + at AS node{step}", f"digest AS digest{step}")
        nodes = nodes.withColumns({f"at{step}": F.expr(place), f"node{step}": F.expr(f"base + ({place})")}).join(sibling, f"node{step}", "left")
        others.append(f"struct(at{step} AS at, digest{step} AS digest)")
    run = f"array_sort(filter(array({', '.join(others)}), other -> other.digest IS NOT NULL))"
    sides = {name: F.expr(f"array_join(transform(filter({run}, other -> other.at {side} at), other -> other.digest), '')")
             for name, side in (("before", "<"), ("after", ">"))}
    return nodes.withColumns(sides).drop(*(f"{name}{step}" for step in range(1, fan_out) for name in ("at", "node", "digest")))


def _climb(nodes: DataFrame, largest: int, fan_out: int, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees in ``nodes(id, tree, base, size, at, digest, ...)``, the largest of ``largest`` nodes, and the trees' roots.

    ``base + at`` numbers the nodes of a level; ``id`` is what their children know them by, as ``parent``.
    """
    levels = []
    while largest > 1:
        level = _with_siblings(nodes, fan_out).withColumn("parent", F.expr(f"base + at div {fan_out}"))
        levels.append(_saved(level, f"{folder}/{len(levels)}"))
        nodes = levels[-1].where(F.col("at") % fan_out == 0).select(
            F.col("parent").alias("id"), "tree", "base", F.expr(f"(size + {fan_out - 1}) div {fan_out}").alias("size"), F.expr(f"at div {fan_out}").alias("at"),
            F.when(F.col("size") == 1, F.col("digest")).otherwise(F.sha2(F.concat("before", "digest", "after"), 256)).alias("digest"))
        largest = -(-largest // fan_out)
    return levels, nodes


def _descend(levels: list[DataFrame], above: DataFrame, subroot: str, folder: str) -> DataFrame:
    """``(id, subroot, path)`` of the lowest level's nodes, and their ``row`` if they have one, from the same of the roots (``above``)."""
    own = F.when(F.col("size") > 1, F.array(F.struct("before", "after"))).otherwise(F.array())
    for height in reversed(range(len(levels))):
        level = levels[height]
        above = level.join(above.withColumnRenamed("id", "parent"), "parent").select(
            "id", F.col(subroot).alias("subroot"), F.concat(own, "path").alias("path"), *({"row"} & set(level.columns)))
        if height and height % PLAN_LEVELS == 0:
            above = _saved(above, f"{folder}/{height}")
    return above


def manifest(docs: DataFrame, digest: str, key: str, group: str, fan_out: int = 2) -> DataFrame:
    """``docs`` with ``subroot``, ``root`` and ``path``; columns of these names are replaced.

    ``digest`` names a column with each row's digest. Every ``fan_out`` neighbouring nodes of a level
    have one parent, and the last run may be shorter. ``path`` holds, level by level from the leaf to
    the root, the digests before and after a row's own.
    """
    folder = new_run_dir(docs.sparkSession, "manifest")
    docs = docs.drop("subroot", "root", "path")
    rows = _saved(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")), f"{folder}/rows")
    placed = with_ordinal(rows, [F.col("row")[group].asc_nulls_first(), F.col("row")[key].asc_nulls_first(), F.col("row")[digest]], "place")
    groups = placed.groupBy(F.col("row")[group].alias("group")).agg(F.min("place").alias("first"), F.count("*").alias("size"))
    trees = _saved(with_ordinal(groups, [F.col("first")], "tree"), f"{folder}/trees")
    # trees are fan_out times as far apart as their first rows, so that the place after a tree's last node is no other tree's
    leaves = (placed.join(trees, F.col("row")[group].eqNullSafe(F.col("group")))
              .select("tree", (fan_out * F.col("first")).alias("base"), "size", (F.col("place") - F.col("first")).alias("at"), F.col("row")[digest].alias("digest"), "row")
              .withColumn("id", F.expr("base + at")))
    found = trees.agg(F.max("size").alias("largest"), F.count("*").alias("trees")).first()
    levels, tops = _climb(leaves, found["largest"] or 0, fan_out, f"{folder}/up")
    # the roots of all trees, in order, are the leaves of the last one
    upper = tops.withColumns({"base": F.lit(0).cast("long"), "size": F.lit(found["trees"]).cast("long"), "at": F.col("tree") - 1})
    upper_levels, top = _climb(upper, found["trees"], fan_out, f"{folder}/top")
    root = top.select("digest").first()
    start = top.select("id", F.col("digest").alias("subroot"), F.array().cast("array<struct<before:string,after:string>>").alias("path"), *({"row"} & set(top.columns)))
    ends = _saved(_descend(upper_levels, start, "digest", f"{folder}/ends"), f"{folder}/ends/0")
    paths = _descend(levels, ends, "subroot", f"{folder}/down")
    return paths.select("row.*", "subroot", F.lit(root and root["digest"]).cast("string").alias("root"), "path")
