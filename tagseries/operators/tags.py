"""Tag-list operators: numbering, batches of names for batched requests, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagseries.functions.scalars import quote_literal, valid_formula
from tagseries.operators.ordinals import chunk_of, with_ordinal
from tagseries.operators.series import LOOSE_NAMES


def number_tags(tags: DataFrame, tag: str = "tag_name") -> DataFrame:
    """``rn`` from 1 in name order (code point order, nulls first); equal names are interchangeable."""
    return with_ordinal(tags, [F.col(tag).asc_nulls_first()], "rn")


def tag_batches(tags: DataFrame, size: int = 50, tag: str = "tag_name") -> DataFrame:
    """Numbered tags with ``batch_no = (rn - 1) div size + 1``; a repeated name may straddle batches."""
    return number_tags(tags, tag).withColumn("batch_no", chunk_of("rn", size))


def tags_in_batches(tags: DataFrame, size: int = 50, tag: str = "tag_name") -> DataFrame:
    """Each listed name once, with the lowest ``batch_no`` that it stands in, so that no batch asks for another's tags again."""
    return tag_batches(tags, size, tag).where(F.col(tag).isNotNull()).groupBy(tag).agg(F.min("batch_no").alias("batch_no"))


def batch_lists(batches: DataFrame, tag: str = "tag_name") -> DataFrame:
    """Per batch: the comma-joined quoted names in ``rn`` order (``tag_list``) and ``names``.

    Names are wrapped in single quotes with inner quotes doubled and never
    cut. ``tag_list`` is null for a batch of only null names. A batch is
    bounded by its size, so collecting it is safe.
    """
    quoted = F.struct(F.col("rn"), quote_literal(F.col(tag)).alias("q"))
    agg = batches.groupBy("batch_no").agg(
        F.array_sort(F.collect_list(F.when(F.col(tag).isNotNull(), quoted))).alias("_items"),
        F.count(tag).alias("names"),
    )
    joined = F.array_join(F.transform("_items", lambda x: x["q"]), ",")
    return agg.select("batch_no", F.when(F.col("names") > 0, joined).alias("tag_list"),
                      F.col("names").cast("long").alias("names"))


def tag_count(tags: DataFrame) -> DataFrame:
    """One row: the number of list rows (the highest row number), null for an empty list."""
    return tags.agg(F.count(F.lit(1)).alias("_n")).select(
        F.when(F.col("_n") > 0, F.col("_n")).cast("long").alias("tag_count"))


def tag_list_audit(history: DataFrame, tags: DataFrame) -> DataFrame:
    """Per distinct non-null name in the list or the history: how often it is listed,
    how many history rows it has, and their first and last time.

    Built as a union of two partial aggregations and one more aggregation, so
    no full outer join and no hot-tag skew.
    """
    listed = tags.where(F.col("tag_name").isNotNull()).groupBy("tag_name").agg(
        F.count(F.lit(1)).alias("listed_count"),
        F.lit(0).cast("long").alias("history_rows"),
        F.lit(None).cast("timestamp_ntz").alias("first_ts"),
        F.lit(None).cast("timestamp_ntz").alias("last_ts"))
    seen = history.groupBy("tag_name").agg(
        F.lit(0).cast("long").alias("listed_count"),
        F.count(F.lit(1)).alias("history_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))
    return listed.unionByName(seen).groupBy("tag_name").agg(
        F.sum("listed_count").cast("long").alias("listed_count"),
        F.sum("history_rows").cast("long").alias("history_rows"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"))


def corrected_tags(history: DataFrame, tags: DataFrame, collation: str = LOOSE_NAMES) -> tuple[DataFrame, DataFrame]:
    """The tag list in the history's spelling, and the list entries that match no history tag.

    The first has one row per history name that equals a list entry in ``collation``: ``tag_name,
    listed_count`` (entries that match), ``exact_count`` (entries spelt the same) and ``history_rows``.
    The second has ``tag_name, listed_count`` for each spelling without history. Null names match
    nothing and are in neither.
    """
    names = history.where("tag_name IS NOT NULL").groupBy("tag_name").agg(F.count("*").alias("history_rows"))
    listed = tags.where("tag_name IS NOT NULL").groupBy("tag_name").agg(F.count("*").alias("exact_count"))
    # list entries are summed per collated name first, so spellings never meet in pairs
    loose = listed.groupBy(F.collate("tag_name", collation).alias("_name")).agg(F.sum("exact_count").alias("listed_count"))
    matched = (names.join(loose, F.collate("tag_name", collation) == F.col("_name")).join(listed, "tag_name", "left")
               .select("tag_name", "listed_count", F.coalesce("exact_count", F.lit(0)).alias("exact_count"), "history_rows"))
    known = names.select(F.collate("tag_name", collation).alias("_name"))
    unmatched = listed.join(known, F.collate("tag_name", collation) == F.col("_name"), "left_anti")
    return matched, unmatched.withColumnRenamed("exact_count", "listed_count")


def tag_map_audit(samples: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Per distinct short name in the map or the scan data: map rows, export rows,
    export rows with an unusable formula, and sample rows."""
    exported = F.col("for_export") == 1
    mapped = tag_map.groupBy("short_name").agg(
        F.count(F.lit(1)).alias("map_rows"),
        F.count(F.when(exported, 1)).alias("export_rows"),
        F.count(F.when(exported & ~valid_formula("formula"), 1)).alias("bad_formula_rows"),
        F.lit(0).cast("long").alias("sample_rows"))
    sampled = samples.groupBy(F.col("pv_short_name").alias("short_name")).agg(
        F.lit(0).cast("long").alias("map_rows"),
        F.lit(0).cast("long").alias("export_rows"),
        F.lit(0).cast("long").alias("bad_formula_rows"),
        F.count(F.lit(1)).alias("sample_rows"))
    return mapped.unionByName(sampled).groupBy("short_name").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("map_rows", "export_rows", "bad_formula_rows", "sample_rows")])
