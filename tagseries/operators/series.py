"""Operators on tagged time series: slices, tag selection, tag maps, ranges, normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagseries.functions.scalars import ntz, tag_from_formula, to_number
from tagseries.operators.windows import to_datetime

def time_slice(df: DataFrame, start, end, closed: str = "left", ts: str = "ts") -> DataFrame:
    """Rows with ``ts`` between ``start`` and ``end``.

    ``closed``: 'left' (start <= ts < end), 'neither' (start < ts < end),
    'both' (start <= ts <= end) or 'right'. Bounds are literals, so the filter
    reaches the Parquet scan.
    """
    s, e, c = ntz(to_datetime(start)), ntz(to_datetime(end)), F.col(ts)
    conds = {
        "left": (c >= s) & (c < e),
        "neither": (c > s) & (c < e),
        "both": (c >= s) & (c <= e),
        "right": (c > s) & (c <= e),
    }
    if closed not in conds:
        raise ValueError(f"closed must be one of {sorted(conds)}")
    return df.where(conds[closed])


def select_tags(df: DataFrame, tags: list[str], tag: str = "tag_name") -> DataFrame:
    """Rows whose tag equals one of a literal list exactly (pushed to the scan as IN)."""
    return df.where(F.col(tag).isin(list(tags)))


#: Names that differ only in case (of any alphabet) or trailing spaces are equal, as for most historians.
LOOSE_NAMES = "UTF8_LCASE_RTRIM"


def join_tags(samples: DataFrame, tags: DataFrame, how: str = "inner", tag: str = "tag_name",
              list_tag: str = "tag_name", collation: str = "UTF8_BINARY") -> DataFrame:
    """Join samples to a tag list on equal names: exactly equal ones, or those that are equal in ``collation``.

    ``how='inner'``: a tag listed n times yields each sample n times, with the
    list's other columns. ``how='semi'``: each sample once if its tag is
    listed at all. Null list entries match nothing.
    """
    listed = tags.where(F.col(list_tag).isNotNull())
    name = samples[tag] if collation == "UTF8_BINARY" else F.collate(samples[tag], collation)
    key = F.col(list_tag) if collation == "UTF8_BINARY" else F.collate(F.col(list_tag), collation)
    if how == "semi":
        keys = listed.select(key.alias("_tag_key")).distinct()
        return samples.join(keys, name == keys["_tag_key"], "left_semi")
    if how != "inner":
        raise ValueError("how must be 'inner' or 'semi'")
    renamed = listed.withColumn("_tag_key", key).drop(list_tag)
    return samples.join(renamed, name == renamed["_tag_key"], "inner").drop("_tag_key")


def export_map(tag_map: DataFrame) -> DataFrame:
    """Map rows flagged for export (for_export = 1), with the tag name cut from the formula."""
    return tag_map.where(F.col("for_export") == 1).select(
        "short_name", tag_from_formula("formula").alias("tag"))


def map_tags(samples: DataFrame, tag_map: DataFrame, short_name: str = "pv_short_name") -> DataFrame:
    """Rename numeric samples through the formula map.

    Each sample joins every map row with the same short name (exact) whose
    ``for_export`` is 1; repeated map rows repeat the sample, unmapped samples
    drop out. Adds ``short_name`` and ``tag``.
    """
    mapped = export_map(tag_map)
    return samples.join(mapped, samples[short_name] == mapped["short_name"], "inner")


def nan_to_null(c) -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def tag_ranges(df: DataFrame, tag: str = "tag_name", value: str = "value") -> DataFrame:
    """Least and greatest non-null value per tag (partial aggregation before the shuffle)."""
    v = nan_to_null(value)
    return df.groupBy(tag).agg(F.min(v).alias("min_value"), F.max(v).alias("max_value"))


def normalize(df: DataFrame, tag: str = "tag", value: str = "value", out: str = "normalized") -> DataFrame:
    """Min-max scale each tag's values: (v - min) / (max - min) over that tag's non-null values.

    Null for null values and for every row of a tag whose min equals max.
    The per-tag range is a partial aggregation joined back on the tag, so a
    hot tag is never sorted or buffered in one task.
    """
    ranges = tag_ranges(df, tag, value)
    v = nan_to_null(value)
    span = F.col("max_value") - F.col("min_value")
    # halves, where the range itself is wider than the largest double
    scaled = F.when(span < float("inf"), (v - F.col("min_value")) / span).otherwise(
        (v / 2 - F.col("min_value") / 2) / (F.col("max_value") / 2 - F.col("min_value") / 2))
    return (
        df.join(ranges, tag, "left")
        .withColumn(out, F.when(span != 0, scaled))
        .select(*df.columns, out)
    )


def with_number(df: DataFrame, raw: str = "raw_value", out: str = "value") -> DataFrame:
    """Add ``out``: ``raw`` as a double when it is plain finite numeric text, else null."""
    return df.withColumn(out, to_number(raw))
