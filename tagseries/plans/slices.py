"""Slice and normalise exported series, and the long table behind a trend chart.

Export files are read with stamp pruning (files that cannot hold rows of the
range are never opened), sliced to a closed time range and a tag list, and
each tag is min-max scaled over the picked rows. Both the picked rows and the
normalised rows are written as CSV with a ``timestamp,value,tag`` header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagseries.functions.scalars import ntz
from tagseries.operators.series import normalize, select_tags, time_slice
from tagseries.operators.windows import to_datetime
from tagseries.session import ensure_checkpoint_dir
from tagseries.sources.exports import file_stamps, read_exports

OUTPUT_HEADER = ["timestamp", "value", "tag"]


def slice_rows(spark: SparkSession, folder: str, start, end, tags: list[str], width, prune: str = "safe",
               strict: bool = False) -> DataFrame:
    """Picked rows ``ts, value, tag`` with ``start <= ts <= end`` of the listed tags."""
    rows = read_exports(spark, folder, start, end, width, prune=prune, strict=strict)
    picked = select_tags(time_slice(rows, start, end, "both"), tags, tag="tag")
    return picked.select("ts", "value", "tag")


def surviving_files(spark: SparkSession, folder: str, start, end, width, prune: str = "safe") -> int:
    """How many export files the pruning keeps (listing only)."""
    stamps = file_stamps(spark, folder)
    if prune == "stamp":
        cond = (F.col("stamp") >= ntz(to_datetime(start))) & (F.col("stamp") <= ntz(to_datetime(end)))
    else:
        import datetime as _dt

        w = width if isinstance(width, _dt.timedelta) else _dt.timedelta(seconds=float(width))
        cond = F.col("stamp").isNull() | ((F.col("stamp") >= ntz(to_datetime(start)))
                                          & (F.col("stamp") <= ntz(to_datetime(end) + w)))
    return stamps.where(cond).count()


def slice_and_normalize(spark: SparkSession, folder: str, start, end, tags: list[str], width,
                        out: str | None = None, norm_out: str | None = None, prune: str = "safe") -> DataFrame:
    """Picked rows with ``normalized`` = (value - min) / (max - min) per tag.

    When ``out``/``norm_out`` are given, writes the picked rows and the
    normalised rows (normalised value in the value column) as CSV folders with
    a header; nothing is written when no export file survives pruning.
    """
    picked = slice_rows(spark, folder, start, end, tags, width, prune)
    if out or norm_out:  # the files are read once for all outputs
        ensure_checkpoint_dir(spark)
        picked = picked.checkpoint(eager=True)
    result = normalize(picked, tag="tag", value="value", out="normalized")
    if out or norm_out:
        if surviving_files(spark, folder, start, end, width, prune) > 0:
            options = {"header": "true", "quote": '"', "escape": '"', "emptyValue": "",
                       "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                       "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS"}
            if out:
                (picked.select(F.col("ts").alias("timestamp"), "value", "tag")
                 .write.mode("errorifexists").options(**options).csv(out))
            if norm_out:
                (result.select(F.col("ts").alias("timestamp"), F.col("normalized").alias("value"), "tag")
                 .write.mode("errorifexists").options(**options).csv(norm_out))
    return result


def trend_series(normalized: DataFrame) -> DataFrame:
    """Long table ``series, tag, ts, value``: 'Original <tag>' with the value and
    'Normalized <tag>' with the normalised value, two rows per input row."""
    return normalized.select(
        "tag", "ts",
        F.explode(F.array(
            F.struct(F.concat(F.lit("Original "), F.col("tag")).alias("series"), F.col("value").alias("v")),
            F.struct(F.concat(F.lit("Normalized "), F.col("tag")).alias("series"), F.col("normalized").alias("v")),
        )).alias("_s"),
    ).select(F.col("_s.series").alias("series"), "tag", "ts", F.col("_s.v").alias("value"))
