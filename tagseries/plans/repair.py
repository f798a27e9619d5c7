"""Repair of exported windows whose files no longer match the history.

The export log only says that a window was exported once. Samples that arrived
later, or a file that was never written, go unnoticed by a rerun, which skips
logged windows. Here the logged windows are computed again and compared with
their files by a digest of the lines that ignores their order but counts
repeats. Only files that are missing or differ are written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagseries.functions.scalars import file_stamp_text, ntz, parse_stamp
from tagseries.operators.windows import to_datetime, window_status
from tagseries.plans.exports import HISTORY_FILE_COLUMNS, ExportResult, range_rows, read_log
from tagseries.plans.window_files import file_name_for, render_rows, write_window_files
from tagseries.sinks.files import file_names


def line_digests(lines: DataFrame) -> DataFrame:
    """(file_name, digest) of ``lines(file_name, line)``: equal for equal lines in any order, each as often."""
    total = [F.sum(h.cast("decimal(38,0)")) for h in (F.xxhash64("line"), F.xxhash64(F.lit(1), "line"))]
    return lines.groupBy("file_name").agg(F.struct(F.count("*").alias("n"), *(t.alias(f"h{i}") for i, t in enumerate(total))).alias("digest"))


def damaged_windows(spark: SparkSession, rows: DataFrame, windows: DataFrame, folder: str, start, end, dialect: str) -> DataFrame:
    """The ``windows`` (with ``file_name``) whose file is missing or holds other lines than ``rows`` give."""
    expected = render_rows(rows, HISTORY_FILE_COLUMNS, dialect).select("file_name", F.explode(F.split("line", "\r\n|\r|\n")).alias("line"))
    stamp = parse_stamp(file_stamp_text(F.col("_metadata.file_name")))
    inside = (stamp > ntz(to_datetime(start))) & (stamp <= ntz(to_datetime(end)))
    there = (spark.read.option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "false").text(folder)
             .where(inside).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")))
    now, found = line_digests(expected), line_digests(there).withColumnRenamed("digest", "found")
    listed = file_names(spark, folder).withColumn("listed", F.lit(True))
    compared = windows.join(now, "file_name", "left").join(found, "file_name", "left").join(listed, "file_name", "left")
    return compared.where(F.col("listed").isNull() | ~F.col("digest").eqNullSafe(F.col("found"))).select(*windows.columns)


def repair_range(spark: SparkSession, samples: DataFrame, tags: DataFrame, log_path: str, start, end, width,
                 folder: str, export_type: str, dialect: str = "rfc4180") -> ExportResult:
    """Export the logged windows of ``[start, end)`` again whose file is missing or out of date.

    Files are written under their old names; all others stay untouched, and so does the log. Windows
    that no log row covers are left to ``export_range``. Returns the rows of the repaired windows.
    """
    status = window_status(spark, read_log(spark, log_path), export_type, start, end, width)
    windows = status.where("done").drop("done").withColumn("file_name", file_name_for("range")).checkpoint(eager=True)
    rows = range_rows(samples, tags, windows.drop("file_name"), start, end, width).checkpoint(eager=True)
    damaged = damaged_windows(spark, rows, windows, folder, start, end, dialect).checkpoint(eager=True)
    again = rows.join(damaged.select("file_name"), "file_name", "left_semi")
    manifest = write_window_files(again, damaged.select("file_name"), folder, HISTORY_FILE_COLUMNS, ["tag_name", "ts", "raw_value"], dialect=dialect)
    return ExportResult(again.select("file_name", "window_start", "window_end", "ts", "value", "tag_name"), manifest, damaged)
