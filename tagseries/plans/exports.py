"""Window exports of sample history: range (resumable), backfill, and interval exports.

Each export is one Spark plan over all of its windows, not a loop of
per-window queries:

- the period becomes a grid of windows; windows a single log row already
  covers are removed by an equi-join on window numbers;
- samples are sliced to the period with a literal range filter (pushed to the
  scan), matched to the tag list, and given their window by arithmetic;
- change-only reduction runs per (tag, window), and only the rows it keeps are
  shuffled to their window's file; they are saved once, for files and result;
- every pending window gets its file (empty windows too), and only then is
  the log appended. Because the pending windows are fixed (checkpointed)
  before the append, a crash between files and log is safe to rerun: the
  same names are rewritten and nothing logged is exported twice.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagseries.functions.scalars import run_clock, to_number
from tagseries.operators.changes import changes
from tagseries.operators.series import export_map, join_tags, map_tags, nan_to_null, time_slice
from tagseries.operators.windows import (
    assign_windows,
    log_of_type,
    pending_windows,
    width_micros,
    window_grid,
)
from tagseries.plans.window_files import file_name_for, numbered_lines, preamble_rows, render_rows, \
    write_window_files
from tagseries.session import ensure_checkpoint_dir
from tagseries.sinks.files import write_named_files
from tagseries.sinks.tables import append_log, refill_table
from tagseries.sources.tables import SCHEMAS

HISTORY_FILE_COLUMNS = ["ts", "value", "tag_name"]
INTERVAL_PREAMBLE = ["[Data]", "Tagname,TimeStamp,Value"]
INTERVAL_ENCODING = "cp1252"


@dataclass
class ExportResult:
    """What an export run produced: the exported rows, the files written, the windows exported."""

    rows: DataFrame
    manifest: DataFrame | None
    windows: DataFrame


def range_rows(samples: DataFrame, tags: DataFrame, windows: DataFrame, start, end, width,
               naming: str = "range", cast_values: bool = True) -> DataFrame:
    """Change-only rows of listed tags for the given grid windows.

    ``windows`` holds the grid windows to export (``window_no`` from 0 on the
    grid anchored at ``start``, last cut at ``end``). Tags match exactly,
    each sample once however often it is listed. Columns ``file_name,
    window_no, window_start, window_end, ts, raw_value, value, tag_name``.
    """
    sliced = time_slice(samples.select("ts", "tag_name", "raw_value"), start, end, "left")
    listed = join_tags(sliced, tags, how="semi")
    placed = assign_windows(listed, start, end, width).select("window_no", "ts", "tag_name", "raw_value")
    reduced = changes(placed.join(windows, "window_no", "left_semi"), per="window_no")
    named = reduced.join(windows.withColumn("file_name", file_name_for(naming)), "window_no", "inner")
    value = to_number("raw_value") if cast_values else F.col("raw_value")
    return named.select("file_name", "window_no", "window_start", "window_end", "ts", "raw_value",
                          value.alias("value"), "tag_name")


def export_range(spark: SparkSession, samples: DataFrame, tags: DataFrame, log_path: str, start, end, width,
                 folder: str, export_type: str, dialect: str = "rfc4180", write: bool = True) -> ExportResult:
    """Resumable export of ``[start, end)`` in windows of ``width``.

    Windows a single log row of ``export_type`` contains are skipped. Other
    windows get a file ``ExportData_<start>_<end>.csv`` of change-only float
    values of listed tags (lines time,value,tag sorted by tag then time,
    written also when empty), then one log row each. Returns the exported
    rows (``file_name, window_start, window_end, ts, value, tag_name``).
    """
    ensure_checkpoint_dir(spark)
    log = read_log(spark, log_path)
    pending = pending_windows(spark, log, export_type, start, end, width).checkpoint(eager=True)
    rows = range_rows(samples, tags, pending, start, end, width, naming="range")
    manifest = None
    if write:
        rows = rows.checkpoint(eager=True)
        files = pending.select(file_name_for("range").alias("file_name"))
        manifest = write_window_files(rows, files, folder, HISTORY_FILE_COLUMNS,
                                      ["tag_name", "ts", "raw_value"], dialect=dialect)
        append_log(pending, export_type, log_path)
    out = rows.select("file_name", "window_start", "window_end", "ts", "value", "tag_name")
    return ExportResult(out, manifest, pending)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The export log at ``log_path``; an empty log when none has been written yet."""
    try:
        return spark.read.parquet(log_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCHEMAS["export_log"])


def log_frontier_value(log: DataFrame, export_type: str):
    """The earliest logged start of ``export_type`` (a single value read by the driver), or None."""
    row = log_of_type(log, export_type).agg(F.min("start_time").alias("f")).collect()[0]
    return row["f"]


def export_backfill(spark: SparkSession, samples: DataFrame, tags: DataFrame, log_path: str, width, now,
                    folder: str, export_type: str, runs: int = 1, dialect: str = "plain",
                    write: bool = True) -> ExportResult:
    """Export the window(s) before the oldest logged window of ``export_type``.

    Run r (1..``runs``) exports ``[F - r*width, F - (r-1)*width)`` where F is
    the earliest logged start, or the run clock (``now``, read once; the
    local time when not given) when the log has no row of the type. That is exactly what ``runs`` consecutive single runs do, each
    reading the log the previous one appended, so all runs share one plan.
    Values stay as text; change-only runs per listed tag and window, then the
    tag list is joined, so a tag listed n times yields each kept row n times.
    Each run writes ``ExportData_<end>.csv`` (lines time,value,tag unquoted,
    sorted by tag then time, also when empty) and appends its log row after
    the files. Columns ``run_no, file_name, window_start, window_end, ts,
    raw_value, tag_name``.
    """
    ensure_checkpoint_dir(spark)
    log = read_log(spark, log_path)
    frontier = log_frontier_value(log, export_type)
    f = frontier if frontier is not None else run_clock(now)
    w = _dt.timedelta(microseconds=width_micros(width))
    start = f - runs * w
    windows = window_grid(spark, start, f, w, clip=False).withColumn(
        "run_no", (F.lit(runs) - F.col("window_no")).cast("int"))
    windows = windows.withColumn("file_name", file_name_for("end")).checkpoint(eager=True)
    sliced = time_slice(samples.select("ts", "tag_name", "raw_value"), start, f, "left")
    known = join_tags(sliced, tags, how="semi")
    placed = assign_windows(known, start, f, w).select("window_no", "ts", "tag_name", "raw_value")
    reduced = changes(placed, per="window_no")
    listed = tags.where(F.col("tag_name").isNotNull()).select("tag_name")
    rows = reduced.join(listed, "tag_name", "inner").join(windows, "window_no", "inner")
    rows = rows.select("run_no", "file_name", "window_start", "window_end", "ts", "raw_value", "tag_name")
    manifest = None
    if write:
        rows = rows.checkpoint(eager=True)
        files = windows.select("file_name")
        manifest = write_window_files(rows.withColumnRenamed("raw_value", "value"), files, folder,
                                      HISTORY_FILE_COLUMNS, ["tag_name", "ts", "value"], dialect=dialect)
        append_log(windows.orderBy(F.col("run_no")), export_type, log_path)
    return ExportResult(rows, manifest, windows)


def interval_rows(samples: DataFrame, tag_map: DataFrame, start, end, width, first_no: int = 0,
                  closed: str = "left") -> DataFrame:
    """Mapped numeric samples in numbered windows of full width from ``start`` while below ``end``.

    ``closed='neither'`` drops samples exactly on any window boundary.
    Columns ``window_no, file_name, tag, ts, value`` (NaN as null).
    """
    placed = assign_windows(samples.select("ts", "pv_short_name", "num_data"), start, end, width,
                            closed=closed, first_no=first_no)
    mapped = export_map(tag_map)
    joined = placed.join(mapped, placed["pv_short_name"] == mapped["short_name"], "inner")
    return joined.select(
        "window_no",
        file_name_for("counter").alias("file_name"),
        "tag",
        "ts",
        nan_to_null("num_data").alias("value"),
    )


def refill_staging(samples: DataFrame, tag_map: DataFrame, start, end, table: str) -> DataFrame:
    """Refill the catalog table ``table(ts, tag, value)`` with the mapped samples of ``[start, end)``; returns its rows.

    The table may come from an earlier run. None of its old rows remain, and a rerun gives the same contents.
    """
    mapped = map_tags(time_slice(samples, start, end), tag_map)
    refill_table(mapped.select("ts", "tag", nan_to_null("num_data").alias("value")), table)
    return samples.sparkSession.table(table)


def interval_lines(spark: SparkSession, rows: DataFrame, start, end, width, first_no: int = 0) -> DataFrame:
    """Every line of every interval file: preamble, then ``tag,time,value`` sorted by tag
    (nulls first), time, value; files for empty windows hold only the preamble.
    Columns ``file_name, _section, _pos, tag, ts, value, line``.
    """
    grid = window_grid(spark, start, end, width, clip=False, first_no=first_no)
    files = grid.select(file_name_for("counter").alias("file_name"))
    data = render_rows(rows, ["tag", "ts", "value"], "plain").select(
        "file_name", F.lit(1).alias("_section"), F.lit(0).alias("_pos"), "tag", "ts", "value", "line")
    pre = preamble_rows(files, INTERVAL_PREAMBLE)
    for c in ("tag", "ts", "value"):
        pre = pre.withColumn(c, F.lit(None).cast(data.schema[c].dataType))
    return data.unionByName(pre.select(*data.columns))


INTERVAL_LINE_ORDER = ["_section", "_pos", "tag", "ts", "value"]


def export_intervals(spark: SparkSession, samples: DataFrame, tag_map: DataFrame, start, end, width,
                     folder: str, first_no: int = 0, closed: str = "left", encoding: str = INTERVAL_ENCODING,
                     write: bool = True) -> ExportResult:
    """Interval export: one numbered preamble file per window of mapped numeric samples.

    Files ``dataset_<window_no as 8 digits>.csv`` start with ``[Data]`` and
    ``Tagname,TimeStamp,Value``, then ``tag,time,value`` lines; empty windows
    get the preamble only. Files are encoded in ``encoding`` (Windows-1252 by
    default; characters outside it become '?'). ``first_no`` lets a stopped
    run continue: start later and number on, and the files match one
    uninterrupted run.
    """
    ensure_checkpoint_dir(spark)
    rows = interval_rows(samples, tag_map, start, end, width, first_no, closed)
    grid = window_grid(spark, start, end, width, clip=False, first_no=first_no)
    manifest = None
    if write:
        rows = rows.checkpoint(eager=True)
        lines = interval_lines(spark, rows, start, end, width, first_no)
        keys = [F.col(c).asc_nulls_first() for c in INTERVAL_LINE_ORDER]
        manifest = write_named_files(lines, folder, keys, encoding=encoding, newline="\r\n")
    return ExportResult(rows, manifest, grid)


def interval_file_lines(spark: SparkSession, rows: DataFrame, start, end, width, first_no: int = 0) -> DataFrame:
    """``file_name, line_no, line`` for every interval file, ``line_no`` from 1 per file."""
    lines = interval_lines(spark, rows, start, end, width, first_no)
    keys = [F.col(c).asc_nulls_first() for c in INTERVAL_LINE_ORDER]
    return numbered_lines(lines, keys).select("file_name", "line_no", "line")


__all__ = [
    "ExportResult",
    "export_backfill",
    "export_intervals",
    "export_range",
    "interval_file_lines",
    "interval_rows",
    "log_frontier_value",
    "range_rows",
    "refill_staging",
]
