"""Queries over the export log and the window exports of sample history."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagseries.operators.windows import backfill_windows, coverage_gaps, log_frontier as frontier_per_type, \
    pending_windows as pending_grid, window_status
from tagseries.plans.exports import export_backfill, export_range, range_rows
from tagseries.plans.slices import slice_and_normalize
from tagseries.session import new_run_dir
from tagseries.sinks.tables import seed_log
from tagseries.sources.tables import load_table

HOUR = _dt.timedelta(hours=1)
EXPORT_TYPE = "HistorianToCsv"
SPAN_START, SPAN_END = "2024-03-01 00:00:00", "2024-04-01 00:00:00"
RANGE_START, RANGE_END = "2024-03-08 00:00:00", "2024-03-13 00:00:00"
RERUN_STOP = "2024-03-10 12:00:00"
NOW = "2024-04-01 12:00:00"
BACKFILL_TYPES = ["HistorianToCsv", "NoSuchType"]
WALK_RUNS = 24
FRESH_TYPE = "FreshExport"
FRESH_START, FRESH_END = "2024-03-06 00:00:00", "2024-03-10 00:00:00"
SLICE_START, SLICE_END = "2024-03-06 00:00:00", "2024-03-09 00:00:00"
NORMALIZE_TAGS = ["FURN1.ELC.CUR.L1.PV", "K00.U00.TT00000.PV"]


def _log(spark, folder):
    return load_table(spark, folder, "export_log")


def _seeded_log(spark, folder, name) -> tuple[str, str]:
    run = new_run_dir(spark, name)
    seed_log(_log(spark, folder), f"{run}/export_log")
    return run, f"{run}/export_log"


def pending_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly windows of March 2024 that no single log row of the history export type contains."""
    return pending_grid(spark, _log(spark, folder), EXPORT_TYPE, SPAN_START, SPAN_END, HOUR)


def _grid_sql(start: str, end: str) -> str:
    return f"""
SELECT CAST(i AS BIGINT) AS window_no, TIMESTAMP '{start}' + i * INTERVAL 1 HOUR AS window_start,
       least(TIMESTAMP '{start}' + (i + 1) * INTERVAL 1 HOUR, TIMESTAMP '{end}') AS window_end
FROM range(CAST(ceil(epoch(TIMESTAMP '{end}' - TIMESTAMP '{start}') / 3600) AS BIGINT)) t(i)"""


def _pending_sql(start: str, end: str) -> str:
    return f"""
SELECT g.* FROM ({_grid_sql(start, end)}) g
WHERE NOT EXISTS (SELECT 1 FROM export_log l WHERE l.export_type = '{EXPORT_TYPE}'
                  AND l.start_time <= g.window_start AND l.end_time >= g.window_end)"""


PENDING_WINDOWS_SQL = _pending_sql(SPAN_START, SPAN_END)


def log_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest logged window start per export type (types compared exactly)."""
    return frontier_per_type(_log(spark, folder))


LOG_FRONTIER_SQL = "SELECT export_type, min(start_time) AS frontier FROM export_log GROUP BY export_type"


def backfill_window(spark: SparkSession, folder: str) -> DataFrame:
    """Three backfill steps per export type, ending at the type's frontier or at the run clock."""
    return backfill_windows(spark, _log(spark, folder), BACKFILL_TYPES, HOUR, NOW, steps=3)


BACKFILL_WINDOW_SQL = f"""
WITH t(export_type) AS (VALUES {', '.join(f"('{t}')" for t in BACKFILL_TYPES)}),
     f AS (SELECT t.export_type, coalesce((SELECT min(start_time) FROM export_log l
                                          WHERE l.export_type = t.export_type), TIMESTAMP '{NOW}') AS fr FROM t)
SELECT export_type, CAST(k AS INTEGER) AS step, fr - (k + 1) * INTERVAL 1 HOUR AS window_start,
       fr - k * INTERVAL 1 HOUR AS window_end
FROM f, range(3) s(k)
"""


def log_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive hourly windows of March 2024 that the log does not cover."""
    return coverage_gaps(spark, _log(spark, folder), EXPORT_TYPE, SPAN_START, SPAN_END, HOUR)


LOG_COVERAGE_GAPS_SQL = f"""
WITH p AS ({PENDING_WINDOWS_SQL}),
     g AS (SELECT *, window_no - row_number() OVER (ORDER BY window_no) AS grp FROM p)
SELECT min(window_start) AS gap_start, max(window_end) AS gap_end, count(*) AS windows FROM g GROUP BY grp
"""


def _range_export(spark, folder, log_path, run, start, end, export_type=EXPORT_TYPE, files="files"):
    return export_range(spark, load_table(spark, folder, "tag_history"), load_table(spark, folder, "export_tags"),
                        log_path, start, end, HOUR, f"{run}/{files}", export_type)


def range_export(spark: SparkSession, folder: str) -> DataFrame:
    """Resumable hourly export of 2024-03-08 .. 2024-03-13: skipped windows, change-only float values."""
    run, log_path = _seeded_log(spark, folder, "range_export")
    return _range_export(spark, folder, log_path, run, RANGE_START, RANGE_END).rows


def _range_sql(start: str, end: str, log_filter: str = "") -> str:
    from tagseries.queries.history import NUMBER_SQL

    return f"""
WITH p AS ({_pending_sql(start, end)}),
     r AS (SELECT p.window_start, p.window_end, h.ts, h.tag_name, h.raw_value,
                  row_number() OVER w AS rn, lag(h.raw_value) OVER w AS prev
           FROM tag_history h JOIN p ON h.ts >= p.window_start AND h.ts < p.window_end
           WHERE EXISTS (SELECT 1 FROM export_tags t WHERE t.tag_name = h.tag_name){log_filter}
           WINDOW w AS (PARTITION BY h.tag_name, p.window_start ORDER BY h.ts, h.raw_value NULLS FIRST))
SELECT 'ExportData_' || strftime(window_start, '%Y%m%d%H%M%S') || '_' || strftime(window_end, '%Y%m%d%H%M%S')
         || '.csv' AS file_name,
       window_start, window_end, ts, {NUMBER_SQL.format(c='raw_value')} AS value, tag_name
FROM r WHERE rn = 1 OR prev IS DISTINCT FROM raw_value"""


RANGE_EXPORT_SQL = _range_sql(RANGE_START, RANGE_END)
RANGE_EXPORT_RERUN_SQL = _range_sql(RANGE_START, RANGE_END,
                                    f" AND NOT (p.window_start >= TIMESTAMP '{RANGE_START}'"
                                    f" AND p.window_end <= TIMESTAMP '{RERUN_STOP}')")


def range_export_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """A range export stopped at 2024-03-10 12:00 and restarted over the full period; the restart's rows."""
    run, log_path = _seeded_log(spark, folder, "range_export_rerun")
    _range_export(spark, folder, log_path, run, RANGE_START, RERUN_STOP)
    return _range_export(spark, folder, log_path, run, RANGE_START, RANGE_END).rows


def log_append(spark: SparkSession, folder: str) -> DataFrame:
    """The export log after a range export of 2024-03-08 .. 2024-03-13 appended its windows."""
    run, log_path = _seeded_log(spark, folder, "log_append")
    _range_export(spark, folder, log_path, run, RANGE_START, RANGE_END)
    return spark.read.parquet(log_path)


LOG_APPEND_SQL = f"""
SELECT export_type, start_time, end_time FROM export_log
UNION ALL
SELECT '{EXPORT_TYPE}', window_start, window_end FROM ({_pending_sql(RANGE_START, RANGE_END)})
"""


def export_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per hourly window of a range export: exported or skipped, and the rows its file holds."""
    log = _log(spark, folder)
    status = window_status(spark, log, EXPORT_TYPE, RANGE_START, RANGE_END, HOUR)
    pending = status.where(~F.col("done")).select("window_no", "window_start", "window_end")
    rows = range_rows(load_table(spark, folder, "tag_history"), load_table(spark, folder, "export_tags"), pending,
                      RANGE_START, RANGE_END, HOUR)
    counts = rows.groupBy("window_no").agg(F.count(F.lit(1)).alias("row_count"))
    return status.join(counts, "window_no", "left").select(
        "window_no", "window_start", "window_end",
        F.when(F.col("done"), "skipped").otherwise("exported").alias("status"),
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))


EXPORT_RUN_SUMMARY_SQL = f"""
WITH g AS ({_grid_sql(RANGE_START, RANGE_END)}),
     p AS ({_pending_sql(RANGE_START, RANGE_END)}),
     c AS (SELECT window_start, count(*) AS n FROM ({RANGE_EXPORT_SQL}) GROUP BY window_start)
SELECT g.window_no, g.window_start, g.window_end,
       CASE WHEN p.window_no IS NULL THEN 'skipped' ELSE 'exported' END AS status,
       coalesce(c.n, 0) AS row_count
FROM g LEFT JOIN p ON g.window_no = p.window_no LEFT JOIN c ON g.window_start = c.window_start
"""


def _backfill(spark, folder, name, runs):
    run, log_path = _seeded_log(spark, folder, name)
    return export_backfill(spark, load_table(spark, folder, "tag_history"), load_table(spark, folder, "export_tags"),
                           log_path, HOUR, NOW, f"{run}/files", EXPORT_TYPE, runs=runs)


def backfill_export(spark: SparkSession, folder: str) -> DataFrame:
    """One backfill run: the hour before the oldest logged window, change-only, values as text."""
    return _backfill(spark, folder, "backfill_export", 1).rows.drop("run_no")


def backfill_walk(spark: SparkSession, folder: str) -> DataFrame:
    """24 backfill runs in a row, each one hour further back, with their run numbers."""
    return _backfill(spark, folder, "backfill_walk", WALK_RUNS).rows


def _backfill_sql(runs: int, with_run: bool) -> str:
    fr = f"coalesce((SELECT min(start_time) FROM export_log WHERE export_type = '{EXPORT_TYPE}'), TIMESTAMP '{NOW}')"
    run_col = "CAST(r AS INTEGER) AS run_no, " if with_run else ""
    return f"""
WITH w AS (SELECT r, {fr} - r * INTERVAL 1 HOUR AS window_start, {fr} - (r - 1) * INTERVAL 1 HOUR AS window_end
           FROM range(1, {runs + 1}) t(r)),
     c AS (SELECT w.r, w.window_start, w.window_end, h.ts, h.tag_name, h.raw_value,
                  row_number() OVER x AS rn, lag(h.raw_value) OVER x AS prev
           FROM tag_history h JOIN w ON h.ts >= w.window_start AND h.ts < w.window_end
           WINDOW x AS (PARTITION BY h.tag_name, w.r ORDER BY h.ts, h.raw_value NULLS FIRST))
SELECT {run_col}'ExportData_' || strftime(window_end, '%Y%m%d%H%M%S') || '.csv' AS file_name,
       window_start, window_end, ts, raw_value, c.tag_name
FROM c JOIN export_tags t ON t.tag_name = c.tag_name
WHERE rn = 1 OR prev IS DISTINCT FROM raw_value"""


BACKFILL_EXPORT_SQL = _backfill_sql(1, False)
BACKFILL_WALK_SQL = _backfill_sql(WALK_RUNS, True)


def export_then_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Export 2024-03-06 .. 2024-03-10 as hourly files, read them back pruned, slice and normalise two tags."""
    run, log_path = _seeded_log(spark, folder, "export_then_normalize")
    _range_export(spark, folder, log_path, run, FRESH_START, FRESH_END, export_type=FRESH_TYPE)
    return slice_and_normalize(spark, f"{run}/files", SLICE_START, SLICE_END, NORMALIZE_TAGS, HOUR,
                               out=f"{run}/filtered", norm_out=f"{run}/normalized")
