"""Time windows: grids, window assignment, log coverage and backfill windows.

The export scripts walk a period one window at a time. Here a period is a
table of windows (``spark.range`` plus arithmetic), samples find their window
by arithmetic in one pass, and "already exported?" becomes an equi-join on
window numbers instead of a loop of correlated lookups.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import or_
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagseries.functions.scalars import add_micros, micros_between, ntz
from tagseries.operators.ordinals import with_ordinal


def to_datetime(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    return _dt.datetime.fromisoformat(str(value))


def floor_div(a: Column, b: int) -> Column:
    """Exact integer floor division of a long column by a positive constant."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def ceil_div(a: Column, b: int) -> Column:
    """Exact integer ceiling division of a long column by a positive constant."""
    return floor_div(a + F.lit(b - 1), b)


def width_micros(width) -> int:
    """Window width as whole microseconds (timedelta, or a number of seconds)."""
    if isinstance(width, _dt.timedelta):
        return (width.days * 86_400 + width.seconds) * 1_000_000 + width.microseconds
    return int(round(float(width) * 1_000_000))


def window_count(start, end, width) -> int:
    """Number of windows of ``width`` that start before ``end``; 0 when ``start >= end``."""
    span = width_micros(to_datetime(end) - to_datetime(start))
    return max(0, math.ceil(span / width_micros(width)))


def window_grid(spark: SparkSession, start, end, width, clip: bool = True, first_no: int = 0) -> DataFrame:
    """Tumbling windows from ``start`` while below ``end``.

    Columns ``window_no, window_start, window_end``; ``window_no`` counts from
    ``first_no``. With ``clip`` the last window ends at ``end``, otherwise it
    spans a full width. No rows when ``start >= end``.
    """
    w = width_micros(width)
    n = window_count(start, end, width)
    start_lit = ntz(to_datetime(start))
    full_end = add_micros(start_lit, (F.col("id") + 1) * F.lit(w))
    window_end = F.least(full_end, ntz(to_datetime(end))) if clip else full_end
    return spark.range(n).select(
        (F.col("id") + F.lit(first_no)).cast("long").alias("window_no"),
        add_micros(start_lit, F.col("id") * F.lit(w)).alias("window_start"),
        window_end.alias("window_end"),
    )


def assign_windows(samples: DataFrame, start, end, width, closed: str = "left", first_no: int = 0,
                   ts_col: str = "ts") -> DataFrame:
    """Give each sample its window in one pass, windows anchored at ``start``.

    Keeps samples in ``start <= ts < start + n*width`` where n is the number of
    windows that start before ``end`` (the last window is not cut here; clip
    by filtering if needed). ``closed='neither'`` also drops samples exactly on
    any window boundary. Adds ``window_no`` (from ``first_no``),
    ``window_start`` and ``window_end`` (full width).
    """
    w = width_micros(width)
    n = window_count(start, end, width)
    start_dt = to_datetime(start)
    span_end = start_dt + _dt.timedelta(microseconds=n * w)
    ts = F.col(ts_col)
    kept = samples.where((ts >= ntz(start_dt)) & (ts < ntz(span_end)))
    offset = micros_between(ntz(start_dt), ts)
    k = floor_div(offset, w)
    out = kept.withColumn("_win_k", k)
    if closed == "neither":
        out = out.where(offset % F.lit(w) != 0)
    elif closed != "left":
        raise ValueError("closed must be 'left' or 'neither'")
    return (
        out.withColumn("window_no", F.col("_win_k") + F.lit(first_no))
        .withColumn("window_start", add_micros(ntz(start_dt), F.col("_win_k") * F.lit(w)))
        .withColumn("window_end", add_micros(ntz(start_dt), (F.col("_win_k") + 1) * F.lit(w)))
        .drop("_win_k")
    )


def log_of_type(log: DataFrame, export_type: str) -> DataFrame:
    """Log rows of one export type, compared exactly (case and trailing spaces matter)."""
    return log.where(F.col("export_type") == F.lit(export_type))


def covered_window_numbers(log: DataFrame, export_type: str, start, end, width) -> DataFrame:
    """Grid windows (``window_no`` from 0, last window cut at ``end``) that one log row contains.

    A log row [s, e] contains window k when s <= window_start and
    e >= window_end. The windows a row contains are a contiguous range of k,
    found by arithmetic and expanded with ``sequence``; the result is a plain
    key table, so checking the grid against it is an equi-join however large
    the log grows. Reversed rows contain nothing.
    """
    w = width_micros(width)
    n = window_count(start, end, width)
    start_lit = ntz(to_datetime(start))
    s_off = micros_between(start_lit, F.col("start_time"))
    e_off = micros_between(start_lit, F.col("end_time"))
    end_off = width_micros(to_datetime(end) - to_datetime(start))
    # first window starting at or after s: ceil(s_off / w)
    k_lo = F.greatest(ceil_div(s_off, w), F.lit(0).cast("long"))
    # last full-width window ending at or before e; the cut last window needs e >= end
    k_hi_full = floor_div(e_off, w) - 1
    k_hi = F.when(e_off >= F.lit(end_off), F.lit(n - 1)).otherwise(F.least(k_hi_full, F.lit(n - 2)))
    k_hi = F.least(k_hi.cast("long"), F.lit(n - 1).cast("long"))
    ranges = (
        log_of_type(log, export_type)
        .select(k_lo.alias("k_lo"), k_hi.alias("k_hi"))
        .where(F.col("k_lo") <= F.col("k_hi"))
        .distinct()
    )
    return ranges.select(F.explode(F.sequence("k_lo", "k_hi")).alias("window_no")).distinct()


def pending_windows(spark: SparkSession, log: DataFrame, export_type: str, start, end, width) -> DataFrame:
    """Grid windows (last cut at ``end``) that no single log row of ``export_type`` contains.

    Columns ``window_no, window_start, window_end``. Rows that cover a window
    only together, reversed rows and other types do not count.
    """
    grid = window_grid(spark, start, end, width, clip=True)
    covered = covered_window_numbers(log, export_type, start, end, width)
    return grid.join(covered, "window_no", "left_anti")


def window_status(spark: SparkSession, log: DataFrame, export_type: str, start, end, width) -> DataFrame:
    """Every grid window with ``done`` true when one log row of the type contains it."""
    grid = window_grid(spark, start, end, width, clip=True)
    covered = covered_window_numbers(log, export_type, start, end, width).withColumn("done", F.lit(True))
    return grid.join(covered, "window_no", "left").withColumn("done", F.coalesce("done", F.lit(False)))


def log_frontier(log: DataFrame) -> DataFrame:
    """Earliest logged start per export type (types compared exactly): ``export_type, frontier``."""
    return log.groupBy("export_type").agg(F.min("start_time").alias("frontier"))


def backfill_windows(spark: SparkSession, log: DataFrame, export_types: list[str], width, now,
                     steps: int = 1) -> DataFrame:
    """Windows a backfill run exports: ending at the type's log frontier, or at ``now``.

    For each type, F is the least ``start_time`` of its rows (or ``now``);
    step k gives ``[F - (k+1)*width, F - k*width)``. Columns
    ``export_type, step, window_start, window_end``.
    """
    w = width_micros(width)
    types = spark.createDataFrame([(t,) for t in export_types], "export_type string")
    frontier = log_frontier(log.where(F.col("export_type").isin(list(export_types))))
    f = F.coalesce(F.col("frontier"), ntz(to_datetime(now)))
    return (
        types.join(frontier, "export_type", "left")
        .select("export_type", f.alias("_f"))
        .select("export_type", "_f", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("step"))
        .select(
            "export_type",
            F.col("step").cast("int").alias("step"),
            add_micros(F.col("_f"), -(F.col("step") + 1) * F.lit(w)).alias("window_start"),
            add_micros(F.col("_f"), -F.col("step") * F.lit(w)).alias("window_end"),
        )
    )


def coverage_gaps(spark: SparkSession, log: DataFrame, export_type: str, start, end, width) -> DataFrame:
    """Runs of consecutive windows no single log row contains: ``gap_start, gap_end, windows``.

    A pending window opens a gap when the window before it is done (or it is
    the first) and closes one when the window after it is done (or it is the
    last). The i-th opening pairs with the i-th closing; both lists are
    numbered with distributed ordinals, so no step sorts the grid in one task.
    """
    pending = pending_windows(spark, log, export_type, start, end, width)
    keys = pending.select("window_no")
    prev = keys.select((F.col("window_no") + 1).alias("window_no"))
    nxt = keys.select((F.col("window_no") - 1).alias("window_no"))
    opens = pending.join(prev, "window_no", "left_anti").select(
        F.col("window_no").alias("open_no"), F.col("window_start").alias("gap_start"))
    closes = pending.join(nxt, "window_no", "left_anti").select(
        F.col("window_no").alias("close_no"), F.col("window_end").alias("gap_end"))
    opens = with_ordinal(opens, [F.col("open_no")], "gap_no")
    closes = with_ordinal(closes, [F.col("close_no")], "gap_no")
    return opens.join(closes, "gap_no").select(
        "gap_start", "gap_end", (F.col("close_no") - F.col("open_no") + 1).cast("long").alias("windows")
    )


__all__ = [
    "add_micros",
    "assign_windows",
    "backfill_windows",
    "coverage_gaps",
    "covered_window_numbers",
    "log_frontier",
    "log_of_type",
    "pending_windows",
    "to_datetime",
    "width_micros",
    "window_count",
    "window_grid",
    "window_status",
]


def rows_in_windows(samples: DataFrame, windows: DataFrame, bucket_seconds: int = 3600, ts_col: str = "ts",
                    spans: list[tuple] | None = None) -> DataFrame:
    """Samples inside arbitrary ``[window_start, window_end)`` windows, with the window's columns.

    A range join made an equi-join: each window is expanded into the time
    buckets it overlaps (``sequence``), samples get their bucket by
    arithmetic, both sides join on the bucket and the exact bounds are
    checked after. ``spans``, the (start, end) stretches that the windows make
    up, become a literal filter that reaches the scan, so what lies between
    them isn't read. A sample in two overlapping windows appears twice.
    """
    b = width_micros(bucket_seconds)
    epoch = ntz("1970-01-01 00:00:00")
    if spans:
        inside = [(F.col(ts_col) >= ntz(to_datetime(a))) & (F.col(ts_col) < ntz(to_datetime(z))) for a, z in spans]
        samples = samples.where(reduce(or_, inside))
    w = windows.select(
        "*",
        F.explode(F.sequence(floor_div(micros_between(epoch, F.col("window_start")), b),
                             floor_div(micros_between(epoch, F.col("window_end")) - 1, b))).alias("_rw_bucket"),
    )
    s = samples.withColumn("_rw_bucket", floor_div(micros_between(epoch, F.col(ts_col)), b))
    joined = s.join(w, "_rw_bucket", "inner")
    return joined.where((F.col(ts_col) >= F.col("window_start")) & (F.col(ts_col) < F.col("window_end"))).drop(
        "_rw_bucket")
