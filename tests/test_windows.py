"""Window grids, assignment, log coverage, backfill windows and coverage gaps."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagseries.operators.windows import (assign_windows, backfill_windows, coverage_gaps, pending_windows,
                                         window_grid)

MIN10 = dt.timedelta(minutes=10)
HOUR = dt.timedelta(hours=1)


def _samples(spark, times):
    return spark.createDataFrame([(dt.datetime.fromisoformat(t), "a") for t in times], "ts timestamp_ntz, tag string")


def test_boundary_rows_left_closed_and_strict(spark):
    s = _samples(spark, ["2024-01-01 00:00:00", "2024-01-01 00:05:00", "2024-01-01 00:10:00"])
    left = assign_windows(s, "2024-01-01 00:00:00", "2024-01-01 00:20:00", MIN10).orderBy("ts")
    assert [r.window_no for r in left.collect()] == [0, 0, 1]
    strict = assign_windows(s, "2024-01-01 00:00:00", "2024-01-01 00:20:00", MIN10, closed="neither")
    assert [r.ts.minute for r in strict.collect()] == [5]


def test_last_window_clipped_or_full(spark):
    clipped = window_grid(spark, "2024-01-01 00:00:00", "2024-01-01 00:25:00", MIN10).orderBy("window_no").collect()
    full = window_grid(spark, "2024-01-01 00:00:00", "2024-01-01 00:25:00", MIN10, clip=False).collect()
    assert len(clipped) == 3 and clipped[-1].window_end.minute == 25
    assert max(r.window_end for r in full).minute == 30
    assert window_grid(spark, "2024-01-01 01:00:00", "2024-01-01 00:00:00", MIN10).count() == 0


LOG = [("csv", "2024-01-10 01:00:00", "2024-01-10 03:00:00"),
       ("csv", "2024-01-10 04:00:00", "2024-01-10 04:30:00"),
       ("csv", "2024-01-10 04:30:00", "2024-01-10 05:00:00"),
       ("csv", "2024-01-10 05:00:00", "2024-01-10 04:00:00"),
       ("other", "2024-01-09 00:00:00", "2024-01-11 00:00:00")]


def _log(spark, rows=LOG):
    return spark.createDataFrame([(t, dt.datetime.fromisoformat(s), dt.datetime.fromisoformat(e)) for t, s, e in rows],
                                 "export_type string, start_time timestamp_ntz, end_time timestamp_ntz")


def test_pending_windows_need_a_single_covering_row(spark):
    pending = pending_windows(spark, _log(spark), "csv", "2024-01-10 00:00:00", "2024-01-10 06:00:00", HOUR)
    assert sorted(r.window_start.hour for r in pending.collect()) == [0, 3, 4, 5]


def test_pending_windows_match_brute_force_with_odd_bounds(spark):
    rows = [("t", "2024-01-01 00:20:00", "2024-01-01 02:00:00"), ("t", "2024-01-01 02:10:00", "2024-01-01 09:00:00"),
            ("t", "2024-01-01 03:00:00", "2024-01-01 03:30:00"), ("t", "2023-12-31 00:00:00", "2024-01-01 00:45:00")]
    start, end, width = "2024-01-01 00:00:00", "2024-01-01 05:45:00", dt.timedelta(minutes=45)
    got = sorted(r.window_no for r in pending_windows(spark, _log(spark, rows), "t", start, end, width).collect())
    grid = window_grid(spark, start, end, width).collect()
    want = [g.window_no for g in grid
            if not any(dt.datetime.fromisoformat(s) <= g.window_start and dt.datetime.fromisoformat(e) >= g.window_end
                       for _, s, e in rows)]
    assert got == sorted(want)


def test_backfill_windows_from_frontier_or_clock(spark):
    w = backfill_windows(spark, _log(spark), ["csv", "none"], HOUR, "2024-02-01 12:34:00", steps=2)
    got = {(r.export_type, r.step): (r.window_start, r.window_end) for r in w.collect()}
    assert got[("csv", 0)] == (dt.datetime(2024, 1, 10, 0, 0), dt.datetime(2024, 1, 10, 1, 0))
    assert got[("csv", 1)] == (dt.datetime(2024, 1, 9, 23, 0), dt.datetime(2024, 1, 10, 0, 0))
    assert got[("none", 0)] == (dt.datetime(2024, 2, 1, 11, 34), dt.datetime(2024, 2, 1, 12, 34))


def test_coverage_gaps_are_runs_of_pending_windows(spark):
    gaps = coverage_gaps(spark, _log(spark), "csv", "2024-01-10 00:00:00", "2024-01-10 08:00:00", HOUR)
    got = sorted((r.gap_start.hour, r.gap_end.hour, r.windows) for r in gaps.collect())
    assert got == [(0, 1, 1), (3, 8, 5)]


@pytest.mark.parametrize("closed", ["left", "neither"])
def test_assignment_matches_python(spark, closed):
    times = [f"2024-01-01 0{h}:{m:02d}:00" for h in range(3) for m in (0, 7, 10, 59)]
    got = assign_windows(_samples(spark, times), "2024-01-01 00:00:00", "2024-01-01 03:00:00", MIN10, closed)
    pairs = sorted((r.ts, r.window_no) for r in got.collect())
    want = []
    for t in times:
        ts = dt.datetime.fromisoformat(t)
        off = (ts - dt.datetime(2024, 1, 1)) // MIN10
        if closed == "neither" and (ts - dt.datetime(2024, 1, 1)) % MIN10 == dt.timedelta(0):
            continue
        want.append((ts, off))
    assert pairs == sorted(want)
    assert got.where(F.col("window_start") > F.col("ts")).count() == 0
