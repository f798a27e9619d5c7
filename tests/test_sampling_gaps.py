"""Sampling gaps: consecutive samples of a tag further apart than a threshold, over its whole history."""

import datetime as dt
import random

from tagseries.operators.changes import sampling_gaps, with_previous

SCHEMA = "ts timestamp_ntz, tag_name string, raw_value string"


def _brute(rows, min_gap_seconds):
    by_tag = {}
    for ts, tag, _ in rows:
        if ts is not None and tag is not None:
            by_tag.setdefault(tag, []).append(ts)
    out = []
    for tag, times in by_tag.items():
        times.sort()
        for a, b in zip(times, times[1:]):
            seconds = (b - a) / dt.timedelta(microseconds=1) / 1_000_000
            if seconds > min_gap_seconds:
                out.append((tag, a, b, seconds))
    return sorted(out, key=str)


def _got(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_gap_over_empty_buckets_found_once(spark):
    base = dt.datetime(2024, 3, 1)
    rows = [(base, "t", "1"), (base + dt.timedelta(hours=7, milliseconds=250), "t", "1"),
            (base + dt.timedelta(hours=7, minutes=5), "t", "2")]
    got = _got(sampling_gaps(spark.createDataFrame(rows, SCHEMA), 3600, bucket_seconds=3600))
    assert got == [("t", base, base + dt.timedelta(hours=7, milliseconds=250), 25200.25)]


def test_exact_threshold_is_not_a_gap_and_repeated_times_count_once(spark):
    base = dt.datetime(2024, 3, 1)
    rows = [(base, "t", "1"), (base, "t", "2"), (base + dt.timedelta(hours=2), "t", "3"),
            (base + dt.timedelta(hours=2), "t", "3"), (base + dt.timedelta(hours=4, seconds=1), "t", None)]
    got = _got(sampling_gaps(spark.createDataFrame(rows, SCHEMA), 7200))
    assert got == [("t", base + dt.timedelta(hours=2), base + dt.timedelta(hours=4, seconds=1), 7201.0)]


def test_rows_without_tag_or_time_are_ignored(spark):
    base = dt.datetime(2024, 3, 1)
    rows = [(base, "t", "1"), (None, "t", "1"), (base + dt.timedelta(hours=1), None, "1"),
            (base + dt.timedelta(hours=3), "t", "1")]
    got = _got(sampling_gaps(spark.createDataFrame(rows, SCHEMA), 60))
    assert got == [("t", base, base + dt.timedelta(hours=3), 10800.0)]


def test_matches_brute_force_with_a_hot_tag(spark):
    rnd = random.Random(11)
    base = dt.datetime(2024, 3, 1)
    rows = []
    for _ in range(800):
        tag = rnd.choice(["hot", "hot", "hot", "b", "c", None])
        ts = base + dt.timedelta(seconds=rnd.randrange(0, 12 * 3600), milliseconds=rnd.choice([0, 0, 5]))
        rows.append((ts if rnd.random() > 0.02 else None, tag, "1"))
    rows += rows[:50]  # exact repeats
    got = _got(sampling_gaps(spark.createDataFrame(rows, SCHEMA), 300, bucket_seconds=900))
    assert got == _brute(rows, 300)


def test_previous_row_carries_columns_across_buckets(spark):
    base = dt.datetime(2024, 3, 1)
    rows = [(base + dt.timedelta(minutes=m), "t", str(m)) for m in (0, 50, 130, 400)]
    got = with_previous(spark.createDataFrame(rows, SCHEMA), ["raw_value"], bucket_seconds=3600)
    pairs = sorted((r.raw_value, r.previous and r.previous.raw_value) for r in got.collect())
    assert pairs == [("0", None), ("130", "50"), ("400", "130"), ("50", "0")]
