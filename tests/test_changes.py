"""Change-only reduction: the rule, restarts per window, bucket edges, idempotence, hot tags."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tagseries.operators.changes import changes

SCHEMA = "ts timestamp_ntz, tag_name string, raw_value string"


def _frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _brute(rows):
    out = []
    by_tag = {}
    for r in rows:
        by_tag.setdefault(r[1], []).append(r)
    for tag, rs in by_tag.items():
        rs.sort(key=lambda r: (r[0], r[2] is not None, r[2] or ""))
        prev = None
        for r in rs:
            if prev is None or prev != (r[2],):
                out.append(r)
            prev = (r[2],)
    return sorted(out, key=str)


def test_sequence_with_nulls_and_text(spark):
    base = dt.datetime(2024, 1, 1)
    values = ["1", "1", "2", None, None, "ON", "OFF", "2"]
    rows = [(base + dt.timedelta(minutes=i), "t", v) for i, v in enumerate(values)]
    got = changes(_frame(spark, rows)).orderBy("ts").collect()
    assert [r.raw_value for r in got] == ["1", "2", None, "ON", "OFF", "2"]


def test_restart_per_window_keeps_first_of_each_window(spark):
    rows = [(dt.datetime(2024, 1, 1, 0, 50), "t", "5"), (dt.datetime(2024, 1, 1, 1, 10), "t", "5")]
    df = _frame(spark, rows).withColumn("window_no", F.hour("ts"))
    assert changes(df.drop("window_no")).count() == 1
    assert changes(df, per="window_no").count() == 2


def test_matches_brute_force_across_bucket_edges(spark):
    rnd = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        tag = rnd.choice(["hot", "hot", "hot", "b", "c"])
        ts = base + dt.timedelta(seconds=rnd.randrange(0, 4 * 3600, 30))
        rows.append((ts, tag, rnd.choice(["1", "2", None, "1.0", " 1"])))
    rows += rows[:40]  # exact repeats
    got = changes(_frame(spark, rows), bucket_seconds=600)
    assert sorted((tuple(r) for r in got.collect()), key=str) == _brute(rows)


def test_idempotent(spark):
    rnd = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows = [(base + dt.timedelta(seconds=rnd.randrange(0, 7200)), rnd.choice("ab"), rnd.choice(["x", "y", None]))
            for _ in range(300)]
    once = changes(_frame(spark, rows), bucket_seconds=900)
    twice = changes(once, bucket_seconds=60)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
