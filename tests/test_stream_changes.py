"""The streaming change filter on made-up samples: replayed batches, late samples and a tag with most of the rows."""

import datetime as dt
import random

from tagseries.streaming.changes import SAMPLE_SCHEMA, changes_since, start_changes

DAY = dt.datetime(2024, 3, 10)


def _samples(spark, rows):
    return spark.createDataFrame([(DAY + dt.timedelta(minutes=m), tag, value) for m, tag, value in rows], SAMPLE_SCHEMA)


def _plain(df):
    return sorted((int((r["ts"] - DAY).total_seconds() // 60), r["tag_name"] or "", r["raw_value"] or "") for r in df.collect())


def test_a_batch_continues_from_the_last_samples(spark):
    last = _samples(spark, [(10, "a", "1"), (10, "b", None), (10, None, "5")])
    released = _samples(spark, [(9, "a", "too late"), (20, "a", "1"), (30, "a", "2"), (20, "b", None), (20, None, "5"), (20, "c", None)])
    for _ in range(2):  # a replay gives the same rows
        changed, newest = changes_since(released, last)
        assert _plain(changed) == [(20, "c", ""), (30, "a", "2")]
        assert _plain(newest) == [(20, "", "5"), (20, "b", ""), (20, "c", ""), (30, "a", "2")]


def test_hot_tag_over_restarts_equals_one_pass(spark, scratch):
    rng = random.Random(3)
    rows = [(m, "hot" if rng.random() < 0.9 else "cold", rng.choice(["1", "2", None])) for m in range(600)]
    for part in range(3):
        near = rows[part * 200:part * 200 + 200]
        rng.shuffle(near)
        _samples(spark, near).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(SAMPLE_SCHEMA).parquet(f"{scratch}/in")
        start_changes(stream, f"{scratch}/out", f"{scratch}/state", delay="1 hour").awaitTermination()
    before, expected = {}, []
    for minute, tag, value in rows:
        if minute < 599 - 60 and before.get(tag, "none yet") != value:
            expected.append((minute, tag, value or ""))
        before[tag] = value
    assert _plain(spark.read.parquet(f"{scratch}/out")) == sorted(expected)
