"""The state of the exporting streams: an entry for each open window, however many samples wait in it."""

import datetime as dt

import pytest

from tagseries.streaming.interval_export import stream_intervals
from tagseries.streaming.window_export import stream_every_window, stream_export

DAY = dt.datetime(2024, 3, 10)


@pytest.mark.parametrize("kind", ["window", "every window", "interval"])
def test_state_does_not_grow_with_samples(spark, scratch, kind):
    spark.range(500).selectExpr("timestamp_ntz'2024-03-10' + make_dt_interval(0, 0, 0, cast(id AS int)) AS ts", "'a' AS tag_name", "cast(id AS string) AS raw_value",
                                "cast(id AS double) AS num_data").coalesce(1).write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema("ts timestamp_ntz, tag_name string, raw_value string, num_data double").parquet(f"{scratch}/in")
    tags = spark.createDataFrame([("a",)], "tag_name string")
    if kind == "window":
        query = stream_export(stream, tags, f"{scratch}/out", f"{scratch}/log", f"{scratch}/state")
    elif kind == "every window":
        query = stream_every_window(stream, tags, f"{scratch}/out", f"{scratch}/log", f"{scratch}/state", f"{scratch}/windows", DAY)
    else:
        tag_map = spark.createDataFrame([("a", "12345678Ovn/T1')", 1)], "short_name string, formula string, for_export int")
        query = stream_intervals(stream.withColumnRenamed("tag_name", "pv_short_name"), tag_map, f"{scratch}/out", f"{scratch}/state")
    query.awaitTermination()
    assert query.exception() is None
    assert 1 <= max(sum(o["numRowsTotal"] for o in p["stateOperators"]) for p in query.recentProgress) <= 2


def test_the_clock_of_every_window_takes_one_task(spark, scratch):
    """However many shuffle partitions there are: each would start a task in every micro-batch, for one row in all."""
    spark.sql("SELECT timestamp_ntz'2024-03-10 05:00:00' AS ts, 'a' AS tag_name, '1' AS raw_value").write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema("ts timestamp_ntz, tag_name string, raw_value string").parquet(f"{scratch}/in")
    query = stream_every_window(stream, spark.createDataFrame([("a",)], "tag_name string"), f"{scratch}/out", f"{scratch}/log", f"{scratch}/state",
                                f"{scratch}/windows", DAY)
    query.awaitTermination()
    assert query.exception() is None
    assert [o["numStateStoreInstances"] for o in query.lastProgress["stateOperators"]] == [1]
    assert spark.read.parquet(f"{scratch}/windows").count() == 3
