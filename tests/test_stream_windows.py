"""The streaming export on a few made-up samples: which windows close, and what is logged."""

import datetime as dt

from tagseries.sinks.tables import LOG_COLUMNS
from tagseries.streaming.window_export import stream_export

DAY = dt.datetime(2024, 3, 10)


def _add(spark, folder, rows):
    samples = [(DAY + dt.timedelta(minutes=m), tag, value) for m, tag, value in rows]
    spark.createDataFrame(samples, "ts timestamp_ntz, tag_name string, raw_value string").coalesce(1).write.mode("append").parquet(folder)


def test_unlisted_samples_close_windows_and_old_logs_add_none(spark, scratch):
    source, log = f"{scratch}/in", f"{scratch}/log"
    old = [("HistorianToCsv", DAY - dt.timedelta(hours=5, minutes=30), DAY - dt.timedelta(hours=3, minutes=30))]
    spark.createDataFrame(old, "export_type string, start_time timestamp_ntz, end_time timestamp_ntz").write.parquet(log)
    tags = spark.createDataFrame([("a",)], "tag_name string")

    def run():
        stream = spark.readStream.schema("ts timestamp_ntz, tag_name string, raw_value string").parquet(source)
        stream_export(stream, tags, f"{scratch}/out", log, f"{scratch}/state").awaitTermination()
        return sorted((r[1], r[2]) for r in spark.read.parquet(log).select(*LOG_COLUMNS).collect())[1:]

    _add(spark, source, [(5, "a", "1"), (300, "b", "1"), (301, "b", "2")])
    first = run()
    assert first == [(DAY, DAY + dt.timedelta(hours=1))]
    _add(spark, source, [(190, "a", "3"), (900, "b", "1")])
    second = run()
    hours = [(DAY + dt.timedelta(hours=h), DAY + dt.timedelta(hours=h + 1)) for h in range(4)]
    assert second == hours
    assert run() == hours
