"""The streaming export with empty windows, on a few made-up samples: which windows close, over a restart as well."""

import datetime as dt
import os

from tagseries.streaming.window_export import stream_every_window

DAY = dt.datetime(2024, 3, 10)


def test_every_window_closes_once_by_time_alone(spark, scratch):
    tags = spark.createDataFrame([("a",), ("a",), (None,)], "tag_name string")

    def run(*rows):
        if rows:
            samples = [(DAY + dt.timedelta(minutes=m), tag, value) for m, tag, value in rows]
            spark.createDataFrame(samples, "ts timestamp_ntz, tag_name string, raw_value string").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema("ts timestamp_ntz, tag_name string, raw_value string").parquet(f"{scratch}/in")
        stream_every_window(stream, tags, f"{scratch}/out", f"{scratch}/log", f"{scratch}/state", f"{scratch}/windows", DAY).awaitTermination()
        windows = {(r["window_start"] - DAY).total_seconds() / 3600: r["row_count"] for r in spark.read.parquet(f"{scratch}/windows").collect()}
        logged = sorted((r["start_time"] - DAY).total_seconds() / 3600 for r in spark.read.parquet(f"{scratch}/log").collect())
        files = {f"ExportData_{DAY + dt.timedelta(hours=h):%Y%m%d%H%M%S}_{DAY + dt.timedelta(hours=h + 1):%Y%m%d%H%M%S}.csv" for h in windows}
        assert logged == sorted(windows) and files == {f for f in os.listdir(f"{scratch}/out") if f.endswith(".csv")}
        return windows

    # before the first window; a change and a repeat; a tag that isn't listed closes five windows
    first = run((-90, "a", "0"), (5, "a", "1"), (6, "a", "1"), (130, "a", "2"), (420, "b", "1"))
    assert first == {0: 1, 1: 0, 2: 1, 3: 0, 4: 0}
    assert run() == first
    before = {f: os.stat(f"{scratch}/out/{f}").st_mtime_ns for f in os.listdir(f"{scratch}/out")}
    assert run((425, "a", "3"), (421, "a", None), (660, "b", "1")) == first | {5: 0, 6: 0, 7: 2, 8: 0}
    assert all(os.stat(f"{scratch}/out/{f}").st_mtime_ns == t for f, t in before.items())
