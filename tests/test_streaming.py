"""Streaming exports over small ordered file streams: watermark, state across batches, restarts."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from tagseries.sources.tables import SCHEMAS
from tagseries.streaming.changes import start_changes
from tagseries.streaming.common import read_ordered_stream, run_available
from tagseries.streaming.window_export import stream_export

BASE = dt.datetime(2024, 1, 1)


def _put(folder, index, rows):
    """Write one stream file; modification times follow ``index``."""
    os.makedirs(folder, exist_ok=True)
    table = pa.table({
        "ts": pa.array([BASE + dt.timedelta(minutes=m) for m, _, _ in rows], pa.timestamp("us")),
        "tag_name": [t for _, t, _ in rows],
        "raw_value": [v for _, _, v in rows],
        "quality_detail": pa.array([192] * len(rows), pa.int32()),
    })
    path = os.path.join(folder, f"part-{index:04d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + index * 10, 1_700_000_000 + index * 10))


def _changes_run(spark, src, out, ck):
    stream = read_ordered_stream(spark, src, SCHEMAS["tag_history"])
    run_available(start_changes(stream, out, ck, delay="1 hour"))


def test_stream_changes_keeps_state_across_batches_and_restarts(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    _put(src, 0, [(0, "a", "1"), (10, "a", "1"), (20, "a", "2")])
    _put(src, 1, [(15, "a", "9"), (90, "a", "2"), (100, "a", None)])
    _changes_run(spark, src, out, ck)
    # restart: the state remembers the last released value of 'a'
    _put(src, 2, [(5, "a", "late"), (170, "a", None), (180, "a", "3"), (300, "a", "4")])
    _changes_run(spark, src, out, ck)
    got = sorted((r.ts, r.raw_value) for r in spark.read.parquet(out).collect())
    minutes = [(int((t - BASE).total_seconds() // 60), v) for t, v in got]
    # the row at minute 5 is later than the delay and is dropped; rows after max - delay may be held back
    assert minutes == [(0, "1"), (15, "9"), (20, "2"), (100, None), (180, "3")]


def test_stream_window_export_once_per_window(spark, scratch):
    src = f"{scratch}/src"
    tags = spark.createDataFrame([("a",), ("a",)], "tag_name string")
    _put(src, 0, [(5, "a", "1"), (10, "a", "1"), (30, "b", "5"), (50, "a", "2")])
    _put(src, 1, [(70, "a", "2"), (130, "a", "3")])
    _put(src, 2, [(20, "a", "late"), (250, "a", "4")])
    _put(src, 3, [(25, "a", "too late"), (255, "a", "4")])
    args = dict(folder=f"{scratch}/files", log_path=f"{scratch}/log", checkpoint=f"{scratch}/ck",
                rows_path=f"{scratch}/rows", width="1 hour", delay="1 hour")
    run_available(stream_export(read_ordered_stream(spark, src, SCHEMAS["tag_history"]), tags, **args))
    rows = sorted((r.window_start.hour, r.ts.minute, r.value) for r in spark.read.parquet(args["rows_path"]).collect())
    # windows 0..2 closed (watermark 255 - 60 min). The row at minute 20 arrives in the batch that closes
    # window 0 and may count; the row at minute 25 arrives after window 0 was written and is dropped.
    assert rows == [(0, 5, 1.0), (0, 20, None), (0, 50, 2.0), (1, 10, 2.0), (2, 10, 3.0)]
    assert sorted(os.listdir(args["folder"])) == ["ExportData_20240101000000_20240101010000.csv",
                                                  "ExportData_20240101010000_20240101020000.csv",
                                                  "ExportData_20240101020000_20240101030000.csv"]


def test_stream_window_export_writes_closed_empty_windows(spark, scratch):
    src = f"{scratch}/src"
    tags = spark.createDataFrame([("a",)], "tag_name string")
    _put(src, 0, [(5, "a", "1")])
    _put(src, 1, [(200, "a", "2")])
    _put(src, 2, [(400, "a", "3")])
    args = dict(folder=f"{scratch}/files", log_path=f"{scratch}/log", checkpoint=f"{scratch}/ck",
                rows_path=f"{scratch}/rows", width="1 hour", delay="1 hour")
    run_available(stream_export(read_ordered_stream(spark, src, SCHEMAS["tag_history"]), tags, **args))
    # windows 0 and 3 close with rows; 1 and 2 closed without rows in between and get empty files.
    # Window 4 closed too but nothing later has closed yet, so it is not known to be final here.
    names = sorted(os.listdir(args["folder"]))
    want = [f"ExportData_20240101{h:02d}0000_20240101{h + 1:02d}0000.csv" for h in range(4)]
    assert names == want
    sizes = [os.path.getsize(os.path.join(args["folder"], n)) for n in names]
    assert [size == 0 for size in sizes] == [False, True, True, False]
    assert spark.read.parquet(args["log_path"]).count() == 4
