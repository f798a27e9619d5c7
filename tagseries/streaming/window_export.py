"""Streaming window export of sample history.

Samples of listed tags wait in files (see ``waiting``) until the watermark
passes the end of their tumbling window; Spark's state holds the open windows
only. Each window closes exactly once, and samples that arrive after that are
left out.

Each micro-batch of closed windows goes through ``foreachBatch`` into the
batch export: change-only per (tag, window), values cast to doubles, one file
``ExportData_<start>_<end>.csv`` per window, then the log rows. Change-only
drops exact duplicates.
The sink is idempotent: a replayed batch rewrites the same files, rewrites its
own slice of the row table and appends only log rows not yet present, and the
checkpoint makes a restart continue where it stopped.
"""

from __future__ import annotations

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagseries.functions.scalars import ntz, to_number
from tagseries.operators.changes import changes
from tagseries.operators.windows import to_datetime
from tagseries.plans.window_files import file_name_for, write_window_files
from tagseries.sinks.files import full_path, path_exists, write_named_files
from tagseries.sinks.tables import LOG_COLUMNS
from tagseries.streaming.common import as_instant, as_local
from tagseries.streaming.waiting import WaitingRows, closing_windows

HISTORY_FILE_COLUMNS = ["ts", "value", "tag_name"]


def listed_samples(samples: DataFrame, tags: DataFrame) -> DataFrame:
    """The samples of tags in ``tags``, each once however often its tag is listed."""
    keys = tags.where(F.col("tag_name").isNotNull()).select(F.col("tag_name").alias("_tag_key")).distinct()
    return samples.join(keys, samples["tag_name"] == keys["_tag_key"], "left_semi")


def _range_name(start, end) -> str:
    return f"ExportData_{start:%Y%m%d%H%M%S}_{end:%Y%m%d%H%M%S}.csv"


def _closed_before(spark, closed_path: str, batch_id: int):
    """End of the latest window that earlier batches of this stream closed; None before the first."""
    if not path_exists(full_path(spark, closed_path)):
        return None
    ends = spark.read.schema("end_time timestamp_ntz, batch_id long").parquet(closed_path)
    return ends.where(F.col("batch_id") < batch_id).agg(F.max("end_time")).first()[0]


def _save_closed(spark, closed_path: str, batch_id: int, windows: list[tuple]) -> None:
    latest = spark.createDataFrame([(max(e for _, e in windows),)], "end_time timestamp_ntz")
    latest.write.mode("overwrite").parquet(f"{closed_path}/batch_id={batch_id}")


def _empty_windows(last, windows: list[tuple]) -> list[tuple]:
    """Closed windows without rows, from ``last`` (the end of what this stream closed before, or
    its first window) to the latest window closed now. Once a window closes, every earlier one has."""
    width = windows[0][1] - windows[0][0]
    start, latest = last or min(s for s, _ in windows), max(e for _, e in windows)
    have, gaps = {s for s, _ in windows}, []
    while start + width <= latest:
        if start not in have:
            gaps.append((start, start + width))
        start += width
    return gaps


def _windows_up_to(start, seen, width: str, delay: str) -> list[tuple]:
    """(start, end) of every window from ``start`` on that has closed once a sample of the time ``seen`` is there."""
    span, closed = pd.Timedelta(width).to_pytimedelta(), []
    while start + span <= seen - pd.Timedelta(delay).to_pytimedelta():
        closed.append((start, start + span))
        start += span
    return closed


def _export_closed(spark, folder: str, log_path: str, windows_path: str, export_type: str, first_window, delay: str,
                   closed_path: str, seen_path: str, waiting: WaitingRows):
    """Write the file, the log row and the status row of every window that a micro-batch closes.

    This runs in the session ``spark``: that of a stream with state has no adaptive execution, so each step
    there takes as many tasks as shuffle partitions, however few rows it has.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        now = max((r["seen"] for r in waiting.add(batch, batch_id, "seen") if r["seen"] is not None), default=None)
        # what earlier batches had seen closes windows, as a watermark does; the last batch brings no samples
        times = spark.createDataFrame([], "seen timestamp_ntz, batch_id long")
        if batch_id:
            times = spark.read.schema(times.schema).parquet(seen_path)
        seen = times.where(F.col("batch_id") < batch_id).agg(F.max("seen")).first()[0]
        spark.createDataFrame([(now,)], "seen timestamp_ntz").write.mode("overwrite").parquet(f"{seen_path}/batch_id={batch_id}")
        start = _closed_before(spark, closed_path, batch_id) or to_datetime(first_window)
        closed = _windows_up_to(start, seen, waiting.width, delay) if seen is not None else []
        if not closed:
            return
        rows = waiting.between(spark, batch.schema, batch_id, start, closed[-1][1]).drop("seen")
        windows = spark.createDataFrame(closed, "window_start timestamp_ntz, window_end timestamp_ntz").withColumn("file_name", file_name_for("range"))
        kept = changes(rows, per=["window_start"]).withColumn("value", to_number("raw_value"))
        manifest = write_window_files(kept.withColumn("file_name", file_name_for("range")), windows.select("file_name"), folder,
                                      HISTORY_FILE_COLUMNS, ["tag_name", "ts", "raw_value"], dialect="rfc4180")
        status = windows.join(manifest, "file_name").select("window_start", "window_end", "file_name", F.col("line_count").alias("row_count"))
        new_log = windows.select(F.lit(export_type).alias("export_type"), F.col("window_start").alias("start_time"), F.col("window_end").alias("end_time"))
        if path_exists(full_path(spark, log_path)):  # a replayed batch logs only what it hadn't
            new_log = new_log.join(spark.read.parquet(log_path).select(*LOG_COLUMNS), LOG_COLUMNS, "left_anti")
        new_log.coalesce(1).write.mode("append").parquet(log_path)
        status.coalesce(1).write.mode("overwrite").parquet(f"{windows_path}/batch_id={batch_id}")
        _save_closed(spark, closed_path, batch_id, closed)

    return run


def stream_every_window(stream: DataFrame, tags: DataFrame, folder: str, log_path: str, checkpoint: str, windows_path: str,
                        first_window, export_type: str = "HistorianToCsv", width: str = "1 hour", delay: str = "2 hours"):
    """Start a streaming export that writes and logs every window from ``first_window`` on once it closes, also without samples.

    Which windows close depends on time alone: an empty window doesn't wait for a later one with
    samples. The stream's state is the latest time of all samples, in one partition.
    ``windows_path`` takes a row for each closed window: its bounds, file and number of lines.
    Processes what is there and stops; a later start with the same ``checkpoint`` goes on.
    """
    samples = listed_samples(stream.select("ts", "tag_name", "raw_value"), tags).where(F.col("ts") >= ntz(to_datetime(first_window)))
    # also of tags that aren't listed; the watermark has Spark run a last batch once all samples are read
    latest = stream.select("ts", as_instant("ts").alias("event_time")).withWatermark("event_time", delay).agg(F.max("ts").alias("seen"))
    export = _export_closed(stream.sparkSession, folder, log_path, windows_path, export_type, first_window, delay,
                            f"{checkpoint}/closed_windows", f"{checkpoint}/seen", WaitingRows(f"{checkpoint}/waiting", width))
    return (samples.unionByName(latest, allowMissingColumns=True).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).foreachBatch(export).start())


def _export_batch(folder: str, log_path: str, rows_path: str | None, export_type: str, empty_windows: bool,
                  closed_path: str, waiting: WaitingRows):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        windows, rows = waiting.take_closed(batch, batch_id)
        if not windows:
            return
        kept = changes(rows, per=["window_start"]).withColumn("value", to_number("raw_value"))
        kept = kept.withColumn("file_name", file_name_for("range")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_window_files(kept, None, folder, HISTORY_FILE_COLUMNS, ["tag_name", "ts", "raw_value"],
                               dialect="rfc4180")
            if rows_path:
                (kept.select("window_start", "window_end", "ts", "value", "tag_name")
                 .write.mode("overwrite").parquet(f"{rows_path}/batch_id={batch_id}"))
        finally:
            kept.unpersist()
        existing = spark.read.parquet(log_path).select(*LOG_COLUMNS) if path_exists(full_path(spark, log_path)) else None
        closed = list(windows)
        if empty_windows:
            gaps = _empty_windows(_closed_before(spark, closed_path, batch_id), windows)
            if gaps:
                files = spark.createDataFrame([(_range_name(a, b),) for a, b in gaps], "file_name string")
                write_named_files(files.withColumn("line", F.lit(None).cast("string")), folder)
                closed += gaps
        new_log = spark.createDataFrame([(export_type, a, b) for a, b in closed],
                                        "export_type string, start_time timestamp_ntz, end_time timestamp_ntz")
        if existing is not None:
            new_log = new_log.join(existing, LOG_COLUMNS, "left_anti")
        new_log.write.mode("append").parquet(log_path)
        _save_closed(spark, closed_path, batch_id, windows)

    return run


def stream_export(stream: DataFrame, tags: DataFrame, folder: str, log_path: str, checkpoint: str,
                  export_type: str = "HistorianToCsv", width: str = "1 hour", delay: str = "2 hours",
                  rows_path: str | None = None, available_now: bool = True, empty_windows: bool = True):
    """Start the streaming export; returns the ``StreamingQuery``.

    ``stream`` has ``ts, tag_name, raw_value``; ``tags`` is a static tag list.
    With ``available_now`` the query processes what is there and stops; a
    later start with the same ``checkpoint`` resumes. With ``empty_windows``
    closed windows that got no row still get their (empty) file and log row,
    as in the batch export, once a later window closes.
    """
    samples = stream.select("ts", "tag_name", "raw_value")
    # every sample moves the watermark, also those of tags that aren't listed
    timed = samples.select("tag_name", as_instant("ts").alias("event_time")).withWatermark("event_time", delay)
    closing = closing_windows(listed_samples(timed, tags), width)
    writer = (listed_samples(samples, tags).unionByName(closing, allowMissingColumns=True).writeStream.outputMode("append")
              .foreachBatch(_export_batch(folder, log_path, rows_path, export_type, empty_windows,
                                          f"{checkpoint}/closed_windows", WaitingRows(f"{checkpoint}/waiting", width)))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
