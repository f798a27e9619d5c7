"""Streaming interval export: numeric scan data in closed 10-minute windows.

Samples are mapped through the static formula map (a stream-static join) and
wait in files (see ``waiting``) until the watermark passes the end of their
window; repeated rows stay repeated. When a window closes its rows are
written by ``foreachBatch`` as ``dataset_<window_no>.csv`` with the interval
preamble in Windows-1252, windows numbered from a fixed origin. A replayed
batch rewrites the same files.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagseries.functions.scalars import micros_between, ntz
from tagseries.operators.series import export_map, nan_to_null
from tagseries.operators.windows import floor_div, to_datetime, width_micros
from tagseries.plans.exports import INTERVAL_ENCODING, INTERVAL_LINE_ORDER, INTERVAL_PREAMBLE
from tagseries.plans.window_files import file_name_for, preamble_rows, render_rows
from tagseries.sinks.files import write_named_files
from tagseries.streaming.common import as_instant
from tagseries.streaming.waiting import WaitingRows, closing_windows


def _write_batch(folder: str, origin, width_us: int, rows_path: str | None, waiting: WaitingRows):
    def run(batch: DataFrame, batch_id: int) -> None:
        windows, rows = waiting.take_closed(batch, batch_id)
        if not windows:
            return
        # numbered once for each window, not for each row
        numbered = batch.sparkSession.createDataFrame(windows, "window_start timestamp_ntz, window_end timestamp_ntz").select(
            "window_start", floor_div(micros_between(ntz(to_datetime(origin)), F.col("window_start")), width_us).alias("window_no"))
        rows = rows.join(F.broadcast(numbered.withColumn("file_name", file_name_for("counter"))), "window_start").select(
            "window_no", "tag", "ts", "value", "file_name").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _write_rows(rows, batch_id)
        finally:
            rows.unpersist()

    def _write_rows(rows: DataFrame, batch_id: int) -> None:
        files = rows.select("file_name").distinct()
        data = render_rows(rows, ["tag", "ts", "value"], "plain").select(
            "file_name", F.lit(1).alias("_section"), F.lit(0).alias("_pos"), "tag", "ts", "value", "line")
        pre = preamble_rows(files, INTERVAL_PREAMBLE)
        for c in ("tag", "ts", "value"):
            pre = pre.withColumn(c, F.lit(None).cast(data.schema[c].dataType))
        lines = data.unionByName(pre.select(*data.columns))
        write_named_files(lines, folder, [F.col(c).asc_nulls_first() for c in INTERVAL_LINE_ORDER],
                          encoding=INTERVAL_ENCODING)
        if rows_path:
            rows.select("window_no", "tag", "ts", "value").write.mode("overwrite").parquet(
                f"{rows_path}/batch_id={batch_id}")

    return run


def stream_intervals(stream: DataFrame, tag_map: DataFrame, folder: str, checkpoint: str,
                     origin="2024-03-01 00:00:00", width: str = "10 minutes", delay: str = "30 minutes",
                     rows_path: str | None = None, available_now: bool = True):
    """Start the streaming interval export; returns the ``StreamingQuery``.

    Windows are aligned to multiples of ``width``; ``window_no`` counts them
    from ``origin`` (which should be aligned too).
    """
    amount, unit = width.split()
    seconds = float(amount) * {"second": 1, "minute": 60, "hour": 3600}[unit.rstrip("s")]
    mapped = export_map(tag_map)
    # every sample moves the watermark, also those without a mapped tag
    timed = stream.select("pv_short_name", as_instant("ts").alias("event_time")).withWatermark("event_time", delay)
    closing = closing_windows(timed.join(mapped, timed["pv_short_name"] == mapped["short_name"], "left_semi"), width)
    rows = stream.join(mapped, stream["pv_short_name"] == mapped["short_name"]).select("tag", "ts", nan_to_null("num_data").alias("value"))
    writer = (rows.unionByName(closing, allowMissingColumns=True).writeStream.outputMode("append")
              .foreachBatch(_write_batch(folder, origin, width_micros(seconds), rows_path, WaitingRows(f"{checkpoint}/waiting", width)))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
