"""Rows of open windows, waiting in files until their window closes.

Spark's state holds one entry for each window here and none for its rows: writing, reading
and removing an entry for every row takes far longer than exporting it. Each micro-batch adds its
rows and the windows that it closes to a folder of its own, and a closed window is read
from there. A replayed batch writes its folder anew and reads what it read before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagseries.sinks.files import full_path, open_filesystem
from tagseries.streaming.common import as_local


def closing_windows(timed: DataFrame, width: str) -> DataFrame:
    """(closed_start, closed_end) of every window with a row of ``timed``, once the watermark of ``event_time`` passes its end."""
    windows = timed.groupBy(F.window("event_time", width).alias("w")).agg(F.count(F.lit(1)).alias("rows"))
    return windows.select(as_local("w.start").alias("closed_start"), as_local("w.end").alias("closed_end"))


class WaitingRows:
    """The folder at ``path``, for windows of ``width``.

    Micro-batches hold rows with a zone-less time ``ts``, and closed windows as rows that have ``closed_start``
    and ``closed_end`` only. Folders that this run wrote are removed once all their windows are exported.
    """

    def __init__(self, path: str, width: str):
        self.path, self.width = path, width
        self.latest = {}  # the greatest time in each folder of this run
        self.exported = None

    def add(self, batch: DataFrame, batch_id: int, *by: str) -> list:
        """Add ``batch``; the values of its columns ``by``, each once."""
        spark = batch.sparkSession
        self._remove_exported(spark)  # the batch before is finished, so nothing reads them again
        added = f"{self.path}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(added)
        found = spark.read.schema(batch.schema).parquet(added).groupBy(*by).agg(F.max("ts").alias("latest")).collect()
        self.latest[batch_id] = max((r["latest"] for r in found if r["latest"] is not None), default=None)
        return found

    def between(self, spark: SparkSession, schema: StructType, batch_id: int, start, end) -> DataFrame:
        """The rows from ``start`` to before ``end`` that are there by this micro-batch, with ``window_start`` and ``window_end``.

        They count as exported from then on.
        """
        self.exported = end
        rows = spark.read.schema(StructType(schema.fields).add("batch_id", "long")).parquet(self.path).where(
            (F.col("batch_id") <= batch_id) & (F.col("ts") >= _time(start)) & (F.col("ts") < _time(end)))
        rows = rows.drop("batch_id").withColumn("_window", F.window("ts", self.width))
        return rows.select(F.col("_window.start").alias("window_start"), F.col("_window.end").alias("window_end"), "*").drop("_window")

    def take_closed(self, batch: DataFrame, batch_id: int) -> tuple[list[tuple], DataFrame | None]:
        """Add ``batch``; the windows that it closes as (start, end), and their rows with ``window_start`` and ``window_end``."""
        found = self.add(batch, batch_id, "closed_start", "closed_end")
        windows = sorted((r["closed_start"], r["closed_end"]) for r in found if r["closed_start"] is not None)
        if not windows:
            return [], None
        # windows close in order of time: those between the first and the last of a batch close with it
        return windows, self.between(batch.sparkSession, batch.schema, batch_id, windows[0][0], windows[-1][1]).drop("closed_start", "closed_end")

    def _remove_exported(self, spark) -> None:
        for batch_id, latest in list(self.latest.items()):
            if latest is None or (self.exported is not None and latest < self.exported):
                files, folder = open_filesystem(full_path(spark, f"{self.path}/batch_id={batch_id}"))
                files.delete_dir(folder)
                del self.latest[batch_id]


def _time(value) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
