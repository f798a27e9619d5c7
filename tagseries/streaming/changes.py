"""Streaming change-only filter over sample history.

Samples arrive out of order, so they wait in Spark's aggregation state,
grouped by (time, tag, value), until the watermark has passed them. The state
is partitioned by that whole key: a hot tag is spread over all tasks, and
exact repeats, which change nothing, are held once.

Each micro-batch of released samples then goes through the batch reduction
together with every tag's last released sample, and the new last samples are
saved under the batch's number beside the stream's checkpoint. A replayed
batch reads what the batch before it saved and rewrites its own output, so a
restart neither loses nor repeats a row. A sample that is released after a
later one of its tag was too late and is dropped. Samples without a time are
not part of any sequence.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagseries.operators.changes import changes
from tagseries.sinks.files import full_path, open_filesystem
from tagseries.streaming.common import as_instant, as_local

SAMPLE_COLUMNS = ["ts", "tag_name", "raw_value"]
SAMPLE_SCHEMA = "ts timestamp_ntz, tag_name string, raw_value string"


def passed_samples(stream: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Distinct (event_time, tag, value) of a stream, each emitted once the watermark has passed it.

    The watermark trails by a millisecond more, so that a sample exactly ``delay`` behind still counts.
    """
    timed = (stream.where(F.col("ts").isNotNull()).select("tag_name", "raw_value", as_instant("ts").alias("event_time"))
             .withWatermark("event_time", f"{delay} 1 millisecond"))
    return timed.groupBy("event_time", "tag_name", "raw_value").agg(F.count(F.lit(1)).alias("copies"))


def changes_since(released: DataFrame, last: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(changed samples, new last sample of every tag) of ``released``, given each tag's ``last`` sample before it."""
    before = last.select(F.col("tag_name").alias("_tag"), F.col("ts").alias("_last_ts"))
    fresh = (released.join(before, F.col("tag_name").eqNullSafe(F.col("_tag")), "left")
             .where(F.col("_last_ts").isNull() | (F.col("ts") > F.col("_last_ts"))).select(*SAMPLE_COLUMNS))
    known = fresh.withColumn("_carried", F.lit(False)).union(last.select(*SAMPLE_COLUMNS, F.lit(True)))
    # structs compare field by field with nulls first, which is the order of the reduction
    newest = known.groupBy("tag_name").agg(F.max(F.struct("ts", "raw_value")).alias("newest"))
    return changes(known).where(~F.col("_carried")).select(*SAMPLE_COLUMNS), newest.select("newest.ts", "tag_name", "newest.raw_value")


def _write_batch(out_path: str, last_path: str):
    saved = []  # folders of last samples that this run wrote

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        released = batch.select(as_local("event_time").alias("ts"), "tag_name", "raw_value").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            last = (spark.read.schema(SAMPLE_SCHEMA).parquet(f"{last_path}/{batch_id - 1}") if batch_id
                    else spark.createDataFrame([], SAMPLE_SCHEMA))
            changed, newest = changes_since(released, last)
            changed.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
            newest.write.mode("overwrite").parquet(f"{last_path}/{batch_id}")
        finally:
            released.unpersist()
        saved.append(f"{last_path}/{batch_id}")
        if len(saved) > 2:  # a replay needs the batch before it, never an older one
            files, folder = open_filesystem(full_path(spark, saved.pop(0)))
            files.delete_dir(folder)

    return run


def start_changes(stream: DataFrame, out_path: str, checkpoint: str, delay: str = "2 hours",
                  available_now: bool = True):
    """Write the change-only rows of a stream of samples to a Parquet folder; returns the ``StreamingQuery``.

    ``stream`` has ``ts, tag_name, raw_value``. The folder has one partition
    ``batch_id`` per micro-batch. A later start with the same ``checkpoint``
    resumes.
    """
    writer = (passed_samples(stream, delay).writeStream.outputMode("append")
              .foreachBatch(_write_batch(out_path, f"{checkpoint}/last_samples"))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
