"""A table of every tag's latest value, kept up to date while samples stream in.

Each micro-batch is reduced to one sample per tag and merged with the table that
the batch before left. The later sample wins whenever it arrives, so late samples
never replace newer ones, and no sample is too late to count. Every batch writes
a version of its own beside the older ones: readers see whole tables only, and a
replayed batch, after a restart, starts from the version it started from before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagseries.sinks.files import full_path, open_filesystem

SCHEMA = "tag_name string, ts timestamp_ntz, raw_value string, quality_detail int"


def latest_samples(samples: DataFrame) -> DataFrame:
    """One row per tag: its latest sample; at the same time the greatest text, then the greatest quality, nulls lowest."""
    timed = samples.where("tag_name IS NOT NULL AND ts IS NOT NULL")
    return timed.groupBy("tag_name").agg(F.max(F.struct("ts", "raw_value", "quality_detail")).alias("last")).select("tag_name", "last.*")


def _versions(spark: SparkSession, path: str) -> list[int]:
    import pyarrow.fs as pafs

    files, base = open_filesystem(full_path(spark, path))
    done = files.get_file_info(pafs.FileSelector(base, allow_not_found=True, recursive=True))
    return sorted(int(info.path.split("/")[-2]) for info in done if info.base_name == "_SUCCESS")


def current_values(spark: SparkSession, path: str) -> DataFrame:
    """The newest finished version of the table at ``path``; empty before the first batch."""
    versions = _versions(spark, path)
    return spark.read.schema(SCHEMA).parquet(f"{path}/{versions[-1]}") if versions else spark.createDataFrame([], SCHEMA)


def start_current_values(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Keep the table at ``path`` up to date with ``stream``; returns the ``StreamingQuery``.

    A later start with the same ``checkpoint`` goes on from the table's last state. Versions that this run
    wrote are removed once two newer ones exist.
    """
    written = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        samples = batch.select("tag_name", "ts", "raw_value", "quality_detail")
        if batch_id:
            samples = samples.union(spark.read.schema(SCHEMA).parquet(f"{path}/{batch_id - 1}"))
        latest_samples(samples).write.mode("overwrite").parquet(f"{path}/{batch_id}")
        written.append(f"{path}/{batch_id}")
        if len(written) > 3:
            files, folder = open_filesystem(full_path(spark, written.pop(0)))
            files.delete_dir(folder)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
