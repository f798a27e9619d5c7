"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagseries.functions.scalars import micros_between, ntz
from tagseries.sinks.files import full_path, open_filesystem

_EPOCH = "1970-01-01 00:00:00"


def as_instant(ts) -> Column:
    """A ``timestamp_ntz`` read as the UTC instant with the same wall-clock digits."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(micros_between(ntz(_EPOCH), c))


def as_local(instant) -> Column:
    """Inverse of ``as_instant``: the UTC wall-clock of an instant as ``timestamp_ntz``."""
    c = F.col(instant) if isinstance(instant, str) else instant
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), ntz(_EPOCH))


def backlog_files_per_trigger(spark: SparkSession, folder: str, batches: int = 12, batch_bytes: int = 64 << 20) -> int:
    """How many files a micro-batch takes so that what waits in ``folder`` is read in about ``batches`` of them.

    Every micro-batch runs several jobs and saves its state, however few rows it has. More files than
    ``batch_bytes`` hold are never taken at once, since the state keeps a batch's rows until the next one.
    """
    files, base = open_filesystem(full_path(spark, folder))
    sizes = [info.size for info in files.get_file_info(pafs.FileSelector(base, allow_not_found=True))
             if info.is_file and not info.base_name.startswith(("_", "."))]
    return max(1, min(len(sizes) // batches, batch_bytes * len(sizes) // max(1, sum(sizes))))


def read_ordered_stream(spark: SparkSession, folder: str, schema, files_per_trigger: int = 1,
                        fmt: str = "parquet") -> DataFrame:
    """A file stream over ``folder``, oldest files first, ``files_per_trigger`` files per micro-batch."""
    return (spark.readStream.format(fmt).schema(schema)
            .option("maxFilesPerTrigger", str(files_per_trigger))
            .option("latestFirst", "false")
            .load(folder))


def run_available(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))
