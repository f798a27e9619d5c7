"""Gapless global row numbers without funnelling a table through one task.

``row_number()`` over an unpartitioned window sorts the whole table in a
single task. Here the table is range-partitioned and sorted in parallel, the
sorted result is checkpointed to the shared folder so its sampled bounds and
row placement stay fixed, each partition's row count is taken, and a running
offset per partition (one row per partition, a proven small side) is
broadcast back. Rows then get ``offset + position in partition + 1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagseries.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id: partition index << 33 | position


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_ordinal(df: DataFrame, order_by: list[Column], name: str = "row_no",
                 num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order_by`` order across the whole table.

    ``order_by`` should break ties down to interchangeable rows so the
    numbering repeats from run to run.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = _partitions(df, num_partitions)
    placed = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_ord_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_ord_mid"), _LOCAL_BITS).alias("_ord_part")
    counts = placed.groupBy(part).agg(F.count(F.lit(1)).alias("_ord_n"))
    offsets = counts.select(
        "_ord_part",
        F.coalesce(
            F.sum("_ord_n").over(Window.orderBy("_ord_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_ord_offset"),
    )
    local = F.col("_ord_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    numbered = placed.join(F.broadcast(offsets), F.shiftright(F.col("_ord_mid"), _LOCAL_BITS) == F.col("_ord_part"))
    return numbered.withColumn(name, (F.col("_ord_offset") + local + 1).cast("long")).drop(
        "_ord_mid", "_ord_part", "_ord_offset"
    )


def chunk_of(row_no, size: int) -> Column:
    """1-based chunk number of a 1-based row number for chunks of ``size`` rows."""
    c = F.col(row_no) if isinstance(row_no, str) else row_no
    return (F.floor((c - 1) / F.lit(size)) + 1).cast("long")
