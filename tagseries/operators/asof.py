"""As-of join: for each question, the latest sample of its series at or before a time.

Series can be long and one can hold most samples, so neither side is grouped by
series alone. Questions and samples meet per (series, time bucket); a question
with no sample before it in its bucket takes the last one of the buckets before,
which come from one row per series and bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagseries.functions.scalars import micros_between, ntz
from tagseries.operators.windows import floor_div, width_micros

_EPOCH = "1970-01-01 00:00:00"


def latest_before(asked: DataFrame, samples: DataFrame, at: str, tag: str = "tag_name", ts: str = "ts", name: str = "latest",
                  bucket_seconds: int = 6 * 3600) -> DataFrame:
    """``asked`` with ``name``: the latest of its ``tag``'s ``samples`` whose ``ts`` is at or before ``at``, as a struct that starts with ``ts``.

    Null where there is none, or where ``at`` or ``tag`` is null; no row of ``asked`` is lost. Of
    samples with the same time the one with the greatest other columns counts, nulls lowest.
    """
    seen = F.struct(ts, *(c for c in samples.columns if c not in (tag, ts)))
    known = samples.where(F.col(ts).isNotNull() & F.col(tag).isNotNull())
    row = F.struct(*asked.columns)
    open_rows = asked.where(F.col(at).isNotNull() & F.col(tag).isNotNull())
    points = known.select(F.col(tag).alias("tag"), F.col(ts).alias("at"), seen.alias("seen"))
    rows = points.unionByName(open_rows.select(F.col(tag).alias("tag"), F.col(at).alias("at"), row.alias("row")), allowMissingColumns=True)
    rows = rows.withColumn("bucket", floor_div(micros_between(ntz(_EPOCH), F.col("at")), width_micros(bucket_seconds)))
    order = Window.partitionBy("tag", "bucket").orderBy("at", F.col("row").isNotNull(), "seen")
    found = rows.withColumn("inside", F.last("seen", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))).where("row IS NOT NULL")
    earlier = Window.partitionBy("tag").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("tag", "bucket").agg(F.max("seen").alias("seen")).select("tag", "bucket", F.last("seen", ignorenulls=True).over(earlier).alias("before"))
    answered = found.select("tag", "bucket", "row", "inside").join(carried, ["tag", "bucket"]).select("row.*", F.coalesce("inside", "before").alias(name))
    without = asked.where(F.col(at).isNull() | F.col(tag).isNull())
    return answered.unionByName(without, allowMissingColumns=True)
