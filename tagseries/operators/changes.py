"""Change-only reduction of sample history.

A tag's history is reduced to its first sample and every sample whose value
differs from the one before it, in (ts, value nulls first) order, comparing
values exactly and null-safely. This is what a historian's delta retrieval
returns; here it runs on raw tables.

Scale: one tag can hold a third of all rows, so the history is never grouped
by tag alone. Rows are shuffled once by (tag, time bucket); one window pass
gives every row the row before it in its bucket and the bucket's last value.
Only the first row of each bucket (one row per tag and bucket, a small side)
goes through a second window per tag, which hands it the last value of the
tag's previous non-empty bucket.

When the reduction restarts in every export window (each window fetched by
its own request), the window itself is the bucket and no cross-bucket check
is made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagseries.operators.windows import floor_div, micros_between, ntz, width_micros

DEFAULT_BUCKET_SECONDS = 3600
_EPOCH = "1970-01-01 00:00:00"


def _order(ts: str, value: str) -> list[Column]:
    return [F.col(ts).asc(), F.col(value).asc_nulls_first()]


def changes(samples: DataFrame, tag: str = "tag_name", ts: str = "ts", value: str = "raw_value",
            per: str | list[str] | None = None, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Keep each tag's first sample and every sample whose ``value`` differs from the previous one.

    ``per``: column(s) after which the reduction restarts (e.g. ``window_no``);
    each (tag, per) group is reduced on its own. Without ``per`` the whole
    history of a tag is one sequence, processed in buckets of
    ``bucket_seconds`` with an exact check across bucket edges. Exact repeats
    are dropped; applying the reduction to its own output changes nothing.
    Output has the input's columns.
    """
    cols = samples.columns
    if per is not None:
        keys = [tag] + ([per] if isinstance(per, str) else list(per))
        w = Window.partitionBy(*keys).orderBy(*_order(ts, value))
        prev = F.lag(F.struct(F.col(value).alias("v")), 1).over(w)
        keep = prev.isNull() | ~prev["v"].eqNullSafe(F.col(value))
        return samples.withColumn("_chg_keep", keep).where("_chg_keep").select(*cols)

    with_prev = with_previous(samples, [value], tag=tag, ts=ts, order=_order(ts, value),
                              bucket_seconds=bucket_seconds, name="_chg_prev")
    keep = F.col("_chg_prev").isNull() | ~F.col("_chg_prev")[value].eqNullSafe(F.col(value))
    return with_prev.where(keep).select(*cols)


def with_previous(samples: DataFrame, carry: list[str], tag: str = "tag_name", ts: str = "ts",
                  order: list[Column] | None = None, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                  name: str = "previous") -> DataFrame:
    """Add ``name``: the ``carry`` columns (a struct) of the row before, in each tag's whole history.

    Rows are ordered by ``order`` (default: ``ts``); the tag's first row gets
    null. The history is shuffled once by (tag, time bucket); one window pass
    gives every row the row before it in its bucket and the bucket's last
    row. Only the first row of each bucket (one row per tag and bucket)
    goes through a second window per tag, which hands it the last row of the
    tag's previous non-empty bucket. A hot tag is spread over its buckets.
    """
    cols = samples.columns
    order = order or [F.col(ts).asc()]
    bucket_us = width_micros(bucket_seconds)
    # one explicit struct column, so both branches below share an identical shuffle (reused, not repeated)
    bucketed = samples.select(
        *cols,
        floor_div(micros_between(ntz(_EPOCH), F.col(ts)), bucket_us).alias("_seq_bucket"),
        F.struct(*[F.col(c) for c in carry]).alias("_seq_v"),
    )
    w = Window.partitionBy(tag, "_seq_bucket").orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    scanned = bucketed.select(
        *cols, "_seq_bucket",
        F.lag(F.col("_seq_v"), 1).over(w).alias("_seq_prev"),
        F.last(F.col("_seq_v")).over(whole).alias("_seq_last"),
    )
    inner = scanned.where(F.col("_seq_prev").isNotNull()).select(*cols, F.col("_seq_prev").alias(name))
    before = F.lag(F.col("_seq_last"), 1).over(Window.partitionBy(tag).orderBy("_seq_bucket"))
    firsts = scanned.where(F.col("_seq_prev").isNull()).select(*cols, before.alias(name))
    return inner.unionByName(firsts)


def sampling_gaps(samples: DataFrame, min_gap_seconds: float, tag: str = "tag_name", ts: str = "ts",
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each stretch longer than ``min_gap_seconds`` between two consecutive samples of a tag.

    Returns (``tag``, gap_start, gap_end, gap_seconds): gap_start is the
    sample before the gap, gap_end the sample that ends it. Rows without a
    tag or a time are not part of any sequence. Samples sharing a time count
    as one; a gap that spans empty time buckets is still found once, whole,
    because the previous row comes from the tag's whole history.
    """
    timed = samples.where(F.col(tag).isNotNull() & F.col(ts).isNotNull()).select(tag, ts)
    with_prev = with_previous(timed, [ts], tag=tag, ts=ts, bucket_seconds=bucket_seconds, name="_gap_prev")
    micros = micros_between(F.col("_gap_prev")[ts], F.col(ts))
    return with_prev.where(micros > F.lit(int(round(min_gap_seconds * 1_000_000)))).select(
        tag, F.col("_gap_prev")[ts].alias("gap_start"), F.col(ts).alias("gap_end"),
        (micros / F.lit(1_000_000.0)).alias("gap_seconds"))
