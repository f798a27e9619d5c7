"""Time-weighted averages and running times of step-wise series.

History that is stored only on change says nothing of a value while it stays:
a plain mean of the samples counts a value by how often it changed, not by how
long it held. Here each sample holds until the tag's next one, and every whole
period it reaches into gets its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagseries.functions.scalars import add_micros, micros_between, ntz, to_number
from tagseries.operators.changes import with_previous
from tagseries.operators.windows import floor_div, to_datetime, width_micros

_EPOCH = "1970-01-01 00:00:00"


def counting_samples(samples: DataFrame, until) -> DataFrame:
    """(tag_name, ts, raw_value) before ``until``, one for each tag and time: that with the greatest text, null lowest."""
    return (samples.where((F.col("ts") < ntz(to_datetime(until))) & F.col("tag_name").isNotNull())
            .groupBy("tag_name", "ts").agg(F.max("raw_value").alias("raw_value")))


def held_values(samples: DataFrame, until) -> DataFrame:
    """(tag_name, held_from, held_to, raw_value): how long each sample's value holds.

    It holds until the tag's next later sample, the last one until ``until``; samples from then on
    don't count. Of samples at the same time the one with the greatest text counts (null lowest).
    No step gathers a tag's history in one task.
    """
    end, single = ntz(to_datetime(until)), counting_samples(samples, until)
    before = with_previous(single, ["ts", "raw_value"], name="before").where("before is not null").select(
        "tag_name", F.col("before.ts").alias("held_from"), F.col("ts").alias("held_to"), "before.raw_value")
    last = single.groupBy("tag_name").agg(F.max(F.struct("ts", "raw_value")).alias("last"))
    return before.union(last.select("tag_name", "last.ts", end, "last.raw_value"))


def stretches(width: int) -> Column:
    """What the time from ``a`` to ``b`` covers of periods of ``width``: (period, until) for the first, for all between, for the last.

    A value that holds through whole periods is alone in them, so they are summed up as one and told apart afterwards:
    the rows to group grow with the samples, not with the time between them.
    """
    first, last = floor_div(F.col("a"), width), floor_div(F.col("b") - 1, width)
    parts = [F.struct(a.alias("period"), b.alias("until")) for a, b in ((first, first), (first + 1, last - 1), (F.greatest(last, first + 1), last))]
    return F.filter(F.array(*parts), lambda part: part["period"] <= part["until"])


def weighted_averages(samples: DataFrame, until, width=3600) -> DataFrame:
    """(tag_name, period_start, known_seconds, avg_value) for every tag and period in which a number holds.

    Periods of ``width`` are counted from midnight. Text and missing values hold nothing until the next sample.
    """
    w, epoch = width_micros(width), ntz(_EPOCH)
    held = held_values(samples, until).withColumn("value", to_number("raw_value")).where("value is not null")
    held = held.select("tag_name", "value", micros_between(epoch, F.col("held_from")).alias("a"), micros_between(epoch, F.col("held_to")).alias("b"))
    spread = held.select("*", F.inline(stretches(w)))
    held_for = F.least("b", (F.col("period") + 1) * w) - F.greatest("a", F.col("period") * w)
    # weights are shares of the period, so that large values don't overflow
    share = F.col("held_for") / F.lit(float(w))
    return (spread.withColumn("held_for", held_for).groupBy("tag_name", "period")
            .agg((F.sum("held_for") / 1e6).alias("known_seconds"), (F.sum(F.col("value") * share) / F.sum(share)).alias("avg_value"),
                 F.max("until").alias("until"))
            .withColumn("period", F.explode(F.sequence("period", "until")))
            .select("tag_name", add_micros(epoch, F.col("period") * w).alias("period_start"), "known_seconds", "avg_value"))


def state_runtimes(samples: DataFrame, until) -> DataFrame:
    """(tag_name, day, state, seconds, starts): how long each tag was in each state, day by day, and how often it entered it.

    A state is a value's text as it stands; null, empty or blank text is none. It is entered by a sample whose
    predecessor, of any day, has another state or none; running on over midnight is no start.
    """
    def state(value) -> Column:
        return F.when(F.trim(value) != "", value)

    day_us, epoch = 86_400_000_000, ntz(_EPOCH)
    held = held_values(samples, until).select("tag_name", state(F.col("raw_value")).alias("state"), micros_between(epoch, F.col("held_from")).alias("a"),
                                              micros_between(epoch, F.col("held_to")).alias("b")).where("state is not null")
    days = held.select("*", F.inline(stretches(day_us))).withColumnRenamed("period", "day")
    times = days.select("tag_name", "day", "state", (F.least("b", (F.col("day") + 1) * day_us) - F.greatest("a", F.col("day") * day_us)).alias("held_for"),
                        F.lit(0).alias("starts"), "until")
    entered = with_previous(counting_samples(samples, until), ["ts", "raw_value"], name="before").where(
        state(F.col("raw_value")).isNotNull() & ~state(F.col("raw_value")).eqNullSafe(state(F.col("before.raw_value"))))
    day = floor_div(micros_between(epoch, F.col("ts")), day_us)
    starts = entered.select("tag_name", day, "raw_value", F.lit(0).cast("long"), F.lit(1), day)
    return (times.union(starts).groupBy("tag_name", "day", "state").agg((F.sum("held_for") / 1e6).alias("seconds"), F.sum("starts").alias("starts"), F.max("until").alias("until"))
            .withColumn("day", F.explode(F.sequence("day", "until")))
            .select("tag_name", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "state", "seconds", "starts"))
