"""Time-weighted averages against a plain computation: a hot tag, gaps of many hours, and odd values."""

import datetime as dt
import math
import os
import random
from collections import defaultdict

from tagseries.operators.averages import stretches, weighted_averages
from tagseries.operators.series import normalize
from tagseries.queries.history import HOURLY_AVERAGES_UP_TO_ROUNDING_SQL, tag_hourly_averages
from tests.oracle import duck

DAY, END = dt.datetime(2024, 3, 10), dt.datetime(2024, 3, 14)


def test_averages_equal_a_plain_computation(spark):
    rng = random.Random(4)
    rows = [(DAY + dt.timedelta(seconds=rng.randrange(90_000)), "hot", str(rng.randrange(50))) for _ in range(5000)]
    rows += [(DAY + dt.timedelta(hours=h, minutes=7), tag, value) for tag, values in {
        "gaps": ["1", "3", "text", "5e0"], "null": [None, "2"], "big": ["1.5e308", "1.7e308"]}.items() for h, value in zip((0, 30, 41, 70), values)]
    rows += [rows[-1], (END, "gaps", "9"), (DAY, "tie", "1"), (DAY, "tie", "2"), (DAY, "tie", None), (None, "tie", "3")]
    series = defaultdict(dict)
    for ts, tag, value in rows:
        if ts and ts < END:
            series[tag][ts] = max(series[tag].get(ts) or "", value or "")
    expected = defaultdict(list)
    for tag, points in series.items():
        times = sorted(points)
        for a, b in zip(times, [*times[1:], END]):
            while a < b and points[times[0]] is not None:
                text = points[max(t for t in times if t <= a)] if tag != "hot" else points[a] if a in points else text
                hour = a.replace(minute=0, second=0)
                stop = min(b, hour + dt.timedelta(hours=1))
                if text.replace(".", "").replace("e", "").isdigit():
                    expected[tag, hour].append((float(text), (stop - a).total_seconds()))
                a = stop
    samples = spark.createDataFrame(rows, "ts timestamp_ntz, tag_name string, raw_value string")
    found = {(r["tag_name"], r["period_start"]): (r["known_seconds"], r["avg_value"]) for r in weighted_averages(samples, END).collect()}
    assert set(found) == set(expected)
    for key, parts in expected.items():
        known = sum(s for _, s in parts)
        assert math.isclose(found[key][0], known) and math.isclose(found[key][1], sum(v * (s / known) for v, s in parts), rel_tol=1e-12)


def test_hourly_averages_agree_with_sql(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.001")
    rows = tag_hourly_averages(spark, folder).toPandas()
    both = rows.merge(duck(folder, HOURLY_AVERAGES_UP_TO_ROUNDING_SQL), on=["tag_name", "hour_start"], how="outer", indicator=True)
    assert len(rows) and (both["_merge"] == "both").all()
    for name in ("known_seconds", "avg_value"):
        assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(both[f"{name}_x"], both[f"{name}_y"]))


def test_ranges_wider_than_the_largest_double_are_scaled(spark):
    rows = spark.createDataFrame([("a", v) for v in (-1.5e308, 0.0, 1.5e308, None)], "tag string, value double")
    assert [r["normalized"] for r in normalize(rows).orderBy("value").collect()] == [None, 0.0, 0.5, 1.0]


def test_a_long_hold_is_three_rows(spark):
    """A value that holds for years is not spread over its hours before they are grouped."""
    rows = spark.createDataFrame([(5, 10), (5, 11), (10, 30), (5, 100_003), (-15, -3)], "a long, b long")
    found = [[tuple(part) for part in r["parts"]] for r in rows.select(stretches(10).alias("parts")).collect()]
    assert found == [[(0, 0)], [(0, 0), (1, 1)], [(1, 1), (2, 2)], [(0, 0), (1, 9999), (10_000, 10_000)], [(-2, -2), (-1, -1)]]
