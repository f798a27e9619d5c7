"""As-of joins and running times against plain computations: a hot tag, long gaps, ties, nulls and repeats."""

import datetime as dt
import random
from collections import defaultdict

from tagseries.operators.asof import latest_before
from tagseries.operators.averages import state_runtimes

START, END = dt.datetime(2024, 3, 10), dt.datetime(2024, 3, 14)
SCHEMA = "tag_name string, ts timestamp_ntz, raw_value string"


def _samples(values):
    rng = random.Random(7)
    rows = [("hot", START + dt.timedelta(seconds=rng.randrange(200_000)), rng.choice(values)) for _ in range(3000)]
    rows += [("rare", START + dt.timedelta(hours=h), v) for h, v in ((1, "ON"), (1, "OFF"), (1, None), (70, None), (80, "ON"), (95, "ON"))]
    return rows + rows[:50] + [("rare", None, "ON"), (None, START, "ON"), ("late", END, "ON")]


def test_latest_sample_before_each_time(spark):
    rows, rng = _samples(["ON", "OFF", "", None]), random.Random(8)
    asked = [(i, rng.choice(["hot", "rare", "rare", "unknown", None]), rng.choice([None, *[START + dt.timedelta(minutes=rng.randrange(-60, 7000))] * 9])) for i in range(400)]
    asked += [(1000, "rare", START + dt.timedelta(hours=1)), (1000, "rare", START + dt.timedelta(hours=1))]

    def latest(tag, at):
        seen = [(ts, value is not None, value or "", value) for t, ts, value in rows if t is not None and t == tag and ts and at and ts <= at]
        return (max(seen)[0], max(seen)[3]) if seen else None

    found = latest_before(spark.createDataFrame(asked, "seen int, tag_name string, at timestamp_ntz"), spark.createDataFrame(rows, SCHEMA), "at").collect()
    key = repr
    assert sorted(((r["seen"], r["tag_name"], r["at"], r["latest"] and tuple(r["latest"])) for r in found), key=key) == sorted(((*a, latest(a[1], a[2])) for a in asked), key=key)


def test_running_times_and_starts(spark):
    rows = _samples(["ON", "ON", "off", "  ", None])
    points = defaultdict(dict)
    for tag, ts, value in rows:
        if tag and ts and ts < END:
            points[tag][ts] = max(points[tag].get(ts, ""), value or "")
    expected = defaultdict(lambda: [0.0, 0])
    for tag, series in points.items():
        times, previous = sorted(series), None
        for a, b in zip(times, [*times[1:], END]):
            state = series[a] if series[a].strip(" ") else None
            if state and state != previous:
                expected[tag, a.date(), state][1] += 1
            previous = state
            while state and a < b:
                midnight = dt.datetime.combine(a.date() + dt.timedelta(days=1), dt.time())
                expected[tag, a.date(), state][0] += (min(b, midnight) - a).total_seconds()
                a = min(b, midnight)
    found = state_runtimes(spark.createDataFrame(rows, SCHEMA), END).collect()
    assert {(r["tag_name"], r["day"], r["state"]): [r["seconds"], r["starts"]] for r in found} == dict(expected) and len(found) == len(expected)
