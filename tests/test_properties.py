"""Property tests on small generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagseries.operators.changes import changes
from tagseries.operators.series import normalize
from tagseries.operators.windows import assign_windows, window_grid

BASE = dt.datetime(2024, 1, 1)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

minutes = st.lists(st.integers(min_value=-30, max_value=400), min_size=1, max_size=40)


@SLOW
@given(minutes, st.integers(min_value=1, max_value=90), st.integers(min_value=1, max_value=300))
def test_half_open_windows_partition_the_range(spark, offsets, width_min, span_min):
    rows = [(BASE + dt.timedelta(minutes=m, seconds=s % 7),) for s, m in enumerate(offsets)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    end = BASE + dt.timedelta(minutes=span_min)
    width = dt.timedelta(minutes=width_min)
    placed = assign_windows(df, BASE, end, width).join(window_grid(spark, BASE, end, width, clip=False)
                                                       .select("window_no", F.col("window_end").alias("we")),
                                                       "window_no")
    got = placed.where((F.col("ts") >= F.col("window_start")) & (F.col("ts") < F.col("we"))).count()
    n = -(-span_min // width_min)
    want = sum(1 for (t,) in rows if BASE <= t < BASE + n * width)
    assert got == want == placed.count()


values = st.lists(st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)), min_size=1,
                  max_size=30)


@SLOW
@given(values, st.integers(min_value=1, max_value=3))
def test_normalised_values_lie_in_unit_interval(spark, vals, tags):
    rows = [(f"t{i % tags}", v) for i, v in enumerate(vals)]
    out = normalize(spark.createDataFrame(rows, "tag string, value double")).collect()
    assert len(out) == len(rows)
    for r in out:
        assert r.normalized is None or -1e-12 <= r.normalized <= 1 + 1e-12
        if r.value is None:
            assert r.normalized is None


@SLOW
@given(st.lists(st.tuples(st.integers(0, 300), st.sampled_from(["a", "b"]), st.sampled_from(["1", "2", None])),
                min_size=1, max_size=40))
def test_change_only_is_idempotent_and_keeps_each_first_row(spark, items):
    rows = [(BASE + dt.timedelta(minutes=m), t, v) for m, t, v in items]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, tag_name string, raw_value string")
    once = changes(df, bucket_seconds=1800)
    again = changes(once, bucket_seconds=600)
    a = sorted(map(tuple, once.collect()), key=str)
    assert a == sorted(map(tuple, again.collect()), key=str)
    firsts = {t: min((r for r in rows if r[1] == t), key=lambda r: (r[0], r[2] is not None, r[2] or ""))
              for t in {r[1] for r in rows}}
    assert all(f in a for f in firsts.values())
