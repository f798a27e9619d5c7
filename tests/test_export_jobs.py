"""Export jobs: resumability, log after files, backfill walk, interval resume."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tagseries.plans.exports import export_backfill, export_intervals, export_range
from tagseries.sinks.tables import seed_log

HOUR = dt.timedelta(hours=1)
LOG_SCHEMA = "export_type string, start_time timestamp_ntz, end_time timestamp_ntz"


def _history(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [(base + dt.timedelta(minutes=m), "A", v) for m, v in [(5, "1"), (20, "1"), (70, "2"), (130, "x"),
                                                                  (150, "3")]]
    rows.append((base + dt.timedelta(minutes=30), "B", "7"))
    return spark.createDataFrame(rows, "ts timestamp_ntz, tag_name string, raw_value string")


def _tags(spark):
    return spark.createDataFrame([("A", None), ("A", "again"), (None, None)], "tag_name string, note string")


def _log(spark, path, rows=()):
    seed_log(spark.createDataFrame(list(rows), LOG_SCHEMA), path)


def test_rerun_exports_nothing_and_files_match(spark, scratch):
    log = f"{scratch}/log"
    _log(spark, log)
    first = export_range(spark, _history(spark), _tags(spark), log, "2024-01-01 00:00:00", "2024-01-01 03:00:00",
                         HOUR, f"{scratch}/files", "csv")
    got = sorted(((r.ts.hour, r.ts.minute, r.value) for r in first.rows.collect()), key=str)
    assert got == sorted([(0, 5, 1.0), (1, 10, 2.0), (2, 10, None), (2, 30, 3.0)], key=str)
    assert len(os.listdir(f"{scratch}/files")) == 3
    assert spark.read.parquet(log).count() == 3
    second = export_range(spark, _history(spark), _tags(spark), log, "2024-01-01 00:00:00", "2024-01-01 03:00:00",
                          HOUR, f"{scratch}/files", "csv")
    assert second.rows.count() == 0 and second.windows.count() == 0
    assert spark.read.parquet(log).count() == 3


def test_failed_write_logs_nothing(spark, scratch):
    log = f"{scratch}/log"
    _log(spark, log)
    blocker = f"{scratch}/blocked"
    open(blocker, "w").close()  # a file where the export folder should be
    with pytest.raises(Exception):
        export_range(spark, _history(spark), _tags(spark), log, "2024-01-01 00:00:00", "2024-01-01 01:00:00", HOUR,
                     blocker, "csv")
    assert spark.read.parquet(log).count() == 0
    again = export_range(spark, _history(spark), _tags(spark), log, "2024-01-01 00:00:00", "2024-01-01 01:00:00",
                         HOUR, f"{scratch}/files", "csv")
    assert again.windows.count() == 1 and spark.read.parquet(log).count() == 1


def test_backfill_walks_back_and_multiplies_listed_tags(spark, scratch):
    log = f"{scratch}/log"
    _log(spark, log, [("csv", dt.datetime(2024, 1, 1, 3), dt.datetime(2024, 1, 1, 4))])
    res = export_backfill(spark, _history(spark), _tags(spark), log, HOUR, "2024-02-01 00:00:00",
                          f"{scratch}/files", "csv", runs=3)
    got = sorted((r.run_no, r.ts.hour, r.ts.minute, r.raw_value) for r in res.rows.collect())
    # A is listed twice, so every kept row appears twice; B is unlisted
    assert got == sorted([(3, 0, 5, "1")] * 2 + [(2, 1, 10, "2")] * 2 + [(1, 2, 10, "x"), (1, 2, 30, "3")] * 2)
    starts = sorted(r.start_time.hour for r in spark.read.parquet(log).collect())
    assert starts == [0, 1, 2, 3]
    names = sorted(os.listdir(f"{scratch}/files"))
    assert names == ["ExportData_20240101010000.csv", "ExportData_20240101020000.csv", "ExportData_20240101030000.csv"]


def test_interval_resume_rewrites_the_stopped_window_identically(spark, scratch):
    base = dt.datetime(2024, 1, 1)
    samples = spark.createDataFrame([(base + dt.timedelta(minutes=m), "s1", float(m)) for m in range(0, 60, 3)],
                                    "ts timestamp_ntz, pv_short_name string, num_data double")
    tag_map = spark.createDataFrame([("s1", "HISTAG('A/B/PV')", 1)], "short_name string, formula string, for_export int")
    full = f"{scratch}/full"
    parts = f"{scratch}/parts"
    ten = dt.timedelta(minutes=10)
    export_intervals(spark, samples, tag_map, base, base + HOUR, ten, full)
    export_intervals(spark, samples, tag_map, base, base + 3 * ten, ten, parts)
    export_intervals(spark, samples, tag_map, base + 2 * ten, base + HOUR, ten, parts, first_no=2)
    assert sorted(os.listdir(full)) == sorted(os.listdir(parts))
    for name in os.listdir(full):
        assert open(f"{full}/{name}", "rb").read() == open(f"{parts}/{name}", "rb").read()


def test_staging_table_is_replaced_only_when_this_run_made_it(spark, scratch):
    from tagseries.sinks.tables import ForeignTableError, overwrite_table

    path = f"{scratch}/staging"
    overwrite_table(spark.range(3), path)
    overwrite_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 5
    foreign = f"{scratch}/foreign"
    spark.range(1).write.parquet(foreign)
    with pytest.raises(ForeignTableError):
        overwrite_table(spark.range(2), foreign)


def test_first_run_without_a_log(spark, scratch):
    log = f"{scratch}/new_log"
    res = export_range(spark, _history(spark), _tags(spark), log, "2024-01-01 00:00:00", "2024-01-01 02:00:00",
                       HOUR, f"{scratch}/files", "csv")
    assert res.windows.count() == 2 and spark.read.parquet(log).count() == 2


def test_staging_table_of_an_earlier_run_is_refilled_on_request(spark, scratch):
    from tagseries.sinks.tables import overwrite_table

    path = f"{scratch}/earlier"
    spark.range(1).write.parquet(path)
    overwrite_table(spark.range(4), path, replace=True)
    assert spark.read.parquet(path).count() == 4


def test_returned_rows_are_those_in_the_files(spark, scratch):
    source = f"{scratch}/history"
    _history(spark).write.parquet(source)
    res = export_range(spark, spark.read.parquet(source), _tags(spark), f"{scratch}/log", "2024-01-01 00:00:00",
                       "2024-01-01 03:00:00", HOUR, f"{scratch}/files", "csv")
    _history(spark).withColumn("raw_value", F.lit("late")).write.mode("overwrite").parquet(source)
    lines = [line for name in os.listdir(f"{scratch}/files") for line in open(f"{scratch}/files/{name}")]
    assert res.rows.count() == len(lines) == 4 and not any(r.value is None and r.ts.hour == 0 for r in res.rows.collect())
