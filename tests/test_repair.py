"""Repair of exported windows: which files are written again."""

import datetime as dt
import os

from tagseries.plans.exports import export_range
from tagseries.plans.repair import repair_range

DAY, HOUR = dt.datetime(2024, 3, 10), dt.timedelta(hours=1)


def test_only_missing_and_outdated_files_are_written_again(spark, scratch):
    rows = [(DAY + dt.timedelta(minutes=30 * i), tag, str(i // 3)) for i in range(12) for tag in ("a", 'b "x", y', "line\nbreak")]
    samples = spark.createDataFrame(rows, "ts timestamp_ntz, tag_name string, raw_value string")
    tags = samples.select("tag_name").distinct()
    span = (DAY, DAY + 8 * HOUR, HOUR, f"{scratch}/files", "T")
    early = samples.where("not (ts = timestamp_ntz'2024-03-10 02:00:00' and tag_name = 'a')")
    export_range(spark, early, tags, f"{scratch}/log", *span)
    files = f"{scratch}/files"
    names = sorted(f for f in os.listdir(files) if f.endswith(".csv"))
    assert len(names) == 8
    os.remove(f"{files}/{names[4]}")  # written by this test
    os.remove(f"{files}/{names[7]}")  # an empty one
    before = {f: os.stat(f"{files}/{f}").st_mtime_ns for f in names if os.path.exists(f"{files}/{f}")}
    repaired = repair_range(spark, samples, tags, f"{scratch}/log", *span)
    again = sorted(r["file_name"] for r in repaired.manifest.collect())
    assert again == [names[2], names[4], names[7]]
    assert {r["file_name"] for r in repaired.rows.collect()} == {names[2], names[4]}
    assert all(os.stat(f"{files}/{f}").st_mtime_ns == t for f, t in before.items() if f not in again)
    assert spark.read.parquet(f"{scratch}/log").count() == 8
    assert repair_range(spark, samples, tags, f"{scratch}/log", *span).manifest.count() == 0
