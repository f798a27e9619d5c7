"""Reading export folders: explicit schema, stamp pruning, unstamped files, subfolders."""

import datetime as dt
import os

import pytest

from tagseries.sources.exports import UnstampedFileError, file_stamps, read_exports

HOUR = dt.timedelta(hours=1)


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


@pytest.fixture()
def folder(scratch):
    # rows half an hour before each stamp, as window files stamped with their end hold
    for h in (1, 2, 3):
        _write(scratch, f"ExportData_202401010{h}0000.csv", f"2024-01-01 0{h - 1}:30:00.000,{h},t\r\n")
    _write(scratch, "ExportData_20240101030000.csv", '2024-01-01 02:30:00.000," 4.5 ","a,b"\r\n')
    _write(os.path.join(scratch, "old"), "ExportData_20240101010000.csv", "2024-01-01 00:10:00.000,9,x\r\n")
    return scratch


def test_read_all_with_names_and_values(spark, folder):
    rows = sorted((r.file_name, r.ts.hour, r.ts.minute, r.value, r.tag) for r in read_exports(spark, folder).collect())
    assert rows == [("ExportData_20240101010000.csv", 0, 30, 1.0, "t"), ("ExportData_20240101020000.csv", 1, 30, 2.0, "t"),
                    ("ExportData_20240101030000.csv", 2, 30, 4.5, "a,b")]


def test_stamp_pruning_loses_the_tail_safe_pruning_keeps_it(spark, folder):
    stamp = read_exports(spark, folder, "2024-01-01 00:00:00", "2024-01-01 01:45:00", HOUR, prune="stamp")
    safe = read_exports(spark, folder, "2024-01-01 00:00:00", "2024-01-01 01:45:00", HOUR, prune="safe")
    assert sorted(r.ts.hour for r in stamp.collect()) == [0]
    assert sorted(r.ts.hour for r in safe.collect()) == [0, 1]


def test_unstamped_files_read_unpruned_or_rejected(spark, folder):
    _write(folder, "notes.csv", "2024-01-01 01:40:00.000,7,n\r\n")
    safe = read_exports(spark, folder, "2024-01-01 00:00:00", "2024-01-01 01:45:00", HOUR, prune="safe")
    assert "notes.csv" in {r.file_name for r in safe.collect()}
    with pytest.raises(UnstampedFileError):
        read_exports(spark, folder, "2024-01-01 00:00:00", "2024-01-01 01:45:00", HOUR, strict=True)
    stamps = {r.file_name: r.stamp for r in file_stamps(spark, folder).collect()}
    assert stamps["notes.csv"] is None and len(stamps) == 4


def _files_read(df) -> int:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName().startswith("AdaptiveSparkPlan"):
        plan = plan.executedPlan()
    stack = [plan]
    while stack:
        node = stack.pop()
        if "Scan" in node.nodeName() and node.metrics().contains("numFiles"):
            return node.metrics().apply("numFiles").value()
        it = node.children().iterator()
        while it.hasNext():
            stack.append(it.next())
    raise AssertionError("no file scan in the plan")


def test_pruned_files_are_never_opened(spark, folder):
    # the only file that can hold 00:00-00:45 is stamped 01:00, after the range: stamp pruning skips it
    df = read_exports(spark, folder, "2024-01-01 00:00:00", "2024-01-01 00:45:00", HOUR, prune="stamp")
    assert _files_read(df) == 0
    df = read_exports(spark, folder, "2024-01-01 00:00:00", "2024-01-01 00:45:00", HOUR, prune="safe")
    assert _files_read(df) == 1
    assert _files_read(read_exports(spark, folder)) == 3
