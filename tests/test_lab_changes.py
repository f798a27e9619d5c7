"""Extracts of changed laboratory results: what counts as a change, the files, and the next run's comparison."""

import os

from tagseries.plans.lab import extract_result_changes

SCHEMA = "dataitem_id long, entered_text string, numeric_value double"


def test_only_changes_are_extracted_and_today_is_kept(spark, scratch):
    nan = float("nan")
    monday = spark.createDataFrame([(1, "a", nan), (2, None, None), (3, "x", 1.0), (4, 'say "hi"', 2.0)], SCHEMA)
    tuesday = spark.createDataFrame([(1, "a", nan), (2, "", None), (3, "X", None), (5, None, None)], SCHEMA)
    first = extract_result_changes(monday, None, f"{scratch}/monday", f"{scratch}/files1", "2024-03-04")
    assert sorted((r["dataitem_id"], r["change"], r["changed_columns"]) for r in first.collect()) == [(i, "new", None) for i in (1, 2, 3, 4)]
    second = extract_result_changes(tuesday, spark.read.parquet(f"{scratch}/monday"), f"{scratch}/tuesday", f"{scratch}/files2", "2024-03-05")
    assert sorted(map(tuple, second.collect())) == [(2, "changed", "entered_text", "", None), (3, "changed", "entered_text,numeric_value", "X", None),
                                                    (4, "deleted", None, 'say "hi"', 2.0), (5, "new", None, None, None)]
    assert os.listdir(f"{scratch}/files2") == ["050324_lab_result_changes_1.csv"]
    lines = open(f"{scratch}/files2/050324_lab_result_changes_1.csv", encoding="utf-8", newline="").read().split("\r\n")
    assert lines[0] == "dataitem_id,change,changed_columns,entered_text,numeric_value" and lines[2].startswith('3,changed,"entered_text,numeric_value",X,')
    assert lines[3].startswith('4,deleted,,"say ""hi""",2') and len(lines) == 6
    same = extract_result_changes(tuesday, spark.read.parquet(f"{scratch}/tuesday"), f"{scratch}/wednesday", f"{scratch}/files3", "2024-03-06")
    assert same.count() == 0
