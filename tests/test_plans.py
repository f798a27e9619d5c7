"""Plan checks: filters and column pruning reach the scan; no sample table goes through one partition."""

import os

import pytest

from tagseries.operators.changes import changes
from tagseries.operators.series import time_slice
from tagseries.plans.exports import range_rows
from tagseries.operators.windows import window_grid
from tagseries.queries import history
from tagseries.sources.tables import load_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def folder(tables_root):
    return os.path.join(tables_root, "sf0.001")


def test_time_slice_is_pushed_to_the_scan(spark, folder):
    df = time_slice(load_table(spark, folder, "tag_history"), "2024-03-10 00:00:00", "2024-03-11 00:00:00")
    plan = _plan(df.select("ts", "tag_name"))
    assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan
    assert "ReadSchema: struct<ts:timestamp_ntz,tag_name:string>" in plan


def test_range_rows_prune_columns_and_push_the_period(spark, folder):
    hist = load_table(spark, folder, "tag_history")
    tags = load_table(spark, folder, "export_tags")
    grid = window_grid(spark, "2024-03-08 00:00:00", "2024-03-09 00:00:00", 3600)
    plan = _plan(range_rows(hist, tags, grid, "2024-03-08 00:00:00", "2024-03-09 00:00:00", 3600))
    assert "quality_detail" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "GreaterThanOrEqual(ts," in plan


@pytest.mark.parametrize("build", [
    lambda spark, f: changes(load_table(spark, f, "tag_history").select("ts", "tag_name", "raw_value")),
    lambda spark, f: history.tag_normalize(spark, f),
    lambda spark, f: history.tag_list_audit(spark, f),
])
def test_no_single_partition_exchange_for_samples(spark, folder, build):
    assert "SinglePartition" not in _plan(build(spark, folder))


def test_window_read_skips_what_lies_between_its_days(spark, folder):
    plan = _plan(history.history_window_read(spark, folder))
    assert "Or(And(GreaterThanOrEqual(ts,2024-03-10T00:00),LessThan(ts,2024-03-11T00:00))" in plan


def test_range_rows_are_reduced_before_any_shuffle_by_file(spark, folder):
    grid = window_grid(spark, "2024-03-08 00:00:00", "2024-03-09 00:00:00", 3600)
    rows = range_rows(load_table(spark, folder, "tag_history"), load_table(spark, folder, "export_tags"), grid,
                      "2024-03-08 00:00:00", "2024-03-09 00:00:00", 3600)
    plan = _plan(rows)
    assert "hashpartitioning(tag_name" in plan and "hashpartitioning(file_name" not in plan
