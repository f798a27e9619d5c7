"""Every named query that has reference SQL agrees with DuckDB on the smallest tables and the odd copy."""

import os

import pytest

from tests.oracle import compare, sql_pairs

PAIRS = sql_pairs()


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, tables_root, name):
    fn, sql = PAIRS[name]
    folder = os.path.join(tables_root, "sf0.001")
    assert compare(fn(spark, folder), sql, folder) is None


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql_on_odd_rows(spark, tables_root, name):
    """The odd copy holds nulls, repeated rows and repeated keys."""
    folder = os.path.join(tables_root, "odd")
    if not os.path.exists(os.path.join(folder, "tag_history.parquet")):
        pytest.skip("no odd tables")
    fn, sql = PAIRS[name]
    assert compare(fn(spark, folder), sql, folder) is None
