"""Refilling a catalog table that another process left behind."""

import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tagseries.sinks.tables import refill_table

EARLIER_RUN = """
import sys
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
spark.range(7).selectExpr("id", "'old' AS name").write.parquet(sys.argv[1])
"""


@pytest.fixture()
def staging(spark, scratch):
    """The name of a table whose files a process that has ended wrote."""
    subprocess.run([sys.executable, "-c", EARLIER_RUN, f"{scratch}/it's old"], check=True, capture_output=True)
    name = "staging_" + scratch.rpartition("-")[2].lower()
    spark.sql(f"""CREATE TABLE {name} (id BIGINT, name STRING) USING parquet LOCATION "{scratch}/it's old" """)
    return name


def test_refilled_table_holds_only_new_rows(spark, scratch, staging):
    assert spark.table(staging).count() == 7
    new = spark.range(3).select(F.lit("new").alias("name"), "id")
    for _ in range(2):  # a rerun changes nothing
        refill_table(new, staging)
        assert sorted(map(tuple, spark.table(staging).collect())) == [(0, "new"), (1, "new"), (2, "new")]
    refill_table(spark.table(staging).where("id = 1"), staging)  # a table may be refilled from itself
    assert [tuple(r) for r in spark.table(staging).collect()] == [(1, "new")]
    refill_table(new.limit(0), staging)
    assert spark.table(staging).count() == 0 and spark.table(staging).columns == ["id", "name"]
    assert spark.read.parquet(f"{scratch}/it's old").count() == 7


def test_failed_refill_leaves_the_old_rows(spark, staging):
    tables = spark.catalog.listTables()
    with pytest.raises(Exception, match="made up"):
        refill_table(spark.range(3).select("id", F.raise_error(F.lit("made up for the test")).cast("string").alias("name")), staging)
    with pytest.raises(ValueError):
        refill_table(spark.range(3), staging)
    assert spark.table(staging).where("name = 'old'").count() == 7
    assert spark.catalog.listTables() == tables
