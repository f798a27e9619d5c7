"""Queries over controller-block sheet rows and the block-type lookup sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagseries.operators.tables import flagged
from tagseries.plans.sheets import import_list, join_sheets, sheet_manifest, sheet_rows
from tagseries.session import new_run_dir
from tagseries.sources.tables import load_table

JOINED_COLUMNS = ["workbook", "sheet", "row_no", "block_name", "block_type", "ocm_possible", "description_x",
                  "plc_address", "type_code", "tag_suffix", "data_type", "description_y"]


def flagged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows whose flag column (OCM possible) equals 1."""
    return flagged(load_table(spark, folder, "block_rows"), "ocm_possible")


FLAGGED_ROWS_SQL = "SELECT * FROM block_rows WHERE ocm_possible = 1"


def sheet_lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """All sheet rows joined many-to-many to the lookup sheet; missing keys match each other."""
    return sheet_rows(load_table(spark, folder, "block_rows"), load_table(spark, folder, "block_types"), flag=None)


def _join_sql(where: str) -> str:
    return f"""
SELECT b.workbook, b.sheet, b.row_no, b.block_name, b.block_type, b.ocm_possible, b.description AS description_x,
       b.plc_address, t.type_code, t.tag_suffix, t.data_type, t.description AS description_y
FROM block_rows b JOIN block_types t ON b.block_type IS NOT DISTINCT FROM t.type_code {where}"""


SHEET_LOOKUP_JOIN_SQL = _join_sql("")
SHEET_JOIN_SQL = _join_sql("WHERE b.ocm_possible = 1")


def sheet_join(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged rows of every sheet joined to the lookup, written as one workbook per input sheet."""
    joined, _ = join_sheets(load_table(spark, folder, "block_rows"), load_table(spark, folder, "block_types"),
                            new_run_dir(spark, "sheet_join"))
    return joined.select(*JOINED_COLUMNS)


def sheet_join_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The workbook files the sheet join writes, one per input sheet, with their row counts."""
    rows = load_table(spark, folder, "block_rows")
    joined, _ = join_sheets(rows, load_table(spark, folder, "block_types"), new_run_dir(spark, "sheet_join"))
    return sheet_manifest(rows, joined)


SHEET_JOIN_MANIFEST_SQL = f"""
WITH s AS (SELECT DISTINCT workbook, sheet FROM block_rows),
     c AS (SELECT workbook, sheet, count(*) AS n FROM ({SHEET_JOIN_SQL}) GROUP BY workbook, sheet)
SELECT s.workbook, s.sheet, regexp_replace(s.workbook, '\\.xlsx$', '') || '/' || s.sheet || '.xlsx' AS file_name,
       coalesce(c.n, 0) AS row_count
FROM s LEFT JOIN c ON s.workbook = c.workbook AND s.sheet = c.sheet
"""


def tag_import_list(spark: SparkSession, folder: str) -> DataFrame:
    """The tags to create for all flagged blocks; pairs without a tag name are written beside the run's other files."""
    tags, unnamed = import_list(load_table(spark, folder, "block_rows"), load_table(spark, folder, "block_types"))
    unnamed.write.parquet(f"{new_run_dir(spark, 'tag_import')}/unnamed")
    return tags


TAG_IMPORT_LIST_SQL = """
WITH p AS (SELECT b.block_name || '.' || t.tag_suffix AS tag_name, t.data_type, b.workbook, b.sheet, b.row_no
           FROM block_rows b JOIN block_types t ON b.block_type IS NOT DISTINCT FROM t.type_code
           WHERE b.ocm_possible = 1 AND b.block_name <> '' AND t.tag_suffix <> '')
SELECT tag_name, CASE WHEN count(DISTINCT data_type) = 1 THEN min(data_type) END AS data_type, count(DISTINCT data_type) AS type_count,
       count(DISTINCT (workbook, sheet, row_no)) AS block_count
FROM p GROUP BY tag_name
"""
