"""Queries over numeric scan data (``process_values``) and the formula map (``formula_tags``)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tagseries.functions.scalars import tag_from_formula
from tagseries.operators.series import map_tags, nan_to_null
from tagseries.operators.tags import tag_map_audit as audit_tag_map
from tagseries.plans.exports import export_intervals, interval_file_lines, interval_rows
from tagseries.session import new_run_dir
from tagseries.sources.tables import load_table

IV_START, IV_END = "2024-03-10 00:00:00", "2024-03-11 00:00:00"
IV_WIDTH = _dt.timedelta(minutes=10)
RESUME_START, RESUME_FIRST_NO = "2024-03-10 10:00:00", 60

# DuckDB form of the tag cut from a formula
TAG_SQL = ("CASE WHEN length(rtrim({f})) >= 10 THEN "
           "replace(substring(rtrim({f}), 9, length(rtrim({f})) - 10), '/', '\\') END")


def formula_tag_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every map row with the exported tag name cut out of its formula."""
    m = load_table(spark, folder, "formula_tags")
    return m.select("short_name", "formula", tag_from_formula("formula").alias("tag"))


FORMULA_TAG_NAMES_SQL = f"SELECT short_name, formula, {TAG_SQL.format(f='formula')} AS tag FROM formula_tags"


def tag_map_join(spark: SparkSession, folder: str) -> DataFrame:
    """Scan data renamed through the map rows flagged for export; repeated map rows repeat samples."""
    samples = load_table(spark, folder, "process_values")
    mapped = map_tags(samples, load_table(spark, folder, "formula_tags"))
    return mapped.select("ts", "short_name", "tag", nan_to_null("num_data").alias("value"))


TAG_MAP_JOIN_SQL = f"""
SELECT p.ts, m.short_name, {TAG_SQL.format(f='m.formula')} AS tag,
       CASE WHEN isnan(p.num_data) THEN NULL ELSE p.num_data END AS value
FROM process_values p JOIN formula_tags m ON m.short_name = p.pv_short_name AND m.for_export = 1
"""


def tag_map_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per short name in the map or the scan data: map rows, export rows, unusable formulas, sample rows."""
    return audit_tag_map(load_table(spark, folder, "process_values"), load_table(spark, folder, "formula_tags"))


TAG_MAP_AUDIT_SQL = """
WITH m AS (SELECT short_name, count(*) AS map_rows, count(*) FILTER (WHERE for_export = 1) AS export_rows,
                  count(*) FILTER (WHERE for_export = 1 AND (formula IS NULL OR length(rtrim(formula)) < 10))
                    AS bad_formula_rows
           FROM formula_tags GROUP BY short_name),
     p AS (SELECT pv_short_name AS short_name, count(*) AS sample_rows FROM process_values GROUP BY 1)
SELECT coalesce(m.short_name, p.short_name) AS short_name, coalesce(map_rows, 0) AS map_rows,
       coalesce(export_rows, 0) AS export_rows, coalesce(bad_formula_rows, 0) AS bad_formula_rows,
       coalesce(sample_rows, 0) AS sample_rows
FROM m FULL OUTER JOIN p ON m.short_name = p.short_name
"""


def _interval(spark, folder, start, end, first_no, closed, name):
    res = export_intervals(spark, load_table(spark, folder, "process_values"),
                           load_table(spark, folder, "formula_tags"), start, end, IV_WIDTH,
                           new_run_dir(spark, name), first_no=first_no, closed=closed)
    return res.rows


def interval_export(spark: SparkSession, folder: str) -> DataFrame:
    """Mapped scan data of 2024-03-10 in numbered 10-minute windows, one preamble file per window."""
    return _interval(spark, folder, IV_START, IV_END, 0, "left", "interval_export")


def interval_export_strict(spark: SparkSession, folder: str) -> DataFrame:
    """The interval export with both window bounds strict: samples on a boundary land in no file."""
    return _interval(spark, folder, IV_START, IV_END, 0, "neither", "interval_export_strict")


def interval_export_resume(spark: SparkSession, folder: str) -> DataFrame:
    """A stopped interval export continued from 10:00 with the counter at 60; returns the second run's rows."""
    samples = load_table(spark, folder, "process_values")
    tag_map = load_table(spark, folder, "formula_tags")
    out = new_run_dir(spark, "interval_export_resume")
    first_end = _dt.datetime.fromisoformat(RESUME_START) + IV_WIDTH  # the first run stopped after window 60
    export_intervals(spark, samples, tag_map, IV_START, first_end, IV_WIDTH, out, first_no=0)
    res = export_intervals(spark, samples, tag_map, RESUME_START, IV_END, IV_WIDTH, out, first_no=RESUME_FIRST_NO)
    return res.rows


def _interval_sql(start: str, first_no: int, strict: bool) -> str:
    off = f"epoch_us(p.ts - TIMESTAMP '{start}')"
    extra = f" AND {off} % 600000000 <> 0" if strict else ""
    return f"""
SELECT CAST(floor({off} / 600000000) AS BIGINT) + {first_no} AS window_no,
       'dataset_' || lpad(CAST(CAST(floor({off} / 600000000) AS BIGINT) + {first_no} AS VARCHAR), 8, '0')
         || '.csv' AS file_name,
       {TAG_SQL.format(f='m.formula')} AS tag, p.ts,
       CASE WHEN isnan(p.num_data) THEN NULL ELSE p.num_data END AS value
FROM process_values p JOIN formula_tags m ON m.short_name = p.pv_short_name AND m.for_export = 1
WHERE p.ts >= TIMESTAMP '{start}' AND p.ts < TIMESTAMP '{IV_END}'{extra}
"""


INTERVAL_EXPORT_SQL = _interval_sql(IV_START, 0, False)
INTERVAL_EXPORT_STRICT_SQL = _interval_sql(IV_START, 0, True)
INTERVAL_EXPORT_RESUME_SQL = _interval_sql(RESUME_START, RESUME_FIRST_NO, False)


def preamble_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the interval export's files: two preamble lines, then sorted data lines.

    The files themselves are written in Windows-1252.
    """
    samples = load_table(spark, folder, "process_values")
    tag_map = load_table(spark, folder, "formula_tags")
    export_intervals(spark, samples, tag_map, IV_START, IV_END, IV_WIDTH, new_run_dir(spark, "preamble_files"))
    rows = interval_rows(samples, tag_map, IV_START, IV_END, IV_WIDTH)
    return interval_file_lines(spark, rows, IV_START, IV_END, IV_WIDTH)
