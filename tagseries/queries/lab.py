"""Queries over the laboratory tables: scoped extracts cut into numbered chunks."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagseries.operators.tables import number_chunks
from tagseries.plans.lab import CHUNK_SIZE, chunk_lines, extract_report, lab_specs, lost_samples, numbered_extract, process_conditions, write_chunks
from tagseries.session import new_run_dir
from tagseries.sources.tables import load_table

DEPARTMENT = "Anode Paste"
PREFIX = "S"
RUN_DATE = "2024-04-02"


def _specs(spark, folder):
    return lab_specs(load_table(spark, folder, "lab_requests"), load_table(spark, folder, "lab_samples"),
                     load_table(spark, folder, "lab_data_items"), load_table(spark, folder, "lab_child_samples"),
                     DEPARTMENT, PREFIX)


def _extract(spark, folder, table_name) -> DataFrame:
    spec = next(s for s in _specs(spark, folder) if s.table_name == table_name)
    numbered = numbered_extract(spec, CHUNK_SIZE, RUN_DATE)
    write_chunks(numbered, spec.columns, new_run_dir(spark, table_name))
    return numbered


def lab_request_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The department's requests in creation order, numbered and cut into 5,000-row chunk files."""
    return _extract(spark, folder, "lab_requests")


def lab_sample_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The department's samples with the standard id prefix, in creation order, in 5,000-row chunks."""
    return _extract(spark, folder, "lab_samples")


def lab_data_item_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Results of the department's scoped samples in their own creation order, in 5,000-row chunks."""
    return _extract(spark, folder, "lab_data_items")


def lab_child_sample_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Child samples of scoped samples ordered by the parent's creation time, in 5,000-row chunks."""
    return _extract(spark, folder, "lab_child_samples")


def lab_extract(spark: SparkSession, folder: str) -> DataFrame:
    """All four extracts written as chunk files; one report row per file written.

    The four tables are independent, so their Spark jobs are submitted
    concurrently from separate threads and share the cluster.
    """
    out = new_run_dir(spark, "lab_extract")

    def run(spec):
        numbered = numbered_extract(spec, CHUNK_SIZE, RUN_DATE)
        return extract_report(spec, write_chunks(numbered, spec.columns, out))

    with ThreadPoolExecutor(max_workers=4) as pool:
        reports = list(pool.map(run, _specs(spark, folder)))
    result = reports[0]
    for report in reports[1:]:
        result = result.unionByName(report)
    return result


def lab_chunk_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The exact lines of the request chunk files: header in file 1 only, standard CSV quoting."""
    spec = next(s for s in _specs(spark, folder) if s.table_name == "lab_requests")
    numbered = numbered_extract(spec, CHUNK_SIZE, RUN_DATE)
    write_chunks(numbered, spec.columns, new_run_dir(spark, "lab_chunk_lines"))
    return chunk_lines(numbered, spec.columns, CHUNK_SIZE).select("file_name", "line_no", "line")


def chunk_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Every result row numbered in creation order (nulls last, then id) with its 5,000-row chunk."""
    items = load_table(spark, folder, "lab_data_items").select("dataitem_id", "created_at")
    numbered = number_chunks(items, [F.col("created_at").asc_nulls_last(), F.col("dataitem_id").asc()], CHUNK_SIZE)
    return numbered.select("dataitem_id", "row_no", "chunk_no")


def _chunk_cols(order: str) -> str:
    rn = f"row_number() OVER (ORDER BY {order})"
    return (f"{rn} AS row_no, CAST(({rn} - 1) // {CHUNK_SIZE} + 1 AS BIGINT) AS chunk_no")


def _extract_sql(table: str, source: str, order: str, cols: str) -> str:
    rn = f"row_number() OVER (ORDER BY {order})"
    return f"""
SELECT {rn} AS row_no, CAST(({rn} - 1) // {CHUNK_SIZE} + 1 AS BIGINT) AS chunk_no,
       '020424_{table}_' || CAST(({rn} - 1) // {CHUNK_SIZE} + 1 AS VARCHAR) || '.csv' AS file_name, {cols}
FROM {source}"""


_SCOPED = f"(SELECT * FROM lab_samples WHERE department = '{DEPARTMENT}' AND starts_with(sample_id, '{PREFIX}'))"
LAB_REQUEST_EXTRACT_SQL = _extract_sql(
    "lab_requests", f"lab_requests WHERE department = '{DEPARTMENT}'", "created_at NULLS LAST, request_id",
    "request_id, department, created_at, request_status, requested_by, description")
LAB_SAMPLE_EXTRACT_SQL = _extract_sql(
    "lab_samples", f"{_SCOPED} s", "created_at NULLS LAST, sample_id",
    "sample_id, request_id, department, created_at, sample_type, sample_point, sample_status")
LAB_DATA_ITEM_EXTRACT_SQL = _extract_sql(
    "lab_data_items", f"lab_data_items d JOIN {_SCOPED} s ON s.sample_id = d.sample_id",
    "d.created_at NULLS LAST, d.dataitem_id",
    "d.dataitem_id, d.sample_id, d.param_list, d.param_id, d.replicate, d.entered_text, d.numeric_value, d.units, "
    "d.created_at")
LAB_CHILD_SAMPLE_EXTRACT_SQL = _extract_sql(
    "lab_child_samples", f"lab_child_samples c JOIN {_SCOPED} s ON s.sample_id = c.sample_id",
    "s.created_at NULLS LAST, c.child_sample_id",
    "c.child_sample_id, c.sample_id, c.child_type, c.created_at")
CHUNK_NUMBERS_SQL = f"""
SELECT dataitem_id, {_chunk_cols('created_at NULLS LAST, dataitem_id')} FROM lab_data_items
"""


def _rfc_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN '' WHEN regexp_matches({c}, '[,\"\\r\\n]') "
            f"THEN '\"' || replace({c}, '\"', '\"\"') || '\"' ELSE {c} END")


LAB_CHUNK_LINES_SQL = f"""
WITH n AS ({LAB_REQUEST_EXTRACT_SQL})
SELECT file_name, row_no - (chunk_no - 1) * {CHUNK_SIZE} + CASE WHEN chunk_no = 1 THEN 1 ELSE 0 END AS line_no,
       {_rfc_sql('request_id')} || ',' || {_rfc_sql('department')} || ',' ||
       coalesce(strftime(created_at, '%Y-%m-%d %H:%M:%S'), '') || ',' || {_rfc_sql('request_status')} || ',' ||
       {_rfc_sql('requested_by')} || ',' || {_rfc_sql('description')} AS line
FROM n
UNION ALL
SELECT DISTINCT file_name, CAST(1 AS BIGINT),
       'request_id,department,created_at,request_status,requested_by,description'
FROM n WHERE chunk_no = 1
"""


def _report_sql(table: str, extract_sql: str) -> str:
    return f"""
SELECT '{table}' AS table_name, chunk_no, any_value(file_name) AS file_name, count(*) AS row_count,
       chunk_no = 1 AS has_header
FROM ({extract_sql}) GROUP BY chunk_no"""


LAB_EXTRACT_SQL = " UNION ALL ".join([
    _report_sql("lab_requests", LAB_REQUEST_EXTRACT_SQL),
    _report_sql("lab_samples", LAB_SAMPLE_EXTRACT_SQL),
    _report_sql("lab_data_items", LAB_DATA_ITEM_EXTRACT_SQL),
    _report_sql("lab_child_samples", LAB_CHILD_SAMPLE_EXTRACT_SQL),
])


def lab_extract_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Samples that the department's extract misses: named by results but not stored, or spelt differently."""
    return lost_samples(*(load_table(spark, folder, t) for t in ("lab_samples", "lab_data_items", "lab_child_samples")), DEPARTMENT, PREFIX)


LAB_EXTRACT_LOSSES_SQL = f"""
WITH c AS (SELECT sample_id, CAST(sum(d) AS BIGINT) AS data_items, CAST(sum(k) AS BIGINT) AS child_samples FROM (
             SELECT sample_id, 1 AS d, 0 AS k FROM lab_data_items UNION ALL SELECT sample_id, 0, 1 FROM lab_child_samples) GROUP BY sample_id),
     s AS (SELECT DISTINCT sample_id FROM lab_samples
           WHERE lower(trim(department, ' ')) = '{DEPARTMENT.lower()}' AND lower(trim(sample_id, ' ')) LIKE '{PREFIX.lower()}%'
             AND NOT (department = '{DEPARTMENT}' AND sample_id LIKE '{PREFIX}%'))
SELECT sample_id, 'no sample' AS reason, data_items, child_samples FROM c WHERE sample_id NOT IN (SELECT sample_id FROM lab_samples)
UNION ALL SELECT s.sample_id, 'spelling', coalesce(data_items, 0), coalesce(child_samples, 0) FROM s LEFT JOIN c USING (sample_id)
"""


CONDITION_TAGS = ["FURN1.ELC.CUR.L1.PV", "K00.U00.TT00000.PV", "K00.Ovn,sone 3.TT00002.PV"]


def lab_process_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Every laboratory sample with the furnace current and two temperatures at the time it was created."""
    return process_conditions(load_table(spark, folder, "lab_samples"), load_table(spark, folder, "tag_history"), CONDITION_TAGS)


_VALUE = "trim(h.raw_value, ' ')"
LAB_PROCESS_CONDITIONS_SQL = f"""
WITH asked AS (SELECT DISTINCT s.sample_id, s.created_at, t.tag_name FROM lab_samples s, (SELECT unnest({CONDITION_TAGS}) AS tag_name) t),
     h AS (SELECT tag_name, ts, max(raw_value) AS raw_value FROM tag_history GROUP BY ALL)
SELECT a.sample_id, a.created_at, a.tag_name, h.ts AS value_ts,
       CASE WHEN regexp_full_match({_VALUE}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST({_VALUE} AS DOUBLE))
            THEN TRY_CAST({_VALUE} AS DOUBLE) END AS value
FROM asked a ASOF LEFT JOIN h ON a.tag_name = h.tag_name AND a.created_at >= h.ts
"""
