"""Declared schemas of the tables the jobs read, and a loader.

Schemas are explicit so a file with a drifted type fails loudly instead of
being silently re-inferred. Column pruning and filters reach the Parquet scan
because every job selects and filters declaratively after ``load_table``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _TS, _D, _I, _L = T.StringType(), T.TimestampNTZType(), T.DoubleType(), T.IntegerType(), T.LongType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # variant sample history as the historian returns it
    "tag_history": _schema(("ts", _TS), ("tag_name", _S), ("raw_value", _S), ("quality_detail", _I)),
    # numeric scan data keyed by short variable name
    "process_values": _schema(("ts", _TS), ("pv_short_name", _S), ("num_data", _D)),
    # short name to historian tag formula, with an export flag
    "formula_tags": _schema(("short_name", _S), ("formula", _S), ("for_export", _I)),
    # tags to export
    "export_tags": _schema(("tag_name", _S), ("note", _S)),
    # windows already exported, append-only
    "export_log": _schema(("export_type", _S), ("start_time", _TS), ("end_time", _TS)),
    "lab_requests": _schema(("request_id", _S), ("department", _S), ("created_at", _TS),
                            ("request_status", _S), ("requested_by", _S), ("description", _S)),
    "lab_samples": _schema(("sample_id", _S), ("request_id", _S), ("department", _S), ("created_at", _TS),
                           ("sample_type", _S), ("sample_point", _S), ("sample_status", _S)),
    "lab_data_items": _schema(("dataitem_id", _L), ("sample_id", _S), ("param_list", _S), ("param_id", _S),
                              ("replicate", _I), ("entered_text", _S), ("numeric_value", _D), ("units", _S),
                              ("created_at", _TS)),
    "lab_child_samples": _schema(("child_sample_id", _S), ("sample_id", _S), ("child_type", _S),
                                 ("created_at", _TS)),
    # controller-block sheet rows and the block-type lookup sheet
    "block_rows": _schema(("workbook", _S), ("sheet", _S), ("row_no", _L), ("block_name", _S),
                          ("block_type", _S), ("ocm_possible", _D), ("description", _S), ("plc_address", _S)),
    "block_types": _schema(("type_code", _S), ("tag_suffix", _S), ("data_type", _S), ("description", _S)),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``) with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
