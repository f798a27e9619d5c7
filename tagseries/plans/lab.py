"""Laboratory extract: scoped, ordered tables cut into numbered CSV chunks.

Each table is filtered to one department (and, for samples, an id prefix),
joined to its scoped parent where it is a child table, ordered with a full
tie-break, numbered across the whole table with distributed ordinals, and cut
into chunks of ``size`` rows written as ``<ddmmyy>_<table>_<n>.csv``. Only the
first chunk has a header; an empty extract writes no file.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagseries.functions.scalars import to_number
from tagseries.operators.asof import latest_before
from tagseries.operators.tables import children_of, number_chunks, scope, table_changes, with_prefix
from tagseries.sinks.files import write_named_files
from tagseries.sinks.text import csv_line, header_line

CHUNK_SIZE = 5000
LAB_TS_STYLE = "seconds"


@dataclass
class ExtractSpec:
    """One table of an extract: its rows, their order, and the name used in file names."""

    table_name: str
    rows: DataFrame
    order_by: list[Column]
    columns: list[str]


def scoped_samples(samples: DataFrame, department: str, prefix: str) -> DataFrame:
    """Samples of one department (exact) whose id starts with ``prefix`` (case-sensitive)."""
    return with_prefix(scope(samples, "department", department), "sample_id", prefix)


def lab_specs(requests: DataFrame, samples: DataFrame, items: DataFrame, children: DataFrame,
              department: str, prefix: str = "S") -> list[ExtractSpec]:
    """The four tables of a department's extract, each with its order.

    - requests of the department, by creation time (nulls last), then id;
    - scoped samples, by creation time (nulls last), then id;
    - data items of scoped samples, once per matching sample row, by the
      item's own creation time (nulls last), then id;
    - child samples of scoped samples, once per matching sample row, by the
      parent's creation time (nulls last), then child id.
    """
    scoped = scoped_samples(samples, department, prefix)
    reqs = scope(requests, "department", department)
    item_rows = children_of(items, scoped, "sample_id", "sample_id")
    child_rows = children_of(children, scoped, "sample_id", "sample_id", carry={"created_at": "_parent_created"})
    return [
        ExtractSpec("lab_requests", reqs, [F.col("created_at").asc_nulls_last(), F.col("request_id").asc()],
                    requests.columns),
        ExtractSpec("lab_samples", scoped, [F.col("created_at").asc_nulls_last(), F.col("sample_id").asc()],
                    samples.columns),
        ExtractSpec("lab_data_items", item_rows,
                    [F.col("created_at").asc_nulls_last(), F.col("dataitem_id").asc()], items.columns),
        ExtractSpec("lab_child_samples", child_rows,
                    [F.col("_parent_created").asc_nulls_last(), F.col("child_sample_id").asc()],
                    children.columns),
    ]


def chunk_file_name(table_name: str, run_date, chunk_no: Column) -> Column:
    """'<ddmmyy>_<table>_<chunk>.csv'."""
    stamp = _dt.date.fromisoformat(str(run_date)[:10]).strftime("%d%m%y")
    return F.concat(F.lit(f"{stamp}_{table_name}_"), chunk_no.cast("string"), F.lit(".csv"))


def numbered_extract(spec: ExtractSpec, size: int = CHUNK_SIZE, run_date="today") -> DataFrame:
    """``row_no, chunk_no, file_name`` then the table's own columns, in extract order."""
    if run_date == "today":
        run_date = _dt.date.today().isoformat()
    numbered = number_chunks(spec.rows, spec.order_by, size)
    return numbered.select("row_no", "chunk_no",
                           chunk_file_name(spec.table_name, run_date, F.col("chunk_no")).alias("file_name"),
                           *spec.columns)


def chunk_lines(numbered: DataFrame, columns: list[str], size: int = CHUNK_SIZE,
                header: str = "first") -> DataFrame:
    """``file_name, line_no, line`` of every chunk file.

    ``header='first'`` puts the column names on top of chunk 1 only, ``'all'``
    on every chunk, ``'none'`` nowhere. Fields use standard CSV quoting,
    timestamps ``yyyy-MM-dd HH:mm:ss`` and null as an empty field. Line
    numbers follow from row numbers, so no per-file sort is needed.
    """
    has_header = {"first": F.col("chunk_no") == 1, "all": F.lit(True), "none": F.lit(False)}[header]
    head = F.when(has_header, 1).otherwise(0)
    data = numbered.select(
        "file_name",
        (F.col("row_no") - (F.col("chunk_no") - 1) * F.lit(size) + head).cast("long").alias("line_no"),
        csv_line(numbered, columns, "rfc4180", LAB_TS_STYLE).alias("line"),
        "chunk_no",
    )
    if header == "none":
        return data.drop("chunk_no")
    chunks = numbered.select("file_name", "chunk_no").distinct().where(has_header)
    heads = chunks.select("file_name", F.lit(1).cast("long").alias("line_no"),
                          F.lit(header_line(columns)).alias("line"), "chunk_no")
    return data.unionByName(heads).drop("chunk_no")


def write_chunks(numbered: DataFrame, columns: list[str], folder: str, size: int = CHUNK_SIZE,
                 header: str = "first") -> DataFrame:
    """Write the chunk files of a numbered extract (UTF-8, CRLF). Returns the manifest."""
    lines = chunk_lines(numbered, columns, size, header)
    return write_named_files(lines, folder, [F.col("line_no")], encoding="utf-8", newline="\r\n")


def extract_report(spec: ExtractSpec, manifest: DataFrame, header: str = "first") -> DataFrame:
    """One row per written chunk: ``table_name, chunk_no, file_name, row_count, has_header``."""
    chunk = F.regexp_extract("file_name", r"_([0-9]+)\.csv$", 1).cast("long")
    has_header = (chunk == 1) if header == "first" else F.lit(header == "all")
    rows = F.col("line_count") - F.when(has_header, 1).otherwise(0)
    return manifest.select(F.lit(spec.table_name).alias("table_name"), chunk.alias("chunk_no"), "file_name",
                           rows.cast("long").alias("row_count"), has_header.alias("has_header"))


def lost_samples(samples: DataFrame, items: DataFrame, children: DataFrame, department: str, prefix: str) -> DataFrame:
    """(sample_id, reason, data_items, child_samples) of the samples that a department's extract misses without a word.

    ``no sample``: results or child samples name an id that no sample has. ``spelling``: the sample
    is the department's only once case and outer spaces are ignored.
    """
    counts = (items.select("sample_id", F.lit(1).alias("d"), F.lit(0).alias("c")).union(children.select("sample_id", F.lit(0), F.lit(1)))
              .where("sample_id is not null").groupBy("sample_id").agg(F.sum("d").alias("data_items"), F.sum("c").alias("child_samples")))
    orphans = counts.join(samples.select("sample_id"), "sample_id", "left_anti").select("sample_id", F.lit("no sample").alias("reason"), "data_items", "child_samples")
    exact = (F.col("department") == department) & F.col("sample_id").startswith(prefix)
    close = (F.lower(F.trim("department")) == department.strip().lower()) & F.lower(F.trim("sample_id")).startswith(prefix.strip().lower())
    misspelt = samples.where(close & ~exact).select("sample_id").distinct().join(counts, "sample_id", "left")
    return orphans.union(misspelt.select("sample_id", F.lit("spelling"), F.coalesce("data_items", F.lit(0)), F.coalesce("child_samples", F.lit(0))))


def scoped_results(samples: DataFrame, items: DataFrame, department: str, prefix: str) -> DataFrame:
    """Results of a department's scoped samples, each once, however often its sample is stored."""
    return items.join(scoped_samples(samples, department, prefix).select("sample_id"), "sample_id", "left_semi").select(*items.columns)


def extract_result_changes(results: DataFrame, previous: DataFrame | None, keep_as: str, folder: str, run_date="today") -> DataFrame:
    """Write what changed in ``results`` since the ``previous`` extract as chunk files, and keep today's extract.

    Today's extract is saved at ``keep_as``, to be the next run's ``previous``; without one, every result
    is new. Returns the changes (see ``table_changes``), by ``dataitem_id``.
    """
    results.write.parquet(keep_as)
    today = results.sparkSession.read.schema(results.schema).parquet(keep_as)
    changed = table_changes(today.limit(0) if previous is None else previous, today, "dataitem_id")
    columns = ["dataitem_id", "change", "changed_columns", *(c for c in results.columns if c != "dataitem_id")]
    numbered = numbered_extract(ExtractSpec("lab_result_changes", changed, [F.col("dataitem_id").asc()], columns), CHUNK_SIZE, run_date)
    write_chunks(numbered, columns, folder)
    return numbered.select(*columns)


def process_conditions(samples: DataFrame, history: DataFrame, tags: list[str]) -> DataFrame:
    """(sample_id, created_at, tag_name, value_ts, value): what each of ``tags`` read when a laboratory sample was created.

    The latest reading counts, however old; if it is no number, ``value`` is null.
    """
    asked = samples.select("sample_id", "created_at").dropDuplicates(["sample_id"]).withColumn("tag_name", F.explode(F.array(*map(F.lit, tags))))
    known = history.where(F.col("tag_name").isin(tags)).select("tag_name", "ts", "raw_value")
    return latest_before(asked, known, at="created_at").select(
        "sample_id", "created_at", "tag_name", F.col("latest.ts").alias("value_ts"), to_number("latest.raw_value").alias("value"))
