"""Window files: naming schemes, preambles and rendering of export rows into files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagseries.functions.scalars import file_name_counter, file_name_end, file_name_range
from tagseries.sinks.files import write_named_files
from tagseries.sinks.text import csv_line

NAMINGS = ("end", "range", "counter")


def file_name_for(naming: str, window_no="window_no", window_start="window_start", window_end="window_end") -> Column:
    """The file name of a window: 'end' -> ExportData_<end>.csv, 'range' ->
    ExportData_<start>_<end>.csv, 'counter' -> dataset_<8 digits>.csv."""
    if naming == "end":
        return file_name_end(F.col(window_end))
    if naming == "range":
        return file_name_range(F.col(window_start), F.col(window_end))
    if naming == "counter":
        return file_name_counter(F.col(window_no))
    raise ValueError(f"naming must be one of {NAMINGS}")


def preamble_rows(files: DataFrame, preamble: list[str]) -> DataFrame:
    """(file_name, _section=0, _pos, line) for the preamble lines of every file (a generator, not a join)."""
    lines = F.array(*[F.lit(p) for p in preamble])
    return files.select("file_name", F.posexplode(lines).alias("_pos", "line")).select(
        "file_name", F.lit(0).alias("_section"), "_pos", "line")


def render_rows(rows: DataFrame, columns: list[str], dialect: str, ts_style: str = "millis") -> DataFrame:
    """Add ``line``: the CSV text of ``columns``."""
    return rows.withColumn("line", csv_line(rows, columns, dialect, ts_style))


def numbered_lines(lines: DataFrame, order_by: list[Column]) -> DataFrame:
    """``line_no`` from 1 within each file in ``order_by`` order (one file is one task by nature)."""
    return lines.withColumn("line_no", F.row_number().over(Window.partitionBy("file_name").orderBy(*order_by))
                            .cast("long"))


def write_window_files(rows: DataFrame, files: DataFrame | None, folder: str, columns: list[str],
                       order_by: list[str], dialect: str = "rfc4180", preamble: list[str] | None = None,
                       encoding: str = "utf-8", newline: str = "\r\n", prepartitioned: bool = False) -> DataFrame:
    """Write each window's rows into its file, files for empty windows included.

    ``rows`` has ``file_name`` and the ``columns``/``order_by`` columns;
    ``files`` lists every file (``file_name``) to write, or is None when every
    file has rows. Lines are sorted by
    ``order_by`` (nulls first). With ``preamble`` every file starts with
    those lines. Returns the writer's manifest.
    """
    keys = [F.col(c).asc_nulls_first() for c in order_by]
    data = render_rows(rows, columns, dialect).select(
        "file_name", F.lit(1).alias("_section"), F.lit(0).alias("_pos"), *order_by, "line")
    if preamble:
        pre = preamble_rows(files if files is not None else rows.select("file_name").distinct(), preamble)
        for c in order_by:
            pre = pre.withColumn(c, F.lit(None).cast(data.schema[c].dataType))
        data = data.unionByName(pre.select(*data.columns))
        return write_named_files(data, folder, [F.col("_section"), F.col("_pos"), *keys],
                                 encoding=encoding, newline=newline)
    return write_named_files(data, folder, [F.col("_section"), F.col("_pos"), *keys], files=files,
                             encoding=encoding, newline=newline, prepartitioned=prepartitioned)
