"""Read a folder of spreadsheet workbooks into one table.

Spark has no spreadsheet source, so workbooks are loaded with the
``binaryFile`` source (one file is never split across tasks) and decoded on
the executors by an Arrow-batched ``mapInPandas`` function. Each sheet's first
row is its header. The decoded rows carry their cells as a map from column
name to text; ``typed_columns`` turns that into declared, typed columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagseries.session import ship_package

CELLS_SCHEMA = "workbook string, sheet string, row_no long, names array<string>, cell_values array<string>"


def _decoder(sheet: str | None):
    def decode(batches):
        import pandas as pd

        from tagseries.formats.xlsx import read_workbook

        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                book = os.path.basename(path.rstrip("/"))
                for name, row_no, names, values in read_workbook(bytes(content), sheet):
                    rows.append((book, name, row_no, names, values))
            yield pd.DataFrame(rows, columns=["workbook", "sheet", "row_no", "names", "cell_values"])

    return decode


def read_workbooks(spark: SparkSession, path: str, sheet: str | None = None, glob: str = "*.xlsx") -> DataFrame:
    """Every data row of every sheet (or only ``sheet``) of the workbooks at ``path``.

    Columns ``workbook`` (file name), ``sheet``, ``row_no`` (spreadsheet row)
    and ``cells`` (map of header name to cell text). With ``sheet``, other
    sheets are not decoded and workbooks lacking it contribute nothing.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    decoded = files.mapInPandas(_decoder(sheet), CELLS_SCHEMA)
    return decoded.select("workbook", "sheet", "row_no",
                          F.map_from_arrays("names", "cell_values").alias("cells"))


def workbook_columns(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """(workbook, sheet, position, column_name, filled_cells) of every column of every sheet, also of columns without data.

    A name that a sheet uses again gets ``.1``, ``.2`` and so on, as in ``read_workbooks``.
    """
    ship_package(spark)

    def count(batches):
        import pandas as pd

        from tagseries.formats.xlsx import filled_cells

        for pdf in batches:
            rows = [(os.path.basename(book.rstrip("/")), *column) for book, content in zip(pdf["path"], pdf["content"]) for column in filled_cells(bytes(content))]
            yield pd.DataFrame(rows, columns=["workbook", "sheet", "position", "column_name", "filled_cells"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    return files.mapInPandas(count, "workbook string, sheet string, position int, column_name string, filled_cells long")


def typed_columns(cells: DataFrame, schema: T.StructType | str, keep: tuple[str, ...] = ("workbook", "sheet", "row_no"),
                  spark: SparkSession | None = None) -> DataFrame:
    """Project the ``cells`` map onto declared columns; text that does not convert gives null."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema) if spark is None else spark.createDataFrame([], schema).schema
    cols = [F.col(k) for k in keep if k in cells.columns]
    for field in schema.fields:
        text = F.try_element_at(F.col("cells"), F.lit(field.name))
        if isinstance(field.dataType, T.StringType):
            cols.append(text.alias(field.name))
        else:
            cols.append(F.trim(text).try_cast(field.dataType).alias(field.name))
    return cells.select(*cols)
