"""Write DataFrames as spreadsheet workbooks, one task per workbook file.

Rows are grouped by output file with ``applyInPandas`` and encoded on the
executors; a sheet holds at most 1,048,576 rows, which bounds every group.
Files are written under a temporary name and moved into place, so retried
tasks replace them. Files listed in ``sheets`` are written even when no row
reaches them (header only).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagseries.session import ensure_checkpoint_dir, ship_package
from tagseries.sinks.files import open_filesystem

WORKBOOK_MANIFEST = "file_name string, sheets long, row_count long"


def _encoder(folder: str, columns: list[str], header: list[str], row_col: str | None, sort_cols: list[str]):
    def encode(pdf):
        import uuid

        import pandas as pd

        from tagseries.formats.xlsx import MAX_ROWS, sheet_xml, write_workbook

        fs, base = open_filesystem(folder)
        name = pdf["_wb_file"].iloc[0]
        sheets, total = [], 0
        for sheet, group in pdf.groupby("_wb_sheet", sort=False):
            data = group[group["_wb_marker"] == 0]
            if sort_cols:
                data = data.sort_values(sort_cols, kind="stable", na_position="first")
            if len(data) > MAX_ROWS - 1:
                raise ValueError(f"sheet {sheet!r} of {name!r} exceeds the spreadsheet row limit")
            values = data[columns].astype(object).where(data[columns].notna(), None).values.tolist()
            if row_col:
                row_nos = data[row_col].astype("int64").tolist()
            else:
                row_nos = list(range(2, len(values) + 2))
            sheets.append((sheet, sheet_xml(header, zip(row_nos, values))))
            total += len(values)
        payload = write_workbook(sheets)
        target = f"{base}/{name}"
        parent = target.rsplit("/", 1)[0]
        fs.create_dir(parent, recursive=True)
        tmp = f"{parent}/.{uuid.uuid4().hex}.tmp"
        with fs.open_output_stream(tmp) as out:
            out.write(payload)
        fs.move(tmp, target)
        return pd.DataFrame([(name, len(sheets), total)], columns=["file_name", "sheets", "row_count"])

    return encode


def write_workbooks(df: DataFrame, folder: str, file_col: str, sheet_col: str, columns: list[str],
                    row_col: str | None = None, sort_cols: list[str] | None = None,
                    sheets: DataFrame | None = None, header: list[str] | None = None) -> DataFrame:
    """Write ``df`` as workbooks under ``folder``: one file per ``file_col`` value
    (a relative path such as ``book/sheet.xlsx``), one sheet per ``sheet_col`` value.

    Row 1 holds ``header`` (default: the names in ``columns``); data rows sit at ``row_col`` when given, else
    follow in ``sort_cols`` order from row 2. ``sheets`` (``file_col``,
    ``sheet_col``) lists sheets to write even when empty. Returns the
    manifest ``file_name, sheets, row_count``.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ship_package(df.sparkSession)
    keep = list(dict.fromkeys(columns + ([row_col] if row_col else []) + (sort_cols or [])))
    data = df.select(F.col(file_col).alias("_wb_file"), F.col(sheet_col).alias("_wb_sheet"),
                     F.lit(0).alias("_wb_marker"), *keep)
    if sheets is not None:
        markers = sheets.select(F.col(file_col).alias("_wb_file"), F.col(sheet_col).alias("_wb_sheet")).distinct()
        markers = markers.withColumn("_wb_marker", F.lit(1))
        for field in data.schema.fields:
            if field.name not in ("_wb_file", "_wb_sheet", "_wb_marker"):
                markers = markers.withColumn(field.name, F.lit(None).cast(field.dataType))
        data = data.unionByName(markers.select(*data.columns))
    out = data.groupBy("_wb_file").applyInPandas(_encoder(folder, columns, header or columns, row_col, sort_cols or []),
                                                 WORKBOOK_MANIFEST)
    return out.checkpoint(eager=True)
