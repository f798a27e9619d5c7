"""Sheet join: flagged controller-block rows joined to the block-type lookup sheet.

Every input sheet is filtered on its flag column, joined (inner, many to
many, null keys matching) to the lookup sheet on differently named keys, and
written as its own workbook ``<workbook>/<sheet>.xlsx`` (header only when no
row survives). All sheets go through one plan; the lookup side is a small
dimension that Spark broadcasts after checking its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagseries.operators.tables import flagged, lookup_join
from tagseries.sinks.workbooks import write_workbooks


def sheet_rows(rows: DataFrame, lookup: DataFrame, flag: str | None = "ocm_possible",
               left_on: str = "block_type", right_on: str = "type_code") -> DataFrame:
    """Flagged rows (all rows when ``flag`` is None) joined to the lookup; shared
    columns get ``_x`` (sheet) and ``_y`` (lookup) suffixes."""
    kept = flagged(rows, flag) if flag else rows
    return lookup_join(kept, lookup, left_on, right_on)


def output_file(workbook: str = "workbook", sheet: str = "sheet"):
    """'<workbook without .xlsx>/<sheet>.xlsx'."""
    return F.concat(F.regexp_replace(F.col(workbook), r"(?i)\.xlsx$", ""), F.lit("/"), F.col(sheet),
                    F.lit(".xlsx"))


def sheet_manifest(rows: DataFrame, joined: DataFrame) -> DataFrame:
    """One row per input sheet: ``workbook, sheet, file_name, row_count`` (0 when nothing survives)."""
    sheets = rows.select("workbook", "sheet").distinct()
    counts = joined.groupBy("workbook", "sheet").agg(F.count(F.lit(1)).alias("row_count"))
    return sheets.join(counts, ["workbook", "sheet"], "left").select(
        "workbook", "sheet", output_file().alias("file_name"),
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))


def join_sheets(rows: DataFrame, lookup: DataFrame, folder: str, flag: str | None = "ocm_possible",
                left_on: str = "block_type", right_on: str = "type_code", write: bool = True):
    """Run the sheet join and (optionally) write one workbook per input sheet.

    Returns (joined rows, manifest or None). Rows are written in the sheet's
    row order, then the lookup's columns.
    """
    joined = sheet_rows(rows, lookup, flag, left_on, right_on)
    manifest = None
    if write:
        data_cols = [c for c in joined.columns]
        out = joined.withColumn("_file", output_file())
        sheets = rows.select(output_file().alias("_file"), "sheet").distinct()
        order = ["row_no"] + [c for c in lookup.columns if c in out.columns] + \
            [c + "_y" for c in lookup.columns if c + "_y" in out.columns]
        cols_out = [c for c in data_cols if c not in ("workbook", "sheet")]
        manifest = write_workbooks(out, folder, "_file", "sheet", cols_out, sort_cols=order, sheets=sheets)
    return joined, manifest


def import_list(rows: DataFrame, types: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tags that flagged blocks need, each once, and the (block, type) pairs that give no tag name.

    A tag is named by its block and its type's suffix. ``type_count`` counts the data types it would
    have; ``data_type`` is null where they contradict one another. ``block_count`` counts the sheet rows behind it.
    """
    pairs = sheet_rows(rows, types, flag="ocm_possible")
    named = (F.col("block_name") != "") & (F.col("tag_suffix") != "")
    tags = (pairs.where(named).withColumn("tag_name", F.concat_ws(".", "block_name", "tag_suffix")).groupBy("tag_name")
            .agg(F.min("data_type").alias("low"), F.count_distinct("data_type").alias("type_count"),
                 F.count_distinct(F.struct("workbook", "sheet", "row_no")).alias("block_count")))
    return (tags.select("tag_name", F.when(F.col("type_count") == 1, F.col("low")).alias("data_type"), "type_count", "block_count"),
            pairs.where(~F.coalesce(named, F.lit(False))))
