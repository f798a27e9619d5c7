"""Read a folder of exported window files (headerless time, value, tag CSV).

Files are named ``<prefix>_<stamp>.csv`` where the stamp (yyyyMMddHHmmss) is
the window's end. A time range can skip files by their stamp: the filter is on
``_metadata.file_name``, so Spark lists the folder but never opens a skipped
file. Only ``*.csv`` directly in the folder are read; subfolders are ignored.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagseries.functions.scalars import file_stamp_text, ntz, parse_stamp, to_number
from tagseries.operators.windows import to_datetime

EXPORT_SCHEMA = "ts timestamp_ntz, value string, tag string"
TS_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSS]"


class UnstampedFileError(ValueError):
    """A .csv file in the folder has no parseable stamp and strict pruning was asked for."""


def file_stamps(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ``*.csv`` in ``folder``: ``file_name, stamp_text, stamp`` (stamp null if unparseable).

    Lists files only; contents are not read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "false")
        .load(folder)
        .select(F.col("_metadata.file_name").alias("file_name"))
    )
    text = file_stamp_text(F.col("file_name"))
    return files.select("file_name", text.alias("stamp_text"), parse_stamp(text).alias("stamp"))


def read_exports(spark: SparkSession, folder: str, start=None, end=None, width=None, prune: str = "safe",
                 strict: bool = False, dialect: str = "rfc4180") -> DataFrame:
    """Read export files as ``file_name, ts, value, tag``; ``value`` is a double or null.

    With ``start``/``end``, files are pruned by stamp before any is opened:

    - ``prune='safe'``: read files with ``start <= stamp <= end + width``, so the
      file holding the range's tail (stamped after ``end``) is kept; files
      without a stamp are read too.
    - ``prune='stamp'``: read only files with ``start <= stamp <= end``, which
      drops the tail file when files are stamped with their window end.
    - ``prune='none'``: read everything.

    ``dialect`` is that of the writer: in ``'plain'`` files nothing is quoted, so every line is a row
    and a double quote is a character like any other.

    ``strict=True`` fails when a .csv file has no parseable stamp. Rows are not
    filtered by time here; use ``time_slice`` for that.
    """
    if strict:
        bad = file_stamps(spark, folder).where(F.col("stamp").isNull()).limit(1).collect()
        if bad:
            raise UnstampedFileError(f"file without a stamp: {bad[0]['file_name']}")
    raw = (
        spark.read.schema(EXPORT_SCHEMA)
        .option("header", "false")
        .option("quote", '"' if dialect == "rfc4180" else "")
        .option("escape", '"' if dialect == "rfc4180" else "\0")
        .option("multiLine", str(dialect == "rfc4180").lower())
        .option("mode", "PERMISSIVE")
        .option("timestampNTZFormat", TS_FORMAT)
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "false")
        .csv(folder)
    )
    stamp = parse_stamp(file_stamp_text(F.col("_metadata.file_name")))
    if start is not None and end is not None and prune != "none":
        lo = ntz(to_datetime(start))
        if prune == "safe":
            if width is None:
                raise ValueError("safe pruning needs the window width")
            hi = ntz(to_datetime(end) + (width if isinstance(width, _dt.timedelta)
                                         else _dt.timedelta(seconds=float(width))))
            raw = raw.where(stamp.isNull() | ((stamp >= lo) & (stamp <= hi)))
        elif prune == "stamp":
            raw = raw.where((stamp >= lo) & (stamp <= ntz(to_datetime(end))))
        else:
            raise ValueError("prune must be 'safe', 'stamp' or 'none'")
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        "ts",
        to_number("value").alias("value"),
        "tag",
    )
