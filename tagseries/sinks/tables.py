"""Table sinks: overwrite or refill a staging table, append to the export log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_COLUMNS = ["export_type", "start_time", "end_time"]

# staging tables this process created; only these are ever replaced
_OWN_TABLES: set[str] = set()


class ForeignTableError(FileExistsError):
    """Refusal to replace a table this run did not create."""


def overwrite_table(df: DataFrame, path: str, replace: bool = False) -> None:
    """Replace the staging table at ``path`` with ``df`` (truncate then insert, as one write).

    The first fill creates the table; later fills in the same run replace it,
    so it never mixes windows. A table that already existed before this run
    raises ``ForeignTableError``, unless ``replace`` says that it may go.
    """
    from tagseries.sinks.files import full_path, path_exists

    key = full_path(df.sparkSession, path.rstrip("/"))
    if replace or key in _OWN_TABLES:
        df.write.mode("overwrite").parquet(key)
        _OWN_TABLES.add(key)
        return
    if path_exists(key):
        raise ForeignTableError(f"{key} was not created by this run; give the staging table a new path, or replace=True")
    df.write.mode("errorifexists").parquet(key)
    _OWN_TABLES.add(key)


def refill_table(df: DataFrame, name: str) -> None:
    """Replace the contents of the catalog table ``name``, whoever made it, with ``df``.

    The table keeps its name, columns and format; ``df`` must have the same column names, in any order.
    New rows go to a folder of their own, and the table is pointed there once they are all written: a
    run that stops on the way leaves the old contents in place, and nobody ever reads a mix. The old
    files stay where they are, so that queries which still read them can finish.
    """
    spark = df.sparkSession
    columns = spark.catalog.listColumns(name)
    if any(column.isPartition for column in columns):
        raise ValueError(f"{name} is partitioned; only tables without partitions can be refilled")
    names = [column.name for column in columns]
    if sorted(names) != sorted(df.columns):
        raise ValueError(f"{name} has the columns {names}, not {df.columns}")
    described = {row["col_name"]: row["data_type"] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    fresh = f"{name.rpartition('.')[2].strip('`')}_{uuid.uuid4().hex[:12]}"
    location = f"{described['Location'].rstrip('/').rpartition('/')[0]}/{fresh}".replace("'", "\\'")
    spark.sql(f"CREATE TABLE {fresh} LIKE {name} LOCATION '{location}'")
    try:
        df.select(*(f"`{column}`" for column in names)).write.insertInto(fresh)
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    finally:
        spark.sql(f"DROP TABLE {fresh}")  # the table has a location of its own, so its files stay
    spark.catalog.refreshTable(name)


def append_log(windows: DataFrame, export_type: str, log_path: str) -> None:
    """Append one log row (type, window_start, window_end) per window. Never rewrites old rows."""
    rows = windows.select(
        F.lit(export_type).alias("export_type"),
        F.col("window_start").alias("start_time"),
        F.col("window_end").alias("end_time"),
    )
    rows.write.mode("append").parquet(log_path)


def seed_log(log: DataFrame, log_path: str) -> None:
    """Start a new log table at ``log_path`` holding ``log``'s rows (for a run against a given log)."""
    log.select(*LOG_COLUMNS).write.mode("errorifexists").parquet(log_path)
