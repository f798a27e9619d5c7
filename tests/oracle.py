"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import importlib
import inspect
import math
import os
import pkgutil

import duckdb
import pandas as pd

import tagseries.queries as queries_pkg

TABLES = ["tag_history", "process_values", "formula_tags", "export_tags", "export_log", "lab_requests",
          "lab_samples", "lab_data_items", "lab_child_samples", "block_rows", "block_types"]


def data_dir(scale: str) -> str:
    """The folder of one scale, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def sql_pairs() -> dict[str, tuple]:
    """Every query function in ``tagseries.queries`` that has a ``<NAME>_SQL`` constant beside it."""
    pairs = {}
    for info in pkgutil.iter_modules(queries_pkg.__path__):
        mod = importlib.import_module(f"tagseries.queries.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if sql is not None:
                pairs[name] = (fn, sql)
    return pairs


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    fetch = getattr(rel, "to_arrow_table", None) or rel.arrow
    table = fetch()
    if not hasattr(table, "to_pandas"):
        table = table.read_all()
    return table.to_pandas(date_as_object=True)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def compare(spark_df, sql: str, folder: str) -> str | None:
    """None when both give the same columns and the same multiset of rows; else a message."""
    got = spark_df.toPandas()
    want = duck(folder, sql)
    if list(got.columns) != list(want.columns):
        return f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    if len(got) != len(want):
        return f"row counts differ: {len(got)} vs {len(want)}"
    a, b = rows_of(got), rows_of(want)
    for x, y in zip(a, b):
        if x != y:
            return f"first differing row: {x} vs {y}"
    return None
