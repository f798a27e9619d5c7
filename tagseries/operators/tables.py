"""Operators on plain tables: scoping, parent/child joins, ordered chunks, sheet lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagseries.operators.ordinals import chunk_of, with_ordinal


def scope(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; null never matches."""
    return df.where(F.col(column) == F.lit(value))


def with_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Rows whose ``column`` starts with ``prefix`` (case-sensitive, no trimming)."""
    return df.where(F.col(column).startswith(F.lit(prefix)))


def flagged(df: DataFrame, column: str) -> DataFrame:
    """Rows whose flag column equals the number 1 (text is compared as a number; null drops)."""
    c = F.col(f"`{column}`")
    if isinstance(df.schema[column].dataType, T.StringType):
        c = F.trim(c).try_cast("double")
    return df.where(c == 1)


def children_of(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
                carry: dict[str, str] | None = None) -> DataFrame:
    """Child rows joined to every matching parent row (inner), keeping the child's columns.

    A parent stored twice doubles its children, as a database join does.
    ``carry`` maps parent columns to names to bring along (e.g. the parent's
    creation time for ordering).
    """
    carry = carry or {}
    p = parent.select(F.col(parent_key).alias("_parent_key"), *[F.col(k).alias(v) for k, v in carry.items()])
    joined = child.join(p, child[child_key] == p["_parent_key"], "inner")
    return joined.select(*[child[c] for c in child.columns], *[F.col(v) for v in carry.values()])


def number_chunks(df: DataFrame, order_by: list[Column], size: int, row_no: str = "row_no",
                  chunk_no: str = "chunk_no") -> DataFrame:
    """Number rows in ``order_by`` order across the whole table and give each its chunk of ``size`` rows."""
    return with_ordinal(df, order_by, row_no).withColumn(chunk_no, chunk_of(row_no, size))


def lookup_join(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
                suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Inner many-to-many join on differently named keys where null keys match each other.

    Columns present on both sides (other than the keys) get ``suffixes``.
    Every left column comes first, then every right column.
    """
    shared = (set(left.columns) & set(right.columns)) - {left_on, right_on}
    l_sel = [F.col(f"`{c}`").alias(c + suffixes[0] if c in shared else c) for c in left.columns]
    r_sel = [F.col(f"`{c}`").alias(c + suffixes[1] if c in shared else c) for c in right.columns]
    lk, rk = "_lk_left", "_lk_right"
    l2 = left.select(*l_sel, F.col(f"`{left_on}`").alias(lk))
    r2 = right.select(*r_sel, F.col(f"`{right_on}`").alias(rk))
    joined = l2.join(r2, l2[lk].eqNullSafe(r2[rk]), "inner")
    names = [c + suffixes[0] if c in shared else c for c in left.columns] + \
            [c + suffixes[1] if c in shared else c for c in right.columns]
    return joined.select(*[F.col(f"`{n}`") for n in names])


def table_changes(previous: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Rows that differ between two states of a table with a unique ``key``: ``change``, ``changed_columns``, then the table's columns.

    ``change`` is 'new', 'deleted' or 'changed'; ``changed_columns`` names what differs in a changed row, in
    table order, joined by commas. Nulls equal nulls, and NaN equals NaN. Deleted rows show their old values.
    """
    columns = current.columns
    old = previous.select(F.struct(*columns).alias("old"))
    new = current.select(F.struct(*columns).alias("new"))
    both = old.join(new, F.col("old")[key] == F.col("new")[key], "full")
    differing = F.array_compact(F.array(*(F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in columns)))
    change = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "deleted").when(F.size(differing) > 0, "changed")
    compared = both.select(change.alias("change"), F.when(change == "changed", F.array_join(differing, ",")).alias("changed_columns"),
                           F.coalesce("new", "old").alias("row"))
    return compared.where("change IS NOT NULL").select("change", "changed_columns", "row.*")
