"""JDBC sources: a scoped query after a session statement, and windowed history reads.

Both are thin uses of Spark's JDBC reader. The windowed read turns each time
window into one partition predicate, so windows are fetched in parallel and
each request stays bounded, as the export scripts bound theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagseries.operators.windows import to_datetime


def read_jdbc(spark: SparkSession, url: str, query: str, init_sql: str | None = None, fetch_size: int = 5000,
              options: dict | None = None) -> DataFrame:
    """Run ``query`` on the database at ``url`` and return its rows with the source's own columns.

    ``init_sql`` runs once per connection before the query (for example a
    session date format). ``fetch_size`` is the rows fetched per round trip,
    independent of any chunking of the output.
    """
    reader = spark.read.format("jdbc").option("url", url).option("query", query).option(
        "fetchsize", str(fetch_size))
    if init_sql:
        reader = reader.option("sessionInitStatement", init_sql)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def window_predicates(windows: list[tuple], ts_column: str = "DateTime", tags: list[str] | None = None,
                      tag_column: str = "TagName") -> list[str]:
    """One WHERE clause per (start, end) window: ``start <= ts < end``, optionally with a tag list."""
    preds = []
    tag_clause = ""
    if tags:
        quoted = ",".join("'" + t.replace("'", "''") + "'" for t in tags)
        tag_clause = f" AND {tag_column} IN ({quoted})"
    for start, end in windows:
        s = to_datetime(start).isoformat(sep=" ", timespec="milliseconds")
        e = to_datetime(end).isoformat(sep=" ", timespec="milliseconds")
        preds.append(f"{ts_column} >= '{s}' AND {ts_column} < '{e}'{tag_clause}")
    return preds


def read_history_windows(spark: SparkSession, url: str, table: str, windows: list[tuple],
                         ts_column: str = "DateTime", tags: list[str] | None = None, tag_column: str = "TagName",
                         tags_per_request: int = 50, properties: dict | None = None) -> DataFrame:
    """Read ``table`` with one request for each window and at most ``tags_per_request`` tags, each in a partition of its own."""
    preds = request_predicates(windows, tags, tags_per_request, ts_column, tag_column)
    return spark.read.jdbc(url, table, predicates=preds, properties=properties or {})


def request_predicates(windows: list[tuple], tags: list[str] | None, tags_per_request: int = 50, ts_column: str = "DateTime",
                       tag_column: str = "TagName") -> list[str]:
    """WHERE clauses that ask for every window and listed tag exactly once; names listed twice are asked for once.

    Without ``tags`` (None) a request reads all tags of its window; an empty list asks for nothing.
    """
    if tags is None:
        return window_predicates(windows, ts_column)
    names = sorted(set(tags))
    batches = [names[i:i + tags_per_request] for i in range(0, len(names), tags_per_request)]
    return [p for batch in batches for p in window_predicates(windows, ts_column, batch, tag_column)] or ["1 = 0"]
