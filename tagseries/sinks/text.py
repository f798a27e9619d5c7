"""Render rows as CSV text lines with built-in expressions.

Two dialects:

- ``rfc4180``: a field holding a comma, double quote, CR or LF is wrapped in
  double quotes with inner quotes doubled; other text is written as is.
- ``plain``: the bulk-copy text format: fields joined by commas, nothing
  quoted or escaped, so a comma inside a value yields extra fields.

Null and empty text are both an empty, unquoted field. Lines are built on the
JVM (``concat_ws`` over per-field expressions), so rendering stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagseries.functions.scalars import TS_STYLES, format_ts

_NEEDS_QUOTES = r'[,"\r\n]'


def field_text(df: DataFrame, name: str, ts_style: str = "millis") -> Column:
    """Text of one column: timestamps in ``ts_style``, numbers and text via cast."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.TimestampNTZType):
        return format_ts(c, ts_style)
    if isinstance(dtype, T.TimestampType):
        return F.date_format(c, TS_STYLES.get(ts_style, ts_style))
    if isinstance(dtype, T.StringType):
        return c
    text = c.cast("string")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):  # plain digits instead of 1.0E7; infinity has none
        digits = F.regexp_replace(F.format_string("%.340f", c.cast("double")), r"[.]?0+$", "")
        return F.when(text.contains("E"), digits).otherwise(text)
    return text


def quote_field(text: Column, dialect: str = "rfc4180") -> Column:
    """One CSV field: empty for null, quoted per the dialect."""
    if dialect == "plain":
        return F.coalesce(text, F.lit(""))
    if dialect != "rfc4180":
        raise ValueError("dialect must be 'rfc4180' or 'plain'")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike(_NEEDS_QUOTES), quoted).otherwise(text), F.lit(""))


def csv_line(df: DataFrame, columns: list[str], dialect: str = "rfc4180", ts_style: str = "millis") -> Column:
    """A CSV line (no terminator) of ``columns`` of ``df``."""
    # numbers and times in the named styles never need quotes, so they aren't searched for reasons to
    plain = {c for c in columns if isinstance(df.schema[c].dataType, T.NumericType)
             or (isinstance(df.schema[c].dataType, T.TimestampNTZType) and ts_style in TS_STYLES)}
    return F.concat_ws(",", *[quote_field(field_text(df, c, ts_style), "plain" if c in plain else dialect) for c in columns])


def header_line(names: list[str], dialect: str = "rfc4180") -> str:
    """The header line for ``names``, quoted like data fields."""
    if dialect == "plain":
        return ",".join(names)
    out = []
    for n in names:
        if any(ch in n for ch in ',"\r\n'):
            n = '"' + n.replace('"', '""') + '"'
        out.append(n)
    return ",".join(out)
