"""Scalar column functions.

Everything here is a composition of built-in ``pyspark.sql.functions`` so it
stays inside whole-stage code generation. Times are ``timestamp_ntz``
(zone-less local plant time); literals are built from text so the session
zone never shifts them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain finite decimal or exponent text: optional sign, digits with an optional
# point, optional exponent. Rejects NaN, inf, hex floats, 'd'/'f' suffixes and
# comma decimals, which Spark's own cast would otherwise accept or misread.
FINITE_NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Timestamp text styles used by the export files and lab extracts.
TS_STYLES = {
    "seconds": "yyyy-MM-dd HH:mm:ss",
    "millis": "yyyy-MM-dd HH:mm:ss.SSS",
    "compact": "yyyyMMddHHmmss",
    "ddmmyy": "ddMMyy",
    "date": "yyyy-MM-dd",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value) -> Column:
    """A ``timestamp_ntz`` literal from a datetime or 'yyyy-MM-dd HH:mm:ss[.ffffff]' text."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def to_number(c) -> Column:
    """Text to double, null unless it is plain finite numeric text.

    Outer spaces are ignored. Empty text, NaN, infinities, comma decimals and
    any other text give null; the row itself is kept by the caller.
    """
    text = F.trim(_col(c))
    value = F.when(text.rlike(FINITE_NUMBER_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def valid_formula(formula) -> Column:
    """True when a map formula is long enough to hold a tag name (10+ characters after rtrim)."""
    return F.coalesce(F.length(F.rtrim(_col(formula))) >= 10, F.lit(False))


def tag_from_formula(formula) -> Column:
    """Cut the exported tag name out of a map formula.

    Trailing spaces are removed, then the first 8 and last 2 characters are
    dropped and each '/' becomes '\\'. Null for null or too-short formulas.
    """
    trimmed = F.rtrim(_col(formula))
    inner = F.substring(trimmed, F.lit(9), F.length(trimmed) - 10)
    return F.when(F.length(trimmed) >= 10, F.replace(inner, F.lit("/"), F.lit("\\")))


def ntz_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz``, from its date and time parts.

    Built from parts because ``timestamp_diff`` and ``date_format`` read a
    zone-less time through the session zone, which moves times that fall in a
    daylight-saving gap.
    """
    c = _col(ts)
    days = F.unix_date(F.to_date(c)).cast("long")
    clock = (F.hour(c) * 3600 + F.minute(c) * 60).cast("long")
    frac = (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")
    return days * F.lit(86_400_000_000) + clock * F.lit(1_000_000) + frac


def format_ts(c, style: str = "seconds") -> Column:
    """Format a ``timestamp_ntz`` as one of ``TS_STYLES``, independent of the session zone."""
    t = _col(c)
    d = F.to_date(t)
    sec = F.extract(F.lit("SECOND"), t)
    whole = F.floor(sec).cast("int")
    millis = F.floor((sec - F.floor(sec)) * 1000).cast("int")
    parts = {
        "seconds": ("%04d-%02d-%02d %02d:%02d:%02d", [F.year(d), F.month(d), F.dayofmonth(d), F.hour(t),
                                                     F.minute(t), whole]),
        "millis": ("%04d-%02d-%02d %02d:%02d:%02d.%03d", [F.year(d), F.month(d), F.dayofmonth(d), F.hour(t),
                                                          F.minute(t), whole, millis]),
        "compact": ("%04d%02d%02d%02d%02d%02d", [F.year(d), F.month(d), F.dayofmonth(d), F.hour(t), F.minute(t),
                                                  whole]),
        "ddmmyy": ("%02d%02d%02d", [F.dayofmonth(d), F.month(d), F.pmod(F.year(d), F.lit(100))]),
        "date": ("%04d-%02d-%02d", [F.year(d), F.month(d), F.dayofmonth(d)]),
    }
    if style not in parts:
        return F.date_format(t, style)
    fmt, cols = parts[style]
    text = t.cast("timestamp_ntz").cast("string")  # with as many digits after the second as it has, or none
    cut = {
        "seconds": F.substring(text, 1, 19),
        "millis": F.substring(F.overlay(F.lit("0000-00-00 00:00:00.000"), text, 1), 1, 23),
        "compact": F.translate(F.substring(text, 1, 19), "- :", ""),
        "date": F.substring(text, 1, 10),
    }
    # format strings are parsed again for every row, so they are left to times whose year hasn't four digits
    formatted = F.when(t.isNotNull(), F.format_string(fmt, *cols))
    return F.when(F.year(t).between(1, 9999), cut[style]).otherwise(formatted) if style in cut else formatted


def micros_between(start, end) -> Column:
    """Whole microseconds from ``start`` to ``end`` (both ``timestamp_ntz``), zone-independent."""
    return ntz_micros(end) - ntz_micros(start)


def add_micros(ts, micros) -> Column:
    """``ts`` shifted by a number of microseconds (column or int)."""
    if not isinstance(micros, Column):
        micros = F.lit(int(micros))
    return F.timestamp_add("MICROSECOND", micros, _col(ts))


def run_clock(now=None) -> _dt.datetime:
    """The run's clock, read once: ``now`` when given (tests, reruns), else the local wall clock."""
    if now is None:
        return _dt.datetime.now().replace(microsecond=0)
    return now if isinstance(now, _dt.datetime) else _dt.datetime.fromisoformat(str(now))


def file_stamp_text(name) -> Column:
    """The part of a file's base name after its last '_' (whole name if none), up to the first '.'."""
    return F.substring_index(F.substring_index(_col(name), "_", -1), ".", 1)


def parse_stamp(text) -> Column:
    """Parse exactly 14 digits 'yyyyMMddHHmmss' into ``timestamp_ntz``; null otherwise."""
    t = _col(text)
    ok = t.rlike(r"^[0-9]{14}$")
    parsed = F.try_make_timestamp_ntz(
        F.substring(t, 1, 4).cast("int"),
        F.substring(t, 5, 2).cast("int"),
        F.substring(t, 7, 2).cast("int"),
        F.substring(t, 9, 2).cast("int"),
        F.substring(t, 11, 2).cast("int"),
        F.substring(t, 13, 2).cast("decimal(8,6)"),
    )
    return F.when(ok, parsed)


def file_name_end(window_end, prefix: str = "ExportData_", suffix: str = ".csv") -> Column:
    """'ExportData_<end as yyyyMMddHHmmss>.csv'."""
    return F.concat(F.lit(prefix), format_ts(window_end, "compact"), F.lit(suffix))


def file_name_range(window_start, window_end, prefix: str = "ExportData_", suffix: str = ".csv") -> Column:
    """'ExportData_<start>_<end>.csv' with both stamps as yyyyMMddHHmmss."""
    return F.concat(F.lit(prefix), format_ts(window_start, "compact"), F.lit("_"),
                    format_ts(window_end, "compact"), F.lit(suffix))


def file_name_counter(window_no, prefix: str = "dataset_", suffix: str = ".csv", digits: int = 8) -> Column:
    """'dataset_<counter zero-padded to 8 digits>.csv'; longer counters keep all digits."""
    return F.concat(F.lit(prefix), F.format_string(f"%0{digits}d", _col(window_no).cast("long")), F.lit(suffix))


def quote_literal(c) -> Column:
    """Wrap text in single quotes, doubling embedded single quotes; no length limit."""
    return F.concat(F.lit("'"), F.replace(_col(c), F.lit("'"), F.lit("''")), F.lit("'"))
