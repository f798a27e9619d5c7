"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from tagseries.functions.scalars import (
    FINITE_NUMBER_PATTERN,
    add_micros,
    file_name_counter,
    file_name_end,
    file_name_range,
    file_stamp_text,
    format_ts,
    micros_between,
    ntz,
    ntz_micros,
    parse_stamp,
    quote_literal,
    run_clock,
    tag_from_formula,
    to_number,
    valid_formula,
)

__all__ = [
    "FINITE_NUMBER_PATTERN",
    "add_micros",
    "file_name_counter",
    "file_name_end",
    "file_name_range",
    "file_stamp_text",
    "format_ts",
    "micros_between",
    "ntz",
    "ntz_micros",
    "parse_stamp",
    "quote_literal",
    "run_clock",
    "tag_from_formula",
    "to_number",
    "valid_formula",
]
