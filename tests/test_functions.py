"""Scalar functions: number parsing, tag names from formulas, stamps, quoting, zone-free formatting."""

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tagseries.functions import (file_name_counter, file_stamp_text, format_ts, ntz, parse_stamp, quote_literal,
                                 tag_from_formula, to_number)


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_to_number_accepts_only_plain_finite_text(spark):
    raw = ["1.5", "1e3", "524500.0e-3", " 7 ", "-2", ".5", "1,5", "ON", "NaN", "inf", "1d", "0x1p3", "", " ",
           None, "Åpen", "1e999"]
    want = [1.5, 1000.0, 524.5, 7.0, -2.0, 0.5, None, None, None, None, None, None, None, None, None, None, None]
    assert _one(spark, raw, to_number) == want


def test_tag_from_formula(spark):
    raw = ["HISTAG('Ovn 2/LI-00031/PV')  ", "READTAG(A/B/PV);", "X", "", None, "HISTAG()"]
    assert _one(spark, raw, tag_from_formula) == ["Ovn 2\\LI-00031\\PV", "A\\B\\PV", None, None, None, None]


def test_file_stamp_text_and_parse(spark):
    names = ["ExportData_20240301000000_20240301010000.csv", "ExportData_20240301010000.csv", "notes.csv",
             "ExportData_draft.csv", "ExportData_20241399000000.csv"]
    texts = _one(spark, names, file_stamp_text)
    assert texts == ["20240301010000", "20240301010000", "notes", "draft", "20241399000000"]
    stamps = _one(spark, texts, parse_stamp)
    assert stamps[:2] == [dt.datetime(2024, 3, 1, 1, 0)] * 2
    assert stamps[2:] == [None, None, None]


def test_quote_literal_doubles_quotes_and_keeps_length(spark):
    long = "x" * 300
    assert _one(spark, ["a'b", long], quote_literal) == ["'a''b'", f"'{long}'"]


def test_counter_names_keep_all_digits(spark):
    got = _one(spark, [0, 42, 123456789], file_name_counter, "long")
    assert got == ["dataset_00000000.csv", "dataset_00000042.csv", "dataset_123456789.csv"]


def test_formatting_ignores_the_session_zone():
    spark = SparkSession.getActiveSession()
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.range(1).select(ntz("2024-03-10 02:30:00.123456").alias("ts"))
        row = df.select(format_ts("ts", "millis").alias("m"), format_ts("ts", "compact").alias("c")).collect()[0]
        assert row.m == "2024-03-10 02:30:00.123"
        assert row.c == "20240310023000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_run_clock():
    import datetime as _dt

    from tagseries.functions import run_clock

    assert run_clock("2024-04-01 12:00:00") == _dt.datetime(2024, 4, 1, 12)


def test_number_text_both_ways(spark):
    from tagseries.functions import to_number
    from tagseries.sinks.text import field_text

    rows = spark.createDataFrame([("1.5",), ("1.5\n",), (" 2 ",)], "t string").select(to_number("t")).collect()
    assert [r[0] for r in rows] == [1.5, None, 2.0]
    values = [1e7, -1e30, 1.25e-5, 0.1, 123456789.125, 1e300]
    numbers = spark.createDataFrame([(v,) for v in values], "v double")
    texts = [r[0] for r in numbers.select(field_text(numbers, "v")).collect()]
    assert [float(t) for t in texts] == values and not any("E" in t for t in texts)


def test_paths_mean_what_they_mean_to_spark():
    from tagseries.sinks.files import open_filesystem

    assert [open_filesystem(p)[1] for p in ("/a/b", "file:/a/b", "file:///a/b")] == ["/a/b"] * 3


def test_format_ts_of_short_and_long_times(spark):
    times = ["2024-03-10 02:30:00", "2024-03-10 02:30:05.1", "2024-03-10 02:30:05.129999", "0900-01-02 03:04:05.06", "+12024-03-10 02:30:00.1"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate([*times, None])], "i int, t string").withColumn("t", F.col("t").cast("timestamp_ntz"))
    got = {style: [r[0] for r in frame.orderBy("i").select(format_ts("t", style)).collect()] for style in ("seconds", "millis", "compact", "date")}
    assert got["millis"] == ["2024-03-10 02:30:00.000", "2024-03-10 02:30:05.100", "2024-03-10 02:30:05.129", "0900-01-02 03:04:05.060", "12024-03-10 02:30:00.100", None]
    assert got["seconds"] == [t and t[:-4] for t in got["millis"]] and got["date"] == [t and t[:-13] for t in got["millis"]]
    assert got["compact"] == ["20240310023000", "20240310023005", "20240310023005", "09000102030405", "120240310023000", None]
