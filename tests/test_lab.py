"""Ordered chunks: distributed ordinals, chunk files with one header, empty extracts."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from tagseries.operators.ordinals import with_ordinal
from tagseries.plans.lab import ExtractSpec, chunk_lines, numbered_extract, write_chunks


def test_ordinals_are_a_gapless_sorted_permutation(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice([None, rnd.randrange(50)])) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, k int")
    got = with_ordinal(df, [F.col("k").asc_nulls_last(), F.col("id")], "rn", num_partitions=7).collect()
    by_rn = sorted(got, key=lambda r: r.rn)
    assert [r.rn for r in by_rn] == list(range(1, 2001))
    keys = [(r.k is None, r.k if r.k is not None else 0, r.id) for r in by_rn]
    assert keys == sorted(keys)


def test_chunk_files_header_only_in_first(spark, scratch):
    base = dt.datetime(2024, 1, 1)
    rows = [("r1", base), ("r2", None), ("r3", base + dt.timedelta(days=1)), ("r4", base), ("r5", base)]
    df = spark.createDataFrame(rows, "request_id string, created_at timestamp_ntz")
    spec = ExtractSpec("t", df, [F.col("created_at").asc_nulls_last(), F.col("request_id")], df.columns)
    numbered = numbered_extract(spec, size=2, run_date="2024-04-02")
    write_chunks(numbered, spec.columns, scratch, size=2)
    files = sorted(os.listdir(scratch))
    assert files == ["020424_t_1.csv", "020424_t_2.csv", "020424_t_3.csv"]
    text = [open(os.path.join(scratch, f), encoding="utf-8", newline="").read() for f in files]
    assert text[0] == "request_id,created_at\r\nr1,2024-01-01 00:00:00\r\nr4,2024-01-01 00:00:00\r\n"
    assert text[1] == "r5,2024-01-01 00:00:00\r\nr3,2024-01-02 00:00:00\r\n"
    assert text[2] == "r2,\r\n"
    lines = chunk_lines(numbered, spec.columns, 2).where(F.col("file_name") == "020424_t_1.csv").orderBy("line_no")
    assert [r.line_no for r in lines.collect()] == [1, 2, 3]


def test_empty_extract_writes_no_file(spark, scratch):
    df = spark.createDataFrame([], "request_id string, created_at timestamp_ntz")
    spec = ExtractSpec("t", df, [F.col("request_id")], df.columns)
    numbered = numbered_extract(spec, size=2, run_date="2024-04-02")
    write_chunks(numbered, spec.columns, scratch, size=2)
    written = os.listdir(scratch) if os.path.exists(scratch) else []
    assert [f for f in written if f.endswith(".csv")] == []
