"""Named-file writer and CSV rendering: exact bytes, empty files, code pages, reruns."""

import os

from pyspark.sql import functions as F

from tagseries.plans.window_files import write_window_files
from tagseries.sinks.files import write_named_files
from tagseries.sinks.text import csv_line


def test_exact_names_order_and_empty_files(spark, scratch):
    lines = spark.createDataFrame([("a.csv", 2, "second"), ("a.csv", 1, "first"), ("b.csv", 1, "only")],
                                  "file_name string, n int, line string")
    files = spark.createDataFrame([("a.csv",), ("b.csv",), ("empty.csv",)], "file_name string")
    manifest = write_named_files(lines, scratch, [F.col("n")], files=files, newline="\n")
    assert sorted(os.listdir(scratch)) == ["a.csv", "b.csv", "empty.csv"]
    assert open(os.path.join(scratch, "a.csv"), "rb").read() == b"first\nsecond\n"
    assert open(os.path.join(scratch, "empty.csv"), "rb").read() == b""
    counts = {r.file_name: r.line_count for r in manifest.collect()}
    assert counts == {"a.csv": 2, "b.csv": 1, "empty.csv": 0}
    write_named_files(lines, scratch, [F.col("n")], files=files, newline="\n")
    assert open(os.path.join(scratch, "a.csv"), "rb").read() == b"first\nsecond\n"


def test_preamble_and_windows_1252(spark, scratch):
    # the tag text is made up for the test
    rows = spark.createDataFrame([("dataset_00000000.csv", "æø€", "1")], "file_name string, tag string, value string")
    files = spark.createDataFrame([("dataset_00000000.csv",), ("dataset_00000001.csv",)], "file_name string")
    write_window_files(rows, files, scratch, ["tag", "value"], ["tag"], dialect="plain",
                       preamble=["[Data]", "Tagname,TimeStamp,Value"], encoding="cp1252")
    assert open(os.path.join(scratch, "dataset_00000001.csv"), "rb").read() == b"[Data]\r\nTagname,TimeStamp,Value\r\n"
    body = open(os.path.join(scratch, "dataset_00000000.csv"), "rb").read()
    assert body.endswith(b"\xe6\xf8\x80,1\r\n")


def test_dialects(spark):
    df = spark.createDataFrame([("x,y", 'say "hi"', None, " pad ")], "a string, b string, c string, d string")
    rfc = df.select(csv_line(df, ["a", "b", "c", "d"], "rfc4180")).first()[0]
    plain = df.select(csv_line(df, ["a", "b", "c", "d"], "plain")).first()[0]
    assert rfc == '"x,y","say ""hi""",, pad '
    assert plain == 'x,y,say "hi",, pad '


def test_paths_mean_the_same_to_spark_and_to_the_writer(spark):
    from tagseries.sinks.files import full_path, open_filesystem

    assert full_path(spark, "/data/out") == "file:/data/out" and open_filesystem("file:/data/out")[1] == "/data/out"
    assert full_path(spark, "s3a://bucket/out") == "s3a://bucket/out"


def test_each_file_of_a_day_starts_with_the_header(spark, scratch, tables_root):
    import glob
    import os

    from tagseries.queries.history import csv_header_lines
    from tagseries.session import work_root

    pattern = work_root(spark).removeprefix("file:") + "/runs/header_lines-*"
    before = set(glob.glob(pattern))
    lines = csv_header_lines(spark, os.path.join(tables_root, "sf0.001")).where("not is_header").count()
    (made,) = set(glob.glob(pattern)) - before
    texts = [open(path, newline="").read() for path in glob.glob(f"{made}/*.csv")]
    assert len(texts) == 24 and all(t.startswith("timestamp,value,tag\r\n") for t in texts)
    assert sum(t.count("\r\n2024-03-10 ") for t in texts) == lines


def test_times_and_numbers_are_not_searched_for_quotes(spark):
    """They never need any, and the search took longer than writing the text."""
    rows = spark.sql("SELECT timestamp_ntz'2024-03-10 01:02:03.5' AS ts, 1.5D AS n, 'a,b' AS tag")
    lines = [rows.select(csv_line(rows, columns).alias("line")) for columns in (["ts", "n"], ["ts", "n", "tag"])]
    assert [df.first()["line"] for df in lines] == ["2024-03-10 01:02:03.500,1.5", '2024-03-10 01:02:03.500,1.5,"a,b"']
    searches = [df._jdf.queryExecution().analyzed().toString().count("RLIKE") for df in lines]
    assert searches == [0, 1]


def test_text_is_written_whole_in_any_encoding(spark, scratch):
    """Files that share a batch, with letters of several bytes and a file without text."""
    rows = [("a.csv", "Støperi"), ("a.csv", "€ 1"), ("b.csv", None), ("c.csv", ""), ("c.csv", "日")]
    lines = spark.createDataFrame(rows, "file_name string, line string")
    for encoding in ("utf-8", "cp1252"):
        made = {r["file_name"]: (r["line_count"], r["byte_count"]) for r in write_named_files(lines, f"{scratch}/{encoding}", [lines["line"]], encoding=encoding).collect()}
        texts = {"a.csv": "Støperi\r\n€ 1\r\n", "b.csv": "", "c.csv": "\r\n日\r\n"}
        for name, text in texts.items():
            with open(f"{scratch}/{encoding}/{name}", "rb") as file:
                data = file.read()
            assert data == text.encode(encoding, errors="replace") and made[name] == (text.count("\r\n"), len(data))
