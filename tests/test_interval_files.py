"""Interval files: the written Windows-1252 files decode to exactly the lines the query reports."""

import datetime as dt
import os

from tagseries.plans.exports import export_intervals, interval_file_lines, interval_rows
from tagseries.sources.tables import load_table

START, END, WIDTH = "2024-03-10 00:00:00", "2024-03-10 06:00:00", dt.timedelta(minutes=10)


def test_files_round_trip_to_reported_lines(spark, tables_root, scratch):
    folder = os.path.join(tables_root, "sf0.001")
    samples, tag_map = load_table(spark, folder, "process_values"), load_table(spark, folder, "formula_tags")
    export_intervals(spark, samples, tag_map, START, END, WIDTH, scratch)
    rows = interval_rows(samples, tag_map, START, END, WIDTH)
    reported = {}
    for r in interval_file_lines(spark, rows, START, END, WIDTH).collect():
        reported.setdefault(r.file_name, {})[r.line_no] = r.line
    assert sorted(os.listdir(scratch)) == sorted(reported) and len(reported) == 36
    for name, lines in reported.items():
        text = open(os.path.join(scratch, name), "rb").read().decode("cp1252")
        assert text.split("\r\n")[:-1] == [lines[i] for i in sorted(lines)]
        assert lines[1] == "[Data]" and lines[2] == "Tagname,TimeStamp,Value"
    data_lines = sum(len(v) - 2 for v in reported.values())
    assert data_lines == rows.count()
