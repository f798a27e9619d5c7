"""The archive of overlapping export files, and reading unquoted files, on made-up lines."""

import datetime as dt
from tagseries.sources.exports import read_exports


def _write(folder, **files):
    for name, lines in files.items():
        with open(f"{folder}/{name}.csv", "w", newline="", encoding="utf-8") as out:
            out.write("".join(line + "\r\n" for line in lines))


def test_unquoted_files_keep_every_line(spark, tmp_path):
    _write(tmp_path, ExportData_20240310010000=['2024-03-10 00:00:00.000,"open,a', "2024-03-10 00:01:00.000,2,a", '2024-03-10 00:02:00.000,3,"b"'])
    rows = read_exports(spark, str(tmp_path), dialect="plain").orderBy("ts").collect()
    assert [(r["value"], r["tag"]) for r in rows] == [(None, "a"), (2.0, "a"), (3.0, '"b"')]
