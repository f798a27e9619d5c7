"""The streaming interval export on made-up samples: exact rows and file bytes, also after a restart."""

import datetime as dt
import os

from tagseries.streaming.interval_export import stream_intervals

START = dt.datetime(2024, 3, 1)
SCHEMA = "ts timestamp_ntz, pv_short_name string, num_data double"


def test_rows_files_and_restart(spark, scratch):
    formulas = [("p", "12345678Ovn/T1')", 1), ("q", "12345678B/T2')", 0)]
    tag_map = spark.createDataFrame(formulas, "short_name string, formula string, for_export int")

    def run(rows):
        samples = [(START + dt.timedelta(minutes=m), name, value) for m, name, value in rows]
        spark.createDataFrame(samples, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{scratch}/in")
        stream_intervals(stream, tag_map, f"{scratch}/files", f"{scratch}/state", rows_path=f"{scratch}/rows").awaitTermination()
        found = [(r["window_no"], r["tag"], (r["ts"] - START).seconds // 60, r["value"]) for r in spark.read.parquet(f"{scratch}/rows").collect()]
        files = {}
        for name in sorted(os.listdir(f"{scratch}/files")):
            with open(f"{scratch}/files/{name}", "rb") as file:
                files[name] = file.read()
        return sorted(found, key=str), files

    # the unmapped samples at minutes 45 and 46 close the first window
    rows, files = run([(1, "p", 1.5), (1, "p", 1.5), (2, "p", float("nan")), (3, "q", 7.0), (12, "p", 2.0), (45, "x", 0.0), (46, "x", 0.0)])
    first = [(0, "Ovn\\T1", 1, 1.5), (0, "Ovn\\T1", 1, 1.5), (0, "Ovn\\T1", 2, None)]
    assert rows == first and list(files) == ["dataset_00000000.csv"]
    lines = files["dataset_00000000.csv"].decode("cp1252").split("\r\n")
    assert lines[:2] == ["[Data]", "Tagname,TimeStamp,Value"] and len([x for x in lines[2:] if x.startswith("Ovn\\T1,")]) == 3
    rows, later = run([(90, "x", 0.0)])
    assert rows == [*first, (1, "Ovn\\T1", 12, 2.0)]
    assert list(later) == ["dataset_00000000.csv", "dataset_00000001.csv"] and later["dataset_00000000.csv"] == files["dataset_00000000.csv"]
