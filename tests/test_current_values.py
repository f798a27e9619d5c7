"""The table of current values over late samples, ties and a restart."""

import os

from tagseries.streaming.common import read_ordered_stream, run_available
from tagseries.streaming.current_values import SCHEMA, current_values, start_current_values


def test_current_values_go_on_after_a_restart(spark, scratch):
    def arrive(number, rows):
        spark.createDataFrame(rows, "tag_name string, day int, raw_value string, quality_detail int").selectExpr(
            "tag_name", "CAST(make_date(2024, 3, day) AS TIMESTAMP_NTZ) AS ts", "raw_value", "quality_detail").coalesce(1).write.parquet(f"{scratch}/new/{number}")
        part = next(n for n in os.listdir(f"{scratch}/new/{number}") if n.endswith(".parquet"))
        os.makedirs(f"{scratch}/in", exist_ok=True)
        os.link(f"{scratch}/new/{number}/{part}", f"{scratch}/in/{number}.parquet")

    def run():
        run_available(start_current_values(read_ordered_stream(spark, f"{scratch}/in", SCHEMA), f"{scratch}/table", f"{scratch}/checkpoint"))
        return {r["tag_name"]: (r["ts"].day, r["raw_value"], r["quality_detail"]) for r in current_values(spark, f"{scratch}/table").collect()}

    assert current_values(spark, f"{scratch}/table").count() == 0
    arrive(0, [("a", 5, "1", 192), ("b", 5, None, None), ("gone quiet", 1, "x", 0)])
    arrive(1, [("a", 4, "late", 192), ("b", 5, "", None), ("b", 5, "", 0), (None, 5, "1", 0)])
    assert run() == {"a": (5, "1", 192), "b": (5, "", 0), "gone quiet": (1, "x", 0)}
    for number in range(2, 7):
        arrive(number, [("a", 3 + number, None, None), ("a", 3, "late", 192), (f"new {number}", 2, "1", 1)])
    assert run() == {"a": (9, None, None), "b": (5, "", 0), "gone quiet": (1, "x", 0), **{f"new {n}": (2, "1", 1) for n in range(2, 7)}}
    assert run()["a"] == (9, None, None)
