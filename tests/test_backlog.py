"""Streams that start with many files waiting take several in each micro-batch."""

from tagseries.streaming.changes import SAMPLE_SCHEMA, start_changes
from tagseries.streaming.common import backlog_files_per_trigger, read_ordered_stream, run_available


def test_a_backlog_takes_few_micro_batches(spark, scratch):
    source = f"{scratch}/in"
    rows = spark.range(48).selectExpr("timestamp_ntz'2024-03-10' + make_dt_interval(0, 0, cast(id AS int)) AS ts", "'a' AS tag_name", "cast(id AS string) AS raw_value")
    rows.repartitionByRange(48, "ts").write.parquet(source)
    files = backlog_files_per_trigger(spark, source)
    assert files == 4
    assert backlog_files_per_trigger(spark, source, batches=60) == 1
    assert backlog_files_per_trigger(spark, source, batch_bytes=2500) < 4  # however many wait, a batch stays within its size
    assert backlog_files_per_trigger(spark, f"{scratch}/none yet") == 1
    query = start_changes(read_ordered_stream(spark, source, SAMPLE_SCHEMA, files), f"{scratch}/out", f"{scratch}/state", delay="1 minute")
    run_available(query)
    assert query.lastProgress["batchId"] <= 12  # twelve with files, and one that only moves the watermark
    assert spark.read.parquet(f"{scratch}/out").count() == 46
