"""Queries over the export tag list: numbering, batches for batched requests, count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagseries.operators.tags import batch_lists, corrected_tags, number_tags, tag_batches as cut_batches, \
    tag_count as count_tags
from tagseries.session import new_run_dir
from tagseries.sources.tables import load_table

BATCH_SIZE = 50


def tag_numbering(spark: SparkSession, folder: str) -> DataFrame:
    """The export tag list numbered from 1 in name order (nulls first)."""
    return number_tags(load_table(spark, folder, "export_tags")).select("rn", "tag_name")


TAG_NUMBERING_SQL = "SELECT row_number() OVER (ORDER BY tag_name NULLS FIRST) AS rn, tag_name FROM export_tags"


def tag_count(spark: SparkSession, folder: str) -> DataFrame:
    """The number of export tag list rows (nulls and repeats counted); null for an empty list."""
    return count_tags(load_table(spark, folder, "export_tags"))


TAG_COUNT_SQL = "SELECT CASE WHEN count(*) > 0 THEN count(*) END AS tag_count FROM export_tags"


def tag_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The numbered tag list cut into batches of 50."""
    return cut_batches(load_table(spark, folder, "export_tags"), BATCH_SIZE).select("rn", "tag_name", "batch_no")


TAG_BATCHES_SQL = f"""
SELECT rn, tag_name, CAST((rn - 1) // {BATCH_SIZE} + 1 AS BIGINT) AS batch_no
FROM (SELECT row_number() OVER (ORDER BY tag_name NULLS FIRST) AS rn, tag_name FROM export_tags)
"""


def tag_batch_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch of 50 tags: the comma-joined quoted names used to request their history."""
    return batch_lists(cut_batches(load_table(spark, folder, "export_tags"), BATCH_SIZE))


TAG_BATCH_LISTS_SQL = f"""
SELECT CAST((rn - 1) // {BATCH_SIZE} + 1 AS BIGINT) AS batch_no,
       CASE WHEN count(tag_name) > 0 THEN
         string_agg('''' || replace(tag_name, '''', '''''') || '''', ',' ORDER BY rn) END AS tag_list,
       count(tag_name) AS names
FROM (SELECT row_number() OVER (ORDER BY tag_name NULLS FIRST) AS rn, tag_name FROM export_tags)
GROUP BY 1
"""


def tag_list_correction(spark: SparkSession, folder: str) -> DataFrame:
    """The export tag list in the history's own spelling; entries without any history are written to a table of their own."""
    matched, unmatched = corrected_tags(load_table(spark, folder, "tag_history"), load_table(spark, folder, "export_tags"))
    unmatched.write.parquet(new_run_dir(spark, "tag_list_correction") + "/unmatched")
    return matched


TAG_LIST_CORRECTION_SQL = """
WITH names AS (SELECT tag_name, count(*) AS history_rows FROM tag_history GROUP BY tag_name)
SELECT n.tag_name, count(*) AS listed_count, count(*) FILTER (WHERE t.tag_name = n.tag_name) AS exact_count, any_value(history_rows) AS history_rows
FROM names n JOIN export_tags t ON lower(rtrim(t.tag_name, ' ')) = lower(rtrim(n.tag_name, ' '))
GROUP BY n.tag_name
"""
