"""Queries over the variant sample history (``tag_history``) and the export tag list."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagseries.operators.averages import state_runtimes, weighted_averages
from tagseries.operators.changes import changes, sampling_gaps
from tagseries.operators.ordinals import with_ordinal
from tagseries.operators.series import join_tags, normalize, select_tags, tag_ranges as tag_value_ranges, \
    time_slice, with_number
from tagseries.operators.tags import tag_list_audit as audit_tag_list, tags_in_batches
from tagseries.operators.windows import assign_windows, rows_in_windows, window_grid
from tagseries.plans.window_files import file_name_for, write_window_files
from tagseries.session import new_run_dir
from tagseries.sinks.tables import overwrite_table
from tagseries.sinks.text import csv_line, header_line
from tagseries.sources.tables import load_table

DAY_START, DAY_END = "2024-03-10 00:00:00", "2024-03-11 00:00:00"
SPAN_START, SPAN_END = "2024-03-01 00:00:00", "2024-04-01 00:00:00"
HOUR = _dt.timedelta(hours=1)
FILTER_TAGS = ["FURN1.ELC.CUR.L1.PV", "K00.U00.TT'Q00001.PV", "K00.Ovn,sone 3.TT00002.PV", "k00.u00.tt00000.pv"]
HISTORY_COLUMNS = ["ts", "tag_name", "raw_value", "quality_detail"]


def _history(spark, folder):
    return load_table(spark, folder, "tag_history")


def time_slice_half_open(spark: SparkSession, folder: str) -> DataFrame:
    """History rows of 2024-03-10 with the start inclusive and the end exclusive."""
    return time_slice(_history(spark, folder), DAY_START, DAY_END, "left").select(*HISTORY_COLUMNS)


def time_slice_open(spark: SparkSession, folder: str) -> DataFrame:
    """History rows strictly inside 2024-03-10 00:00 .. 2024-03-11 00:00 (both bounds excluded)."""
    return time_slice(_history(spark, folder), DAY_START, DAY_END, "neither").select(*HISTORY_COLUMNS)


def time_slice_closed(spark: SparkSession, folder: str) -> DataFrame:
    """History rows in 2024-03-10 00:00 .. 2024-03-11 00:00 with both bounds included."""
    return time_slice(_history(spark, folder), DAY_START, DAY_END, "both").select(*HISTORY_COLUMNS)


TIME_SLICE_HALF_OPEN_SQL = f"SELECT {', '.join(HISTORY_COLUMNS)} FROM tag_history " \
    f"WHERE ts >= TIMESTAMP '{DAY_START}' AND ts < TIMESTAMP '{DAY_END}'"
TIME_SLICE_OPEN_SQL = f"SELECT {', '.join(HISTORY_COLUMNS)} FROM tag_history " \
    f"WHERE ts > TIMESTAMP '{DAY_START}' AND ts < TIMESTAMP '{DAY_END}'"
TIME_SLICE_CLOSED_SQL = f"SELECT {', '.join(HISTORY_COLUMNS)} FROM tag_history " \
    f"WHERE ts >= TIMESTAMP '{DAY_START}' AND ts <= TIMESTAMP '{DAY_END}'"


def tag_filter(spark: SparkSession, folder: str) -> DataFrame:
    """History rows whose tag is exactly one of a literal list (quote, comma and case variants)."""
    return select_tags(_history(spark, folder), FILTER_TAGS).select(*HISTORY_COLUMNS)


TAG_FILTER_SQL = f"SELECT {', '.join(HISTORY_COLUMNS)} FROM tag_history WHERE tag_name IN (" + \
    ", ".join("'" + t.replace("'", "''") + "'" for t in FILTER_TAGS) + ")"


def tag_list_join(spark: SparkSession, folder: str) -> DataFrame:
    """A day of history joined to the export tag list; a tag listed n times gives n rows per sample."""
    day = time_slice(_history(spark, folder), DAY_START, DAY_END, "left")
    return join_tags(day, load_table(spark, folder, "export_tags"), how="inner").select(
        "ts", "tag_name", "raw_value", "note")


TAG_LIST_JOIN_SQL = f"""
SELECT h.ts, h.tag_name, h.raw_value, t.note
FROM tag_history h JOIN export_tags t ON h.tag_name = t.tag_name
WHERE h.ts >= TIMESTAMP '{DAY_START}' AND h.ts < TIMESTAMP '{DAY_END}'
"""


def tag_list_semi_join(spark: SparkSession, folder: str) -> DataFrame:
    """History rows of listed tags, each row once however often its tag is listed."""
    return join_tags(_history(spark, folder), load_table(spark, folder, "export_tags"), how="semi").select(
        *HISTORY_COLUMNS)


TAG_LIST_SEMI_JOIN_SQL = f"""
SELECT {', '.join(HISTORY_COLUMNS)} FROM tag_history h
WHERE EXISTS (SELECT 1 FROM export_tags t WHERE t.tag_name = h.tag_name)
"""

# DuckDB form of "plain finite decimal or exponent text, outer spaces ignored"
NUMBER_SQL = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
              "AND isfinite(TRY_CAST(trim({c}) AS DOUBLE)) THEN TRY_CAST(trim({c}) AS DOUBLE) END")


def value_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Every history row with ``value``: the raw text as a double, or null when it is not plain finite number text."""
    return with_number(_history(spark, folder)).select("ts", "tag_name", "raw_value", "value")


VALUE_CAST_SQL = f"SELECT ts, tag_name, raw_value, {NUMBER_SQL.format(c='raw_value')} AS value FROM tag_history"


def change_only(spark: SparkSession, folder: str) -> DataFrame:
    """Each tag's whole history reduced to its first sample and the samples where the value changed."""
    return changes(_history(spark, folder).select("ts", "tag_name", "raw_value"))


CHANGE_ONLY_SQL = """
SELECT ts, tag_name, raw_value FROM (
  SELECT ts, tag_name, raw_value,
         row_number() OVER w AS rn,
         lag(raw_value) OVER w AS prev
  FROM tag_history
  WINDOW w AS (PARTITION BY tag_name ORDER BY ts, raw_value NULLS FIRST)
) WHERE rn = 1 OR prev IS DISTINCT FROM raw_value
"""


def change_only_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Change-only reduction restarted in every hourly window of March 2024."""
    placed = assign_windows(_history(spark, folder).select("ts", "tag_name", "raw_value"), SPAN_START, SPAN_END,
                            HOUR)
    return changes(placed, per="window_no").select("window_start", "ts", "tag_name", "raw_value")


CHANGE_ONLY_PER_WINDOW_SQL = f"""
SELECT window_start, ts, tag_name, raw_value FROM (
  SELECT date_trunc('hour', ts) AS window_start, ts, tag_name, raw_value,
         row_number() OVER w AS rn, lag(raw_value) OVER w AS prev
  FROM tag_history
  WHERE ts >= TIMESTAMP '{SPAN_START}' AND ts < TIMESTAMP '{SPAN_END}'
  WINDOW w AS (PARTITION BY tag_name, date_trunc('hour', ts) ORDER BY ts, raw_value NULLS FIRST)
) WHERE rn = 1 OR prev IS DISTINCT FROM raw_value
"""


def sorted_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The whole history sorted by tag, time, value (nulls first), quality (nulls first), with ``position``."""
    order = [F.col("tag_name").asc(), F.col("ts").asc(), F.col("raw_value").asc_nulls_first(),
             F.col("quality_detail").asc_nulls_first()]
    return with_ordinal(_history(spark, folder), order, "position").select("position", *HISTORY_COLUMNS)


SORTED_SAMPLES_SQL = """
SELECT row_number() OVER (ORDER BY tag_name, ts, raw_value NULLS FIRST, quality_detail NULLS FIRST) AS position,
       ts, tag_name, raw_value, quality_detail
FROM tag_history
"""


def tag_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Least and greatest numeric value per tag over the whole history (non-numeric text ignored)."""
    return tag_value_ranges(with_number(_history(spark, folder)), tag="tag_name", value="value")


TAG_RANGES_SQL = f"""
SELECT tag_name, min(v) AS min_value, max(v) AS max_value
FROM (SELECT tag_name, {NUMBER_SQL.format(c='raw_value')} AS v FROM tag_history) GROUP BY tag_name
"""


def tag_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """A closed day of history with each tag's numeric values min-max scaled over that day."""
    day = with_number(time_slice(_history(spark, folder), DAY_START, DAY_END, "both"))
    return normalize(day, tag="tag_name", value="value").select("ts", "tag_name", "value", "normalized")


TAG_NORMALIZE_SQL = f"""
WITH d AS (
  SELECT ts, tag_name, {NUMBER_SQL.format(c='raw_value')} AS value FROM tag_history
  WHERE ts >= TIMESTAMP '{DAY_START}' AND ts <= TIMESTAMP '{DAY_END}'
), r AS (SELECT tag_name, min(value) AS lo, max(value) AS hi FROM d GROUP BY tag_name)
SELECT d.ts, d.tag_name, d.value,
       CASE WHEN r.hi <> r.lo THEN (d.value - r.lo) / (r.hi - r.lo) END AS normalized
FROM d JOIN r USING (tag_name)
"""


def window_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every sample of March 2024 with its 10-minute window, windows anchored at 2024-03-01 00:00."""
    placed = assign_windows(_history(spark, folder), SPAN_START, SPAN_END, _dt.timedelta(minutes=10))
    return placed.select("window_no", "window_start", "ts", "tag_name", "raw_value")


WINDOW_ASSIGNMENT_SQL = f"""
SELECT CAST(floor(epoch_us(ts - TIMESTAMP '{SPAN_START}') / 600000000) AS BIGINT) AS window_no,
       TIMESTAMP '{SPAN_START}' + to_microseconds(
           CAST(floor(epoch_us(ts - TIMESTAMP '{SPAN_START}') / 600000000) AS BIGINT) * 600000000) AS window_start,
       ts, tag_name, raw_value
FROM tag_history WHERE ts >= TIMESTAMP '{SPAN_START}' AND ts < TIMESTAMP '{SPAN_END}'
"""

READ_DAYS = ["2024-03-10", "2024-03-12"]


def history_window_read(spark: SparkSession, folder: str) -> DataFrame:
    """History for every hour of 2024-03-10 and 2024-03-12, each row tagged with its window."""
    starts = [_dt.datetime.fromisoformat(day) for day in READ_DAYS]
    spans = [(start, start + _dt.timedelta(days=1)) for start in starts]
    grids = reduce(DataFrame.unionByName, (window_grid(spark, *span, HOUR) for span in spans))
    rows = rows_in_windows(_history(spark, folder), grids.drop("window_no"), 3600, spans=spans)
    return rows.select("window_start", "window_end", *HISTORY_COLUMNS)


HISTORY_WINDOW_READ_SQL = """
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       ts, tag_name, raw_value, quality_detail
FROM tag_history WHERE CAST(ts AS DATE) IN (DATE '2024-03-10', DATE '2024-03-12')
"""


def tag_list_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag name in the list or the history: times listed, history rows, first and last time."""
    return audit_tag_list(_history(spark, folder), load_table(spark, folder, "export_tags"))


TAG_LIST_AUDIT_SQL = """
WITH l AS (SELECT tag_name, count(*) AS c FROM export_tags WHERE tag_name IS NOT NULL GROUP BY tag_name),
     h AS (SELECT tag_name, count(*) AS c, min(ts) AS f, max(ts) AS t FROM tag_history GROUP BY tag_name)
SELECT coalesce(l.tag_name, h.tag_name) AS tag_name, coalesce(l.c, 0) AS listed_count,
       coalesce(h.c, 0) AS history_rows, h.f AS first_ts, h.t AS last_ts
FROM l FULL OUTER JOIN h ON l.tag_name = h.tag_name
"""


def _day_rows(spark, folder):
    return time_slice(_history(spark, folder), DAY_START, DAY_END, "left")


def csv_plain_lines(spark: SparkSession, folder: str) -> DataFrame:
    """A day of history rendered in the bulk-copy text format (unquoted, no header); also written out."""
    day = _day_rows(spark, folder)
    lines = day.select(csv_line(day, ["ts", "raw_value", "tag_name"], "plain").alias("line"))
    lines.write.mode("errorifexists").text(new_run_dir(spark, "plain_lines"))
    return lines


CSV_PLAIN_LINES_SQL = f"""
SELECT strftime(ts, '%Y-%m-%d %H:%M:%S.%g') || ',' || coalesce(raw_value, '') || ',' || tag_name AS line
FROM tag_history WHERE ts >= TIMESTAMP '{DAY_START}' AND ts < TIMESTAMP '{DAY_END}'
"""


def csv_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    """A day of history rendered as standard CSV with a ``timestamp,value,tag`` header.

    Also written as one file for each hour, each with the header at its top.
    """
    day = _day_rows(spark, folder)
    data = day.select(F.lit(False).alias("is_header"),
                      csv_line(day, ["ts", "raw_value", "tag_name"], "rfc4180").alias("line"))
    header = header_line(["timestamp", "value", "tag"])
    placed = assign_windows(day, DAY_START, DAY_END, HOUR).withColumn("file_name", file_name_for("range"))
    files = window_grid(spark, DAY_START, DAY_END, HOUR).select(file_name_for("range").alias("file_name"))
    write_window_files(placed, files, new_run_dir(spark, "header_lines"), ["ts", "raw_value", "tag_name"],
                       ["ts", "tag_name", "raw_value"], preamble=[header])
    return spark.range(1).select(F.lit(True).alias("is_header"), F.lit(header).alias("line")).unionByName(data)


def _rfc(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN '' WHEN regexp_matches({c}, '[,\"\\r\\n]') "
            f"THEN '\"' || replace({c}, '\"', '\"\"') || '\"' ELSE {c} END")


CSV_HEADER_LINES_SQL = f"""
SELECT true AS is_header, 'timestamp,value,tag' AS line
UNION ALL
SELECT false, strftime(ts, '%Y-%m-%d %H:%M:%S.%g') || ',' || {_rfc('raw_value')} || ',' || {_rfc('tag_name')}
FROM tag_history WHERE ts >= TIMESTAMP '{DAY_START}' AND ts < TIMESTAMP '{DAY_END}'
"""


def window_files(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly windows of 2024-03-10 named under all three naming schemes, with their row counts.

    Also writes one file per window (range naming), empty windows included.
    """
    grid = window_grid(spark, DAY_START, DAY_END, HOUR)
    placed = assign_windows(_history(spark, folder), DAY_START, DAY_END, HOUR)
    counts = placed.groupBy("window_no").agg(F.count(F.lit(1)).alias("row_count"))
    named = grid.select("window_no", "window_start", "window_end",
                        file_name_for("end").alias("name_end"), file_name_for("range").alias("name_range"),
                        file_name_for("counter").alias("name_counter"))
    rows = placed.withColumn("file_name", file_name_for("range"))
    files = grid.select(file_name_for("range").alias("file_name"))
    write_window_files(rows.withColumnRenamed("raw_value", "value"), files, new_run_dir(spark, "window_files"),
                       ["ts", "value", "tag_name"], ["tag_name", "ts", "value"], dialect="rfc4180")
    return named.join(counts, "window_no", "left").select(
        "window_no", "window_start", "window_end", "name_end", "name_range", "name_counter",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))


WINDOW_FILES_SQL = f"""
WITH g AS (SELECT CAST(i AS BIGINT) AS window_no,
                  TIMESTAMP '{DAY_START}' + i * INTERVAL 1 HOUR AS window_start,
                  TIMESTAMP '{DAY_START}' + (i + 1) * INTERVAL 1 HOUR AS window_end
           FROM range(24) t(i))
SELECT window_no, window_start, window_end,
       'ExportData_' || strftime(window_end, '%Y%m%d%H%M%S') || '.csv' AS name_end,
       'ExportData_' || strftime(window_start, '%Y%m%d%H%M%S') || '_' || strftime(window_end, '%Y%m%d%H%M%S')
         || '.csv' AS name_range,
       'dataset_' || lpad(CAST(window_no AS VARCHAR), 8, '0') || '.csv' AS name_counter,
       (SELECT count(*) FROM tag_history h WHERE h.ts >= g.window_start AND h.ts < g.window_end) AS row_count
FROM g
"""

STAGING_WINDOWS = [("2024-03-10 10:00:00", "2024-03-10 11:00:00"), ("2024-03-10 11:00:00", "2024-03-10 12:00:00")]


def staging_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Fill a staging table with one window's change-only rows of listed tags, then overwrite it with the next."""
    path = new_run_dir(spark, "staging") + "/export_data"
    tags = load_table(spark, folder, "export_tags")
    for start, end in STAGING_WINDOWS:
        window = time_slice(_history(spark, folder).select("ts", "tag_name", "raw_value"), start, end, "left")
        rows = changes(join_tags(window, tags, how="semi"), per=[])
        overwrite_table(rows.select("ts", "raw_value", "tag_name"), path)
    return spark.read.parquet(path)


STAGING_OVERWRITE_SQL = f"""
SELECT ts, raw_value, tag_name FROM (
  SELECT ts, tag_name, raw_value, row_number() OVER w AS rn, lag(raw_value) OVER w AS prev
  FROM tag_history h
  WHERE ts >= TIMESTAMP '{STAGING_WINDOWS[1][0]}' AND ts < TIMESTAMP '{STAGING_WINDOWS[1][1]}'
    AND EXISTS (SELECT 1 FROM export_tags t WHERE t.tag_name = h.tag_name)
  WINDOW w AS (PARTITION BY tag_name ORDER BY ts, raw_value NULLS FIRST)
) WHERE rn = 1 OR prev IS DISTINCT FROM raw_value
"""


def tag_history_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag and day: samples, changed values, numeric range and the share of non-numeric text.

    Dead tags (few changes), noisy tags (a change on nearly every sample) and tags that
    mostly carry text show up here before an export is planned. Changes restart each day.
    """
    history = _history(spark, folder).select("ts", "tag_name", "raw_value")
    days = history.withColumn("day", F.to_date("ts"))
    changed = changes(days, per="day").groupBy("tag_name", "day").agg(F.count(F.lit(1)).alias("changes"))
    numbered = with_number(days)
    text = F.col("raw_value").isNotNull() & F.col("value").isNull()
    stats = numbered.groupBy("tag_name", "day").agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.count(F.when(text, 1)).alias("_text"),
    )
    return stats.join(changed, ["tag_name", "day"], "left").select(
        "tag_name", "day", F.col("samples").cast("long").alias("samples"),
        F.coalesce("changes", F.lit(0)).cast("long").alias("changes"), "min_value", "max_value",
        (F.col("_text") / F.col("samples")).alias("text_share"))


TAG_HISTORY_DAILY_SUMMARY_SQL = f"""
WITH d AS (SELECT tag_name, CAST(ts AS DATE) AS day, ts, raw_value, {NUMBER_SQL.format(c='raw_value')} AS value
           FROM tag_history),
     c AS (SELECT tag_name, day, count(*) AS changes FROM (
             SELECT tag_name, day, raw_value, row_number() OVER w AS rn, lag(raw_value) OVER w AS prev FROM d
             WINDOW w AS (PARTITION BY tag_name, day ORDER BY ts, raw_value NULLS FIRST))
           WHERE rn = 1 OR prev IS DISTINCT FROM raw_value GROUP BY tag_name, day)
SELECT d.tag_name, d.day, count(*) AS samples, any_value(c.changes) AS changes, min(value) AS min_value,
       max(value) AS max_value,
       count(*) FILTER (WHERE raw_value IS NOT NULL AND value IS NULL) / count(*) AS text_share
FROM d JOIN c ON d.tag_name = c.tag_name AND d.day = c.day
GROUP BY d.tag_name, d.day
"""


RECORDING_GAP_SECONDS = 2 * 3600


def tag_sampling_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch of more than two hours without a sample, per tag, over the whole history.

    A tag that stops recording leaves holes that an export would silently carry;
    this lists each hole with the samples on both sides and its length in seconds.
    """
    return sampling_gaps(_history(spark, folder), RECORDING_GAP_SECONDS)


TAG_SAMPLING_GAPS_SQL = f"""
SELECT tag_name, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 AS gap_seconds
FROM (SELECT tag_name, lag(ts) OVER (PARTITION BY tag_name ORDER BY ts) AS gap_start, ts AS gap_end
      FROM tag_history WHERE tag_name IS NOT NULL AND ts IS NOT NULL)
WHERE epoch_us(gap_end) - epoch_us(gap_start) > {RECORDING_GAP_SECONDS * 1_000_000}
"""


AVERAGES_UNTIL = "2024-04-01 00:00:00"


def tag_hourly_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag and hour, the mean of its values weighted by how long each held, and for how many seconds one did."""
    return weighted_averages(_history(spark, folder), AVERAGES_UNTIL, HOUR).withColumnRenamed("period_start", "hour_start")


# means are sums of fractions, so they agree up to rounding only
HOURLY_AVERAGES_UP_TO_ROUNDING_SQL = f"""
WITH single AS (SELECT tag_name, ts, max(raw_value) AS raw_value FROM tag_history
                WHERE ts < TIMESTAMP '{AVERAGES_UNTIL}' GROUP BY tag_name, ts),
     held AS (SELECT tag_name, ts AS a, {NUMBER_SQL.format(c='raw_value')} AS v,
                     coalesce(lead(ts) OVER (PARTITION BY tag_name ORDER BY ts), TIMESTAMP '{AVERAGES_UNTIL}') AS b FROM single),
     hours AS (SELECT *, unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h
               FROM held WHERE v IS NOT NULL),
     parts AS (SELECT tag_name, h, v, (epoch_us(least(b, h + INTERVAL 1 HOUR)) - epoch_us(greatest(a, h))) / 1e6 AS s FROM hours)
SELECT tag_name, h AS hour_start, sum(s) AS known_seconds, sum(v * s) / sum(s) AS avg_value FROM parts GROUP BY tag_name, h
"""

BATCHED_DAY = ("2024-03-10 00:00:00", "2024-03-11 00:00:00")


def history_batched_read(spark: SparkSession, folder: str) -> DataFrame:
    """A day's history of the listed tags, each row with the hour and the batch of at most 50 tags whose request reads it."""
    batches = tags_in_batches(load_table(spark, folder, "export_tags"), 50)
    rows = assign_windows(_history(spark, folder), *BATCHED_DAY, HOUR).join(batches, "tag_name")
    return rows.select("window_start", "batch_no", *HISTORY_COLUMNS)


HISTORY_BATCHED_READ_SQL = f"""
WITH numbered AS (SELECT tag_name, row_number() OVER (ORDER BY tag_name NULLS FIRST) AS rn FROM export_tags),
     batches AS (SELECT tag_name, CAST(min((rn - 1) // 50 + 1) AS BIGINT) AS batch_no FROM numbered GROUP BY tag_name)
SELECT date_trunc('hour', h.ts) AS window_start, b.batch_no, h.ts, h.tag_name, h.raw_value, h.quality_detail
FROM tag_history h JOIN batches b USING (tag_name)
WHERE h.ts >= TIMESTAMP '{BATCHED_DAY[0]}' AND h.ts < TIMESTAMP '{BATCHED_DAY[1]}'
"""


def tag_state_runtimes(spark: SparkSession, folder: str) -> DataFrame:
    """Running hours and starts of equipment: per discrete tag and day, the time in each state and how often it was entered."""
    return state_runtimes(_history(spark, folder).where(F.col("tag_name").endswith(".STATE")), AVERAGES_UNTIL)


TAG_STATE_RUNTIMES_SQL = f"""
WITH single AS (SELECT tag_name, ts, max(raw_value) AS v FROM tag_history
                WHERE ts < TIMESTAMP '{AVERAGES_UNTIL}' AND ends_with(tag_name, '.STATE') GROUP BY tag_name, ts),
     held AS (SELECT tag_name, ts AS a, CASE WHEN trim(v, ' ') <> '' THEN v END AS state,
                     coalesce(lead(ts) OVER (PARTITION BY tag_name ORDER BY ts), TIMESTAMP '{AVERAGES_UNTIL}') AS b FROM single),
     runs AS (SELECT *, lag(state) OVER (PARTITION BY tag_name ORDER BY a) IS DISTINCT FROM state AS entered FROM held),
     days AS (SELECT *, unnest(generate_series(date_trunc('day', a)::TIMESTAMP, b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d
              FROM runs WHERE state IS NOT NULL)
SELECT tag_name, CAST(d AS DATE) AS day, state, sum(epoch_us(least(b, d + INTERVAL 1 DAY)) - epoch_us(greatest(a, d))) / 1e6 AS seconds,
       CAST(count(*) FILTER (WHERE entered AND a >= d) AS BIGINT) AS starts
FROM days GROUP BY ALL
"""
