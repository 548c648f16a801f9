"""Loading CSV export lines, per-day exports, day-by-day sessionising, feed lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickweave.functions.cleaning import clean_text, event_seconds, parse_event_time
from clickweave.functions.labels import session_id, time_text
from clickweave.operators.ranking import exact_median
from clickweave.operators.sessions import (
    DEFAULT_MAX_GAP_SECONDS,
    SESSION_KEYS,
    distinct_times,
    enrich_with_sessions,
    local_intervals,
    session_rows,
)
from clickweave.plans.common import DUCK_TIME, clean_shop_events, duck_clean, event_feed, event_lines
from clickweave.runtime import checkpoint_root, fresh_path, stage, table_path
from clickweave.sources.csv_lines import (
    KIND_BLANK,
    KIND_HEADER,
    STATUS_BAD_FIELDS,
    STATUS_BAD_TIME,
    STATUS_OK,
    load_export_lines,
    loaded_as_events,
    parse_export_lines,
    write_load,
)
from clickweave.sources.writers import replace_table, write_partitioned_by_date

# ---------------------------------------------------------------------------
# CSV export lines

LOADED_LINES_VIEW = "clickweave_loaded_lines"
BAD_FILES_VIEW = "clickweave_files_with_bad_rows"


def csv_events_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines parsed into the five fields; good rows and others are written apart and registered as one view."""
    events, quarantine = _load(spark, data_dir)
    return register_load(events.unionByName(quarantine), LOADED_LINES_VIEW)


def _load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The written tables of ``ok`` rows and of quarantined rows."""
    folder = table_path(spark, "export_load")
    write_load(load_export_lines(event_lines(spark, data_dir)), f"{folder}/events", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/events"), spark.read.parquet(f"{folder}/quarantine")


def register_load(loaded: DataFrame, view_name: str) -> DataFrame:
    """Register loaded rows as ``view_name``, replacing what had the name."""
    loaded.createOrReplaceTempView(view_name)
    return loaded.sparkSession.table(view_name)


def export_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: line counts by kind and status, first and last ok time.

    Files with bad rows are listed in the view ``clickweave_files_with_bad_rows``.
    """
    summary = stage(summarise_files(event_lines(spark, data_dir)), "export-files")
    files_with_bad_rows(summary).createOrReplaceTempView(BAD_FILES_VIEW)
    return summary


def summarise_files(lines: DataFrame) -> DataFrame:
    """Line counts by kind and status and the range of valid times of each file."""
    p = parse_export_lines(lines)

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    ok = F.col("status") == STATUS_OK
    return p.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_lines"),
        count_if(F.col("kind") == KIND_HEADER).alias("header_lines"),
        count_if(F.col("kind") == KIND_BLANK).alias("blank_lines"),
        count_if(ok).alias("ok_rows"),
        count_if(F.col("status") == STATUS_BAD_TIME).alias("bad_time_rows"),
        count_if(F.col("status") == STATUS_BAD_FIELDS).alias("bad_fields_rows"),
        F.min(F.when(ok, F.col("event_ts"))).alias("first_time"),
        F.max(F.when(ok, F.col("event_ts"))).alias("last_time"),
    )


def files_with_bad_rows(summary: DataFrame) -> DataFrame:
    """Files to hold back before loading: any bad_time or bad_fields row."""
    return summary.where((F.col("bad_time_rows") > 0) | (F.col("bad_fields_rows") > 0))


def csv_median_session_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median job end to end from export lines: parse, quarantine bad rows, sessionise, write the report."""
    events, _ = _load(spark, data_dir)
    s = session_rows(loaded_as_events(events))
    medians = s.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("session_count"),
        exact_median("duration_seconds").alias("median_seconds"),
    )
    path = table_path(spark, "csv_median_session_length")
    replace_table(medians, path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Session-labelled events written by day

ENRICHED_BY_DAY_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("session_start", T.TimestampNTZType()),
        T.StructField("session_end", T.TimestampNTZType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("event_date", T.DateType()),
    ]
)


def enriched_events_by_day(events: DataFrame) -> DataFrame:
    """Enriched events plus ``event_date``; sessions span days, never cut at midnight."""
    e = enrich_with_sessions(events)
    return e.select(
        "category",
        "product",
        "user_id",
        "event_time",
        "event_type",
        "session_start",
        "session_end",
        "session_id",
        F.to_date("event_time").alias("event_date"),
    )


def write_enriched_by_day(events: DataFrame, path: str) -> None:
    """Write enriched events into one folder per event date (null dates apart).

    Reruns replace only the date folders they write; the commit protocol
    stages files first, so a failed run leaves no partial folder behind.
    """
    write_partitioned_by_date(enriched_events_by_day(events), path, "event_date")


def read_enriched_by_day(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ENRICHED_BY_DAY_SCHEMA).parquet(path)


def export_enriched_events_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write session-labelled events by date under the checkpoint root and read them back."""
    out = fresh_path(spark, "enriched-by-day")
    write_enriched_by_day(clean_shop_events(spark, data_dir), out)
    return read_enriched_by_day(spark, out)


# ---------------------------------------------------------------------------
# Day-by-day sessions stitched across midnight

DAY_SECONDS = 86400


def day_partial_sessions(events: DataFrame, max_gap_seconds: int = DEFAULT_MAX_GAP_SECONDS) -> DataFrame:
    """Sessions of each day's rows alone, by the date of their time.

    Columns: keys, lo, hi (seconds), lo_ts, hi_ts, rows.
    """
    times = distinct_times(events, SESSION_KEYS, DAY_SECONDS)
    return local_intervals(times, SESSION_KEYS, max_gap_seconds).drop("bucket", "local_no")


def stitch_round(partials: DataFrame, max_gap_seconds: int = DEFAULT_MAX_GAP_SECONDS) -> DataFrame:
    """One joining round: link each partial session to its predecessor when the gap allows.

    Partial sessions of one key are ordered by start; a session joins the
    previous one when its start is at most ``max_gap_seconds`` after the
    latest end so far. Adds ``joined`` (1 when it joined a predecessor).
    """
    w = Window.partitionBy(*SESSION_KEYS).orderBy("lo")
    prev_end = F.max("hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = partials.withColumn(
        "joined", F.when(F.col("lo") - prev_end <= F.lit(max_gap_seconds), 1).otherwise(0)
    ).withColumn(
        "_grp",
        F.sum(1 - F.col("joined")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    return flagged


def stitch_sessions(
    partials: DataFrame, max_gap_seconds: int = DEFAULT_MAX_GAP_SECONDS
) -> tuple[DataFrame, int]:
    """Join partial sessions repeatedly until no pair can join.

    Every round but the last leaves fewer sessions, so this ends. Each round
    checkpoints its result into the shared checkpoint folder, so a lost
    executor recomputes one round, not the whole chain. Returns the final
    sessions and the number of rounds in which something joined.
    """
    checkpoint_root(partials.sparkSession)
    current = partials
    passes = 0
    while True:
        flagged = stitch_round(current, max_gap_seconds).checkpoint(eager=True)
        if flagged.where(F.col("joined") == 1).isEmpty():
            return current, passes
        passes += 1
        current = flagged.groupBy(*SESSION_KEYS, "_grp").agg(
            F.min("lo").alias("lo"),
            F.max("hi").alias("hi"),
            F.min("lo_ts").alias("lo_ts"),
            F.max("hi_ts").alias("hi_ts"),
            F.sum("rows").alias("rows"),
        ).drop("_grp")


def stitched_session_table(events: DataFrame, max_gap_seconds: int = DEFAULT_MAX_GAP_SECONDS) -> DataFrame:
    """Session table built day by day and stitched, with the number of joining rounds."""
    final, passes = stitch_sessions(day_partial_sessions(events, max_gap_seconds), max_gap_seconds)
    return final.select(
        "category",
        "user_id",
        F.col("lo_ts").alias("session_start"),
        F.col("hi_ts").alias("session_end"),
        (F.col("hi") - F.col("lo")).cast("bigint").alias("duration_seconds"),
        F.col("rows").cast("bigint").alias("event_count"),
        session_id("category", "user_id", time_text("lo_ts"), time_text("hi_ts")).alias("session_id"),
        F.lit(passes).cast("int").alias("passes"),
    )


def stitched_sessions_across_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-by-day session table stitched across days, written and read back."""
    table = stitched_session_table(clean_shop_events(spark, data_dir))
    out = fresh_path(spark, "stitched-sessions")
    replace_table(table, out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------
# Lateness of the event feed

LATENESS_BANDS = (
    # (label, upper bound in seconds, exclusive); times before receipt are early
    ("under 1 min", 60),
    ("1 to 60 min", 3600),
    ("1 to 24 h", 86400),
)
NO_TIME = "no time"
EARLY = "early"
OVER_DAY = "over 24 h"


def lateness_band(lateness: str):
    c = F.col(lateness)
    expr = F.when(c.isNull(), F.lit(NO_TIME)).when(c < 0, F.lit(EARLY))
    for label, upper in LATENESS_BANDS:
        expr = expr.when(c < upper, F.lit(label))
    return expr.otherwise(F.lit(OVER_DAY))


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and largest lateness per category and lateness band, redeliveries included.

    Lateness is receipt minus event time (event time read as a UTC wall
    clock), in whole seconds rounded down.
    """
    feed = event_feed(spark, data_dir)
    sec = event_seconds(parse_event_time("event_time"))
    late = F.floor((F.unix_micros("received_at") - sec * F.lit(1000000)) / F.lit(1000000)).cast("bigint")
    rows = feed.select(clean_text("category").alias("category"), late.alias("lateness_seconds"))
    return (
        rows.withColumn("lateness_band", lateness_band("lateness_seconds"))
        .groupBy("category", "lateness_band")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("row_count"),
            F.max("lateness_seconds").cast("bigint").alias("max_lateness_seconds"),
        )
    )


LATE_ARRIVALS_REPORT_SQL = f"""WITH f AS (
  SELECT {duck_clean('category')} AS category,
         CAST(floor((epoch_us(received_at) - CAST(epoch(CAST({DUCK_TIME.format(c='event_time')} AS TIMESTAMP)) AS BIGINT) * 1000000) / 1000000.0) AS BIGINT) AS lateness_seconds
  FROM event_feed)
SELECT category,
       CASE WHEN lateness_seconds IS NULL THEN 'no time' WHEN lateness_seconds < 0 THEN 'early'
            WHEN lateness_seconds < 60 THEN 'under 1 min' WHEN lateness_seconds < 3600 THEN '1 to 60 min'
            WHEN lateness_seconds < 86400 THEN '1 to 24 h' ELSE 'over 24 h' END AS lateness_band,
       CAST(count(*) AS BIGINT) AS row_count, CAST(max(lateness_seconds) AS BIGINT) AS max_lateness_seconds
FROM f GROUP BY ALL"""


def _duck_enriched_by_day() -> str:
    from clickweave.plans.session_reports import ENRICH_EVENTS_BY_SESSION_SQL

    return f"SELECT *, CAST(event_time AS DATE) AS event_date FROM ({ENRICH_EVENTS_BY_SESSION_SQL})"


EXPORT_ENRICHED_EVENTS_BY_DAY_SQL = _duck_enriched_by_day()

# DuckDB statements of the CSV line reports. Commas inside quotes are protected
# by splitting the line on quotes: a segment followed by an odd number of
# quotes lies inside a quoted field, which holds where quotes are balanced.
DUCK_LINES = """lines AS (
  SELECT file_name, line_no, line,
         list_transform(
           string_split(
             array_to_string(
               list_transform(string_split(line, '"'),
                              lambda s, i: CASE WHEN (len(string_split(line, '"')) - i) % 2 = 1
                                             THEN replace(s, ',', chr(1)) ELSE s END),
               '"'),
             ','),
           lambda x: replace(trim(CASE WHEN length(trim(x)) >= 2 AND starts_with(trim(x), '"') AND ends_with(trim(x), '"')
                                  THEN replace(substr(trim(x), 2, length(trim(x)) - 2), '""', '"')
                                  ELSE trim(x) END), chr(1), ',')) AS fields
  FROM event_lines),
hdr AS (SELECT file_name AS h_file, fields AS h_fields FROM lines WHERE line_no = 1),
kinds AS (
  SELECT l.*, CASE WHEN line_no = 1 THEN 'header' WHEN trim(line) = '' THEN 'blank'
                   WHEN h.h_fields IS NOT NULL AND l.fields = h.h_fields THEN 'header' ELSE 'data' END AS kind
  FROM lines l LEFT JOIN hdr h ON l.file_name = h.h_file),
parsed AS (
  SELECT file_name, line_no, kind,
         CASE WHEN len(fields) = 5 THEN nullif(fields[1], '') END AS category,
         CASE WHEN len(fields) = 5 THEN nullif(fields[2], '') END AS product,
         CASE WHEN len(fields) = 5 THEN nullif(fields[3], '') END AS user_id,
         CASE WHEN len(fields) = 5 THEN nullif(fields[4], '') END AS event_time,
         CASE WHEN len(fields) = 5 THEN nullif(fields[5], '') END AS event_type,
         len(fields) = 5 AS five
  FROM kinds),
loaded AS (
  SELECT *, CAST(@@TIME@@ AS TIMESTAMP) AS event_ts FROM parsed),
status AS (
  SELECT *, CASE WHEN kind <> 'data' THEN NULL WHEN NOT five THEN 'bad_fields'
                 WHEN event_ts IS NULL THEN 'bad_time' ELSE 'ok' END AS status FROM loaded)""".replace("@@TIME@@", DUCK_TIME.format(c="event_time"))

CSV_EVENTS_LOAD_SQL = f"""WITH {DUCK_LINES}
SELECT file_name, line_no, category, product, user_id, event_time, event_type, event_ts, status
FROM status WHERE kind = 'data'"""

EXPORT_FILE_SUMMARY_SQL = f"""WITH {DUCK_LINES}
SELECT file_name, CAST(count(*) AS BIGINT) AS total_lines,
       CAST(count(*) FILTER (WHERE kind = 'header') AS BIGINT) AS header_lines,
       CAST(count(*) FILTER (WHERE kind = 'blank') AS BIGINT) AS blank_lines,
       CAST(count(*) FILTER (WHERE status = 'ok') AS BIGINT) AS ok_rows,
       CAST(count(*) FILTER (WHERE status = 'bad_time') AS BIGINT) AS bad_time_rows,
       CAST(count(*) FILTER (WHERE status = 'bad_fields') AS BIGINT) AS bad_fields_rows,
       min(event_ts) FILTER (WHERE status = 'ok') AS first_time,
       max(event_ts) FILTER (WHERE status = 'ok') AS last_time
FROM status GROUP BY file_name"""


def _duck_csv_median() -> str:
    from clickweave.plans.common import duck_sessions_cte

    return f"""WITH {DUCK_LINES},
evs AS (SELECT category, product, user_id, event_type, event_ts AS ts, CAST(epoch(event_ts) AS BIGINT) AS sec
        FROM status WHERE status = 'ok'),
{duck_sessions_cte()}
SELECT category, CAST(count(*) AS BIGINT) AS session_count, CAST(median(duration_seconds) AS DOUBLE) AS median_seconds
FROM ss GROUP BY category"""


CSV_MEDIAN_SESSION_LENGTH_SQL = _duck_csv_median()
