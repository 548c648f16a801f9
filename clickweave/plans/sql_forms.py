"""The four main jobs as single Spark SQL statements over a caller-named table.

The table (or view) needs the five raw text columns category, product,
user_id, event_time and event_type. Each statement follows the same
skew-safe plan as the DataFrame operators: distinct times per hour bucket,
sessions within (key, bucket), then intervals linked per key; product runs
numbered within (user, bucket) and offset by a per-bucket running count.

Use ``run_sql(spark, name, table)``; the table name is bound with
``IDENTIFIER(:events)``, so registering a new table under another name
needs no change to the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.plans.common import shop_events

# Shared steps: clean values, valid time, hour bucket, gap sessions.
_CLEAN = r"""
ev AS (
  SELECT nullif(trim(category), '') AS category,
         nullif(trim(product), '') AS product,
         nullif(trim(user_id), '') AS user_id,
         nullif(trim(event_type), '') AS event_type,
         CASE WHEN translate(trim(event_time), '123456789', '000000000') = '0000-00-00 00:00:00'
              THEN try_cast(trim(event_time) AS TIMESTAMP_NTZ)
              WHEN regexp_replace(trim(event_time), ' *: *', ':')
                   RLIKE '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d+)?\\z'
              THEN try_cast(substr(regexp_replace(trim(event_time), ' *: *', ':'), 1, 19) AS TIMESTAMP_NTZ)
         END AS event_time
  FROM IDENTIFIER(:events)),
evs AS (
  SELECT *, unix_timestamp(event_time) AS sec,
         CAST(floor(unix_timestamp(event_time) / 3600) AS BIGINT) AS bucket
  FROM ev)"""

_SESSIONS = r"""
times AS (
  SELECT category, user_id, bucket, sec, count(*) AS n, min(event_time) AS ts
  FROM evs GROUP BY category, user_id, bucket, sec
  HAVING min(event_time) IS NOT NULL),
flagged AS (
  SELECT *, CASE WHEN sec - lag(sec) OVER (PARTITION BY category, user_id, bucket ORDER BY sec) > 299
                 THEN 1 ELSE 0 END AS gap_flag
  FROM times),
local_iv AS (
  SELECT category, user_id, bucket, local_no, min(sec) AS lo, max(sec) AS hi,
         min(ts) AS lo_ts, max(ts) AS hi_ts, sum(n) AS n
  FROM (SELECT *, sum(gap_flag) OVER (PARTITION BY category, user_id, bucket ORDER BY sec
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS local_no
        FROM flagged)
  GROUP BY category, user_id, bucket, local_no),
linked AS (
  SELECT *, sum(link_flag) OVER (PARTITION BY category, user_id ORDER BY lo, hi
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM (SELECT *, CASE WHEN lo - max(hi) OVER (PARTITION BY category, user_id ORDER BY lo, hi
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 299
                       THEN 1 ELSE 0 END AS link_flag
        FROM local_iv)),
sessions AS (
  SELECT category, user_id, session_no, min(lo_ts) AS session_start, max(hi_ts) AS session_end,
         max(hi) - min(lo) AS duration_seconds, sum(n) AS event_count
  FROM linked GROUP BY category, user_id, session_no)"""

ENRICH_EVENTS_BY_SESSION = f"""WITH {_CLEAN},{_SESSIONS},
labels AS (
  SELECT category AS l_category, user_id AS l_user, bucket AS l_bucket, lo, hi,
         min(lo_ts) OVER (PARTITION BY category, user_id, session_no) AS l_start,
         max(hi_ts) OVER (PARTITION BY category, user_id, session_no) AS l_end
  FROM linked),
keyed AS (
  SELECT *, coalesce(bucket, -1 - pmod(xxhash64(category, product, user_id, event_type), 4096)) AS join_bucket
  FROM evs)
SELECT e.category, e.product, e.user_id, e.event_time, e.event_type,
       l.l_start AS session_start, l.l_end AS session_end,
       md5(concat(l.l_category, l.l_user, CAST(l.l_start AS STRING), CAST(l.l_end AS STRING))) AS session_id
FROM keyed e LEFT JOIN labels l
  ON e.category <=> l.l_category AND e.user_id <=> l.l_user AND e.join_bucket = l.l_bucket
 AND e.sec BETWEEN l.lo AND l.hi"""

MEDIAN_SESSION_LENGTH_PER_CATEGORY = f"""WITH {_CLEAN},{_SESSIONS}
SELECT category, CAST(median(duration_seconds) AS DOUBLE) AS median_seconds
FROM sessions GROUP BY category"""

USER_TIME_BAND_PER_CATEGORY = f"""WITH {_CLEAN},{_SESSIONS},
totals AS (
  SELECT category, user_id, CAST(sum(duration_seconds) AS BIGINT) AS total_seconds
  FROM sessions GROUP BY category, user_id)
SELECT category, user_id,
       CASE WHEN total_seconds < 60 THEN '< 1' WHEN total_seconds <= 300 THEN '1 to 5'
            WHEN total_seconds > 300 THEN '> 5' END AS time_band,
       total_seconds
FROM totals"""

TOP_TEN_PRODUCTS_PER_CATEGORY = f"""WITH {_CLEAN},
hourly AS (
  SELECT /*+ REPARTITION(owner, hour) */ named_struct('id', user_id) AS owner,
         coalesce(bucket, -4611686018427387904 - (xxhash64(user_id, product, category) & 4095)) AS hour,
         sec, product, category
  FROM evs),
tuples AS (
  SELECT owner, hour, sec, product, category
  FROM hourly GROUP BY owner, hour, sec, product, category
  HAVING min(sec) IS NOT NULL),
changes AS (
  SELECT *, CASE WHEN prev_product IS NOT NULL AND product IS NOT NULL AND prev_product <> product
                 THEN 1 ELSE 0 END AS change
  FROM (SELECT *, lag(product) OVER (PARTITION BY owner, hour
                                     ORDER BY sec, product NULLS FIRST, category NULLS FIRST) AS prev_product
        FROM tuples)),
local_runs AS (
  SELECT *, sum(change) OVER (PARTITION BY owner, hour
                              ORDER BY sec, product NULLS FIRST, category NULLS FIRST
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS local_changes
  FROM changes),
pieces AS (
  SELECT owner, hour, category, product, local_changes, min(sec) AS lo, max(sec) AS hi
  FROM local_runs GROUP BY owner, hour, category, product, local_changes),
hour_summary AS (
  SELECT owner, hour, min(struct(lo, product, category)).product AS first_product,
         max(struct(hi, product, category)).product AS last_product, max(local_changes) AS hour_changes
  FROM pieces GROUP BY owner, hour),
offsets AS (
  SELECT owner, hour,
         sum(hour_changes + edge_change) OVER (PARTITION BY owner ORDER BY hour
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           - hour_changes AS run_offset
  FROM (SELECT *, CASE WHEN prev_last IS NOT NULL AND first_product IS NOT NULL AND prev_last <> first_product
                       THEN 1 ELSE 0 END AS edge_change
        FROM (SELECT *, lag(last_product) OVER (PARTITION BY owner ORDER BY hour) AS prev_last
              FROM hour_summary))),
visits AS (
  SELECT category, product, owner, run_offset + local_changes AS visit_no, max(hi) - min(lo) AS duration_seconds
  FROM pieces JOIN offsets USING (owner, hour)
  GROUP BY category, product, owner, run_offset + local_changes),
dwell AS (
  SELECT category, product, CAST(sum(duration_seconds) AS BIGINT) AS dwell_seconds
  FROM visits GROUP BY category, product),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY dwell_seconds DESC) AS product_rank FROM dwell)
SELECT category, product, dwell_seconds, CAST(product_rank AS INT) AS product_rank
FROM ranked WHERE product_rank <= 10"""

STATEMENTS = {
    "enrich_events_by_session": ENRICH_EVENTS_BY_SESSION,
    "median_session_length_per_category": MEDIAN_SESSION_LENGTH_PER_CATEGORY,
    "user_time_band_per_category": USER_TIME_BAND_PER_CATEGORY,
    "top_ten_products_per_category": TOP_TEN_PRODUCTS_PER_CATEGORY,
}


def run_sql(spark: SparkSession, job: str, table: str) -> DataFrame:
    """Run one job's statement over the table or view named ``table``."""
    return spark.sql(STATEMENTS[job], args={"events": table})


def register_and_run(spark: SparkSession, job: str, events: DataFrame, view_name: str) -> DataFrame:
    """Register ``events`` as ``view_name`` (replacing it) and run the job over it."""
    events.createOrReplaceTempView(view_name)
    return run_sql(spark, job, view_name)


SHOP_EVENTS_VIEW = "clickweave_shop_events"


def _over_shop_events(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    return register_and_run(spark, job, shop_events(spark, data_dir), SHOP_EVENTS_VIEW)


def sql_enrich_events_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session enrichment of the shop events as one SQL statement."""
    return _over_shop_events(spark, data_dir, "enrich_events_by_session")


def sql_median_session_length_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median session length per category as one SQL statement."""
    return _over_shop_events(spark, data_dir, "median_session_length_per_category")


def sql_user_time_band_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user time bands as one SQL statement."""
    return _over_shop_events(spark, data_dir, "user_time_band_per_category")


def sql_top_ten_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-ten products by dwell time as one SQL statement."""
    return _over_shop_events(spark, data_dir, "top_ten_products_per_category")
