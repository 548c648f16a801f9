"""Reports over gap sessions of the shop event table.

Sessions: clean (category, user_id), nulls being ordinary values, valid-time
rows in time order, a new session after a gap above 299 seconds. Durations
are last minus first time in whole seconds, 0 for a lone row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.functions.labels import session_id, time_band, time_text
from clickweave.operators.ranking import exact_median, exact_quantiles, top_dense_ranks
from clickweave.operators.sessions import (
    DEFAULT_BUCKET_SECONDS,
    DEFAULT_MAX_GAP_SECONDS,
    SESSION_KEYS,
    distinct_times,
    enrich_with_sessions,
    label_with_sessions,
    link_intervals,
    local_intervals,
    null_safe_equal,
    number_sessions,
    session_intervals,
    session_rows,
    sessions_from_intervals,
    time_bucket,
)
from clickweave.plans.common import (
    clean_shop_events,
    duck_band,
    duck_events_cte,
    duck_sessions_cte,
    duck_ts_text,
)
from clickweave.runtime import table_path
from clickweave.sources.writers import replace_table

ENRICHED_COLUMNS = [
    "category",
    "product",
    "user_id",
    "event_time",
    "event_type",
    "session_start",
    "session_end",
    "session_id",
]


# ---------------------------------------------------------------------------
# Per-event labels


def gap_session_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its gap session number within (category, user_id)."""
    ev = clean_shop_events(spark, data_dir)
    return number_sessions(ev).select(
        "category", "product", "user_id", "event_time", "event_type", "session_no"
    )


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its session's first and last time and id."""
    return enrich_with_sessions(clean_shop_events(spark, data_dir)).select(*ENRICHED_COLUMNS)


def enrich_events_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """``enriched_events`` written as a table, for later jobs to read."""
    path = table_path(spark, "enriched_events")
    replace_table(enriched_events(spark, data_dir), path)
    return spark.read.parquet(path)


def enrich_events_category_session_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrichment whose session id hashes only category and bounds, not the user."""
    ev = clean_shop_events(spark, data_dir)
    return enrich_with_sessions(ev, id_columns=("category",)).select(*ENRICHED_COLUMNS)


def enrich_events_keep_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrichment over values exactly as stored, padding included; time still parsed."""
    ev = clean_shop_events(spark, data_dir, trim=False)
    return enrich_with_sessions(ev).select(*ENRICHED_COLUMNS)


GAP_SESSION_NUMBERS_SQL = f"""WITH {duck_events_cte()},
{duck_sessions_cte()}
SELECT e.category, e.product, e.user_id, e.ts AS event_time, e.event_type,
       CAST(s.session_no AS BIGINT) AS session_no
FROM evs e LEFT JOIN (SELECT DISTINCT category, user_id, sec, session_no FROM sn) s
  ON e.category IS NOT DISTINCT FROM s.category AND e.user_id IS NOT DISTINCT FROM s.user_id
 AND e.sec = s.sec"""


def _duck_enrich(id_cols: str, trim: bool = True) -> str:
    return f"""WITH {duck_events_cte(trim=trim)},
{duck_sessions_cte()},
lab AS (SELECT DISTINCT n.category, n.user_id, n.sec, s.session_start, s.session_end
        FROM sn n JOIN ss s ON n.category IS NOT DISTINCT FROM s.category
         AND n.user_id IS NOT DISTINCT FROM s.user_id AND n.session_no = s.session_no)
SELECT e.category, e.product, e.user_id, e.ts AS event_time, e.event_type,
       l.session_start, l.session_end,
       md5({id_cols} || {duck_ts_text('l.session_start')} || {duck_ts_text('l.session_end')}) AS session_id
FROM evs e LEFT JOIN lab l ON e.category IS NOT DISTINCT FROM l.category
 AND e.user_id IS NOT DISTINCT FROM l.user_id AND e.sec = l.sec"""


ENRICH_EVENTS_BY_SESSION_SQL = _duck_enrich("l.category || l.user_id")
ENRICH_EVENTS_CATEGORY_SESSION_ID_SQL = _duck_enrich("l.category")
ENRICH_EVENTS_KEEP_PADDING_SQL = _duck_enrich("l.category || l.user_id", trim=False)


# ---------------------------------------------------------------------------
# Session table and per-category statistics


def _sessions(spark: SparkSession, data_dir: str, max_gap: int = DEFAULT_MAX_GAP_SECONDS) -> DataFrame:
    return session_rows(clean_shop_events(spark, data_dir), max_gap_seconds=max_gap)


def session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per gap session: bounds, duration, row count and id."""
    s = _sessions(spark, data_dir)
    return s.select(
        "category",
        "user_id",
        "session_start",
        "session_end",
        "duration_seconds",
        "event_count",
        session_id("category", "user_id", time_text("session_start"), time_text("session_end")).alias(
            "session_id"
        ),
    )


SESSION_TABLE_SQL = f"""WITH {duck_events_cte()},
{duck_sessions_cte()}
SELECT category, user_id, session_start, session_end, duration_seconds, event_count,
       md5(category || user_id || {duck_ts_text('session_start')} || {duck_ts_text('session_end')}) AS session_id
FROM ss"""


def median_session_length_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median session length per category, each session counted once."""
    s = _sessions(spark, data_dir)
    return s.groupBy("category").agg(exact_median("duration_seconds").alias("median_seconds"))


MEDIAN_SESSION_LENGTH_PER_CATEGORY_SQL = f"""WITH {duck_events_cte()},
{duck_sessions_cte()}
SELECT category, CAST(median(duration_seconds) AS DOUBLE) AS median_seconds FROM ss GROUP BY category"""


def median_session_length_distinct_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median over distinct (start, end) intervals per category, whatever the user."""
    s = _sessions(spark, data_dir)
    intervals = s.groupBy("category", "start_sec", "end_sec").agg(F.count(F.lit(1)).alias("_n"))
    return intervals.withColumn("d", F.col("end_sec") - F.col("start_sec")).groupBy("category").agg(
        exact_median("d").alias("median_seconds")
    )


MEDIAN_SESSION_LENGTH_DISTINCT_INTERVALS_SQL = f"""WITH {duck_events_cte()},
{duck_sessions_cte()}
SELECT category, CAST(median(duration_seconds) AS DOUBLE) AS median_seconds
FROM (SELECT DISTINCT category, session_start, session_end, duration_seconds FROM ss)
GROUP BY category"""


def _user_totals(s: DataFrame) -> DataFrame:
    return s.groupBy("category", "user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("session_count"),
        F.sum("duration_seconds").cast("bigint").alias("total_seconds"),
        F.sum("event_count").cast("bigint").alias("event_count"),
    )


def user_category_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (category, user_id): sessions, total session seconds and rows."""
    return _user_totals(_sessions(spark, data_dir)).select(
        "category", "user_id", "session_count", "total_seconds", "event_count"
    )


USER_CATEGORY_TIME_SQL = f"""WITH {duck_events_cte()},
{duck_sessions_cte()}
SELECT category, user_id, CAST(count(*) AS BIGINT) AS session_count,
       CAST(sum(duration_seconds) AS BIGINT) AS total_seconds, CAST(sum(event_count) AS BIGINT) AS event_count
FROM ss GROUP BY category, user_id"""


def user_time_band_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (category, user_id): total session seconds and its time band."""
    t = _user_totals(_sessions(spark, data_dir))
    return t.select("category", "user_id", time_band("total_seconds").alias("time_band"), "total_seconds")


USER_TIME_BAND_PER_CATEGORY_SQL = f"""WITH {duck_events_cte()},
{duck_sessions_cte()},
t AS (SELECT category, user_id, CAST(sum(duration_seconds) AS BIGINT) AS total_seconds
      FROM ss GROUP BY category, user_id)
SELECT category, user_id, {duck_band('total_seconds')} AS time_band, total_seconds FROM t"""


def users_per_time_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (category, time_band): users in the band and their summed totals."""
    t = _user_totals(_sessions(spark, data_dir)).withColumn("time_band", time_band("total_seconds"))
    return t.groupBy("category", "time_band").agg(
        F.count(F.lit(1)).cast("bigint").alias("user_count"),
        F.sum("total_seconds").cast("bigint").alias("total_seconds"),
    )


USERS_PER_TIME_BAND_SQL = f"""WITH {duck_events_cte()},
{duck_sessions_cte()},
t AS (SELECT category, user_id, CAST(sum(duration_seconds) AS BIGINT) AS total_seconds
      FROM ss GROUP BY category, user_id)
SELECT category, {duck_band('total_seconds')} AS time_band, CAST(count(*) AS BIGINT) AS user_count,
       CAST(sum(total_seconds) AS BIGINT) AS total_seconds
FROM t GROUP BY ALL"""


def user_total_time_all_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: session seconds over all categories, sessions, categories, band."""
    per_cat = _user_totals(_sessions(spark, data_dir))
    return (
        per_cat.groupBy("user_id")
        .agg(
            F.sum("total_seconds").cast("bigint").alias("total_seconds"),
            F.sum("session_count").cast("bigint").alias("session_count"),
            F.count(F.lit(1)).cast("bigint").alias("category_count"),
        )
        .withColumn("time_band", time_band("total_seconds"))
    )


USER_TOTAL_TIME_ALL_CATEGORIES_SQL = f"""WITH {duck_events_cte()},
{duck_sessions_cte()},
t AS (SELECT user_id, CAST(sum(duration_seconds) AS BIGINT) AS total_seconds,
             CAST(count(*) AS BIGINT) AS session_count,
             CAST(count(DISTINCT coalesce(category, chr(0) || 'null')) AS BIGINT) AS category_count
      FROM ss GROUP BY user_id)
SELECT user_id, total_seconds, session_count, category_count, {duck_band('total_seconds')} AS time_band FROM t"""


def session_stats_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: sessions, rows, users, mean and longest length, bounce rate."""
    s = _sessions(spark, data_dir)
    per_user = s.groupBy("category", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("event_count").alias("rows"),
        F.sum("duration_seconds").alias("dur"),
        F.max("duration_seconds").alias("mx"),
        F.sum(F.when(F.col("event_count") == 1, 1).otherwise(0)).alias("singles"),
    )
    out = per_user.groupBy("category").agg(
        F.sum("n").cast("bigint").alias("session_count"),
        F.sum("rows").cast("bigint").alias("event_count"),
        F.count(F.lit(1)).cast("bigint").alias("user_count"),
        (F.sum("dur") / F.sum("n")).cast("double").alias("mean_seconds"),
        F.max("mx").cast("bigint").alias("max_seconds"),
        F.sum("singles").cast("bigint").alias("single_event_sessions"),
    )
    return out.withColumn(
        "bounce_rate", (F.col("single_event_sessions") / F.col("session_count")).cast("double")
    )


SESSION_STATS_PER_CATEGORY_SQL = f"""WITH {duck_events_cte()},
{duck_sessions_cte()}
SELECT category, CAST(count(*) AS BIGINT) AS session_count, CAST(sum(event_count) AS BIGINT) AS event_count,
       CAST(count(DISTINCT coalesce(user_id, chr(0) || 'null')) AS BIGINT) AS user_count,
       CAST(avg(duration_seconds) AS DOUBLE) AS mean_seconds, CAST(max(duration_seconds) AS BIGINT) AS max_seconds,
       CAST(sum(CASE WHEN event_count = 1 THEN 1 ELSE 0 END) AS BIGINT) AS single_event_sessions,
       CAST(sum(CASE WHEN event_count = 1 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS bounce_rate
FROM ss GROUP BY category"""


def session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact p25, p50, p75 and p90 of session length per category."""
    s = _sessions(spark, data_dir)
    p25, p50, p75, p90 = exact_quantiles("duration_seconds", [0.25, 0.5, 0.75, 0.9])
    return s.groupBy("category").agg(
        p25.alias("p25"), p50.alias("p50"), p75.alias("p75"), p90.alias("p90")
    )


SESSION_LENGTH_QUANTILES_SQL = f"""WITH {duck_events_cte()},
{duck_sessions_cte()}
SELECT category,
       CAST(quantile_cont(duration_seconds, 0.25) AS DOUBLE) AS p25,
       CAST(quantile_cont(duration_seconds, 0.5) AS DOUBLE) AS p50,
       CAST(quantile_cont(duration_seconds, 0.75) AS DOUBLE) AS p75,
       CAST(quantile_cont(duration_seconds, 0.9) AS DOUBLE) AS p90
FROM ss GROUP BY category"""


def daily_median_session_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median session length per category and date of session start."""
    s = _sessions(spark, data_dir).withColumn("session_date", F.to_date("session_start"))
    return s.groupBy("category", "session_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("session_count"),
        exact_median("duration_seconds").alias("median_seconds"),
    )


DAILY_MEDIAN_SESSION_LENGTH_SQL = f"""WITH {duck_events_cte()},
{duck_sessions_cte()}
SELECT category, CAST(session_start AS DATE) AS session_date, CAST(count(*) AS BIGINT) AS session_count,
       CAST(median(duration_seconds) AS DOUBLE) AS median_seconds
FROM ss GROUP BY ALL"""


def hourly_session_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions started per wall-clock hour of day in each category."""
    s = _sessions(spark, data_dir).withColumn("start_hour", F.hour("session_start").cast("int"))
    return s.groupBy("category", "start_hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("session_count"),
        F.sum("duration_seconds").cast("bigint").alias("total_seconds"),
    )


HOURLY_SESSION_STARTS_SQL = f"""WITH {duck_events_cte()},
{duck_sessions_cte()}
SELECT category, CAST(hour(session_start) AS INTEGER) AS start_hour, CAST(count(*) AS BIGINT) AS session_count,
       CAST(sum(duration_seconds) AS BIGINT) AS total_seconds
FROM ss GROUP BY ALL"""


def returning_users_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: users with a session, those with two or more, and the rate."""
    t = _user_totals(_sessions(spark, data_dir))
    out = t.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("user_count"),
        F.sum(F.when(F.col("session_count") >= 2, 1).otherwise(0)).cast("bigint").alias("returning_users"),
    )
    return out.withColumn("return_rate", (F.col("returning_users") / F.col("user_count")).cast("double"))


RETURNING_USERS_PER_CATEGORY_SQL = f"""WITH {duck_events_cte()},
{duck_sessions_cte()},
t AS (SELECT category, user_id, count(*) AS k FROM ss GROUP BY category, user_id)
SELECT category, CAST(count(*) AS BIGINT) AS user_count,
       CAST(sum(CASE WHEN k >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS returning_users,
       CAST(sum(CASE WHEN k >= 2 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS return_rate
FROM t GROUP BY category"""


def sessions_per_user_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many (category, user) pairs have k sessions, per category and k."""
    t = _user_totals(_sessions(spark, data_dir))
    return t.groupBy("category", F.col("session_count").alias("sessions")).agg(
        F.count(F.lit(1)).cast("bigint").alias("user_count")
    )


SESSIONS_PER_USER_HISTOGRAM_SQL = f"""WITH {duck_events_cte()},
{duck_sessions_cte()},
t AS (SELECT category, user_id, CAST(count(*) AS BIGINT) AS k FROM ss GROUP BY category, user_id)
SELECT category, k AS sessions, CAST(count(*) AS BIGINT) AS user_count FROM t GROUP BY ALL"""


def longest_sessions_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions holding the ten longest distinct durations per category."""
    s = _sessions(spark, data_dir)
    ranked = top_dense_ranks(s, ["category"], "duration_seconds", 10, "duration_rank")
    return ranked.select(
        "category",
        "user_id",
        "session_start",
        "session_end",
        "duration_seconds",
        "event_count",
        F.col("duration_rank").cast("int"),
    )


LONGEST_SESSIONS_PER_CATEGORY_SQL = f"""WITH {duck_events_cte()},
{duck_sessions_cte()},
r AS (SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY duration_seconds DESC) AS duration_rank FROM ss)
SELECT category, user_id, session_start, session_end, duration_seconds, event_count,
       CAST(duration_rank AS INTEGER) AS duration_rank
FROM r WHERE duration_rank <= 10"""


def top_users_by_time_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users holding the ten highest dense ranks of total session time per category."""
    t = _user_totals(_sessions(spark, data_dir))
    ranked = top_dense_ranks(t, ["category"], "total_seconds", 10, "user_rank")
    return ranked.select(
        "category", "user_id", "total_seconds", "session_count", F.col("user_rank").cast("int")
    )


TOP_USERS_BY_TIME_PER_CATEGORY_SQL = f"""WITH {duck_events_cte()},
{duck_sessions_cte()},
t AS (SELECT category, user_id, CAST(sum(duration_seconds) AS BIGINT) AS total_seconds,
             CAST(count(*) AS BIGINT) AS session_count FROM ss GROUP BY category, user_id),
r AS (SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY total_seconds DESC) AS user_rank FROM t)
SELECT category, user_id, total_seconds, session_count, CAST(user_rank AS INTEGER) AS user_rank
FROM r WHERE user_rank <= 10"""


GAP_THRESHOLDS = (59, 299, 1799)


def session_count_by_gap_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session count and median length per category for gaps of 59, 299 and 1799 s.

    The distinct-time reduction does not depend on the gap, so the three
    branches share one shuffle of it (Spark reuses the identical exchange).
    """
    ev = clean_shop_events(spark, data_dir)
    times = distinct_times(ev, SESSION_KEYS, DEFAULT_BUCKET_SECONDS)
    parts = []
    for g in GAP_THRESHOLDS:
        linked = link_intervals(local_intervals(times, SESSION_KEYS, g), SESSION_KEYS, g)
        s = sessions_from_intervals(linked, SESSION_KEYS)
        parts.append(
            s.groupBy("category").agg(
                F.lit(g).cast("int").alias("gap_seconds"),
                F.count(F.lit(1)).cast("bigint").alias("session_count"),
                exact_median("duration_seconds").alias("median_seconds"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SESSION_COUNT_BY_GAP_THRESHOLD_SQL = f"""WITH {duck_events_cte()},
""" + ",\n".join(
    duck_sessions_cte(g).replace("sg AS", f"sg{g} AS").replace("sn AS", f"sn{g} AS").replace(
        "ss AS", f"ss{g} AS"
    ).replace("FROM sg)", f"FROM sg{g})").replace("FROM sn GROUP", f"FROM sn{g} GROUP")
    for g in GAP_THRESHOLDS
) + "\n" + "\nUNION ALL\n".join(
    f"SELECT category, {g} AS gap_seconds, CAST(count(*) AS BIGINT) AS session_count, "
    f"CAST(median(duration_seconds) AS DOUBLE) AS median_seconds FROM ss{g} GROUP BY category"
    for g in GAP_THRESHOLDS
)


# ---------------------------------------------------------------------------
# Gaps, collisions, product mix and parallel browsing


GAP_BUCKETS = (
    # (label, lowest gap, highest gap) in seconds, bounds inclusive
    ("0", 0, 0),
    ("1-59", 1, 59),
    ("60-298", 60, 298),
    ("299", 299, 299),
    ("300", 300, 300),
    ("301-1799", 301, 1799),
    ("1800-86399", 1800, 86399),
    ("86400+", 86400, None),
)


def _gap_label(g: str):
    expr = None
    for label, lo, hi in GAP_BUCKETS:
        cond = F.col(g) >= lo if hi is None else F.col(g).between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def inter_event_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between consecutive events of one (category, user_id), bucketed.

    Worked on distinct times: a time seen r times adds r - 1 zero gaps, and
    the gap to the previous distinct time comes from a window within the hour
    bucket or, for a bucket's first time, from the previous bucket's last.
    """
    ev = clean_shop_events(spark, data_dir)
    times = distinct_times(ev, SESSION_KEYS, DEFAULT_BUCKET_SECONDS)
    w = Window.partitionBy(*SESSION_KEYS, "bucket").orderBy("sec")
    inner = times.withColumn("gap", F.col("sec") - F.lag("sec").over(w))
    bounds = times.groupBy(*SESSION_KEYS, "bucket").agg(F.min("sec").alias("lo"), F.max("sec").alias("hi"))
    wb = Window.partitionBy(*SESSION_KEYS).orderBy("bucket")
    edges = bounds.select(*SESSION_KEYS, (F.col("lo") - F.lag("hi").over(wb)).alias("gap"))
    gaps = (
        inner.where(F.col("gap").isNotNull())
        .select(*SESSION_KEYS, "gap", F.lit(1).cast("bigint").alias("n"))
        .unionByName(edges.where(F.col("gap").isNotNull()).select(*SESSION_KEYS, "gap", F.lit(1).cast("bigint").alias("n")))
        .unionByName(
            times.where(F.col("rows") > 1).select(
                *SESSION_KEYS, F.lit(0).cast("bigint").alias("gap"), (F.col("rows") - 1).cast("bigint").alias("n")
            )
        )
    )
    return (
        gaps.withColumn("gap_bucket", _gap_label("gap"))
        .groupBy("category", "gap_bucket")
        .agg(F.sum("n").cast("bigint").alias("gap_count"))
    )


INTER_EVENT_GAP_HISTOGRAM_SQL = f"""WITH {duck_events_cte()},
g AS (SELECT category, sec - lag(sec) OVER (PARTITION BY category, user_id ORDER BY sec) AS gap
      FROM evs WHERE sec IS NOT NULL)
SELECT category,
       CASE WHEN gap = 0 THEN '0' WHEN gap <= 59 THEN '1-59' WHEN gap <= 298 THEN '60-298'
            WHEN gap = 299 THEN '299' WHEN gap = 300 THEN '300' WHEN gap <= 1799 THEN '301-1799'
            WHEN gap <= 86399 THEN '1800-86399' ELSE '86400+' END AS gap_bucket,
       CAST(count(*) AS BIGINT) AS gap_count
FROM g WHERE gap IS NOT NULL GROUP BY ALL"""


def session_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session intervals shared by two or more users within one category."""
    s = _sessions(spark, data_dir)
    # (category, user_id, session_start) is unique, so each row of a group is
    # a different user.
    shared = (
        s.groupBy("category", "session_start", "session_end")
        .agg(F.count(F.lit(1)).cast("bigint").alias("user_count"))
        .where(F.col("user_count") >= 2)
    )
    return shared.withColumn(
        "category_id",
        session_id("category", time_text("session_start"), time_text("session_end")),
    )


SESSION_ID_COLLISIONS_SQL = f"""WITH {duck_events_cte()},
{duck_sessions_cte()}
SELECT category, session_start, session_end, CAST(count(*) AS BIGINT) AS user_count,
       md5(category || {duck_ts_text('session_start')} || {duck_ts_text('session_end')}) AS category_id
FROM ss GROUP BY category, session_start, session_end HAVING count(*) >= 2"""


def products_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: distinct non-null products touched per session, summarised."""
    return product_counts(clean_shop_events(spark, data_dir))


def product_counts(ev: DataFrame) -> DataFrame:
    """Sessions of normalised events by the distinct products in them, per category.

    Products go along with the intervals that are linked to sessions, so
    events need not be labelled; a session without products counts as 0.
    """
    times = distinct_times(ev, apart=["product"])
    pieces = link_intervals(local_intervals(times, apart=["product"]))
    touched = pieces.groupBy(*SESSION_KEYS, "session_no", "product").agg(F.count(F.lit(1)).alias("_n"))
    per_session = touched.groupBy(*SESSION_KEYS, "session_no").agg(F.count("product").alias("k"))
    return per_session.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("session_count"),
        F.avg("k").cast("double").alias("mean_products"),
        F.max("k").cast("bigint").alias("max_products"),
        F.sum(F.when(F.col("k") >= 2, 1).otherwise(0)).cast("bigint").alias("multi_product_sessions"),
    )


PRODUCTS_PER_SESSION_SQL = f"""WITH {duck_events_cte()},
{duck_sessions_cte()},
k AS (SELECT category, user_id, session_no, count(DISTINCT product) AS k FROM sn GROUP BY ALL)
SELECT category, CAST(count(*) AS BIGINT) AS session_count, CAST(avg(k) AS DOUBLE) AS mean_products,
       CAST(max(k) AS BIGINT) AS max_products, CAST(sum(CASE WHEN k >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS multi_product_sessions
FROM k GROUP BY category"""


# Funnel stages in order: the action labels of a product view, an add to cart
# and an order-status check. Labels are compared in lower case without any
# "?..." tracking suffix, so "open product page?ref=..." is a view.
FUNNEL_STAGES = ("open product page", "add to cart", "check order status")


def _funnel_stage(event_type: str):
    label = F.lower(F.substring_index(F.col(event_type), "?", 1))
    stage = None
    for i, name in enumerate(FUNNEL_STAGES, start=1):
        stage = F.when(label == name, i) if stage is None else stage.when(label == name, i)
    return stage


def session_event_type_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: sessions reaching view, then add to cart, then order check."""
    return event_type_funnel(clean_shop_events(spark, data_dir))


def event_type_funnel(ev: DataFrame) -> DataFrame:
    """Ordered funnel over the gap sessions of normalised events, per category.

    A session reaches the first stage with its first view; it reaches each
    later stage with an event of that stage at or after the second it reached
    the one before (equal seconds count as in order). Rates are null when the
    previous stage has no sessions.

    Stage events shrink to distinct (key, second, stage) before moving, and
    the ordering join meets one row per session, so a session of a heavy user
    costs at most one row per second it spans.
    """
    linked = session_intervals(ev)
    staged = (
        ev.withColumn("_stage", _funnel_stage("event_type"))
        .where(F.col("_stage").isNotNull())
        .groupBy("category", "user_id", "event_seconds", "_stage")
        .agg(F.min("event_seconds").alias("_timed"))
        .where(F.col("_timed").isNotNull())
        .drop("_timed")
    )
    labelled = label_with_sessions(
        staged, linked, SESSION_KEYS, DEFAULT_BUCKET_SECONDS, {"session_no": F.col("_iv_session_no")}
    )
    keys = [*SESSION_KEYS, "session_no"]

    viewed = (
        labelled.where(F.col("_stage") == 1)
        .groupBy(*keys)
        .agg(F.min("event_seconds").alias("_viewed_at"))
    )
    first = viewed.select([F.col(c).alias(f"_p_{c}") for c in viewed.columns])
    later = labelled.where(F.col("_stage") >= 2)
    later = later.join(first, null_safe_equal(later, first, [(k, f"_p_{k}") for k in keys]))
    # A session reaches the cart stage at its first cart at or after its first
    # view, and the order stage when its last order check is at or after that,
    # so one join and one aggregate settle both. The order tests sit inside
    # the aggregate: as a filter they would let the optimizer infer a not-null
    # test on the time and parse it in the scan.
    sec = F.col("event_seconds")
    steps = later.groupBy(*keys).agg(
        F.min(F.when((F.col("_stage") == 2) & (sec >= F.col("_p__viewed_at")), sec)).alias("_carted_at"),
        F.max(F.when(F.col("_stage") == 3, sec)).alias("_last_order"),
    )
    carted = steps.where(F.col("_carted_at").isNotNull())
    ordered = carted.where(F.col("_last_order") >= F.col("_carted_at"))

    # Local intervals of one key never overlap, so exactly one linked interval
    # per session starts at the session's start: one row per session, no shuffle.
    sessions = linked.where(F.col("lo") == F.col("start_sec")).select("category", F.lit(0).alias("_stage"))
    tagged = sessions.unionByName(
        viewed.select("category", F.lit(1).alias("_stage"))
    ).unionByName(carted.select("category", F.lit(2).alias("_stage"))).unionByName(
        ordered.select("category", F.lit(3).alias("_stage"))
    )

    def count_at(stage: int):
        return F.sum(F.when(F.col("_stage") == stage, 1).otherwise(0)).cast("bigint")

    out = tagged.groupBy("category").agg(
        count_at(0).alias("session_count"),
        count_at(1).alias("view_sessions"),
        count_at(2).alias("cart_sessions"),
        count_at(3).alias("order_sessions"),
    )
    return out.withColumns(
        {
            "view_to_cart_rate": F.col("cart_sessions").cast("double")
            / F.nullif(F.col("view_sessions"), F.lit(0)),
            "cart_to_order_rate": F.col("order_sessions").cast("double")
            / F.nullif(F.col("cart_sessions"), F.lit(0)),
        }
    )


_DUCK_STAGE = (
    "CASE lower(split_part(event_type, '?', 1)) "
    + " ".join(f"WHEN '{name}' THEN {i}" for i, name in enumerate(FUNNEL_STAGES, start=1))
    + " END"
)

SESSION_EVENT_TYPE_FUNNEL_SQL = f"""WITH {duck_events_cte()},
{duck_sessions_cte()},
st AS (SELECT category, user_id, session_no, sec, {_DUCK_STAGE} AS stage FROM sn),
f1 AS (SELECT category, user_id, session_no, min(sec) AS t FROM st WHERE stage = 1 GROUP BY ALL),
f2 AS (SELECT st.category, st.user_id, st.session_no, min(st.sec) AS t
       FROM st JOIN f1 ON st.category IS NOT DISTINCT FROM f1.category AND st.user_id IS NOT DISTINCT FROM f1.user_id
                      AND st.session_no = f1.session_no
       WHERE st.stage = 2 AND st.sec >= f1.t GROUP BY ALL),
f3 AS (SELECT st.category, st.user_id, st.session_no, min(st.sec) AS t
       FROM st JOIN f2 ON st.category IS NOT DISTINCT FROM f2.category AND st.user_id IS NOT DISTINCT FROM f2.user_id
                      AND st.session_no = f2.session_no
       WHERE st.stage = 3 AND st.sec >= f2.t GROUP BY ALL),
c AS (
  SELECT ss.category, CAST(count(*) AS BIGINT) AS session_count, CAST(count(f1.t) AS BIGINT) AS view_sessions,
         CAST(count(f2.t) AS BIGINT) AS cart_sessions, CAST(count(f3.t) AS BIGINT) AS order_sessions
  FROM ss
  LEFT JOIN f1 ON ss.category IS NOT DISTINCT FROM f1.category AND ss.user_id IS NOT DISTINCT FROM f1.user_id AND ss.session_no = f1.session_no
  LEFT JOIN f2 ON ss.category IS NOT DISTINCT FROM f2.category AND ss.user_id IS NOT DISTINCT FROM f2.user_id AND ss.session_no = f2.session_no
  LEFT JOIN f3 ON ss.category IS NOT DISTINCT FROM f3.category AND ss.user_id IS NOT DISTINCT FROM f3.user_id AND ss.session_no = f3.session_no
  GROUP BY ss.category)
SELECT *, CAST(cart_sessions AS DOUBLE) / nullif(view_sessions, 0) AS view_to_cart_rate,
       CAST(order_sessions AS DOUBLE) / nullif(cart_sessions, 0) AS cart_to_order_rate
FROM c"""


def parallel_category_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping sessions of one user in two different categories.

    Interval overlap is found with an equi-join on (user, hour bucket): each
    session is listed under every hour it spans, and a pair is counted only
    in the hour where the later of the two starts falls, so it is counted
    once. Candidates per (user, hour) are that user's sessions active in the
    hour, a set bounded by the number of categories and the gap rule.
    """
    s = _sessions(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("category").isNotNull())
    b = DEFAULT_BUCKET_SECONDS
    spans = s.select(
        "user_id",
        "category",
        "start_sec",
        "end_sec",
        F.explode(
            F.sequence(time_bucket("start_sec", b), time_bucket("end_sec", b))
        ).alias("bucket"),
    )
    a = spans.select(*[F.col(c).alias(f"a_{c}") for c in spans.columns])
    c = spans.select(*[F.col(x).alias(f"b_{x}") for x in spans.columns])
    pairs = a.join(
        c,
        (F.col("a_user_id") == F.col("b_user_id"))
        & (F.col("a_bucket") == F.col("b_bucket"))
        & (F.col("a_category") < F.col("b_category"))
        & (F.col("a_start_sec") <= F.col("b_end_sec"))
        & (F.col("b_start_sec") <= F.col("a_end_sec"))
        & (time_bucket(F.greatest("a_start_sec", "b_start_sec"), b) == F.col("a_bucket")),
        "inner",
    )
    per_user = pairs.groupBy(
        F.col("a_category").alias("category_a"), F.col("b_category").alias("category_b"), F.col("a_user_id").alias("u")
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("category_a", "category_b").agg(
        F.sum("n").cast("bigint").alias("overlap_pairs"), F.count(F.lit(1)).cast("bigint").alias("users")
    )


PARALLEL_CATEGORY_SESSIONS_SQL = f"""WITH {duck_events_cte()},
{duck_sessions_cte()},
s AS (SELECT * FROM ss WHERE user_id IS NOT NULL AND category IS NOT NULL)
SELECT a.category AS category_a, b.category AS category_b, CAST(count(*) AS BIGINT) AS overlap_pairs,
       CAST(count(DISTINCT a.user_id) AS BIGINT) AS users
FROM s a JOIN s b ON a.user_id = b.user_id AND a.category < b.category
 AND a.session_start <= b.session_end AND b.session_start <= a.session_end
GROUP BY ALL"""


def user_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (category, user_id): first and last time, active days, rows, sessions."""
    ev = clean_shop_events(spark, data_dir)
    days = (
        ev.groupBy("category", "user_id", F.to_date("event_time").alias("d"))
        .agg(F.min("event_time").alias("lo"), F.max("event_time").alias("hi"), F.count(F.lit(1)).alias("n"))
        .where(F.col("lo").isNotNull())
        .groupBy("category", "user_id")
        .agg(
            F.min("lo").alias("first_seen"),
            F.max("hi").alias("last_seen"),
            F.count(F.lit(1)).cast("bigint").alias("active_days"),
            F.sum("n").cast("bigint").alias("event_count"),
        )
    )
    sess = session_rows(clean_shop_events(spark, data_dir)).groupBy("category", "user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("session_count")
    )
    sess = sess.select(F.col("category").alias("_c"), F.col("user_id").alias("_u"), "session_count")
    return days.join(
        sess, days["category"].eqNullSafe(sess["_c"]) & days["user_id"].eqNullSafe(sess["_u"]), "inner"
    ).select("category", "user_id", "first_seen", "last_seen", "active_days", "event_count", "session_count")


USER_FIRST_LAST_SEEN_SQL = f"""WITH {duck_events_cte()},
{duck_sessions_cte()},
d AS (SELECT category, user_id, min(ts) AS first_seen, max(ts) AS last_seen,
             CAST(count(DISTINCT CAST(ts AS DATE)) AS BIGINT) AS active_days, CAST(count(*) AS BIGINT) AS event_count
      FROM evs WHERE sec IS NOT NULL GROUP BY category, user_id),
k AS (SELECT category, user_id, CAST(count(*) AS BIGINT) AS session_count FROM ss GROUP BY category, user_id)
SELECT d.*, k.session_count FROM d JOIN k ON d.category IS NOT DISTINCT FROM k.category
 AND d.user_id IS NOT DISTINCT FROM k.user_id"""
