"""Reports on who visits: shared audiences, site visits, returning cohorts, segments.

Unlike gap sessions per category, the site sessions here span all categories
of a user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.functions.cleaning import clean_text
from clickweave.operators.audiences import most_alike
from clickweave.operators.segments import segment_rows
from clickweave.operators.sessions import (
    distinct_times,
    link_intervals,
    local_intervals,
    session_intervals,
    session_rows,
    sessions_from_intervals,
    time_bucket,
)
from clickweave.plans.common import clean_shop_events, duck_clean, duck_events_cte, shop_events

HOUR = 3600

# ---------------------------------------------------------------------------
# Customers also viewed


def also_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product the ten products whose audience is most like its own."""
    raw = shop_events(spark, data_dir)
    return most_alike(raw.select(clean_text("user_id").alias("user_id"), clean_text("product").alias("product")))


ALSO_VIEWED_PRODUCTS_SQL = f"""WITH v AS (
  SELECT DISTINCT {duck_clean('user_id')} AS u, {duck_clean('product')} AS p FROM shop_events
  WHERE {duck_clean('user_id')} IS NOT NULL AND {duck_clean('product')} IS NOT NULL),
n AS (SELECT p, count(*) AS n FROM v GROUP BY p),
c AS (SELECT a.p AS product, b.p AS other_product, count(*) AS common_users
      FROM v a JOIN v b ON a.u = b.u AND a.p <> b.p GROUP BY ALL),
s AS (SELECT c.*, c.common_users / (x.n + y.n - c.common_users) AS similarity
      FROM c JOIN n x ON x.p = c.product JOIN n y ON y.p = c.other_product),
r AS (SELECT *, row_number() OVER (PARTITION BY product ORDER BY similarity DESC, other_product) AS position FROM s)
SELECT product, other_product, CAST(position AS INTEGER) AS position, common_users, similarity
FROM r WHERE position <= 10"""


# ---------------------------------------------------------------------------
# Where visits begin and end


def landings_and_exits(events: DataFrame) -> DataFrame:
    """Per (category, product): site sessions that start there, end there, or hold nothing else.

    Rows of one second are ordered by product and category, nulls first, as
    structs are. Each level of the session build keeps the first and last
    (product, category) of its part, and the least and greatest one: a session
    bounces when these two are equal.
    """
    page = F.struct("product", "category")
    of_second = {"first_page": F.min(page), "last_page": F.max(page)}
    of_second |= {"least_page": F.min(page), "greatest_page": F.max(page)}
    keys = ["user_id"]
    parts = local_intervals(distinct_times(events, keys, extra=of_second), keys, extra=_ends("sec", "sec"))
    sessions = sessions_from_intervals(link_intervals(parts, keys), keys, _ends("lo", "hi"))
    bounced = F.col("least_page") == F.col("greatest_page")
    ends = F.array(
        F.struct(F.col("first_page").alias("page"), F.lit(True).alias("entry"), bounced.alias("bounce")),
        F.struct(F.col("last_page").alias("page"), F.lit(False).alias("entry"), F.lit(False).alias("bounce")),
    )
    counts = (
        sessions.select(F.inline(ends))
        .groupBy("page.category", "page.product")
        .agg(
            F.count_if("entry").alias("entries"),
            F.count_if(~F.col("entry")).alias("exits"),
            F.count_if("bounce").alias("bounces"),
        )
    )
    return counts.withColumn("bounce_rate", F.when(F.col("entries") > 0, F.col("bounces") / F.col("entries")))


def _ends(start: str, end: str) -> dict[str, Column]:
    """First, last, least and greatest page of a longer stretch from those of its parts."""
    return {
        "first_page": F.min_by("first_page", start),
        "last_page": F.max_by("last_page", end),
        "least_page": F.min("least_page"),
        "greatest_page": F.max("greatest_page"),
    }


def landing_and_exit_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where site visits begin, end and bounce, per category and product."""
    return landings_and_exits(clean_shop_events(spark, data_dir))


LANDING_AND_EXIT_PRODUCTS_SQL = f"""WITH {duck_events_cte()},
g AS (SELECT *, CASE WHEN sec - lag(sec) OVER (PARTITION BY user_id ORDER BY sec) > 299 THEN 1 ELSE 0 END AS f
      FROM evs WHERE sec IS NOT NULL),
n AS (SELECT *, sum(f) OVER (PARTITION BY user_id ORDER BY sec
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s FROM g),
o AS (SELECT *, row_number() OVER w AS i, count(*) OVER (PARTITION BY user_id, s) AS k,
             dense_rank() OVER (PARTITION BY user_id, s ORDER BY product, category) AS page
      FROM n WINDOW w AS (PARTITION BY user_id, s ORDER BY sec, product NULLS FIRST, category NULLS FIRST)),
b AS (SELECT user_id, s, max(page) = 1 AS bounced FROM o GROUP BY ALL),
e AS (SELECT o.*, b.bounced FROM o JOIN b ON o.user_id IS NOT DISTINCT FROM b.user_id AND o.s = b.s)
SELECT category, product, count(*) FILTER (i = 1) AS entries, count(*) FILTER (i = k) AS exits,
       count(*) FILTER (i = 1 AND bounced) AS bounces,
       count(*) FILTER (i = 1 AND bounced) / nullif(count(*) FILTER (i = 1), 0) AS bounce_rate
FROM e WHERE i = 1 OR i = k GROUP BY category, product"""


# ---------------------------------------------------------------------------
# Retention


def retention(events: DataFrame) -> DataFrame:
    """Per first day and days since: how many of the users first seen then are active again.

    A user's active days are one set, merged before and after the shuffle, so
    it holds at most one entry a day however busy the user is.
    """
    days = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.collect_set(F.to_date("event_time")).alias("days"))
        .withColumn("cohort_date", F.array_min("days"))
    )
    active = (
        days.select("cohort_date", F.explode("days").alias("day"))
        .withColumn("days_since", F.date_diff("day", "cohort_date"))
        .groupBy("cohort_date", "days_since")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    sizes = active.where("days_since = 0").select("cohort_date", F.col("active_users").alias("cohort_users"))
    return active.join(sizes, "cohort_date").select(
        "cohort_date",
        "days_since",
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retention triangle of all users with a valid time."""
    return retention(clean_shop_events(spark, data_dir))


RETENTION_COHORTS_SQL = f"""WITH {duck_events_cte()},
d AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM evs WHERE user_id IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS cohort_date FROM d),
a AS (SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS days_since, count(*) AS active_users FROM f GROUP BY ALL),
n AS (SELECT cohort_date, count(DISTINCT user_id) AS cohort_users FROM f GROUP BY ALL)
SELECT cohort_date, days_since, cohort_users, active_users, active_users / cohort_users AS retention
FROM a JOIN n USING (cohort_date)"""


# ---------------------------------------------------------------------------
# Segments


def visitor_profiles(events: DataFrame) -> DataFrame:
    """Per known user with a session: sessions and their total length, distinct products and active days."""
    known = events.where(F.col("user_id").isNotNull())
    time_spent = (
        session_rows(known)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("session_count"), F.sum("duration_seconds").alias("total_seconds"))
    )
    breadth = (
        known.where(F.col("event_time").isNotNull())
        .groupBy("user_id")
        .agg(
            F.size(F.collect_set("product")).cast("long").alias("product_count"),
            F.size(F.collect_set(F.to_date("event_time"))).cast("long").alias("active_days"),
        )
    )
    return time_spent.join(breadth, "user_id")


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known user in one of five segments, from casual to heavy."""
    profiles = visitor_profiles(clean_shop_events(spark, data_dir))
    return segment_rows(
        profiles, ["session_count", "total_seconds", "product_count", "active_days"], rank_by="total_seconds"
    )


# ---------------------------------------------------------------------------
# Visitors at the same time


def concurrent_visitors(events: DataFrame) -> DataFrame:
    """Per clock hour the most site sessions open in one second, the first such second, and all sessions touching it.

    A session is cut at full hours, so each hour is counted by itself, from at
    most one row for each of its seconds.
    """
    keys = ["user_id"]
    sessions = sessions_from_intervals(session_intervals(events, keys), keys)
    hour = F.explode(F.sequence(time_bucket("start_sec", HOUR), time_bucket("end_sec", HOUR))).alias("hour")
    parts = sessions.select(hour, "start_sec", "end_sec").select(
        "hour",
        F.greatest("start_sec", F.col("hour") * HOUR).alias("opens"),
        # A session that goes on into the next hour does not close in this one.
        F.when(F.col("end_sec") + 1 < (F.col("hour") + 1) * HOUR, F.col("end_sec") + 1).alias("closes"),
    )
    changes = parts.select(
        "hour",
        F.inline(
            F.array(
                F.struct(F.col("opens").alias("second"), F.lit(1).alias("change"), F.lit(1).alias("opened")),
                F.struct(F.col("closes").alias("second"), F.lit(-1).alias("change"), F.lit(0).alias("opened")),
            )
        ),
    ).where(F.col("second").isNotNull())
    by_second = changes.groupBy("hour", "second").agg(F.sum("change").alias("change"), F.sum("opened").alias("opened"))
    upto = Window.partitionBy("hour").orderBy("second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peak = F.max(F.struct("open", (-F.col("second")).alias("earlier")))
    hours = (
        by_second.withColumn("open", F.sum("change").over(upto))
        .groupBy("hour")
        .agg(peak.alias("peak"), F.sum("opened").alias("session_count"))
    )
    return hours.select(
        wall_clock(F.col("hour") * HOUR).alias("hour_start"),
        F.col("peak.open").alias("peak_visitors"),
        wall_clock(-F.col("peak.earlier")).alias("peak_time"),
        "session_count",
    )


def wall_clock(seconds: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 as a time without zone."""
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def peak_concurrent_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most visitors at the same moment in every hour."""
    return concurrent_visitors(clean_shop_events(spark, data_dir))


PEAK_CONCURRENT_VISITORS_SQL = f"""WITH {duck_events_cte()},
g AS (SELECT *, CASE WHEN sec - lag(sec) OVER (PARTITION BY user_id ORDER BY sec) > 299 THEN 1 ELSE 0 END AS f
      FROM evs WHERE sec IS NOT NULL),
n AS (SELECT *, sum(f) OVER (PARTITION BY user_id ORDER BY sec
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s FROM g),
o AS (SELECT min(sec) AS lo, max(sec) AS hi FROM n GROUP BY user_id, s),
t AS (SELECT unnest(range(lo, hi + 1)) AS sec, lo, hi FROM o),
c AS (SELECT sec, count(*) AS visitors FROM t GROUP BY sec),
p AS (SELECT sec // 3600 AS h, max(visitors) AS peak_visitors, arg_min(sec, (-visitors, sec)) AS peak_sec FROM c GROUP BY h),
k AS (SELECT h, count(*) AS session_count FROM (SELECT unnest(range(lo // 3600, hi // 3600 + 1)) AS h FROM o) GROUP BY h)
SELECT CAST(make_timestamp(h * 3600000000) AS TIMESTAMP) AS hour_start, peak_visitors,
       CAST(make_timestamp(peak_sec * 1000000) AS TIMESTAMP) AS peak_time, session_count
FROM p JOIN k USING (h)"""
