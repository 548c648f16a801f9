"""Reports over raw and cleaned event rows: cleaning, profiling, audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.functions.cleaning import (
    clean_text,
    has_blank_next_to_colon,
    has_fraction,
    parse_event_time,
)
from clickweave.operators.normalize import normalize_events
from clickweave.operators.ranking import approx_quantiles, nearest_quantiles
from clickweave.operators.sessions import session_rows
from clickweave.plans.common import (
    DUCK_TIME,
    clean_shop_events,
    duck_clean,
    duck_events_cte,
    shop_events,
)
from clickweave.runtime import table_path
from clickweave.sources.tables import EVENT_COLUMNS
from clickweave.sources.writers import replace_table


def normalize_shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean text columns, typed wall-clock time, seconds and the original time text."""
    return normalize_events(shop_events(spark, data_dir)).select(
        "category", "product", "user_id", "event_time", "event_type", "event_seconds", "time_text"
    )


NORMALIZE_SHOP_EVENTS_SQL = f"""WITH {duck_events_cte()}
SELECT category, product, user_id, ts AS event_time, event_type, sec AS event_seconds, time_text FROM evs"""


def deduplicate(raw: DataFrame) -> DataFrame:
    """One row per distinct tuple of the five trimmed values, with ``copies``.

    Nulls equal nulls (grouping semantics); event_time stays text. Rows are
    dealt out before they are counted: nearly all are distinct, so counting
    them where they are read would hold a whole file part in memory. Copies of
    one row are counted one after another and take no memory.
    """
    cleaned = raw.select(*[clean_text(c).alias(c) for c in EVENT_COLUMNS])
    return cleaned.repartition(*EVENT_COLUMNS).groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))


def write_deduplicated(raw: DataFrame, path: str) -> None:
    """Write the deduplicated events as a Parquet table, replacing earlier output."""
    replace_table(deduplicate(raw), path)


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated event rows collapsed, with the number of copies, written as a table."""
    path = table_path(spark, "deduplicated_events")
    write_deduplicated(shop_events(spark, data_dir), path)
    return spark.read.parquet(path)


DEDUPLICATE_EVENTS_SQL = f"""SELECT {', '.join(duck_clean(c) + ' AS ' + c for c in EVENT_COLUMNS)},
       CAST(count(*) AS BIGINT) AS copies
FROM shop_events GROUP BY ALL"""


def quality_profile(raw: DataFrame) -> DataFrame:
    """Counts per (column_name, issue) over raw rows, rows with zero counts dropped.

    One pass computes every column issue as a conditional sum; the category
    case-variant count needs the most frequent spelling per lower-cased
    value, computed by a small aggregate over distinct spellings.
    """
    checks = []
    for c in EVENT_COLUMNS:
        v = F.col(c)
        trimmed = F.trim(v)
        checks += [
            (c, "null", v.isNull()),
            (c, "padded", v.isNotNull() & (trimmed != v)),
            (c, "empty", v.isNotNull() & (trimmed == F.lit(""))),
        ]
    t = F.col("event_time")
    valid = parse_event_time(t).isNotNull()
    checks += [
        ("event_time", "invalid_time", t.isNotNull() & ~valid),
        ("event_time", "fraction_dropped", valid & has_fraction(t)),
        ("event_time", "blank_in_time", valid & has_blank_next_to_colon(t)),
    ]
    sums = raw.agg(
        *[F.sum(F.when(cond, 1).otherwise(0)).cast("bigint").alias(f"{c}|{i}") for c, i, cond in checks]
    )
    stacked = sums.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("issue"), F.col(f"`{c}|{i}`").alias("row_count"))
                    for c, i, _ in checks
                ]
            )
        ).alias("s")
    ).select("s.*")

    spellings = (
        raw.select(clean_text("category").alias("category"))
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("lower_key", F.lower("category"))
    )
    w = Window.partitionBy("lower_key").orderBy(F.col("n").desc(), F.col("category").asc())
    variants = (
        spellings.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") > 1)
        .agg(F.sum("n").cast("bigint").alias("row_count"))
        .select(F.lit("category").alias("column_name"), F.lit("case_variant").alias("issue"), "row_count")
    )
    out = stacked.unionByName(variants)
    return out.where(F.col("row_count") > 0)


def event_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts per input column and issue."""
    return quality_profile(shop_events(spark, data_dir))


def _duck_quality() -> str:
    parts = []
    for c in EVENT_COLUMNS:
        parts += [
            f"SELECT '{c}' AS column_name, 'null' AS issue, count(*) FILTER (WHERE {c} IS NULL) AS row_count FROM shop_events",
            f"SELECT '{c}', 'padded', count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ') <> {c}) FROM shop_events",
            f"SELECT '{c}', 'empty', count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ') = '') FROM shop_events",
        ]
    t = DUCK_TIME.format(c="event_time")
    rep = "regexp_replace(trim(event_time, ' '), ' *: *', ':', 'g')"
    parts += [
        f"SELECT 'event_time', 'invalid_time', count(*) FILTER (WHERE event_time IS NOT NULL AND ({t}) IS NULL) FROM shop_events",
        f"SELECT 'event_time', 'fraction_dropped', count(*) FILTER (WHERE ({t}) IS NOT NULL AND regexp_matches({rep}, '\\.\\d+$')) FROM shop_events",
        f"SELECT 'event_time', 'blank_in_time', count(*) FILTER (WHERE ({t}) IS NOT NULL AND regexp_matches(trim(event_time, ' '), '( :|: )')) FROM shop_events",
        """SELECT 'category', 'case_variant', sum(n) FROM (
             SELECT n, row_number() OVER (PARTITION BY lower(c) ORDER BY n DESC, c ASC) AS rn
             FROM (SELECT nullif(trim(category, ' '), '') AS c, count(*) AS n FROM shop_events
                   WHERE nullif(trim(category, ' '), '') IS NOT NULL GROUP BY 1)) WHERE rn > 1""",
    ]
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT column_name, issue, CAST(row_count AS BIGINT) AS row_count FROM ({body}) WHERE row_count > 0"


EVENT_QUALITY_PROFILE_SQL = _duck_quality()


def heavy_users(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Users holding at least ``min_share`` of all rows, with their category spread.

    The total row count is a scalar subquery, evaluated once and inlined as a
    literal, so there is no join against a one-row table.
    """
    raw = shop_events(spark, data_dir).select(
        clean_text("user_id").alias("user_id"), clean_text("category").alias("category")
    )
    total = raw.select(F.count(F.lit(1))).scalar()
    per_cat = raw.groupBy("user_id", "category").agg(F.count(F.lit(1)).alias("n"))
    per_user = per_cat.groupBy("user_id").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.count("category").cast("bigint").alias("category_count"),
    )
    return (
        per_user.where(F.col("row_count") * F.lit(1.0) >= total * F.lit(min_share))
        .withColumn("share", (F.col("row_count") / total).cast("double"))
        .select("user_id", "row_count", "share", "category_count")
    )


HEAVY_USERS_SQL = """WITH r AS (SELECT nullif(trim(user_id, ' '), '') AS user_id, nullif(trim(category, ' '), '') AS category FROM shop_events),
n AS (SELECT count(*) AS total FROM r)
SELECT user_id, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) AS DOUBLE) / any_value(total) AS share,
       CAST(count(DISTINCT category) AS BIGINT) AS category_count
FROM r, n GROUP BY user_id HAVING count(*) * 1.0 >= any_value(total) * 0.01"""


def event_type_mix_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (category, event_type) and their share of the category's rows."""
    raw = shop_events(spark, data_dir).select(
        clean_text("category").alias("category"), clean_text("event_type").alias("event_type")
    )
    counts = raw.groupBy("category", "event_type").agg(F.count(F.lit(1)).cast("bigint").alias("event_count"))
    w = Window.partitionBy("category")
    return counts.withColumn("share", (F.col("event_count") / F.sum("event_count").over(w)).cast("double"))


EVENT_TYPE_MIX_PER_CATEGORY_SQL = """WITH r AS (SELECT nullif(trim(category, ' '), '') AS category, nullif(trim(event_type, ' '), '') AS event_type FROM shop_events),
c AS (SELECT category, event_type, CAST(count(*) AS BIGINT) AS event_count FROM r GROUP BY ALL)
SELECT category, event_type, event_count, CAST(event_count AS DOUBLE) / sum(event_count) OVER (PARTITION BY category) AS share FROM c"""


def active_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users (null as one) and rows per category and event date."""
    ev = clean_shop_events(spark, data_dir)
    per_user = (
        ev.groupBy("category", F.to_date("event_time").alias("event_date"), "user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("event_time").alias("_t"))
        .where(F.col("_t").isNotNull())
    )
    return per_user.groupBy("category", "event_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("active_users"),
        F.sum("n").cast("bigint").alias("event_count"),
    )


ACTIVE_USERS_PER_DAY_SQL = f"""WITH {duck_events_cte()}
SELECT category, CAST(ts AS DATE) AS event_date,
       CAST(count(DISTINCT coalesce(user_id, chr(0) || 'null')) AS BIGINT) AS active_users,
       CAST(count(*) AS BIGINT) AS event_count
FROM evs WHERE sec IS NOT NULL GROUP BY ALL"""


def approx_distinct_users_per_category(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and approximate distinct non-null users per category and date."""
    ev = clean_shop_events(spark, data_dir)
    return (
        ev.groupBy("category", F.to_date("event_time").alias("event_date"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("event_count"),
            F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_users"),
            F.min("event_time").alias("_t"),
        )
        .where(F.col("_t").isNotNull())
        .drop("_t")
    )


def approx_median_session_length(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Exact session count and approximate median length per category.

    The median comes from a mergeable quantile summary whose size is set by
    ``accuracy`` (rank error about 1/accuracy), so no group keeps all
    durations; it is always one of the observed durations.
    """
    s = session_rows(clean_shop_events(spark, data_dir))
    (med,) = approx_quantiles("duration_seconds", [0.5], accuracy)
    return s.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("session_count"), med.alias("median_seconds")
    )


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """p25, p50, p75 and p90 of session length per category, each the length of a real session."""
    return nearest_quantiles(
        session_rows(clean_shop_events(spark, data_dir)),
        "category",
        "duration_seconds",
        {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9},
    )
