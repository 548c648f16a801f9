"""All session and product reports from CSV export files in one run.

``write_reports`` takes export lines to finished tables below one folder:

``events``      lines that parse, duplicates included
``quarantine``  other lines, with file and line number
``enriched``    events labelled with their session
``medians``     median session length per category
``bands``       session time and band per category and user
``products``    top ten products per category

A rerun replaces every table. The reports are the SQL statements of
``sql_forms``, run over the loaded events under a name the caller picks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.plans.common import duck_band, duck_sessions_cte, duck_visits_cte, event_lines
from clickweave.plans.export_reports import DUCK_LINES
from clickweave.plans.sql_forms import run_sql
from clickweave.runtime import table_path
from clickweave.sources.csv_lines import load_export_lines, write_load
from clickweave.sources.writers import replace_table

REPORTS = {
    "enriched": "enrich_events_by_session",
    "medians": "median_session_length_per_category",
    "bands": "user_time_band_per_category",
    "products": "top_ten_products_per_category",
}
EVENTS_VIEW = "clickweave_csv_events"


def write_reports(lines: DataFrame, folder: str, view_name: str) -> dict[str, DataFrame]:
    """Load export lines, register them as ``view_name`` and write the four reports; returns these by table name."""
    spark = lines.sparkSession
    write_load(load_export_lines(lines), f"{folder}/events", f"{folder}/quarantine")
    spark.read.parquet(f"{folder}/events").createOrReplaceTempView(view_name)
    for table, job in REPORTS.items():
        replace_table(run_sql(spark, job, view_name), f"{folder}/{table}")
    return {table: spark.read.parquet(f"{folder}/{table}") for table in REPORTS}


def scorecard(reports: dict[str, DataFrame]) -> DataFrame:
    """One row per category with the main figure of each report."""
    sessions = (
        reports["enriched"]
        .groupBy("category", "user_id", "session_start")
        .agg(F.count("*").alias("events"))
        .groupBy("category")
        .agg(F.sum("events").alias("event_count"), F.count("*").alias("session_count"))
    )
    bands = {"users_under_1": "< 1", "users_1_to_5": "1 to 5", "users_over_5": "> 5"}
    users = reports["bands"].groupBy("category").agg(
        *[F.count_if(F.col("time_band") == band).alias(name) for name, band in bands.items()]
    )
    first = F.when(F.col("product_rank") == 1, F.struct(F.col("product").isNotNull(), "product", "dwell_seconds"))
    products = (
        reports["products"]
        .groupBy("category")
        .agg(F.min(first).alias("top"), F.count("*").alias("top_ten_count"))
        .select(
            "category",
            F.col("top.product").alias("top_product"),
            F.col("top.dwell_seconds").alias("top_seconds"),
            "top_ten_count",
        )
    )
    # Every part has one row per category, so the largest value is the only one.
    parts = sessions
    for part in (reports["medians"], users, products):
        parts = parts.unionByName(part, allowMissingColumns=True)
    return parts.groupBy("category").agg(
        *[
            F.max(c).alias(c)
            for c in ("event_count", "session_count", "median_seconds", *bands, "top_product", "top_seconds", "top_ten_count")
        ]
    )


def csv_session_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four reports from all export files, written as tables, and their scorecard per category."""
    return scorecard(write_reports(event_lines(spark, data_dir), table_path(spark, "csv_reports"), EVENTS_VIEW))


CSV_SESSION_REPORTS_SQL = f"""WITH {DUCK_LINES},
evs AS (SELECT category, product, user_id, event_type, event_ts AS ts, CAST(epoch(event_ts) AS BIGINT) AS sec
        FROM status WHERE status = 'ok'),
{duck_sessions_cte()},
{duck_visits_cte()},
totals AS (
  SELECT category, CAST(sum(event_count) AS BIGINT) AS event_count, CAST(count(*) AS BIGINT) AS session_count,
         CAST(median(duration_seconds) AS DOUBLE) AS median_seconds
  FROM ss GROUP BY category),
bands AS (
  SELECT category, {duck_band('sum(duration_seconds)')} AS band FROM ss GROUP BY category, user_id),
users AS (
  SELECT category, CAST(count(*) FILTER (WHERE band = '< 1') AS BIGINT) AS users_under_1,
         CAST(count(*) FILTER (WHERE band = '1 to 5') AS BIGINT) AS users_1_to_5,
         CAST(count(*) FILTER (WHERE band = '> 5') AS BIGINT) AS users_over_5
  FROM bands GROUP BY category),
dwell AS (
  SELECT category, product, CAST(sum(duration_seconds) AS BIGINT) AS seconds FROM vv GROUP BY category, product),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY seconds DESC) AS place,
         row_number() OVER (PARTITION BY category ORDER BY seconds DESC, product NULLS FIRST) AS n
  FROM dwell),
top AS (
  SELECT category, max(CASE WHEN n = 1 THEN product END) AS top_product,
         max(CASE WHEN n = 1 THEN seconds END) AS top_seconds, CAST(count(*) AS BIGINT) AS top_ten_count
  FROM ranked WHERE place <= 10 GROUP BY category)
SELECT t.*, u.users_under_1, u.users_1_to_5, u.users_over_5, p.top_product, p.top_seconds, p.top_ten_count
FROM totals t JOIN users u ON t.category IS NOT DISTINCT FROM u.category
JOIN top p ON t.category IS NOT DISTINCT FROM p.category"""
