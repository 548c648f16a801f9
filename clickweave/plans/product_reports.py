"""Reports over product visits of the shop event table.

Visits: per clean user_id across categories, valid-time rows in (time,
product, category) order, nulls first; a run changes only between two
different non-null products; no timeout. A visit is one (category, product,
user_id, run); its length is last minus first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.functions.cleaning import clean_text
from clickweave.operators.ranking import exact_median, exact_quantiles, top_dense_ranks
from clickweave.operators.transitions import consecutive_pairs, count_transitions
from clickweave.operators.visits import number_visits, product_dwell, visit_rows, visit_table
from clickweave.plans.common import clean_shop_events, duck_events_cte, duck_visits_cte, shop_events


def _visits(spark: SparkSession, data_dir: str, ties: str = "rows") -> DataFrame:
    return visit_rows(clean_shop_events(spark, data_dir), ties=ties)


def product_visit_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its product run number within its user."""
    ev = clean_shop_events(spark, data_dir)
    return number_visits(ev).select(
        "category", "product", "user_id", "event_time", "event_type", "visit_no"
    )


PRODUCT_VISIT_NUMBERS_SQL = f"""WITH {duck_events_cte()},
{duck_visits_cte()}
SELECT e.category, e.product, e.user_id, e.ts AS event_time, e.event_type, CAST(v.visit_no AS BIGINT) AS visit_no
FROM evs e LEFT JOIN (SELECT DISTINCT user_id, sec, product, category, visit_no FROM vn) v
  ON e.user_id IS NOT DISTINCT FROM v.user_id AND e.sec = v.sec
 AND e.product IS NOT DISTINCT FROM v.product AND e.category IS NOT DISTINCT FROM v.category"""


def visit_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product visit with bounds, length and row count."""
    return visit_table(clean_shop_events(spark, data_dir))


VISIT_TABLE_REPORT_SQL = f"""WITH {duck_events_cte()},
{duck_visits_cte()}
SELECT category, product, user_id, visit_no, visit_start, visit_end, duration_seconds, event_count FROM vv"""


def product_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (category, product): summed visit length, visits and visitors."""
    return product_dwell(_visits(spark, data_dir))


PRODUCT_DWELL_TIME_SQL = f"""WITH {duck_events_cte()},
{duck_visits_cte()}
SELECT category, product, CAST(sum(duration_seconds) AS BIGINT) AS dwell_seconds,
       CAST(count(*) AS BIGINT) AS visit_count,
       CAST(count(DISTINCT coalesce(user_id, chr(0) || 'null')) AS BIGINT) AS visitor_count
FROM vv GROUP BY category, product"""


def _top_products(visits: DataFrame) -> DataFrame:
    dwell = visits.groupBy("category", "product").agg(
        F.sum("duration_seconds").cast("bigint").alias("dwell_seconds")
    )
    ranked = top_dense_ranks(dwell, ["category"], "dwell_seconds", 10, "product_rank")
    return ranked.select("category", "product", "dwell_seconds", F.col("product_rank").cast("int"))


def top_ten_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding the ten highest dense ranks of dwell time per category."""
    return _top_products(_visits(spark, data_dir))


def top_products_peer_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top products where rows in the same second share one run number."""
    return _top_products(_visits(spark, data_dir, ties="peers"))


def _duck_top(peers: bool) -> str:
    return f"""WITH {duck_events_cte()},
{duck_visits_cte(peers=peers)},
d AS (SELECT category, product, CAST(sum(duration_seconds) AS BIGINT) AS dwell_seconds FROM vv GROUP BY ALL),
r AS (SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY dwell_seconds DESC) AS product_rank FROM d)
SELECT category, product, dwell_seconds, CAST(product_rank AS INTEGER) AS product_rank FROM r WHERE product_rank <= 10"""


TOP_TEN_PRODUCTS_PER_CATEGORY_SQL = _duck_top(False)
TOP_PRODUCTS_PEER_TIES_SQL = _duck_top(True)


def median_visit_length_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and exact median visit length per category."""
    v = _visits(spark, data_dir)
    return v.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("visit_count"),
        exact_median("duration_seconds").alias("median_seconds"),
    )


MEDIAN_VISIT_LENGTH_PER_CATEGORY_SQL = f"""WITH {duck_events_cte()},
{duck_visits_cte()}
SELECT category, CAST(count(*) AS BIGINT) AS visit_count, CAST(median(duration_seconds) AS DOUBLE) AS median_seconds
FROM vv GROUP BY category"""


def visit_length_quantiles_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (category, product): visits, exact median and 90th percentile of visit length.

    A short median with a long tail marks products that are glanced at by
    most and studied by a few; zero-length visits count.
    """
    v = _visits(spark, data_dir)
    p50, p90 = exact_quantiles("duration_seconds", [0.5, 0.9])
    return v.groupBy("category", "product").agg(
        F.count(F.lit(1)).cast("bigint").alias("visit_count"),
        p50.alias("p50_seconds"),
        p90.alias("p90_seconds"),
    )


VISIT_LENGTH_QUANTILES_PER_PRODUCT_SQL = f"""WITH {duck_events_cte()},
{duck_visits_cte()}
SELECT category, product, CAST(count(*) AS BIGINT) AS visit_count,
       CAST(quantile_cont(duration_seconds, 0.5) AS DOUBLE) AS p50_seconds,
       CAST(quantile_cont(duration_seconds, 0.9) AS DOUBLE) AS p90_seconds
FROM vv GROUP BY category, product"""


def top_products_by_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding the ten highest dense ranks of distinct visitors per category."""
    d = product_dwell(_visits(spark, data_dir))
    ranked = top_dense_ranks(d, ["category"], "visitor_count", 10, "visitor_rank")
    return ranked.select(
        "category", "product", "visitor_count", "dwell_seconds", F.col("visitor_rank").cast("int")
    )


TOP_PRODUCTS_BY_VISITORS_SQL = f"""WITH {duck_events_cte()},
{duck_visits_cte()},
d AS (SELECT category, product, CAST(count(DISTINCT coalesce(user_id, chr(0) || 'null')) AS BIGINT) AS visitor_count,
             CAST(sum(duration_seconds) AS BIGINT) AS dwell_seconds FROM vv GROUP BY ALL),
r AS (SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY visitor_count DESC) AS visitor_rank FROM d)
SELECT category, product, visitor_count, dwell_seconds, CAST(visitor_rank AS INTEGER) AS visitor_rank
FROM r WHERE visitor_rank <= 10"""


def user_favourite_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: the (category, product) with the most visit time.

    Ties go to the smallest category (null first), then the smallest product.
    A user's candidates are bounded by the product catalogue, not its rows.
    """
    v = _visits(spark, data_dir).where(F.col("product").isNotNull())
    per = v.groupBy("user_id", "category", "product").agg(
        F.sum("duration_seconds").cast("bigint").alias("dwell_seconds")
    )
    w = Window.partitionBy("user_id").orderBy(
        F.col("dwell_seconds").desc(), F.col("category").asc_nulls_first(), F.col("product").asc()
    )
    ranked = per.withColumns(
        {"_rn": F.row_number().over(w), "product_count": F.count(F.lit(1)).over(Window.partitionBy("user_id"))}
    )
    return ranked.where(F.col("_rn") == 1).select(
        "user_id", "category", "product", "dwell_seconds", F.col("product_count").cast("bigint")
    )


USER_FAVOURITE_PRODUCT_SQL = f"""WITH {duck_events_cte()},
{duck_visits_cte()},
p AS (SELECT user_id, category, product, CAST(sum(duration_seconds) AS BIGINT) AS dwell_seconds
      FROM vv WHERE product IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY dwell_seconds DESC, category ASC NULLS FIRST, product ASC) AS rn,
             count(*) OVER (PARTITION BY user_id) AS product_count FROM p)
SELECT user_id, category, product, dwell_seconds, CAST(product_count AS BIGINT) AS product_count FROM r WHERE rn = 1"""


def product_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of moves from one (category, product) to a different product."""
    ev = clean_shop_events(spark, data_dir)
    pairs = consecutive_pairs(ev, F.col("product").isNotNull()).where(
        F.col("from_product") != F.col("to_product")
    )
    return count_transitions(pairs, ["from_category", "from_product", "to_category", "to_product"])


PRODUCT_TRANSITIONS_SQL = f"""WITH {duck_events_cte()},
p AS (SELECT user_id, category AS to_category, product AS to_product,
             lag(category) OVER w AS from_category, lag(product) OVER w AS from_product, row_number() OVER w AS rn
      FROM evs WHERE sec IS NOT NULL AND product IS NOT NULL
      WINDOW w AS (PARTITION BY user_id ORDER BY sec, product NULLS FIRST, category NULLS FIRST))
SELECT from_category, from_product, to_category, to_product, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(DISTINCT coalesce(user_id, chr(0) || 'null')) AS BIGINT) AS users
FROM p WHERE rn > 1 AND from_product <> to_product GROUP BY ALL"""


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of switches from one category to another between consecutive events."""
    ev = clean_shop_events(spark, data_dir)
    pairs = consecutive_pairs(ev, F.col("category").isNotNull()).where(
        F.col("from_category") != F.col("to_category")
    )
    return count_transitions(pairs, ["from_category", "to_category"])


CATEGORY_TRANSITIONS_SQL = f"""WITH {duck_events_cte()},
p AS (SELECT user_id, category AS to_category, lag(category) OVER w AS from_category, row_number() OVER w AS rn
      FROM evs WHERE sec IS NOT NULL AND category IS NOT NULL
      WINDOW w AS (PARTITION BY user_id ORDER BY sec, product NULLS FIRST, category NULLS FIRST))
SELECT from_category, to_category, CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(DISTINCT coalesce(user_id, chr(0) || 'null')) AS BIGINT) AS users
FROM p WHERE rn > 1 AND from_category <> to_category GROUP BY ALL"""


def daily_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-ten dense ranks of dwell time per category and visit date.

    Runs are numbered over the whole input; a visit counts on the date of
    its first row.
    """
    v = _visits(spark, data_dir).withColumn("visit_date", F.to_date("visit_start"))
    dwell = v.groupBy("category", "visit_date", "product").agg(
        F.sum("duration_seconds").cast("bigint").alias("dwell_seconds")
    )
    ranked = top_dense_ranks(dwell, ["category", "visit_date"], "dwell_seconds", 10, "product_rank")
    return ranked.select(
        "category", "visit_date", "product", "dwell_seconds", F.col("product_rank").cast("int")
    )


DAILY_TOP_PRODUCTS_SQL = f"""WITH {duck_events_cte()},
{duck_visits_cte()},
d AS (SELECT category, CAST(visit_start AS DATE) AS visit_date, product,
             CAST(sum(duration_seconds) AS BIGINT) AS dwell_seconds FROM vv GROUP BY ALL),
r AS (SELECT *, dense_rank() OVER (PARTITION BY category, visit_date ORDER BY dwell_seconds DESC) AS product_rank FROM d)
SELECT category, visit_date, product, dwell_seconds, CAST(product_rank AS INTEGER) AS product_rank
FROM r WHERE product_rank <= 10"""


def products_in_several_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products seen under two or more distinct categories, over all rows."""
    raw = shop_events(spark, data_dir).select(
        clean_text("product").alias("product"), clean_text("category").alias("category")
    )
    per = (
        raw.where(F.col("product").isNotNull() & F.col("category").isNotNull())
        .groupBy("product", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    out = per.groupBy("product").agg(
        F.sort_array(F.collect_list("category")).alias("categories"),
        F.count(F.lit(1)).cast("bigint").alias("category_count"),
        F.sum("n").cast("bigint").alias("row_count"),
    )
    return out.where(F.col("category_count") >= 2)


PRODUCTS_IN_SEVERAL_CATEGORIES_SQL = """WITH r AS (
  SELECT nullif(trim(product, ' '), '') AS product, nullif(trim(category, ' '), '') AS category FROM shop_events)
SELECT product, list_sort(list(DISTINCT category)) AS categories,
       CAST(count(DISTINCT category) AS BIGINT) AS category_count, CAST(count(*) AS BIGINT) AS row_count
FROM r WHERE product IS NOT NULL AND category IS NOT NULL
GROUP BY product HAVING count(DISTINCT category) >= 2"""


def approx_product_visitors(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact visits and dwell, approximate distinct non-null visitors per product.

    Visitors are counted with HyperLogLog++ sketches, merged map-side, so a
    product's state stays a few kilobytes however many visitors it has.
    """
    v = _visits(spark, data_dir)
    return v.groupBy("category", "product").agg(
        F.count(F.lit(1)).cast("bigint").alias("visit_count"),
        F.sum("duration_seconds").cast("bigint").alias("dwell_seconds"),
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_visitors"),
    )


def approx_top_products(spark: SparkSession, data_dir: str, items_tracked: int = 10_000) -> DataFrame:
    """Ten products per category with the most visit time, from a summary of fixed size.

    The site is sampled once a minute: a visit counts at each full minute it is
    open, so on average one minute for each minute it lasts. A frequent-items
    sketch per category counts these moments in one pass. It tracks up to
    ``items_tracked`` products, however many there are, and is merged before
    the shuffle. ``max_sketch_error_seconds`` is how far the sketch can be off;
    it is exact while the products are fewer than three quarters of those
    tracked. Sampling adds about 30 seconds times the root of a product's visits.
    """
    minutes = F.expr("end_sec div 60 - start_sec div 60")
    moments = _visits(spark, data_dir).where(minutes > 0).select(
        "category", "product", F.explode(F.sequence(F.lit(1).cast("long"), minutes)).alias("minute")
    )
    top = moments.groupBy("category").agg(
        F.expr(f"approx_top_k(product, 10, {items_tracked})").alias("top"),
        # The sketch's error is at most 3.5 / its map size of all it counted; the map is filled to three quarters.
        F.ceil(60 * 3.5 * 0.75 / items_tracked * F.count(F.lit(1))).alias("max_sketch_error_seconds"),
    )
    return top.select("category", "max_sketch_error_seconds", F.posexplode("top")).select(
        "category",
        F.col("col.item").alias("product"),
        (60 * F.col("col.count")).alias("approx_dwell_seconds"),
        "max_sketch_error_seconds",
        (F.col("pos") + 1).alias("product_rank"),
    )
