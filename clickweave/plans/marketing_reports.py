"""Reports that suggest something: add-ons for carts, products for users, and users worth a reminder."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.functions.cleaning import clean_text
from clickweave.operators.audiences import most_alike
from clickweave.plans.common import clean_shop_events, duck_clean, shop_events
from clickweave.plans.audience_reports import ALSO_VIEWED_PRODUCTS_SQL
from clickweave.runtime import stage

# ---------------------------------------------------------------------------
# Add-ons for carts


def add_on_rules(baskets: DataFrame, least_baskets: int = 5, least_share: float = 0.01) -> DataFrame:
    """For sets of products that many baskets share: how often the rest of a set comes with each of its products.

    ``baskets`` has one array of distinct products a row, named ``products``. A
    set counts from two products on, if at least ``least_baskets`` baskets and
    at least ``least_share`` of them hold all of it. Columns: in_cart (sorted),
    product, basket_count, confidence, lift.
    """
    baskets = stage(baskets.select("products").where(F.size("products") > 0), "baskets")
    total = baskets.count()
    least = max(least_baskets, -(-total * round(least_share * 10**9) // 10**9))
    # Half a basket less than needed, as the share is turned back into a number of baskets.
    growth = FPGrowth(itemsCol="products", minSupport=min(1.0, (least - 0.5) / max(total, 1)))
    found = stage(
        growth.fit(baskets).freqItemsets.where(F.col("freq") >= least).select(F.array_sort("items").alias("items"), "freq"),
        "frequent-sets",
    )
    rules = found.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("product"))
    rules = rules.withColumn("in_cart", F.array_remove("items", F.col("product")))
    others = found.select(F.col("items").alias("in_cart"), F.col("freq").alias("others"))
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("product"), F.col("freq").alias("alone"))
    confidence = F.col("freq") / F.col("others")
    return rules.join(others, "in_cart").join(single, "product").select(
        "in_cart",
        "product",
        F.col("freq").alias("basket_count"),
        confidence.alias("confidence"),
        (confidence / (F.col("alone") / total)).alias("lift"),
    )


def cart_add_ons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which further product users tend to add to what they have in the cart, over all users' carts."""
    raw = shop_events(spark, data_dir).select(*[clean_text(c).alias(c) for c in ("user_id", "product", "event_type")])
    added = raw.where("event_type = 'add to cart' and user_id is not null and product is not null")
    return add_on_rules(added.groupBy("user_id").agg(F.collect_set("product").alias("products")))


# ---------------------------------------------------------------------------
# Products for users


def recommend(views: DataFrame, top: int = 10) -> DataFrame:
    """For each user the ``top`` products they have not seen that are most like those they have.

    ``views`` has the columns user_id and product. Each seen product speaks for
    the ten products whose audience is most like its own; a candidate's score
    is the sum of these similarities, and based_on their number. What a user
    has seen is sorted out in the same grouping that adds up the scores.
    Users are dealt out with what they have seen; their candidates, ten times
    as many, stay where they are unless the products' lists are too large to
    be sent to every task.
    """
    seen = stage(views.select("user_id", "product").dropna().distinct(), "seen-products")
    similar = F.struct(F.col("other_product").alias("product"), "similarity")
    near = stage(most_alike(seen).groupBy("product").agg(F.collect_list(similar).alias("near")), "similar-products")
    itself = F.array(F.struct("product", F.lit(None).cast("double").alias("similarity")))
    scored = (
        seen.repartition("user_id")
        .join(near, "product", "left")
        .select("user_id", F.inline(F.when(F.col("near").isNull(), itself).otherwise(F.concat("near", itself))))
        .groupBy("user_id", "product")
        .agg(
            F.sum("similarity").alias("score"),
            F.count("similarity").alias("based_on"),
            F.count_if(F.col("similarity").isNull()).alias("seen"),
        )
        .where("seen = 0")
    )
    order = Window.partitionBy("user_id").orderBy(F.round("score", 9).desc(), "product")
    ranked = scored.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top)
    return ranked.select("user_id", "product", "position", "score", "based_on")


def recommended_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unseen products for each user, by what users of the same products view."""
    raw = shop_events(spark, data_dir)
    return recommend(raw.select(clean_text("user_id").alias("user_id"), clean_text("product").alias("product")))


RECOMMENDED_PRODUCTS_SQL = f"""WITH near AS ({ALSO_VIEWED_PRODUCTS_SQL}),
seen AS (SELECT DISTINCT {duck_clean('user_id')} AS user_id, {duck_clean('product')} AS product FROM shop_events
         WHERE {duck_clean('user_id')} IS NOT NULL AND {duck_clean('product')} IS NOT NULL),
c AS (SELECT s.user_id, n.other_product AS product, sum(n.similarity) AS score, count(*) AS based_on
      FROM seen s JOIN near n USING (product) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, product) AS position
      FROM c ANTI JOIN seen USING (user_id, product))
SELECT user_id, product, CAST(position AS INTEGER) AS position, score, based_on FROM r WHERE position <= 10"""


# ---------------------------------------------------------------------------
# Users who come back

RETURN_DAYS = 3
_WINDOWS = (1, 3, 7, 14)


def _profiles(days: DataFrame, until: date) -> DataFrame:
    """What is known of every user before ``until``, from one row per user with the set of their active ``days``."""
    before = F.filter("days", lambda d: d < F.lit(until))
    known = days.withColumn("past", F.transform(before, lambda d: F.date_diff(F.lit(until), d))).where(F.size("past") > 0)
    recent = {f"last_{n}": F.log1p(F.expr(f"size(filter(past, d -> d <= {n}))")) for n in _WINDOWS}
    return known.withColumns(
        {
            "since": F.log1p(F.array_min("past")),
            "known_for": F.log1p(F.array_max("past")),
            "share": F.size("past") / F.array_max("past"),
            **recent,
        }
    )


def return_scores(events: DataFrame, until: date, rounds: int = 4) -> DataFrame:
    """For every user seen before ``until`` the probability of being active within the next three days.

    A logistic regression learns it from earlier days: users as they were
    known at up to ``rounds`` such moments, three days apart, and whether they
    came back. Without any earlier moment everybody gets one half. Columns:
    user_id, last_seen, active_days, return_probability.
    """
    timed = events.where(F.col("user_id").isNotNull() & (F.col("event_time") < F.lit(until).cast("timestamp_ntz")))
    users = stage(
        timed.groupBy("user_id").agg(
            F.max("event_time").alias("last_seen"), F.collect_set(F.to_date("event_time")).alias("days")
        ),
        "active-days",
    )
    features = ["since", "known_for", "share", *[f"last_{n}" for n in _WINDOWS]]
    assemble = VectorAssembler(inputCols=features, outputCol="features").transform
    examples = None
    for n in range(1, rounds + 1):
        moment = until - timedelta(days=RETURN_DAYS * n)
        after = moment + timedelta(days=RETURN_DAYS)
        came_back = F.expr(f"exists(days, d -> d >= date'{moment}' and d < date'{after}')")
        known = assemble(_profiles(users, moment)).select("features", came_back.cast("double").alias("label"))
        examples = known if examples is None else examples.unionByName(known)
    examples = stage(examples, "return-examples")
    now = assemble(_profiles(users, until))
    if examples.isEmpty():
        scored = now.withColumn("return_probability", F.lit(0.5))
    else:
        model = LogisticRegression(regParam=1e-4, maxIter=50).fit(examples)
        last = F.get(vector_to_array("probability"), F.size(vector_to_array("probability")) - 1)
        scored = model.transform(now).withColumn("return_probability", last)
    return scored.select("user_id", "last_seen", F.size("days").cast("long").alias("active_days"), "return_probability")


def user_return_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each user known from the history is to come back within three days of its end."""
    return return_scores(clean_shop_events(spark, data_dir), until=date(2026, 3, 28))
