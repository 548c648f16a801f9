"""Consecutive-row pairs per user, for navigation reports.

Rows of one user are ordered by (time, product, category), nulls first.
Pairs are found without a per-user window over the whole history: a window
over (user, hour bucket) pairs rows inside a bucket, and a window over the
per-bucket summary pairs each bucket's first row with the last row of the
user's previous non-empty bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.operators.sessions import DEFAULT_BUCKET_SECONDS, time_bucket


def _order() -> list[Column]:
    return [
        F.col("sec").asc(),
        F.col("product").asc_nulls_first(),
        F.col("category").asc_nulls_first(),
    ]


def consecutive_pairs(
    events: DataFrame,
    keep: Column,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Each consecutive pair of a user's valid-time rows satisfying ``keep``.

    Exact repeats of (time, product, category) are collapsed first: a repeat
    pairs with its copy, and such a pair never changes product or category.
    Columns: user_id, from_category, from_product, to_category, to_product.
    """
    tuples = (
        events.where(keep)
        .select("user_id", "product", "category", F.col("event_seconds").alias("sec"))
        .withColumn("bucket", time_bucket("sec", bucket_seconds))
        .groupBy("user_id", "bucket", "sec", "product", "category")
        .agg(F.min("sec").alias("_timed"))
        .where(F.col("_timed").isNotNull())
        .drop("_timed")
    )
    w = Window.partitionBy("user_id", "bucket").orderBy(*_order())
    whole = Window.partitionBy("user_id", "bucket")
    local = tuples.withColumns(
        {
            "from_product": F.lag("product").over(w),
            "from_category": F.lag("category").over(w),
            "_rn": F.row_number().over(w),
            "_n": F.count(F.lit(1)).over(whole),
        }
    )
    inner = local.where(F.col("_rn") > 1).select(
        "user_id",
        "from_category",
        "from_product",
        F.col("category").alias("to_category"),
        F.col("product").alias("to_product"),
    )
    summary = local.groupBy("user_id", "bucket").agg(
        F.max(F.when(F.col("_rn") == 1, F.col("product"))).alias("first_product"),
        F.max(F.when(F.col("_rn") == 1, F.col("category"))).alias("first_category"),
        F.max(F.when(F.col("_rn") == F.col("_n"), F.col("product"))).alias("last_product"),
        F.max(F.when(F.col("_rn") == F.col("_n"), F.col("category"))).alias("last_category"),
    )
    wb = Window.partitionBy("user_id").orderBy("bucket")
    edges = (
        summary.withColumns(
            {
                "_prev_bucket": F.lag("bucket").over(wb),
                "from_product": F.lag("last_product").over(wb),
                "from_category": F.lag("last_category").over(wb),
            }
        )
        .where(F.col("_prev_bucket").isNotNull())
        .select(
            "user_id",
            "from_category",
            "from_product",
            F.col("first_category").alias("to_category"),
            F.col("first_product").alias("to_product"),
        )
    )
    return inner.unionByName(edges)


def count_transitions(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: ``transitions`` and ``users`` (distinct users, null as one).

    Counted in two steps, per (keys, user) then per keys, so a heavy user or
    a common transition is combined map-side instead of collected.
    """
    per_user = pairs.groupBy(*keys, "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("transitions"),
        F.count(F.lit(1)).cast("bigint").alias("users"),
    )
