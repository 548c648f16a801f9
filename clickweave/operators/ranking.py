"""Top-k per group and exact or approximate order statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_dense_ranks(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    n: int = 10,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows holding the ``n`` highest dense ranks of ``order_col`` per group.

    Ties share a rank, so more than ``n`` rows can come back. Comparing the
    rank with a literal lets Spark insert a partial group limit before the
    shuffle, so each group's final task only sees the partial winners.
    """
    w = Window.partitionBy(*partition_cols).orderBy(F.col(order_col).desc())
    return df.withColumn(rank_col, F.dense_rank().over(w)).where(F.col(rank_col) <= F.lit(n))


def exact_quantiles(col: str, qs: Sequence[float]) -> list[Column]:
    """Exact quantiles at position q*(n-1), interpolated linearly, as doubles.

    Spark's ``percentile`` keeps a count per distinct value and combines
    partial results per partition; whole-second durations keep that map small.
    """
    arr = F.percentile(F.col(col), [float(q) for q in qs])
    return [arr.getItem(i).cast("double") for i in range(len(qs))]


def exact_median(col: str) -> Column:
    """Exact median; an even count averages the two middle values."""
    return F.median(F.col(col)).cast("double")


def approx_quantiles(col: str, qs: Sequence[float], accuracy: int = 10000) -> list[Column]:
    """Approximate quantiles from a mergeable summary (relative rank error 1/accuracy).

    Each result is one of the input values. Memory per group is bounded by
    ``accuracy``, not by the number of rows.
    """
    arr = F.percentile_approx(F.col(col), [float(q) for q in qs], accuracy)
    return [arr.getItem(i).cast("double") for i in range(len(qs))]


def nearest_quantiles(df: DataFrame, key: str, value: str, quantiles: dict[str, float]) -> DataFrame:
    """Per key and quantile q, the value whose place in ascending order is nearest to q * (n - 1).

    Only the number of rows per distinct value is sorted, not the rows.
    """
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    by_key = Window.partitionBy(key)
    placed = counts.withColumns({"_upto": F.sum("_n").over(by_key.orderBy(value)), "_all": F.sum("_n").over(by_key)})
    return placed.groupBy(key).agg(
        *[
            F.min(F.when(F.col("_upto") > F.round(F.lit(q) * (F.col("_all") - 1)), F.col(value))).cast("double").alias(name)
            for name, q in quantiles.items()
        ]
    )
