"""Rows grouped by similar numbers, with k-means from several starts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.runtime import stage

STARTS = 10


def log_scores(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Adds ``<column>_score``: the logarithm of 1 + the number, scaled to mean 0 and deviation 1 over all rows.

    A number that is equal in all rows scores 0.
    """
    logs = {c: F.log1p(c) for c in columns}
    stats = df.agg(
        *[F.avg(v).alias(f"{c}_mean") for c, v in logs.items()],
        *[F.stddev_pop(v).alias(f"{c}_deviation") for c, v in logs.items()],
        *[(F.min(c) < F.max(c)).alias(f"{c}_varies") for c in columns],
    ).first()
    return df.withColumns(
        {
            f"{c}_score": (v - F.lit(stats[f"{c}_mean"])) / F.lit(stats[f"{c}_deviation"])
            if stats[f"{c}_varies"]
            else F.lit(0.0)
            for c, v in logs.items()
        }
    )


def segment_rows(df: DataFrame, columns: Sequence[str], rank_by: str, segments: int = 5, starts: int = STARTS) -> DataFrame:
    """Adds ``segment``, from 1 by rising mean of ``rank_by``: which of ``segments`` groups of similar rows holds it.

    Rows are alike when the scores of their ``columns`` are near each other.
    Equal rows count as one heavy point, so each pass reads distinct points
    only. k-means can settle in a poor grouping; it therefore starts from
    ``starts`` different centres, and the grouping with the least sum of
    squared distances is taken. No segment is empty; with no more distinct
    points than ``segments``, each is a segment of its own.
    """
    scored = stage(log_scores(df, columns), "scored-rows")
    scores = [f"{c}_score" for c in columns]
    points = stage(scored.groupBy(*scores).agg(F.count(F.lit(1)).cast("double").alias("weight")), "distinct-points")
    if points.limit(segments + 1).count() <= segments:
        every = Window.orderBy(*scores)
        grouped = scored.join(points.select(*scores, F.row_number().over(every).alias("group")), scores)
    else:
        vectors = VectorAssembler(inputCols=scores, outputCol="point")
        grouped = _best_model(vectors.transform(points), segments, starts).transform(vectors.transform(scored))
    means = grouped.groupBy("group").agg(F.avg(rank_by).alias("mean"))
    # One row per segment.
    numbers = means.select("group", F.row_number().over(Window.orderBy("mean", "group")).alias("segment"))
    return grouped.join(numbers, "group").select(*df.columns, "segment")


def _best_model(points: DataFrame, segments: int, starts: int):
    """The model with the least cost among those that use all ``segments`` centres."""
    points = points.persist()
    models = []
    try:
        for seed in range(starts):
            means = KMeans(
                featuresCol="point",
                predictionCol="group",
                weightCol="weight",
                k=segments,
                initMode="k-means||" if seed % 2 else "random",
                maxIter=40,
                seed=seed,
            )
            model = means.fit(points)
            if len([n for n in model.summary.clusterSizes if n]) == segments:
                models.append((model.summary.trainingCost, seed, model))
    finally:
        points.unpersist()
    return min(models, key=lambda m: m[:2])[2]
