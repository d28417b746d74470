"""Cluster rows into segments with Spark's distributed k-means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, struct

_FEATURES_COL = "__features"
_MAX_ITERATIONS = 100
# Training stops once no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.01


def assign_segments(
    df: DataFrame, features: Sequence[Column], count: int, seed: int = 0
) -> DataFrame:
    """Fit k-means on all rows and add a ``segment`` column numbered from 1 to at most ``count``.

    Features are standardized to mean 0 and variance 1; constant features become 0. The input is read several times.
    """
    stat_exprs = [
        struct(avg(feature), stddev_pop(feature), F.min(feature) < F.max(feature))
        for feature in features
    ]
    feature_stats = df.agg(*stat_exprs).first()
    if not any(has_variance for _, _, has_variance in feature_stats):
        return df.withColumn("segment", lit(1))
    scaled_features = [
        (feature - mean) / stddev if has_variance else lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(features, feature_stats)
    ]
    features_df = df.withColumn(_FEATURES_COL, array_to_vector(array(*scaled_features)))
    kmeans = KMeans(
        featuresCol=_FEATURES_COL,
        predictionCol="segment",
        k=count,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        seed=seed,
    )
    return (
        kmeans.fit(features_df)
        .transform(features_df)
        .withColumn("segment", col("segment") + 1)
        .drop(_FEATURES_COL)
    )
