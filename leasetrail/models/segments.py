"""Market segmentation using k-means on standardized features."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, count, lit, stddev_pop, struct

from leasetrail.session import materialize

ROWS_PER_PARTITION = 2_000_000
MIN_PARTITIONS = 8

_SEED = 1
_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 0.005


def assign_segments(
    df: DataFrame, features: Sequence[Column], num_segments: int
) -> DataFrame:
    """Add `segment`, a cluster ID from 0 to `num_segments` - 1. Requires a unique `url` and non-null features."""
    data = materialize(df)
    row_count, *feature_stats = data.agg(
        count("*"), *(struct(avg(f), stddev_pop(f)) for f in features)
    ).first()
    if not row_count:
        return data.withColumn("segment", lit(0))
    scaled = [
        _standardize(feature, *stats) for feature, stats in zip(features, feature_stats)
    ]
    points = data.withColumn("_point", array_to_vector(array(*scaled)))

    # Even with a seed, initialization depends on partitioning and row order, so make both deterministic.
    num_partitions = max(math.ceil(row_count / ROWS_PER_PARTITION), MIN_PARTITIONS)
    repartitioned = points.repartition(num_partitions, "url").sortWithinPartitions(
        "url"
    )
    k_means = KMeans(
        featuresCol="_point",
        predictionCol="segment",
        k=num_segments,
        seed=_SEED,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
    )
    return k_means.fit(repartitioned).transform(points).drop("_point")


def _standardize(feature: Column, mean: float, stddev: float) -> Column:
    """Return the z-score, or 0 for a constant feature. Rounding removes floating-point noise from summation order."""
    return (feature - round(mean, 9)) / (round(stddev, 9) or math.inf)
