"""Linear regression on listing features plus hierarchical place effects, cross-fitted to prevent label leakage.

Rows are assigned to folds by a hash of their url, and each fold is scored by a model fitted on the others. The target
is modelled on a log scale, so feature and place effects are multiplicative. Places have high cardinality that grows
with the data, so their effects are aggregated from the residuals and joined back; only a handful of coefficients are
ever collected to the driver.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    exp,
    explode,
    lit,
    log,
    pmod,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from leasetrail.session import run_in_parallel, materialize
from leasetrail.toolkit.keyed import join_lookup

NUM_FOLDS = 5

# Shrinkage strength: with this many labels, a place's own mean residual has the same weight as its parent's effect.
PRIOR_LABEL_COUNT = 3

_RIDGE_PENALTY = 1e-4
_LOG_LIMIT = 30.0
_FIXED_POINT_SCALE = 1e6


def add_cross_fitted_estimates(
    df: DataFrame,
    label: Column,
    features: Sequence[Column],
    places: Sequence[Column],
    outlier_factor: float = math.inf,
) -> DataFrame:
    """Add an out-of-fold `estimate`, which is positive and finite for every row, labelled or not.

    `features` must not be null. `places` are ordered from coarsest to finest. Labels that are not positive, or that
    differ from the median of their training set by more than a factor of `outlier_factor`, are excluded from training.
    """
    data = materialize(
        df.withColumns(
            {
                "_fold": pmod(xxhash64("url"), lit(NUM_FOLDS)).cast("int"),
                "_target": log(label.cast("double")),
                "_features": array(*(feature.cast("double") for feature in features)),
                "_places": array(*(place.cast("string") for place in places)),
            }
        )
    )
    training_filters = _build_training_filters(data, math.log(outlier_factor))
    fitted_weights = run_in_parallel(
        df.sparkSession,
        [
            partial(_fit, data.filter(condition))
            for condition in training_filters.values()
        ],
    )
    weights_by_fold = dict(zip(training_filters, fitted_weights))
    weights = [
        weights_by_fold.get(fold, [0.0] * (len(features) + 1))
        for fold in range(NUM_FOLDS)
    ]

    place_residuals = materialize(
        _aggregate_place_residuals(data, training_filters, weights)
    )
    scored = data.withColumn("_effect", lit(0.0))
    for level in range(len(places)):
        level_residuals = place_residuals.filter(col("_level") == level).drop("_level")
        smoothed_effect = (
            zeroifnull("_total") + PRIOR_LABEL_COUNT * col("_effect")
        ) / (zeroifnull("_labels") + PRIOR_LABEL_COUNT)
        scored = join_lookup(
            scored.withColumn("_place", col("_places")[level]),
            level_residuals,
            ["_fold", "_place"],
        )
        scored = scored.withColumn("_effect", smoothed_effect).drop("_total", "_labels")
    log_estimate = clamp(
        _linear_predictor(weights) + col("_effect"), -_LOG_LIMIT, _LOG_LIMIT
    )
    return scored.select(*df.columns, exp(log_estimate).alias("estimate"))


def clamp(value: Column, lower: float, upper: float) -> Column:
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def with_missing_flag(value: Column) -> list[Column]:
    """Encode a nullable number as two features: its zero-imputed value and a missing indicator."""
    return [zeroifnull(value), value.isNull()]


def fixed_point_sum(value: Column) -> Column:
    """Sum in fixed point so that, unlike a floating-point sum, the result does not depend on row order."""
    return F.sum((value * _FIXED_POINT_SCALE).cast("bigint")) / _FIXED_POINT_SCALE


def get_rounded_weights(model) -> list[float]:
    """Return a linear model's intercept and coefficients, rounded to remove noise caused by summation order."""
    return [
        round(float(weight), 7) for weight in (model.intercept, *model.coefficients)
    ]


def _build_training_filters(data: DataFrame, tolerance: float) -> dict[int, Column]:
    """Return the predicate that selects each fold's training rows, omitting folds that have none."""
    # Rounding limits the histogram used to compute each median to a few hundred entries.
    median = "percentile_disc(0.5) WITHIN GROUP (ORDER BY round(_target, 1)) FILTER (WHERE _fold != {})"
    medians = data.selectExpr(*map(median.format, range(NUM_FOLDS))).first()
    return {
        fold: (col("_fold") != fold) & (F.abs(col("_target") - median) <= tolerance)
        for fold, median in enumerate(medians)
        if median is not None
    }


def _fit(training: DataFrame) -> list[float]:
    regression = LinearRegression(
        featuresCol="_features",
        labelCol="_target",
        regParam=_RIDGE_PENALTY,
        solver="normal",
    )
    return get_rounded_weights(
        regression.fit(
            training.select(array_to_vector("_features").alias("_features"), "_target")
        )
    )


def _linear_predictor(weights: list[list[float]]) -> Column:
    """Compute the linear predictor using the weights for each row's `_fold`."""
    fold_weights = lit(weights)[col("_fold")]
    return sum(
        (
            fold_weights[index + 1] * col("_features")[index]
            for index in range(len(weights[0]) - 1)
        ),
        fold_weights[0],
    )


def _aggregate_place_residuals(
    data: DataFrame, training: Mapping[int, Column], weights: list[list[float]]
) -> DataFrame:
    """Return the sum and count of training residuals for each fold's model, level and place."""
    training_folds = array_compact(
        array(*(when(condition, fold) for fold, condition in training.items())).cast(
            "array<int>"
        )
    )
    return (
        data.withColumn("_fold", explode(training_folds))
        .select(
            "_fold",
            (col("_target") - _linear_predictor(weights)).alias("_residual"),
            "_places",
        )
        .select("_fold", "_residual", posexplode("_places").alias("_level", "_place"))
        .filter(col("_place").isNotNull())
        .groupBy("_fold", "_level", "_place")
        .agg(
            fixed_point_sum(col("_residual")).alias("_total"),
            count("*").alias("_labels"),
        )
    )
