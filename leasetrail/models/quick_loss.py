"""Predict whether a new listing is delisted quickly. Small, underpriced homes in popular neighbourhoods go fastest."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    when,
    zeroifnull,
)

from leasetrail.models.place_regression import (
    clamp,
    fixed_point_sum,
    get_rounded_weights,
    with_missing_flag,
)
from leasetrail.models.rent import estimate_fair_rents, build_home_features
from leasetrail.session import materialize
from leasetrail.toolkit.keyed import join_lookup

# Cap on the log ratio of asking rent to fair rent. Larger differences are assumed to be typos.
MAX_MARKUP = 0.3

# Inverse variance of the prior on a neighbourhood's log odds.
NEIGHBOURHOOD_PRIOR = 4.0

_RIDGE_PENALTY = 1e-3
_MAX_ITERATIONS = 25


def predict_loss_probabilities(listings: DataFrame, label: Column) -> DataFrame:
    """Add `loss_probability`. Rows whose boolean `label` is null are scored but excluded from all training.

    `listings` must include the listing index attributes, the initial `rent` and `age_days`, which lets the fair rent
    estimate account for the market trend.
    """
    training_rent = when(label.isNotNull(), col("rent"))
    with_estimates = estimate_fair_rents(listings, training_rent, [col("age_days")])
    markup = clamp(log(col("rent") / col("estimate")), -MAX_MARKUP, MAX_MARKUP)
    features = array(
        *(
            feature.cast("double")
            for feature in (*build_home_features(), *with_missing_flag(markup))
        )
    )
    data = materialize(
        with_estimates.withColumns(
            {"_features": features, "_label": label.cast("double")}
        )
    )

    intercept, *weights = _fit(data.filter(col("_label").isNotNull()))
    log_odds = sum(
        (col("_features")[index] * weight for index, weight in enumerate(weights)),
        lit(intercept),
    )
    expected = _sigmoid(log_odds)

    # Approximate each neighbourhood's intercept offset with a single Newton step.
    shift = fixed_point_sum(col("_label") - expected) / (
        fixed_point_sum(expected * (1 - expected)) + NEIGHBOURHOOD_PRIOR
    )
    shifts = (
        data.dropna(subset=["_label", "neighbourhood"])
        .groupBy("neighbourhood")
        .agg(shift.alias("_shift"))
    )
    probability = _sigmoid(log_odds + zeroifnull("_shift"))
    return join_lookup(data, shifts, ["neighbourhood"]).select(
        *listings.columns, probability.alias("loss_probability")
    )


def _fit(training: DataFrame) -> list[float]:
    """Return the intercept and coefficients, or only the smoothed log odds if either class is absent."""
    total, positives = training.agg(count("*"), count_if(col("_label") == 1)).first()
    if positives in (0, total):
        return [math.log((positives + 1) / (total - positives + 1))]
    regression = LogisticRegression(
        labelCol="_label", regParam=_RIDGE_PENALTY, maxIter=_MAX_ITERATIONS
    )
    return get_rounded_weights(
        regression.fit(
            training.select(array_to_vector("_features").alias("features"), "_label")
        )
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
