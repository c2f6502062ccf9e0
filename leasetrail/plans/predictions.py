"""Jobs that fit models and score listings. Evaluation metrics on held-out labels are written to `accuracy`."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    lit,
    log,
    percentile_approx,
    try_divide,
    when,
    zeroifnull,
)

from leasetrail.functions.display import rent
from leasetrail.functions.geo import is_valid_position
from leasetrail.functions.times import EPOCH, month_start
from leasetrail.models.commute import estimate_commutes
from leasetrail.models.forecast import forecast_rents
from leasetrail.models.quick_loss import predict_loss_probabilities
from leasetrail.models.rent import estimate_fair_rents
from leasetrail.models.rent_index import fit_index
from leasetrail.models.segments import assign_segments
from leasetrail.operators import history, itineraries, market, search
from leasetrail.plans.inputs import read_sightings_and_runs
from leasetrail.session import materialize
from leasetrail.settings import MAIN_DESTINATION
from leasetrail.sources.outputs import OutputFolder, Replace
from leasetrail.sources.tables import DataDir, Tables

QUICK_LOSS_DAYS = 14
SCORED_AGE_DAYS = (14, 41)
MIN_TRAINING_AGE_DAYS = 56

SEGMENTS = 8
FORECAST_WEEKS = 4

# A rent that more than doubled or halved between two listings indicates a typo or a different property.
MAX_RENT_FACTOR = 2


def rent_model(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Predict each rental's fair rent from other listings' prices, to find bargains and impute missing prices."""
    listing_attrs = Tables(spark, data_dir).read_spread("listing_attrs")
    listings = search.filter_for_rent(listing_attrs).drop("raw_address", "lat", "lon")
    label = when(col("price") > 0, col("price"))
    predictions = materialize(
        estimate_fair_rents(listings, label).select(
            "url", "price", col("estimate").alias("predicted_rent")
        )
    )
    metrics = _compute_error_metrics(
        predictions, label, col("predicted_rent"), _approx_median(predictions, label)
    )
    return _publish_predictions(spark, out_dir, predictions, metrics)


def commute_estimate_model(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Estimate each geolocated listing's main commute from other listings' commutes, to reduce planner requests."""
    tables = Tables(spark, data_dir)
    label = col("commute_sec")
    geolocated = tables.read("listing_attrs").filter(
        is_valid_position(col("lat"), col("lon"))
    )
    listings = geolocated.select("url", "area", "neighbourhood", "lat", "lon")
    listings = listings.join(
        itineraries.compute_commute_times(tables.read("trip_legs")), "url", "left"
    )
    destination = (
        tables.read("destinations")
        .filter(col("dest_code") == MAIN_DESTINATION)
        .select("lat", "lon")
        .first()
    )
    estimates = estimate_commutes(listings, destination)
    predictions = materialize(
        estimates.select("url", "commute_sec", col("estimate").alias("estimated_sec"))
    )
    return _publish_predictions(
        spark,
        out_dir,
        predictions,
        _compute_error_metrics(
            predictions, label, col("estimated_sec"), _approx_median(predictions, label)
        ),
    )


def quick_loss_model(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Predict which listings are delisted within two weeks of their first sighting, using features known on that day.

    The model is trained on listings at least eight weeks old and scores newer ones, whose labels are held out.
    """
    sightings, runs = read_sightings_and_runs(spark, data_dir)
    age = col("age_days")
    label = col("lost_in_14_days")
    is_training = age >= MIN_TRAINING_AGE_DAYS
    is_scored = age.between(*SCORED_AGE_DAYS)
    first_spells = (
        history.spells(sightings, runs)
        .filter(col("spell_no") == 1)
        .select(
            "url",
            "first_seen",
            datediff("latest_run_ts", "first_seen").alias("age_days"),
            (history.days_until_lost() <= QUICK_LOSS_DAYS)
            .eqNullSafe(True)
            .alias("lost_in_14_days"),
        )
        .filter(is_training | is_scored)
    )
    # Exclude price and availability in `listing_attrs`: they reflect later events and would leak the target.
    attribute_cols = [
        "url",
        "area",
        "listing_class",
        "laundry",
        "bedrooms",
        "bathrooms",
    ]
    listings = (
        history.with_first_sighting(first_spells, sightings, ["neighbourhood", "price"])
        .withColumn("rent", rent(col("price")))
        .join(
            Tables(spark, data_dir).read("listing_attrs").select(*attribute_cols),
            "url",
            "left",
        )
    )
    scored = predict_loss_probabilities(listings, when(is_training, label)).filter(
        is_scored
    )
    predictions = materialize(
        scored.select("url", "first_seen", label, "loss_probability")
    )
    return _publish_predictions(
        spark,
        out_dir,
        predictions,
        _compute_roc_auc(predictions, label, col("loss_probability")),
    )


def listing_segments(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Cluster rentals with a known commute into eight market segments by rent, bedrooms, bathrooms and commute."""
    tables = Tables(spark, data_dir)
    rentals = (
        search.filter_priced_rentals(tables.read("listing_attrs"))
        .select("url", "price", "bedrooms", "bathrooms")
        .dropna()
    )
    rentals_with_commute = rentals.join(
        itineraries.compute_commute_times(tables.read("trip_legs")), "url"
    )
    features = [log("price"), col("bedrooms"), col("bathrooms"), col("commute_sec")]
    return assign_segments(rentals_with_commute, features, SEGMENTS).select(
        "url", "commute_sec", "segment"
    )


def repeat_rent_index(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Fit a monthly repeat-rent index on relisted properties, which controls for changes in the listing mix."""
    old_rent = col("old_rent")
    new_rent = col("new_rent")
    pairs = (
        market.find_relistings(*Tables(spark, data_dir).read_sheets())
        .filter(
            (old_rent > 0)
            & (new_rent <= old_rent * MAX_RENT_FACTOR)
            & (old_rent <= new_rent * MAX_RENT_FACTOR)
        )
        .select(
            month_start("first_seen").alias("old_month"),
            month_start("new_first_seen").alias("new_month"),
            (log(new_rent) - log(old_rent)).alias("log_change"),
        )
    )
    return fit_index(pairs.filter(col("old_month") != col("new_month")))


def rent_forecast(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Forecast each neighbourhood's median rent for the latest four weeks from the preceding weeks.

    The output also includes the actual medians and a naive baseline that carries the last known median forward.
    """
    weekly_rents = materialize(
        market.aggregate_weekly_rents(*read_sightings_and_runs(spark, data_dir))
    ).dropna()
    latest_week: date = weekly_rents.agg(F.max("week_start")).first()[0] or EPOCH.date()
    predictions = materialize(
        forecast_rents(
            weekly_rents,
            latest_week - timedelta(weeks=FORECAST_WEEKS - 1),
            FORECAST_WEEKS,
        )
    )
    metrics = _compute_error_metrics(
        predictions, col("actual_rent"), col("forecast_rent"), col("naive_rent")
    )
    return _publish_predictions(spark, out_dir, predictions, metrics)


def _publish_predictions(
    spark: SparkSession, out_dir: str | None, predictions: DataFrame, metrics: DataFrame
) -> DataFrame:
    out = OutputFolder(spark, out_dir)
    out.publish({"predictions": Replace(predictions), "accuracy": Replace(metrics)})
    return out.read("predictions")


def _approx_median(predictions: DataFrame, label: Column) -> Column:
    return lit(predictions.agg(percentile_approx(label, 0.5)).first()[0])


def _compute_error_metrics(
    predictions: DataFrame,
    label: Column,
    model_prediction: Column,
    baseline_prediction: Column,
) -> DataFrame:
    """Return one row with the mean and approximate median absolute error of the model and the baseline."""
    agg_exprs = [count(label).alias("label_count")]
    for name, prediction in {
        "model": model_prediction,
        "baseline": baseline_prediction,
    }.items():
        error = F.abs(prediction - label.cast("double"))
        agg_exprs.append(avg(error).alias(f"{name}_mean_error"))
        agg_exprs.append(percentile_approx(error, 0.5).alias(f"{name}_median_error"))
    return predictions.agg(*agg_exprs)


def _compute_roc_auc(
    predictions: DataFrame, label: Column, probability: Column
) -> DataFrame:
    """Return one row with the ROC AUC, computed from a histogram of at most 10,001 probability bins."""
    positives = col("positives")
    negatives = col("negatives")
    negatives_below = (
        F.sum(negatives).over(Window.orderBy("probability")) - negatives / 2
    )
    return (
        predictions.groupBy(F.round(probability, 4).alias("probability"))
        .agg(count_if(label).alias("positives"), count_if(~label).alias("negatives"))
        .withColumn("wins", positives * negatives_below)
        .agg(
            zeroifnull(F.sum(positives + negatives)).alias("label_count"),
            try_divide(
                try_divide(F.sum("wins"), F.sum(positives)), F.sum(negatives)
            ).alias("area_under_roc"),
        )
    )
