"""Per-listing trip metrics derived from the archive of accepted plans."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    atan,
    col,
    collect_set,
    lag,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from leasetrail.functions import trips
from leasetrail.operators import itineraries
from leasetrail.operators.itineraries import (
    FEWEST_TRANSFERS_ORDER,
    ITINERARY_KEYS,
    PLAN_KEYS,
    SHORTEST_DURATION_ORDER,
)
from leasetrail.settings import MAX_ITINERARIES
from leasetrail.sources.tables import DataDir, Tables
from leasetrail.toolkit.keyed import latest, stack

# Maximum points for each access score component, and the input values at which a component scores half its maximum.
TIME_POINTS = 60
TRANSFER_POINTS = 20
FREQUENCY_POINTS = 20
HALF_SCORE_TRIP_SEC = 2700
HALF_SCORE_TRANSFERS = 1
HALF_SCORE_HEADWAY_MIN = 15
_TRIP_SCALE_SEC = 900


def route_headways(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the headway of each route in a plan from its departures across all of the plan's itineraries."""
    return itineraries.compute_headways(_read_legs(spark, data_dir))


def departure_gaps(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List each route's departures in a plan with the gap since the previous departure, to reveal uneven service."""
    route_window = Window.partitionBy(*PLAN_KEYS, "route").orderBy("departure_sec")
    departures = (
        itineraries.rides(_read_legs(spark, data_dir))
        .select(*PLAN_KEYS, "route", "departure_sec")
        .distinct()
    )
    return departures.withColumns(
        {
            "departure_no": row_number().over(route_window),
            "gap_sec": col("departure_sec") - lag("departure_sec").over(route_window),
        }
    )


def itinerary_features(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate legs into one row per itinerary, with its duration, transfers, routes and route frequencies."""
    return itineraries.features(_read_legs(spark, data_dir))


def itinerary_ranking(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank each plan's first ten itineraries by transfers and by duration, and flag the Pareto-optimal ones."""
    plan_window = Window.partitionBy(*PLAN_KEYS)
    has_min_transfers_for_duration = col("transfers") == F.min("transfers").over(
        plan_window.orderBy("duration_sec")
    )
    has_min_duration_for_transfers = col("duration_sec") == F.min("duration_sec").over(
        plan_window.orderBy("transfers")
    )
    return (
        itineraries.itineraries(_read_legs(spark, data_dir))
        .withColumn("place", row_number().over(plan_window.orderBy("itin_pos")))
        .filter(col("place") <= MAX_ITINERARIES)
        .select(
            *ITINERARY_KEYS,
            "duration_sec",
            "transfers",
            row_number()
            .over(plan_window.orderBy(*FEWEST_TRANSFERS_ORDER))
            .alias("min_transfers_rank"),
            row_number()
            .over(plan_window.orderBy(*SHORTEST_DURATION_ORDER))
            .alias("shortest_rank"),
            (has_min_transfers_for_duration & has_min_duration_for_transfers).alias(
                "is_efficient"
            ),
        )
    )


def transfer_time_tradeoff(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each plan's fewest-transfer and shortest itineraries, and compute the time saved by extra transfers."""
    return (
        itineraries.itineraries(_read_legs(spark, data_dir))
        .groupBy(*PLAN_KEYS)
        .agg(
            F.min(struct(*FEWEST_TRANSFERS_ORDER)).alias("simplest"),
            F.min(struct(*SHORTEST_DURATION_ORDER)).alias("shortest"),
        )
        .select(
            *PLAN_KEYS,
            col("simplest.itin_pos").alias("min_transfers_pos"),
            col("simplest.duration_sec").alias("min_transfers_sec"),
            col("simplest.transfers").alias("min_transfers_count"),
            col("shortest.itin_pos").alias("shortest_pos"),
            col("shortest.duration_sec").alias("shortest_sec"),
            col("shortest.transfers").alias("shortest_transfers"),
            (col("simplest.duration_sec") - col("shortest.duration_sec")).alias(
                "saved_sec"
            ),
            (col("shortest.transfers") - col("simplest.transfers")).alias(
                "extra_transfers"
            ),
        )
    )


def transit_access_score(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Score each listing's transit access from 0 to 100, based on its latest plan to the main destination.

    Travel time has the highest weight, followed by transfers and the best route's frequency. A walk-only itinerary
    counts as a headway of zero.
    """
    legs = itineraries.filter_by_destination(_read_legs(spark, data_dir))
    plans = (
        stack(itineraries.itineraries(legs), itineraries.compute_headways(legs))
        .groupBy("url", "run_ts")
        .agg(
            F.min("duration_sec").alias("shortest_sec"),
            F.min("transfers").alias("fewest_transfers"),
            F.min(when(col("ride_count") == 0, 0).otherwise(col("headway_min"))).alias(
                "best_headway_min"
            ),
        )
    )
    return (
        latest(plans, ["url"], "run_ts")
        .drop("run_ts")
        .withColumn(
            "access_score",
            access_score(
                *map(col, ("shortest_sec", "fewest_transfers", "best_headway_min"))
            ),
        )
    )


def access_score(trip_sec: Column, transfers: Column, headway_min: Column) -> Column:
    """Return a score that decreases with each argument (strictly with `trip_sec`); a null headway adds no points."""
    time_score = (
        0.5 - atan((trip_sec - HALF_SCORE_TRIP_SEC) / _TRIP_SCALE_SEC) / math.pi
    )
    transfer_score = 1 / (1 + transfers / HALF_SCORE_TRANSFERS)
    frequency_score = zeroifnull(1 / (1 + headway_min / HALF_SCORE_HEADWAY_MIN))
    return (
        TIME_POINTS * time_score
        + TRANSFER_POINTS * transfer_score
        + FREQUENCY_POINTS * frequency_score
    )


def commute_history(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Track how each listing's best commute to each destination changed from one plan to the next."""
    return itineraries.build_plan_history(
        itineraries.itineraries(_read_legs(spark, data_dir))
    )


def commute_time_split(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Split each plan's shortest itinerary into ride time, access time (to and from stops) and wait time.

    All three are null if any leg has a missing timestamp or a negative duration.
    """
    leg_sec = trips.millis_to_seconds(col("end_ms")) - trips.millis_to_seconds(
        col("start_ms")
    )
    leg_struct = struct(
        "leg_pos",
        trips.is_transit(col("leg_mode")).alias("rides"),
        when(leg_sec >= 0, leg_sec).alias("seconds"),
    )

    def sum_leg_seconds(is_transit: bool) -> Column:
        """Sum transit or non-transit leg durations. Other legs are multiplied by zero so that nulls propagate."""
        return aggregate(
            "trip.legs",
            lit(0).cast("bigint"),
            lambda acc, leg: acc
            + leg["seconds"] * (leg["rides"] == is_transit).cast("int"),
        )

    wait_sec = col("duration_sec") - col("ride_sec") - col("access_sec")
    return (
        itineraries.itineraries(
            _read_legs(spark, data_dir), legs=collect_set(leg_struct)
        )
        .groupBy(*PLAN_KEYS)
        .agg(F.min(struct(*SHORTEST_DURATION_ORDER, "legs")).alias("trip"))
        .withColumns(
            {
                "ride_sec": sum_leg_seconds(is_transit=True),
                "access_sec": sum_leg_seconds(is_transit=False),
            }
        )
        .select(
            *PLAN_KEYS, "trip.itin_pos", "trip.duration_sec", "ride_sec", "access_sec"
        )
        .withColumn("wait_sec", when(wait_sec < 0, 0).otherwise(wait_sec))
    )


def _read_legs(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return Tables(spark, data_dir).read("trip_legs")
