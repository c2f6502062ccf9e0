"""Derive itineraries, headways and transfers from the archive of trip legs.

A plan is one planner response, keyed by URL, destination and run. The archive may contain any number of duplicates of a
leg, so every operator here starts with an aggregation that deduplicates them before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrays_zip,
    col,
    collect_set,
    concat,
    count,
    get,
    inline,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from leasetrail.functions import trips
from leasetrail.schemas import TRANSIT_CELLS
from leasetrail.settings import MAIN_DESTINATION
from leasetrail.toolkit.keyed import join_lookup

PLAN_KEYS = ["url", "dest_code", "run_ts"]
ITINERARY_KEYS = [*PLAN_KEYS, "itin_pos"]

FEWEST_TRANSFERS_ORDER = ("transfers", "duration_sec", "itin_pos")
SHORTEST_DURATION_ORDER = ("duration_sec", "transfers", "itin_pos")


def with_routes(legs: DataFrame) -> DataFrame:
    """Add `route`, which is null for walking, cycling and driving legs."""
    mode = col("leg_mode")
    return legs.withColumn(
        "route",
        when(
            trips.is_transit(mode),
            trips.route_name(col("short_name"), col("long_name"), mode),
        ),
    )


def rides(legs: DataFrame) -> DataFrame:
    """Return the transit legs with `route` and `departure_sec` added."""
    transit_legs = with_routes(legs.filter(trips.is_transit(col("leg_mode"))))
    return transit_legs.withColumn(
        "departure_sec", trips.departure_epoch_seconds(col("start_ms"))
    )


def itineraries(legs: DataFrame, /, **aggregates: Column) -> DataFrame:
    """Aggregate legs to one row per itinerary with `duration_sec`, `ride_count`, `transfers` and any extra `aggregates`."""
    ride_count = size(
        collect_set(when(trips.is_transit(col("leg_mode")), col("leg_pos")))
    )
    per_itinerary = legs.groupBy(*ITINERARY_KEYS).agg(
        F.min("duration_sec").alias("duration_sec"),
        ride_count.alias("ride_count"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return per_itinerary.withColumn("transfers", trips.transfers(col("ride_count")))


def build_plan_history(options: DataFrame, /, **aggregates: Column) -> DataFrame:
    """Aggregate `itineraries` per plan: shortest duration, fewest transfers, extra `aggregates` and run-over-run changes."""
    history_window = Window.partitionBy("url", "dest_code").orderBy("run_ts")
    aggregates = {
        "shortest_sec": F.min("duration_sec"),
        "fewest_transfers": F.min("transfers"),
        **aggregates,
    }
    changes = {
        "previous_run_ts": lag("run_ts").over(history_window),
        "change_sec": col("shortest_sec") - lag("shortest_sec").over(history_window),
        "best_so_far_sec": F.min("shortest_sec").over(history_window),
    }
    return (
        options.groupBy(*PLAN_KEYS)
        .agg(*(value.alias(name) for name, value in aggregates.items()))
        .withColumns(changes)
    )


def collect_transit_legs(*fields: str) -> Column:
    """Return an aggregate that collects the given fields of an itinerary's transit legs in travel order. Requires `route`."""
    return sort_array(
        collect_set(when(col("route").isNotNull(), struct("leg_pos", *fields)))
    )


def compute_headways(legs: DataFrame) -> DataFrame:
    """Return the distinct departure count and mean headway in minutes per plan and route, across all itineraries."""
    departures = rides(legs).select(*PLAN_KEYS, "route", "departure_sec").distinct()
    departure_count = count("*")
    headway = trips.headway_minutes(
        F.min("departure_sec"), F.max("departure_sec"), departure_count
    )
    per_route = departures.groupBy(*PLAN_KEYS, "route").agg(
        departure_count.alias("departure_count"), headway.alias("headway_min")
    )
    return per_route.withColumn("frequency", trips.format_headway(col("headway_min")))


def features(legs: DataFrame) -> DataFrame:
    """Return one row per itinerary with its duration, transfers, routes and route frequencies, formatted for display.

    The legs are read once. The first shuffle deduplicates them and collapses an itinerary's non-transit legs into one
    row. The second partitions by plan and is reused for both the headway window and the itinerary aggregation.
    """
    ride_columns = {
        "leg_pos": col("leg_pos"),
        "departure_sec": trips.departure_epoch_seconds(col("start_ms")),
    }
    masked_columns = (
        when(isnotnull("route"), value).alias(name)
        for name, value in ride_columns.items()
    )
    plan_legs = (
        with_routes(legs)
        .select(*ITINERARY_KEYS, "duration_sec", "route", *masked_columns)
        .distinct()
        .repartition(*PLAN_KEYS)
    )
    departures = col("departures")
    headway = trips.headway_minutes(
        array_min(departures), array_max(departures), size(departures)
    )
    per_itinerary = (
        plan_legs.withColumn(
            "departures",
            collect_set("departure_sec").over(Window.partitionBy(*PLAN_KEYS, "route")),
        )
        .withColumn("frequency", trips.format_headway(headway))
        .groupBy(*ITINERARY_KEYS)
        .agg(
            F.min("duration_sec").alias("duration_sec"),
            collect_transit_legs("route", "frequency").alias("rides"),
        )
    )
    return per_itinerary.select(
        *ITINERARY_KEYS,
        "duration_sec",
        trips.duration_text(col("duration_sec")).alias("duration_text"),
        trips.transfers(size("rides")).alias("transfers"),
        trips.format_routes(col("rides.route")).alias("routes"),
        trips.frequency_text(col("rides.frequency")).alias("frequency"),
    )


def build_transit_cells(legs: DataFrame) -> DataFrame:
    """Return each plan's `transit_status` and the eight sheet columns for its fewest-transfers and shortest trips."""
    display_values = array(
        "duration_text", col("transfers").cast("string"), "routes", "frequency"
    )
    best_trips = concat(
        *(
            min_by(display_values, struct(*order))
            for order in (FEWEST_TRANSFERS_ORDER, SHORTEST_DURATION_ORDER)
        )
    )
    transit_columns = (
        get("best", index).alias(name) for index, name in enumerate(TRANSIT_CELLS)
    )
    plans = features(legs).groupBy(*PLAN_KEYS).agg(best_trips.alias("best"))
    return plans.select(*PLAN_KEYS, lit("OK").alias("transit_status"), *transit_columns)


def transfers(legs: DataFrame) -> DataFrame:
    """Return one row per transfer with `url`, `from_route`, `to_route` and `gap_ms`, the time from arrival to departure."""
    per_itinerary = (
        rides(legs)
        .groupBy(*ITINERARY_KEYS)
        .agg(collect_transit_legs("route", "start_ms", "end_ms").alias("rides"))
    )
    transfer_count = size("rides") - 1
    ride_pairs = arrays_zip(
        F.slice("rides", 1, transfer_count).alias("arriving"),
        F.slice("rides", 2, transfer_count).alias("leaving"),
    )
    return per_itinerary.select("url", inline(ride_pairs)).select(
        "url",
        col("arriving.route").alias("from_route"),
        col("leaving.route").alias("to_route"),
        (col("leaving.start_ms") - col("arriving.end_ms")).alias("gap_ms"),
    )


def filter_by_destination(
    legs: DataFrame, destination: str = MAIN_DESTINATION
) -> DataFrame:
    return legs.filter(col("dest_code") == destination)


def get_latest_plans(legs: DataFrame, destination: str = MAIN_DESTINATION) -> DataFrame:
    """Return the legs of each URL's latest plan to the destination."""
    destination_legs = filter_by_destination(legs, destination)
    return join_lookup(
        destination_legs,
        destination_legs.groupBy("url").agg(F.max("run_ts").alias("run_ts")),
        ["url", "run_ts"],
        "left_semi",
    )


def compute_commute_times(
    legs: DataFrame, destination: str = MAIN_DESTINATION
) -> DataFrame:
    """Return `commute_sec` per URL, the shortest trip duration in its latest plan to the destination."""
    plans = filter_by_destination(legs, destination).groupBy("url", "run_ts")
    shortest = plans.agg(F.min("duration_sec").alias("shortest_sec"))
    return shortest.groupBy("url").agg(
        max_by("shortest_sec", "run_ts").alias("commute_sec")
    )
