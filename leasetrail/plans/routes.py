"""Transit network analyses derived from the archived trip plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    avg,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    struct,
    when,
    xxhash64,
)

from leasetrail.operators import itineraries
from leasetrail.session import materialize
from leasetrail.sources.tables import DataDir, Tables
from leasetrail.toolkit.graphs import nearest_sources
from leasetrail.toolkit.keyed import join_lookup, latest
from leasetrail.toolkit.ordered import exact_quantiles

BUSY_ROUTE_MIN_SHARE = 0.01

# HLL sketches with 2^14 buckets have about 0.8% relative error, so a 10% lower threshold retains every busy route.
_SKETCH_LOG_SIZE = 14
_BUSY_MARGIN = 0.9


def route_outage_impact(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the listings whose latest main-destination plan uses each route, and those an outage would strand or delay.

    An outage only affects a listing if the route is in its plan's shortest itinerary, so the best alternative
    itinerary is computed only for those routes.
    """
    legs = itineraries.with_routes(
        itineraries.filter_by_destination(Tables(spark, data_dir).read("trip_legs"))
    )
    candidates = itineraries.itineraries(legs, routes=collect_set("route"))
    candidates = candidates.select("url", "run_ts", "duration_sec", "routes")
    shortest = latest(
        candidates, ["url"], struct("run_ts", -col("duration_sec"), "routes")
    )
    route, delay = col("route"), col("delay_sec")
    detour_sec = when(
        ~array_contains("routes", route), col("duration_sec") - col("best_sec")
    )
    return (
        join_lookup(
            candidates,
            shortest.toDF("url", "run_ts", "best_sec", "best_routes"),
            ["url", "run_ts"],
            "inner",
        )
        .withColumn("route", explode(array_union("routes", "best_routes")))
        .groupBy("url", "route")
        .agg(
            F.min(
                when(array_contains("best_routes", route), detour_sec).otherwise(0)
            ).alias("delay_sec")
        )
        .groupBy("route")
        .agg(
            count("*").alias("listing_count"),
            count_if(delay.isNull()).alias("stranded_count"),
            count_if(delay > 0).alias("delayed_count"),
            avg(when(delay > 0, delay)).alias("mean_delay_sec"),
        )
    )


def route_transfer_pairs(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the transfer count, distinct listing count and median transfer time for each pair of routes."""
    pair_keys = ["from_route", "to_route"]
    gap = col("gap_ms")
    transfers = itineraries.transfers(Tables(spark, data_dir).read("trip_legs"))
    transfers = materialize(transfers.withColumn("gap_ms", when(gap >= 0, gap)))
    listing_counts = transfers.groupBy(*pair_keys).agg(
        count_distinct("url").alias("listing_count")
    )
    median_gaps = exact_quantiles(transfers, pair_keys, "gap_ms", {"median_ms": 0.5})
    return median_gaps.join(listing_counts, pair_keys).select(
        *pair_keys,
        col("row_count").alias("transfer_count"),
        "listing_count",
        (col("median_ms") / 1000).alias("median_gap_sec"),
    )


def approx_busiest_routes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the routes that serve about 1% or more of all routed listings, using HyperLogLog distinct counts."""
    legs = Tables(spark, data_dir).read("trip_legs")
    approx_count = hll_sketch_estimate(
        hll_sketch_agg(xxhash64("url"), _SKETCH_LOG_SIZE)
    )
    counts = (
        itineraries.rides(legs)
        .groupBy("route")
        .agg(approx_count.alias("approx_listings"))
    )
    return counts.filter(
        col("approx_listings")
        >= legs.agg(approx_count * (BUSY_ROUTE_MIN_SHARE * _BUSY_MARGIN)).scalar()
    )


def route_hops_to_subway(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the number of transfers from each route to the nearest subway line, or null if none is reachable."""
    legs = Tables(spark, data_dir).read("trip_legs")
    routes = materialize(
        itineraries.rides(legs)
        .groupBy(col("route").alias("node"))
        .agg(bool_or(col("leg_mode") == "SUBWAY").alias("is_subway"))
    )
    edges = itineraries.transfers(legs).select("from_route", "to_route").toDF("a", "b")
    distances = nearest_sources(edges, routes.filter("is_subway").select("node"))
    return (
        routes.join(distances, "node", "left")
        .select("node", "hops", "source")
        .toDF("route", "hops", "subway_route")
    )
