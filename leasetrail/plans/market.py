"""Supply and rent analytics: time series, dashboard aggregates and peer group comparisons."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    avg,
    col,
    count,
    explode,
    first,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lower,
    percentile_approx,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from leasetrail.functions.display import parse_included_items, rent
from leasetrail.functions.times import month_start, week_start
from leasetrail.operators import itineraries, market, search
from leasetrail.operators.market import PEER_GROUP_KEYS
from leasetrail.plans.inputs import read_sightings_and_runs
from leasetrail.settings import NOTHING_INCLUDED
from leasetrail.sources.outputs import OutputFolder
from leasetrail.sources.tables import DataDir, Tables
from leasetrail.toolkit.keyed import join_lookup, latest
from leasetrail.toolkit.ordered import exact_quantiles, histogram_quantiles

# An outlier needs at least MIN_PEERS peers and a deviation from the peer median that exceeds both thresholds.
MIN_PEERS = 5
OUTLIER_DEVIATIONS = 5
OUTLIER_SHARE = 0.25

# HLL sketches with 2^14 buckets use at most 16 KB with about 0.8% error; quantile rank error is at most 0.1%.
_SKETCH_LOG_SIZE = 14
_QUANTILE_ACCURACY = 1000


def market_weekly(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute weekly supply, median rent and the week-over-week rent ratio per neighbourhood."""
    previous_week_window = (
        Window.partitionBy("neighbourhood")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    weekly_rents = market.aggregate_weekly_rents(
        *read_sightings_and_runs(spark, data_dir)
    )
    return weekly_rents.withColumn(
        "rent_ratio",
        try_divide("median_rent", first("median_rent").over(previous_week_window)),
    )


def market_dashboard_cube(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write `dashboard`: supply, median rent and mean commute by area, class and bedrooms, with all subtotals.

    `rolled_up` is the grouping ID that distinguishes subtotals from null values. Its bits 4, 2 and 1 are set when
    area, class and bedrooms, respectively, are rolled up.
    """
    tables = Tables(spark, data_dir)
    dimensions = ["area", "listing_class", "bedrooms"]
    rentals = search.filter_priced_rentals(tables.read("listing_attrs"))
    group_keys = ["rolled_up", *dimensions]
    grouping_sets = [
        [*subset, "price"]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    price_counts = (
        rentals.groupBy("price", *dimensions)
        .count()
        .groupingSets(grouping_sets, "price", *dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"), F.sum("count").alias("count")
        )
    )
    commute_stats = (
        rentals.join(itineraries.compute_commute_times(tables.read("trip_legs")), "url")
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            count("*").alias("commute_count"),
            avg("commute_sec").alias("mean_commute_sec"),
        )
    )
    rent_stats = histogram_quantiles(
        price_counts, group_keys, "price", {"median_rent": 0.5}
    )
    dashboard = join_lookup(
        rent_stats.select(
            *group_keys, col("row_count").alias("listing_count"), "median_rent"
        ),
        commute_stats,
        group_keys,
    )
    return OutputFolder(spark, out_dir).save(
        "dashboard", dashboard.fillna(0, "commute_count")
    )


def rent_outliers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Classify each rental's price as low, high, normal or too_few within its neighbourhood and bedroom count.

    Uses the median and the median absolute deviation (MAD) because they are robust to outliers.
    """
    rentals = market.with_peer_median(
        search.filter_priced_rentals(Tables(spark, data_dir).read("listing_attrs"))
    )
    median = col("median_cents")
    deviation = col("deviation")
    rentals = rentals.withColumn("deviation", F.abs(col("cents") - median))
    peer_mads = exact_quantiles(rentals, PEER_GROUP_KEYS, "deviation", {"mad": 0.5})
    is_outlier = (deviation > OUTLIER_DEVIATIONS * col("mad")) & (
        deviation > OUTLIER_SHARE * median
    )
    outlier_label = (
        when(col("peer_count") < MIN_PEERS, "too_few")
        .when(is_outlier, when(col("cents") < median, "low").otherwise("high"))
        .otherwise("normal")
    )
    return join_lookup(rentals, peer_mads, PEER_GROUP_KEYS).select(
        "url",
        "price",
        "peer_count",
        (median / 100).alias("peer_median"),
        (col("mad") / 100).alias("peer_mad"),
        outlier_label.alias("verdict"),
    )


def amenity_rent_premium(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the rentals that include each item and compute their median rent relative to the peer median."""
    tables = Tables(spark, data_dir)
    sightings = (
        tables.read("sightings")
        .filter(col("url").isNotNull())
        .select("url", "sighting_id", "included")
    )
    items = array_remove(
        array_distinct(parse_included_items(lower("included"))),
        NOTHING_INCLUDED.lower(),
    )
    item_rents = (
        market.with_peer_median(
            search.filter_priced_rentals(tables.read("listing_attrs"))
        )
        .join(latest(sightings, ["url"], "sighting_id"), "url")
        .select(
            explode(items).alias("item"),
            (col("cents") / col("median_cents")).alias("relative_rent"),
        )
    )
    premiums = exact_quantiles(
        item_rents, ["item"], "relative_rent", {"median_relative_rent": 0.5}
    )
    return premiums.select(
        "item", col("row_count").alias("listing_count"), "median_relative_rent"
    )


def approx_distinct_listings(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Estimate weekly and cumulative distinct listing counts per neighbourhood.

    `listing_sketches` stores one HyperLogLog sketch per neighbourhood and week. New sightings are merged into the
    stored sketches, so history does not need to be reprocessed, and reprocessing it is idempotent.
    """
    out = OutputFolder(spark, out_dir)
    sightings = Tables(spark, data_dir).read("sightings")
    sketches = (
        sightings.filter(col("url").isNotNull())
        .groupBy("neighbourhood", week_start("run_ts").alias("week_start"))
        .agg(hll_sketch_agg(xxhash64("url"), _SKETCH_LOG_SIZE).alias("sketch"))
    )
    if "listing_sketches" in out:
        all_sketches = sketches.unionByName(out.read("listing_sketches"))
        sketches = all_sketches.groupBy("neighbourhood", "week_start").agg(
            hll_union_agg("sketch").alias("sketch")
        )
    cumulative_window = Window.partitionBy("neighbourhood").orderBy("week_start")
    return out.save("listing_sketches", sketches).select(
        "neighbourhood",
        "week_start",
        hll_sketch_estimate("sketch").alias("week_listings"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "listings_to_date"
        ),
    )


def approx_rent_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate monthly quantiles of advertised rent per neighbourhood in one pass over the raw sightings."""
    quantiles = {"p10_rent": 0.1, "p50_rent": 0.5, "p90_rent": 0.9}
    parsed_rent = rent(col("price"))
    return (
        Tables(spark, data_dir)
        .read("sightings")
        .select(
            "neighbourhood",
            month_start("run_ts").alias("month_start"),
            parsed_rent.alias("rent"),
        )
        .groupBy("neighbourhood", "month_start")
        .agg(
            count("rent").alias("rent_count"),
            percentile_approx(
                "rent", list(quantiles.values()), _QUANTILE_ACCURACY
            ).alias("spread"),
        )
        .filter(col("rent_count") > 0)
        .withColumns(
            {name: col("spread")[index] for index, name in enumerate(quantiles)}
        )
        .drop("spread")
    )
