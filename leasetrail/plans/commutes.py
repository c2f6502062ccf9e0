"""Reports that compare rentals by rent and commute time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, row_number

from leasetrail.functions import display
from leasetrail.operators import itineraries, reconcile, search
from leasetrail.session import materialize
from leasetrail.settings import CONFIGURED_SEARCH, MAIN_DESTINATION
from leasetrail.sources.tables import DataDir, Tables
from leasetrail.toolkit.keyed import join_lookup
from leasetrail.toolkit.ordered import exact_quantiles, value_band, with_preceding_min

BAND_MINUTES = 15


def rent_commute_frontier(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the available rentals on the Pareto frontier of rent and commute time for each bedroom count.

    A rental qualifies if it is the cheapest at its commute time and every rental with a shorter commute costs more.
    """
    tables = Tables(spark, data_dir)
    available = search.filter_priced_rentals(tables.read("listing_attrs")).filter(
        search.is_available()
    )
    rentals = available.select("url", "bedrooms", "price").dropna()
    rentals = materialize(
        rentals.join(itineraries.compute_commute_times(tables.read("trip_legs")), "url")
    )
    commute = col("commute_sec")
    min_prices = rentals.groupBy("bedrooms", "commute_sec").agg(
        F.min("price").alias("price")
    )
    candidates = with_preceding_min(
        min_prices, "closer_price", "price", ["bedrooms"], commute, value_band(commute)
    )
    frontier = candidates.filter(
        col("closer_price").isNull() | (col("price") < col("closer_price"))
    )
    return join_lookup(rentals, frontier, min_prices.columns, "left_semi")


def commute_shortlist(
    spark: SparkSession, data_dir: DataDir, size: int = 5
) -> DataFrame:
    """Return the `size` live listings with the shortest commutes per neighbourhood, within the configured price band."""
    tables = Tables(spark, data_dir)
    sheet = tables.read_sheet("live_listings").select(
        "row_no", "url", "price", "shortest_duration", "shortest_routes"
    )
    rank_window = Window.partitionBy("neighbourhood").orderBy(
        "commute_min", "rent", "url"
    )
    return (
        reconcile.deduplicate_sheet(sheet)
        .withColumn("rent", display.rent(col("price")))
        .withColumn(
            "commute_min", display.parse_duration_minutes(col("shortest_duration"))
        )
        .filter(
            col("rent").between(*CONFIGURED_SEARCH.bounds["price"])
            & col("commute_min").isNotNull()
        )
        .join(
            tables.read("listing_attrs").select("url", "neighbourhood"), "url", "left"
        )
        .withColumn("shortlist_rank", row_number().over(rank_window))
        .filter(col("shortlist_rank") <= size)
        .select(
            "neighbourhood",
            "shortlist_rank",
            "url",
            "rent",
            "commute_min",
            "shortest_routes",
        )
    )


def household_commute(
    spark: SparkSession,
    data_dir: DataDir,
    destinations: tuple[str, str] = (MAIN_DESTINATION, "campus"),
    size: int = 100,
) -> DataFrame:
    """Return the top `size` available rentals for two commuters, ranked to minimize the longer of the two commutes."""
    tables = Tables(spark, data_dir)
    rentals = (
        search.filter_priced_rentals(tables.read("listing_attrs"))
        .filter(search.is_available())
        .select("url", "price")
    )
    for destination in destinations:
        commutes = itineraries.compute_commute_times(
            tables.read("trip_legs"), destination
        )
        rentals = rentals.join(commutes.toDF("url", f"{destination}_sec"), "url")
    first_commute, second_commute = (
        col(f"{destination}_sec") for destination in destinations
    )
    sort_keys = ["worst_sec", first_commute + second_commute, "price", "url"]
    top_rentals = (
        rentals.withColumn("worst_sec", greatest(first_commute, second_commute))
        .orderBy(*sort_keys)
        .limit(size)
    )
    return top_rentals.select(
        row_number().over(Window.orderBy(*sort_keys)).alias("household_rank"), "*"
    )


def rent_by_commute_band(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute rent quartiles per bedroom count and 15-minute commute band."""
    tables = Tables(spark, data_dir)
    group_cols = ["bedrooms", "band_start_min"]
    rentals = search.filter_priced_rentals(tables.read("listing_attrs"))
    banded = rentals.join(
        itineraries.compute_commute_times(tables.read("trip_legs")), "url", "left"
    ).withColumn(
        "band_start_min", floor(col("commute_sec") / (60 * BAND_MINUTES)) * BAND_MINUTES
    )
    quartiles = exact_quantiles(
        banded,
        group_cols,
        "price",
        {"p25_rent": 0.25, "median_rent": 0.5, "p75_rent": 0.75},
    )
    return quartiles.withColumnRenamed("row_count", "listing_count").drop("value_count")
