"""Weekly rent trends, peer group rent comparisons and relisting detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    lower,
    struct,
    when,
)

from leasetrail.functions.address import has_street_number
from leasetrail.functions.display import rent
from leasetrail.functions.times import epoch_seconds, week_start
from leasetrail.operators import history
from leasetrail.session import materialize
from leasetrail.toolkit.keyed import join_lookup, latest, stack
from leasetrail.toolkit.ordered import exact_quantiles, with_preceding_min

PEER_GROUP_KEYS = ["neighbourhood", "bedrooms"]


def aggregate_weekly_rents(sightings: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute listing counts and median rent per week and neighbourhood, using each URL's latest sighting that week."""
    weekly_sightings = history.filter_to_runs(sightings, runs).select(
        "url",
        week_start("run_ts").alias("week_start"),
        "run_no",
        "sighting_id",
        "neighbourhood",
        "price",
    )
    listings = latest(
        weekly_sightings, ["week_start", "url"], struct("run_no", "sighting_id")
    )
    rents = listings.withColumn("rent", rent(col("price")))
    weekly_stats = exact_quantiles(
        rents, ["week_start", "neighbourhood"], "rent", {"median_rent": 0.5}
    )
    return weekly_stats.withColumnsRenamed(
        {"row_count": "listing_count", "value_count": "priced_count"}
    )


def with_peer_median(rentals: DataFrame) -> DataFrame:
    """Add the price in `cents`, `peer_count` and `median_cents`, dropping rentals with a null neighbourhood or bedrooms.

    A median of integer cents is exact in floating point, so comparisons against it are free of rounding errors.
    """
    priced = rentals.dropna(subset=PEER_GROUP_KEYS).withColumn(
        "cents", (col("price") * 100).cast("bigint")
    )
    peer_stats = exact_quantiles(
        priced, PEER_GROUP_KEYS, "cents", {"median_cents": 0.5}
    )
    medians = materialize(
        peer_stats.select(
            *PEER_GROUP_KEYS, col("row_count").alias("peer_count"), "median_cents"
        )
    )
    return join_lookup(priced, medians, PEER_GROUP_KEYS)


def find_relistings(live_sheet: DataFrame, lost_sheet: DataFrame) -> DataFrame:
    """Match each lost listing to its successor: the earliest other URL for that home first seen at or after `lost_date`.

    This is a forward as-of join per home. Only the first two new listings per timestamp are kept, which is enough
    because the only URL that a listing has to skip is its own.
    """
    listings = materialize(_combine_sheet_listings(live_sheet, lost_sheet))
    timeline_keys = ["home", "at"]
    candidates = listings.select(
        "home",
        col("first_seen").alias("at"),
        struct("first_seen", "url", "rent").alias("arrival"),
    )
    row_number = F.row_number().over(
        Window.partitionBy(*timeline_keys).orderBy("arrival")
    )
    top_candidates = candidates.withColumn("place", row_number).filter(
        col("place") <= 2
    )

    # A listing whose lost_date precedes its first_seen may match itself, so also search from its first_seen.
    search_start_times = array_distinct(
        array("lost_date", greatest("lost_date", "first_seen"))
    )
    lost_listings = listings.filter(col("lost_date").isNotNull()).withColumn(
        "at", explode(search_start_times)
    )

    timeline = (
        stack(top_candidates, lost_listings.select(*timeline_keys))
        .groupBy(*timeline_keys)
        .agg(F.min("arrival").alias("first"), F.max("arrival").alias("second"))
    )
    desc_hour_bucket = -floor(epoch_seconds(col("at")) / 3600)
    timeline = with_preceding_min(
        timeline, "later", "first", ["home"], desc("at"), desc_hour_bucket
    )

    other_listings = [
        when(col(name)["url"] != col("url"), col(name))
        for name in ("first", "second", "later")
    ]
    return (
        join_lookup(lost_listings, timeline, timeline_keys)
        .groupBy("url", "first_seen", "lost_date", "rent")
        .agg(F.min(least(*other_listings)).alias("successor"))
        .filter(col("successor").isNotNull())
        .select(
            "url",
            "first_seen",
            "lost_date",
            col("successor.url").alias("new_url"),
            col("successor.first_seen").alias("new_first_seen"),
            datediff("successor.first_seen", "lost_date").alias("gap_days"),
            col("rent").alias("old_rent"),
            col("successor.rent").alias("new_rent"),
        )
    )


def _combine_sheet_listings(live_sheet: DataFrame, lost_sheet: DataFrame) -> DataFrame:
    """Return one row per URL that has a `first_seen` and a street number. A URL in both sheets counts as live."""
    combined = stack(
        live_sheet.withColumn("is_live", lit(True)),
        lost_sheet.withColumn("is_live", lit(False)),
    )
    listings = combined.select(
        "url",
        "is_live",
        "row_no",
        "address",
        "unit_details",
        "price",
        "first_seen",
        "lost_date",
    )
    home_key = struct(
        lower("address").alias("address"),
        lower(coalesce("unit_details", lit(""))).alias("unit"),
    )
    return (
        latest(
            listings.filter(col("url").isNotNull()),
            ["url"],
            struct("is_live", "row_no"),
        )
        .filter(col("first_seen").isNotNull() & has_street_number(col("address")))
        .select(
            "url",
            home_key.alias("home"),
            "first_seen",
            "lost_date",
            rent(col("price")).alias("rent"),
        )
    )
