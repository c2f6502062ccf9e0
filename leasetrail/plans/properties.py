"""Property-level and spatial jobs: relistings, duplicate listings, comparables and hotspots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_distinct,
    datediff,
    explode,
    floor,
    lower,
    min_by,
    posexplode,
    struct,
    to_json,
    when,
)

from leasetrail.functions.address import has_street_number, with_address_parts
from leasetrail.functions.display import rent
from leasetrail.functions.geo import is_valid_position
from leasetrail.functions.times import EPOCH, timestamp
from leasetrail.operators import history, itineraries, market, search
from leasetrail.plans.inputs import read_sightings_and_runs
from leasetrail.session import materialize
from leasetrail.sources.outputs import OutputFolder
from leasetrail.sources.tables import DataDir, Tables
from leasetrail.toolkit.graphs import connected_components
from leasetrail.toolkit.keyed import join_lookup
from leasetrail.toolkit.neighbours import nearest_points
from leasetrail.toolkit.ordered import histogram_quantiles

CELLS_PER_DEGREE = 500
DENSE_CELL_MIN_RENTALS = 3

# Cell IDs are assigned in row-major order on a square grid wide enough to pad the valid coordinate range.
_GRID_WIDTH = 400 * CELLS_PER_DEGREE
_GRID_ORIGIN = _GRID_WIDTH // 2


def relisted_under_new_url(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find lost listings relisted under a new URL (same address and unit), with the gap in days and the new rent."""
    return market.find_relistings(*Tables(spark, data_dir).read_sheets()).drop(
        "first_seen"
    )


def nearest_comparables(
    spark: SparkSession, data_dir: DataDir, count: int = 5, radius_m: int = 500
) -> DataFrame:
    """Find each available rental's `count` nearest neighbours with the same bedroom count within `radius_m` metres."""
    rentals = _read_located_rentals(spark, data_dir).filter(col("bedrooms").isNotNull())
    points = rentals.select("url", "bedrooms", "lat", "lon", "price", "availability")
    # Request one extra neighbour, since the results may include the rental itself.
    nearest = nearest_points(
        points, "bedrooms", "url", search.is_available(), count + 1, radius_m
    )
    comparables = F.slice(
        F.filter("nearest", lambda neighbour: neighbour["url"] != col("url")), 1, count
    )
    return (
        join_lookup(
            points.filter(search.is_available()),
            nearest,
            ["bedrooms", "lat", "lon"],
            "inner",
        )
        .select("url", posexplode(comparables).alias("index", "other"))
        .select(
            "url",
            (col("index") + 1).alias("comparable_rank"),
            col("other.url").alias("comparable_url"),
            "other.distance_m",
            col("other.point.price").alias("comparable_price"),
        )
    )


def same_property_clusters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Cluster the URLs that advertise the same property, tolerating relistings, typos and incorrect coordinates.

    Listings with the same unit are linked by address, or by coordinates and bedrooms, and each connected component
    is a cluster. Each match key is represented by its minimum URL, which avoids a pairwise blowup in large buildings.
    """
    listings = with_address_parts(Tables(spark, data_dir).read_spread("listing_attrs"))
    unit = lower("unit_details")
    lat = col("lat")
    lon = col("lon")
    has_pin_key = (
        is_valid_position(lat, lon) & col("bedrooms").isNotNull() & unit.isNotNull()
    )
    # Adding 0 normalizes -0.0 to 0.0, so that equal coordinates produce equal keys.
    match_keys = {
        "address": when(
            has_street_number(col("address")), struct(lower("address"), unit)
        ),
        "pin": when(has_pin_key, struct(lat + 0.0, lon + 0.0, "bedrooms", unit)),
    }
    keyed = linked = materialize(
        listings.select(
            "url", *(to_json(key).alias(name) for name, key in match_keys.items())
        )
    )
    for name in match_keys:
        representatives = (
            keyed.filter(col(name).isNotNull())
            .groupBy(name)
            .agg(F.min("url").alias(f"{name}_leader"))
        )
        linked = join_lookup(linked, representatives, [name])
    linked = materialize(
        linked.select(
            "url",
            coalesce("address_leader", "pin_leader", "url").alias("node"),
            "pin_leader",
        )
    )
    components = connected_components(
        linked.select("node", "pin_leader").toDF("a", "b")
    )
    clustered = join_lookup(linked, components, ["node"]).select(
        "url", coalesce("component", "node").alias("cluster_url")
    )
    cluster_sizes = clustered.groupBy("cluster_url").agg(
        F.count("*").alias("cluster_size")
    )
    return join_lookup(clustered, cluster_sizes, ["cluster_url"])


def property_dataset(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write `properties`: one row per property with its time on market, rents and commute across all its URLs.

    A property is a cluster from `same_property_clusters`, or a URL missing from `listing_attrs`. It is on the market
    whenever any of its URLs is, so overlapping or back-to-back listings are merged into one spell.
    """
    sightings, runs = read_sightings_and_runs(spark, data_dir)
    clusters = materialize(
        same_property_clusters(spark, data_dir).select("url", "cluster_url")
    )

    def with_home_url(df: DataFrame) -> DataFrame:
        return join_lookup(df, clusters, ["url"]).withColumn(
            "home_url", coalesce("cluster_url", "url")
        )

    valid_sightings = with_home_url(
        history.counted(sightings, runs, ["price"])
    ).withColumn("rent", rent(col("price")))
    valid_sightings = materialize(
        valid_sightings.select("home_url", "url", "run_ts", "sighting_id", "rent")
    )
    priced_sighting = when(
        col("rent").isNotNull(), struct("run_ts", "sighting_id", "rent")
    )
    listing_stats = valid_sightings.groupBy("home_url").agg(
        count_distinct("url").alias("url_count"),
        F.min(priced_sighting).alias("first"),
        F.max(priced_sighting).alias("last"),
    )
    spells = history.spells(
        valid_sightings.select(col("home_url").alias("url"), "run_ts"), runs
    )
    spell_stats = spells.groupBy(col("url").alias("home_url")).agg(
        F.count("*").alias("spell_count"),
        F.min("first_seen").alias("first_seen"),
        bool_or(col("lost_date").isNull()).alias("is_live"),
        F.sum(datediff(coalesce("lost_date", "last_seen"), "first_seen")).alias(
            "days_on_market"
        ),
    )
    trip_options = itineraries.itineraries(
        itineraries.filter_by_destination(Tables(spark, data_dir).read("trip_legs"))
    )
    newest_first = struct(timestamp(EPOCH) - col("run_ts"), "url")
    latest_trip = min_by(
        struct("shortest_sec", "fewest_transfers"), newest_first
    ).alias("trip")
    commutes = (
        with_home_url(itineraries.build_plan_history(trip_options))
        .groupBy("home_url")
        .agg(latest_trip)
    )

    properties = listing_stats.join(spell_stats, "home_url").join(
        commutes, "home_url", "left"
    )
    rent_cols = (
        col(f"{prefix}.rent").alias(f"{prefix}_rent") for prefix in ("first", "last")
    )
    properties = properties.select(
        "home_url", "url_count", *spell_stats.columns[1:], *rent_cols, "trip.*"
    )
    return OutputFolder(spark, out_dir).save("properties", properties)


def rental_hotspots(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find contiguous areas of dense rental supply: adjacent grid cells of about 200 m with three or more rentals each.

    Each hotspot is identified by its lowest-numbered cell and reported with its size and median rent.
    """
    cell_row, cell_col = (
        floor(col(axis) * CELLS_PER_DEGREE) + _GRID_ORIGIN for axis in ("lat", "lon")
    )
    rentals = _read_located_rentals(spark, data_dir).select(
        (cell_row * _GRID_WIDTH + cell_col).alias("node"), "price"
    )
    dense_cells = materialize(
        rentals.groupBy("node")
        .count()
        .filter(col("count") >= DENSE_CELL_MIN_RENTALS)
        .select("node")
    )

    forward_neighbours = array(
        *(
            col("node") + offset
            for offset in (1, _GRID_WIDTH - 1, _GRID_WIDTH, _GRID_WIDTH + 1)
        )
    )
    edges = dense_cells.select(
        col("node").alias("a"), explode(forward_neighbours).alias("b")
    ).join(dense_cells.toDF("b"), "b")
    cells = dense_cells.join(connected_components(edges), "node", "left")
    cells = cells.select("node", coalesce("component", "node").alias("hotspot"))

    price_counts = join_lookup(
        rentals.groupBy("node", "price").count(), cells, ["node"], "inner"
    )
    price_counts = price_counts.groupBy("hotspot", "price").agg(
        F.sum("count").alias("count")
    )
    rent_stats = histogram_quantiles(
        price_counts, ["hotspot"], "price", {"median_rent": 0.5}
    )
    return rent_stats.join(cells.groupBy("hotspot").count(), "hotspot").select(
        *_decode_cell_id(col("hotspot")),
        col("count").alias("cell_count"),
        col("row_count").alias("listing_count"),
        "median_rent",
    )


def _decode_cell_id(cell_id: Column) -> tuple[Column, Column]:
    cell_row = floor(cell_id / _GRID_WIDTH)
    cell_col = cell_id % _GRID_WIDTH
    return (cell_row - _GRID_ORIGIN).cast("int").alias("cell_row"), (
        cell_col - _GRID_ORIGIN
    ).cast("int").alias("cell_col")


def _read_located_rentals(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    listings = Tables(spark, data_dir).read("listing_attrs")
    return search.filter_priced_rentals(listings).filter(
        is_valid_position(col("lat"), col("lon"))
    )
