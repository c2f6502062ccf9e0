"""Jobs that parse and cache geocoder responses and handle unresolved addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, lit, to_date

from leasetrail.functions.address import with_address_parts
from leasetrail.functions.geo import distance_m, is_valid_position
from leasetrail.operators import geocoding
from leasetrail.session import materialize
from leasetrail.settings import MISSING
from leasetrail.sources.buckets import bucket_layout, stage_merge
from leasetrail.sources.loads import stage_unseen_captures
from leasetrail.sources.outputs import OutputFolder
from leasetrail.sources.tables import DataDir, Tables
from leasetrail.toolkit.keyed import join_lookup

MAX_EDIT_DISTANCE = 2
SUSPECT_DISTANCE_M = 1000


def geocode_parse(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse coordinates from each geocoder response, classifying failures as http_error, no_result or malformed."""
    parsed_responses = geocoding.parse_responses(_read_responses(spark, data_dir))
    return parsed_responses.select(
        "lookup_id", "address", "outcome", "lat", "lon"
    ).distinct()


def upsert_geocodes(out: OutputFolder, responses: DataFrame) -> DataFrame:
    """Upsert a batch of responses into the folder's `geocode_cache` and return the cache.

    Only responses not in `cached_lookups` are parsed, and only the buckets containing their addresses are rewritten.
    A batch without new responses is a no-op.
    """
    new_responses = stage_unseen_captures(out, "cached_lookups", responses, "lookup_id")
    if new_responses is not None or "geocode_cache" not in out:
        entries = geocoding.build_cache_entries(
            responses.limit(0) if new_responses is None else new_responses
        )
        stage_merge(
            out,
            "geocode_cache",
            entries,
            bucket_layout(out, "address"),
            geocoding.merge_entries,
        )
        out.publish()
    return out.read("geocode_cache")


def geocode_cache_upsert(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Cache the best known coordinates per address to avoid repeat lookups. A failure never overwrites a hit.

    A new cache is backfilled first, and the latest day's responses are then upserted as a regular incremental batch.
    """
    responses = _read_responses(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    if "geocode_cache" not in out:
        latest_day = (
            Tables(spark, data_dir)
            .read("geocode_responses")
            .agg(to_date(F.max("fetched_ts")))
            .first()[0]
        )
        is_backfill = col("fetched_ts") < lit(latest_day)
        upsert_geocodes(out, responses.filter(is_backfill))
        responses = responses.filter(~is_backfill)
    return upsert_geocodes(out, responses).drop("hit_id")


def geocode_fallback(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Geocode every sheet address by exact match, falling back to the normalized address and then the street."""
    gazetteer = materialize(geocoding.build_gazetteer(_read_responses(spark, data_dir)))
    return geocoding.geocode_with_fallback(
        _read_sheet_addresses(spark, data_dir), gazetteer
    )


def geocode_fuzzy_match(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Geocode misspelled addresses using the closest known address by edit distance with the same house number."""
    gazetteer = materialize(geocoding.build_gazetteer(_read_responses(spark, data_dir)))
    return geocoding.geocode_by_edit_distance(
        _read_sheet_addresses(spark, data_dir), gazetteer, MAX_EDIT_DISTANCE
    )


def geocode_request_queue(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write `geocode_queue`: each cleaned address with neither a hit nor a no_result outcome, and its listing count."""
    raw_address_counts = (
        Tables(spark, data_dir).read("listing_attrs").groupBy("raw_address").count()
    )
    address_counts = (
        with_address_parts(raw_address_counts)
        .filter(~col("address").isin("", MISSING))
        .groupBy("address")
        .agg(F.sum("count").alias("listing_count"))
    )
    attempts = (
        geocoding.parse_responses(_read_responses(spark, data_dir))
        .groupBy("address")
        .agg(
            count_distinct("lookup_id").alias("attempt_count"),
            F.max("fetched_ts").alias("last_tried_ts"),
            bool_or(col("outcome").isin("hit", "no_result")).alias("settled"),
        )
    )
    queue = address_counts.join(attempts, "address", "left").filter(
        ~col("settled").eqNullSafe(True)
    )
    return OutputFolder(spark, out_dir).save(
        "geocode_queue", queue.drop("settled").fillna(0, "attempt_count")
    )


def geocode_pin_check(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find listings geocoded more than a kilometre from the site's map pin, as their commute times may be wrong."""
    pin_coords = (col("lat"), col("lon"))
    geocode_coords = (col("geocode_lat"), col("geocode_lon"))
    listings = with_address_parts(
        Tables(spark, data_dir)
        .read_spread("listing_attrs")
        .filter(is_valid_position(*pin_coords))
    )
    gazetteer = geocoding.build_gazetteer(
        _read_responses(spark, data_dir)
    ).withColumnsRenamed({"lat": "geocode_lat", "lon": "geocode_lon"})
    return (
        join_lookup(
            listings,
            gazetteer.filter(is_valid_position(*geocode_coords)),
            ["address"],
            "inner",
        )
        .select(
            "url",
            "address",
            *geocode_coords,
            distance_m(*pin_coords, *geocode_coords).alias("distance_m")
        )
        .filter(col("distance_m") > SUSPECT_DISTANCE_M)
    )


def _read_responses(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return Tables(spark, data_dir).read_spread("geocode_responses")


def _read_sheet_addresses(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    live, lost = (
        sheet.select("address") for sheet in Tables(spark, data_dir).read_sheets()
    )
    return live.union(lost).dropna().distinct()
