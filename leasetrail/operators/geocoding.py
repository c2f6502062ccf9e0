"""Resolve addresses to coordinates using captured geocoder responses."""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    lower,
    max_by,
    regexp_extract,
    size,
    struct,
    when,
)

from leasetrail.functions.address import lookup_key, street_key
from leasetrail.functions.binding import bind_once, with_bound_column
from leasetrail.functions.web import allow_duplicate_json_keys, parse_json_body
from leasetrail.toolkit.keyed import join_lookup, latest, sift
from leasetrail.toolkit.spelling import find_fuzzy_matches

_DECIMAL_NUMBER = r"\A *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?) *\z"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace `body` with `outcome` (http_error, no_result, hit or malformed) and, for hits, `lat` and `lon`.

    Only the first (top-ranked) result is used.
    """

    def parse_top_result(results: Column) -> Column:
        top_result = get(results, 0)
        return struct(
            (size(results) == 0).alias("is_empty"),
            *(_parse_finite_double(top_result[c]).alias(c) for c in ("lat", "lon")),
        )

    allow_duplicate_json_keys(responses.sparkSession)
    is_http_ok = col("http_status").eqNullSafe(200)
    results = parse_json_body(col("body"), "array<struct<lat:string,lon:string>>")
    parsed = with_bound_column(
        responses, "_answer", when(is_http_ok, bind_once(results, parse_top_result))
    )
    lat = col("_answer.lat")
    lon = col("_answer.lon")
    is_hit = lat.isNotNull() & lon.isNotNull()
    outcome = (
        when(~is_http_ok, "http_error")
        .when(is_hit, "hit")
        .when(col("_answer.is_empty"), "no_result")
    )
    columns = {
        "outcome": outcome.otherwise("malformed"),
        "lat": when(is_hit, lat),
        "lon": when(is_hit, lon),
    }
    return parsed.withColumns(columns).drop("body", "_answer")


def filter_responses_for_listings(
    responses: DataFrame, listings: DataFrame
) -> DataFrame:
    """Prefilter responses to the listings' addresses without parsing or shuffling them. `sift` may keep extra rows."""
    return sift(responses, listings, ["address"])


def build_gazetteer(responses: DataFrame) -> DataFrame:
    """Return `address`, `lookup_id`, `lat` and `lon` from the latest hit for each address."""
    hits = parse_responses(responses).filter(col("outcome") == "hit")
    return hits.groupBy("address").agg(
        F.max("lookup_id").alias("lookup_id"),
        *(max_by(c, "lookup_id").alias(c) for c in ("lat", "lon")),
    )


def geocode_exact(listings: DataFrame, places: DataFrame) -> DataFrame:
    """Add `lat` and `lon` from the gazetteer by exact match on `address`. Both are null for unmatched listings."""
    return join_lookup(listings, places.select("address", "lat", "lon"), ["address"])


def geocode_with_fallback(addresses: DataFrame, places: DataFrame) -> DataFrame:
    """Add `geocode_tier`, `lat` and `lon` from the first tier that matches: exact, normalized, street, else none."""
    point = struct("lat", "lon")
    keyed_places = places.select(
        lookup_key(col("address")).alias("key"), "lookup_id", point.alias("point")
    )
    points_by_key = latest(
        keyed_places.filter(col("key").isNotNull()), ["key"], "lookup_id"
    ).select("key", "point")
    normalized_key = lookup_key(col("address"))
    tiers = {
        "exact": (col("address"), places.select("address", point)),
        "normalized": (normalized_key, points_by_key),
        "street": (street_key(normalized_key), points_by_key),
    }
    joined = addresses
    for tier, (join_key, points) in tiers.items():
        joined = join_lookup(
            joined.withColumn("_key", join_key), points.toDF("_key", tier), ["_key"]
        )
    matched_tier = coalesce(
        *(when(col(tier).isNotNull(), tier) for tier in tiers), lit("none")
    )
    geocoded = joined.withColumns(
        {"geocode_tier": matched_tier, "point": coalesce(*tiers)}
    )
    return geocoded.select(*addresses.columns, "geocode_tier", "point.*")


def geocode_by_edit_distance(
    addresses: DataFrame, places: DataFrame, max_edits: int
) -> DataFrame:
    """Match each unknown address to the nearest known one with the same house number, by case-insensitive edit distance."""

    def add_match_columns(df: DataFrame) -> DataFrame:
        columns = {
            "block": regexp_extract("address", "^[0-9]+", 0),
            "text": lower("address"),
        }
        return df.withColumns(columns).filter(col("block") != "")

    unknown = add_match_columns(addresses.join(places, "address", "left_anti"))
    known = add_match_columns(places)
    candidates = known.withColumnsRenamed(
        {"text": "known_text", "address": "matched_address"}
    )
    match = struct(col("edits").alias("edit_distance"), "matched_address", "lat", "lon")
    best_matches = (
        find_fuzzy_matches(unknown, known, max_edits)
        .join(candidates, "known_text")
        .groupBy("text")
        .agg(F.min(match).alias("match"))
    )
    return join_lookup(unknown, best_matches, ["text"], "inner").select(
        "address",
        "match.matched_address",
        "match.edit_distance",
        "match.lat",
        "match.lon",
    )


def geocode_with_fuzzy_fallback(
    addresses: DataFrame, places: DataFrame, max_edits: int
) -> DataFrame:
    """Like `geocode_with_fallback`, with an additional `fuzzy` (edit distance) tier between normalized and street."""
    fuzzy_matches = geocode_by_edit_distance(addresses, places, max_edits).select(
        "address", struct("lat", "lon").alias("guess")
    )
    use_fuzzy = col("geocode_tier").isin("street", "none") & col("guess").isNotNull()
    fuzzy_columns = {
        "geocode_tier": lit("fuzzy"),
        "lat": col("guess.lat"),
        "lon": col("guess.lon"),
    }
    geocoded = geocode_with_fallback(addresses, places).join(
        fuzzy_matches, "address", "left"
    )
    return geocoded.withColumns(
        {c: when(use_fuzzy, fuzzy_columns[c]).otherwise(col(c)) for c in fuzzy_columns}
    ).drop("guess")


def get_cached_places(cache: DataFrame) -> DataFrame:
    """Return the successfully geocoded cache entries in the gazetteer schema."""
    return cache.filter(col("hit_id").isNotNull()).select(
        "address", col("hit_id").alias("lookup_id"), "lat", "lon"
    )


def build_cache_entries(responses: DataFrame) -> DataFrame:
    """Build one cache entry per address with its latest hit, if any, and the time of its last attempt."""
    is_hit = col("outcome") == "hit"
    entries = parse_responses(responses).select(
        "address",
        "lat",
        "lon",
        when(is_hit, col("fetched_ts")).alias("hit_ts"),
        col("fetched_ts").alias("last_tried_ts"),
        when(is_hit, col("lookup_id")).alias("hit_id"),
    )
    return merge_entries(None, entries)


def merge_entries(cache: DataFrame | None, entries: DataFrame) -> DataFrame:
    """Upsert entries into the cache. Storing each hit's ID makes loads idempotent and order-independent."""
    merged = entries if cache is None else entries.unionByName(cache)
    return merged.groupBy("address").agg(
        *(max_by(name, "hit_id").alias(name) for name in ("lat", "lon", "hit_ts")),
        *(F.max(name).alias(name) for name in ("last_tried_ts", "hit_id")),
    )


def _parse_finite_double(text: Column) -> Column:
    """Parse a decimal string as a finite double. A plain Spark cast would also accept "NaN", "Infinity" and "1d"."""
    number = regexp_extract(text, _DECIMAL_NUMBER, 1).try_cast("double")
    return bind_once(
        number, lambda value: when(F.abs(value) <= sys.float_info.max, value)
    )
