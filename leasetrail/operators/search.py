"""Evaluate searches against the site's listing index and build their request URLs."""

from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_intersect,
    array_max,
    array_min,
    asc,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    isnan,
    lit,
    nanvl,
    pmod,
    regexp_extract,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from leasetrail.functions.web import form_encode
from leasetrail.schemas import MONEY_TYPE
from leasetrail.session import materialize
from leasetrail.settings import PAGE_SIZE, SEARCH_URL, SearchSpec
from leasetrail.toolkit import tiles
from leasetrail.toolkit.bitmap_filter import count_and_find_first_matches
from leasetrail.toolkit.keyed import join_lookup

# Map the site's query parameters to the index columns that they filter on.
CHOICE_PARAMS = {
    "area": "area",
    "class": "listing_class",
    "availability": "availability",
    "saleOrRent": "sale_or_rent",
    "laundryAccess": "laundry",
    "bedrooms": "bedrooms",
    "bathrooms": "bathrooms",
}
RANGE_PARAMS = {"latitude": "lat", "longitude": "lon", "price": "price"}
OFFSET_PARAM = "$skip"

SEARCHES_PER_GROUP = 50_000

_CHOICE_COLUMNS = list(CHOICE_PARAMS.values())
_RANGE_COLUMNS = list(RANGE_PARAMS.values())


def search(listings: DataFrame, spec: SearchSpec) -> DataFrame:
    """Return the listings that match every predicate. Null and NaN never match. All predicates are pushed down to the scan."""
    conditions = [col(column).isin(*values) for column, values in spec.allowed.items()]
    for column, (lower_bound, upper_bound) in spec.bounds.items():
        value = col(column)
        if lower_bound is not None:
            conditions.append((value >= lower_bound) & ~isnan(value))
        if upper_bound is not None:
            conditions.append(value <= upper_bound)
    return listings.filter(reduce(and_, conditions, lit(True)))


def result_sort_order() -> list[Column]:
    """Return the sort order that the site uses for results."""
    return [asc_nulls_last("raw_address"), asc("url")]


def get_result_page(matches: DataFrame, page_skip: int) -> DataFrame:
    """Return the page of results at the given offset. Each task keeps only its top rows, which avoids a full sort."""
    return matches.orderBy(*result_sort_order()).offset(page_skip).limit(PAGE_SIZE)


def filter_for_rent(listings: DataFrame) -> DataFrame:
    return listings.filter(col("sale_or_rent") == "RENT")


def filter_priced_rentals(listings: DataFrame) -> DataFrame:
    """Return the rental listings that have a positive price."""
    return filter_for_rent(listings).filter(col("price") > 0)


def is_available() -> Column:
    return col("availability") == "A"


def request_url(params: Column, page_skip: Column) -> Column:
    """Build a result page URL with one name=value pair per value. The offset is replaced in place, or appended if absent."""
    offset_pair = concat(
        form_encode(lit(OFFSET_PARAM)), lit("="), page_skip.cast("string")
    )

    def encode_param(entry: Column) -> Column:
        name = form_encode(entry["param"])
        pairs = transform(
            entry["vals"], lambda value: concat(name, lit("="), form_encode(value))
        )
        return when(entry["param"] == OFFSET_PARAM, array(offset_pair)).otherwise(pairs)

    has_offset = array_contains(params["param"], OFFSET_PARAM).eqNullSafe(True)
    query = concat_ws(
        "&",
        flatten(array_compact(transform(params, encode_param))),
        when(~has_offset, offset_pair),
    )
    return concat(lit(f"{SEARCH_URL}?"), query)


def count_matches(
    searches: DataFrame,
    listings: DataFrame,
    points_per_tile: int = tiles.POINTS_PER_TILE,
    searches_per_group: int = SEARCHES_PER_GROUP,
) -> DataFrame:
    """Compute `match_count`, `min_price` and `cheapest_url` for each saved search.

    Searches with identical criteria are evaluated once and are never joined to individual listings. Each search is
    assigned to the listing tiles that overlap its bounding box, and a tile's searches are evaluated together using
    bitmaps. To handle skew, hot tiles are salted and replicated so that each copy gets about `searches_per_group` searches.
    """
    criteria = searches.select(
        "search_id", _parse_criteria(col("params")).alias("criteria")
    )
    criteria = materialize(
        criteria.select(
            "search_id", sha2(to_json("criteria"), 256).alias("key"), "criteria.*"
        )
    )
    points = listings.select(
        *(col(column).cast("string") for column in _CHOICE_COLUMNS),
        *(
            nanvl(col(column).cast("double"), lit(None)).alias(column)
            for column in _RANGE_COLUMNS
        ),
        col("price").alias("min_price"),
        "url",
    )
    points = tiles.with_tiles(points, "url", points_per_tile)
    tiled_searches = tiles.explode_overlapping_tiles(
        criteria.drop("search_id").distinct(), points
    )
    group_counts = materialize(
        tiled_searches.groupBy("tile").agg(
            ceil(count("*") / searches_per_group).alias("groups")
        )
    )
    tiled_searches = join_lookup(
        tiled_searches, group_counts, ["tile"], "inner"
    ).withColumn("group", pmod(xxhash64("key"), col("groups")))
    replicated_points = points.join(group_counts, "tile").withColumn(
        "group", explode(sequence(lit(0), col("groups") - 1))
    )

    def evaluate_tile(tile_points: pa.Table, search_batch: pa.Table) -> pa.Table:
        tile_points = tile_points.sort_by(
            [("min_price", "ascending"), ("url", "ascending")]
        )
        counts, first_indices = count_and_find_first_matches(
            tile_points, search_batch, _RANGE_COLUMNS, _CHOICE_COLUMNS
        )
        cheapest = {
            name: tile_points[name].take(first_indices) for name in ("min_price", "url")
        }
        return pa.table(
            {"key": search_batch["key"], "count": counts, **cheapest}
        ).filter(counts > 0)

    # Both sides derive from the same tiled DataFrame, so re-alias one side with toDF to avoid ambiguous column references.
    cogrouped = replicated_points.groupBy("tile", "group").cogroup(
        tiled_searches.toDF(*tiled_searches.columns).groupBy("tile", "group")
    )
    tile_results = cogrouped.applyInArrow(
        evaluate_tile, f"key string, count bigint, min_price {MONEY_TYPE}, url string"
    )
    cheapest = F.min(
        when(col("min_price").isNotNull(), struct("min_price", "url"))
    ).alias("cheapest")
    totals = tile_results.groupBy("key").agg(F.sum("count").alias("count"), cheapest)
    return join_lookup(criteria, totals, ["key"]).select(
        "search_id",
        zeroifnull("count").alias("match_count"),
        "cheapest.min_price",
        col("cheapest.url").alias("cheapest_url"),
    )


def _parse_criteria(params: Column) -> Column:
    """Parse a parameter list into `<column>_choices`, `<column>_min` and `<column>_max` fields. Null means no filter."""

    def get_value_lists(param: str) -> Column:
        entries = F.filter(params, lambda entry: entry["param"] == param)
        value_lists = transform(entries, lambda entry: array_compact(entry["vals"]))
        return F.filter(value_lists, lambda values: size(values) > 0)

    def parse_choices(param: str) -> Column:
        no_filter = lit(None).cast("array<string>")
        intersection = aggregate(
            get_value_lists(param),
            no_filter,
            lambda acc, x: array_intersect(coalesce(acc, x), x),
        )
        return sort_array(intersection)

    def parse_bounds(param: str, op: str) -> Column:
        pattern = rf"\A{op}(-?[0-9]+(?:\.[0-9]+)?)\z"
        return transform(
            flatten(get_value_lists(param)),
            lambda v: regexp_extract(v, pattern, 1).try_cast("double"),
        )

    return struct(
        *(
            parse_choices(param).alias(f"{column}_choices")
            for param, column in CHOICE_PARAMS.items()
        ),
        *(
            array_max(parse_bounds(param, ">=")).alias(f"{column}_min")
            for param, column in RANGE_PARAMS.items()
        ),
        *(
            array_min(parse_bounds(param, "<=")).alias(f"{column}_max")
            for param, column in RANGE_PARAMS.items()
        ),
    )
