"""Update live rows from the pages captured since they were first seen."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from leasetrail.operators import enrichment, geocoding
from leasetrail.operators.extraction import PAGE
from leasetrail.schemas import TRANSIT_CELLS
from leasetrail.settings import MISSING, NOTHING_INCLUDED
from leasetrail.toolkit.keyed import latest

# Maps each field that a later page can update to the columns derived from it.
REFRESHED_FIELDS = {
    "raw_address": ("address", "unit_details"),
    "price": (),
    "sqft": (),
    "included": ("included_count",),
}


def is_missing(field: str) -> Column:
    return isnull(field) | col(field).isin("", MISSING, NOTHING_INCLUDED)


def filter_records_since_first_seen(live: DataFrame, records: DataFrame) -> DataFrame:
    """Keep each live URL's records from `first_seen` onwards, since earlier ones may describe a different offer."""
    live_records = records.join(live.select("url", "first_seen"), "url")
    return live_records.filter(
        isnull("first_seen") | (col("run_ts") >= col("first_seen"))
    ).drop("first_seen")


def refresh_fields(live: DataFrame, records: DataFrame) -> DataFrame:
    """Update each field to its latest non-missing value, so that a badly parsed page never overwrites a valid value.

    Adds `changes`, an array of (`field_name`, `old_value`, `new_value`, `page_run_ts`) structs, and `moved`, which is
    true if the address changed.
    """
    latest_aggs, updates, changes = [], {}, []
    for field, derived_columns in REFRESHED_FIELDS.items():
        run_ts_if_present = when(~is_missing(field), col("run_ts"))
        latest_aggs.append(
            max_by(struct("run_ts", field, *derived_columns), run_ts_if_present).alias(
                f"_{field}"
            )
        )
        latest_record = col(f"_{field}")
        has_changed = latest_record.isNotNull() & ~latest_record[field].eqNullSafe(
            col(field)
        )
        updates |= {
            name: when(has_changed, latest_record[name]).otherwise(col(name))
            for name in (field, *derived_columns)
        }
        change_fields = (
            col(field).alias("old_value"),
            latest_record[field].alias("new_value"),
            latest_record["run_ts"].alias("page_run_ts"),
        )
        changes.append(
            when(has_changed, struct(lit(field).alias("field_name"), *change_fields))
        )
    new_columns = {
        "changes": array_compact(array(*changes)),
        "moved": ~updates["address"].eqNullSafe(col("address")),
    }
    joined = live.join(records.groupBy("url").agg(*latest_aggs), "url", "left")
    return joined.withColumns(updates | new_columns).select(*live.columns, *new_columns)


def refresh_commutes(
    listings: DataFrame,
    records: DataFrame,
    geocode_responses: DataFrame,
    plan_responses: DataFrame,
) -> DataFrame:
    """Re-geocode the listings flagged as `moved`, refresh their transit columns and add `commute`: kept, renewed or stale.

    Only plans from runs whose page showed the new address are used, since other plans have a different origin. If the
    latest such plan is an error, or the address has no coordinates, the old transit values stay and the commute is stale.
    """
    moved_listings = listings.filter("moved").select("url", "address")
    transit_columns = ["transit_status", *TRANSIT_CELLS]
    pages = records.join(moved_listings, ["url", "address"], "left_semi").select(*PAGE)
    trips = latest(
        enrichment.get_latest_trips(plan_responses, pages, PAGE).join(
            pages, list(PAGE)
        ),
        ["url"],
        "plan_id",
    )
    geocoded = geocoding.geocode_exact(
        moved_listings,
        geocoding.build_gazetteer(
            geocoding.filter_responses_for_listings(geocode_responses, moved_listings)
        ),
    )
    new_values = geocoded.join(trips, "url", "left").select(
        "url", struct("lat", "lon", *transit_columns).alias("_new")
    )

    has_moved = col("moved")
    is_geocoded = isnotnull("_new.lat")
    is_renewed = is_geocoded & col("_new.transit_status").isin("OK", "NO_ROUTE")
    updates = {
        **{
            name: when(is_renewed, col(f"_new.{name}")).otherwise(col(name))
            for name in transit_columns
        },
        **{
            coord: when(has_moved, col(f"_new.{coord}")).otherwise(col(coord))
            for coord in ("lat", "lon")
        },
        "geocode_tier": when(is_geocoded, "exact")
        .when(has_moved, "none")
        .otherwise(col("geocode_tier")),
        "commute": when(is_renewed, "renewed")
        .when(has_moved, "stale")
        .otherwise("kept"),
    }
    return (
        listings.join(new_values, "url", "left")
        .withColumns(updates)
        .drop("_new", "moved")
    )
