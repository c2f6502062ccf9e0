"""Enrich listings with coordinates and commutes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from leasetrail.operators import geocoding, planner
from leasetrail.schemas import TRANSIT_CELLS
from leasetrail.settings import (
    GEOCODE_FAIL,
    MAIN_DESTINATION,
    MAX_ITINERARIES,
    MISSING,
    TRANSIT_FAIL,
    TRIP_TIME,
)
from leasetrail.toolkit.keyed import join_lookup, latest, sift


def enrich_listings(
    listings: DataFrame,
    places: DataFrame,
    plan_responses: DataFrame,
    plan_keys: Sequence[str] = ("url",),
    destination: str = MAIN_DESTINATION,
) -> DataFrame:
    """Add `lat`, `lon`, `transit_status` and the eight transit columns without dropping or duplicating listings.

    Coordinates come from `places` (a gazetteer or the geocode cache). Trips come from the latest planner response that
    matches the listing on `plan_keys`. A listing without coordinates gets GEOCODE_FAIL even if it has plans, and a
    geocoded listing without a response gets ERROR. Responses are prefiltered on those keys before parsing.
    """
    trips = get_latest_trips(plan_responses, listings, plan_keys, destination)
    return join_trips(geocoding.geocode_exact(listings, places), trips, plan_keys)


def get_latest_trips(
    plan_responses: DataFrame,
    listings: DataFrame,
    keys: Sequence[str],
    destination: str = MAIN_DESTINATION,
) -> DataFrame:
    """Return the `plan_id`, status and transit columns of the latest response per listing key. `sift` may keep extra keys."""
    plans = get_plans_for_listings(plan_responses, listings, keys, destination)
    return latest(planner.select_best_trips(plans, [*keys, "plan_id"]), keys, "plan_id")


def join_trips(geocoded: DataFrame, trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join `transit_status` and the transit columns from `get_latest_trips` onto the output of `geocode_exact`."""
    is_geocoded = col("lat").isNotNull()
    status = when(is_geocoded, coalesce("transit_status", lit("ERROR"))).otherwise(
        "GEOCODE_FAIL"
    )
    transit_columns = {name: when(is_geocoded, col(name)) for name in TRANSIT_CELLS}
    enriched = join_lookup(geocoded, trips, keys).withColumns(
        {"transit_status": status, **transit_columns}
    )
    return planner.fill_transit_placeholders(enriched).select(
        *geocoded.columns, "transit_status", *TRANSIT_CELLS
    )


def get_plans_for_listings(
    plan_responses: DataFrame,
    listings: DataFrame,
    keys: Sequence[str] = ("url",),
    destination: str = MAIN_DESTINATION,
) -> DataFrame:
    """Return the parsed planner responses for trips from `listings` to `destination`. `sift` may keep extra rows."""
    plans = plan_responses.filter(col("dest_code") == destination)
    return planner.parse_answers(sift(plans, listings, keys))


def repair_commutes(geocoded: DataFrame, plan_responses: DataFrame) -> DataFrame:
    """Backfill trips for geocoded listings whose enrichment failed, using their latest usable plan from any run.

    Adds `outcome`, which is kept (enrichment had not failed), unlocated, repaired or needs_plan, and `is_retry`, which
    is true if the planner has already been queried for a failed listing.
    """
    has_failed = coalesce("shortest_duration", lit(MISSING)).isin(
        MISSING, GEOCODE_FAIL, TRANSIT_FAIL
    )
    transit_columns = ["transit_status", *TRANSIT_CELLS]
    is_geocoded = col("lat").isNotNull()
    responses = get_plans_for_listings(
        plan_responses, geocoded.filter(has_failed & is_geocoded)
    )
    trips = planner.select_best_trips(responses, ["url", "plan_id"])
    usable_id = when(col("transit_status") != "ERROR", col("plan_id"))
    plans = trips.groupBy("url").agg(
        max_by(struct(*transit_columns), usable_id).alias("plan"),
        lit(True).alias("is_retry"),
    )
    outcome_if_geocoded = when(col("plan").isNotNull(), "repaired").otherwise(
        "needs_plan"
    )
    with_plans = geocoded.join(plans, "url", "left").fillna(False, "is_retry")
    outcome = (
        when(~has_failed, "kept")
        .when(is_geocoded, outcome_if_geocoded)
        .otherwise("unlocated")
    )
    replacements = {
        c: coalesce(f"plan.{c}", lit("ERROR" if c == "transit_status" else MISSING))
        for c in transit_columns
    }
    updates = {
        c: when(has_failed & is_geocoded, replacements[c]).otherwise(col(c))
        for c in transit_columns
    }
    is_retry = has_failed & is_geocoded & col("is_retry")
    return with_plans.withColumns(
        {"outcome": outcome, "is_retry": is_retry, **updates}
    ).drop("plan")


def build_trip_request(destinations: DataFrame, trip_date: Column) -> list[Column]:
    """Build the planner request columns for a trip from `lat`/`lon` to the main destination. Unknown values are null."""
    destination = destinations.filter(col("dest_code") == MAIN_DESTINATION).first()
    return [
        *(col(axis).alias(f"from_{axis}") for axis in ("lat", "lon")),
        *(
            lit(destination and destination[axis]).cast("double").alias(f"to_{axis}")
            for axis in ("lat", "lon")
        ),
        trip_date.alias("trip_date"),
        lit(TRIP_TIME).alias("trip_time"),
        lit(MAX_ITINERARIES).alias("max_itineraries"),
    ]
