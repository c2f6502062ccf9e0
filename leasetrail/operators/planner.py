"""Validate raw trip planner responses and select the two best trips from each.

Each response is a single JSON document, so all processing is row-level and needs no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    exists,
    flatten,
    get,
    lit,
    parse_json,
    posexplode,
    schema_of_variant,
    size,
    struct,
    transform,
    try_variant_get,
    when,
)

from leasetrail.functions import trips
from leasetrail.functions.binding import bind_once, with_bound_column
from leasetrail.functions.web import allow_duplicate_json_keys, parse_json_body
from leasetrail.schemas import TRANSIT_CELLS
from leasetrail.settings import GEOCODE_FAIL, MISSING, NO_ROUTE

_RESPONSE_SCHEMA = "struct<errors:variant,data:variant>"
_DATA_SCHEMA = (
    "struct<plan:struct<itineraries:array<struct<duration:variant,legs:variant>>>>"
)
_LEGS_SCHEMA = "array<struct<mode:variant,startTime:variant,endTime:variant,route:struct<shortName:string,longName:string>>>"


def parse_answers(responses: DataFrame) -> DataFrame:
    """Add `transit_status` (OK, NO_ROUTE or ERROR), its `reason` and, for OK responses, the typed `itineraries`.

    One malformed itinerary or leg invalidates the whole response, since frequencies are computed across all of them.
    """
    allow_duplicate_json_keys(responses.sparkSession)
    parsed = with_bound_column(
        responses,
        "_answer",
        bind_once(parse_json_body(col("body"), _RESPONSE_SCHEMA), _parse_response),
    )
    reason = col("_answer.reason")
    status = (
        when(reason == "ok", "OK")
        .when(reason == "no_itineraries", "NO_ROUTE")
        .otherwise("ERROR")
    )
    itineraries = when(reason == "ok", col("_answer.itineraries"))
    return parsed.withColumns(
        {"transit_status": status, "reason": reason, "itineraries": itineraries}
    ).drop("_answer")


def flatten_legs(parsed_responses: DataFrame, keys: list[str]) -> DataFrame:
    """Explode parsed responses into one row per leg, matching the trip archive schema."""
    itineraries = parsed_responses.select(
        *keys, posexplode("itineraries").alias("itin_pos", "itinerary")
    )
    legs = itineraries.select("*", posexplode("itinerary.legs").alias("leg_pos", "leg"))
    end_ms = _get_typed_value(col("leg.end"), "bigint").alias("end_ms")
    leg_columns = [
        "leg.leg_mode",
        "leg.start_ms",
        end_ms,
        "leg.short_name",
        "leg.long_name",
    ]
    return legs.select(
        *keys, "itin_pos", "leg_pos", "itinerary.duration_sec", *leg_columns
    )


def select_best_trips(parsed_responses: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys, `transit_status` and the eight transit columns for the fewest-transfer and shortest trips."""
    options = transform("itineraries", _summarize_itinerary)
    is_ok = col("transit_status") == "OK"
    formatted = with_bound_column(
        parsed_responses, "_cells", when(is_ok, bind_once(options, _format_best_trips))
    )
    transit_columns = {
        name: get("_cells", index) for index, name in enumerate(TRANSIT_CELLS)
    }
    return fill_transit_placeholders(formatted.withColumns(transit_columns)).select(
        *keys, "transit_status", *TRANSIT_CELLS
    )


def fill_transit_placeholders(df: DataFrame) -> DataFrame:
    """Fill null transit columns with the placeholder text that the sheets show for the row's `transit_status`."""
    status = col("transit_status")
    duration_placeholder = (
        when(status == "NO_ROUTE", NO_ROUTE)
        .when(status == "GEOCODE_FAIL", GEOCODE_FAIL)
        .otherwise(MISSING)
    )
    placeholders = {
        name: duration_placeholder if name.endswith("_duration") else lit(MISSING)
        for name in TRANSIT_CELLS
    }
    return df.withColumns(
        {
            name: coalesce(name, placeholder)
            for name, placeholder in placeholders.items()
        }
    )


def _parse_response(answer: Column) -> Column:
    """Parse a response into a struct of its typed `itineraries` and the first matching validation `reason`."""

    def validate(data: Column, itineraries: Column) -> Column:
        reason = (
            when(answer.isNull(), "unparseable")
            .when(answer["errors"].isNotNull(), "errors_key")
            .when(answer["data"].isNotNull() & data.isNull(), "bad_data")
            .when(itineraries.isNull() | (size(itineraries) == 0), "no_itineraries")
            .when(
                exists(
                    itineraries,
                    lambda it: it["duration_sec"].isNull() | it["legs"].isNull(),
                ),
                "bad_itinerary",
            )
            .when(
                exists(itineraries, lambda it: exists(it["legs"], _is_malformed_leg)),
                "bad_leg",
            )
            .otherwise("ok")
        )
        return struct(reason.alias("reason"), itineraries.alias("itineraries"))

    def parse_data(data: Column) -> Column:
        return bind_once(
            transform(data["plan"]["itineraries"], _parse_itinerary),
            lambda parsed: validate(data, parsed),
        )

    return bind_once(try_variant_get(answer["data"], "$", _DATA_SCHEMA), parse_data)


def _parse_itinerary(itinerary: Column) -> Column:
    """Parse an itinerary. Malformed fields become null, while missing `legs` default to an empty array."""
    legs = try_variant_get(
        coalesce(itinerary["legs"], parse_json(lit("[]"))), "$", _LEGS_SCHEMA
    )
    duration = _get_typed_value(itinerary["duration"], "bigint")
    return struct(
        duration.alias("duration_sec"), transform(legs, _parse_leg).alias("legs")
    )


def _parse_leg(leg: Column) -> Column:
    return struct(
        _get_typed_value(leg["mode"], "string").alias("leg_mode"),
        _get_typed_value(leg["startTime"], "bigint").alias("start_ms"),
        leg["startTime"].isNotNull().alias("has_start"),
        leg["endTime"].alias("end"),
        leg["route"]["shortName"].alias("short_name"),
        leg["route"]["longName"].alias("long_name"),
    )


def _is_malformed_leg(leg: Column) -> Column:
    has_invalid_start = (
        leg["has_start"] & leg["start_ms"].isNull() & trips.is_transit(leg["leg_mode"])
    )
    return leg["leg_mode"].isNull() | has_invalid_start


def _get_typed_value(variant: Column, data_type: str) -> Column:
    """Return the variant's value if it is exactly `data_type`, else null, so "60" and 60.5 are not coerced to integers."""
    return when(
        schema_of_variant(variant) == data_type.upper(),
        try_variant_get(variant, "$", data_type),
    )


def _summarize_itinerary(itinerary: Column, position: Column) -> Column:
    """Build the struct used to rank and format an itinerary: `duration`, `transfers`, `position` and transit `rides`."""

    def build_ride(leg: Column) -> Column:
        route = trips.route_name(leg["short_name"], leg["long_name"], leg["leg_mode"])
        return struct(
            route.alias("route"),
            trips.departure_epoch_seconds(leg["start_ms"]).alias("departure"),
        )

    def build_option(rides: Column) -> Column:
        duration = itinerary["duration_sec"].alias("duration")
        transfers = trips.transfers(size(rides))
        return struct(
            duration,
            transfers.alias("transfers"),
            position.alias("position"),
            rides.alias("rides"),
        )

    return bind_once(
        transform(
            F.filter(itinerary["legs"], lambda leg: trips.is_transit(leg["leg_mode"])),
            build_ride,
        ),
        build_option,
    )


def _format_best_trips(options: Column) -> Column:
    """Return the eight transit values as an array. A route's frequency uses its departures across all itineraries."""

    def format_frequency(route: Column) -> Column:
        rides = F.filter(flatten(options["rides"]), lambda ride: ride["route"] == route)
        departures = array_distinct(rides["departure"])
        headway = bind_once(
            departures,
            lambda times: trips.headway_minutes(
                array_min(times), array_max(times), size(times)
            ),
        )
        return trips.format_headway(headway)

    def format_option(option: Column) -> Column:
        routes = option["rides"]["route"]
        return array(
            trips.duration_text(option["duration"]),
            option["transfers"].cast("string"),
            trips.format_routes(routes),
            bind_once(transform(routes, format_frequency), trips.frequency_text),
        )

    def min_by(*sort_fields: str) -> Column:
        sort_keys = transform(
            options,
            lambda option: struct(
                *(option[c].alias(c) for c in (*sort_fields, "position"))
            ),
        )
        return get(options, array_min(sort_keys)["position"])

    return flatten(
        transform(
            array(min_by("transfers", "duration"), min_by("duration", "transfers")),
            format_option,
        )
    )
