"""Column expressions for trip routes, transfers and headways, and their display formats in the sheets."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    bround,
    call_function,
    coalesce,
    concat,
    floor,
    greatest,
    lit,
    lpad,
    pmod,
    size,
    try_divide,
    when,
)

from leasetrail.settings import MISSING, SINGLE_TRIP, WALK_ONLY

# Non-transit leg modes.
STREET_MODES = ("WALK", "BICYCLE", "CAR")


def is_transit(mode: Column) -> Column:
    return ~mode.isin(*STREET_MODES)


def route_name(short_name: Column, long_name: Column, mode: Column) -> Column:
    """Return the first name that is neither null nor empty, falling back to the mode."""
    return (
        when(short_name != "", short_name)
        .when(long_name != "", long_name)
        .otherwise(mode)
    )


def millis_to_seconds(milliseconds: Column) -> Column:
    return _floor_divide(milliseconds, 1000)


def departure_epoch_seconds(start_ms: Column) -> Column:
    """Return a leg's departure time in epoch seconds, defaulting to 0 if the start time is null."""
    return millis_to_seconds(coalesce(start_ms, lit(0)))


def transfers(transit_leg_count: Column) -> Column:
    return greatest(transit_leg_count - 1, lit(0))


def headway_minutes(
    first_departure: Column, last_departure: Column, departure_count: Column
) -> Column:
    """Compute the mean minutes between distinct departures, rounded half to even; null for a single departure.

    Consecutive gaps sum to last minus first, so the departures do not need to be sorted.
    """
    return bround(
        try_divide(last_departure - first_departure, (departure_count - 1) * 60)
    ).cast("bigint")


def format_headway(minutes: Column) -> Column:
    return coalesce(
        concat(lit("~"), minutes.cast("string"), lit("m")), lit(SINGLE_TRIP)
    )


def duration_text(seconds: Column) -> Column:
    """Format seconds as hours.minutes with two-digit minutes, both rounded down: 3665 becomes "1.01"."""
    minutes = floor(pmod(seconds, lit(3600)) / 60)
    return concat(
        _floor_divide(seconds, 3600).cast("string"),
        lit("."),
        lpad(minutes.cast("string"), 2, "0"),
    )


def format_routes(routes: Column) -> Column:
    return _format_list(routes, WALK_ONLY)


def frequency_text(headway_texts: Column) -> Column:
    return _format_list(headway_texts, MISSING)


def _floor_divide(dividend: Column, divisor: int) -> Column:
    """Floor-divide a bigint exactly. Double division loses precision, and Spark's `div` alone rounds towards zero."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def _format_list(values: Column, default: str) -> Column:
    """Format multiple values as "[a, b]" and a single value without brackets; return `default` if there are none."""
    joined = array_join(values, ", ")
    count = size(values)
    return (
        when(count > 1, concat(lit("["), joined, lit("]")))
        .when(count == 1, joined)
        .otherwise(default)
    )
