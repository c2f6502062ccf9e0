"""Date and time arithmetic on timezone-naive timestamps, independent of the session time zone."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    floor,
    lit,
    split,
    substring_index,
    to_date,
    trunc,
    unix_date,
)

from leasetrail.schemas import TIMESTAMP_TYPE

EPOCH = datetime(1970, 1, 1)


def timestamp(value: datetime | None) -> Column:
    """Build a timezone-naive timestamp literal; `lit` alone would interpret the value in the system time zone."""
    return lit(value and value.isoformat()).cast(TIMESTAMP_TYPE)


def timestamp_array(values: Iterable[datetime]) -> Column:
    """Build an array of timezone-naive timestamp literals."""
    return array_remove(split(lit(",".join(map(str, values))), ","), "").cast(
        f"array<{TIMESTAMP_TYPE}>"
    )


def format_timestamp(ts: Column) -> Column:
    """Format a timestamp as "yyyy-MM-dd HH:mm:ss", truncating fractional seconds."""
    return substring_index(ts.cast("string"), ".", 1)


def week_start(ts: Column | str) -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(to_date(ts), "week")


def month_start(ts: Column | str) -> Column:
    return trunc(to_date(ts), "month")


def epoch_days(ts: Column | str) -> Column:
    """Return the number of calendar days since 1970-01-01."""
    return unix_date(to_date(ts))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return floor((end - start).cast("decimal(20,6)")).cast("bigint")


def epoch_seconds(ts: Column) -> Column:
    return seconds_between(timestamp(EPOCH), ts)
