"""Parse numbers and lists from the display strings used by the site and the sheets."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    lit,
    regexp_extract,
    replace,
    size,
    split,
    transform,
    translate,
    trim,
    when,
)

from leasetrail.schemas import MONEY_TYPE
from leasetrail.settings import NOTHING_INCLUDED


def rent(price: Column) -> Column:
    """Parse the first amount in a price string (the lower bound of a range); null if missing or on overflow."""
    amount = regexp_extract(price, r"[0-9][0-9,]*(?:\.[0-9]{1,2})?", 0)
    return replace(amount, lit(",")).try_cast(MONEY_TYPE)


def parse_sqft_range(sqft: Column) -> tuple[Column, Column]:
    """Parse "850", "700-799", "900+" or "< 700" into (min, max) square feet; a missing bound is null."""
    text = translate(sqft, ", ", "")
    min_sqft = _extract_int(text, r"([0-9]{1,6})(?:\+|-[0-9]{1,6})?")
    max_sqft = _extract_int(text, r"(?:<|[0-9]{1,6}-)?([0-9]{1,6})")
    is_valid_range = coalesce(min_sqft <= max_sqft, lit(True))
    return when(is_valid_range, min_sqft), when(is_valid_range, max_sqft)


def parse_duration_minutes(cell: Column) -> Column:
    """Convert an hours.minutes cell such as "1.05" to minutes; null for placeholders and any other format."""
    return _extract_int(cell, r"([0-9]{1,6})\.[0-5][0-9]") * 60 + _extract_int(
        cell, r"[0-9]{1,6}\.([0-5][0-9])"
    )


def parse_whole_number(cell: Column) -> Column:
    """Parse a digits-only cell as an integer; null otherwise."""
    return _extract_int(cell, "([0-9]{1,9})")


def parse_included_items(included: Column) -> Column:
    """Split a comma-separated "included" string into an array, preserving order; empty for null or the placeholder."""
    text = when(included != NOTHING_INCLUDED, included).otherwise("")
    return array_remove(transform(split(text, ","), lambda item: trim(item)), "")


def format_included_items(items: Column) -> Column:
    """Format items for the sheets as a comma-separated string, or the placeholder if there are none."""
    return when(size(items) > 0, array_join(items, ", ")).otherwise(NOTHING_INCLUDED)


def _extract_int(text: Column, full_match_pattern: str) -> Column:
    return regexp_extract(text, rf"\A{full_match_pattern}\z", 1).try_cast("int")
