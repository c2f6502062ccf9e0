"""Estimate the fair rent of a home from its size, type and location."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trim, upper

from leasetrail.models.place_regression import (
    clamp,
    add_cross_fitted_estimates,
    with_missing_flag,
)

# Rents that differ from the median by more than this factor are outliers, e.g. $1 placeholders or an extra digit.
GROSS_ERROR_FACTOR = 4
MAX_ROOMS = 8


def estimate_fair_rents(
    listings: DataFrame, rent: Column, extra_features: Sequence[Column] = ()
) -> DataFrame:
    """Add `estimate`, each listing's cross-fitted rent prediction based on the other listings."""
    locations = [normalize_code("area"), normalize_code("neighbourhood")]
    return add_cross_fitted_estimates(
        listings,
        rent,
        [*build_home_features(), *extra_features],
        locations,
        GROSS_ERROR_FACTOR,
    )


def build_home_features() -> list[Column]:
    """Return non-null feature columns for home size and type."""
    room_features = [
        feature
        for c in ("bedrooms", "bathrooms")
        for feature in with_missing_flag(clamp(col(c), 0, MAX_ROOMS))
    ]
    categories = [
        ("listing_class", "CONDO"),
        ("listing_class", "FREE"),
        ("laundry", "ENSUITE"),
    ]
    return [
        *room_features,
        *(normalize_code(column).eqNullSafe(value) for column, value in categories),
    ]


def normalize_code(column: str) -> Column:
    """Trim and uppercase a code column from the listing index."""
    return upper(trim(column))
