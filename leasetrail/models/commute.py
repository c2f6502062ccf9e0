"""Estimate commute times for unrouted listings from their distance to the destination and from nearby listings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, log1p, struct, when, zeroifnull

from leasetrail.functions.geo import distance_m
from leasetrail.models.place_regression import (
    add_cross_fitted_estimates,
    with_missing_flag,
)
from leasetrail.models.rent import normalize_code

# Greater distances to the destination are treated as geocoding errors, and the estimate falls back on the neighbourhood.
MAX_PLAUSIBLE_KM = 300
CELLS_PER_DEGREE = 50


def estimate_commutes(
    listings: DataFrame, destination: tuple[float, float] | None
) -> DataFrame:
    """Add `estimate`, the out-of-fold prediction of `commute_sec` for each listing."""
    lat, lon = col("lat"), col("lon")
    dest_lat, dest_lon = (
        lit(value).cast("double") for value in destination or (None, None)
    )
    distance_km = distance_m(lat, lon, dest_lat, dest_lon) / 1000
    log_km = when(distance_km <= MAX_PLAUSIBLE_KM, log1p(distance_km))
    grid_cell = struct(floor(lat * CELLS_PER_DEGREE), floor(lon * CELLS_PER_DEGREE))
    features = [*with_missing_flag(log_km), zeroifnull(log_km * log_km)]
    return add_cross_fitted_estimates(
        listings,
        col("commute_sec"),
        features,
        [normalize_code("area"), grid_cell, normalize_code("neighbourhood")],
    )
