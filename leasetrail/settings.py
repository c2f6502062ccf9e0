"""Settings for the crawled site, the configured search and trip planning requests."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

SITE_URL = "https://rentals.example"
SEARCH_URL = f"{SITE_URL}/listings"
LISTING_LINK_MARKER = "/listings/RNT-"
PAGE_SIZE = 100

MAIN_DESTINATION = "main"
TRIP_TIME = "08:30:00"
MAX_ITINERARIES = 10

# Placeholder values shown in the Live and Lost sheets.
MISSING = "N/A"
NOTHING_INCLUDED = "None listed"
NO_ROUTE = "No Route"
GEOCODE_FAIL = "Geocode Fail"
TRANSIT_FAIL = "Transit Fail"
WALK_ONLY = "Walk Only"
SINGLE_TRIP = "Single Trip"
LOST_REMARK = "No longer found in current search"


@dataclass(frozen=True)
class SearchSpec:
    """Filters on listing index columns: inclusive ranges (None means unbounded on that side) and allowed values."""

    bounds: Mapping[str, tuple[float | None, float | None]] = field(
        default_factory=dict
    )
    allowed: Mapping[str, Sequence[str | int]] = field(default_factory=dict)


# The search monitored by default: bounding box, rent range and property filters.
CONFIGURED_SEARCH = SearchSpec(
    bounds={
        "lat": (43.509984771114674, 44.3211647695919),
        "lon": (-80.16184227185687, -77.96457664685687),
        "price": (1750, 2500),
    },
    allowed={
        "listing_class": ("FREE", "CONDO"),
        "availability": ("A",),
        "sale_or_rent": ("RENT",),
        "area": ("Toronto",),
        "bedrooms": (2, 3, 4),
        "bathrooms": (2, 3),
        "laundry": ("Ensuite",),
    },
)
