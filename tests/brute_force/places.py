"""Reference implementations of the search, building and graph jobs, using full scans and pairwise comparisons."""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable
from decimal import Decimal
from itertools import pairwise
from statistics import median
from urllib.parse import quote_plus

from tests.brute_force import group_by, newest, runs
from tests.brute_force.pages import address_parts


def has_valid_coordinates(lat: float | None, lon: float | None) -> bool:
    return (
        None not in (lat, lon)
        and abs(lat) <= 90
        and abs(lon) <= 180
        and (lat, lon) != (0, 0)
    )


def great_circle_distance_m(
    start: tuple[float, float], end: tuple[float, float]
) -> float:
    """Return the great-circle distance in metres, computed from the chord length between the two points."""
    endpoints = [map(math.radians, position) for position in (start, end)]
    chord = math.dist(
        *(
            (math.cos(y) * math.cos(x), math.cos(y) * math.sin(x), math.sin(y))
            for y, x in endpoints
        )
    )
    return 2 * 6_371_000 * math.asin(min(chord / 2, 1))


def find_components(nodes: Iterable, is_adjacent: Callable[..., bool]) -> list[list]:
    remaining, components = list(nodes), []
    while remaining:
        members = [remaining.pop()]
        for node in members:
            by_adjacency = group_by(
                remaining, lambda other: bool(is_adjacent(node, other))
            )
            members += by_adjacency.get(True, [])
            remaining = by_adjacency.get(False, [])
        components.append(members)
    return components


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for source_char in source:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[i + 1] + 1,
                    prev_costs[i] + (source_char != target_char),
                )
            )
    return costs[-1]


def matches_search(listing: dict, criterion: dict) -> bool:
    equality_filters = {
        "class": "listing_class",
        "saleOrRent": "sale_or_rent",
        "laundryAccess": "laundry",
    }
    equality_filters |= {
        name: name for name in ("area", "availability", "bedrooms", "bathrooms")
    }
    range_filters = {
        "latitude": ("lat", float),
        "longitude": ("lon", float),
        "price": ("price", Decimal),
    }
    values = [value for value in criterion["vals"] or [] if value is not None]
    if criterion["param"] in equality_filters and values:
        actual = listing[equality_filters[criterion["param"]]]
        return actual is not None and str(actual) in values
    if criterion["param"] in range_filters:
        column, cast = range_filters[criterion["param"]]
        bounds = [
            (value[0], cast(value[2:]))
            for value in values
            if re.fullmatch(r"[<>]=-?[0-9]+(\.[0-9]+)?", value)
        ]
        actual = listing[column]
        return all(
            actual is not None and (actual >= bound if op == ">" else actual <= bound)
            for op, bound in bounds
        )
    return True


def saved_search_counts(tables: dict) -> list[dict]:
    rows = []
    for search in tables["saved_searches"]:
        criteria = [criterion for criterion in search["params"] if criterion]
        matches = [
            listing
            for listing in tables["listing_attrs"]
            if all(matches_search(listing, c) for c in criteria)
        ]
        price, url = min(
            ((m["price"], m["url"]) for m in matches if m["price"] is not None),
            default=(None, None),
        )
        stats = {"match_count": len(matches), "min_price": price, "cheapest_url": url}
        rows.append({"search_id": search["search_id"], **stats})
    return rows


def search_url_manifest(tables: dict) -> list[dict]:
    captures = group_by(tables["search_pages"], lambda capture: capture["search_id"])
    rows = []
    for search in tables["saved_searches"]:
        params = [
            (entry["param"], entry["vals"] or []) for entry in search["params"] if entry
        ]
        params += [] if "$skip" in dict(params) else [("$skip", [])]
        max_skip = max(
            [
                0,
                *(
                    capture["page_skip"]
                    for capture in captures.get(search["search_id"], [])
                ),
            ]
        )
        for skip in range(0, max_skip + 1, 100):
            pairs = [
                (name, v)
                for name, values in params
                for v in ([str(skip)] if name == "$skip" else values)
            ]
            query = "&".join(
                "=".join(map(quote_plus, pair)) for pair in pairs if None not in pair
            )
            request_url = f"https://rentals.example/listings?{query}"
            rows.append(
                {
                    "search_id": search["search_id"],
                    "page_skip": skip,
                    "request_url": request_url,
                }
            )
    return rows


def cleaned_listings(tables: dict) -> list[dict]:
    with_address = [
        listing
        for listing in tables["listing_attrs"]
        if listing["raw_address"] is not None
    ]
    return [
        {**listing, **address_parts(listing["raw_address"])} for listing in with_address
    ]


def geocode_request_queue(tables: dict) -> list[dict]:
    lookups = group_by(tables["geocode_responses"], lambda lookup: lookup["address"])
    rows = []
    for address, listing_count in Counter(
        listing["address"] for listing in cleaned_listings(tables)
    ).items():
        attempts = lookups.get(address, [])
        is_resolved = any(
            runs.hit(a)
            or (a["http_status"] == 200 and runs.try_parse_json(a["body"]) == [])
            for a in attempts
        )
        if address not in ("", "N/A") and not is_resolved:
            attempt_count = len({a["lookup_id"] for a in attempts})
            last_ts = max((a["fetched_ts"] for a in attempts), default=None)
            counts = {"listing_count": listing_count, "attempt_count": attempt_count}
            rows.append({"address": address, **counts, "last_tried_ts": last_ts})
    return rows


def geocode_pin_check(tables: dict) -> list[dict]:
    coordinates = runs.coordinates_by_address(tables)
    rows = []
    for listing in cleaned_listings(tables):
        pin = (listing["lat"], listing["lon"])
        geocode = coordinates.get(listing["address"], (None, None))
        if (
            has_valid_coordinates(*pin)
            and has_valid_coordinates(*geocode)
            and (distance := great_circle_distance_m(pin, geocode)) > 1000
        ):
            mismatch = {
                "geocode_lat": geocode[0],
                "geocode_lon": geocode[1],
                "distance_m": distance,
            }
            rows.append(
                {"url": listing["url"], "address": listing["address"], **mismatch}
            )
    return rows


def geocode_fuzzy_match(tables: dict) -> list[dict]:
    def get_house_number(address: str) -> str:
        return re.match("[0-9]*", address)[0]

    coordinates = runs.coordinates_by_address(tables)
    rows = []
    by_house_number = group_by(filter(get_house_number, coordinates), get_house_number)
    for address in {
        row["address"] for row in tables["live_listings"] + tables["lost_listings"]
    } - {None, *coordinates}:
        candidates = by_house_number.get(get_house_number(address), [])
        distances = [
            (edit_distance(address.lower(), candidate.lower()), candidate)
            for candidate in candidates
        ]
        edits, match = min(distances, default=(math.inf, None))
        if edits <= 2:
            lat, lon = coordinates[match]
            rows.append(
                {
                    "address": address,
                    "matched_address": match,
                    "edit_distance": edits,
                    "lat": lat,
                    "lon": lon,
                }
            )
    return rows


def building_turnover(tables: dict) -> list[dict]:
    finished_runs = {
        run["run_ts"] for run in tables["crawl_runs"] if run["finished_ts"]
    }
    deduped = newest(
        tables["sightings"],
        "sighting_id",
        lambda sighting: (sighting["url"], sighting["run_ts"]),
    )
    valid = [
        s
        for s in deduped.values()
        if s["run_ts"] in finished_runs and None not in (s["url"], s["raw_address"])
    ]
    by_building = group_by(
        ({**s, **address_parts(s["raw_address"])} for s in valid),
        lambda s: s["address"].lower(),
    )
    rows = []
    for building in filter(re.compile("[0-9]").search, by_building):
        counts_by_run = Counter(
            sighting["run_ts"] for sighting in by_building[building]
        )
        peak_run_ts = max(sorted(counts_by_run), key=counts_by_run.get)
        rows.append(
            {
                "building": building,
                "listing_count": len(
                    {sighting["url"] for sighting in by_building[building]}
                ),
                "unit_count": len(
                    {
                        sighting["unit_details"].lower()
                        for sighting in by_building[building]
                    }
                ),
                "peak_live": counts_by_run[peak_run_ts],
                "peak_run_ts": peak_run_ts,
                "live_count": counts_by_run[max(finished_runs)],
            }
        )
    return rows


def same_property_clusters(tables: dict) -> list[dict]:
    def is_same_property(left: dict, right: dict) -> bool:
        if left["address"].lower() == right["address"].lower() and re.search(
            "[0-9]", left["address"]
        ):
            return True
        fields_match = all(
            left[name] == right[name] for name in ("lat", "lon", "bedrooms")
        )
        return (
            fields_match
            and left["bedrooms"] is not None
            and has_valid_coordinates(left["lat"], left["lon"])
        )

    clusters = [
        [listing]
        for listing in tables["listing_attrs"]
        if listing["raw_address"] is None
    ]
    for unit_listings in group_by(
        cleaned_listings(tables), lambda listing: listing["unit_details"].lower()
    ).values():
        clusters += find_components(unit_listings, is_same_property)
    return [
        {
            "url": listing["url"],
            "cluster_url": min(member["url"] for member in cluster),
            "cluster_size": len(cluster),
        }
        for cluster in clusters
        for listing in cluster
    ]


def rental_hotspots(tables: dict) -> list[dict]:
    rentals = [
        r
        for r in tables["listing_attrs"]
        if r["sale_or_rent"] == "RENT" and (r["price"] or 0) > 0
    ]
    geolocated = [
        rental
        for rental in rentals
        if has_valid_coordinates(rental["lat"], rental["lon"])
    ]
    cells = group_by(
        geolocated,
        lambda rental: (
            math.floor(rental["lat"] * 500),
            math.floor(rental["lon"] * 500),
        ),
    )
    rows = []
    for hotspot in find_components(
        (cell for cell in cells if len(cells[cell]) >= 3),
        lambda a, b: math.dist(a, b) < 2,
    ):
        prices = [rental["price"] for cell in hotspot for rental in cells[cell]]
        stats = {
            "cell_count": len(hotspot),
            "listing_count": len(prices),
            "median_rent": float(median(prices)),
        }
        rows.append({"cell_row": min(hotspot)[0], "cell_col": min(hotspot)[1], **stats})
    return rows


def route_hops_to_subway(tables: dict) -> list[dict]:
    transit_legs = [
        leg
        for leg in tables["trip_legs"]
        if leg["leg_mode"] not in ("WALK", "BICYCLE", "CAR")
    ]
    route_legs = [
        {**leg, "route": leg["short_name"] or leg["long_name"] or leg["leg_mode"]}
        for leg in transit_legs
    ]
    edges = set()
    for trip in group_by(
        route_legs,
        lambda leg: (leg["url"], leg["dest_code"], leg["run_ts"], leg["itin_pos"]),
    ).values():
        ordered_routes = [
            route
            for _, route in sorted({(leg["leg_pos"], leg["route"]) for leg in trip})
        ]
        edges |= {*pairwise(ordered_routes), *pairwise(reversed(ordered_routes))}
    routes = {leg["route"] for leg in route_legs}
    nearest = {
        leg["route"]: (0, leg["route"])
        for leg in route_legs
        if leg["leg_mode"] == "SUBWAY"
    }
    for _ in routes:
        for src, dst in edges:
            if src in nearest:
                candidate = (nearest[src][0] + 1, nearest[src][1])
                nearest[dst] = min(nearest.get(dst, candidate), candidate)
    return [
        dict(
            zip(
                ("route", "hops", "subway_route"),
                (route, *nearest.get(route, (None, None))),
            )
        )
        for route in routes
    ]
