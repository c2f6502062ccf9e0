"""Reference implementations of geocoder and planner response parsing, and of per-run Live and Lost state updates."""

import json
import math
from fractions import Fraction
from itertools import pairwise
from statistics import mean

from leasetrail.schemas import LOSS_FIELDS, SHEET_FIELDS, TRANSIT_CELLS
from tests.brute_force import group_by, newest, pages, select_fields


def try_parse_json(body: str | None) -> object:
    try:
        return json.loads(body or "")
    except ValueError:
        return None


def member(value: object, *path: str) -> object:
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def hit(lookup: dict) -> tuple[float, float] | None:
    try:
        position = tuple(
            float(str(try_parse_json(lookup["body"])[0][axis]))
            for axis in ("lat", "lon")
        )
    except (LookupError, TypeError, ValueError):
        return None
    return (
        position
        if lookup["http_status"] == 200 and all(map(math.isfinite, position))
        else None
    )


def coordinates_by_address(tables: dict) -> dict[str, tuple[float, float]]:
    latest_hits = newest(
        filter(hit, tables["geocode_responses"]),
        "lookup_id",
        lambda lookup: lookup["address"],
    )
    return {address: hit(lookup) for address, lookup in latest_hits.items()}


def empty_transit_fields(status: str, duration: str = "N/A") -> dict:
    return {
        "transit_status": status,
        **{name: duration if "duration" in name else "N/A" for name in TRANSIT_CELLS},
    }


def is_ride(leg: object) -> bool:
    return member(leg, "mode") not in ("WALK", "BICYCLE", "CAR")


def get_route_name(leg: dict) -> str:
    return next(
        filter(
            None, (member(leg, "route", name) for name in ("shortName", "longName"))
        ),
        leg["mode"],
    )


def is_sound(option: object) -> bool:
    if (
        type(member(option, "duration")) is not int
        or type(legs := option.get("legs", [])) is not list
    ):
        return False
    has_valid_modes = all(type(member(leg, "mode")) is str for leg in legs)
    return has_valid_modes and all(
        type(leg.get("startTime", 0)) is int for leg in filter(is_ride, legs)
    )


def parse_transit_fields(body: str | None) -> dict:
    response = try_parse_json(body)
    if (
        not isinstance(response, dict)
        or "errors" in response
        or not isinstance(response.get("data", {}), dict)
    ):
        return empty_transit_fields("ERROR")
    options = member(response, "data", "plan", "itineraries")
    if not isinstance(options, list) or not options:
        return empty_transit_fields("NO_ROUTE", "No Route")
    if not all(map(is_sound, options)):
        return empty_transit_fields("ERROR")
    return select_best_trips(options)


def select_best_trips(options: list[dict]) -> dict:
    transit_legs = [
        (position, get_route_name(leg), leg)
        for position, option in enumerate(options)
        for leg in filter(is_ride, option.get("legs", []))
    ]

    def format_headway(route: str) -> str:
        start_secs = {
            math.floor(Fraction(leg.get("startTime", 0), 1000))
            for _, name, leg in transit_legs
            if name == route
        }
        headways = [
            Fraction(later - earlier, 60)
            for earlier, later in pairwise(sorted(start_secs))
        ]
        return f"~{round(mean(headways))}m" if headways else "Single Trip"

    def format_list(values: list[str], default: str) -> str:
        return {0: default, 1: "{}"}.get(len(values), "[{}]").format(", ".join(values))

    candidates = []
    for position, option in enumerate(options):
        routes = [name for itin_pos, name, _ in transit_legs if itin_pos == position]
        transfers = len(routes[1:])
        duration_text = "{}.{:02}".format(*divmod(option["duration"] // 60, 60))
        cells = [
            duration_text,
            str(transfers),
            format_list(routes, "Walk Only"),
            format_list([*map(format_headway, routes)], "N/A"),
        ]
        candidates.append((transfers, option["duration"], cells))
    fewest_transfers = min(candidates, key=lambda c: c[:2])
    fastest = min(candidates, key=lambda c: c[1::-1])
    return {
        "transit_status": "OK",
        **dict(zip(TRANSIT_CELLS, fewest_transfers[2] + fastest[2])),
    }


def build_enrichment_fields(
    position: tuple[float, float] | None, plans: list[dict]
) -> dict:
    if position is None:
        return {
            "lat": None,
            "lon": None,
            **empty_transit_fields("GEOCODE_FAIL", "Geocode Fail"),
        }
    plan = newest(plans, "plan_id", lambda response: response["dest_code"]).get(
        "main", {}
    )
    return {
        "lat": position[0],
        "lon": position[1],
        **parse_transit_fields(plan.get("body")),
    }


def plan_best_routes(tables: dict) -> list[dict]:
    plans = newest(tables["plan_responses"], "plan_id", lambda plan: plan["plan_id"])
    return [
        {**select_fields(plan, "plan_id", "url"), **parse_transit_fields(plan["body"])}
        for plan in plans.values()
    ]


def transit_enrich(tables: dict) -> list[dict]:
    coordinates = coordinates_by_address(tables)
    plans = group_by(tables["plan_responses"], lambda plan: plan["url"])
    return [
        {
            **select_fields(row, "row_no", "url", "address"),
            **build_enrichment_fields(
                coordinates.get(row["address"]), plans.get(row["url"], [])
            ),
        }
        for row in tables["live_listings"]
    ]


def replay_runs(tables: dict) -> list[tuple[dict, dict, dict]]:
    """Replay complete runs in order and return the Live state, Lost state and run summary after each one."""
    live, lost = (
        newest(
            (row for row in tables[table_name] if row["url"] is not None),
            "row_no",
            lambda row: row["url"],
        )
        for table_name in ("live_listings", "lost_listings")
    )
    listings = {
        (listing.pop("run_ts"), listing["url"]): listing
        for listing in pages.listing_extract(tables)
    }
    coordinates = coordinates_by_address(tables)
    plans = group_by(
        tables["plan_responses"], lambda plan: (plan["run_ts"], plan["url"])
    )
    complete_runs = group_by(
        (scan for scan in pages.scans(tables) if scan["run_complete"]),
        lambda scan: scan["run_ts"],
    )
    run_results = []
    for run_ts, scans in sorted(complete_runs.items()):
        snapshot_urls = {url for scan in scans for page in scan["read"] for url in page}
        summary = {
            "run_ts": run_ts,
            "previous_live_count": len(live),
            "snapshot_count": len(snapshot_urls),
        }
        summary |= {"new_count": 0, "failed_count": 0, "lost_count": 0}
        for url in snapshot_urls | set(live):
            lost.pop(url, None)
            if url not in snapshot_urls:
                lost[url] = {
                    **live.pop(url),
                    "lost_date": run_ts,
                    "status": "No longer found in current search",
                }
                summary["lost_count"] += 1
            elif url not in live and (listing := listings.get((run_ts, url))):
                commute = build_enrichment_fields(
                    coordinates.get(listing["address"]), plans.get((run_ts, url), [])
                )
                live[url] = {**listing, "first_seen": run_ts, **commute}
                summary["new_count"] += 1
            elif url not in live:
                summary["failed_count"] += 1
        run_results.append(
            (
                dict(live),
                dict(lost),
                {**summary, "live_count": len(live), "lost_history_count": len(lost)},
            )
        )
    return run_results


def flatten_states(run_results: list[tuple[dict, dict, dict]]) -> list[dict]:
    return [
        {"state": state, **select_fields(row, *SHEET_FIELDS, *LOSS_FIELDS)}
        for result in run_results
        for state, rows in zip(("live", "lost"), result)
        for row in rows.values()
    ]


def incremental_run(tables: dict) -> list[dict]:
    return flatten_states(replay_runs(tables)[:1])


def catch_up_runs(tables: dict) -> list[dict]:
    return flatten_states(replay_runs(tables)[-1:])


def first_run_bootstrap(tables: dict) -> list[dict]:
    run_results = replay_runs({**tables, "live_listings": [], "lost_listings": []})
    return [row for live, _, _ in run_results[:1] for row in live.values()]


def detail_fetch_queue(tables: dict) -> list[dict]:
    first_run_ts = min(
        (scan["run_ts"] for scan in pages.scans(tables) if scan["run_complete"]),
        default=None,
    )
    live, lost = (
        {row["url"] for row in tables[table_name]}
        for table_name in ("live_listings", "lost_listings")
    )
    snapshot_urls = {
        row["url"]
        for row in pages.snapshot_discover(tables)
        if row["run_ts"] == first_run_ts
    }
    return [
        {"url": url, "run_ts": first_run_ts, "was_lost": url in lost}
        for url in snapshot_urls - live
    ]


def run_summary(tables: dict) -> list[dict]:
    return [summary for _, _, summary in replay_runs(tables)]
