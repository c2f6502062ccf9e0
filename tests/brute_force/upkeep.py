"""Reference implementations of the request queue, backfill and history jobs, computed one listing at a time."""

import re
from decimal import Decimal

from leasetrail.schemas import TRANSIT_CELLS
from tests.brute_force import group_by, newest, pages, select_fields, places, runs


def main_plans_by_url(tables: dict) -> dict[str, list[dict]]:
    plans = sorted(tables["plan_responses"], key=lambda plan: plan["plan_id"])
    return group_by(
        (
            {**p, **runs.parse_transit_fields(p["body"])}
            for p in plans
            if p["dest_code"] == "main"
        ),
        lambda p: p["url"],
    )


def new_listing_requests(tables: dict) -> list[dict]:
    queued_keys = {
        (row["run_ts"], row["url"]) for row in runs.detail_fetch_queue(tables)
    }
    lookups = group_by(tables["geocode_responses"], lambda row: row["address"])
    coordinates = runs.coordinates_by_address(tables)
    destination = next(
        (row for row in tables["destinations"] if row["dest_code"] == "main"), {}
    )
    plans, requests = main_plans_by_url(tables), {}
    for listing in (
        row
        for row in pages.listing_extract(tables)
        if (row["run_ts"], row["url"]) in queued_keys
    ):
        run_ts, url, address = listing["run_ts"], listing["url"], listing["address"]
        geocode_attempts, plan_attempts = lookups.get(address, []), [
            plan for plan in plans.get(url, []) if plan["run_ts"] == run_ts
        ]
        trip = dict(
            zip(("from_lat", "from_lon"), coordinates.get(address, (None, None))),
            url=url,
            trip_date=run_ts.date(),
        )
        trip |= {
            "to_lat": destination.get("lat"),
            "to_lon": destination.get("lon"),
            "trip_time": "08:30:00",
            "max_itineraries": 10,
        }
        is_miss = any(
            row["http_status"] == 200 and runs.try_parse_json(row["body"]) == []
            for row in geocode_attempts
        )
        base_fields = {"run_ts": run_ts, "address": address}
        if address in coordinates:
            if not plan_attempts or plan_attempts[-1]["transit_status"] == "ERROR":
                requests[url] = {
                    **base_fields,
                    **trip,
                    "service": "planner",
                    "is_retry": bool(plan_attempts),
                }
        elif address not in ("", "N/A") and not is_miss:
            requests[address] = {
                **base_fields,
                **dict.fromkeys(trip),
                "service": "geocoder",
                "is_retry": bool(geocode_attempts),
            }
    return list(requests.values())


def commute_backfill(tables: dict) -> list[dict]:
    def normalize_address(address: str | None) -> str:
        return (
            (address or "")
            .lower()
            .replace(".", "")
            .lstrip(" ,-")
            .split(",")[0]
            .strip(" ")
        )

    exact_coords = runs.coordinates_by_address(tables)
    plans = main_plans_by_url(tables)
    rows = []
    latest_hits = newest(
        filter(runs.hit, tables["geocode_responses"]),
        "lookup_id",
        lambda row: normalize_address(row["address"]),
    )
    normalized_coords = {
        key: runs.hit(lookup) for key, lookup in latest_hits.items() if key
    }
    fuzzy_coords = {
        row["address"]: (row["lat"], row["lon"])
        for row in places.geocode_fuzzy_match(tables)
    }
    for url, row in newest(
        tables["live_listings"], "row_no", lambda row: row["url"]
    ).items():
        address, street_match = row["address"], re.fullmatch(
            "(?s)[0-9]+ +(.*)", normalize_address(row["address"])
        )
        tiers = {
            "exact": exact_coords.get(address),
            "normalized": normalized_coords.get(normalize_address(address)),
            "fuzzy": fuzzy_coords.get(address),
        }
        tiers |= {
            "street": street_match and normalized_coords.get(street_match[1]),
            "none": (None, None),
        }
        tier, (lat, lon) = next(
            candidate for candidate in tiers.items() if candidate[1]
        )
        valid_plans = [
            plan for plan in plans.get(url, []) if plan["transit_status"] != "ERROR"
        ]
        if row["shortest_duration"] not in (
            None,
            "N/A",
            "Geocode Fail",
            "Transit Fail",
        ):
            outcome, cells = "kept", row
        elif tier == "none":
            outcome, cells = "unlocated", row
        else:
            outcome, cells = (
                ("repaired", valid_plans[-1])
                if valid_plans
                else ("needs_plan", runs.empty_transit_fields("ERROR"))
            )
        location = {"address": address, "geocode_tier": tier, "lat": lat, "lon": lon}
        rows += [
            {
                "url": url,
                **location,
                "outcome": outcome,
                **select_fields(cells, *TRANSIT_CELLS),
            }
        ] * (url is not None)
    return rows


def crawl_history_append(tables: dict) -> list[dict]:
    logged_runs = {run["run_ts"]: run["finished_ts"] for run in tables["crawl_runs"]}
    urls_by_run = {run_ts: set() for run_ts in logged_runs if logged_runs[run_ts]}
    for sighting in tables["sightings"]:
        urls_by_run.get(sighting["run_ts"], set()).add(sighting["url"])
    for scan in pages.scans(tables):
        if scan["run_complete"] and scan["run_ts"] not in logged_runs:
            urls_by_run.setdefault(scan["run_ts"], set()).update(*scan["read"])
    records = group_by(
        sorted(pages.listing_extract(tables), key=lambda row: row["run_ts"]),
        lambda row: row["url"],
    )
    neighbourhoods = {
        listing["url"]: listing["neighbourhood"] for listing in tables["listing_attrs"]
    }
    rows, previous_urls, seen_urls = [], set(), set()
    for run_ts, urls in sorted(urls_by_run.items()):
        for url in urls if run_ts not in logged_runs else ():
            page = [
                {},
                *(
                    record
                    for record in records.get(url, [])
                    if record["run_ts"] <= run_ts
                ),
            ][-1]
            fields = {
                **select_fields(page, "raw_address", "price", "sqft", "included"),
                "neighbourhood": neighbourhoods.get(url),
            }
            change = (
                "kept"
                if url in previous_urls
                else "returned" if url in seen_urls else "new"
            )
            rows.append(
                {
                    "run_ts": run_ts,
                    "url": url,
                    "change": change,
                    **fields,
                    "page_run_ts": page.get("run_ts"),
                }
            )
        previous_urls, seen_urls = urls, seen_urls | urls
    return rows


def page_versions_merge(tables: dict) -> list[dict]:
    fetches = newest(
        pages.successful_fetches(tables),
        "fetch_id",
        lambda row: (row["url"], row["run_ts"]),
    )
    rows = []
    for versions in group_by(sorted(fetches), lambda key: key[0]).values():
        for key, (_, valid_to) in zip(versions, [*versions[1:], (None, None)]):
            record = select_fields(
                fetches[key], "run_ts", "url", "fetch_id"
            ) | pages.parse_listing(fetches[key]["html"])
            rows.append({**record, "valid_to": valid_to})
    return rows


def saved_search_tracking(tables: dict) -> list[dict]:
    rows = []
    complete_scans = (
        scan for scan in pages.scans(tables) if scan["outcome"] == "complete"
    )
    for search_id, scans in group_by(
        complete_scans, lambda scan: scan["search_id"]
    ).items():
        state_by_url = {}
        for scan in sorted(scans, key=lambda scan: scan["run_ts"]):
            snapshot_urls = set().union(*scan["read"])
            for url in snapshot_urls | set(state_by_url):
                was_live = url in state_by_url and state_by_url[url]["state"] == "live"
                if (url in snapshot_urls) == was_live:
                    state_by_url[url]["change"] = "kept" if was_live else "still_lost"
                elif was_live:
                    state_by_url[url] |= {
                        "state": "lost",
                        "change": "lost",
                        "lost_date": scan["run_ts"],
                    }
                else:
                    change = "returned" if url in state_by_url else "new"
                    state_by_url[url] = {
                        "state": "live",
                        "change": change,
                        "first_seen": scan["run_ts"],
                        "lost_date": None,
                    }
        rows += [
            {"search_id": search_id, "url": url, **row}
            for url, row in state_by_url.items()
        ]
    return rows


def property_dataset(tables: dict) -> list[dict]:
    def parse_rent(price: str | None) -> list[Decimal]:
        amounts = [
            Decimal(text.replace(",", ""))
            for text in re.findall(r"[0-9][0-9,]*(?:\.[0-9]{1,2})?", price or "")
        ]
        return [
            amount.quantize(Decimal("0.01"))
            for amount in amounts[:1]
            if amount < 10**10
        ]

    def get_home_url(row: dict) -> str:
        return cluster_urls.get(row["url"], row["url"])

    cluster_urls = {
        row["url"]: row["cluster_url"] for row in places.same_property_clusters(tables)
    }
    finished_runs = sorted(
        run["run_ts"] for run in tables["crawl_runs"] if run["finished_ts"]
    )
    deduped = newest(
        tables["sightings"],
        "sighting_id",
        lambda sighting: (sighting["url"], sighting["run_ts"]),
    )
    valid = (
        s
        for s in deduped.values()
        if s["url"] is not None and s["run_ts"] in finished_runs
    )
    legs = group_by(
        (leg for leg in tables["trip_legs"] if leg["dest_code"] == "main"), get_home_url
    )
    rows = []
    for home_url, sightings in group_by(
        sorted(valid, key=lambda s: (s["run_ts"], s["sighting_id"])), get_home_url
    ).items():
        live_runs, rents = {s["run_ts"] for s in sightings}, [
            r for s in sightings for r in parse_rent(s["price"])
        ] or [None]
        intervals = [
            (run_ts, next_ts)
            for run_ts, next_ts in zip(finished_runs, [*finished_runs[1:], None])
            if run_ts in live_runs
        ]
        plans = group_by(
            legs.get(home_url, []), lambda leg: (leg["run_ts"], leg["url"])
        )
        latest_plan_key = max(
            sorted(plans), key=lambda plan_key: plan_key[0], default=None
        )
        itineraries = group_by(
            plans.get(latest_plan_key, []), lambda leg: leg["itin_pos"]
        ).values()
        transit_positions = [
            {leg["leg_pos"] for leg in trip if runs.is_ride({"mode": leg["leg_mode"]})}
            for trip in itineraries
        ]
        rows.append(
            {
                "home_url": home_url,
                "url_count": len({sighting["url"] for sighting in sightings}),
                "spell_count": sum(
                    next_ts not in live_runs for _, next_ts in intervals
                ),
                "first_seen": min(live_runs),
                "is_live": finished_runs[-1] in live_runs,
                "days_on_market": sum(
                    ((next_ts or run_ts).date() - run_ts.date()).days
                    for run_ts, next_ts in intervals
                ),
                "first_rent": rents[0],
                "last_rent": rents[-1],
                "shortest_sec": min(
                    (leg["duration_sec"] for trip in itineraries for leg in trip),
                    default=None,
                ),
                "fewest_transfers": min(
                    (max(len(positions) - 1, 0) for positions in transit_positions),
                    default=None,
                ),
            }
        )
    return rows
