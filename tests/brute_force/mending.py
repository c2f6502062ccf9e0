"""Sequential reference implementations of the run quality gate, state recovery and live listing refresh jobs."""

from leasetrail.schemas import SHEET_FIELDS, TRANSIT_CELLS
from tests.brute_force import group_by, newest, pages, select_fields, runs

MISSING = (None, "", "N/A", "None listed")


def run_quality_gate(
    tables: dict, unparsed_limit: float = 0.25, unlocated_limit: float = 0.5
) -> list[dict]:
    listings = pages.listing_extract(tables)
    geocodes = runs.coordinates_by_address(tables)
    results = []
    live_urls, lost_urls = (
        {row["url"] for row in tables[table_name]} - {None}
        for table_name in ("live_listings", "lost_listings")
    )
    for run_ts, scans in sorted(
        group_by(pages.scans(tables), lambda scan: scan["run_ts"]).items()
    ):
        seen_urls = {url for scan in scans for page in scan["read"] for url in page}
        new_listings = [
            row
            for row in listings
            if row["run_ts"] == run_ts
            and row["url"] in seen_urls
            and row["url"] not in live_urls
        ]
        unparsed_count = sum(
            bool({row["raw_address"], row["price"]} & {"", "N/A"})
            for row in new_listings
        )
        unlocated_count = sum(row["address"] not in geocodes for row in new_listings)
        if not scans[0]["run_complete"]:
            verdict = "incomplete"
        elif not seen_urls:
            verdict = "empty"
        elif unparsed_count > unparsed_limit * len(new_listings):
            verdict = "bad_pages"
        elif unlocated_count > unlocated_limit * len(new_listings):
            verdict = "bad_geocodes"
        else:
            verdict, live_urls, lost_urls = (
                "published",
                live_urls & seen_urls | {row["url"] for row in new_listings},
                (lost_urls | live_urls) - seen_urls,
            )
        run_counts = {
            "new_count": len(new_listings),
            "unparsed_count": unparsed_count,
            "unlocated_count": unlocated_count,
        }
        state_counts = {
            "live_count": len(live_urls),
            "lost_history_count": len(lost_urls),
        }
        results.append(
            {"run_ts": run_ts, "verdict": verdict, **run_counts, **state_counts}
        )
    return results


def archived_transit_fields(legs: list[dict]) -> dict:
    """Return the transit fields of a URL's latest archived plan by rebuilding planner itineraries from its legs."""
    if not legs:
        return runs.empty_transit_fields("ERROR")
    itineraries = []
    legs_by_run = group_by(legs, lambda leg: leg["run_ts"])
    for _, itinerary_legs in sorted(
        group_by(legs_by_run[max(legs_by_run)], lambda leg: leg["itin_pos"]).items()
    ):
        planner_legs = [
            {
                "mode": leg["leg_mode"],
                "startTime": leg["start_ms"] or 0,
                "route": {"shortName": leg["short_name"], "longName": leg["long_name"]},
            }
            for leg in newest(
                itinerary_legs, "leg_pos", lambda leg: leg["leg_pos"]
            ).values()
        ]
        itineraries.append(
            {
                "duration": min(leg["duration_sec"] for leg in itinerary_legs),
                "legs": planner_legs,
            }
        )
    return runs.select_best_trips(itineraries)


def state_recovery(tables: dict) -> list[dict]:
    finished_runs = sorted(
        run["run_ts"] for run in tables["crawl_runs"] if run["finished_ts"]
    )
    sightings_by_run = group_by(
        (row for row in tables["sightings"] if row["url"] is not None),
        lambda row: row["run_ts"],
    )
    legs = group_by(
        (leg for leg in tables["trip_legs"] if leg["dest_code"] == "main"),
        lambda leg: leg["url"],
    )
    live, lost = {}, {}
    for run_ts in finished_runs:
        latest_sightings = newest(
            sightings_by_run.get(run_ts, []), "sighting_id", lambda row: row["url"]
        )
        for url in live.keys() - latest_sightings.keys():
            lost[url] = {
                **live.pop(url),
                "lost_date": run_ts,
                "status": "No longer found in current search",
            }
        for url in latest_sightings.keys() - live.keys():
            row = select_fields(
                latest_sightings[url], "url", "raw_address", "price", "sqft", "included"
            )
            items = (
                []
                if row["included"] in (None, "None listed")
                else row["included"].split(",")
            )
            row |= {
                "first_seen": run_ts,
                "included_count": sum(bool(item.strip(" ")) for item in items),
                "row_no": 0,
            }
            live[url] = (
                row
                | pages.address_parts(row["raw_address"] or "")
                | archived_transit_fields(legs.get(url, []))
            )
            live[url]["raw_address"] = row["raw_address"]
            lost.pop(url, None)
    pending_pages = [
        page
        for page in tables["search_pages"]
        if not finished_runs or page["run_ts"] > finished_runs[-1]
    ]
    restored_tables = {
        "live_listings": live.values(),
        "lost_listings": lost.values(),
        "search_pages": pending_pages,
    }
    return runs.flatten_states(
        [(live, lost, {}), *runs.replay_runs(tables | restored_tables)][-1:]
    )


def live_listing_refresh(tables: dict) -> list[dict]:
    derived_by_field = {
        "raw_address": ["address", "unit_details"],
        "price": [],
        "sqft": [],
        "included": ["included_count"],
    }
    pages_by_url = group_by(
        sorted(pages.listing_extract(tables), key=lambda row: row["run_ts"]),
        lambda row: row["url"],
    )
    geocodes = runs.coordinates_by_address(tables)
    plans_by_url = group_by(tables["plan_responses"], lambda plan: plan["url"])
    rows = []
    for url, existing in newest(
        tables["live_listings"], "row_no", lambda row: row["url"]
    ).items():
        listing_pages = [
            page
            for page in pages_by_url.get(url, [])
            if not existing["first_seen"] or page["run_ts"] >= existing["first_seen"]
        ]
        row = {
            **select_fields(existing, *SHEET_FIELDS),
            "changed_fields": [],
            "commute": "kept",
        }
        for field, derived_fields in derived_by_field.items():
            source = [
                existing,
                *(page for page in listing_pages if page[field] not in MISSING),
            ][-1]
            if source[field] != existing[field]:
                row |= select_fields(source, field, *derived_fields)
                row["changed_fields"].append(field)
        if row["address"] != existing["address"]:
            runs_at_address = {
                page["run_ts"]
                for page in listing_pages
                if page["address"] == row["address"]
            }
            enrichment = runs.build_enrichment_fields(
                geocodes.get(row["address"]),
                [
                    p
                    for p in plans_by_url.get(url, [])
                    if p["run_ts"] in runs_at_address
                ],
            )
            is_usable = enrichment["transit_status"] in ("OK", "NO_ROUTE")
            row |= (
                {**select_fields(enrichment, *TRANSIT_CELLS), "commute": "renewed"}
                if is_usable
                else {"commute": "stale"}
            )
        if url is not None:
            rows.append(
                {
                    **row,
                    "needs_fetch": row["raw_address"] in MISSING
                    or row["price"] in MISSING,
                }
            )
    return rows
