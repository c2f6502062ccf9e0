"""Tests that fetching only the queued requests is enough to populate commutes. All data is synthetic."""

from leasetrail.plans.crawl_run import apply_run, catch_up_runs
from leasetrail.plans.requests import (
    commute_backfill,
    detail_fetch_queue,
    new_listing_requests,
)
from leasetrail.schemas import TRANSIT_CELLS
from leasetrail.sources.state import StateFolder
from tests.support import write_crawl_tables, day, hit, plan, url, write_tables

DESTINATIONS = [{"dest_code": "main", "lat": 43.0, "lon": -79.0}]


def test_requests_are_queued_for_pending_run_until_commutes_are_available(
    spark, tmp_path
):
    data_dir = write_crawl_tables(tmp_path, ["AB", "BC"], destinations=DESTINATIONS)
    state_dir = tmp_path / "state"
    catch_up_runs(spark, data_dir, state_dir)
    assert detail_fetch_queue(spark, data_dir, state_dir).isEmpty()
    write_crawl_tables(tmp_path, ["AB", "BC", "CD"])
    live_folders = StateFolder(spark, state_dir).folders("live")
    assert detail_fetch_queue(spark, data_dir, state_dir).collect() == [
        (url("D"), day(2), False)
    ]

    (geocode_request,) = new_listing_requests(spark, data_dir, state_dir).collect()
    assert (geocode_request.service, geocode_request.address) == (
        "geocoder",
        "1 D Street",
    )
    write_tables(tmp_path, geocode_responses=[hit(1, geocode_request.address)])
    (plan_request,) = new_listing_requests(spark, data_dir, state_dir).collect()
    assert (plan_request.service, plan_request.from_lat, plan_request.to_lat) == (
        "planner",
        1,
        43,
    )
    write_tables(
        tmp_path, plan_responses=[plan(1, plan_request.url, plan_request.run_ts)]
    )
    assert new_listing_requests(spark, data_dir, state_dir).isEmpty()
    assert StateFolder(spark, state_dir).folders("live") == live_folders

    commutes_df = (
        catch_up_runs(spark, data_dir, state_dir)
        .filter("state = 'live'")
        .select("url", "shortest_duration")
    )
    assert dict(commutes_df.collect()) == {url("C"): "Geocode Fail", url("D"): "0.25"}


def test_apply_run_resumes_from_backfilled_live_table(spark, tmp_path):
    addresses = {
        "A": "1 Elm Stret",
        "B": "7 Oak Road",
        "C": "Nowhere",
        "D": "1 ELM STREET",
    }
    sheet = [
        {"row_no": ord(name), "url": url(name), "address": address}
        for name, address in addresses.items()
    ]
    sheets = {"live_listings": sheet, "lost_listings": [{"row_no": 1, "url": url("Z")}]}
    data_dir = write_crawl_tables(
        tmp_path, ["ABC"], destinations=DESTINATIONS, **sheets
    )
    state_dir = tmp_path / "state"
    responses = [hit(1, "1 Elm Street"), hit(2, "Oak Road")]
    write_tables(
        tmp_path,
        geocode_responses=responses,
        plan_responses=[plan(1, url("A"), day(-3))],
    )

    backfill_df = commute_backfill(spark, data_dir, state_dir).sort("url")
    expected = [
        ("fuzzy", "repaired"),
        ("street", "needs_plan"),
        ("none", "unlocated"),
        ("normalized", "needs_plan"),
    ]
    assert backfill_df.select("geocode_tier", "outcome").collect() == expected
    assert sorted(
        row.url[-1]
        for row in StateFolder(spark, state_dir).read("backfill_queue").collect()
    ) == ["B", "D"]
    rerun_df = commute_backfill(spark, data_dir, state_dir).sort("url")
    assert (
        rerun_df.select(*TRANSIT_CELLS).collect()
        == backfill_df.select(*TRANSIT_CELLS).collect()
    )

    live_df, lost_df = apply_run(spark, data_dir, state_dir, sheets_dir=data_dir).load()
    assert live_df.sort("url").select(
        "geocode_tier", "lat", "shortest_duration"
    ).first() == ("fuzzy", 1, "0.25")
    assert sorted(row.url[-1] for row in lost_df.collect()) == ["D", "Z"]
