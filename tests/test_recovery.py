"""Tests for state recovery, state compatibility checks and live listing refreshes. All data is synthetic."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from leasetrail.plans.crawl_run import apply_run, catch_up_runs
from leasetrail.plans.recovery import (
    lifecycle_rebuild,
    live_listing_refresh,
    state_recovery,
)
from leasetrail.sources.outputs import OutputFolder, Replace, ReplaceParts
from leasetrail.sources.state import CorruptState, IncompatibleState, StateFolder
from leasetrail.sources.tables import Inputs, SchemaMismatch, Tables
from tests.support import (
    write_crawl_tables,
    corrupt_data_files,
    day,
    hit,
    plan,
    url,
    write_tables,
)

EXPECTED_RESTORED = {
    "A": ("lost", day(-3), day(0)),
    "B": ("live", day(0), None),
    "C": ("live", day(-2), None),
}


def write_logged_site_tables(folder: Path) -> str:
    """Write a sightings log that ends with A and C live and B lost, followed by one captured run."""
    run_listing_pairs = [(-3, "A"), (-3, "B"), (-2, "A"), (-2, "C")]
    sightings = [
        {"sighting_id": n, "run_ts": day(run), "url": url(name)}
        for n, (run, name) in enumerate(run_listing_pairs)
    ]
    runs = [{"run_ts": day(run), "finished_ts": day(run)} for run in (-3, -2)]
    bus_leg = {"itin_pos": 0, "leg_pos": 0, "duration_sec": 600, "leg_mode": "BUS"}
    legs = [{"url": url("C"), "dest_code": "main", "run_ts": day(-2), **bus_leg}]
    return write_crawl_tables(
        folder, ["BC"], sightings=sightings, crawl_runs=runs, trip_legs=legs
    )


def collect_lifetimes(state_df) -> dict[str, tuple]:
    rows = state_df.collect()
    assert len(rows) == len({row.url for row in rows})
    return {row.url[-1]: (row.state, row.first_seen, row.lost_date) for row in rows}


def files(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def test_catch_up_resumes_from_rebuilt_state_in_place_or_as_input(spark, tmp_path):
    data_dir = write_logged_site_tables(tmp_path)
    rebuilt_dir = tmp_path / "rebuilt"
    lifecycle_rebuild(spark, data_dir, rebuilt_dir)
    assert StateFolder(spark, rebuilt_dir).last_run == day(-2)
    assert (
        collect_lifetimes(catch_up_runs(spark, Inputs(data_dir, state_dir=rebuilt_dir)))
        == EXPECTED_RESTORED
    )
    assert (
        collect_lifetimes(catch_up_runs(spark, data_dir, rebuilt_dir))
        == EXPECTED_RESTORED
    )


@pytest.mark.parametrize("damaged", ["versions", "lost"])
def test_recovery_restores_corrupt_state_without_overwriting_files_and_is_idempotent(
    spark, tmp_path, damaged
):
    data_dir = write_logged_site_tables(tmp_path)
    state_dir = tmp_path / "state"
    lifecycle_rebuild(spark, data_dir, state_dir)
    corrupt_data_files(state_dir / damaged)
    with pytest.raises(CorruptState):
        StateFolder(spark, state_dir).verify()
    files_before = files(state_dir)

    recovered_df = state_recovery(spark, data_dir, state_dir)
    assert (
        collect_lifetimes(recovered_df) == EXPECTED_RESTORED
        and files_before.items() <= files(state_dir).items()
    )
    assert (
        recovered_df.filter(col("url") == url("C")).first()["shortest_duration"]
        == "0.10"
    )
    files_after = files(state_dir)
    assert (
        collect_lifetimes(state_recovery(spark, data_dir, state_dir))
        == EXPECTED_RESTORED
        and files(state_dir) == files_after
    )


def test_catch_up_fails_when_state_file_is_missing(spark, tmp_path):
    data_dir = write_logged_site_tables(tmp_path)
    state_dir = tmp_path / "state"
    lifecycle_rebuild(spark, data_dir, state_dir)
    next(state_dir.glob("lost/**/*.parquet")).unlink()
    with pytest.raises(CorruptState, match="not the ones that were published"):
        catch_up_runs(spark, data_dir, state_dir)


def test_state_with_missing_manifests_is_reported_as_corrupt(spark, tmp_path):
    (tmp_path / "live" / "00000007-0123abcd").mkdir(parents=True)
    with pytest.raises(CorruptState, match="manifests are missing"):
        StateFolder(spark, tmp_path)


def test_incompatible_state_is_rejected_and_left_unchanged(spark, tmp_path):
    data_dir = write_logged_site_tables(tmp_path)
    urls_df = spark.range(1).select(lit(url("A")).alias("url"))
    OutputFolder(spark, tmp_path / "narrow").publish(
        {"live": Replace(urls_df), "lost": Replace(urls_df)}
    )
    urls_df.write.parquet(f"{tmp_path}/plain/live")
    for folder in (tmp_path / "narrow", tmp_path / "plain"):
        files_before = files(folder)
        for job in (
            catch_up_runs,
            state_recovery,
            lifecycle_rebuild,
            live_listing_refresh,
        ):
            with pytest.raises(IncompatibleState):
                job(spark, data_dir, folder)
        assert files(folder) == files_before
    with pytest.raises(SchemaMismatch, match="lacks raw_address"):
        catch_up_runs(spark, Inputs(data_dir, state_dir=tmp_path / "narrow"))


@pytest.mark.parametrize("by_week", [False, True])
def test_lost_table_with_different_partitioning_is_fully_read_and_migrated(
    spark, tmp_path, by_week
):
    sheet = [
        {"row_no": n, "url": url(name), "lost_date": day(-7)}
        for n, name in enumerate("XY")
    ]
    data_dir = write_crawl_tables(tmp_path, ["X"], lost_listings=sheet)
    state_dir = tmp_path / "state"
    live_df, lost_df = (
        df.drop("row_no") for df in Tables(spark, data_dir).read_sheets()
    )
    lost_write = (
        ReplaceParts(lost_df, {"week": lit("2024-12-30")})
        if by_week
        else Replace(lost_df)
    )
    OutputFolder(spark, state_dir).publish(
        {"live": Replace(live_df), "lost": lost_write}
    )
    state_folder = apply_run(spark, data_dir, state_dir)
    assert collect_lifetimes(state_folder.load().combined()) == {
        "X": ("live", day(0), None),
        "Y": ("lost", None, day(-7)),
    }
    assert [name.split("=")[:2] for name in state_folder.parts("lost")] == [
        ["week", "2024-12-30/bucket"]
    ]


def test_refresh_logs_each_change_once_and_renews_stale_commute_when_plan_arrives(
    spark, tmp_path
):
    old_fields = {
        "raw_address": "9 Old St",
        "address": "9 Old Street",
        "price": "$0",
        "shortest_duration": "0.59",
    }
    sheets = {
        "live_listings": [
            {"row_no": 1, "url": url("A"), **old_fields},
            {"row_no": 2, "url": url("B"), "price": "N/A"},
        ],
        "lost_listings": [{"row_no": 1, "url": url("Z")}],
    }
    data_dir = write_crawl_tables(tmp_path, ["Ab", "Ab"], **sheets)
    state_dir = tmp_path / "state"

    def run_refresh() -> tuple:
        row = live_listing_refresh(spark, data_dir, state_dir).sort("url").first()
        return row.address, row.changed_fields, row.commute, row.shortest_duration

    write_tables(
        tmp_path,
        geocode_responses=[hit(1, "1 A Street")],
        plan_responses=[plan(1, url("A"), day(-5))],
    )
    assert run_refresh() == ("1 A Street", ["raw_address", "price"], "stale", "0.59")
    lost_folders = StateFolder(spark, state_dir).folders("lost")
    write_tables(tmp_path, plan_responses=[plan(2, url("A"), day(1))])
    assert run_refresh() == ("1 A Street", [], "renewed", "0.25")
    live_folders = StateFolder(spark, state_dir).folders("live")
    assert run_refresh() == ("1 A Street", [], "kept", "0.25")

    state_folder = StateFolder(spark, state_dir)
    assert (state_folder.folders("live"), state_folder.folders("lost")) == (
        live_folders,
        lost_folders,
    )
    assert sorted(state_folder.read("field_changes").collect()) == [
        (url("A"), "price", "$0", "$1", day(1)),
        (url("A"), "raw_address", "9 Old St", "1 A St", day(1)),
    ]
    assert (
        state_folder.read("refetch_queue").collect(),
        state_folder.read("stale_commutes").count(),
    ) == ([(url("B"),)], 0)
    state_df = (
        apply_run(spark, data_dir, state_dir, day(1)).load().combined().sort("url")
    )
    assert state_df.select("price", "shortest_duration").collect() == [
        ("$1", "0.25"),
        ("N/A", None),
        (None, None),
    ]
