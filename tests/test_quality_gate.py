"""Tests that the quality gate keeps rejected runs out of the state and its exports. All data is synthetic."""

import csv
from pathlib import Path

import pytest

from leasetrail.operators.quality_gate import Limits
from leasetrail.plans.crawl_run import (
    RejectedRunError,
    apply_run,
    catch_up_runs,
    run_quality_gate,
)
from leasetrail.plans.requests import commute_backfill
from leasetrail.sources.exports import Exports, UnmanagedExportError
from leasetrail.sources.files import Location
from leasetrail.sources.state import StateFolder
from tests.brute_force import mending, runs
from tests.support import (
    assert_same_rows,
    write_crawl_tables,
    day,
    hit,
    read_parquet_rows,
    read_tables,
    collect_dicts,
    url,
    write_tables,
)


def write_site_tables(
    folder: Path, snapshots: list[str], geocoded: str, garbled: tuple = (), **options
) -> str:
    """Write crawl tables with geocoder hits for `geocoded` and unparseable pages for `garbled` (run, listing) pairs."""
    data_dir = write_crawl_tables(folder, snapshots, **options)
    unparseable_keys = {(day(run), url(name)) for run, name in garbled}
    pages = read_parquet_rows(folder / "detail_pages.parquet")
    for page in pages:
        if (page["run_ts"], page["url"]) in unparseable_keys:
            page["html"] = "<p>new layout"
    write_tables(
        folder,
        detail_pages=pages,
        geocode_responses=[hit(ord(name), f"1 {name} Street") for name in geocoded],
    )
    return data_dir


def read_exported_listings(folder: Path) -> tuple[str, str, str]:
    """Return the listing names in the live, lost and CSV exports, read without Spark."""
    csv_rows = [
        row
        for path in folder.glob("live_csv/*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    tables = (
        read_parquet_rows(folder / "live"),
        read_parquet_rows(folder / "lost"),
        csv_rows,
    )
    return tuple("".join(sorted(row["url"][-1] for row in rows)) for rows in tables)


def test_each_failed_check_rejects_the_run_and_its_listings_stay_new(spark, tmp_path):
    snapshots = ["ABCD", "A", "", "AEF", "AXYG", "AEF", "AEF"]
    data_dir = write_site_tables(
        tmp_path, snapshots, "ABEFG", garbled=[(0, "D"), (3, "E")], broken=(1,)
    )
    verdicts_df = run_quality_gate(spark, data_dir, tmp_path / "state")
    assert [row[1:] for row in sorted(verdicts_df.collect())] == [
        ("published", 4, 1, 2, 4, 0),
        ("incomplete", 0, 0, 0, 4, 0),
        ("empty", 0, 0, 0, 4, 0),
        ("bad_pages", 2, 1, 1, 4, 0),
        ("bad_geocodes", 3, 0, 2, 4, 0),
        ("published", 2, 0, 0, 3, 3),
        ("published", 0, 0, 0, 3, 3),
    ]
    rejected_rows = (
        StateFolder(spark, tmp_path / "state").read("rejected_listings").collect()
    )
    assert sorted(
        (row.run_ts, row.url[-1], row.failed_test) for row in rejected_rows
    ) == [
        (day(3), "E", "unlocated"),
        (day(3), "E", "unparsed"),
        (day(4), "X", "unlocated"),
        (day(4), "Y", "unlocated"),
    ]
    assert read_exported_listings(tmp_path / "state" / "latest") == (
        "AEF",
        "BCD",
        "AEF",
    )


def test_rejected_run_is_not_applied_until_missing_geocodes_arrive(spark, tmp_path):
    state_dir = tmp_path / "state"
    exports = Exports.below(tmp_path / "for others")
    run_quality_gate(
        spark, write_site_tables(tmp_path, ["AB"], "AB"), state_dir, exports=exports
    )
    live_folders = StateFolder(spark, state_dir).folders("live")
    data_dir = write_site_tables(tmp_path, ["AB", "BC"], "AB")
    with pytest.raises(RejectedRunError, match="bad_geocodes"):
        apply_run(spark, data_dir, state_dir, day(1), limits=Limits())
    version = StateFolder(spark, state_dir).version
    assert [
        row.verdict
        for row in sorted(run_quality_gate(spark, data_dir, state_dir).collect())
    ][-1] == "bad_geocodes"
    assert (
        StateFolder(spark, state_dir).version,
        StateFolder(spark, state_dir).folders("live"),
    ) == (version, live_folders)
    assert read_exported_listings(tmp_path / "for others") == ("AB", "", "AB")

    verdicts_df = run_quality_gate(
        spark, write_site_tables(tmp_path, ["AB", "BC"], "ABC"), state_dir
    )
    assert [row.verdict for row in verdicts_df.collect()] == ["published"] * 2
    assert StateFolder(spark, state_dir).read("rejected_listings").isEmpty()
    assert read_exported_listings(tmp_path / "for others") == ("BC", "A", "BC")


@pytest.mark.parametrize(
    "name, limits, runs_per_version",
    [("awkward", Limits(1, 1), 30), ("sample", Limits(0.2), 4)],
)
def test_state_reflects_only_published_runs(
    spark, folders, tmp_path, name, limits, runs_per_version
):
    tables = read_tables(folders[name])
    expected = mending.run_quality_gate(tables, limits.unparsed, limits.unlocated)
    state_df = catch_up_runs(spark, folders[name], tmp_path, runs_per_version, limits)
    assert_same_rows(
        collect_dicts(StateFolder(spark, tmp_path).read("run_verdicts")), expected
    )
    published_runs = {
        row["run_ts"] for row in expected if row["verdict"] == "published"
    }
    assert published_runs and any(
        row["verdict"].startswith("bad") for row in expected
    ) == (limits.unparsed < 1)
    published_pages = [
        page for page in tables["search_pages"] if page["run_ts"] in published_runs
    ]
    assert_same_rows(
        collect_dicts(state_df),
        runs.catch_up_runs(tables | {"search_pages": published_pages}),
    )


def test_exports_sync_incrementally_after_each_job_and_recover_from_interruption(
    spark, tmp_path, monkeypatch
):
    sheet = [
        {"row_no": n, "url": url(name), "lost_date": day(-10 * n)}
        for n, name in enumerate("XY", 1)
    ]
    data_dir = write_site_tables(
        tmp_path, ["AB", "AX"], "", lost_listings=sheet, destinations=[]
    )
    state_dir = tmp_path / "state"
    apply_run(
        spark, data_dir, state_dir, day(0), sheets_dir=data_dir, exports=Exports()
    )
    unchanged_files = sorted(state_dir.glob("latest/lost/week=2024-12-16/*/*.parquet"))
    original_move_to = Location.move_to

    def fail_during_export(source, target):
        if "/_draft/week=" in str(source) and "_draft-" not in str(source):
            raise InterruptedError
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", fail_during_export)
        apply_run(spark, data_dir, state_dir, day(1))
    apply_run(spark, data_dir, state_dir, day(1))
    assert read_exported_listings(state_dir / "latest") == ("AX", "BY", "AX")
    assert unchanged_files and all(path.exists() for path in unchanged_files)

    commute_backfill(
        spark,
        write_tables(tmp_path, geocode_responses=[hit(1, "1 A Street")]),
        state_dir,
    )
    assert {
        row["geocode_tier"] for row in read_parquet_rows(state_dir / "latest" / "live")
    } == {"exact", "fuzzy"}


def test_rejects_unmanaged_export_path_and_invalid_limits(spark, tmp_path):
    (tmp_path / "mine" / "lost").mkdir(parents=True)
    (tmp_path / "mine" / "lost" / "keys.txt").write_text("under the mat")
    with pytest.raises(UnmanagedExportError):
        run_quality_gate(
            spark,
            write_crawl_tables(tmp_path, ["A"]),
            tmp_path / "state",
            exports=Exports.below(tmp_path / "mine"),
        )
    assert [path.name for path in (tmp_path / "mine").rglob("*")] == [
        "lost",
        "keys.txt",
    ]
    with pytest.raises(ValueError):
        Limits(unparsed=25)
