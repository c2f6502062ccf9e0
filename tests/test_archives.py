"""Test that incrementally maintained history tables match a full rebuild and are readable by the reports."""

from datetime import UTC

from leasetrail.plans.archives import (
    crawl_history_append,
    page_versions_merge,
    trip_archive_merge,
)
from leasetrail.plans.discovery import saved_search_tracking
from leasetrail.plans.trips import commute_history
from leasetrail.plans.turnover import weekly_new_listings
from leasetrail.schemas import TABLE_SCHEMAS
from leasetrail.sources.outputs import OutputFolder, run_parts
from leasetrail.sources.page_versions import read_page_versions
from leasetrail.sources.tables import Inputs
from leasetrail.streaming.sightings import stream_snapshot_reconcile
from tests.awkward_tables import CAPTURED_RUNS
from tests.brute_force import upkeep
from tests.exact_jobs import expected_rows
from tests.support import (
    assert_same_rows,
    write_crawl_tables,
    corrupt_data_files,
    day,
    read_parquet_rows,
    read_tables,
    collect_dicts,
    url,
    write_tables,
)


def test_history_appends_runs_incrementally_and_feeds_reports(spark, tmp_path):
    conflicting_id = int(day(0).replace(tzinfo=UTC).timestamp()) * 2**31
    sightings = [{"sighting_id": conflicting_id, "run_ts": day(-7), "url": url("A")}]
    sightings += [
        {
            "sighting_id": conflicting_id + 1,
            "run_ts": day(0),
            "url": url("unregistered"),
        }
    ]
    runs = [{"run_ts": day(-7), "finished_ts": day(-7)}]
    data_dir = write_crawl_tables(
        tmp_path,
        ["BC", "C", "", "Abd"],
        broken=(1,),
        sightings=sightings,
        crawl_runs=runs,
        listing_attrs=[],
    )
    for run_ts in (day(0), day(0), None):
        appended_df = crawl_history_append(spark, data_dir, tmp_path / "out", run_ts)
    assert sorted(
        (row.run_ts, row.url[-1], row.change, row.price)
        for row in appended_df.collect()
    ) == [
        (day(0), "B", "new", "$0"),
        (day(0), "C", "new", "$0"),
        (day(3), "A", "returned", "$3"),
        (day(3), "B", "returned", "$0"),
        (day(3), "D", "new", None),
    ]

    out = OutputFolder(spark, tmp_path / "out")
    inputs = Inputs(data_dir, history_dir=tmp_path / "out")
    assert all(
        dict(out.read(name).dtypes) == TABLE_SCHEMAS[name]
        for name in ("sightings", "crawl_runs")
    )
    run_ts_by_id = dict(
        out.read("sightings")
        .sort("sighting_id")
        .select("sighting_id", "run_ts")
        .collect()
    )
    assert list(run_ts_by_id.values()) == [day(n) for n in (-7, 0, 0, 3, 3, 3)]
    assert sorted(out.read("crawl_runs").collect()) == [
        (day(n), None if n == 1 else day(n)) for n in (-7, 0, 1, 2, 3)
    ]
    weekly = sorted(weekly_new_listings(spark, inputs).collect())
    assert weekly == sorted(out.read("weekly_new_listings").collect())
    assert [
        (week.new_count, week.returned_count, week.lost_count) for week in weekly
    ] == [(1, 0, 0), (3, 2, 3)]
    streamed_df = stream_snapshot_reconcile(spark, inputs)
    assert streamed_df.filter("state = 'lost'").collect() == [
        (url("C"), "lost", day(0), day(2))
    ]


def test_history_append_does_not_reparse_pages_or_rewrite_earlier_runs(spark, tmp_path):
    data_dir = write_crawl_tables(
        tmp_path, ["AB", "Ab", "Ab"], sightings=[], crawl_runs=[], listing_attrs=[]
    )
    crawl_history_append(spark, data_dir, tmp_path / "out")
    before = OutputFolder(spark, tmp_path / "out")
    closed_partitions = [
        path
        for name, path in before.parts("page_versions").items()
        if "open" not in name
    ]
    corrupt_data_files(*closed_partitions)

    write_crawl_tables(tmp_path, ["AB", "Ab", "Ab", "abC"])
    # Blank the HTML of earlier pages, so that reparsing them would show up as missing prices.
    pages = read_parquet_rows(tmp_path / "detail_pages.parquet")
    write_tables(
        tmp_path,
        detail_pages=[
            page if page["run_ts"] == day(3) else page | {"html": ""} for page in pages
        ],
    )
    for _ in range(2):
        appended_rows = (
            crawl_history_append(spark, data_dir, tmp_path / "out")
            .sort("run_ts", "url")
            .collect()
        )
        assert [row.price for row in appended_rows] == [
            "$0",
            "$0",
            "$1",
            "$0",
            "$2",
            "$0",
            "$2",
            "$0",
            "$3",
        ]
        after = OutputFolder(spark, tmp_path / "out")
        assert closed_partitions and set(before.folders("sightings")) <= set(
            after.folders("sightings")
        )
        assert after.version == before.version + 1


def test_history_with_late_pages_and_scans_matches_full_rebuild(
    spark, folders, tmp_path
):
    tables = read_tables(folders["awkward"])
    on_time_tables = {
        "detail_pages": [
            page for page in tables["detail_pages"] if page["fetch_id"] % 3
        ],
        "search_pages": [
            page
            for page in tables["search_pages"]
            if page["run_ts"] != CAPTURED_RUNS[2]
        ],
    }
    for batch in (tables | on_time_tables, tables):
        appended_df = crawl_history_append(
            spark, write_tables(tmp_path, **batch), tmp_path / "out"
        )
    assert_same_rows(
        collect_dicts(appended_df),
        expected_rows("crawl_history_append", folders["awkward"]),
    )


def test_page_versions_merge_is_independent_of_arrival_order(spark, folders, tmp_path):
    pages = read_tables(folders["awkward"])["detail_pages"]
    expected = expected_rows("page_versions_merge", folders["awkward"])
    for late_runs in ({1, 2, 4}, {2, 4}, {2}, set(), set()):
        batch = [
            page
            for page in pages
            if CAPTURED_RUNS.index(page["run_ts"]) not in late_runs
            or page["fetch_id"] % 2
        ]
        versions_df = page_versions_merge(
            spark, write_tables(tmp_path, detail_pages=batch), tmp_path / "out"
        )
    assert_same_rows(collect_dicts(versions_df), expected)
    assert (out := OutputFolder(spark, tmp_path / "out")).version == 4
    recent_versions = [
        row
        for row in expected
        if not row["valid_to"] or row["valid_to"] > CAPTURED_RUNS[3]
    ]
    assert_same_rows(
        collect_dicts(read_page_versions(out, CAPTURED_RUNS[3])), recent_versions
    )


def test_trip_archive_merge_is_independent_of_batching_and_rewrites_only_affected_runs(
    spark, folders, tmp_path
):
    tables = read_tables(folders["awkward"])
    expected = expected_rows("trip_archive_merge", folders["awkward"])
    latest_run = max(row["run_ts"] for row in expected if row["plan_id"] is not None)
    responses = sorted(
        tables["plan_responses"], key=lambda response: response["plan_id"]
    )
    run_responses = [
        response for response in responses if response["run_ts"] == latest_run
    ]
    late_responses = run_responses[: len(run_responses) // 2]
    partitions = []
    for batch in (
        [response for response in responses if response not in late_responses],
        late_responses,
        late_responses,
    ):
        data_dir = write_tables(
            tmp_path, trip_legs=tables["trip_legs"], plan_responses=batch
        )
        merged_df = trip_archive_merge(spark, data_dir, tmp_path / "out")
        partitions.append(OutputFolder(spark, tmp_path / "out").parts("trip_legs"))
    assert_same_rows(collect_dicts(merged_df), expected)
    assert (
        list(dict(partitions[1].items() - partitions[0].items()))
        == run_parts([latest_run])
        and partitions[2] == partitions[1]
    )
    assert commute_history(
        spark, Inputs(data_dir, archive_dir=tmp_path / "out")
    ).count() == len(expected)


def test_search_tracking_merges_new_scans_without_reading_earlier_ones(
    spark, folders, tmp_path
):
    tables = read_tables(folders["awkward"])
    for run_index in (1, 2, 3, 5, 5):
        batch = {
            "search_pages": [
                page
                for page in tables["search_pages"]
                if page["run_ts"] <= CAPTURED_RUNS[run_index]
            ]
        }
        tracked_df = saved_search_tracking(
            spark, write_tables(tmp_path, **batch), tmp_path / "out"
        )
        assert_same_rows(collect_dicts(tracked_df), upkeep.saved_search_tracking(batch))
        corrupt_data_files(tmp_path / "out" / "scan_links", tmp_path / "out" / "scans")
    assert OutputFolder(spark, tmp_path / "out").version == 4


def test_search_tracking_handles_late_arriving_pages(spark, folders, tmp_path):
    pages = read_tables(folders["awkward"])["search_pages"]
    late_run = sorted({page["run_ts"] for page in pages})[1]
    for batch in (
        [page for page in pages if page["run_ts"] != late_run or page["page_skip"]],
        pages,
    ):
        tracked_df = saved_search_tracking(
            spark, write_tables(tmp_path, search_pages=batch), tmp_path / "out"
        )
    assert_same_rows(
        collect_dicts(tracked_df),
        expected_rows("saved_search_tracking", folders["awkward"]),
    )
    out, scans = OutputFolder(spark, tmp_path / "out"), expected_rows(
        "scan_completeness", folders["awkward"]
    )
    scans = sorted(
        (scan["run_ts"], scan["search_id"], scan["outcome"]) for scan in scans
    )
    assert sorted(out.read("skipped_scans").drop("stop_skip").collect()) == [
        s for s in scans if s[2] != "complete"
    ]
    assert dict(out.read("last_scans").collect()) == {
        search_id: run_ts
        for run_ts, search_id, outcome in scans
        if outcome == "complete"
    }
