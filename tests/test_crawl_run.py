"""Test the main job on a small synthetic site: listing lifecycle, rejected runs and recovery from interruptions."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from leasetrail.plans.crawl_run import (
    IncompleteSnapshotError,
    apply_run,
    catch_up_runs,
    incremental_run,
    run_summary,
)
from leasetrail.plans.state import live_csv_export, lost_csv_export, state_reconcile
from leasetrail.schemas import LIVE_STATE_SCHEMA, LOST_STATE_SCHEMA
from leasetrail.sources.buckets import NUM_BUCKETS_KEY
from leasetrail.sources.files import Location
from leasetrail.sources.state import OutdatedRun, StateFolder
from leasetrail.sources.tables import Inputs, MissingTable
from tests.awkward_tables import CAPTURED_RUNS
from tests.exact_jobs import expected_rows
from tests.support import (
    assert_same_rows,
    write_crawl_tables,
    day,
    make_df,
    read_parquet_rows,
    collect_dicts,
    url,
    write_tables,
)


def collect_lifetimes(state_df) -> dict[str, tuple]:
    return {
        row.url[-1]: (row.price, row.first_seen, row.lost_date)
        for row in state_df.collect()
    }


def test_catch_up_tracks_retained_lost_retried_and_relisted_listings(spark, tmp_path):
    state_df = catch_up_runs(
        spark, write_crawl_tables(tmp_path, ["ABdE", "ACD", "ABCD", "BDe"])
    )
    assert collect_lifetimes(state_df) == {
        "A": ("$0", day(0), day(3)),
        "B": ("$2", day(2), None),
        "C": ("$1", day(1), day(3)),
        "D": ("$1", day(1), None),
    }


def test_first_run_writes_full_schemas_export_and_summary(spark, tmp_path):
    state = apply_run(spark, write_crawl_tables(tmp_path, ["Ab"]), tmp_path / "state")
    assert (dict(state.read("live").dtypes), dict(state.read("lost").dtypes)) == (
        LIVE_STATE_SCHEMA,
        LOST_STATE_SCHEMA,
    )
    assert spark.read.parquet(*state.folders("lost")).columns == list(LOST_STATE_SCHEMA)
    assert [row.url for row in state.read("live_csv").collect()] == [url("A")]
    assert state.read("summary").collect() == [(day(0), 0, 2, 1, 1, 0, 1, 0)]


def test_state_overrides_sheets_only_when_state_dir_is_set(spark, tmp_path):
    history_tables = {
        "sightings": [],
        "crawl_runs": [{"run_ts": day(-5), "finished_ts": day(-5)}],
    }
    data_dir = write_crawl_tables(
        tmp_path,
        ["B"],
        live_listings=[{"row_no": 1, "url": url("A")}],
        **history_tables,
    )
    inputs_with_state = Inputs(data_dir, state_dir=tmp_path / "state")
    with pytest.raises(MissingTable):
        live_csv_export(spark, inputs_with_state)
    catch_up_runs(spark, data_dir, tmp_path / "state")
    assert [row.url for row in live_csv_export(spark, data_dir).collect()] == [url("A")]
    assert [row.url for row in live_csv_export(spark, inputs_with_state).collect()] == [
        url("B")
    ]
    assert [row.url for row in lost_csv_export(spark, inputs_with_state).collect()] == [
        url("A")
    ]
    for inputs, out_dir in ((inputs_with_state, None), (data_dir, tmp_path / "state")):
        with pytest.raises(OutdatedRun):
            state_reconcile(spark, inputs, out_dir)


def test_rewrites_only_changed_week_partitions_of_lost_table(spark, tmp_path):
    lost_dates = {"X": day(-30), "Y": day(-20), "Z": day(-20), "W": day(-10), "V": None}
    lost_rows = [
        {"row_no": ord(name), "url": url(name), "lost_date": ts}
        for name, ts in lost_dates.items()
    ]
    data_dir = write_crawl_tables(tmp_path, ["AB", "B", "YW"], lost_listings=lost_rows)
    state_dir = tmp_path / "state"
    for run_index in (0, 1):
        before = apply_run(
            spark, data_dir, state_dir, day(run_index), sheets_dir=data_dir
        ).parts("lost")
    state = apply_run(spark, data_dir, state_dir, day(2))
    unchanged_weeks = {
        name.split("/")[0] for name, _ in before.items() & state.parts("lost").items()
    }
    assert (
        unchanged_weeks >= {"week=2024-12-02", "week=unknown"}
        and "week=2024-12-23" not in unchanged_weeks
    )
    unused_paths = tuple(state.unused_paths())
    assert all(
        path.startswith(unused_paths) != (path in state.folders("lost"))
        for path in before.values()
    )
    actual_lost_dates = {
        row.url[-1]: row.lost_date for row in state.read("lost").collect()
    }
    assert actual_lost_dates == {
        "X": day(-30),
        "Z": day(-20),
        "V": None,
        "A": day(1),
        "B": day(2),
    }
    assert [
        row.lost_history_count for row in sorted(state.read("summary").collect())
    ] == [5, 6, 5]


def test_returning_url_avoids_shuffling_lost_table_and_rewrites_one_bucket(
    spark, tmp_path, configured
):
    lost_rows = [
        {"row_no": n, "url": url(name), "lost_date": day(-20)}
        for n, name in enumerate(["X", *range(99)])
    ]
    data_dir = write_crawl_tables(tmp_path, ["A", "AX", "A"], lost_listings=lost_rows)
    state_dir = tmp_path / "it's 100% state"
    state = apply_run(spark, data_dir, state_dir, day(0), sheets_dir=data_dir)
    before = state.parts("lost")
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with state.lost_among(make_df(spark, url=[url("X"), url("A")])) as matched_df:
            ((_, week, bucket),) = matched_df.collect()
            plan = (
                matched_df._jdf.queryExecution()
                .executedPlan()
                .toString()
                .split("== Initial Plan ==")[0]
            )
        after = apply_run(spark, data_dir, state_dir, day(1)).parts("lost")
    lost_side_plan, shuffled_side_plan = plan.split("Exchange")
    assert "Bucketed: true" in lost_side_plan and "FileScan" not in shuffled_side_plan
    (changed_partition,) = dict(after.items() ^ before.items())
    assert changed_partition == f"week={week}/bucket={bucket}" and len(before) > 1
    assert (
        len(read_parquet_rows(after[changed_partition]))
        == len(read_parquet_rows(before[changed_partition])) - 1
        < 50
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("leasetrail")
    ]

    with configured({NUM_BUCKETS_KEY: "3"}):
        state = apply_run(spark, data_dir, state_dir, day(2))
    assert (len(state.parts("lost")), state.read("lost").count()) == (3 + 1, 100)


def test_empty_snapshot_marks_all_listings_lost_and_skips_export(spark, tmp_path):
    data_dir = write_crawl_tables(
        tmp_path, [""], live_listings=[{"row_no": 1, "url": url("A")}]
    )
    assert collect_lifetimes(incremental_run(spark, data_dir, tmp_path / "state")) == {
        "A": (None, None, day(0))
    }
    assert "live_csv" not in StateFolder(spark, tmp_path / "state")


def test_empty_run_writes_summary_and_rerun_overwrites_it(spark, tmp_path):
    data_dir = write_crawl_tables(tmp_path, [""])
    for _ in range(2):
        assert run_summary(spark, data_dir, tmp_path / "out").collect() == [
            (day(0), *[0] * 7)
        ]


def test_rejects_incomplete_runs_and_skips_already_applied_runs(spark, tmp_path):
    data_dir = write_crawl_tables(tmp_path, ["A", "AB", "B"], broken=(2,))
    state_dir = tmp_path / "state"
    version = apply_run(spark, data_dir, state_dir, day(1)).version
    for run_ts in (day(2), day(9)):
        with pytest.raises(IncompleteSnapshotError):
            apply_run(spark, data_dir, state_dir, run_ts)
    assert [
        apply_run(spark, data_dir, state_dir, run_ts).version
        for run_ts in (day(1), day(0), None)
    ] == [version] * 3


def test_unreadable_sheet_fails_run_without_committing(spark, tmp_path):
    data_dir = write_crawl_tables(tmp_path, ["A"])
    (tmp_path / "lost_listings.parquet").write_text("deliberately not Parquet")
    with pytest.raises((Py4JJavaError, PySparkException), match="lost_listings"):
        incremental_run(spark, data_dir, tmp_path / "state")
    assert StateFolder(spark, tmp_path / "state").version == 0


def test_batched_catch_up_resumed_after_interruption_matches_single_pass(
    spark, folders, tmp_path, monkeypatch
):
    data_dir = folders["awkward"]
    original_create_text = Location.create_text

    def fail_on_third_commit(location, text):
        if StateFolder(spark, tmp_path).version == 2:
            raise InterruptedError
        original_create_text(location, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "create_text", fail_on_third_commit)
        catch_up_runs(spark, data_dir, tmp_path, runs_per_version=1)
    assert StateFolder(spark, tmp_path).last_run == CAPTURED_RUNS[1]

    resumed_df = catch_up_runs(spark, data_dir, tmp_path, runs_per_version=2)
    assert_same_rows(
        collect_dicts(resumed_df), expected_rows("catch_up_runs", data_dir)
    )
    state = StateFolder(spark, tmp_path)
    assert_same_rows(
        collect_dicts(state.read("summary")), expected_rows("run_summary", data_dir)
    )
    assert state.notes["skipped_runs"] == [str(CAPTURED_RUNS[0]), str(CAPTURED_RUNS[3])]

    catch_up_runs(spark, data_dir, tmp_path)
    assert StateFolder(spark, tmp_path).version == state.version


def test_state_reconcile_merges_each_run_exactly_once(spark, tmp_path):
    sightings = [
        {"sighting_id": n, "run_ts": day(n), "url": url(name), "price": f"${n}"}
        for n, name in enumerate("AB")
    ]
    runs = [{"run_ts": day(n), "finished_ts": day(n)} for n in range(2)]
    data_dir = write_tables(tmp_path, sightings=sightings, crawl_runs=runs[:1])
    state_dir = tmp_path / "state"
    for _ in range(2):
        assert state_reconcile(spark, data_dir, state_dir).select(
            "url", "change"
        ).collect() == [(url("A"), "new")]
    write_tables(tmp_path, crawl_runs=runs)
    state_reconcile(spark, data_dir, state_dir)
    state = StateFolder(spark, state_dir)
    assert state.version == 2
    assert collect_lifetimes(state.load().combined()) == {
        "A": ("$0", day(0), day(1)),
        "B": ("$1", day(1), None),
    }
