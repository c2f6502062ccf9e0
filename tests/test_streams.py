"""Tests that streaming results are unaffected by batch boundaries, late data, duplicates and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from leasetrail.sources.outputs import OutputFolder
from leasetrail.streaming.captures import stream_listing_plan_join
from leasetrail.streaming.sightings import stream_price_drops, stream_snapshot_reconcile
from tests.exact_jobs import JOBS, expected_rows
from tests.support import (
    assert_same_rows,
    corrupt_data_files,
    day,
    append_feed_file,
    read_parquet_rows,
    read_tables,
    collect_dicts,
    url,
    write_tables,
)

STREAM_JOBS = [name for name in JOBS if name.startswith("stream_")]
FILE_SINK_JOBS = ["stream_new_listings"]
OUTPUT_TABLE_BY_JOB = {
    "stream_snapshot_reconcile": "listings",
    "stream_listing_upsert": "listings",
    "stream_new_listings": "fetch_queue",
    "stream_price_drops": "price_watch",
    "stream_fetch_health": "fetch_health",
    "stream_listing_plan_join": "page_plans",
    "stream_weekly_supply": "weekly_supply",
}
FEEDS = ("sightings", "detail_pages", "plan_responses")


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, folders, tmp_path, monkeypatch, job
):
    tables = read_tables(folders["awkward"])
    out_dir = tmp_path / "out"
    data_dir = write_tables(
        tmp_path, **{name: rows for name, rows in tables.items() if name not in FEEDS}
    )
    for name in FEEDS:
        (tmp_path / f"{name}.parquet").mkdir()
    assert JOBS[job](spark, data_dir, out_dir).isEmpty()

    original_publish = OutputFolder.publish

    def fail_before_checkpoint_commit(folder):
        original_publish(folder)
        raise RuntimeError("stopped")

    for name in FEEDS:
        append_feed_file(tmp_path, name, tables[name][0::3])
    if job in FILE_SINK_JOBS:
        JOBS[job](spark, data_dir, out_dir)
    else:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(OutputFolder, "publish", fail_before_checkpoint_commit)
            JOBS[job](spark, data_dir, out_dir)

    for name in FEEDS:
        append_feed_file(tmp_path, name, tables[name][1::3] + tables[name][0::6])
        append_feed_file(tmp_path, name, tables[name][2::3])
    assert_same_rows(
        collect_dicts(JOBS[job](spark, data_dir, out_dir)),
        expected_rows(job, folders["awkward"]),
    )
    assert (out_dir / "checkpoint" / "commits" / "2").exists()


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_growing_input_file_is_reprocessed_and_stored_table_matches_reference(
    spark, folders, tmp_path, job
):
    tables = read_tables(folders["awkward"])
    out_dir = tmp_path / "out"
    data_dir = write_tables(
        tmp_path, **tables | {name: tables[name][:1] for name in FEEDS}
    )
    JOBS[job](spark, data_dir, out_dir)
    write_tables(tmp_path, **{name: tables[name] for name in FEEDS})
    JOBS[job](spark, data_dir, out_dir)
    output_paths = (
        [out_dir / OUTPUT_TABLE_BY_JOB[job]]
        if job in FILE_SINK_JOBS
        else OutputFolder(spark, out_dir).folders(OUTPUT_TABLE_BY_JOB[job])
    )
    assert_same_rows(
        read_parquet_rows(*output_paths), expected_rows(job, folders["awkward"])
    )


def test_archive_file_is_split_into_micro_batches_and_processed_once(
    spark, folders, tmp_path
):
    for _ in range(2):
        stream_price_drops(spark, folders["awkward"], tmp_path)
        assert OutputFolder(spark, tmp_path).version == 3


def test_run_applies_only_when_finished_and_late_sighting_restores_lost_listing(
    spark, tmp_path
):
    def run_reconcile() -> list:
        return (
            stream_snapshot_reconcile(spark, str(tmp_path), tmp_path / "out")
            .drop("url")
            .collect()
        )

    runs = [{"run_ts": day(n), "finished_ts": day(n)} for n in range(2)]
    write_tables(tmp_path, crawl_runs=[runs[0], {"run_ts": day(1)}])
    append_feed_file(tmp_path, "sightings", [{"run_ts": day(0), "url": url(1)}])
    assert run_reconcile() == [("live", day(0), None)]
    write_tables(tmp_path, crawl_runs=runs)
    assert run_reconcile() == [("lost", day(0), day(1))]
    append_feed_file(tmp_path, "sightings", [{"run_ts": day(1), "url": url(1)}])
    assert run_reconcile() == [("live", day(0), None)]


def test_single_url_batch_reads_and_rewrites_one_bucket(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        crawl_runs=[{"run_ts": day(n), "finished_ts": day(2)} for n in range(2)],
    )
    append_feed_file(
        tmp_path, "sightings", [{"run_ts": day(0), "url": url(n)} for n in range(50)]
    )
    stream_snapshot_reconcile(spark, data_dir, tmp_path / "out")
    before = OutputFolder(spark, tmp_path / "out")
    tables = ("listings", "sighted_runs")
    bucket_folders = {folder for table in tables for folder in before.folders(table)}
    other_buckets = {
        folder
        for folder in bucket_folders
        if url(3) not in (row["url"] for row in read_parquet_rows(folder))
    }
    corrupt_data_files(*other_buckets)

    append_feed_file(tmp_path, "sightings", [{"run_ts": day(1), "url": url(3)}])
    stream_snapshot_reconcile(spark, data_dir, tmp_path / "out")
    after = OutputFolder(spark, tmp_path / "out")
    (rewritten_bucket,), (_,) = (
        set(after.folders(table)) - other_buckets for table in tables
    )
    assert other_buckets and [
        row["url"]
        for row in read_parquet_rows(rewritten_bucket)
        if row["state"] == "live"
    ] == [url(3)]


def test_plan_arriving_months_late_still_joins_to_its_page(spark, tmp_path):
    def run_join() -> list:
        return (
            stream_listing_plan_join(spark, str(tmp_path), tmp_path / "out")
            .drop("url")
            .collect()
        )

    plan = {"url": url(1), "dest_code": "main"}
    append_feed_file(
        tmp_path,
        "detail_pages",
        [{"fetch_id": 1, "url": url(1), "fetched_ts": day(0), "http_status": 200}],
    )
    append_feed_file(
        tmp_path, "plan_responses", [{**plan, "plan_id": 8, "fetched_ts": day(100)}]
    )
    assert run_join() == [(1, None, None)]
    append_feed_file(
        tmp_path, "plan_responses", [{**plan, "plan_id": 9, "fetched_ts": day(1 / 24)}]
    )
    assert run_join() == [(1, 9, 3600)]
