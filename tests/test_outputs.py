"""Tests for table publishing and the tables that jobs write to their output folders."""

import csv
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import array, col, explode, lit, pmod, raise_error

from leasetrail.functions.times import timestamp
from leasetrail.operators import history
from leasetrail.plans.discovery import snapshot_discover
from leasetrail.plans.geocoding import geocode_cache_upsert, upsert_geocodes
from leasetrail.plans.history import (
    listing_versions_merge,
    merge_runs,
    sightings_ingest,
)
from leasetrail.plans.inputs import read_sightings_and_runs
from leasetrail.plans.listings import listing_extract
from leasetrail.plans.planner import plan_status
from leasetrail.plans.state import live_csv_export, state_typed_migration
from leasetrail.schemas import SHEET_FIELDS
from leasetrail.sources.outputs import (
    Append,
    OutputFolder,
    Replace,
    replace_runs,
    run_parts,
)
from leasetrail.sources.tables import SchemaMismatch, Tables
from tests.awkward_tables import LOGGED_RUNS
from tests.exact_jobs import JOBS, expected_rows
from tests.support import (
    assert_same_rows,
    day,
    hit,
    collect_dicts,
    run_reference_sql,
    url,
    write_tables,
)


def read_stored_rows(spark, folder, table: str, *columns: str) -> list:
    return sorted(OutputFolder(spark, folder).read(table).select(*columns).collect())


def test_failed_or_unpublished_write_leaves_tables_unchanged(spark, tmp_path):
    out = OutputFolder(spark, tmp_path)
    out.publish({"a": Replace(spark.range(1)), "b": Replace(spark.range(1))}, step=1)
    failing_df = spark.range(2).select(
        raise_error("disk full").cast("bigint").alias("id")
    )
    with pytest.raises(SparkRuntimeException):
        out.publish({"a": Replace(spark.range(2)), "b": Replace(failing_df)}, step=2)
    out.stage({"a": Replace(spark.range(2))}, step=2)
    assert out.read("a").count() == 2
    assert (
        read_stored_rows(spark, tmp_path, "a", "id")
        == read_stored_rows(spark, tmp_path, "b", "id")
        == [(0,)]
    )
    assert OutputFolder(spark, tmp_path).notes == {"step": 1}


def test_second_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = OutputFolder(spark, tmp_path)
    second_writer = OutputFolder(spark, tmp_path)
    first_writer.save("a", spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.save("a", spark.range(2))
    assert read_stored_rows(spark, tmp_path, "a", "id") == [(0,)]


def test_old_versions_stay_readable_and_are_listed_as_unused(spark, tmp_path):
    out = OutputFolder(spark, tmp_path)
    out.publish({"a": Append(spark.range(1), "x")})
    old_df = out.read("a")
    old_folders = out.folders("a")
    out.publish({"a": Append(spark.range(5, 6), "y")})
    out.publish({"a": Append(spark.range(9, 10), "x")})
    assert read_stored_rows(spark, tmp_path, "a", "id") == [(5,), (9,)]
    assert old_df.collect() == [(0,)]
    assert out.unused_paths() == [
        *old_folders,
        *(f"{tmp_path}/versions/0000000{n}.json" for n in (1, 2)),
    ]


def test_schema_check_reports_missing_and_mistyped_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"dest_code": ["main"], "lat": ["43"]}),
        tmp_path / "destinations.parquet",
    )
    with pytest.raises(
        SchemaMismatch,
        match="lat should be double but is string; lon should be double but is missing",
    ):
        Tables(spark, str(tmp_path)).check_schema("destinations")


def test_schema_check_accepts_compatible_types(spark, tmp_path):
    timestamps = pa.array([day(0)], pa.timestamp("us", "UTC"))
    pq.write_table(
        pa.table({"run_ts": timestamps, "finished_ts": timestamps}),
        tmp_path / "crawl_runs.parquet",
    )
    tables = Tables(spark, str(tmp_path))
    tables.check_schema("crawl_runs")
    assert tables.read("crawl_runs").collect() == [(day(0), day(0))]


def test_missing_sheet_reads_as_empty_but_missing_folder_raises(spark, tmp_path):
    assert Tables(spark, str(tmp_path)).read_sheet("live_listings").isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        Tables(spark, str(tmp_path / "mistyped")).read_sheet("live_listings")


def test_reingesting_a_run_overwrites_only_its_partition(spark, tmp_path):
    sightings = [
        {"sighting_id": n, "run_ts": day(n), "logged_ts": day(n), "url": url(n)}
        for n in (0, 1, 1)
    ]
    runs = [{"run_ts": day(0), "finished_ts": day(0)}, {"run_ts": day(1)}]
    data_dir = write_tables(tmp_path, sightings=sightings, crawl_runs=runs)
    out_dir = tmp_path / "out"
    sightings_ingest(spark, data_dir, out_dir)
    assert read_stored_rows(spark, out_dir, "sightings", "url") == [(url(0),)]
    assert read_stored_rows(
        spark, out_dir, "quarantined_sightings", "url", "verdict"
    ) == [(url(1), "unfinished_run")]
    first_run_folder = OutputFolder(spark, out_dir).folders("sightings")

    write_tables(tmp_path, crawl_runs=[{**run, "finished_ts": day(2)} for run in runs])
    sightings_ingest(spark, data_dir, out_dir, run_ts=day(1))
    assert read_stored_rows(spark, out_dir, "sightings", "url") == [
        (url(0),),
        (url(1),),
    ]
    assert read_stored_rows(spark, out_dir, "quarantined_sightings", "url") == []
    assert OutputFolder(spark, out_dir).folders("sightings")[:1] == first_run_folder


def test_rerun_overwrites_snapshot_even_when_result_is_empty(spark, tmp_path):
    page = {
        "capture_id": 1,
        "run_ts": day(0),
        "search_id": 1,
        "page_skip": 0,
        "http_status": 200,
    }
    out_dir = tmp_path / "out"
    first_data_dir = write_tables(
        tmp_path / "first", search_pages=[{**page, "html": f"<a href={url(1)}>"}]
    )
    assert snapshot_discover(spark, first_data_dir, out_dir).collect() == [
        (day(0), url(1), False)
    ]
    assert (
        snapshot_discover(
            spark, write_tables(tmp_path / "second", search_pages=[page]), out_dir
        ).collect()
        == []
    )
    assert read_stored_rows(spark, out_dir, "runs", "*") == [(day(0), True)]


def test_failures_are_quarantined_with_a_reason(spark, tmp_path):
    attempts = [(1, "a", 500), (2, "a", 404), (3, "b", 200), (4, "b", 500)]
    fetches = [
        {"fetch_id": n, "run_ts": day(0), "url": url(name), "http_status": status}
        for n, name, status in attempts
    ]
    responses = [
        {"plan_id": 1, "body": "{}"},
        *[{"plan_id": 2, "body": "Bad gateway"}] * 2,
    ]
    data_dir = write_tables(tmp_path, detail_pages=fetches, plan_responses=responses)
    out_dir = tmp_path / "out"
    listing_extract(spark, data_dir, out_dir)
    plan_status(spark, data_dir, out_dir)
    assert read_stored_rows(spark, out_dir, "unfetched", "url", "last_status") == [
        (url("a"), 404)
    ]
    assert read_stored_rows(
        spark, out_dir, "quarantined_plans", "plan_id", "reason", "body"
    ) == [(2, "unparseable", "Bad gateway")]


def test_csv_export_is_readable_without_spark_and_not_overwritten_by_empty_input(
    spark, folders, tmp_path
):
    out_dir = tmp_path / "out"
    expected = collect_dicts(live_csv_export(spark, folders["awkward"], out_dir))
    assert live_csv_export(
        spark, write_tables(tmp_path, live_listings=[{"row_no": 1}]), out_dir
    ).isEmpty()
    exported = []
    for path in Path(*OutputFolder(spark, out_dir).folders("live_csv")).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            reader = csv.DictReader(file)
            assert reader.fieldnames == list(SHEET_FIELDS)
            exported += [
                {name: cell or None for name, cell in row.items()} for row in reader
            ]
    assert_same_rows(exported, expected)


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    # Build random cells from the tokens that CSV writers and readers treat specially.
    rng, tokens = random.Random(6), [
        *'""\',,\\ \t\r\n#a\0\x1a\x85\u2028\ufeff\U0001f3e0',
        "\r\n",
        "N/A",
        "null",
    ]
    string_columns = [name for name, dtype in SHEET_FIELDS.items() if dtype == "string"]
    sheet = [
        {
            "row_no": row_no,
            **{
                name: "".join(rng.choices(tokens, k=rng.randrange(5)))
                for name in string_columns
            },
        }
        for row_no in range(5000)
    ]
    sheet += [
        {"row_no": 5000, **{name: name for name in string_columns}},
        {"row_no": 5001, "url": "", "price": '"\n' * 10**6},
    ]
    data_dir = write_tables(tmp_path, live_listings=sheet)
    assert_same_rows(
        collect_dicts(live_csv_export(spark, data_dir)),
        run_reference_sql("live_csv_export", data_dir),
    )


def test_migration_preserves_original_strings(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        live_listings=[{"row_no": 1, "price": "$2,150/mo", "shortest_duration": "0.4"}],
    )
    state_typed_migration(spark, data_dir, tmp_path / "out")
    columns = ["rent", "original.price", "shortest_sec", "original.shortest_duration"]
    assert read_stored_rows(spark, tmp_path / "out", "typed_live", *columns) == [
        (2150, "$2,150/mo", None, "0.4")
    ]


def test_geocode_cache_is_independent_of_batch_order(spark, folders, tmp_path):
    responses_df = Tables(spark, folders["awkward"]).read("geocode_responses")
    out = OutputFolder(spark, tmp_path)
    for batch_id in (2, 0, 1, 0):
        cache_df = upsert_geocodes(
            out, responses_df.filter(pmod("lookup_id", lit(3)) == batch_id)
        )
    assert_same_rows(
        collect_dicts(cache_df.drop("hit_id")),
        run_reference_sql("geocode_cache_upsert", folders["awkward"]),
    )


def test_geocode_cache_does_not_reparse_responses(spark, tmp_path):
    def upsert_responses(batch: list[dict]) -> dict:
        cache_df = geocode_cache_upsert(
            spark, write_tables(tmp_path, geocode_responses=batch), tmp_path / "out"
        )
        return dict(cache_df.select("address", "lat").collect())

    responses = [
        {**hit(n, f"{n} Elm Street"), "fetched_ts": day(n % 3)} for n in range(20)
    ]
    # Load failed lookups, then resend them with successful bodies: any reparsed response would gain coordinates.
    assert set(
        upsert_responses(
            [{**response, "body": "[]"} for response in responses[1:]]
        ).values()
    ) == {None}
    before = OutputFolder(spark, tmp_path / "out")
    assert set(upsert_responses(responses[1:]).values()) == {None}
    assert OutputFolder(spark, tmp_path / "out").version == before.version
    assert [address for address, lat in upsert_responses(responses).items() if lat] == [
        "0 Elm Street"
    ]
    folders_after = set(OutputFolder(spark, tmp_path / "out").folders("geocode_cache"))
    assert len(folders_after - set(before.folders("geocode_cache"))) == 1


def test_version_merge_is_independent_of_run_batching(spark, folders, tmp_path):
    (sightings_df, runs_df), out = read_sightings_and_runs(
        spark, folders["awkward"]
    ), OutputFolder(spark, tmp_path)
    for last_run_index in (0, 4, 4, 2, 9):
        merge_runs(out, sightings_df, runs_df, LOGGED_RUNS[last_run_index])
    versions_df = listing_versions_merge(spark, folders["awkward"], tmp_path)
    expected = run_reference_sql("listing_versions_merge", folders["awkward"])
    assert_same_rows(collect_dicts(versions_df), expected)

    replayed_df = history.counted(
        sightings_df,
        runs_df.filter(col("next_run_ts").isNull()),
        history.TRACKED_FIELDS,
    )
    assert_same_rows(
        collect_dicts(history.merge_versions(versions_df, replayed_df)), expected
    )


def test_version_merge_handles_late_sightings_and_late_finishing_runs(spark, tmp_path):
    prices = {
        (0, 1): "a",
        (3, 1): "a",
        (0, 2): "a",
        (2, 2): "b",
        (3, 2): "b",
        (0, 3): "a",
        (1, 1): "b",
    }
    all_sightings = [
        {"sighting_id": n, "run_ts": day(run), "url": url(name), "price": price}
        for n, ((run, name), price) in enumerate(prices.items())
    ]
    runs = [{"run_ts": day(n), "finished_ts": day(n)} for n in (0, 1, 3, 2)]
    for sightings, finished_runs, expected_count in (
        (all_sightings[:-1], runs[:-1], 4),
        (all_sightings, runs[:-1], 6),
        (all_sightings, runs, 6),
    ):
        data_dir = write_tables(
            tmp_path,
            sightings=sightings,
            crawl_runs=finished_runs,
            live_listings=[],
            lost_listings=[],
        )
        versions = collect_dicts(
            listing_versions_merge(spark, data_dir, tmp_path / "out")
        )
        assert len(versions) == expected_count
        assert_same_rows(
            versions, run_reference_sql("listing_versions_merge", data_dir)
        )


def test_version_merge_skips_earlier_week_partitions_for_new_and_late_sightings(
    spark, tmp_path
):
    prices = {
        (0, 1): "a",
        (1, 1): "b",
        (0, 2): "a",
        (21, 1): "c",
        (21, 2): "b",
        (20, 1): "c",
        (30, 2): "a",
    }
    sightings = [
        {"sighting_id": n, "run_ts": day(run), "url": url(name), "price": price}
        for n, ((run, name), price) in enumerate(prices.items())
    ]
    runs = [{"run_ts": day(n), "finished_ts": day(n)} for n in (0, 1, 20, 21, 30)]
    data_dir = write_tables(
        tmp_path,
        sightings=sightings[:-2],
        crawl_runs=runs[:-1],
        live_listings=[],
        lost_listings=[],
    )
    listing_versions_merge(spark, data_dir, tmp_path / "out")
    week, folder = min(
        OutputFolder(spark, tmp_path / "out").parts("listing_versions").items()
    )
    original_contents = {
        file: file.read_bytes() for file in Path(folder).glob("*.parquet")
    }
    for file in original_contents:
        # Corrupt the file so that the merge fails if it reads this partition.
        file.write_bytes(b"not parquet")

    listing_versions_merge(
        spark,
        write_tables(tmp_path, sightings=sightings, crawl_runs=runs),
        tmp_path / "out",
    )
    for file, content in original_contents.items():
        file.write_bytes(content)
    out = OutputFolder(spark, tmp_path / "out")
    assert original_contents and out.parts("listing_versions")[week] == folder
    assert_same_rows(
        collect_dicts(out.read("listing_versions")),
        run_reference_sql("listing_versions_merge", data_dir),
    )


@pytest.mark.parametrize(
    "job", ["snapshot_discover", "listing_extract", "plan_legs_flatten"]
)
def test_parsing_jobs_filter_by_run_ts(spark, folders, job):
    expected = expected_rows(job, folders["awkward"])
    latest_run_ts = max(row["run_ts"] for row in expected)
    parsed_df = JOBS[job](spark, folders["awkward"], run_ts=latest_run_ts)
    assert_same_rows(
        collect_dicts(parsed_df),
        [row for row in expected if row["run_ts"] == latest_run_ts],
    )


def test_partition_names_match_run_timestamps(spark, tmp_path):
    runs = [day(0), day(0).replace(second=10, microsecond=500_000), day(4)]
    out = OutputFolder(spark, tmp_path)
    out.publish(
        {
            "a": replace_runs(
                spark.range(1).select(
                    explode(array(*map(timestamp, runs))).alias("run_ts")
                )
            )
        }
    )
    assert list(out.parts("a")) == run_parts(runs)
