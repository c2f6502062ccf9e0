"""Jobs that merge crawl captures into the long-term history used by reports.

Set these jobs' output folders as the `history_dir` and `archive_dir` of `Inputs` to make every report on `sightings` or
`trip_legs` read them instead of the input tables.
"""

from collections.abc import Collection, Mapping
from datetime import datetime
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    equal_null,
    get,
    isnull,
    last,
    lit,
    struct,
    when,
)

from leasetrail.functions.times import EPOCH, timestamp
from leasetrail.operators import history, itineraries, planner
from leasetrail.operators.itineraries import PLAN_KEYS
from leasetrail.operators.reconcile import RunBatch
from leasetrail.plans.inputs import filter_by_run
from leasetrail.plans.run_steps import Snapshots
from leasetrail.plans.turnover import compute_weekly_flow
from leasetrail.schemas import TABLE_SCHEMAS, conform_to_schema
from leasetrail.session import materialize
from leasetrail.sources.loads import find_changed_runs, compute_run_digests
from leasetrail.sources.outputs import OutputFolder, Replace, replace_runs, run_parts
from leasetrail.sources.page_versions import read_page_versions, stage_page_versions
from leasetrail.sources.tables import DataDir, Tables
from leasetrail.toolkit.keyed import stack
from leasetrail.toolkit.ordered import with_row_numbers

_PAGE_FIELDS = ("raw_address", "price", "sqft", "included")
_ARCHIVED_LEG_SCHEMA = {**TABLE_SCHEMAS["trip_legs"], "plan_id": "bigint"}
_IDS_PER_SECOND = 2**31


def crawl_history_append(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Append the captured runs missing from the log, or only the run `run_ts`, to the sightings history.

    A complete run adds a sighting for every url in its snapshot, using the url's latest page as of that run. An
    incomplete run is recorded as unfinished. `sightings` and `crawl_runs` hold both the logged and the added history,
    and are published together with `weekly_new_listings`. Reprocessing a run overwrites only that run.

    Pages are parsed once, into `page_versions`. A previously added run is skipped unless it is passed as `run_ts` or has
    late-arriving captures: its own search pages, or listing pages of any run up to and including it.

    Returns all added sightings with their `page_run_ts` and their `change`: kept, returned or new.
    """
    tables = Tables(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    published_notes = dict(out.notes)
    _stage_logged_runs(tables, out)
    _stage_added_runs(tables, out, run_ts)
    runs = history.finished_runs(out.read("crawl_runs"))
    spells = history.spells(out.read("sightings"), runs)
    if run_ts or out.notes != published_notes:
        spells = materialize(spells)
        out.publish({"weekly_new_listings": Replace(compute_weekly_flow(spells, runs))})

    spell_starts = spells.select("url", col("first_seen").alias("run_ts"), "spell_no")
    change = (
        when(isnull("spell_no"), "kept")
        .when(col("spell_no") == 1, "new")
        .otherwise("returned")
    )
    added_sightings = out.read("added_sightings").join(
        spell_starts, ["run_ts", "url"], "left"
    )
    return added_sightings.select(
        "run_ts", "url", change.alias("change"), *history.TRACKED_FIELDS, "page_run_ts"
    )


def page_versions_merge(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Incrementally update `page_versions`, which holds each url's page fields, valid from a run until `valid_to`.

    Only new captures are parsed. With `run_ts`, later runs are deferred to another call. `crawl_history_append` and
    `live_listing_refresh` maintain the same table in their folders, so this job can pre-parse pages for them during a crawl.
    """
    out = OutputFolder(spark, out_dir)
    published_notes = dict(out.notes)
    stage_page_versions(Tables(spark, data_dir), out, run_ts)
    if out.notes != published_notes:
        out.publish()
    return read_page_versions(out)


def trip_archive_merge(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Upsert captured planner responses into the `trip_legs` archive and return a summary of each archived plan.

    A plan's latest response with legs replaces all its earlier legs. The `plan_id` is stored with the legs, so loads are
    idempotent and order-independent. Only runs with new rows are parsed and rewritten.
    """
    tables = Tables(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    keys_by_table = {
        "trip_legs": [*PLAN_KEYS, "itin_pos", "leg_pos"],
        "plan_responses": ["plan_id"],
    }
    digests = {
        name: compute_run_digests(tables.read(name), *key_cols)
        for name, key_cols in keys_by_table.items()
    }
    leg_runs, response_runs = (
        find_changed_runs(digests[name], out.notes.get(name, {}))
        for name in keys_by_table
    )
    changed_runs = {*leg_runs, *response_runs}
    if changed_runs or "trip_legs" not in out:
        responses = planner.parse_answers(
            RunBatch(response_runs).select(tables.read_spread("plan_responses"))
        )
        incoming_dfs = [
            RunBatch(leg_runs).select(tables.read("trip_legs")),
            planner.flatten_legs(responses, ["plan_id", *PLAN_KEYS]),
        ]
        existing_dfs = (
            [out.read("trip_legs", run_parts(changed_runs))]
            if "trip_legs" in out
            else []
        )
        legs = conform_to_schema(
            stack(*incoming_dfs, *existing_dfs), _ARCHIVED_LEG_SCHEMA
        ).distinct()
        # After deduplication, each window partition is bounded by the responses for a single plan.
        is_newest = equal_null(
            "plan_id", F.max("plan_id").over(Window.partitionBy(*PLAN_KEYS))
        )
        legs = (
            legs.withColumn("is_newest", is_newest)
            .filter("is_newest")
            .drop("is_newest")
        )
        out.publish(
            {"trip_legs": replace_runs(legs.hint("rebalance", "run_ts"))}, **digests
        )

    itineraries_df = itineraries.itineraries(
        out.read("trip_legs"), plan_id=F.max("plan_id"), leg_count=count("*")
    )
    plan_aggs = {
        "plan_id": F.max("plan_id"),
        "itinerary_count": count("*"),
        "leg_count": F.sum("leg_count"),
    }
    plans = itineraries.build_plan_history(itineraries_df, **plan_aggs)
    return plans.select(
        *PLAN_KEYS, *plan_aggs, "shortest_sec", "previous_run_ts", "change_sec"
    )


def _stage_logged_runs(tables: Tables, out: OutputFolder) -> None:
    """Stage the log's finished runs that are new or have late-arriving rows."""
    finished_runs = tables.read("crawl_runs").filter(col("finished_ts").isNotNull())
    sightings = tables.read("sightings").join(finished_runs, "run_ts", "left_semi")
    digests = compute_run_digests(sightings, "sighting_id")
    changed_runs = RunBatch(
        find_changed_runs(digests, out.notes.get("logged_runs", {}))
    )
    # A run that was added from captures is superseded if it later appears in the log.
    registered_runs = {
        str(run_ts)
        for (run_ts,) in tables.read("crawl_runs").select("run_ts").collect()
    }
    added_runs = out.notes.get("added_runs", {})
    superseded_runs = [
        datetime.fromisoformat(run) for run in added_runs if run in registered_runs
    ]
    if not (changed_runs or superseded_runs) and "sightings" in out:
        return
    changed_sightings = changed_runs.select(sightings).select(
        *TABLE_SCHEMAS["sightings"]
    )
    changes = {
        "sightings": replace_runs(
            changed_sightings.hint("rebalance", "run_ts"), superseded_runs
        )
    }
    if superseded_runs:
        changes["added_sightings"] = replace_runs(
            out.read("added_sightings", []), superseded_runs
        )
    out.stage(
        changes,
        logged_runs=digests,
        added_runs={
            run: added_runs[run] for run in added_runs.keys() - registered_runs
        },
    )


def _stage_added_runs(
    tables: Tables, out: OutputFolder, run_ts: datetime | None
) -> None:
    """Stage the requested or stale captured runs, and `crawl_runs` if it may have changed."""
    fingerprints = _compute_capture_fingerprints(tables, out, run_ts)
    crawl_runs = tables.read("crawl_runs")
    stored_fingerprints = {
        run: fingerprint
        for run, fingerprint in out.notes.get("added_from", {}).items()
        if run in out.notes["added_runs"]
    }
    stale_runs = RunBatch(
        find_changed_runs(fingerprints, {} if run_ts else stored_fingerprints)
    )
    logged_digests = compute_run_digests(crawl_runs, "finished_ts")
    if stale_runs or "added_sightings" not in out:
        crawl_runs = crawl_runs.union(_stage_captured_runs(tables, out, stale_runs))
    elif logged_digests == out.notes.get("logged_calendar"):
        return
    if "crawl_runs" in out:
        crawl_runs = crawl_runs.union(
            out.read("crawl_runs").join(crawl_runs, "run_ts", "left_anti")
        )
    out.stage(
        {"crawl_runs": Replace(crawl_runs.coalesce(1))},
        added_from=stored_fingerprints | fingerprints,
        logged_calendar=logged_digests,
    )


def _compute_capture_fingerprints(
    tables: Tables, out: OutputFolder, run_ts: datetime | None
) -> dict[str, str]:
    """Update `page_versions` and return a fingerprint of the inputs of each captured run missing from the log."""
    unlogged_captures = filter_by_run(tables.read("search_pages"), run_ts).join(
        tables.read("crawl_runs"), "run_ts", "left_anti"
    )
    scan_digests = compute_run_digests(unlogged_captures, "capture_id")
    page_digests = stage_page_versions(tables, out, run_ts)
    fingerprints, cumulative_page_hash = {}, sha256()
    for run in sorted(scan_digests.keys() | page_digests.keys()):
        cumulative_page_hash.update(page_digests.get(run, "").encode())
        if run in scan_digests:
            fingerprints[run] = (
                f"{scan_digests[run]} {cumulative_page_hash.hexdigest()[:16]}"
            )
    return fingerprints


def _stage_captured_runs(
    tables: Tables, out: OutputFolder, runs: RunBatch
) -> DataFrame:
    """Stage the runs' sightings, record their id ranges in the `added_runs` note, and return their `crawl_runs` rows."""
    captures = runs.select(tables.read("search_pages"))
    last_fetch_times = materialize(
        captures.groupBy("run_ts").agg(F.max("fetched_ts").alias("logged_ts"))
    )
    snapshots = Snapshots(runs.select(tables.read_spread("search_pages")))
    complete_runs = RunBatch(snapshots.complete)
    versions = read_page_versions(out, since=min(runs.times, default=None))
    listings = _join_listing_attributes(
        tables, complete_runs.select(snapshots.links()).distinct(), versions
    )
    listings = with_row_numbers(
        materialize(listings), "number", asc("run_ts"), asc("url")
    ).join(last_fetch_times, "run_ts")

    other_id_ranges = {
        run: id_range
        for run, id_range in out.notes["added_runs"].items()
        if run not in map(str, runs.times)
    }
    logged_id_ranges = (
        tables.read("sightings")
        .agg(F.min("sighting_id"), F.max("sighting_id"))
        .dropna()
        .collect()
    )
    row_counts = dict(listings.groupBy("run_ts").count().collect())
    id_ranges = _allocate_id_ranges(
        {run: row_counts.get(run, 0) for run in runs.times},
        [*other_id_ranges.values(), *logged_id_ranges],
    )
    sightings = listings.withColumn(
        "sighting_id", col("number") + _id_offset(complete_runs, id_ranges)
    ).select(*TABLE_SCHEMAS["sightings"])

    added_sightings = listings.select(
        "run_ts", "url", *history.TRACKED_FIELDS, "page_run_ts"
    )
    changes = {
        "sightings": replace_runs(sightings, runs.times),
        "added_sightings": replace_runs(added_sightings, runs.times),
    }
    out.stage(
        changes,
        added_runs=other_id_ranges | {str(run): id_ranges[run] for run in id_ranges},
    )
    is_complete = col("run_ts").isin(list(map(timestamp, snapshots.complete)))
    return last_fetch_times.select("run_ts", when(is_complete, col("logged_ts")))


def _join_listing_attributes(
    tables: Tables, links: DataFrame, versions: DataFrame
) -> DataFrame:
    """Enrich each `run_ts` and `url` with the neighbourhood and the url's page fields as of that run."""
    page = struct(*_PAGE_FIELDS, col("run_ts").alias("page_run_ts")).alias("page")
    pages = versions.select("url", "run_ts", page)
    forward_filled = stack(links, pages).withColumn(
        "page", last("page", ignorenulls=True).over(history.url_timeline_window())
    )
    enriched_links = forward_filled.filter(col("run_no").isNotNull()).select(
        *links.columns, "page.*"
    )
    return enriched_links.join(
        tables.read("listing_attrs").select("url", "neighbourhood"), "url", "left"
    )


def _allocate_id_ranges(
    row_counts: Mapping[datetime, int], reserved_ranges: Collection
) -> dict[datetime, tuple[int, int]]:
    """Allocate each run an inclusive id range that does not overlap `reserved_ranges`.

    Ranges are derived from the run timestamp, which puts them far above the log's ids and gives later runs higher ids.
    """
    ranges = {}
    for run_ts, row_count in row_counts.items():
        first_id = int((run_ts - EPOCH).total_seconds()) * _IDS_PER_SECOND
        for low, high in sorted(map(tuple, [*reserved_ranges, *ranges.values()])):
            if low < first_id + row_count and first_id <= high:
                first_id = high + 1
        ranges[run_ts] = first_id, first_id + row_count - 1
    return ranges


def _id_offset(runs: RunBatch, id_ranges: Mapping[datetime, tuple[int, int]]) -> Column:
    """Return the per-run offset that converts a batch-wide row number into a sighting id."""
    offsets, first_row_number = [], 1
    for first_id, last_id in map(id_ranges.get, runs.times):
        offsets.append(first_id - first_row_number)
        first_row_number += last_id + 1 - first_id
    return get(lit(offsets).cast("array<bigint>"), col("run_no") - 1)
