"""Jobs that derive each run's listings and each scan's outcome from the captured search pages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from leasetrail.operators import discovery
from leasetrail.operators.reconcile import RunBatch
from leasetrail.plans.inputs import filter_by_run
from leasetrail.session import materialize
from leasetrail.sources.loads import find_changed_runs, compute_run_digests
from leasetrail.sources.outputs import OutputFolder, Replace, replace_runs, run_parts
from leasetrail.sources.tables import DataDir, Tables
from leasetrail.toolkit.keyed import stack


def snapshot_discover(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Extract each run's distinct listing urls from the captured search pages, with a `run_complete` flag.

    Writes `snapshots`, and each run's completeness status to `runs`. Both are partitioned by run, so a rerun overwrites
    only the runs it covers. With `run_ts`, only that run's pages are read.
    """
    pages, scan_ends = _load_scans(spark, data_dir, run_ts)
    out = OutputFolder(spark, out_dir)
    urls = discovery.get_snapshot_links(pages, scan_ends).distinct()
    out.publish(
        {
            "snapshots": replace_runs(urls),
            "runs": replace_runs(discovery.compute_run_completeness(scan_ends)),
        }
    )
    return out.read("snapshots")


def discovery_page_stats(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return per-page counts for each scan: listings found, listings new to the scan, and the running total."""
    return discovery.compute_page_progress(*_load_scans(spark, data_dir))


def scan_completeness(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report each scan's end page and outcome, with counts of repeated pages and of captures past the end."""
    return discovery.build_scan_report(*_load_scans(spark, data_dir))


def saved_search_tracking(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Maintain Live and Lost listings per scanned search, and report the changes from its latest complete scan.

    Each search advances on its own complete scans, so a failed scan does not block other searches. Atomically publishes
    `search_live`, `search_lost`, `last_scans` (the last applied scan per search) and `skipped_scans` (incomplete scans).

    Subsequent calls parse only runs with new captures and merge new scans into the stored state. A search with a
    late-arriving capture at or before its last applied scan is rebuilt from the links stored for each run.
    """
    tables = Tables(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    digests = compute_run_digests(tables.read("search_pages"), "capture_id")
    is_incremental = "scan_digests" in out
    changed_runs = RunBatch(
        find_changed_runs(digests, out.notes["parsed_runs"] if is_incremental else {})
    )
    if changed_runs or not is_incremental:
        checksum = struct(
            count("*").alias("captures"), F.sum(F.hash("capture_id")).alias("checksum")
        )
        scan_digests = (
            changed_runs.select(tables.read("search_pages"))
            .groupBy(*discovery.SCAN_KEYS)
            .agg(checksum.alias("digest"))
        )
        searches_to_rebuild = (
            _find_searches_with_late_captures(out, scan_digests, changed_runs)
            if is_incremental
            else None
        )
        pages, scan_ends = discovery.parse_scans(
            changed_runs.select(tables.read_spread("search_pages"))
        )
        complete_scans = scan_ends.filter("outcome = 'complete'")
        skipped_scans = scan_ends.filter("outcome != 'complete'")
        links = discovery.filter_scanned_pages(pages, complete_scans).select(
            *discovery.SCAN_KEYS, "links"
        )
        scan_tables = {
            "scans": complete_scans,
            "skipped_scans": skipped_scans,
            "scan_links": links,
            "scan_digests": scan_digests,
        }
        out.stage(
            {name: replace_runs(df) for name, df in scan_tables.items()},
            parsed_runs=digests,
        )

        listings, scans = (
            _track_incrementally(out, links, complete_scans, searches_to_rebuild)
            if is_incremental
            else _track_from_scratch(links, complete_scans)
        )
        listings, last_scans = materialize(listings), scans.groupBy("search_id").agg(
            F.max("run_ts").alias("run_ts")
        )
        changes = {
            f"search_{state}": Replace(listings.filter(col("state") == state))
            for state in ("live", "lost")
        }
        out.publish({**changes, "last_scans": Replace(last_scans)})
    return stack(out.read("search_live"), out.read("search_lost"))


def _find_searches_with_late_captures(
    out: OutputFolder, scan_digests: DataFrame, runs: RunBatch
) -> DataFrame:
    changed_scans = scan_digests.join(
        out.read("scan_digests", run_parts(runs.times)),
        scan_digests.columns,
        "left_anti",
    )
    last_scans = out.read("last_scans").withColumnRenamed("run_ts", "last_scan")
    return materialize(
        changed_scans.join(last_scans, "search_id")
        .filter("run_ts <= last_scan")
        .select("search_id")
        .distinct()
    )


def _track_from_scratch(
    links: DataFrame, scans: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each search's listings, computed from the given complete scans only, and the keys of those scans."""
    return discovery.track_searches(links, scans), scans.select(*discovery.SCAN_KEYS)


def _track_incrementally(
    out: OutputFolder,
    links: DataFrame,
    scans: DataFrame,
    searches_to_rebuild: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Like `_track_from_scratch`, but resume from the stored state. History is read only for `searches_to_rebuild`."""
    input_dfs = (
        stack(out.read("search_live"), out.read("search_lost")),
        out.read("last_scans"),
        scans,
    )
    previous_state, last_scans, scans = (
        df.join(searches_to_rebuild, "search_id", "left_anti") for df in input_dfs
    )
    scans = scans.join(
        last_scans.withColumnRenamed("run_ts", "last_scan"), "search_id", "left"
    )
    scans = scans.filter("last_scan IS NULL OR run_ts > last_scan").select(
        *discovery.SCAN_KEYS
    )
    updated = discovery.update_search_tracking(
        previous_state, last_scans, links, scans
    ), stack(last_scans, scans)
    if searches_to_rebuild.isEmpty():
        return updated
    rebuilt = _track_from_scratch(
        out.read("scan_links"),
        out.read("scans").join(searches_to_rebuild, "search_id", "left_semi"),
    )
    return tuple(map(stack, updated, rebuilt))


def _load_scans(
    spark: SparkSession, data_dir: DataDir, run_ts: datetime | None = None
) -> tuple[DataFrame, DataFrame]:
    return discovery.parse_scans(
        filter_by_run(Tables(spark, data_dir).read_spread("search_pages"), run_ts)
    )
