"""The main job: apply crawled runs to the stored Live and Lost tables.

A state folder holds `live`, `lost`, the `live_csv` export and one `summary` row per run. They are published atomically
with the last applied run, so a job interrupted at any point can be safely restarted.

Two options apply to all entry points. With `limits`, each run is validated first and rejected if it fails. With
`exports`, the folder maintains copies of the latest Live, Lost and CSV at those fixed paths from then on.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leasetrail.functions.times import timestamp
from leasetrail.operators import discovery, extraction, reconcile
from leasetrail.operators.quality_gate import PUBLISHED, Limits
from leasetrail.operators.reconcile import RunBatch
from leasetrail.plans.run_steps import (
    VERDICT_SCHEMA,
    Snapshots,
    apply_passing_runs,
    apply_runs,
    filter_after_run,
)
from leasetrail.schemas import (
    LOCATION_FIELDS,
    LOSS_FIELDS,
    PAGE_FIELDS,
    TRANSIT_CELLS,
    create_empty_df,
)
from leasetrail.session import run_in_parallel, materialize
from leasetrail.sources.exports import Exports
from leasetrail.sources.outputs import OutputFolder, replace_runs
from leasetrail.sources.state import StateFolder
from leasetrail.sources.tables import DataDir, Tables

RUNS_PER_VERSION = 30

log = logging.getLogger(__name__)


class IncompleteSnapshotError(RuntimeError):
    """Raised when a run's search pages do not cover all listings, so applying it would mark the missing ones as lost."""


class RejectedRunError(RuntimeError):
    """Raised when a run fails its quality checks. Its verdict is stored; Live, Lost and their exports are unchanged."""


def apply_run(
    spark: SparkSession,
    data_dir: DataDir,
    state_dir: str | None,
    run_ts: datetime | None = None,
    sheets_dir: DataDir | None = None,
    limits: Limits | None = None,
    exports: Exports | None = None,
) -> StateFolder:
    """Apply one run's captures to the state folder, defaulting to the earliest complete run.

    A new state folder is initialized from the sheets in `sheets_dir`, or starts empty. Applying a run at or before the
    last applied run is a no-op. A run that is incomplete or exceeds `limits` raises an error.
    """
    tables = Tables(spark, data_dir)
    folder = StateFolder(spark, state_dir, sheets_dir and Tables(spark, sheets_dir))
    folder.keep_exports(exports)
    if run_ts and not folder.is_pending(run_ts):
        return folder
    snapshot, _ = run_in_parallel(
        spark, [lambda: find_complete_snapshot(tables, run_ts), folder.preload]
    )
    if not snapshot or not folder.is_pending(*snapshot.complete):
        return folder
    if limits is None:
        apply_runs(tables, folder, snapshot, RunBatch(snapshot.complete))
        return folder
    (verdict,) = apply_passing_runs(
        tables, folder, snapshot, RunBatch(snapshot.complete), limits
    )
    if verdict.verdict != PUBLISHED:
        raise RejectedRunError(
            f"Run {verdict.run_ts} is refused as {verdict.verdict}; see run_verdicts in {folder.path}."
        )
    return folder


def incremental_run(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    run_ts: datetime | None = None,
    limits: Limits | None = None,
    exports: Exports | None = None,
) -> DataFrame:
    """Build the next transit-enriched Live and Lost tables from one run's captured pages and the saved sheets.

    Only urls that are not yet live are extracted and enriched. Returns one row per url with its `state`, or no rows
    until a run is complete. Without `run_ts`, the earliest complete run is always used, so the call is idempotent.
    Scheduled jobs that need to pick up new runs should use `catch_up_runs`.
    """
    return _read_current_listings(
        apply_run(spark, data_dir, out_dir, run_ts, data_dir, limits, exports)
    )


def first_run_bootstrap(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Bootstrap without saved state: extract, geocode and enrich every listing of the earliest complete run."""
    live = apply_run(spark, data_dir, out_dir).load().live
    return live.select(
        "url", *PAGE_FIELDS, "first_seen", *LOCATION_FIELDS, *TRANSIT_CELLS
    )


def catch_up_runs(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    runs_per_version: int = RUNS_PER_VERSION,
    limits: Limits | None = None,
    exports: Exports | None = None,
) -> DataFrame:
    """Apply every pending complete run in order, and return the final Live and Lost like `incremental_run`.

    The state is rewritten once per `runs_per_version` runs rather than once per run. Incomplete runs are skipped and
    listed in the folder's `skipped_runs` note. A skipped run is still applied if it completes before a later run is applied.
    """
    tables = Tables(spark, data_dir)
    folder = StateFolder(spark, out_dir, tables)
    _apply_pending_runs(tables, folder, runs_per_version, limits, exports)
    return _read_current_listings(folder)


def run_quality_gate(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    runs_per_version: int = RUNS_PER_VERSION,
    limits: Limits | None = None,
    exports: Exports | None = None,
) -> DataFrame:
    """Validate each pending run and publish only those that pass to Live, Lost and their exports.

    Equivalent to `catch_up_runs` with the default `Limits`, and with exports in `latest/` unless the folder has others
    configured. A rejected run is revalidated on each call until a later run is published, so it can still pass after
    late responses arrive or limits are relaxed. Its failing listings are written to `rejected_listings`.

    Returns the stored `run_verdicts`: each run's verdict and counts, and the resulting row counts of Live and Lost.
    """
    tables = Tables(spark, data_dir)
    folder = StateFolder(spark, out_dir, tables)
    exports = exports or Exports(**folder.notes.get("exports", {}))
    _apply_pending_runs(tables, folder, runs_per_version, limits or Limits(), exports)
    return (
        folder.read("run_verdicts")
        if "run_verdicts" in folder
        else create_empty_df(spark, VERDICT_SCHEMA)
    )


def run_summary(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Dry-run each complete run against the saved sheets, counting snapshot, new, failed, lost, live and lost history.

    Uses urls only; no listing page is parsed. Writes `summary`, one row per run.
    """
    tables = Tables(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    snapshots = Snapshots(tables.read_spread("search_pages"))
    live, lost = (
        sheet.select("url").dropna().distinct() for sheet in tables.read_sheets()
    )
    runs = RunBatch(snapshots.complete)
    successful_fetches = extraction.normalize_fetches(
        tables.read("detail_pages")
    ).filter("ok")
    live_intervals = materialize(
        reconcile.find_stays(live, snapshots.links(), successful_fetches, runs)
    )
    out.publish(
        {
            "summary": replace_runs(
                reconcile.summarize_runs(live_intervals, runs, lost, lost)
            )
        }
    )
    return out.read("summary")


def find_complete_snapshot(
    tables: Tables, run_ts: datetime | None, after: datetime | None = None
) -> Snapshots | None:
    """Return the snapshot of `run_ts`, which must be complete, or else of the earliest complete run later than `after`."""
    captures = filter_after_run(tables.read("search_pages"), after)
    candidates = (
        [(run_ts,)]
        if run_ts
        else sorted(discovery.find_candidate_runs(captures).collect())
    )
    for (candidate,) in candidates:
        snapshot = Snapshots(
            tables.read_spread("search_pages").filter(
                col("run_ts") == timestamp(candidate)
            )
        )
        if snapshot.complete:
            return snapshot
    if run_ts:
        raise IncompleteSnapshotError(
            f"The search pages of run {run_ts} are missing or incomplete."
        )
    return None


def _apply_pending_runs(
    tables: Tables,
    folder: StateFolder,
    runs_per_version: int,
    limits: Limits | None,
    exports: Exports | None,
) -> None:
    folder.keep_exports(exports)
    captures = filter_after_run(tables.read_spread("search_pages"), folder.last_run)
    snapshots, _ = run_in_parallel(
        tables.spark, [lambda: Snapshots(captures), folder.preload]
    )
    previously_skipped = folder.notes.get("skipped_runs", [])
    skipped_runs = sorted(
        {*previously_skipped, *map(str, snapshots.incomplete)}
        - set(map(str, snapshots.complete))
    )
    for run_ts in snapshots.incomplete:
        log.warning("Skipping run %s: its snapshot is incomplete.", run_ts)
    if skipped_runs != previously_skipped:
        folder.publish(skipped_runs=skipped_runs)

    pending_runs = (
        sorted(snapshots.complete + snapshots.incomplete)
        if limits
        else snapshots.complete
    )
    for start in range(0, len(pending_runs), runs_per_version):
        runs = RunBatch(pending_runs[start : start + runs_per_version])
        if limits:
            apply_passing_runs(tables, folder, snapshots, runs, limits)
        else:
            apply_runs(tables, folder, snapshots, runs)


def _read_current_listings(folder: StateFolder) -> DataFrame:
    listings = (
        folder.load()
        .combined()
        .select(
            "url", "state", *PAGE_FIELDS, "first_seen", *TRANSIT_CELLS, *LOSS_FIELDS
        )
    )
    return listings if folder.last_run else listings.limit(0)
