"""Steps of the main job that apply a batch of runs to a state folder, with or without the quality gate."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, isnull, when

from leasetrail.functions.times import timestamp
from leasetrail.operators import (
    discovery,
    enrichment,
    extraction,
    geocoding,
    quality_gate,
    reconcile,
)
from leasetrail.operators.extraction import PAGE
from leasetrail.operators.quality_gate import PUBLISHED, Limits, Verdict
from leasetrail.operators.reconcile import RunBatch
from leasetrail.schemas import TIMESTAMP_TYPE, to_ddl
from leasetrail.session import run_in_parallel, materialize
from leasetrail.sources.outputs import Append, Replace, replace_runs
from leasetrail.sources.state import StateFolder
from leasetrail.sources.tables import Tables
from leasetrail.toolkit.keyed import stack

VERDICT_SCHEMA = {
    "run_ts": TIMESTAMP_TYPE,
    "verdict": "string",
    **dict.fromkeys(
        [
            "new_count",
            "unparsed_count",
            "unlocated_count",
            "live_count",
            "lost_history_count",
        ],
        "bigint",
    ),
}

log = logging.getLogger(__name__)


class Snapshots:
    """Search pages for a set of runs, parsed once, with the runs classified as complete or incomplete."""

    def __init__(self, search_pages: DataFrame):
        self._pages, self._ends = discovery.parse_scans(search_pages)
        run_statuses = sorted(discovery.compute_run_completeness(self._ends).collect())
        self.complete = [run.run_ts for run in run_statuses if run.run_complete]
        self.incomplete = [run.run_ts for run in run_statuses if not run.run_complete]

    def links(self) -> DataFrame:
        return discovery.filter_scanned_pages(self._pages, self._ends).select(
            "run_ts", explode("links").alias("url")
        )


def apply_runs(
    tables: Tables, folder: StateFolder, snapshots: Snapshots, runs: RunBatch
) -> None:
    """Apply the given complete runs and publish the resulting state as a single version."""
    _stage_runs(tables, folder, snapshots, runs)
    folder.publish()
    log.info(
        "Applied %d run(s) up to %s to %s.", len(runs), runs.times[-1], folder.path
    )


def apply_passing_runs(
    tables: Tables,
    folder: StateFolder,
    snapshots: Snapshots,
    runs: RunBatch,
    limits: Limits,
) -> list[Verdict]:
    """Apply the runs that pass the quality gate, and publish the new state and all verdicts as a single version.

    Listings that fail checks in rejected runs are written to `rejected_listings`. Nothing is published if every run is
    rejected with the same verdict as the one already stored.
    """
    prev_state = folder.load()
    stays = _find_stays(tables, prev_state.live, snapshots, runs)
    listings = _extract_geocoded_listings(
        tables, quality_gate.find_new_listing_candidates(stays, runs), runs
    )
    results = dict(
        quality_gate.evaluate_runs(
            prev_state.live,
            snapshots.links(),
            listings,
            runs,
            snapshots.complete,
            limits,
        )
    )
    rejected = [verdict for verdict in results if verdict.verdict != PUBLISHED]
    for verdict in rejected:
        log.warning(
            "Refusing run %s as %s: of %d new listings %d are unparsed and %d unlocated.",
            *verdict,
        )
    stored = (
        {row.run_ts: row for row in folder.read("run_verdicts").collect()}
        if "run_verdicts" in folder
        else {}
    )
    if all(
        verdict in rejected
        and stored.get(verdict.run_ts, ())[: len(verdict)] == verdict
        for verdict in results
    ):
        return rejected

    row_counts = {}
    if next(iter(results)) in rejected:
        row_counts[runs.times[0]] = tuple(
            run_in_parallel(
                tables.spark, [prev_state.live.count, prev_state.lost.count]
            )
        )
    if passed := RunBatch(
        [verdict.run_ts for verdict in results if verdict not in rejected]
    ):
        _stage_runs(
            tables, folder, snapshots, passed, listings, None if rejected else stays
        )
        summary = folder.read("summary", [str(passed.times[-1])]).collect()
        row_counts |= {
            row.run_ts: (row.live_count, row.lost_history_count) for row in summary
        }
    for verdict in results:
        stored[verdict.run_ts] = (
            *verdict,
            *row_counts[max(run for run in row_counts if run <= verdict.run_ts)],
        )
    failed_checks = quality_gate.find_failed_checks(
        stack(listings.limit(0), *map(results.get, rejected))
    )
    verdicts = _build_verdict_table(tables, sorted(stored.values()))
    folder.publish(
        {
            "run_verdicts": Replace(verdicts),
            "rejected_listings": replace_runs(failed_checks, runs.times),
        }
    )
    return list(results)


def filter_after_run(df: DataFrame, run_ts: datetime | None) -> DataFrame:
    return df.filter(col("run_ts") > timestamp(run_ts)) if run_ts else df


def _stage_runs(
    tables: Tables,
    folder: StateFolder,
    snapshots: Snapshots,
    runs: RunBatch,
    listings: DataFrame | None = None,
    stays: DataFrame | None = None,
) -> None:
    """Stage the state and summary that result from applying `runs`.

    Only URLs are read from the full Lost history, and only partitions that gain or lose a listing are rewritten.
    Pass `listings` and `stays` if they are already available to avoid recomputing them.
    """
    prev_state = folder.load()
    stays = (
        _find_stays(tables, prev_state.live, snapshots, runs)
        if stays is None
        else stays
    )
    page_keys = reconcile.find_pages_to_extract(stays, runs)
    tasks = [
        lambda: (
            _extract_geocoded_listings(tables, page_keys, runs)
            if listings is None
            else listings.join(page_keys, list(PAGE))
        ),
        lambda: materialize(
            enrichment.get_latest_trips(
                runs.select(tables.read_spread("plan_responses")), page_keys, PAGE
            )
        ),
        partial(folder.parts_touched, stays, reconcile.find_new_losses(stays, runs)),
    ]
    geocoded, trips, partitions = run_in_parallel(tables.spark, tasks)
    enriched = enrichment.join_trips(geocoded, trips, PAGE).withColumnRenamed(
        "run_ts", "first_seen"
    )
    enriched = enriched.withColumn(
        "geocode_tier", when(isnull("lat"), "none").otherwise("exact")
    )
    affected = prev_state if partitions is None else folder.load(partitions)
    last_run = runs.times[-1]
    summary = Append(
        reconcile.summarize_runs(stays, runs, prev_state.lost, affected.lost),
        str(last_run),
    )
    folder.stage_state(
        reconcile.build_next_state(affected, stays, enriched, runs),
        last_run,
        partitions,
        summary=summary,
    )


def _find_stays(
    tables: Tables, live: DataFrame, snapshots: Snapshots, runs: RunBatch
) -> DataFrame:
    fetched = extraction.normalize_fetches(tables.read("detail_pages")).filter("ok")
    return materialize(reconcile.find_stays(live, snapshots.links(), fetched, runs))


def _extract_geocoded_listings(
    tables: Tables, page_keys: DataFrame, runs: RunBatch
) -> DataFrame:
    """Extract listing records from the requested pages and geocode their addresses."""
    pages = extraction.normalize_fetches(
        runs.select(tables.read_spread("detail_pages"))
    )
    listings = materialize(extraction.extract_requested_pages(pages, page_keys))
    places = geocoding.build_gazetteer(
        geocoding.filter_responses_for_listings(
            tables.read_spread("geocode_responses"), listings
        )
    )
    return materialize(geocoding.geocode_exact(listings, places))


def _build_verdict_table(tables: Tables, rows: Sequence[tuple]) -> DataFrame:
    """Build the verdict table as a single partition; it has one row per run, so it stays small."""
    return tables.spark.createDataFrame(
        [tuple(row) for row in rows], to_ddl(VERDICT_SCHEMA)
    ).repartition(1)
