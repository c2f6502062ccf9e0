"""State recovery jobs: rebuild the state from history and refresh live rows that were misparsed or have changed."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, inline, lit, size, when

from leasetrail.functions import display
from leasetrail.functions.address import with_address_parts
from leasetrail.operators import history, itineraries, planner, refresh
from leasetrail.operators.quality_gate import Limits
from leasetrail.operators.reconcile import State
from leasetrail.plans.crawl_run import catch_up_runs
from leasetrail.schemas import (
    LOST_STATE_SCHEMA,
    PAGE_FIELDS,
    TRANSIT_CELLS,
    conform_to_schema,
)
from leasetrail.session import (
    run_in_parallel,
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)
from leasetrail.settings import LOST_REMARK
from leasetrail.sources.exports import Exports
from leasetrail.sources.outputs import Append, Replace
from leasetrail.sources.page_versions import read_page_versions, stage_page_versions
from leasetrail.sources.state import CorruptState, RebuiltStateFolder, StateFolder
from leasetrail.sources.tables import DataDir, Tables
from leasetrail.toolkit.keyed import join_lookup

log = logging.getLogger(__name__)


def lifecycle_rebuild(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Rebuild Live and Lost from the full sightings history, for recovery or audit.

    Each URL gets its latest spell and the field values from the start of that spell, matching the result of
    reconciling every run in order. The output is a state folder that the main job can resume from. Its listings have
    no commutes until `commute_backfill` adds them; `state_recovery` restores them from the trip archive instead.
    """
    listings = _restore_state(
        Tables(spark, data_dir), RebuiltStateFolder(spark, out_dir)
    )
    return listings.select(
        "url", "state", "first_seen", "last_seen", "lost_date", "raw_address", "price"
    )


def state_recovery(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    limits: Limits | None = None,
    exports: Exports | None = None,
) -> DataFrame:
    """Restore a missing or corrupt state from history, including commutes, then apply any newer runs.

    Listings are rebuilt as in `lifecycle_rebuild` and joined to their latest archived plan to the main destination.
    The sheets are not used. The restored state is a new version that shares no files with the corrupt one, which stays
    on disk. A valid state is only caught up, and a folder with an incompatible state format is rejected.
    """
    tables = Tables(spark, data_dir)
    path = out_dir or new_scratch_path(spark)
    if not _has_valid_state(spark, path):
        commutes = itineraries.build_transit_cells(
            materialize(itineraries.get_latest_plans(tables.read("trip_legs")))
        )
        _restore_state(tables, RebuiltStateFolder(spark, path), commutes)
    return catch_up_runs(spark, data_dir, path, limits=limits, exports=exports)


def live_listing_refresh(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Refresh live rows from newer pages: fix misparsed fields, apply changes and update commutes.

    Operates on the main job's state folder and does not modify Lost. Each change is logged once in `field_changes`,
    and `refetch_queue` lists the URLs still missing an address or price. A listing whose new address has no trips yet
    is queued in `stale_commutes` for a later call to update. Parsing is incremental: only new pages are processed.

    Returns each live row with its `changed_fields`, its `commute` (kept, renewed or stale) and `needs_fetch`.
    """
    tables = Tables(spark, data_dir)
    folder = StateFolder(spark, out_dir, tables)
    stage_page_versions(tables, folder)
    live = folder.load([]).live
    join_keys = ["url", "first_seen", "address"]
    min_first_seen = live.agg(
        when(count("first_seen") == count("*"), F.min("first_seen"))
    ).first()[0]
    records = materialize(
        refresh.filter_records_since_first_seen(
            live, read_page_versions(folder, min_first_seen)
        )
    )

    listings = refresh.refresh_fields(live, records)
    if "stale_commutes" in folder:
        stale_commutes = folder.read("stale_commutes").select(
            *join_keys, lit(True).alias("waiting")
        )
        listings = (
            join_lookup(listings, stale_commutes, join_keys)
            .withColumn("moved", coalesce("waiting", "moved"))
            .drop("waiting")
        )
    responses = map(tables.read_spread, ("geocode_responses", "plan_responses"))
    needs_fetch = refresh.is_missing("raw_address") | refresh.is_missing("price")
    listings = refresh.refresh_commutes(
        materialize(listings), records, *responses
    ).withColumn("needs_fetch", needs_fetch)
    listings, change_metrics = materialize_with_metrics(
        listings, rows=expr("count_if(size(changes) > 0 OR commute != 'kept')")
    )

    queues = {
        "refetch_queue": Replace(listings.filter("needs_fetch").select("url")),
        "stale_commutes": Replace(
            listings.filter(col("commute") == "stale").select(*join_keys, "lat", "lon")
        ),
    }
    if change_metrics["rows"] or "field_changes" not in folder:
        change_log = Append(
            listings.select("url", inline("changes")), f"after version {folder.version}"
        )
        folder.stage_live(listings, field_changes=change_log, **queues)
    else:
        folder.stage(queues)
    folder.publish()
    changed_fields = col("changes.field_name").alias("changed_fields")
    return listings.select(
        "url",
        *PAGE_FIELDS,
        "first_seen",
        *TRANSIT_CELLS,
        changed_fields,
        "commute",
        "needs_fetch",
    )


def _has_valid_state(spark: SparkSession, path: str) -> bool:
    try:
        folder = StateFolder(spark, path)
        if "live" in folder:
            folder.verify()
        return "live" in folder
    except CorruptState as exc:
        log.warning("%s Restoring the state from the history.", exc)
        return False


def _restore_state(
    tables: Tables, folder: RebuiltStateFolder, commutes: DataFrame | None = None
) -> DataFrame:
    """Publish the state as of the latest finished run and return the listings rebuilt from the sightings history."""
    sightings = tables.read("sightings")
    crawl_runs = tables.read("crawl_runs")
    spells = history.spells(sightings, history.finished_runs(crawl_runs)).filter(
        history.is_latest_spell()
    )
    lifecycles = spells.select(
        "url",
        history.spell_state().alias("state"),
        "first_seen",
        "last_seen",
        "lost_date",
    )
    rebuilt = with_address_parts(
        history.with_first_sighting(
            lifecycles, sightings, list(refresh.REFRESHED_FIELDS)
        )
    )
    tasks = [
        lambda: materialize(rebuilt),
        lambda: history.get_last_two_runs(crawl_runs),
    ]
    listings, (last_run, _) = run_in_parallel(tables.spark, tasks)

    state_df = conform_to_schema(
        listings.join(commutes, "url", "left") if commutes else listings,
        {**LOST_STATE_SCHEMA, "state": "string"},
    )
    derived_cols = {
        "included_count": size(display.parse_included_items(col("included"))),
        "status": when(col("state") == "lost", LOST_REMARK),
    }
    state_df = state_df.withColumns(derived_cols).fillna(
        {"address": "", "unit_details": "", "transit_status": "ERROR"}
    )
    folder.stage_state(
        State.split(planner.fill_transit_placeholders(state_df)), last_run
    )
    folder.publish()
    return listings
