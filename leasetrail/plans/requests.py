"""Jobs that build the crawler's request queues, so that listings get commute data on entering Live or by backfill.

These jobs share the main job's state folder. After scanning the searches and before the run is applied, the crawler
processes `detail_fetch_queue`, then repeats `new_listing_requests` until it returns no rows.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    greatest,
    isnotnull,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from leasetrail.functions.times import timestamp
from leasetrail.operators import enrichment, extraction, geocoding
from leasetrail.plans.crawl_run import find_complete_snapshot
from leasetrail.plans.geocoding import MAX_EDIT_DISTANCE, upsert_geocodes
from leasetrail.schemas import TIMESTAMP_TYPE, TRANSIT_CELLS, create_empty_df
from leasetrail.session import materialize
from leasetrail.settings import MAIN_DESTINATION, MISSING
from leasetrail.sources.outputs import Replace
from leasetrail.sources.state import StateFolder
from leasetrail.sources.tables import DataDir, Tables
from leasetrail.toolkit.keyed import join_lookup, stack


def detail_fetch_queue(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Write `fetch_queue` for the crawler: the pending run's URLs that are not in Live, flagged if they are in Lost.

    Only these pages need fetching, regardless of the snapshot size. The pending run is `run_ts` if given, otherwise the
    earliest complete run not yet applied to the state folder. The queue is empty if there is no pending run.
    """
    tables = Tables(spark, data_dir)
    folder = StateFolder(spark, out_dir, tables)
    new_urls = materialize(_find_new_urls(tables, folder, run_ts)[1])
    with folder.lost_among(new_urls) as previously_lost:
        lost_flags = previously_lost.select("url", lit(True).alias("was_lost"))
        return folder.save(
            "fetch_queue",
            new_urls.join(lost_flags, "url", "left").fillna(False, "was_lost"),
        )


def new_listing_requests(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Write `geocode_queue` and `plan_queue` with the outstanding requests for the pending run's new listings.

    An address stays queued until the geocoder returns `hit` or `no_result`. A geocoded listing stays queued until its
    latest plan to the main destination in this run has a non-error status. Returns the union of both queues,
    distinguished by the `service` column.
    """
    tables = Tables(spark, data_dir)
    folder = StateFolder(spark, out_dir, tables)
    run_ts, new_urls = _find_new_urls(tables, folder, run_ts)
    in_run = col("run_ts") == timestamp(run_ts)
    pages = extraction.normalize_fetches(
        tables.read_spread("detail_pages").filter(in_run)
    )
    listings = materialize(
        extraction.extract_requested_pages(pages, new_urls).select(
            "run_ts", "url", "address"
        )
    )

    responses = geocoding.parse_responses(
        geocoding.filter_responses_for_listings(
            tables.read_spread("geocode_responses"), listings
        )
    )
    hit_id = when(col("outcome") == "hit", col("lookup_id"))
    is_resolved = bool_or(col("outcome").isin("hit", "no_result")).alias("settled")
    latest_hit = max_by(struct("lat", "lon"), hit_id).alias("at")
    lookups = materialize(responses.groupBy("address").agg(is_resolved, latest_hit))
    addresses = (
        listings.filter(~col("address").isin("", MISSING)).drop("url").distinct()
    )

    geocoded = join_lookup(
        listings, lookups.select("address", "at.*").dropna(), ["address"], "inner"
    )
    plans = enrichment.get_plans_for_listings(
        tables.read_spread("plan_responses").filter(in_run), listings
    )
    plans = plans.groupBy("url").agg(
        (max_by("transit_status", "plan_id") != "ERROR").alias("settled")
    )
    trip_cols = enrichment.build_trip_request(
        tables.read("destinations"), to_date("run_ts")
    )

    def build_queue(service: str, candidates: DataFrame, *extra_cols) -> Replace:
        common_cols = (
            "run_ts",
            lit(service).alias("service"),
            "address",
            isnotnull("settled").alias("is_retry"),
        )
        return Replace(
            candidates.filter(~col("settled").eqNullSafe(True)).select(
                *common_cols, *extra_cols
            )
        )

    queues = {
        "geocode_queue": build_queue(
            "geocoder", addresses.join(lookups, "address", "left")
        ),
        "plan_queue": build_queue(
            "planner", geocoded.join(plans, "url", "left"), "url", *trip_cols
        ),
    }
    folder.publish(queues)
    return stack(*map(folder.read, queues))


def commute_backfill(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Backfill live listings whose enrichment failed, using cached or fallback coordinates and later plans.

    Every listing is geocoded against the updated `geocode_cache` using the first matching `geocode_tier`: exact,
    normalized, fuzzy or street. The result overwrites Live in the state folder, and planner requests for trips that
    are still missing go to `backfill_queue`. Returns each listing's `outcome`: kept, unlocated, repaired or needs_plan.
    """
    tables = Tables(spark, data_dir)
    folder = StateFolder(spark, out_dir, tables)
    places = geocoding.get_cached_places(
        upsert_geocodes(folder, tables.read_spread("geocode_responses"))
    )
    live = folder.load(parts=[]).live
    geocodes = geocoding.geocode_with_fuzzy_fallback(
        live.select("address").distinct(), places, MAX_EDIT_DISTANCE
    )
    geocoded = materialize(
        join_lookup(live.drop("geocode_tier", "lat", "lon"), geocodes, ["address"])
    )
    repaired = materialize(
        enrichment.repair_commutes(geocoded, tables.read_spread("plan_responses"))
    )

    latest_run = greatest(
        tables.read("plan_responses").agg(F.max("run_ts")).scalar(),
        timestamp(folder.last_run),
    )
    trip_cols = enrichment.build_trip_request(
        tables.read("destinations"), to_date(latest_run)
    )
    needs_plan = repaired.filter(col("outcome") == "needs_plan").withColumn(
        "dest_code", lit(MAIN_DESTINATION)
    )
    requests = Replace(needs_plan.select("url", "dest_code", *trip_cols, "is_retry"))
    folder.stage_live(repaired, backfill_queue=requests)
    folder.publish()
    return repaired.select(
        "url", "address", "geocode_tier", "lat", "lon", "outcome", *TRANSIT_CELLS
    )


def _find_new_urls(
    tables: Tables, folder: StateFolder, run_ts: datetime | None
) -> tuple[datetime | None, DataFrame]:
    """Return the pending run's timestamp, and the `run_ts` and `url` of its listings that are not in Live."""
    is_applied = run_ts and not folder.is_pending(run_ts)
    snapshot = (
        None
        if is_applied
        else find_complete_snapshot(tables, run_ts, after=folder.last_run)
    )
    if snapshot is None:
        return None, create_empty_df(
            tables.spark, {"url": "string", "run_ts": TIMESTAMP_TYPE}
        )
    return snapshot.complete[0], snapshot.links().distinct().join(
        folder.load().live, "url", "left_anti"
    )
