"""Jobs that build trip planner requests, validate the responses and enrich listings with the best trips."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_and,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    to_date,
    when,
)

from leasetrail.operators import geocoding, planner, reconcile
from leasetrail.operators.enrichment import enrich_listings
from leasetrail.plans.inputs import filter_by_run
from leasetrail.schemas import LOCATION_FIELDS, TRANSIT_CELLS
from leasetrail.session import materialize
from leasetrail.settings import MAX_ITINERARIES, TRIP_TIME
from leasetrail.sources.outputs import OutputFolder, replace_runs
from leasetrail.sources.tables import DataDir, Tables
from leasetrail.toolkit.ordered import with_row_numbers


def transit_enrich(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Enrich each Live sheet row with coordinates and its fewest-transfer and shortest trips to the main destination.

    Writes `enriched_listings`. A failed lookup or invalid response affects only that listing's `transit_status`.
    """
    tables = Tables(spark, data_dir)
    listings = tables.read_sheet("live_listings").drop(*TRANSIT_CELLS)
    gazetteer = geocoding.build_gazetteer(tables.read_spread("geocode_responses"))
    enriched = enrich_listings(
        listings, gazetteer, tables.read_spread("plan_responses")
    )
    saved = OutputFolder(spark, out_dir).save("enriched_listings", enriched)
    return saved.select("row_no", "url", "address", *LOCATION_FIELDS, *TRANSIT_CELLS)


def plan_status(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Classify each planner response as OK, NO_ROUTE or ERROR with a reason; write error bodies to `quarantined_plans`."""
    is_error = col("transit_status") == "ERROR"
    responses = _answers(spark, data_dir).withColumn(
        "body", when(is_error, col("body"))
    )
    statuses = materialize(responses.drop("itineraries").distinct())
    OutputFolder(spark, out_dir).save("quarantined_plans", statuses.filter(is_error))
    return statuses.select("plan_id", "transit_status", "reason")


def plan_best_routes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each planner response's fewest-transfer and shortest trips: duration, transfers, routes and frequencies."""
    return planner.select_best_trips(
        _answers(spark, data_dir), ["plan_id", "url"]
    ).distinct()


def plan_legs_flatten(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Flatten valid planner responses, optionally for one run, into `trip_legs`: one row per leg, partitioned by run."""
    legs = planner.flatten_legs(
        _answers(spark, data_dir, run_ts), ["plan_id", "url", "dest_code", "run_ts"]
    ).distinct()
    runs = (
        filter_by_run(Tables(spark, data_dir).read("plan_responses"), run_ts)
        .select("run_ts")
        .distinct()
    )
    out = OutputFolder(spark, out_dir)
    out.publish({"trip_legs": replace_runs(legs), "flattened_runs": replace_runs(runs)})
    return out.read("trip_legs")


def plan_request_matrix(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write `plan_requests`: the pairs of geocoded listing and destination that still need a planner request.

    Pairs with a valid response, including "no route", are skipped. Pairs with only errors are flagged as retries.
    """
    tables = Tables(spark, data_dir)
    listings = reconcile.deduplicate_sheet(
        tables.read_sheet("live_listings").select("row_no", "url", "address")
    )
    geocoded = geocoding.geocode_exact(
        listings, geocoding.build_gazetteer(tables.read_spread("geocode_responses"))
    )
    origins = geocoded.select(
        "url", col("lat").alias("from_lat"), col("lon").alias("from_lon")
    ).dropna()

    destinations = tables.read("destinations").toDF("dest_code", "to_lat", "to_lon")
    numbered_destinations = with_row_numbers(destinations, "dest_no", asc("dest_code"))
    pairs = origins.withColumn(
        "dest_no", explode(sequence(lit(1), lit(destinations.count())))
    )

    responses_by_pair = _answers(spark, data_dir).groupBy("url", "dest_code")
    outcomes = responses_by_pair.agg(
        bool_and(col("transit_status") == "ERROR").alias("only_failed")
    )
    trip_date = tables.read("plan_responses").agg(to_date(F.max("run_ts"))).scalar()
    requests = (
        pairs.join(numbered_destinations, "dest_no")
        .join(outcomes, ["url", "dest_code"], "left")
        .filter(coalesce("only_failed", lit(True)))
        .select(
            *["url", "dest_code", "from_lat", "from_lon", "to_lat", "to_lon"],
            trip_date.alias("trip_date"),
            lit(TRIP_TIME).alias("trip_time"),
            lit(MAX_ITINERARIES).alias("max_itineraries"),
            col("only_failed").isNotNull().alias("is_retry"),
        )
    )
    return OutputFolder(spark, out_dir).save("plan_requests", requests)


def _answers(
    spark: SparkSession, data_dir: DataDir, run_ts: datetime | None = None
) -> DataFrame:
    return planner.parse_answers(
        filter_by_run(Tables(spark, data_dir).read_spread("plan_responses"), run_ts)
    )
