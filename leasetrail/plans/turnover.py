"""Listing turnover metrics by week, run, neighbourhood, cohort and building.

Durations are whole days, so their cardinality is bounded by the date range and Spark's exact `percentile` is safe here.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    datediff,
    desc,
    explode,
    lag,
    lead,
    lit,
    lower,
    max_by,
    percentile,
    product,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from leasetrail.functions.address import has_street_number, with_address_parts
from leasetrail.functions.times import week_start
from leasetrail.operators import history
from leasetrail.plans.inputs import read_sightings_and_runs
from leasetrail.session import materialize
from leasetrail.sources.tables import DataDir, Tables
from leasetrail.toolkit import bitsets
from leasetrail.toolkit.keyed import join_lookup, latest, stack
from leasetrail.toolkit.ordered import value_band, with_preceding_sum

HORIZON_DAYS = [7, 14, 28]


def weekly_new_listings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count new, returned and lost listings for each week that has a finished run."""
    sightings, runs = read_sightings_and_runs(spark, data_dir)
    return compute_weekly_flow(history.spells(sightings, runs), runs)


def compute_weekly_flow(spells: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the result of `weekly_new_listings` from precomputed spells and their runs."""
    start_event = when(col("spell_no") == 1, "new").otherwise("returned")
    event_times = create_map(start_event, "first_seen", lit("lost"), "lost_date")
    events = spells.select(explode(event_times).alias("event", "run_ts")).dropna()
    return (
        stack(events, runs.select("run_ts"))
        .groupBy(week_start("run_ts").alias("week_start"))
        .agg(
            *(
                count_if(col("event") == event).alias(f"{event}_count")
                for event in ("new", "returned", "lost")
            )
        )
        .withColumn(
            "cumulative_new", F.sum("new_count").over(Window.orderBy("week_start"))
        )
    )


def run_inventory_flow(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the live listing count, inflow, outflow and median listing age in days for each run.

    Spells are pre-aggregated by first and last run before being exploded across runs.
    """
    sightings, runs = read_sightings_and_runs(spark, data_dir)
    cohort_window = Window.partitionBy("first_run").orderBy(desc("last_run"))
    interval_start = coalesce(lead("last_run").over(cohort_window) + 1, "first_run")
    inventory = (
        history.spells(sightings, runs)
        .groupBy("first_run", "first_seen", "last_run")
        .count()
        .withColumns(
            {
                "alive": F.sum("count").over(cohort_window),
                "steady_since": interval_start,
            }
        )
        .select(
            "first_run",
            "first_seen",
            "alive",
            explode(sequence("steady_since", "last_run")).alias("run_no"),
        )
    )
    active_count = zeroifnull("alive")
    outflow = (
        lag("live_count", default=0).over(Window.orderBy("run_ts"))
        + col("appeared_count")
        - col("live_count")
    )
    return (
        runs.join(inventory, "run_no", "left")
        .groupBy("run_ts")
        .agg(
            F.sum(active_count).alias("live_count"),
            F.sum(
                when(col("first_run") == col("run_no"), active_count).otherwise(0)
            ).alias("appeared_count"),
            percentile(datediff("run_ts", "first_seen"), 0.5, active_count).alias(
                "median_age_days"
            ),
        )
        .select(
            "run_ts",
            "live_count",
            "appeared_count",
            outflow.alias("lost_count"),
            "median_age_days",
        )
    )


def active_duration_stats(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize days on market per neighbourhood; open spells are counted but excluded from duration statistics."""
    sightings, runs = read_sightings_and_runs(spark, data_dir)
    days = history.days_until_lost()
    spells = history.spells(sightings, runs).select("url", "first_seen", "lost_date")
    return (
        history.with_first_sighting(spells, sightings, ["neighbourhood"])
        .groupBy("neighbourhood")
        .agg(
            count(days).alias("lost_spells"),
            count_if(days.isNull()).alias("open_spells"),
            avg(days).alias("mean_days"),
            percentile(days, 0.5).alias("median_days"),
            percentile(days, 0.9).alias("p90_days"),
        )
    )


def neighbourhood_turnover(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank neighbourhoods by lost spells per listing, using the neighbourhood of each listing's latest sighting."""
    sightings, runs = read_sightings_and_runs(spark, data_dir)
    run_sightings = history.filter_to_runs(sightings, runs).select(
        "url", "run_no", "sighting_id", "neighbourhood"
    )
    neighbourhoods = latest(
        run_sightings, ["url"], struct("run_no", "sighting_id")
    ).select("url", "neighbourhood")
    totals = materialize(
        history.spells(sightings, runs)
        .join(neighbourhoods, "url")
        .groupBy("neighbourhood")
        .agg(
            count_if(history.is_latest_spell()).alias("listing_count"),
            count_if(col("lost_date").isNull()).alias("live_count"),
            count("lost_date").alias("lost_spells"),
        )
        .withColumn("turnover", col("lost_spells") / col("listing_count"))
    )
    histogram = totals.groupBy("turnover").count()
    rank_offsets = with_preceding_sum(
        histogram, "ahead", "count", [], desc("turnover"), -value_band(col("turnover"))
    )
    return join_lookup(
        totals,
        rank_offsets.select("turnover", (col("ahead") + 1).alias("turnover_rank")),
        ["turnover"],
    )


def survival_curve(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the probability that a listing is still live after N days, per bedroom count (Kaplan-Meier).

    An open spell is right-censored: it counts as at risk up to its last run, and never as lost.
    """
    bedrooms = Tables(spark, data_dir).read("listing_attrs").select("url", "bedrooms")
    days = datediff(coalesce("lost_date", "last_seen"), "first_seen")
    window = Window.partitionBy("bedrooms")
    at_risk = F.sum(col("lost_count") + col("censored_count")).over(
        window.orderBy(desc("days"))
    )
    return (
        history.spells(*read_sightings_and_runs(spark, data_dir))
        .join(bedrooms, "url", "left")
        .groupBy("bedrooms", days.alias("days"))
        .agg(
            count("lost_date").alias("lost_count"),
            count_if(col("lost_date").isNull()).alias("censored_count"),
        )
        .select(
            "bedrooms", "days", at_risk.alias("at_risk"), "lost_count", "censored_count"
        )
        .withColumn(
            "survival",
            product(1 - col("lost_count") / col("at_risk")).over(
                window.orderBy("days")
            ),
        )
    )


def cohort_disappearance(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the share of each weekly cohort of new listings that was lost within one, two and four weeks.

    Listings too recent to have been observed for a full horizon are excluded from that horizon's share.
    """
    horizon = col("horizon_days")
    is_fully_observed = datediff("latest_run_ts", "first_seen") >= horizon
    return (
        history.spells(*read_sightings_and_runs(spark, data_dir))
        .filter(col("spell_no") == 1)
        .withColumn("horizon_days", explode(lit(HORIZON_DAYS)))
        .groupBy(week_start("first_seen").alias("cohort_week"), "horizon_days")
        .agg(
            count("*").alias("cohort_size"),
            count_if(is_fully_observed).alias("observed_count"),
            count_if(is_fully_observed & (history.days_until_lost() <= horizon)).alias(
                "lost_count"
            ),
        )
        .withColumn("lost_share", try_divide("lost_count", "observed_count"))
    )


def building_turnover(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each building's distinct listing and unit counts, and its peak and current number of live listings."""
    sightings, runs = read_sightings_and_runs(spark, data_dir)
    # Pack runs into bitsets first so that addresses are parsed roughly once per listing instead of once per sighting.
    run_bitsets = bitsets.pack_bitset(
        history.counted(sightings, runs, ["raw_address"]),
        ["url", "raw_address"],
        "run_no",
    )
    building_listings = materialize(
        with_address_parts(run_bitsets)
        .filter(has_street_number(col("address")))
        .select(
            lower("address").alias("building"),
            lower("unit_details").alias("unit"),
            "url",
            "word",
            "bits",
        )
    )
    distinct_counts = building_listings.groupBy("building").agg(
        count_distinct("url").alias("listing_count"),
        count_distinct("unit").alias("unit_count"),
    )
    live_counts = (
        building_listings.select(
            "building",
            explode(bitsets.unpack_word(col("word"), col("bits"))).alias("run_no"),
        )
        .groupBy("building", "run_no")
        .count()
        .join(runs, "run_no")
        .groupBy("building")
        .agg(
            F.max("count").alias("peak_live"),
            max_by("run_ts", col("count") * col("run_count") - col("run_no")).alias(
                "peak_run_ts"
            ),
            F.sum(when(col("next_run_ts").isNull(), col("count")).otherwise(0)).alias(
                "live_count"
            ),
        )
    )
    return distinct_counts.join(live_counts, "building")
