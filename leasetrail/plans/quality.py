"""Data quality monitors that detect a failing crawl before it corrupts the state."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lag,
    lit,
    map_from_entries,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    to_date,
    transform,
)

from leasetrail.functions.web import is_http_success
from leasetrail.operators import extraction, geocoding, history, planner
from leasetrail.plans.inputs import read_sightings_and_runs
from leasetrail.settings import MISSING
from leasetrail.sources.outputs import OutputFolder
from leasetrail.sources.tables import DataDir, Tables
from leasetrail.toolkit.keyed import stack

BASELINE_RUNS = 7
MIN_BASELINE_LISTINGS = 5
VOLUME_ALERT_RATIO = 0.5


def capture_quality_report(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write `capture_quality`: counts of captures, duplicates, failed requests and usable responses per table and day.

    Fails if a table no longer matches its declared schema.
    """
    tables = Tables(spark, data_dir)
    status = col("http_status")
    has_page = is_http_success(status) & (col("html") != "")
    geocode_responses = geocoding.parse_responses(
        tables.read_spread("geocode_responses")
    )
    plan_responses = planner.parse_answers(tables.read_spread("plan_responses"))
    sources = {
        "search_pages": (tables.read("search_pages"), "capture_id", has_page),
        "detail_pages": (tables.read("detail_pages"), "fetch_id", has_page),
        "geocode_responses": (geocode_responses, "lookup_id", col("outcome") == "hit"),
        "plan_responses": (plan_responses, "plan_id", col("transit_status") == "OK"),
    }
    captures = []
    for table_name, (df, id_col, is_usable) in sources.items():
        tables.check_schema(table_name)
        flagged = df.select(
            lit(table_name),
            to_date("fetched_ts"),
            id_col,
            ~is_http_success(status),
            is_usable,
        )
        captures.append(
            flagged.toDF("source_table", "fetch_date", "id", "failed", "usable")
        )
    report = (
        stack(*captures)
        .groupBy("source_table", "fetch_date", "id", "failed", "usable")
        .count()
        .groupBy("source_table", "fetch_date")
        .agg(
            count("*").alias("capture_count"),
            F.sum(col("count") - 1).alias("repeat_count"),
            count_if("failed").alias("failed_count"),
            count_if("usable").alias("usable_count"),
        )
        .withColumn("usable_share", col("usable_count") / col("capture_count"))
    )
    return OutputFolder(spark, out_dir).save("capture_quality", report)


def extraction_coverage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each field's fill rate across listing pages per run; a sudden drop indicates a page layout change."""
    fetches = extraction.normalize_fetches(
        Tables(spark, data_dir).read_spread("detail_pages")
    )
    presence_checks = {
        name: ~col("page")[name].isin("", MISSING)
        for name in ("raw_address", "price", "sqft")
    }
    presence_checks["included"] = size("page.items") > 0
    return (
        extraction.parse_latest_pages(fetches)
        .groupBy("run_ts")
        .agg(
            count("*").alias("record_count"),
            *(count_if(presence_checks[name]).alias(name) for name in presence_checks)
        )
        .unpivot(
            ["run_ts", "record_count"],
            list(presence_checks),
            "field_name",
            "found_count",
        )
        .select("run_ts", "field_name", "record_count", "found_count")
        .withColumn("found_share", col("found_count") / col("record_count"))
        .withColumn(
            "previous_share",
            lag("found_share").over(Window.partitionBy("field_name").orderBy("run_ts")),
        )
    )


def snapshot_volume_alerts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Detect partial crawls by flagging finished runs where a neighbourhood has under half its baseline listing count.

    The baseline is the median of the previous seven runs, counting 0 for runs with no listings in the neighbourhood.
    """
    sightings, runs = read_sightings_and_runs(spark, data_dir)
    run_no = col("run_no")
    baseline = col("baseline")
    previous_counts = F.slice("series", run_no - BASELINE_RUNS, BASELINE_RUNS)
    count_series = transform(
        sequence(lit(1), "run_count"), lambda run: coalesce(col("by_run")[run], lit(0))
    )
    return (
        history.counted(sightings, runs, ["neighbourhood"])
        .filter(col("neighbourhood").isNotNull())
        .groupBy("neighbourhood", "run_no")
        .count()
        .join(runs.select("run_no", "run_count"), "run_no")
        .groupBy("neighbourhood", "run_count")
        .agg(map_from_entries(collect_list(struct("run_no", "count"))).alias("by_run"))
        .select("neighbourhood", count_series.alias("series"))
        .select("*", posexplode_outer("series").alias("runs_before", "live_count"))
        .filter(col("runs_before") >= BASELINE_RUNS)
        .join(runs, run_no == col("runs_before") + 1)
        .withColumn("baseline", sort_array(previous_counts)[BASELINE_RUNS // 2])
        .select("run_ts", "neighbourhood", "live_count", "baseline")
        .withColumn(
            "is_alert",
            (baseline >= MIN_BASELINE_LISTINGS)
            & (col("live_count") < VOLUME_ALERT_RATIO * baseline),
        )
    )
