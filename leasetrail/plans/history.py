"""Jobs that derive listing history from the sightings log: periods on the market and field changes."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    desc,
    equal_null,
    first,
    greatest,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from leasetrail.functions.display import rent
from leasetrail.functions.times import timestamp
from leasetrail.operators import history
from leasetrail.operators.history import TRACKED_FIELDS
from leasetrail.plans.inputs import filter_by_run, read_sightings_and_runs
from leasetrail.schemas import MONEY_TYPE
from leasetrail.session import materialize
from leasetrail.sources import buckets
from leasetrail.sources.loads import find_changed_runs, compute_run_digests
from leasetrail.sources.outputs import OutputFolder, Replace, replace_runs
from leasetrail.sources.tables import DataDir, Tables
from leasetrail.toolkit.keyed import join_lookup

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)

_VERSIONS_TABLE = "listing_versions"
_CLOSED_WEEK_LAYOUT = {
    "closed": "coalesce(string(trunc(to_date(valid_to), 'week')), 'never')"
}


def sightings_ingest(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Validate the raw log, or one run of it, and count sightings, duplicates and late arrivals per run and verdict.

    Sightings are deduplicated; accepted ones go to `sightings`, the rest to `quarantined_sightings` with their verdict.
    Both are partitioned by run, so reloading a run overwrites only that run. Reports can use the folder as `history_dir`.
    """
    tables = Tables(spark, data_dir)
    sightings = filter_by_run(tables.read("sightings"), run_ts)
    crawl_runs = tables.read("crawl_runs")
    validated = materialize(
        _validate_sightings(sightings, crawl_runs)
        .groupBy(*sightings.columns, "verdict")
        .count()
    )
    # The log spans many runs; without rebalancing, every task would write a small file for each of them.
    deduplicated = validated.drop("count").hint("rebalance", "run_ts")
    is_accepted = col("verdict") == "accepted"
    accepted = replace_runs(deduplicated.filter(is_accepted).drop("verdict"))
    rejected = replace_runs(deduplicated.filter(~is_accepted))
    changes = {
        "sightings": accepted,
        "quarantined_sightings": rejected,
        "crawl_runs": Replace(crawl_runs),
    }
    OutputFolder(spark, out_dir).publish(changes)
    return validated.groupBy("run_ts", "verdict").agg(
        count("*").alias("sighting_count"),
        F.sum(col("count") - 1).alias("repeat_count"),
        count_if(col("logged_ts") > col("run_ts") + LATE_ARRIVAL_THRESHOLD).alias(
            "late_count"
        ),
    )


def snapshot_diff(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Classify listings as new, lost or kept between the two latest finished runs."""
    tables = Tables(spark, data_dir)
    current_run, previous_run = map(
        timestamp, history.get_last_two_runs(tables.read("crawl_runs"))
    )
    is_current = col("run_ts") == current_run
    change = (
        when(bool_and(is_current), "new")
        .when(bool_or(is_current), "kept")
        .otherwise("lost")
    )
    sightings = tables.read("sightings").filter(
        col("run_ts").isin(current_run, previous_run) & col("url").isNotNull()
    )
    return sightings.groupBy("url").agg(
        change.alias("change"), current_run.alias("run_ts")
    )


def listing_spells(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return every spell (continuous period on the market) of each listing, including those not retained in Live or Lost."""
    run_count = (col("last_run") - col("first_run") + 1).cast("bigint")
    spells = history.spells(*read_sightings_and_runs(spark, data_dir))
    return spells.select(
        "url",
        "spell_no",
        "first_seen",
        "last_seen",
        "lost_date",
        run_count.alias("run_count"),
    )


def reappeared_listings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find listings that reappeared under the same url, with their return count, last return time and longest absence."""
    previous_end = lag("last_run").over(Window.partitionBy("url").orderBy("spell_no"))
    return (
        history.spells(*read_sightings_and_runs(spark, data_dir))
        .filter(col("spell_count") > 1)
        .withColumn("absence", col("first_run") - previous_end - 1)
        .groupBy("url")
        .agg(
            count("absence").alias("return_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("first_seen").alias("last_return_ts"),
            F.max("absence").cast("bigint").alias("longest_absence_runs"),
            bool_or(col("lost_date").isNull()).alias("is_live"),
        )
    )


def last_price_before_loss(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each lost listing's final asking price and the rent change over its last spell."""
    sightings, runs = read_sightings_and_runs(spark, data_dir)
    # Gaps and islands: in descending run order, run_no + row_number stays constant throughout a url's last spell.
    latest_first_window = Window.partitionBy("url").orderBy(desc("run_no"))
    in_last_spell = col("run_no") + row_number().over(latest_first_window) - 1 == first(
        "run_no"
    ).over(latest_first_window)
    priced_run_no = when(col("rent").isNotNull(), col("run_no"))
    lost_dates = runs.select("run_no", col("next_run_ts").alias("lost_date")).dropna()
    return (
        history.counted(sightings, runs, ["price"])
        .withColumn("in_last_spell", in_last_spell)
        .filter("in_last_spell")
        .withColumn("rent", rent(col("price")))
        .groupBy("url")
        .agg(
            F.max("run_no").alias("run_no"),
            max_by("price", "run_no").alias("last_price"),
            min_by("rent", priced_run_no).alias("first_rent"),
            max_by("rent", priced_run_no).alias("last_rent"),
        )
        .join(lost_dates, "run_no")
        .select("url", "lost_date", "last_price", "first_rent", "last_rent")
        .withColumn(
            "rent_change", (col("last_rent") - col("first_rent")).cast(MONEY_TYPE)
        )
    )


def price_changes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return every change in a listing's asking rent, including across absences. Formatting differences are ignored."""
    timeline_window = history.url_timeline_window()
    rent_change = col("new_rent") - col("old_rent")
    return (
        history.counted(*read_sightings_and_runs(spark, data_dir), ["price"])
        .select("url", "run_ts", rent(col("price")).alias("new_rent"))
        .dropna()
        .select(
            "url",
            "run_ts",
            lag("run_ts").over(timeline_window).alias("previous_run_ts"),
            lag("new_rent").over(timeline_window).alias("old_rent"),
            "new_rent",
        )
        .filter(rent_change != 0)
        .withColumn("rent_change", rent_change.cast(MONEY_TYPE))
        .withColumn("change_ratio", try_divide(rent_change.cast("double"), "old_rent"))
    )


def listing_field_changes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return one row per field that changed between consecutive sightings of a listing, with the old and new values."""
    current = struct("run_no", "run_ts", *TRACKED_FIELDS)
    previous = col("before")
    comparisons = [
        struct(
            lit(name).alias("field_name"),
            previous[name].alias("old_value"),
            col(name).alias("new_value"),
        )
        for name in TRACKED_FIELDS
    ]
    return (
        history.counted(*read_sightings_and_runs(spark, data_dir), TRACKED_FIELDS)
        .withColumn("before", lag(current).over(history.url_timeline_window()))
        .filter(previous.dropFields("run_no", "run_ts") != struct(*TRACKED_FIELDS))
        .select(
            "url",
            "run_ts",
            inline(array(*comparisons)),
            previous["run_ts"].alias("previous_run_ts"),
            (col("run_no") > previous["run_no"] + 1).alias("after_absence"),
        )
        .filter(~equal_null("old_value", "new_value"))
    )


def merge_runs(
    out: OutputFolder, sightings: DataFrame, runs: DataFrame, through: datetime | None
) -> None:
    """Merge runs up to and including `through` into the folder's `listing_versions`.

    Runs later than those already merged are applied incrementally to the open versions. If an earlier run has new
    sightings or finished late, the table is rolled back and replayed from that run. Versions are partitioned by the week
    in which they closed, and partitions before the week of the earliest changed run are neither read nor written.
    """
    merged_digests = out.notes.get("merged_runs", {})
    high_watermark = max(map(datetime.fromisoformat, merged_digests), default=None)
    sightings_to_merge = sightings.filter(
        col("run_ts") <= greatest(timestamp(through), timestamp(high_watermark))
    )
    digests = compute_run_digests(
        sightings_to_merge.join(runs, "run_ts", "left_semi"), "sighting_id"
    )
    changed_runs = find_changed_runs(digests, merged_digests)
    if _VERSIONS_TABLE in out and not changed_runs:
        return
    versions = partitions = None
    if buckets.has_layout(out, _VERSIONS_TABLE, _CLOSED_WEEK_LAYOUT):
        start_ts = min(changed_runs)
        first_partition = f"closed={start_ts.date() - timedelta(start_ts.weekday())}"
        partitions = [
            name
            for name in out.parts(_VERSIONS_TABLE)
            if name == "closed=never" or name >= first_partition
        ]
        versions = history.roll_back_versions(
            out.read(_VERSIONS_TABLE, partitions), start_ts
        )
        sightings_to_merge = sightings_to_merge.filter(
            col("run_ts") >= timestamp(start_ts)
        )
    versions = history.merge_versions(
        versions, history.counted(sightings_to_merge, runs, TRACKED_FIELDS)
    )
    buckets.stage_partitions(
        out,
        _VERSIONS_TABLE,
        buckets.repartition_by_layout(versions, _CLOSED_WEEK_LAYOUT),
        _CLOSED_WEEK_LAYOUT,
        partitions,
    )
    out.publish(merged_runs=merged_digests | digests)


def listing_versions_merge(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Maintain `listing_versions`, an SCD Type 2 table of each listing's fields and their validity periods.

    A new table is backfilled with the history before the latest run, and the latest run is then merged incrementally.
    The result matches a full rebuild regardless of how late sightings arrive or runs finish.
    """
    out = OutputFolder(spark, out_dir)
    sightings_and_runs = read_sightings_and_runs(spark, data_dir)
    current_run, previous_run = history.get_last_two_runs(
        Tables(spark, data_dir).read("crawl_runs")
    )
    if _VERSIONS_TABLE not in out:
        merge_runs(out, *sightings_and_runs, through=previous_run)
    merge_runs(out, *sightings_and_runs, through=current_run)
    return out.read(_VERSIONS_TABLE)


def _validate_sightings(sightings: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Add a `verdict` to each sighting. Duplicate urls within a run are rare, so the lookup table holds only those."""
    duplicate_keys = (
        sightings.filter(col("url").isNotNull())
        .groupBy("url", "run_ts")
        .agg(
            F.max("sighting_id").alias("newest_id"),
            F.min("sighting_id").alias("oldest_id"),
        )
        .filter(col("oldest_id") < col("newest_id"))
    )
    verdict = (
        when(col("url").isNull(), "null_url")
        .when(col("is_finished").isNull(), "unknown_run")
        .when(~col("is_finished"), "unfinished_run")
        .when(col("sighting_id") < col("newest_id"), "superseded")
        .otherwise("accepted")
    )
    runs = crawl_runs.select(
        "run_ts", col("finished_ts").isNotNull().alias("is_finished")
    )
    joined = join_lookup(
        sightings, materialize(duplicate_keys), ["url", "run_ts"]
    ).join(runs, "run_ts", "left")
    return joined.select(*sightings.columns, verdict.alias("verdict"))
