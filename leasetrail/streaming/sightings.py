"""Streaming jobs over the sightings log.

Sightings are delivered at least once and can be days late. None of these jobs drops late rows. Each job produces the
same result regardless of arrival order, and resumes from the checkpoint in its output folder.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    bit_or,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    collect_set,
    date_from_unix_date,
    explode,
    greatest,
    isnull,
    lit,
    sequence,
    struct,
    transform,
    zeroifnull,
)

from leasetrail.functions.display import rent
from leasetrail.functions.times import epoch_days, timestamp
from leasetrail.operators import history
from leasetrail.schemas import MONEY_TYPE
from leasetrail.session import materialize
from leasetrail.sources.buckets import (
    bucket_layout,
    stage_merge,
    stage_partitions,
    upserted,
)
from leasetrail.sources.outputs import OutputFolder, Replace
from leasetrail.sources.tables import DataDir, SchemaMismatch, Tables
from leasetrail.streaming.feeds import (
    append_to_files,
    deduplicate,
    for_each_batch,
    merge_each_batch,
    read_feed,
)
from leasetrail.toolkit import bitsets
from leasetrail.toolkit.keyed import stack

PRICE_DROP_LEVEL = Decimal("0.95")
SUPPLY_WINDOW_DAYS = 7


def stream_snapshot_reconcile(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Maintain Live and Lost as a single `listings` table as sightings arrive, counting only finished runs.

    `sighted_runs` records every run in which a URL was seen, finished or not, so a late sighting can revert a loss.
    Both tables are bucketed by URL, and a micro-batch reads and rewrites only the buckets of its own URLs. If runs have
    finished since the last start, only the URLs that were live or sighted since the earliest of them are recomputed.
    """
    tables = Tables(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    if "listings" in out and "sighted_runs" not in out:
        raise SchemaMismatch(
            f"{out.path} holds a table listings that this job cannot go on from; name a new folder."
        )
    finished_runs = sorted(
        run.run_ts
        for run in tables.read("crawl_runs").filter("finished_ts IS NOT NULL").collect()
    )
    run_keys = list(map(str, finished_runs))
    layout = bucket_layout(out, "url")

    def merge_sighted_runs(stored: DataFrame | None, sightings: DataFrame) -> DataFrame:
        runs_by_url = sightings.groupBy("url").agg(
            collect_set("run_ts").alias("sighted")
        )
        if stored is not None:
            all_runs = array_union(
                *(coalesce(name, array()) for name in ("earlier", "sighted"))
            )
            stored_runs = stored.select("url", col("sighted").alias("earlier"))
            runs_by_url = runs_by_url.join(stored_runs, "url", "full").select(
                "url", all_runs.alias("sighted")
            )
        return history.with_latest_spell(runs_by_url, finished_runs)

    def stage_batch(sightings: DataFrame) -> None:
        parts = stage_merge(
            out,
            "sighted_runs",
            sightings.filter(col("url").isNotNull()),
            layout,
            merge_sighted_runs,
        )
        listings = out.read("sighted_runs", parts).filter(col("state").isNotNull())
        stage_partitions(
            out,
            "listings",
            listings.select("url", "state", "first_seen", "lost_date"),
            layout,
            parts,
        )
        out.stage({}, finished_runs=run_keys)

    if changed_runs := set(run_keys).symmetric_difference(
        out.notes.get("finished_runs", run_keys)
    ):
        cutoff_ts = timestamp(datetime.fromisoformat(min(changed_runs)))
        is_affected = isnull("lost_date") | (
            greatest("lost_date", array_max("sighted")) >= cutoff_ts
        )
        stage_batch(
            out.read("sighted_runs")
            .filter(is_affected)
            .select("url", array_max("sighted").alias("run_ts"))
        )
        out.publish()
    for_each_batch(
        read_feed(tables, "sightings", ["url", "run_ts"], out), out, stage_batch
    )
    return out.read("listings")


def stream_new_listings(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Append each sighted URL that is not on the Live sheet to `fetch_queue` exactly once, with a `was_lost` flag."""
    tables = Tables(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    live, lost = (sheet.select("url").dropna() for sheet in tables.read_sheets())
    sheet_urls = stack(
        live.withColumn("is_live", lit(True)), lost.withColumn("is_live", lit(False))
    )
    known_urls = materialize(
        sheet_urls.groupBy("url").agg(bool_or("is_live").alias("is_live"))
    )
    urls_to_fetch = (
        deduplicate(read_feed(tables, "sightings", ["url"], out).dropna())
        .join(known_urls, "url", "left")
        .filter(~col("is_live").eqNullSafe(True))
        .select("url", col("is_live").isNotNull().alias("was_lost"))
    )
    return append_to_files(urls_to_fetch, out, "fetch_queue")


def stream_price_drops(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Maintain `price_watch`: the listings whose current rent is at least 5% below their peak rent.

    A listing is removed from the table when its rent recovers.
    """
    out = OutputFolder(spark, out_dir)
    peak_rent = col("peak_rent")
    current_rent = col("newest.rent")
    rent_stats = (
        read_feed(
            Tables(spark, data_dir),
            "sightings",
            ["sighting_id", "run_ts", "url", "price"],
            out,
        )
        .withColumn("rent", rent(col("price")))
        .filter(col("url").isNotNull() & (col("rent") > 0))
        .groupBy("url")
        .agg(
            F.max("rent").alias("peak_rent"),
            F.max(struct("run_ts", "sighting_id", "rent")).alias("newest"),
        )
        .select(
            "url",
            peak_rent,
            current_rent.alias("current_rent"),
            (peak_rent - current_rent).cast(MONEY_TYPE).alias("drop_amount"),
            col("newest.run_ts").alias("last_seen"),
        )
    )

    def upsert_price_drops(stored: DataFrame | None, updates: DataFrame) -> DataFrame:
        return upserted(stored, updates, ["url"]).filter(
            col("current_rent") <= peak_rent * PRICE_DROP_LEVEL
        )

    return merge_each_batch(
        rent_stats,
        out,
        "price_watch",
        bucket_layout(out, "url"),
        upsert_price_drops,
        "update",
    )


def stream_weekly_supply(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Maintain `weekly_supply`: the exact distinct listing count per neighbourhood in each sliding seven-day window.

    `counted` stores bitmaps of the windows in which each URL has been counted, partitioned by period and URL bucket.
    A micro-batch increments the counts only for bits that are not yet set, and both tables are published atomically,
    so replaying a batch is idempotent.
    """
    out = OutputFolder(spark, out_dir)
    stream = read_feed(
        Tables(spark, data_dir), "sightings", ["neighbourhood", "url", "run_ts"], out
    )
    for_each_batch(stream, out, lambda sightings: _stage_weekly_supply(out, sightings))
    return out.read("weekly_supply")


def _stage_weekly_supply(out: OutputFolder, sightings: DataFrame) -> None:
    keys = ["neighbourhood", "url", "word"]
    day = epoch_days("run_ts")

    def merge_bitmaps(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
        return (
            batch
            if stored is None
            else stack(batch, stored).groupBy(*keys).agg(bit_or("bits").alias("bits"))
        )

    windows = sightings.withColumn(
        "window", explode(sequence(day - (SUPPLY_WINDOW_DAYS - 1), day))
    )
    bitmaps = bitsets.pack_bitset(
        windows.filter(col("url").isNotNull()), ["neighbourhood", "url"], "window"
    )
    published = OutputFolder(out.spark, out.path)
    parts = stage_merge(
        out,
        "counted",
        bitmaps,
        {"period": "word", **bucket_layout(out, "url")},
        merge_bitmaps,
    )
    new_bitmaps = out.read("counted", parts)
    if "counted" in published:
        combined = stack(
            new_bitmaps,
            published.read("counted", parts).withColumnRenamed("bits", "known"),
        )
        new_bits = bit_or("bits").bitwiseAND(bitwise_not(zeroifnull(bit_or("known"))))
        new_bitmaps = (
            combined.groupBy(*keys).agg(new_bits.alias("bits")).filter(col("bits") != 0)
        )

    start_dates = transform(
        bitsets.unpack_word(col("word"), col("bits")), date_from_unix_date
    )
    increments = new_bitmaps.select(
        explode(start_dates).alias("window_start"),
        "neighbourhood",
        lit(1).alias("listing_count"),
    )
    counts = (
        stack(increments, out.read("weekly_supply"))
        if "weekly_supply" in out
        else increments
    )
    counts = counts.groupBy("window_start", "neighbourhood").agg(
        F.sum("listing_count").alias("listing_count")
    )
    out.stage({"weekly_supply": Replace(counts)})
