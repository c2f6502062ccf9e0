"""Streaming jobs over captured listing pages and trip planner responses.

Captures are delivered at least once, out of order and arbitrarily late, so none of these jobs sets a watermark. Each
job produces the same result regardless of arrival order, and resumes from the checkpoint in its output folder.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    isnull,
    window,
)

from leasetrail.functions.times import epoch_seconds, seconds_between
from leasetrail.functions.web import is_http_success
from leasetrail.operators import extraction
from leasetrail.session import materialize
from leasetrail.settings import MAIN_DESTINATION
from leasetrail.sources.buckets import (
    bucket_layout,
    daily_layout,
    list_partitions,
    stage_merge,
    upserted,
)
from leasetrail.sources.outputs import OutputFolder
from leasetrail.sources.tables import DataDir, Tables
from leasetrail.streaming.feeds import (
    deduplicate,
    for_each_batch,
    merge_each_batch,
    read_feed,
)
from leasetrail.toolkit.keyed import latest, stack

HEALTH_WINDOW = "10 minutes"
MAX_PLAN_DELAY = timedelta(hours=1)

_FETCH_COLUMNS = ["fetch_id", "fetched_ts", "http_status"]
_PAIR_KEYS = ["fetch_id", "plan_id"]
_TOO_MANY_REQUESTS = 429


def stream_listing_upsert(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Parse listing pages as they arrive and upsert the latest record for each URL into `listings`.

    Records are ordered by `fetch_id`. Neither a failed fetch nor a late-arriving older one overwrites a record.
    """
    tables = Tables(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    fetches = extraction.normalize_fetches(
        read_feed(
            tables, "detail_pages", [*_FETCH_COLUMNS, "run_ts", "url", "html"], out
        )
    )
    records = extraction.to_listing_records(extraction.parse_pages(fetches))

    def upsert_latest(stored: DataFrame | None, batch_df: DataFrame) -> DataFrame:
        return latest(_union_with_stored(stored, batch_df), ["url"], "fetch_id")

    return merge_each_batch(
        records, out, "listings", bucket_layout(out, "url"), upsert_latest
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Maintain `fetch_health`: fetch counts per ten-minute window by outcome (ok, throttled, timeout or other)."""
    out = OutputFolder(spark, out_dir)
    status = col("http_status")
    outcomes = {
        "ok_count": is_http_success(status),
        "throttled_count": status == _TOO_MANY_REQUESTS,
        "timeout_count": status.isNull(),
        "other_count": ~is_http_success(status) & (status != _TOO_MANY_REQUESTS),
    }
    fetches = read_feed(Tables(spark, data_dir), "detail_pages", _FETCH_COLUMNS, out)
    window_counts = (
        deduplicate(fetches)
        .groupBy(window("fetched_ts", HEALTH_WINDOW)["start"].alias("window_start"))
        .agg(
            count("*").alias("fetch_count"),
            *(count_if(outcomes[name]).alias(name) for name in outcomes)
        )
    )
    merge_fn = partial(upserted, keys=["window_start"])
    return merge_each_batch(
        window_counts,
        out,
        "fetch_health",
        daily_layout("window_start"),
        merge_fn,
        "update",
    )


def stream_listing_plan_join(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Left-join each fetched listing page to the main-destination plans fetched within the following hour.

    A stream-stream outer join would need a watermark to decide that no more plans can arrive. Instead, both sides are
    stored in `requests`, partitioned by day, and each micro-batch is joined to the partitions for the relevant days.
    An unmatched fetch is written to `page_plans` immediately with a null plan, and that row is retracted if a match
    arrives at any later time.
    """
    tables = Tables(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    pages = extraction.normalize_fetches(
        read_feed(tables, "detail_pages", [*_FETCH_COLUMNS, "url"], out)
    ).filter("ok")
    plans = read_feed(
        tables, "plan_responses", ["plan_id", "url", "dest_code", "fetched_ts"], out
    )
    requests = stack(pages, plans.filter(col("dest_code") == MAIN_DESTINATION)).select(
        *_PAIR_KEYS, "fetched_ts", "url"
    )

    def join_batch(batch_df: DataFrame) -> None:
        new_df = materialize(batch_df.distinct())
        fetched_ts = col("fetched_ts")
        layout = daily_layout("fetched_ts")
        stage_merge(
            out,
            "requests",
            new_df,
            layout,
            lambda stored, df: _union_with_stored(stored, df).distinct(),
        )
        time_bounds = explode(
            array(fetched_ts - MAX_PLAN_DELAY, fetched_ts + MAX_PLAN_DELAY)
        )
        stored_df = out.read(
            "requests",
            list_partitions(new_df.select(time_bounds.alias("fetched_ts")), layout),
        )
        pairs = _join_pages_to_plans(new_df, stored_df, "left").union(
            _join_pages_to_plans(stored_df, new_df, "inner")
        )
        stage_merge(out, "page_plans", pairs, bucket_layout(out, "url"), _merge_pairs)

    for_each_batch(requests, out, join_batch)
    return out.read("page_plans")


def _union_with_stored(stored: DataFrame | None, batch_df: DataFrame) -> DataFrame:
    return batch_df if stored is None else batch_df.unionByName(stored)


def _merge_pairs(stored: DataFrame | None, pairs: DataFrame) -> DataFrame:
    """Union and deduplicate the pairs, retracting the stored unmatched row of any fetch that now has a plan."""
    matched_ids = (
        pairs.filter(isnotnull("plan_id"))
        .select(col("fetch_id").alias("matched_id"))
        .distinct()
    )
    is_retracted = (col("fetch_id") == col("matched_id")) & isnull("plan_id")
    return _union_with_stored(
        stored and stored.join(matched_ids, is_retracted, "left_anti"), pairs
    ).distinct()


def _join_pages_to_plans(
    left_df: DataFrame, right_df: DataFrame, how: str
) -> DataFrame:
    """Join the page requests in `left_df` to the plan requests in `right_df`.

    The join key includes the hour, so a frequently fetched URL is not compared against its entire history.
    """
    fetched_ts = col("fetched_ts")
    planned_ts = col("planned_ts")
    hour = floor(epoch_seconds(fetched_ts) / MAX_PLAN_DELAY.total_seconds())
    pages = left_df.select("fetch_id", "url", fetched_ts, hour.alias("hour")).dropna()
    plans = right_df.select(
        "plan_id", "url", fetched_ts, explode(array(hour, hour - 1))
    ).dropna()
    plans = plans.toDF("plan_id", "plan_url", "planned_ts", "page_hour")
    keys_match = (col("url") == col("plan_url")) & (col("hour") == col("page_hour"))
    joined = pages.join(
        plans,
        keys_match & planned_ts.between(fetched_ts, fetched_ts + MAX_PLAN_DELAY),
        how,
    )
    return joined.select(
        *_PAIR_KEYS, "url", seconds_between(fetched_ts, planned_ts).alias("lag_sec")
    )
