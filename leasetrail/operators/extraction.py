"""Extract listing records from captured listing pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    size,
)

from leasetrail.functions.address import with_address_parts
from leasetrail.functions.display import format_included_items
from leasetrail.functions.listing_page import extract_listing_fields
from leasetrail.functions.web import absolute_url, is_http_success
from leasetrail.schemas import PAGE_FIELDS
from leasetrail.settings import MISSING
from leasetrail.toolkit.keyed import join_lookup, latest, sift

PAGE = ("run_ts", "url")


def normalize_fetches(captures: DataFrame) -> DataFrame:
    """Make URLs absolute and add `ok`, which is true if the request succeeded."""
    return captures.withColumns(
        {"url": absolute_url(col("url")), "ok": is_http_success(col("http_status"))}
    )


def parse_pages(fetches: DataFrame) -> DataFrame:
    """Return `url`, `fetch_id`, `run_ts` and the parsed `page` for every successful fetch."""
    return fetches.filter("ok").select(
        "url", "fetch_id", "run_ts", extract_listing_fields(col("html")).alias("page")
    )


def parse_latest_pages(fetches: DataFrame, keys: Sequence[str] = PAGE) -> DataFrame:
    """Return the parsed page of the latest successful fetch for each key.

    Pages are parsed before deduplication so that only the extracted fields are shuffled, never the HTML.
    """
    return latest(parse_pages(fetches), keys, "fetch_id")


def to_listing_records(pages: DataFrame) -> DataFrame:
    """Flatten the parsed `page` struct into listing fields formatted for the sheets."""
    keys = pages.drop("page").columns
    items = col("page.items")
    text_columns = [
        coalesce(f"page.{name}", lit(MISSING)).alias(name)
        for name in ("raw_address", "price", "sqft")
    ]
    records = pages.select(
        *keys,
        *text_columns,
        format_included_items(items).alias("included"),
        size(items).alias("included_count"),
    )
    return with_address_parts(records).select(*keys, *PAGE_FIELDS)


def extract_listings(fetches: DataFrame) -> DataFrame:
    """Return one record per run and successfully fetched URL."""
    return latest(to_listing_records(parse_pages(fetches)), PAGE, "fetch_id").drop(
        "fetch_id"
    )


def extract_requested_pages(fetches: DataFrame, requested: DataFrame) -> DataFrame:
    """Return the records for the `requested` pages, which must be distinct. HTML is never shuffled, at any input size."""
    # Use an inner join because the optimizer would push a semi join down below the parsing step.
    return join_lookup(
        extract_listings(sift(fetches, requested, PAGE)),
        requested.select(*PAGE),
        PAGE,
        "inner",
    )


def unfetched(fetches: DataFrame) -> DataFrame:
    """Return the URLs with no successful fetch in each run, with the HTTP status of their last attempt."""
    attempts = fetches.groupBy(*PAGE).agg(
        bool_or("ok").alias("ok"),
        max_by("http_status", "fetch_id").alias("last_status"),
    )
    return attempts.filter(~col("ok")).drop("ok")


def find_unresolved_failures(fetches: DataFrame) -> DataFrame:
    """For each URL whose latest fetch failed, summarize the failures since its last success, if any."""
    last_successes = (
        fetches.filter("ok").groupBy("url").agg(F.max("fetch_id").alias("last_success"))
    )
    failures = (
        fetches.filter(~col("ok"))
        .select("url", "fetch_id", "run_ts", "fetched_ts", "http_status")
        .distinct()
    )
    return (
        join_lookup(failures, last_successes, ["url"])
        .filter(col("last_success").isNull() | (col("fetch_id") > col("last_success")))
        .groupBy("url")
        .agg(
            count("*").alias("failure_count"),
            count_distinct("run_ts").alias("failed_run_count"),
            F.min("fetched_ts").alias("failing_since"),
            max_by("http_status", "fetch_id").alias("last_status"),
            F.max("last_success").isNotNull().alias("ever_fetched"),
        )
    )
