"""Discover the listings seen by each run from captured search result pages.

A scan is one saved search in one run. It reads the pages at offsets 0, 100, 200 and so on, and stops at the first page
that is missing or has no listing links. A scan is complete only if it reached a page without links.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    min_by,
    nullif,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from leasetrail.functions.binding import with_bound_column
from leasetrail.functions.markup import extract_listing_links
from leasetrail.functions.web import is_http_success
from leasetrail.operators import history
from leasetrail.session import materialize
from leasetrail.settings import PAGE_SIZE
from leasetrail.toolkit.keyed import join_lookup, stack
from leasetrail.toolkit.ordered import with_preceding_sum

SCAN_KEYS = ["run_ts", "search_id"]

_PAGES_PER_BAND = 10_000


def find_candidate_runs(captures: DataFrame) -> DataFrame:
    """Return the runs in which every scan fetched its first page. Only these can be complete. Reads no HTML."""
    has_first_page = bool_or(
        (col("page_skip") == 0) & is_http_success(col("http_status"))
    )
    scans = captures.groupBy(*SCAN_KEYS).agg(has_first_page.alias("started"))
    return (
        scans.groupBy("run_ts")
        .agg(bool_and("started").alias("started"))
        .filter("started")
        .select("run_ts")
    )


def parse_scans(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the result pages and scan ends. Both are reused, so they are materialized to parse the HTML only once."""
    pages = materialize(parse_result_pages(captures))
    return pages, materialize(find_scan_ends(pages))


def parse_result_pages(captures: DataFrame) -> DataFrame:
    """Return `links` and `link_count` per scan and captured offset, from the latest successful capture, if any."""
    parsed = with_bound_column(
        captures,
        "links",
        when(is_http_success(col("http_status")), extract_listing_links(col("html"))),
    )
    latest_links = max_by("links", when(col("links").isNotNull(), col("capture_id")))
    pages = parsed.groupBy(*SCAN_KEYS, "page_skip").agg(latest_links.alias("links"))
    return pages.withColumn("link_count", array_size("links"))


def find_scan_ends(pages: DataFrame) -> DataFrame:
    """Return each scan's `stop_skip` and `outcome`: complete, failed (no successful capture) or missing (no capture).

    Offset 0 is always expected, as is the offset after each page with links. The scan stops at the lowest expected
    offset that has no links. Two aggregations find it without sorting the scan's pages.
    """
    skip = col("page_skip")
    link_count = col("link_count")
    next_offset = when(link_count > 0, skip.cast("bigint") + PAGE_SIZE)
    candidate_offsets = posexplode(array(skip, next_offset, lit(0))).alias(
        "role", "offset"
    )
    is_captured_offset = col("role") == 0
    outcome = (
        when(link_count == 0, "complete")
        .when(col("captured"), "failed")
        .otherwise("missing")
    )
    return (
        pages.select(*SCAN_KEYS, "link_count", candidate_offsets)
        .filter(_is_page_aligned(col("offset")))
        .groupBy(*SCAN_KEYS, "offset")
        .agg(
            bool_or(is_captured_offset).alias("captured"),
            F.max(when(is_captured_offset, link_count)).alias("link_count"),
        )
        .filter(link_count.isNull() | (link_count == 0))
        .groupBy(*SCAN_KEYS)
        .agg(
            F.min("offset").cast("int").alias("stop_skip"),
            min_by(outcome, "offset").alias("outcome"),
        )
    )


def compute_run_completeness(scan_ends: DataFrame) -> DataFrame:
    """Return `run_complete` per run, which is true if all of its scans are complete."""
    return scan_ends.groupBy("run_ts").agg(
        bool_and(col("outcome") == "complete").alias("run_complete")
    )


def filter_scanned_pages(pages: DataFrame, scan_ends: DataFrame) -> DataFrame:
    """Return the pages each scan read before it stopped, joined with the columns of `scan_ends`."""
    return join_lookup(pages, scan_ends, SCAN_KEYS, "inner").filter(_is_scanned_page())


def get_snapshot_links(pages: DataFrame, scan_ends: DataFrame) -> DataFrame:
    """Return `run_ts`, `url` and `run_complete`, with one row per link on each scanned page."""
    with_completeness = join_lookup(
        scan_ends, compute_run_completeness(scan_ends), ["run_ts"]
    )
    return filter_scanned_pages(pages, with_completeness).select(
        "run_ts", explode("links").alias("url"), "run_complete"
    )


def compute_page_progress(pages: DataFrame, scan_ends: DataFrame) -> DataFrame:
    """Return each scanned page's listing count, the number that are new to the scan, and the scan's running total."""
    scanned_pages = filter_scanned_pages(pages, scan_ends)
    first_pages = (
        scanned_pages.select(*SCAN_KEYS, "page_skip", explode("links").alias("url"))
        .groupBy(*SCAN_KEYS, "url")
        .agg(F.min("page_skip").alias("page_skip"))
    )
    counts = (
        stack(scanned_pages.select(*SCAN_KEYS, "page_skip", "link_count"), first_pages)
        .groupBy(*SCAN_KEYS, "page_skip")
        .agg(
            F.sum("link_count").alias("page_listings"), count("url").alias("new_unique")
        )
    )
    skip = col("page_skip")
    bucket = floor(skip / (PAGE_SIZE * _PAGES_PER_BAND))
    cumulative = with_preceding_sum(
        counts, "earlier", "new_unique", SCAN_KEYS, skip, bucket
    )
    return cumulative.select(
        *counts.columns, (col("earlier") + col("new_unique")).alias("total_discovered")
    )


def build_scan_report(pages: DataFrame, scan_ends: DataFrame) -> DataFrame:
    """Return each scan's stop offset, outcome, and counts of distinct URLs, duplicate pages and ignored pages."""
    joined = join_lookup(pages, scan_ends, SCAN_KEYS, "inner")
    scanned_pages = joined.filter(_is_scanned_page())
    urls = (
        scanned_pages.select(*SCAN_KEYS, explode("links"))
        .distinct()
        .select(*SCAN_KEYS, lit(1).alias("url_count"))
    )
    link_sets = scanned_pages.groupBy(*SCAN_KEYS, sort_array("links")).count()
    duplicates = link_sets.select(
        *SCAN_KEYS, (col("count") - 1).alias("repeated_pages")
    )
    ignored = joined.filter(col("page_skip") > col("stop_skip")).select(
        *SCAN_KEYS, lit(1).alias("ignored_pages")
    )
    metrics = ["url_count", "repeated_pages", "ignored_pages"]
    totals = (
        stack(urls, duplicates, ignored)
        .groupBy(*SCAN_KEYS)
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    return join_lookup(
        scan_ends.join(totals, SCAN_KEYS, "left").fillna(0, metrics),
        compute_run_completeness(scan_ends),
        ["run_ts"],
    )


def track_searches(links: DataFrame, scans: DataFrame) -> DataFrame:
    """Return the latest spell of consecutive `scans` per search and URL, and its `change` in the search's last scan.

    `links` holds the `links` column of the pages read by these scans. A search has at most one scan per run, so the
    number of runs bounds both the window partitions and the collected sets.
    """
    search_window = Window.partitionBy("search_id")
    numbered_scans = scans.select(
        *SCAN_KEYS,
        row_number().over(search_window.orderBy("run_ts")).alias("run_no"),
        lead("run_ts").over(search_window.orderBy("run_ts")).alias("next_run_ts"),
        F.max("run_ts").over(search_window).alias("latest"),
    )
    sightings = join_lookup(links, numbered_scans, SCAN_KEYS, "inner").withColumn(
        "url", explode("links")
    )
    spells = history.get_latest_spells(sightings, ["search_id", "url", "latest"])
    change_if_started = when(
        col("first_seen") == array_min("sighted"), "new"
    ).otherwise("returned")
    change_if_live = when(
        col("first_seen") == col("latest"), change_if_started
    ).otherwise("kept")
    change_if_lost = when(col("lost_date") == col("latest"), "lost").otherwise(
        "still_lost"
    )
    change = when(col("state") == "live", change_if_live).otherwise(change_if_lost)
    return spells.select(
        "search_id", "url", "state", change.alias("change"), "first_seen", "lost_date"
    )


def update_search_tracking(
    tracked: DataFrame, last_scans: DataFrame, links: DataFrame, scans: DataFrame
) -> DataFrame:
    """Incrementally update `tracked`, the result of `track_searches` as of `last_scans`, with new `scans`.

    Each search's last scan is reconstructed from the listings that were live in it, so no earlier scans are read.
    """
    join_keys = ["search_id", "url"]
    resumed_scans = last_scans.join(scans, "search_id", "left_semi")
    previous = join_lookup(tracked, resumed_scans, ["search_id"])
    live_listings = previous.filter(isnotnull("run_ts") & (col("state") == "live"))
    last_links = live_listings.select(*SCAN_KEYS, array("url").alias("links"))
    updates = track_searches(
        stack(last_links, links), stack(resumed_scans, scans.select(*SCAN_KEYS))
    )

    def nest_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(*join_keys, struct(*df.drop(*join_keys).columns).alias(name))

    has_returned = (col("new.change") == "new") & isnotnull("old")
    change_if_unseen = when(isnull("old.run_ts"), col("old.change")).otherwise(
        "still_lost"
    )
    new_first_seen = nullif(col("new.first_seen"), col("old.run_ts"))
    return (
        nest_values(previous, "old")
        .join(nest_values(updates, "new"), join_keys, "full")
        .select(
            *join_keys,
            coalesce("new.state", "old.state").alias("state"),
            when(has_returned, "returned")
            .otherwise(coalesce("new.change", change_if_unseen))
            .alias("change"),
            coalesce(new_first_seen, "old.first_seen").alias("first_seen"),
            when(isnull("new"), col("old.lost_date"))
            .otherwise(col("new.lost_date"))
            .alias("lost_date"),
        )
    )


def _is_page_aligned(offset: Column) -> Column:
    return (offset >= 0) & (offset % PAGE_SIZE == 0)


def _is_scanned_page() -> Column:
    return _is_page_aligned(col("page_skip")) & (col("page_skip") < col("stop_skip"))
