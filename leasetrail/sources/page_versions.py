"""The `page_versions` table: an SCD Type 2 history of each URL's parsed page, so that no page is parsed twice.

A version is the record parsed from a URL's latest successful fetch in one run. It is valid from that `run_ts` until
`valid_to`, the next run with a version of that URL. The table is partitioned by `valid_to` date and URL bucket, so
lookups and merges for a new run read only open versions, and a late-arriving page only those that ended after it.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lead

from leasetrail.functions.times import timestamp
from leasetrail.operators import extraction, history
from leasetrail.operators.extraction import PAGE
from leasetrail.operators.reconcile import RunBatch
from leasetrail.schemas import PAGE_FIELDS, TIMESTAMP_TYPE, create_empty_df
from leasetrail.session import materialize
from leasetrail.sources import buckets
from leasetrail.sources.loads import find_changed_runs, compute_run_digests
from leasetrail.sources.outputs import OutputFolder
from leasetrail.sources.tables import Tables
from leasetrail.toolkit.keyed import join_lookup, latest, sift, stack

TABLE = "page_versions"

_VERSION_COLUMNS = {
    "run_ts": TIMESTAMP_TYPE,
    "url": "string",
    "fetch_id": "bigint",
    **PAGE_FIELDS,
    "valid_to": TIMESTAMP_TYPE,
}

# "open" sorts after every date.
_VALID_TO_PARTITION_EXPR = "coalesce(string(to_date(valid_to)), 'open')"


def stage_page_versions(
    tables: Tables, out: OutputFolder, max_run_ts: datetime | None = None
) -> dict[str, str]:
    """Parse unprocessed pages and stage their versions, optionally only for runs up to and including `max_run_ts`.

    Returns the digest of each of these runs' captures. HTML is read only for runs whose digest has changed.
    """
    captures_df = tables.read("detail_pages")
    digests = compute_run_digests(
        (
            captures_df.filter(col("run_ts") <= timestamp(max_run_ts))
            if max_run_ts
            else captures_df
        ),
        "fetch_id",
    )
    processed_digests = out.notes.get("page_runs", {})
    if changed_runs := RunBatch(find_changed_runs(digests, processed_digests)):
        layout = {
            "until": _VALID_TO_PARTITION_EXPR,
            **buckets.bucket_layout(out, "url"),
        }
        unparsed_df = materialize(
            _find_unparsed_fetches(
                changed_runs.select(captures_df),
                read_page_versions(out, changed_runs.times[0]),
            )
        )
        partitions = None
        if buckets.has_layout(out, TABLE, layout):
            bucket_suffixes = tuple(
                f"/{name}"
                for name in buckets.list_partitions(
                    unparsed_df, buckets.bucket_layout(out, "url")
                )
            )
            partitions = [
                name
                for name in _list_parts_since(out, changed_runs.times[0])
                if name.endswith(bucket_suffixes)
            ]

        pages_df = sift(
            extraction.normalize_fetches(
                changed_runs.select(tables.read_spread("detail_pages"))
            ),
            unparsed_df,
            ["fetch_id"],
        )
        records_df = extraction.to_listing_records(extraction.parse_pages(pages_df))
        versions_df = join_lookup(
            latest(records_df, PAGE, "fetch_id"),
            unparsed_df,
            unparsed_df.columns,
            "inner",
        )
        if TABLE in out:
            versions_df = latest(
                stack(versions_df, out.read(TABLE, partitions).drop("valid_to")),
                PAGE,
                "fetch_id",
            )
        versions_df = versions_df.withColumn(
            "valid_to", lead("run_ts").over(history.url_timeline_window())
        ).select(*_VERSION_COLUMNS)
        buckets.stage_partitions(
            out,
            TABLE,
            buckets.repartition_by_layout(versions_df, layout),
            layout,
            partitions,
        )
        out.stage({}, page_runs=processed_digests | digests)
    return digests


def read_page_versions(out: OutputFolder, since: datetime | None = None) -> DataFrame:
    """Read the versions that are valid at or after the run `since`, or all versions by default."""
    if TABLE not in out:
        return create_empty_df(out.spark, _VERSION_COLUMNS)
    if since is None:
        return out.read(TABLE)
    versions_df = out.read(TABLE, _list_parts_since(out, since))
    return versions_df.filter(isnull("valid_to") | (col("valid_to") > timestamp(since)))


def _list_parts_since(out: OutputFolder, since: datetime) -> list[str]:
    return [name for name in out.parts(TABLE) if name >= f"until={since.date()}"]


def _find_unparsed_fetches(captures_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Return the latest successful `fetch_id` per `run_ts` and `url` where the stored version is missing or older."""
    fetched_df = (
        extraction.normalize_fetches(captures_df).filter("ok").select(*PAGE, "fetch_id")
    )
    parsed_df = versions_df.select(*PAGE, col("fetch_id").alias("parsed_id"))
    max_ids_df = (
        stack(fetched_df, parsed_df)
        .groupBy(*PAGE)
        .agg(*(F.max(name).alias(name) for name in ("fetch_id", "parsed_id")))
    )
    return max_ids_df.filter(
        isnull("parsed_id") | (col("fetch_id") > col("parsed_id"))
    ).drop("parsed_id")
