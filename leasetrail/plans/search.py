"""Jobs that search the site's listing index and build the corresponding crawl requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence

from leasetrail.operators import search
from leasetrail.settings import CONFIGURED_SEARCH, PAGE_SIZE, SearchSpec
from leasetrail.sources.outputs import OutputFolder
from leasetrail.sources.tables import DataDir, Tables
from leasetrail.toolkit.ordered import with_row_numbers

_OFFSETS_PER_CHUNK = 1000 * PAGE_SIZE


def search_filter(
    spark: SparkSession,
    data_dir: DataDir,
    spec: SearchSpec = CONFIGURED_SEARCH,
    page_skip: int | None = None,
) -> DataFrame:
    """Return the listings that match `spec`, limited to one result page if `page_skip` is given."""
    matches = search.search(Tables(spark, data_dir).read("listing_attrs"), spec)
    matches = (
        matches if page_skip is None else search.get_result_page(matches, page_skip)
    )
    return matches.select(
        "url",
        "raw_address",
        "lat",
        "lon",
        "listing_class",
        "price",
        "bedrooms",
        "bathrooms",
    )


def search_result_pages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Number all available rentals in address order and paginate them the same way as the site."""
    listings = search.filter_for_rent(
        Tables(spark, data_dir).read("listing_attrs")
    ).filter(search.is_available())
    numbered = with_row_numbers(
        listings.select("url", "raw_address"), "result_no", *search.result_sort_order()
    )
    offset = col("result_no") - 1
    return numbered.withColumn("page_skip", offset - offset % PAGE_SIZE)


def saved_search_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Evaluate every saved search against the listing index and return its match count and cheapest listing."""
    tables = Tables(spark, data_dir)
    return search.count_matches(
        tables.read("saved_searches"), tables.read_spread("listing_attrs")
    )


def search_url_manifest(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write `search_requests` for the crawler: each saved search's page URLs, up to the highest offset ever scanned."""
    tables = Tables(spark, data_dir)
    depths = (
        tables.read("search_pages")
        .groupBy("search_id")
        .agg(F.max("page_skip").alias("depth"))
    )
    # Generate offsets in chunks so that a search with many pages is distributed across tasks.
    max_offset = greatest(col("depth"), lit(0)).cast("bigint")
    chunk_end = least(col("chunk") + (_OFFSETS_PER_CHUNK - 1), max_offset)
    requests = (
        tables.read("saved_searches")
        .join(depths, "search_id", "left")
        .withColumn(
            "chunk", explode(sequence(lit(0), max_offset, lit(_OFFSETS_PER_CHUNK)))
        )
        .hint("rebalance", "search_id", "chunk")
        .withColumn(
            "page_skip",
            explode(sequence("chunk", chunk_end, lit(PAGE_SIZE)).cast("array<int>")),
        )
        .select(
            "search_id",
            "page_skip",
            search.request_url(col("params"), col("page_skip")).alias("request_url"),
        )
    )
    return OutputFolder(spark, out_dir).save("search_requests", requests)
