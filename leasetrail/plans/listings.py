"""Jobs that extract listing records from pages and clean their addresses, prices and sizes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, try_divide

from leasetrail.functions import display
from leasetrail.functions.address import STRICT_RULES, with_address_parts
from leasetrail.operators import extraction
from leasetrail.plans.inputs import filter_by_run
from leasetrail.sources.outputs import OutputFolder, replace_runs
from leasetrail.sources.tables import DataDir, Tables
from leasetrail.toolkit.keyed import latest


def listing_extract(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Parse captured listing pages into one record per run and URL: address, unit, price, size and included items.

    Writes `listings` partitioned by run, and URLs without a successful fetch to `unfetched`. Missing fields are set
    to "N/A", and malformed pages never fail the job. If `run_ts` is given, only that run's pages are read.
    """
    tables = Tables(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    records = extraction.extract_listings(
        extraction.normalize_fetches(
            filter_by_run(tables.read_spread("detail_pages"), run_ts)
        )
    )
    failures = extraction.unfetched(
        extraction.normalize_fetches(filter_by_run(tables.read("detail_pages"), run_ts))
    )
    out.publish(
        {"listings": replace_runs(records), "unfetched": replace_runs(failures)}
    )
    return out.read("listings")


def included_items(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the utilities and amenities on each URL's latest page, one row per item in page order."""
    fetches = extraction.normalize_fetches(
        Tables(spark, data_dir).read_spread("detail_pages")
    )
    return extraction.parse_latest_pages(fetches, ["url"]).select(
        "url", posexplode("page.items").alias("item_pos", "item")
    )


def detail_retry_queue(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write the crawler's `retry_queue`: listing pages whose latest fetches failed, and when the failures began."""
    fetches = extraction.normalize_fetches(Tables(spark, data_dir).read("detail_pages"))
    return OutputFolder(spark, out_dir).save(
        "retry_queue", extraction.find_unresolved_failures(fetches)
    )


def address_clean(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Split each distinct raw address into a geocodable street address and unit details using the standard rules."""
    return with_address_parts(_read_sighted_addresses(spark, data_dir))


def address_clean_strict(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Like `address_clean`, but keep "St Clair", "Upper Canada Dr" and "United Dr" intact."""
    return with_address_parts(_read_sighted_addresses(spark, data_dir), STRICT_RULES)


def price_size_parse(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse the price and size strings of each URL's latest sighting and compute the rent per square foot."""
    sightings = Tables(spark, data_dir).read("sightings").filter(col("url").isNotNull())
    sqft_min, sqft_max = display.parse_sqft_range(col("sqft"))
    return (
        latest(
            sightings.select("url", "sighting_id", "price", "sqft"),
            ["url"],
            "sighting_id",
        )
        .drop("sighting_id")
        .withColumns(
            {
                "rent": display.rent(col("price")),
                "sqft_min": sqft_min,
                "sqft_max": sqft_max,
            }
        )
        .withColumn(
            "rent_per_sqft", try_divide("rent", (col("sqft_min") + col("sqft_max")) / 2)
        )
    )


def _read_sighted_addresses(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return (
        Tables(spark, data_dir)
        .read("sightings")
        .select("raw_address")
        .dropna()
        .distinct()
    )
