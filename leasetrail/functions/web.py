"""Column expressions for the URLs, HTTP statuses and JSON bodies of captured requests."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    replace,
    try_parse_json,
    try_variant_get,
    url_encode,
    when,
)

from leasetrail.functions.binding import bind_once
from leasetrail.settings import SITE_URL


def is_http_success(http_status: Column) -> Column:
    """Check for a 2xx status. Timeouts have a null status and count as failures."""
    return http_status.isNotNull() & http_status.between(200, 299)


def absolute_url(url: Column, base_url: str = SITE_URL) -> Column:
    """Prefix a relative URL with `base_url`. Nothing else is normalised, because the URL is the listing's key."""
    return when(url.startswith("http"), url).otherwise(concat(lit(base_url), url))


def form_encode(text: Column) -> Column:
    """Form-encode text, preserving exactly the RFC 3986 unreserved characters; Java differs on "*" and "~"."""
    return replace(
        replace(url_encode(text), lit("*"), lit("%2A")), lit("%7E"), lit("~")
    )


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Make `parse_json_body` keep the last value of a duplicate key. By default Spark treats such JSON as invalid."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_body(body: Column, schema: str) -> Column:
    """Parse the body as `schema`; null unless it is exactly one valid JSON value matching the schema.

    A field declared as `variant` keeps its JSON type and is SQL null only when absent. Spark's parser ignores trailing
    content after the first value, so the body is wrapped in an array with a sentinel that is verified after parsing.
    """
    sentinel = octet_length(body)
    wrapped = try_parse_json(
        concat(lit("["), body, lit(","), sentinel.cast("string"), lit("]"))
    )

    def unwrap(pair: Column) -> Column:
        return when(
            try_variant_get(pair, "$[1]", "int") == sentinel,
            try_variant_get(pair, "$[0]", schema),
        )

    return bind_once(wrapped, unwrap)
