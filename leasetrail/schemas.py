"""Declared schemas of the input tables and of the stored Live and Lost state."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

TIMESTAMP_TYPE = "timestamp_ntz"
MONEY_TYPE = "decimal(12,2)"

PAGE_FIELDS = {
    "raw_address": "string",
    "address": "string",
    "unit_details": "string",
    "price": "string",
    "sqft": "string",
    "included": "string",
    "included_count": "int",
}
TRANSIT_CELLS = {
    "min_transfers_duration": "string",
    "min_transfers_count": "string",
    "min_transfers_routes": "string",
    "min_transfers_frequency": "string",
    "shortest_duration": "string",
    "shortest_transfers": "string",
    "shortest_routes": "string",
    "shortest_frequency": "string",
}
LOCATION_FIELDS = {"lat": "double", "lon": "double", "transit_status": "string"}
LOSS_FIELDS = {"lost_date": TIMESTAMP_TYPE, "status": "string"}

SHEET_FIELDS = {
    **PAGE_FIELDS,
    "url": "string",
    "first_seen": TIMESTAMP_TYPE,
    **TRANSIT_CELLS,
}
LIVE_STATE_SCHEMA = {**SHEET_FIELDS, **LOCATION_FIELDS, "geocode_tier": "string"}
LOST_STATE_SCHEMA = {**LIVE_STATE_SCHEMA, **LOSS_FIELDS}

_RESPONSE_FIELDS = {"fetched_ts": TIMESTAMP_TYPE, "http_status": "int"}

TABLE_SCHEMAS = {
    "crawl_runs": {"run_ts": TIMESTAMP_TYPE, "finished_ts": TIMESTAMP_TYPE},
    "destinations": {"dest_code": "string", "lat": "double", "lon": "double"},
    "saved_searches": {
        "search_id": "bigint",
        "params": "array<struct<param:string,vals:array<string>>>",
    },
    "search_pages": {
        "capture_id": "bigint",
        "run_ts": TIMESTAMP_TYPE,
        "search_id": "bigint",
        "page_skip": "int",
        **_RESPONSE_FIELDS,
        "html": "string",
    },
    "detail_pages": {
        "fetch_id": "bigint",
        "run_ts": TIMESTAMP_TYPE,
        "url": "string",
        **_RESPONSE_FIELDS,
        "html": "string",
    },
    "geocode_responses": {
        "lookup_id": "bigint",
        "address": "string",
        **_RESPONSE_FIELDS,
        "body": "string",
    },
    "plan_responses": {
        "plan_id": "bigint",
        "run_ts": TIMESTAMP_TYPE,
        "url": "string",
        "dest_code": "string",
        **_RESPONSE_FIELDS,
        "body": "string",
    },
    "trip_legs": {
        "url": "string",
        "dest_code": "string",
        "run_ts": TIMESTAMP_TYPE,
        "itin_pos": "int",
        "leg_pos": "int",
        "duration_sec": "bigint",
        "leg_mode": "string",
        "start_ms": "bigint",
        "end_ms": "bigint",
        "short_name": "string",
        "long_name": "string",
    },
    "sightings": {
        "sighting_id": "bigint",
        "run_ts": TIMESTAMP_TYPE,
        "url": "string",
        "raw_address": "string",
        "neighbourhood": "string",
        "price": "string",
        "sqft": "string",
        "included": "string",
        "logged_ts": TIMESTAMP_TYPE,
    },
    "listing_attrs": {
        "url": "string",
        "raw_address": "string",
        "neighbourhood": "string",
        "area": "string",
        "lat": "double",
        "lon": "double",
        "listing_class": "string",
        "availability": "string",
        "sale_or_rent": "string",
        "laundry": "string",
        "price": MONEY_TYPE,
        "bedrooms": "int",
        "bathrooms": "int",
    },
    "live_listings": {"row_no": "bigint", **SHEET_FIELDS},
    "lost_listings": {"row_no": "bigint", **SHEET_FIELDS, **LOSS_FIELDS},
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def create_empty_df(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognises as empty."""
    return conform_to_schema(spark.sql("SELECT 1 WHERE false"), schema)


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select exactly the columns in `schema`, filling any that are missing from `df` with typed nulls."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            c if c in existing_cols else f"CAST(NULL AS {dtype}) AS {c}"
            for c, dtype in schema.items()
        )
    )
