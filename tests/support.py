"""Test helpers for building small input tables and comparing results."""

import json
import math
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from leasetrail.definitions import load_sql_definition
from leasetrail.schemas import MONEY_TYPE, TABLE_SCHEMAS, TIMESTAMP_TYPE

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    TIMESTAMP_TYPE: pa.timestamp("us"),
    MONEY_TYPE: pa.decimal128(12, 2),
    TABLE_SCHEMAS["saved_searches"]["params"]: pa.list_(
        pa.struct({"param": pa.string(), "vals": pa.list_(pa.string())})
    ),
}


def day(offset: float) -> datetime:
    """Return the timestamp of the daily run at the given day offset. Day 0 is a Monday."""
    return datetime(2025, 1, 6, 6) + timedelta(days=offset)


def url(listing_id: object) -> str:
    return f"https://rentals.example/listings/RNT-{listing_id}"


def to_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the input table's declared schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema(
            {c: ARROW_TYPES[dtype] for c, dtype in TABLE_SCHEMAS[table_name].items()}
        ),
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def write_crawl_tables(
    folder: Path, runs: list[str], broken: tuple[int, ...] = (), **other_tables
) -> str:
    """Write crawl tables for daily runs. Each letter is a listing seen in that run; lowercase marks a failed detail fetch."""
    search_pages, detail_pages = [], []
    for run_index, listings in enumerate(runs):
        search_fields = {
            "run_ts": day(run_index),
            "fetched_ts": day(run_index),
            "search_id": 1,
            "http_status": 200,
        }
        links = "".join(
            f'<a href="{url(listing_id.upper())}">' for listing_id in listings
        )
        search_pages += [{**search_fields, "page_skip": 0, "html": links}] + [
            {**search_fields, "page_skip": 100}
        ] * (run_index not in broken)
        for listing_id in listings:
            html = f"<div class=addr><h1>1 {listing_id} St</h1></div><div class=price><h1><span>${run_index}"
            page = {"url": url(listing_id.upper()), "html": html}
            detail_pages.append(
                {
                    **page,
                    "run_ts": day(run_index),
                    "http_status": 200 if listing_id.isupper() else 500,
                }
            )
    return write_tables(
        folder,
        search_pages=[{**page, "capture_id": i} for i, page in enumerate(search_pages)],
        detail_pages=[{**page, "fetch_id": i} for i, page in enumerate(detail_pages)],
        geocode_responses=[],
        plan_responses=[],
        **other_tables,
    )


def hit(lookup_id: int, address: str) -> dict:
    """Build a successful geocoder response for the address."""
    return {
        "lookup_id": lookup_id,
        "address": address,
        "http_status": 200,
        "body": '[{"lat": "1", "lon": "2"}]',
    }


def plan(plan_id: int, listing_url: str, run_ts: datetime) -> dict:
    """Build a trip planner response with a single 25-minute bus itinerary."""
    body = json.dumps(
        {
            "data": {
                "plan": {"itineraries": [{"duration": 1500, "legs": [{"mode": "BUS"}]}]}
            }
        }
    )
    return {
        "plan_id": plan_id,
        "url": listing_url,
        "run_ts": run_ts,
        "dest_code": "main",
        "body": body,
    }


def read_parquet_rows(*paths: str | Path) -> list[dict]:
    """Read Parquet files or directories with plain PyArrow, as an external consumer would."""
    return [
        row
        for path in paths
        for row in pq.read_table(path, partitioning=None).to_pylist()
    ]


def corrupt_data_files(*folders: str | Path) -> None:
    """Corrupt every Parquet and JSON file in the folders. Also useful for checking that they are not read."""
    for folder in folders:
        for path in (*Path(folder).rglob("*.parquet"), *Path(folder).rglob("*.json")):
            path.write_text("deliberately corrupted for the test")


def append_feed_file(folder: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append a Parquet file to a table directory, as the crawler does for streaming sources."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table_name, rows),
        table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet",
    )


@cache
def read_tables(folder: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in TABLE_SCHEMAS
    }


def run_reference_sql(job_name: str, folder: str) -> list[dict]:
    """Run a job's reference SQL in DuckDB and return the result rows."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = conn.sql(load_sql_definition(job_name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def make_df(spark: SparkSession, **columns: Iterable) -> DataFrame:
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def evaluate(spark: SparkSession, expression: Column, **columns: Iterable) -> list:
    """Evaluate the expression over the given columns and return one value per row."""
    return [row[0] for row in make_df(spark, **columns).select(expression).collect()]


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring order and comparing floats with a tolerance."""

    def row_sort_key(row: dict) -> str:
        cells = sorted(row.items(), key=floats_last)
        return repr(
            [
                (name, f"{value:.6g}" if isinstance(value, float) else value)
                for name, value in cells
            ]
        )

    def floats_last(item: tuple) -> tuple:
        return isinstance(item[1], float), item[0]

    def values_equal(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    for actual_row, expected_row in zip(
        sorted(actual, key=row_sort_key), sorted(expected, key=row_sort_key)
    ):
        if actual_row.keys() != expected_row.keys() or not all(
            values_equal(actual_row[name], expected_row[name]) for name in expected_row
        ):
            raise AssertionError(
                f"{len(actual)} rows for {len(expected)}; got\n{actual_row}\nin place of\n{expected_row}"
            )
    assert len(actual) == len(expected), f"{len(actual)} rows for {len(expected)}"
