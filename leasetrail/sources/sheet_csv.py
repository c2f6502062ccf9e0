"""CSV import and export of the Live and Lost sheets, for spreadsheets and other tools."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from leasetrail.functions.times import format_timestamp
from leasetrail.schemas import SHEET_FIELDS, TABLE_SCHEMAS, TIMESTAMP_TYPE
from leasetrail.sources.outputs import Replace
from leasetrail.sources.tables import SchemaMismatch

# Use RFC 4180 quoting and preserve every value exactly, including whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_FORMAT = {"format": "csv", "options": _CSV_OPTIONS}


def build_csv_export(df: DataFrame, columns: Iterable[str] = SHEET_FIELDS) -> Replace:
    """Build a write that saves `columns` as CSV with a header row. Timestamps are truncated to whole seconds."""
    dtypes = dict(df.dtypes)
    string_cols = {
        c: (
            format_timestamp(F.col(c))
            if dtypes[c] == TIMESTAMP_TYPE
            else F.col(c).cast("string")
        )
        for c in columns
    }
    return Replace(
        df.select(*(col.alias(name) for name, col in string_cols.items())), **CSV_FORMAT
    )


def read_csv_sheet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a CSV sheet and cast it to the declared schema of `live_listings` or `lost_listings`.

    Header matching ignores case and non-letters such as spaces and underscores. `row_no` increases in row order.
    """

    def normalize_header(header: str) -> str:
        return "".join(filter(str.isalpha, header.lower()))

    raw_df = spark.read.csv(path, **(_CSV_OPTIONS | {"lineSep": None}))
    headers = {normalize_header(header): header for header in raw_df.columns}
    expected_schema = {
        name: dtype for name, dtype in TABLE_SCHEMAS[table].items() if name != "row_no"
    }
    if missing_cols := [
        name for name in expected_schema if normalize_header(name) not in headers
    ]:
        raise SchemaMismatch(f"{path} has no column for {', '.join(missing_cols)}")
    typed_cols = [
        raw_df[headers[normalize_header(name)]].cast(dtype).alias(name)
        for name, dtype in expected_schema.items()
    ]
    return raw_df.select(monotonically_increasing_id().alias("row_no"), *typed_cols)
