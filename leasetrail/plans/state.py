"""Maintenance jobs for the Live and Lost state: reconciliation, export, audit and migration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
)

from leasetrail.functions import display
from leasetrail.functions.address import with_address_parts
from leasetrail.functions.times import timestamp
from leasetrail.operators import history, reconcile
from leasetrail.operators.reconcile import State
from leasetrail.schemas import TIMESTAMP_TYPE, create_empty_df
from leasetrail.session import materialize
from leasetrail.settings import GEOCODE_FAIL, MISSING, NO_ROUTE
from leasetrail.sources.outputs import OutputFolder, Replace
from leasetrail.sources.sheet_csv import build_csv_export
from leasetrail.sources.state import OutdatedRun, StateFolder
from leasetrail.sources.tables import DataDir, Tables
from leasetrail.toolkit.keyed import join_lookup, stack

SHEET_NAMES = ("live", "lost")

_SIGHTED_FIELDS = ("raw_address", "price", "sqft", "included")
_CHANGES_SCHEMA = {
    **dict.fromkeys(["url", "state", "change", "raw_address", "price"], "string"),
    **dict.fromkeys(["first_seen", "lost_date"], TIMESTAMP_TYPE),
}


def live_csv_export(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Export the Live sheet, deduplicated by URL, as the CSV table `live_csv`, and return the table as read back.

    All values round-trip exactly, except that empty strings are read as null. If Live is empty, the previous export
    is left in place.
    """
    return _export(
        Tables(spark, data_dir).read_sheet("live_listings"),
        OutputFolder(spark, out_dir),
        "live_csv",
    )


def lost_csv_export(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Export the Lost sheet as `lost_csv` for use in a spreadsheet, in the same way as `live_csv_export`."""
    return _export(
        Tables(spark, data_dir).read_sheet("lost_listings"),
        OutputFolder(spark, out_dir),
        "lost_csv",
    )


def state_reconcile(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Merge the latest finished run of the sightings log into Live and Lost, and return each URL's change type.

    `change` is kept, lost, returned, new or still_lost. The state is initialized from the sheets, and the merge is
    idempotent. A run older than the state raises `OutdatedRun`. The `changes` table excludes still_lost URLs, and
    only the Lost partitions that change are rewritten.
    """
    tables = Tables(spark, data_dir)
    folder = StateFolder(spark, out_dir, tables)
    run_ts, _ = history.get_last_two_runs(tables.read("crawl_runs"))
    if run_ts and folder.last_run and run_ts < folder.last_run:
        raise OutdatedRun(
            f"The log ends with run {run_ts}, but the state is already at {folder.last_run}."
        )
    if run_ts and folder.is_pending(run_ts):
        snapshot = with_address_parts(
            history.get_run_snapshot(tables.read("sightings"), run_ts, _SIGHTED_FIELDS)
        )
        snapshot = snapshot.withColumn(
            "included_count", size(display.parse_included_items(col("included")))
        )
        live_urls = folder.load(parts=[]).live.select("url")
        snapshot_urls = snapshot.select("url")
        newly_lost = live_urls.join(snapshot_urls, "url", "left_anti").withColumn(
            "lost_date", timestamp(run_ts)
        )
        partitions = folder.parts_touched(live_urls.union(snapshot_urls), newly_lost)
        merged = materialize(
            reconcile.merge_snapshot(folder.load(partitions), snapshot, run_ts)
        )
        changes = Replace(
            merged.filter(col("change") != "still_lost").select(*_CHANGES_SCHEMA)
        )
        folder.stage_state(State.split(merged), run_ts, partitions, changes=changes)
        folder.publish()
    if "changes" not in folder:
        return create_empty_df(spark, _CHANGES_SCHEMA)
    unchanged = folder.read("lost").join(folder.read("changes"), "url", "left_anti")
    still_lost = unchanged.withColumns(
        {"state": lit("lost"), "change": lit("still_lost")}
    )
    return folder.read("changes").union(still_lost.select(*_CHANGES_SCHEMA))


def state_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Validate the saved sheets before a run uses them, returning one row per sheet row and violated invariant."""
    rows = stack(
        *(
            sheet.withColumn("sheet", lit(name))
            for name, sheet in _read_sheets_by_name(spark, data_dir).items()
        )
    )
    is_lost = col("sheet") == "lost"
    url = col("url")
    last_rows = (
        rows.filter(url.isNotNull())
        .groupBy("url")
        .agg(
            *(
                F.max(when(col("sheet") == name, col("row_no"))).alias(
                    f"last_{name}_row"
                )
                for name in SHEET_NAMES
            )
        )
    )
    checks = {
        "null_url": url.isNull(),
        "duplicate_url": col("row_no")
        < when(is_lost, col("last_lost_row")).otherwise(col("last_live_row")),
        "in_both": col("last_live_row").isNotNull() & col("last_lost_row").isNotNull(),
        "no_first_seen": col("first_seen").isNull(),
        "no_address": col("address").isNull() | col("address").isin("", MISSING),
        "bad_lost_date": is_lost
        & (col("lost_date").isNull() | (col("lost_date") < col("first_seen"))),
    }
    issues = array_compact(
        array(*(when(condition, issue) for issue, condition in checks.items()))
    )
    return join_lookup(rows, last_rows, ["url"]).select(
        "sheet", "row_no", "url", explode(issues).alias("issue")
    )


def state_typed_migration(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Migrate both sheets to `typed_live` and `typed_lost`, parsing text into typed columns and a transit status.

    No rows are dropped, and the raw values are preserved in the `original` struct. Returns the typed columns as stored.
    """
    sheets = _read_sheets_by_name(spark, data_dir)
    output = OutputFolder(spark, out_dir)
    output.stage(
        {
            f"typed_{name}": Replace(_to_typed_sheet(sheet, name))
            for name, sheet in sheets.items()
        }
    )
    staged = {name: output.read(f"typed_{name}") for name in sheets}
    for name, sheet in sheets.items():
        if staged[name].count() != sheet.count():
            raise RuntimeError(
                f"The typed table does not have as many rows as the {name} sheet."
            )
    output.publish()
    return stack(*(table.drop("original") for table in staged.values()))


def stale_live_listings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the values in the Live sheet that differ from the latest finished run's snapshot.

    The main job extracts each listing only once, so later price or size changes are not propagated to the sheet.
    """
    tables = Tables(spark, data_dir)
    run_ts, _ = history.get_last_two_runs(tables.read("crawl_runs"))
    stored = reconcile.deduplicate_sheet(
        tables.read_sheet("live_listings").select("row_no", "url", *_SIGHTED_FIELDS)
    )
    snapshot = history.get_run_snapshot(
        tables.read("sightings"), run_ts, _SIGHTED_FIELDS
    )
    comparisons = [
        struct(
            lit(c).alias("field_name"),
            stored[c].alias("stored_value"),
            snapshot[c].alias("sighted_value"),
        )
        for c in _SIGHTED_FIELDS
    ]
    stored_value, sighted_value = (
        coalesce(c, lit(MISSING)) for c in ("stored_value", "sighted_value")
    )
    unpivoted = stored.join(snapshot, "url").select("url", inline(array(*comparisons)))
    return unpivoted.filter(stored_value != sighted_value)


def _export(sheet: DataFrame, output: OutputFolder, table_name: str) -> DataFrame:
    export = build_csv_export(
        reconcile.deduplicate_sheet(sheet), sheet.drop("row_no").columns
    )
    if sheet.filter(col("url").isNotNull()).isEmpty():
        return export.rows
    output.publish({table_name: export})
    return output.read(table_name)


def _to_typed_sheet(sheet: DataFrame, name: str) -> DataFrame:
    shortest = col("shortest_duration")
    status = (
        when(display.parse_duration_minutes(shortest).isNotNull(), "OK")
        .when(shortest == GEOCODE_FAIL, "GEOCODE_FAIL")
        .when(shortest == NO_ROUTE, "NO_ROUTE")
        .otherwise("ERROR")
    )
    return sheet.select(
        lit(name).alias("sheet"),
        "row_no",
        "url",
        "first_seen",
        (col("lost_date") if name == "lost" else timestamp(None)).alias("lost_date"),
        display.rent(col("price")).alias("rent"),
        display.parse_included_items(col("included")).alias("included_items"),
        (
            display.parse_duration_minutes(col("min_transfers_duration")).cast("bigint")
            * 60
        ).alias("min_transfers_sec"),
        display.parse_whole_number(col("min_transfers_count")).alias(
            "min_transfers_count"
        ),
        (display.parse_duration_minutes(shortest).cast("bigint") * 60).alias(
            "shortest_sec"
        ),
        display.parse_whole_number(col("shortest_transfers")).alias(
            "shortest_transfers"
        ),
        status.alias("transit_status"),
        struct(*sheet.drop("row_no", "url", "first_seen", "lost_date").columns).alias(
            "original"
        ),
    )


def _read_sheets_by_name(
    spark: SparkSession, data_dir: DataDir
) -> dict[str, DataFrame]:
    return dict(zip(SHEET_NAMES, Tables(spark, data_dir).read_sheets()))
