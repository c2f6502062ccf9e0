"""Change detection for incremental loads: find the unprocessed runs or rows of an input table, including late data."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr

from leasetrail.functions.times import timestamp
from leasetrail.sources.buckets import daily_layout
from leasetrail.sources.outputs import Append, OutputFolder
from leasetrail.toolkit.keyed import sift


def compute_run_digests(df: DataFrame, *id_cols: str) -> dict[str, str]:
    """Return each run's row count and checksum of `id_cols`, as a string that can be stored in the manifest notes."""
    return _compute_digests(df, col("run_ts"), *id_cols)


def find_changed_runs(
    digests: Mapping[str, str], processed_digests: Mapping[str, str]
) -> list[datetime]:
    """Return the runs that are new or whose digest has changed since they were processed."""
    return sorted(
        datetime.fromisoformat(run)
        for run, digest in digests.items()
        if processed_digests.get(run) != digest
    )


def stage_unseen_captures(
    out: OutputFolder, ledger_table: str, captures_df: DataFrame, id_col: str
) -> DataFrame | None:
    """Return the captures not yet loaded, plus any false positives from `sift`, or None if no daily digest has changed.

    The new IDs are staged in `ledger_table` so that they are published together with the derived output. IDs are
    compared only for days whose digest has changed, and without reading response bodies.
    """
    fetch_day = expr(daily_layout("fetched_ts")["day"])
    fetched_ts = col("fetched_ts")
    digests = _compute_digests(captures_df, fetch_day, id_col)
    processed_digests = out.notes.get(ledger_table, {})
    changed_days = sorted(
        day for day, digest in digests.items() if processed_digests.get(day) != digest
    )
    if not changed_days:
        return None
    first_day = (
        None
        if changed_days[0] == "unknown"
        else datetime.fromisoformat(changed_days[0])
    )
    # The timestamp comparison enables predicate pushdown; the filter on the derived day cannot be pushed down.
    in_changed_days = fetch_day.isin(changed_days) & (
        fetched_ts.isNull() | (fetched_ts >= timestamp(first_day))
    )
    ids_df = captures_df.filter(in_changed_days).select(id_col, fetched_ts).distinct()
    part_name = f"after version {out.version}"
    if ledger_table in out:
        ids_df = ids_df.join(
            out.read(ledger_table).filter(in_changed_days), id_col, "left_anti"
        )
    out.stage(
        {ledger_table: Append(ids_df, part_name)},
        **{ledger_table: processed_digests | digests},
    )
    return sift(
        captures_df.filter(in_changed_days),
        out.read(ledger_table, [part_name]),
        [id_col],
    )


def _compute_digests(df: DataFrame, group_key: Column, *id_cols: str) -> dict[str, str]:
    digest_expr = concat_ws(" ", count("*"), F.sum(F.hash(*id_cols)))
    return {
        str(key): digest
        for key, digest in df.groupBy(group_key).agg(digest_expr).collect()
    }
