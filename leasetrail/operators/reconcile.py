"""Reconcile the Live and Lost state with one or more complete snapshots.

In each run, a live listing is unchanged if it is in the snapshot and moves to Lost otherwise. A URL that is in the
snapshot but not live is removed from Lost, and becomes live if its page was fetched in that run.

Each URL's state depends only on its own history, so any number of runs can be applied in a single pass over the state.
The history is split into stays (gaps and islands): sequences of consecutive snapshots that contain the URL, with the
saved Live counting as run 0. A stay enters Live at its first run with a fetched page (`admitted_run`), and the URL's
last stay determines its final row.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    explode,
    get,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from leasetrail.functions.times import timestamp, timestamp_array
from leasetrail.schemas import LIVE_STATE_SCHEMA, LOST_STATE_SCHEMA, conform_to_schema
from leasetrail.settings import LOST_REMARK
from leasetrail.toolkit.keyed import latest, stack


class State(NamedTuple):
    """The Live and Lost tables, each with one row per URL."""

    live: DataFrame
    lost: DataFrame

    @classmethod
    def split(cls, df: DataFrame) -> "State":
        """Split a DataFrame into Live and Lost by its `state` column. This is the inverse of `combined`."""
        is_live = col("state") == "live"
        return cls(
            df.filter(is_live).select(*LIVE_STATE_SCHEMA),
            df.filter(~is_live).select(*LOST_STATE_SCHEMA),
        )

    def conformed(self) -> "State":
        """Conform both tables to the stored state schemas, filling missing columns with null."""
        return State(
            conform_to_schema(self.live, LIVE_STATE_SCHEMA),
            conform_to_schema(self.lost, LOST_STATE_SCHEMA),
        )

    def combined(self) -> DataFrame:
        """Union both tables, adding a `state` column that identifies the source table."""
        return stack(
            self.live.withColumn("state", lit("live")),
            self.lost.withColumn("state", lit("lost")),
        )


@dataclass(frozen=True)
class RunBatch:
    """The runs to apply, in order and numbered from 1."""

    times: Sequence[datetime]

    def __len__(self) -> int:
        return len(self.times)

    def select(self, df: DataFrame) -> DataFrame:
        """Filter to the rows of these runs and add `run_no`."""
        filtered = df.filter(col("run_ts").isin(list(map(timestamp, self.times))))
        return filtered.withColumn(
            "run_no",
            array_position(timestamp_array(self.times), col("run_ts")).cast("int"),
        )

    def time_of(self, run_no: Column) -> Column:
        """Return the `run_ts` for a run number, or null if it is outside this batch."""
        return get(timestamp_array(self.times), run_no - 1)


def deduplicate_sheet(sheet: DataFrame) -> DataFrame:
    """Drop rows with a null URL and deduplicate by URL, keeping the row with the highest `row_no`."""
    return latest(sheet.filter(col("url").isNotNull()), ["url"], "row_no").drop(
        "row_no"
    )


def build_state_from_sheets(live_sheet: DataFrame, lost_sheet: DataFrame) -> State:
    """Build the state from the two saved sheets. Sheets have no coordinates, so those are initialized to null."""
    return State(
        deduplicate_sheet(live_sheet), deduplicate_sheet(lost_sheet)
    ).conformed()


def merge_snapshot(
    previous_state: State, records: DataFrame, run_ts: datetime
) -> DataFrame:
    """Merge one snapshot that has a record for every URL, returning the `combined` state with each URL's `change`."""

    def to_struct(df: DataFrame, name: str) -> DataFrame:
        return conform_to_schema(df, LOST_STATE_SCHEMA).select(
            "url", struct(*LOST_STATE_SCHEMA).alias(name)
        )

    was_live, was_lost, in_snapshot = (
        col(name).isNotNull() for name in ("_live", "_lost", "_seen")
    )
    newly_lost_row = (
        col("_live")
        .withField("lost_date", timestamp(run_ts))
        .withField("status", lit(LOST_REMARK))
    )
    change_if_present = (
        when(was_live, "kept").when(was_lost, "returned").otherwise("new")
    )
    return (
        to_struct(previous_state.live, "_live")
        .join(
            to_struct(records.withColumn("first_seen", timestamp(run_ts)), "_seen"),
            "url",
            "full",
        )
        .join(to_struct(previous_state.lost, "_lost"), "url", "full")
        .select(
            when(in_snapshot, coalesce("_live", "_seen"))
            .otherwise(coalesce(newly_lost_row, "_lost"))
            .alias("_row"),
            when(in_snapshot, "live").otherwise("lost").alias("state"),
            when(in_snapshot, change_if_present)
            .when(was_live, "lost")
            .otherwise("still_lost")
            .alias("change"),
        )
        .select("_row.*", "state", "change")
    )


def find_stays(
    live: DataFrame, snapshots: DataFrame, fetched_pages: DataFrame, runs: RunBatch
) -> DataFrame:
    """Return one row per stay: `url`, `first_run`, `admitted_run` (null if never live), `last_run` and `next_stay`.

    `snapshots` and `fetched_pages` have `run_ts` and `url` columns and may contain duplicates. Any URL with a stay is
    removed from the saved Lost, and no other Lost rows are affected.
    """
    events = stack(
        live.selectExpr("url", "0 AS run_no", "true AS seen", "true AS fetched"),
        runs.select(snapshots).selectExpr("url", "run_no", "true AS seen"),
        runs.select(fetched_pages).selectExpr("url", "run_no", "true AS fetched"),
    )
    run_flags = events.groupBy("url", "run_no").agg(
        F.max("seen").alias("seen"), F.max("fetched").alias("fetched")
    )
    url_window = Window.partitionBy("url")
    return (
        run_flags.filter("seen")
        .withColumn(
            "_series", col("run_no") - row_number().over(url_window.orderBy("run_no"))
        )
        .groupBy("url", "_series")
        .agg(
            F.min("run_no").alias("first_run"),
            F.min(when(col("fetched"), col("run_no"))).alias("admitted_run"),
            F.max("run_no").alias("last_run"),
        )
        .withColumn(
            "next_stay", lead("first_run").over(url_window.orderBy("first_run"))
        )
        .drop("_series")
    )


def find_pages_to_extract(stays: DataFrame, runs: RunBatch) -> DataFrame:
    """Return `run_ts` and `url` of the pages whose records end up in the state. No other pages need extracting."""
    admitted_stays = stays.filter(col("next_stay").isNull() & (col("admitted_run") > 0))
    return admitted_stays.select(
        runs.time_of(col("admitted_run")).alias("run_ts"), "url"
    )


def find_new_losses(stays: DataFrame, runs: RunBatch) -> DataFrame:
    """Return `url` and `lost_date` of the rows that these runs add to Lost."""
    ended_stays = stays.filter(
        isnull("next_stay") & isnotnull("admitted_run") & (col("last_run") < len(runs))
    )
    return ended_stays.select(
        "url", runs.time_of(col("last_run") + 1).alias("lost_date")
    )


def build_next_state(
    previous_state: State, stays: DataFrame, new_records: DataFrame, runs: RunBatch
) -> State:
    """Build the state after the runs. `new_records` holds the Live rows for the pages from `find_pages_to_extract`."""
    last_run = col("last_run")
    last_stays = stays.filter(col("next_stay").isNull()).select(
        "url", "admitted_run", "last_run"
    )

    def get_records(stay_filter: Column) -> DataFrame:
        matching_stays = last_stays.filter(stay_filter)
        existing_records = previous_state.live.join(
            matching_stays.filter(col("admitted_run") == 0), "url"
        )
        return existing_records.unionByName(
            conform_to_schema(new_records, LIVE_STATE_SCHEMA).join(
                matching_stays, "url"
            )
        )

    lost_columns = {"lost_date": runs.time_of(last_run + 1), "status": lit(LOST_REMARK)}
    newly_lost = (
        get_records(last_run < len(runs))
        .withColumns(lost_columns)
        .select(*LOST_STATE_SCHEMA)
    )
    still_lost = previous_state.lost.join(stays, "url", "left_anti")
    return State(
        get_records(last_run == len(runs)).select(*LIVE_STATE_SCHEMA),
        newly_lost.unionByName(still_lost),
    )


def summarize_runs(
    stays: DataFrame, runs: RunBatch, lost: DataFrame, affected_lost: DataFrame
) -> DataFrame:
    """Return one row of counts per run, including runs with an empty snapshot.

    `lost` is the full Lost table before the runs and is only counted. `affected_lost` is any subset of it that contains
    all rows being removed.
    """
    run_no, first_run, admitted_run, last_run = map(
        col, ("run_no", "first_run", "admitted_run", "last_run")
    )
    is_lost = admitted_run.isNotNull() & run_no.between(
        last_run + 1, coalesce(col("next_stay") - 1, run_no)
    )
    metrics = {
        "previous_live_count": (run_no - 1).between(admitted_run, last_run),
        "snapshot_count": run_no.between(first_run, last_run),
        "new_count": run_no == admitted_run,
        "failed_count": run_no.between(first_run, coalesce(admitted_run - 1, last_run)),
        "lost_count": admitted_run.isNotNull() & (run_no == last_run + 1),
        "live_count": run_no.between(admitted_run, last_run),
        "lost_history_count": is_lost | (run_no >= col("saved_from")),
    }
    stay_counts = stays.groupBy(
        "first_run", "admitted_run", "last_run", "next_stay"
    ).count()
    # The saved Lost is counted in every run, and each removed row is subtracted starting at its URL's first stay.
    removed_lost = (
        stays.join(affected_lost, "url", "left_semi")
        .groupBy("url")
        .agg(F.min("first_run").alias("saved_from"))
    )
    saved_lost_count = lost.groupBy().count().withColumn("saved_from", lit(0))
    return (
        stack(
            stay_counts,
            saved_lost_count,
            removed_lost.select("saved_from", lit(-1).alias("count")),
        )
        .withColumn(
            "run_no", explode(lit(list(range(1, len(runs) + 1))).cast("array<int>"))
        )
        .groupBy(runs.time_of(run_no).alias("run_ts"))
        .agg(
            *(
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in metrics.items()
            )
        )
    )
