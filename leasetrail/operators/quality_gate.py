"""Data quality checks on a run's new listings before they are published to Live.

A live row is extracted only once, so bad data from a page layout change or a geocoder failure would persist for as long
as those listings stay up. A rejected run changes neither Live nor Lost, and its listings count as new in the next run.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import datetime
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    when,
)

from leasetrail.operators.reconcile import RunBatch
from leasetrail.session import materialize
from leasetrail.settings import MISSING

PUBLISHED = "published"


@dataclass(frozen=True)
class Limits:
    """Maximum fractions of a run's new listings that may lack an address or price, and that may lack coordinates.

    Thresholds are inclusive, so a limit of 1 disables the check.
    """

    unparsed: float = 0.25
    unlocated: float = 0.5

    def __post_init__(self):
        if not (0 <= self.unparsed <= 1 and 0 <= self.unlocated <= 1):
            raise ValueError("Limits are shares from 0 to 1.")


class Verdict(NamedTuple):
    """A run's check result. `verdict` is the first match among incomplete, empty, bad_pages, bad_geocodes and published."""

    run_ts: datetime
    verdict: str
    new_count: int
    unparsed_count: int
    unlocated_count: int


def find_new_listing_candidates(stays: DataFrame, runs: RunBatch) -> DataFrame:
    """Return `run_ts` and `url` of listings that could be new, depending on which runs are rejected.

    Listings are excluded for as long as they have been continuously present since the saved Live.
    """
    run_no = explode(sequence("first_run", "last_run")).alias("run_no")
    candidates = stays.filter(col("admitted_run") > 0).select("url", run_no)
    return candidates.select(runs.time_of(col("run_no")).alias("run_ts"), "url")


def evaluate_runs(
    live: DataFrame,
    snapshots: DataFrame,
    listings: DataFrame,
    runs: RunBatch,
    complete_runs: Collection,
    limits: Limits,
) -> Iterator[tuple[Verdict, DataFrame]]:
    """Yield each run's verdict and new listings, in run order.

    `listings` holds the geocoded records of the pages returned by `find_new_listing_candidates`.

    For each run, the URLs that would be live afterwards are staged along with the records of the new ones. Check metrics
    are observed during that write, so they need no extra pass. A passing run's staged output is Live for the next run.
    """
    is_new = isnull("was_live") & isnotnull("run_ts")
    metrics = {
        "url": lit(True),
        "new": is_new,
        **{check: is_new & failed for check, failed in _failure_conditions().items()},
    }
    for run_ts in runs.times:
        run = RunBatch([run_ts])
        observation = Observation()
        staged = materialize(
            run.select(snapshots)
            .select("url")
            .distinct()
            .join(live.select("url", lit(True).alias("was_live")), "url", "left")
            .join(run.select(listings).drop("run_no"), "url", "left")
            .observe(
                observation,
                *(
                    count_if(condition).alias(name)
                    for name, condition in metrics.items()
                )
            )
            .filter(col("was_live") | is_new)
        )
        verdict = _build_verdict(
            run_ts, run_ts in complete_runs, observation.get, limits
        )
        yield verdict, staged.filter(is_new).drop("was_live")
        if verdict.verdict == PUBLISHED:
            live = staged


def find_failed_checks(listings: DataFrame) -> DataFrame:
    """Return one row per listing and failed check, with the check name (unparsed or unlocated) in `failed_test`."""
    failed_checks = array_compact(
        array(*(when(failed, check) for check, failed in _failure_conditions().items()))
    )
    return listings.withColumn("failed_test", explode(failed_checks))


def _failure_conditions() -> dict[str, Column]:
    is_unparsed = col("raw_address").isin("", MISSING) | col("price").isin("", MISSING)
    return {"unparsed": is_unparsed, "unlocated": isnull("lat")}


def _build_verdict(
    run_ts: datetime, is_complete: bool, counts: dict[str, int], limits: Limits
) -> Verdict:
    failures = {
        "incomplete": not is_complete,
        "empty": not counts["url"],
        "bad_pages": counts["unparsed"]
        > Fraction(str(limits.unparsed)) * counts["new"],
        "bad_geocodes": counts["unlocated"]
        > Fraction(str(limits.unlocated)) * counts["new"],
    }
    verdict = next(filter(failures.get, failures), PUBLISHED)
    return Verdict(
        run_ts, verdict, counts["new"], counts["unparsed"], counts["unlocated"]
    )
