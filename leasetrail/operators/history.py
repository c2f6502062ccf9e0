"""Derive listing history from the sightings log.

Only finished runs are used, since an aborted run says nothing about the listings it did not reach. A spell is a series
of consecutive finished runs that saw a URL. It is lost at the next finished run, or open if there is none yet.

After deduplication a URL has at most one row per run, so windows partitioned by URL are bounded by the number of runs,
regardless of how many duplicates the log contains.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    datediff,
    desc,
    element_at,
    first,
    flatten,
    get,
    lag,
    lead,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from leasetrail.functions.binding import with_bound_column
from leasetrail.functions.times import timestamp, timestamp_array
from leasetrail.toolkit import bitsets
from leasetrail.toolkit.keyed import join_lookup, latest

TRACKED_FIELDS = ("raw_address", "neighbourhood", "price", "sqft", "included")


def finished_runs(crawl_runs: DataFrame) -> DataFrame:
    """Return the crawl calendar: `run_ts`, `run_no` from 1 to `run_count`, `next_run_ts` and `latest_run_ts`.

    It grows by only a row or two a day regardless of market size, so it is safe to sort as a single array.
    """
    finished = crawl_runs.filter(col("finished_ts").isNotNull())
    calendar = finished.agg(sort_array(collect_list("run_ts")).alias("runs"))
    run_no = col("runs_before") + 1
    return calendar.select(
        "runs", posexplode("runs").alias("runs_before", "run_ts")
    ).select(
        "run_ts",
        run_no.alias("run_no"),
        size("runs").alias("run_count"),
        get("runs", run_no).alias("next_run_ts"),
        element_at("runs", -1).alias("latest_run_ts"),
    )


def get_last_two_runs(crawl_runs: DataFrame) -> tuple[datetime | None, datetime | None]:
    """Return the latest and previous finished run timestamps. Filtering on them as literals enables data skipping."""
    finished = crawl_runs.filter(col("finished_ts").isNotNull())
    run_timestamps = [row.run_ts for row in finished.orderBy(desc("run_ts")).take(2)]
    current, previous, *_ = *run_timestamps, None, None
    return current, previous


def filter_to_runs(sightings: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep the sightings that have a non-null URL and belong to one of `runs`, and add `run_no`."""
    return sightings.filter(col("url").isNotNull()).join(
        runs.select("run_ts", "run_no"), "run_ts"
    )


def counted(sightings: DataFrame, runs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Deduplicate to one row per URL and run, keeping the ID and the given fields of the latest sighting."""
    keys = ["run_no", "run_ts", "url"]
    return latest(
        filter_to_runs(sightings, runs).select(*keys, "sighting_id", *fields),
        keys,
        "sighting_id",
    )


def get_run_snapshot(
    sightings: DataFrame, run_ts: datetime | None, fields: Sequence[str]
) -> DataFrame:
    """Return one row per URL seen in the run, with the given fields of its latest sighting in that run."""
    run_sightings = sightings.filter(
        (col("run_ts") == timestamp(run_ts)) & col("url").isNotNull()
    )
    return latest(
        run_sightings.select("url", "sighting_id", *fields), ["url"], "sighting_id"
    ).drop("sighting_id")


def url_timeline_window() -> WindowSpec:
    """Return a window over each URL's deduplicated sightings in run order."""
    return Window.partitionBy("url").orderBy("run_ts")


def spells(sightings: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per URL and spell. Only URLs and bitmaps of their run numbers are shuffled.

    The result has `spell_no`, `spell_count`, the run numbers `first_run` and `last_run`, and the timestamps
    `first_seen`, `last_seen`, `lost_date` (null while open) and `latest_run_ts`.
    """
    bitset_words = bitsets.pack_bitset(
        filter_to_runs(sightings, runs), ["url"], "run_no"
    )
    sorted_words = sort_array(collect_list(struct("word", "bits")))
    unpacked = flatten(
        transform(
            sorted_words,
            lambda packed: bitsets.unpack_word(packed["word"], packed["bits"]),
        )
    )
    runs_by_url = bitset_words.groupBy("url").agg(unpacked.alias("run_nos"))
    run_nos = col("run_nos")

    def find_boundaries(step: int) -> Column:
        return F.filter(
            run_nos,
            lambda run_no, index: ~get(run_nos, index + step).eqNullSafe(run_no + step),
        )

    with_spells = with_bound_column(
        runs_by_url,
        "spells",
        arrays_zip(
            find_boundaries(-1).alias("first_run"), find_boundaries(1).alias("last_run")
        ),
    )
    exploded = with_spells.select(
        "url", size("spells").alias("spell_count"), posexplode_outer("spells")
    )
    start_runs = runs.select("run_no", "run_ts").toDF("first_run", "first_seen")
    end_runs = runs.withColumnsRenamed(
        {"run_no": "last_run", "run_ts": "last_seen", "next_run_ts": "lost_date"}
    )
    spell_ranges = exploded.select(
        "url", (col("pos") + 1).alias("spell_no"), "spell_count", "col.*"
    )
    return spell_ranges.join(start_runs, "first_run").join(
        end_runs.drop("run_count"), "last_run"
    )


def get_latest_spells(sightings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the runs that saw each key (`sighted`) and the `state`, `first_seen` and `lost_date` of its latest spell.

    `sightings` must have the key columns and `run_ts`, with `run_no` and `next_run_ts` set for eligible runs. The three
    spell columns are null for a key that no eligible run has seen.
    """
    runs_desc = sort_array(
        collect_set(struct("run_no", "run_ts", "next_run_ts")), asc=False
    )
    last_run = get("visits", 0)
    consecutive_runs = F.filter(
        "visits", lambda run, index: run["run_no"] + index == last_run["run_no"]
    )
    spell_columns = {
        "first_seen": array_min(consecutive_runs["run_ts"]),
        "lost_date": last_run["next_run_ts"],
    }
    return (
        sightings.groupBy(*keys)
        .agg(runs_desc.alias("visits"))
        .select(
            *keys,
            col("visits.run_ts").alias("sighted"),
            *(value.alias(name) for name, value in spell_columns.items()),
        )
        .withColumn("state", when(col("first_seen").isNotNull(), spell_state()))
    )


def with_latest_spell(df: DataFrame, run_timestamps: Sequence[datetime]) -> DataFrame:
    """Add `first_seen`, `lost_date` and `state` for the latest spell in the `sighted` array of runs.

    `run_timestamps` lists the finished runs in order. All three columns are null if `sighted` has no finished run.
    """
    calendar = timestamp_array(run_timestamps)

    def get_latest_run_no(runs: Column) -> Column:
        return array_position(calendar, array_max(runs)).cast("int")

    last_run = col("_last_run")
    last_missed_run = zeroifnull(
        get_latest_run_no(array_except(F.slice(calendar, 1, last_run), "sighted"))
    )
    spell_columns = {
        "first_seen": when(last_run.isNotNull(), get(calendar, last_missed_run)),
        "lost_date": get(calendar, last_run),
    }
    with_dates = df.withColumn(
        "_last_run", get_latest_run_no(array_intersect(calendar, "sighted"))
    ).withColumns(spell_columns)
    return with_dates.withColumn(
        "state", when(last_run.isNotNull(), spell_state())
    ).drop("_last_run")


def with_first_sighting(
    spells_df: DataFrame, sightings: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Add the given fields from the deduplicated sighting that started each spell."""
    # Put the timestamp first because URLs share a long prefix, which makes them slow to sort.
    join_keys = ["first_seen", "url"]
    candidates = sightings.select(
        "url", col("run_ts").alias("first_seen"), "sighting_id", *fields
    )
    return latest(
        join_lookup(candidates.dropna(subset="url"), spells_df, join_keys, "inner"),
        join_keys,
        "sighting_id",
    ).drop("sighting_id")


def is_latest_spell() -> Column:
    return col("spell_no") == col("spell_count")


def spell_state() -> Column:
    return when(col("lost_date").isNull(), "live").otherwise("lost")


def days_until_lost() -> Column:
    """Return the calendar days from a spell's `first_seen` to its `lost_date`, or null while it is open."""
    return datediff("lost_date", "first_seen")


def roll_back_versions(versions: DataFrame, run_ts: datetime) -> DataFrame:
    """Roll the version table back to before `run_ts`: drop versions from that run onward and reopen those they closed."""
    cutoff = timestamp(run_ts)
    valid_to = col("valid_to")
    return versions.filter(col("valid_from") < cutoff).withColumn(
        "valid_to", when(valid_to < cutoff, valid_to)
    )


def merge_versions(
    versions: DataFrame | None, deduplicated_sightings: DataFrame
) -> DataFrame:
    """Merge sightings from later runs into the SCD Type 2 version table.

    A new version starts whenever a tracked field changes. Closed versions are passed through without a shuffle, and
    merging the latest run again is a no-op.
    """
    rows = deduplicated_sightings.select(
        "url", lit(None).cast("int").alias("version_no"), *TRACKED_FIELDS, "run_ts"
    )
    if versions is not None:
        current = versions.filter(col("valid_to").isNull()).drop("valid_to")
        rows = rows.unionByName(current.withColumnRenamed("valid_from", "run_ts"))

    url_window = Window.partitionBy("url").orderBy(
        "run_ts", asc_nulls_last("version_no")
    )
    fields = struct(*TRACKED_FIELDS)
    version_starts = rows.withColumn(
        "_starts", ~fields.eqNullSafe(lag(fields).over(url_window))
    ).filter("_starts")
    first_version_no = coalesce(first("version_no").over(url_window), lit(1))
    merged = version_starts.select(
        "url",
        (first_version_no + row_number().over(url_window) - 1).alias("version_no"),
        *TRACKED_FIELDS,
        col("run_ts").alias("valid_from"),
        lead("run_ts").over(url_window).alias("valid_to"),
    )
    return (
        merged
        if versions is None
        else merged.unionByName(versions.filter(col("valid_to").isNotNull()))
    )
