"""Copy-on-write merges into Parquet tables partitioned by key hash, by time, or by both.

Each batch reads and rewrites only the partitions it affects; the others are not even listed. Every published version
is a fully merged snapshot, so any Parquet reader gets the correct rows from its directories.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, concat, concat_ws, lit

from leasetrail.session import materialize_with_metrics
from leasetrail.sources.outputs import OutputFolder, ReplaceParts
from leasetrail.sources.tables import SchemaMismatch

NUM_BUCKETS_KEY = "spark.leasetrail.buckets"

_FEWEST_BUCKETS, _MOST_BUCKETS = 4, 1024

# Maps each partition column of a table to the SQL expression that computes its value.
PartitionLayout = dict[str, str]

# Takes the stored rows of the affected partitions (None for a new table) and a batch, and returns the merged rows.
MergeFn = Callable[[DataFrame | None, DataFrame], DataFrame]


def get_bucket_count(out: OutputFolder) -> int:
    """Return `spark.leasetrail.buckets` if set, else the folder's recorded count, else one bucket per two cores."""
    default_count = min(
        max(out.spark.sparkContext.defaultParallelism // 2, _FEWEST_BUCKETS),
        _MOST_BUCKETS,
    )
    return int(
        out.spark.conf.get(NUM_BUCKETS_KEY, None)
        or out.notes.get("buckets", default_count)
    )


def bucket_layout(out: OutputFolder, key: str) -> PartitionLayout:
    """Return a layout that buckets by `key`, using the same hash as Spark's shuffles and bucketed tables."""
    return {"bucket": f"pmod(hash({key}), {get_bucket_count(out)})"}


def daily_layout(timestamp_col: str) -> PartitionLayout:
    return {"day": f"coalesce(string(to_date({timestamp_col})), 'unknown')"}


def list_partitions(df: DataFrame, layout: PartitionLayout) -> list[str]:
    """Collect the sorted partition names of the rows in `df`. The result size is bounded by the layout, not the row count."""
    return sorted(
        name for (name,) in df.select(_partition_name(layout)).distinct().collect()
    )


def has_layout(out: OutputFolder, table: str, layout: PartitionLayout) -> bool:
    return table in out and out.notes.get(f"{table} layout") == layout


def record_layout(out: OutputFolder, table: str, layout: PartitionLayout) -> None:
    out.stage({}, **{f"{table} layout": layout, "buckets": get_bucket_count(out)})


def repartition_by_layout(df: DataFrame, layout: PartitionLayout) -> DataFrame:
    """Repartition by the partition columns to avoid small files, letting AQE split oversized partitions."""
    # The rebalance hint is ignored without adaptive query execution, which Spark disables for stateful streams.
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled") != "true":
        return df.repartition(*map(F.expr, layout.values()))
    keyed_df = df.withColumns({f"_{col}": F.expr(expr) for col, expr in layout.items()})
    return keyed_df.hint("rebalance", *(f"_{col}" for col in layout)).select(
        *df.columns
    )


def stage_partitions(
    out: OutputFolder,
    table: str,
    df: DataFrame,
    layout: PartitionLayout,
    partitions: Collection[str] | None,
) -> None:
    """Stage an overwrite of `partitions`, or of the whole table if None. All rows in `df` must belong to them."""
    if partitions is None:
        partitions = out.parts(table) if table in out else ()
    out.stage(
        {
            table: ReplaceParts(
                df, {col: F.expr(layout[col]) for col in layout}, replacing=partitions
            )
        }
    )
    record_layout(out, table, layout)


def stage_merge(
    out: OutputFolder,
    table: str,
    batch: DataFrame,
    layout: PartitionLayout,
    merge_fn: MergeFn,
) -> list[str] | None:
    """Stage an overwrite of the batch's partitions with `merge_fn(stored, batch)` and return their names.

    A layout change, such as a different bucket count, triggers a one-time rewrite of the whole table. Returns None in
    that case and for a new table.
    """
    partitions = None
    if has_layout(out, table, layout):
        batch, metrics = materialize_with_metrics(
            batch, parts=collect_set(_partition_name(layout))
        )
        partitions = sorted(metrics["parts"])
    stored = out.read(table, partitions) if table in out else None
    if (
        partitions is None
        and stored is not None
        and set(stored.columns) != set(merge_fn(None, batch).columns)
    ):
        raise SchemaMismatch(
            f"{out.path} holds a table {table} with other columns; name a new output folder."
        )
    if partitions != []:
        stage_partitions(
            out,
            table,
            repartition_by_layout(merge_fn(stored, batch), layout),
            layout,
            partitions,
        )
    return partitions


def upserted(
    stored: DataFrame | None, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `batch` into `stored`, replacing any stored rows that match on `keys`."""
    if stored is None:
        return batch
    return batch.unionByName(stored.join(batch.select(*keys), list(keys), "left_anti"))


def _partition_name(layout: PartitionLayout) -> Column:
    return concat_ws(
        "/",
        *(concat(lit(f"{col}="), F.expr(f"string({layout[col]})")) for col in layout),
    )
