"""Exact running totals, quantiles and row numbers without sorting a whole group in one task.

Each group is split into bands (contiguous ranges of its sort order). Bands are processed in parallel, and only one
aggregate per band is shuffled to a single task.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    least,
    log1p,
    monotonically_increasing_id,
    signum,
    spark_partition_id,
    when,
    zeroifnull,
)

from leasetrail.session import materialize
from leasetrail.toolkit.keyed import join_lookup

_BANDS_PER_LOG_UNIT = 1024


def value_band(value: Column) -> Column:
    """Map a number to an order-preserving log-scale band about 0.1% wide. Values up to 10^12 fit in 30,000 bands."""
    number = value.cast("double")
    return floor(signum(number) * log1p(F.abs(number)) * _BANDS_PER_LOG_UNIT)


def with_preceding_sum(
    df: DataFrame,
    output_col: str,
    value_col: str,
    keys: Sequence[str],
    order_by: Column,
    band: Column,
) -> DataFrame:
    """Add `output_col`, the sum of `value_col` over the group's preceding rows (0 for the first row).

    `order_by` must be unique within a group, and `band` must be non-decreasing in that order.
    """
    partials_df = _aggregate_preceding(df, F.sum, value_col, keys, order_by, band)
    return partials_df.select(
        *df.columns,
        (zeroifnull("_in_band") + zeroifnull("_earlier_bands")).alias(output_col)
    )


def with_preceding_min(
    df: DataFrame,
    output_col: str,
    value_col: str,
    keys: Sequence[str],
    order_by: Column,
    band: Column,
) -> DataFrame:
    """Like `with_preceding_sum`, but add the minimum of `value_col` (null for the first row)."""
    partials_df = _aggregate_preceding(df, F.min, value_col, keys, order_by, band)
    return partials_df.select(
        *df.columns, least("_in_band", "_earlier_bands").alias(output_col)
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's `row_count`, non-null `value_count` and named quantiles, interpolated at p * (n - 1)."""
    return histogram_quantiles(
        df.groupBy(*keys, value_col).count(), keys, value_col, quantiles
    )


def histogram_quantiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute `exact_quantiles` from a histogram in which each row represents `count` equal values.

    Spark's `percentile` holds all of a group's distinct values in one task's memory. This uses per-band counts to
    find the bands containing the target ranks, and sorts only the values in those bands.
    """
    banded_df = histogram_df.withColumn("_band", value_band(col(value_col)))
    group_window = Window.partitionBy(*keys)
    values_in_band = when(col("_band").isNotNull(), col("_band_count")).otherwise(0)
    band_counts_df = (
        banded_df.groupBy(*keys, "_band")
        .agg(F.sum("count").alias("_band_count"))
        .withColumns(
            {
                "_below": zeroifnull(
                    F.sum(values_in_band).over(_preceding_rows_window(keys, "_band"))
                ),
                "row_count": F.sum("_band_count").over(group_window),
                "value_count": F.sum(values_in_band).over(group_window),
            }
        )
    )
    target_ranks = {
        name: (col("value_count") - 1) * probability
        for name, probability in quantiles.items()
    }
    band_filters = [
        rank.between(col("_below") - 1, col("_below") + values_in_band)
        for rank in target_ranks.values()
    ]
    first_rank = col("_below") + zeroifnull(
        F.sum("count").over(_preceding_rows_window([*keys, "_band"], value_col))
    )
    ranked_df = (
        join_lookup(
            banded_df,
            band_counts_df.filter(reduce(or_, band_filters)),
            [*keys, "_band"],
            "inner",
        )
        .repartition(*keys)
        .withColumn("_first_rank", first_rank)
    )

    def value_at(rank: Column) -> Column:
        return F.max(when(col("_first_rank") <= rank, col(value_col))).cast("double")

    def interpolate(rank: Column) -> Column:
        low = value_at(floor(rank))
        high = value_at(ceil(rank))
        return low + (high - low) * (rank - floor(rank))

    return ranked_df.groupBy(*keys, "row_count", "value_count").agg(
        *(interpolate(rank).alias(name) for name, rank in target_ranks.items())
    )


def with_row_numbers(df: DataFrame, output_col: str, *order_by: Column) -> DataFrame:
    """Add global row numbers from 1, using Spark's range partitions as the bands. `order_by` must be unique."""
    position_cols = {
        "_band": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so materialize to make both reads see the same partitions.
    banded_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(position_cols)
    )
    preceding_count = zeroifnull(
        F.sum("_size").over(_preceding_rows_window([], "_band"))
    )
    offsets_df = (
        banded_df.groupBy("_band")
        .agg(count("*").alias("_size"), F.min("_serial").alias("_first"))
        .select("_band", (preceding_count + 1 - col("_first")).alias("_offset"))
    )
    return banded_df.join(offsets_df, "_band").select(
        *df.columns, (col("_offset") + col("_serial")).alias(output_col)
    )


def _preceding_rows_window(keys: Sequence[str], order_by: Column | str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_preceding(
    df: DataFrame,
    agg_fn: Callable[[str], Column],
    value_col: str,
    keys: Sequence[str],
    order_by: Column,
    band: Column,
) -> DataFrame:
    banded_df = df.withColumn("_band", band)
    preceding_bands_df = (
        banded_df.groupBy(*keys, "_band")
        .agg(agg_fn(value_col).alias("_total"))
        .select(
            *keys,
            "_band",
            agg_fn("_total")
            .over(_preceding_rows_window(keys, "_band"))
            .alias("_earlier_bands")
        )
    )
    within_band_df = banded_df.withColumn(
        "_in_band",
        agg_fn(value_col).over(_preceding_rows_window([*keys, "_band"], order_by)),
    )
    return join_lookup(within_band_df, preceding_bands_df, [*keys, "_band"])
