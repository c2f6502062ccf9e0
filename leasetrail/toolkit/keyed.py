"""Skew-resistant helpers for selecting and looking up rows by key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    equal_null,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

# Maximum number of 64-bit words in a Bloom filter, which also caps the number of rows that `sift` broadcasts.
FILTER_WORDS = 2**20


def latest(rows: DataFrame, keys: Sequence[str], order_by: Column | str) -> DataFrame:
    """Return the row with the greatest `order_by` value for each key.

    Implemented as an aggregation, so each task shuffles at most one row per key regardless of how many it reads.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    return (
        rows.groupBy(*keys)
        .agg(max_by(struct(*value_cols), order_by).alias("_row"))
        .select(*keys, "_row.*")
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join the non-key columns of `lookup` onto `rows`, using null-safe equality on `keys`.

    Null-safe keys also force a separate shuffle on each side. Adaptive query execution needs this to split a hot key
    across tasks: it skips skew join optimization if one side comes directly from an aggregation on the same keys.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [equal_null(key, alias) for key, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def sift(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str], words: int = FILTER_WORDS
) -> DataFrame:
    """Prefilter `rows` with a broadcast Bloom filter of the keys in `wanted`, without shuffling `rows`.

    Key matching is null-safe, and the result may contain false positives. Use this to prune large rows before parsing,
    then join on the parsed output for an exact match. Each key sets three bits in one word of the filter. Ten million
    keys give a false positive rate of about 5%.
    """
    key_hash = xxhash64(*(col(key).cast(rows.schema[key].dataType) for key in keys))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions),
    )
    word_idx = pmod(shiftright(key_hash, 18), lit(words))
    bloom_df = broadcast(
        wanted.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    return rows.join(
        bloom_df,
        (word_idx == col("_word")) & (col("_bits").bitwiseAND(mask) == mask),
        "left_semi",
    )


def stack(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    result, *remaining = tables
    for table in remaining:
        result = result.unionByName(table, allowMissingColumns=True)
    return result
