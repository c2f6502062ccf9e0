"""Assign documents to shards with Maglev consistent hashing (Eisenbud et al., "Maglev", 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table. Shards claim their next free slot in
round-robin order, so slot counts differ by at most one, and adding or removing a shard reassigns few other slots.
"""

import json
from hashlib import sha256
from itertools import count, cycle, islice
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    input_file_block_start,
    input_file_name,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    substring_index,
    when,
    xxhash64,
)

from leasetrail.llm.frames import unique_column_name
from leasetrail.sources.files import Location

# Default lookup table size (must be prime). Resizing remaps almost every key, so the table never grows automatically.
# For more than 6,553 shards, choose a larger size up front, such as 655,373 or MAX_TABLE_SIZE.
TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 6_553_621
TABLE_SIZE_SETTING = "spark.leasetrail.corpus.shardTableSize"

# With fewer slots per shard, the skew between shards would exceed 10%.
_MIN_SLOTS_PER_SHARD = 10


def compute_shard_count(
    docs: DataFrame, rows_per_shard: int = 250_000, at_least: int = 32
) -> int:
    """Return the shard count needed for `rows_per_shard` rows each, with a floor of `at_least` for read parallelism."""
    return max(at_least, -(-docs.count() // rows_per_shard))


def build_lookup_table(shards: int, size: int = TABLE_SIZE) -> list[int]:
    """Build the slot-to-shard table. Assignments are stable across shard counts as long as `size` is unchanged."""
    if not 1 <= shards <= size <= MAX_TABLE_SIZE:
        raise ValueError(
            f"Need 1 <= shards <= table size <= {MAX_TABLE_SIZE}, not {shards} and {size}."
        )
    if size < 2 or any(size % factor == 0 for factor in range(2, isqrt(size) + 1)):
        raise ValueError(
            f"The table size must be prime, so that every step visits all slots; {size} is not."
        )
    permutations = [
        count(*_permutation_offset_and_skip(shard, size)) for shard in range(shards)
    ]
    table = [-1] * size
    for shard in islice(cycle(range(shards)), size):
        table[
            next(probe for probe in permutations[shard] if table[probe % size] < 0)
            % size
        ] = shard
    return table


def assign_shards(
    docs: DataFrame,
    shards: int,
    key: Column | None = None,
    table_size: int | None = None,
) -> DataFrame:
    """Add a zero-based `shard` column to `docs`, using a broadcast join on the lookup table to avoid a shuffle.

    The default shard key is `doc_id`, so duplicate texts and rows from a large source are distributed across all
    shards. Rows with a null `doc_id` fall back to `text`. Rows with equal keys, including duplicate rows, go to the
    same shard. No rows are dropped, and an existing `shard` column is overwritten. Texts of any length pass through
    unchanged, and empty input produces empty output.

    `table_size` defaults to `spark.leasetrail.corpus.shardTableSize` if set, otherwise to `TABLE_SIZE`. Raises
    `ValueError` if the table is too small for the number of shards.
    """
    size = _resolve_table_size(docs, table_size)
    if shards * _MIN_SLOTS_PER_SHARD > size:
        raise ValueError(
            f"{shards} shards need a table of more than {size} slots. A new size moves nearly all rows."
        )
    table = build_lookup_table(shards, size)
    slot_col = unique_column_name(docs, "slot")
    shard_col = unique_column_name(docs, "owner")
    if key is None:
        key = struct("doc_id", when(isnull("doc_id"), col("text")))
    lookup_df = docs.sparkSession.createDataFrame(
        pa.table({slot_col: range(len(table)), shard_col: pa.array(table, pa.int32())})
    )
    joined_df = docs.join(
        broadcast(lookup_df), pmod(xxhash64(key), len(table)) == col(slot_col)
    )
    return joined_df.withColumn("shard", col(shard_col)).drop(slot_col, shard_col)


def repartition_by_shard(
    docs: DataFrame,
    shards: int,
    key: Column | None = None,
    table_size: int | None = None,
    order: Column | None = None,
) -> DataFrame:
    """Apply `assign_shards`, repartition to one partition per shard and add a zero-based `shard_position` column.

    Rows within a shard are sorted by `order`. Input order is preserved for ties, or when `order` is not given.
    """
    sort_col = unique_column_name(docs, "arrival")
    indexed_df = docs.withColumn(
        sort_col,
        struct(lit(0) if order is None else order, monotonically_increasing_id()),
    )
    sharded_df = assign_shards(indexed_df, shards, key, table_size).repartitionById(
        shards, "shard"
    )
    # The lower 33 bits of this ID are the row number within the partition.
    position = monotonically_increasing_id() % 2**33
    return (
        sharded_df.sortWithinPartitions("shard", sort_col)
        .withColumn("shard_position", position)
        .drop(sort_col)
    )


def stored_order() -> Column:
    """Return an `order` expression that restores the row order of a sorted table read back from disk.

    This is needed because Spark orders input files by size, not by name.
    """
    file_name = substring_index(input_file_name(), "/", -1)
    return struct(length(file_name), file_name, input_file_block_start())


def write_shards(
    docs: DataFrame, shards: int, path: str, table_size: int | None = None
) -> DataFrame:
    """Write one Parquet file per non-empty shard to `path/shard=N` and return the data read back from disk.

    `path` must not exist yet. The shard count and table size are saved to `path/_sharding.json`, so that later rows
    can be sharded consistently.
    """
    settings = {"shards": shards, "table_size": _resolve_table_size(docs, table_size)}
    sharded_df = repartition_by_shard(docs, **settings)
    sorted_df = sharded_df.sortWithinPartitions("shard", "shard_position")
    sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    Location(docs.sparkSession, f"{path}/_sharding.json").create_text(
        json.dumps(settings)
    )
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _resolve_table_size(docs: DataFrame, table_size: int | None) -> int:
    return table_size or int(
        docs.sparkSession.conf.get(TABLE_SIZE_SETTING, str(TABLE_SIZE))
    )


def _permutation_offset_and_skip(shard: int, size: int) -> tuple[int, int]:
    quotient, offset = divmod(
        int.from_bytes(sha256(f"shard-{shard}".encode()).digest()), size
    )
    return offset, quotient % (size - 1) + 1
