"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

Shingle sets are compared in tiles (pairs of blocks) within a size band. Each set gets a hashed bitmap, the Hamming
distance between two bitmaps gives an upper bound on the overlap, and only pairs that pass this filter are intersected
(Sandes et al., "Bitmap Filter", 2020).

Tiling whole bands would be quadratic in the corpus size, so identical sets are deduplicated and the rest are first
partitioned into candidate pools by the blocking keys that similar sets must share. Similar pairs never span pools, and
most documents are in no pool. A pool that would still need many tiles, such as one of templated pages, is split again
by prefix filtering on its sets' rarest shingles.

Documents are tokenized on ASCII whitespace, with A-Z lowercased. A document's set holds its distinct n-grams of
`width` words, or a single shingle of all its words if it is shorter. Shingles are identified by 64-bit hashes. A null
text or one without words has the empty set, which matches nothing.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from leasetrail.llm.arrays import to_list_array, struct, from_list_array
from leasetrail.llm.frames import broadcast_if_small, row_hash, unique_column_name
from leasetrail.llm.shingles import ShingleSets, JaccardBounds
from leasetrail.llm.text import map_text_chunks
from leasetrail.session import run_in_parallel, materialize
from leasetrail.toolkit.graphs import connected_components
from leasetrail.toolkit.keyed import join_lookup

WIDTH = 5
THRESHOLD = 0.8

# Target shingles per block; a tile pairs two blocks. Each set adds a fixed overhead, which also bounds sets per block.
BLOCK_SHINGLES = 2**20
_EXTRA_PER_SET = 512

# Pools with more blocks than this are split before their blocks are compared pairwise.
_MAX_BLOCKS = 2

_GROUP = ["pool", "band"]


def find_similarity_components(
    docs: DataFrame,
    width: int = WIDTH,
    threshold: float = THRESHOLD,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the minimum id in its connected component.

    Pairs that are already transitively connected are not compared, so a large cluster of near-duplicates takes linear
    time. Rows with null or duplicate ids are separate documents; `component_id` is null if all ids in the component
    are null. Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    components = _assign_components(
        docs, width, JaccardBounds(threshold), block_shingles
    )
    return components.select(
        "doc_id", "n_shingles", col("first.doc_id").alias("component_id")
    )


def find_similar_pairs(
    docs: DataFrame,
    width: int = WIDTH,
    threshold: float = THRESHOLD,
    block_shingles: int = BLOCK_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets (`a`, `b`, `jaccard`) and each row's `doc_id`, `n_shingles`, `set_id`.

    Rows with the same `set_id` have identical shingle sets. `set_id` is null for the empty set.
    """
    similarity = JaccardBounds(threshold)
    summaries, members = _build_pooled_sets(docs, width, similarity)
    blocks = _assign_blocks(
        _split_large_pools(members, members, similarity, block_shingles),
        _GROUP,
        block_shingles,
    )
    pairs = _compare(
        blocks, sequence(lit(0), col("blocks") - 1), similarity, spanning=False
    )
    return pairs, summaries.select("doc_id", "n_shingles", "set_id")


def drop_near_duplicates(
    docs: DataFrame,
    width: int = WIDTH,
    threshold: float = THRESHOLD,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep one row, with all its columns, per component as defined by `find_similarity_components`.

    The row with the lowest id is kept, with nulls last. Ties are broken by the text hash, then by the row hash.
    """
    components = _assign_components(
        docs, width, JaccardBounds(threshold), block_shingles
    )
    key_col, keep_col, rank_col = (
        unique_column_name(docs, prefix) for prefix in ("key", "stays", "rank")
    )
    key_counts = components.groupBy(
        col("identity").alias(key_col),
        (col("identity") == col("first")).alias(keep_col),
    ).count()
    duplicate_keys = broadcast_if_small(
        key_counts.filter(~col(keep_col) | (col("count") > 1)).drop("count")
    )
    keyed_docs = docs.withColumn(key_col, _row_identity())
    rank_within_key = row_number().over(
        Window.partitionBy(key_col).orderBy(row_hash(docs))
    )
    tied_docs = keyed_docs.join(
        duplicate_keys.filter(keep_col), key_col, "left_semi"
    ).withColumn(rank_col, rank_within_key)
    return (
        keyed_docs.join(duplicate_keys, key_col, "left_anti")
        .union(tied_docs.filter(col(rank_col) == 1).drop(rank_col))
        .drop(key_col)
    )


def _row_identity() -> Column:
    """Build a composite row key whose sort order determines which row represents its component."""
    return F.struct(
        isnull("doc_id").alias("nameless"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def _assign_components(
    docs: DataFrame, width: int, similarity: JaccardBounds, block_shingles: int
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `identity`, plus the minimum identity in its component (`first`)."""
    summaries, members = _build_pooled_sets(docs, width, similarity)
    labelled = _with_component(
        summaries, _find_connected_components(members, similarity, block_shingles)
    )
    representatives = (
        labelled.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(F.min("identity").alias("first"))
    )
    return join_lookup(labelled, representatives, ["component"]).withColumn(
        "first", coalesce("first", "identity")
    )


def _build_pooled_sets(
    docs: DataFrame, width: int, similarity: JaccardBounds
) -> tuple[DataFrame, DataFrame]:
    """Return per-row summaries and the pool members: one row per size band for each distinct set in a `pool`."""

    def summarize_sets(texts: pa.Array) -> pa.Array:
        sets = ShingleSets.of_texts(texts, width)
        max_unshared_keys = similarity.key_counts(
            sets.sizes
        ) - similarity.min_shared_keys(sets.sizes)
        return struct(
            set_id=sets.digests(), n_shingles=sets.sizes, may_lack=max_unshared_keys
        )

    def compute_blocking_keys(texts: pa.Array) -> pa.Array:
        return to_list_array(*similarity.keys(ShingleSets.of_texts(texts, width)))

    def build_set_records(texts: pa.Array) -> pa.Array:
        sets = ShingleSets.of_texts(texts, width)
        return struct(
            set_id=sets.digests(),
            size=sets.sizes,
            shingles=to_list_array(sets.hashes, sets.bounds),
            bands=to_list_array(*similarity.bands(sets.sizes)),
            keys=to_list_array(*similarity.keys(sets)),
            must_share=similarity.min_shared_keys(sets.sizes),
        )

    summary_col = map_text_chunks(
        "text", summarize_sets, "set_id binary, n_shingles long, may_lack long"
    ).alias("set")
    summaries = docs.select(
        "doc_id", _row_identity().alias("identity"), summary_col
    ).select("doc_id", "identity", "set.*")
    summaries = summaries.withColumn(
        "set_id", when(col("n_shingles") > 0, col("set_id"))
    )
    doc_keys = docs.select(
        "doc_id",
        map_text_chunks("text", compute_blocking_keys, "array<long>").alias("keys"),
    )
    docs_by_key = doc_keys.select("doc_id", explode("keys").alias("key")).groupBy("key")
    unshared = docs_by_key.agg(
        count("*").alias("count"), F.min("doc_id").alias("doc_id")
    ).filter("count = 1")
    unshared = unshared.groupBy("doc_id").agg(count("*").alias("unshared"))
    summaries, unshared = run_in_parallel(
        docs.sparkSession,
        [lambda: materialize(summaries), lambda: materialize(unshared)],
    )

    # Prune sets with too many unshared keys to match any other. Counts are per id, so this only holds for unique ids.
    id_stats = summaries.groupBy("doc_id").agg(
        count("*").alias("rows"), F.min("may_lack").alias("may_lack")
    )
    pruned_ids = id_stats.join(unshared, "doc_id").filter(
        "rows = 1 AND unshared > may_lack"
    )
    candidates = summaries.join(pruned_ids, "doc_id", "left_anti").filter(
        "set_id IS NOT NULL"
    )
    representatives = broadcast_if_small(
        candidates.groupBy("set_id")
        .agg(F.min("identity").alias("identity"))
        .select("identity")
    )
    texts = docs.select("text", _row_identity().alias("identity")).join(
        representatives, "identity", "left_semi"
    )
    schema = "set_id binary, size long, shingles array<long>, bands array<long>, keys array<long>, must_share long"
    sets = texts.select(
        map_text_chunks("text", build_set_records, schema).alias("set")
    ).select("set.*")
    sets = materialize(sets.dropDuplicates(["set_id"]))
    members = sets.join(_assign_candidate_pools(sets), "set_id").select(
        "*", explode("bands").alias("band")
    )
    return summaries, members.select(*_GROUP, "set_id", "size", "shingles")


def _assign_candidate_pools(sets: DataFrame) -> DataFrame:
    """Assign a `pool` to each `set_id` that shares one of its rarer blocking keys with another set.

    Similar sets share at least `must_share` keys, so each set can ignore its `must_share - 1` most frequent ones. This
    avoids pooling documents that have only boilerplate in common.
    """
    set_keys = sets.select("set_id", "must_share", explode("keys").alias("key"))
    shared_keys = join_lookup(
        set_keys, set_keys.groupBy("key").count().filter("count > 1"), ["key"], "inner"
    )
    frequency_rank = row_number().over(
        Window.partitionBy("set_id").orderBy(desc("count"), "key")
    )
    rare_keys = materialize(
        shared_keys.withColumn("rank", frequency_rank)
        .filter("rank >= must_share")
        .select("set_id", "key")
    )
    hubs = rare_keys.groupBy("key").agg(F.min("set_id").alias("b"))
    return _pools_from_hubs(join_lookup(rare_keys, hubs, ["key"], "inner"))


def _find_connected_components(
    members: DataFrame, similarity: JaccardBounds, block_shingles: int
) -> DataFrame:
    """Find the connected components of similar sets in two passes over the tiles of each pool and band.

    The first pass compares block 0, a random sample, with every block. This fully resolves small groups and connects
    the dense core of large ones. The second pass compares all remaining pairs except those within the core.
    """
    blocks = _assign_blocks(members, _GROUP, block_shingles)
    against = when(col("block") == 0, sequence(lit(0), col("blocks") - 1)).otherwise(
        array(lit(0))
    )
    components = connected_components(
        _compare(blocks, against, similarity, spanning=True)
    )
    if blocks.filter("block > 0").isEmpty():
        return components
    remaining = materialize(
        _with_component(blocks.filter("block > 0").drop("block", "blocks"), components)
    )
    flagged = _with_core_flag(
        _split_large_pools(
            remaining,
            _with_core_flag(remaining).filter("NOT in_core"),
            similarity,
            block_shingles,
        )
    )
    blocks = _assign_blocks(flagged, [*_GROUP, "in_core"], block_shingles)
    block_counts = (
        zeroifnull(F.max(when(col("in_core") == is_core, col("blocks"))))
        for is_core in (True, False)
    )
    blocks = join_lookup(
        blocks,
        blocks.groupBy(*_GROUP).agg(*block_counts).toDF(*_GROUP, "inner", "outer"),
        _GROUP,
    )
    # Core blocks get negative ids and are only compared with non-core blocks.
    blocks = blocks.filter("outer > 0").withColumn(
        "block", expr("IF(in_core, -1 - block, block)")
    )
    edges = _compare(
        blocks,
        expr("sequence(IF(in_core, 0, -`inner`), `outer` - 1)"),
        similarity,
        spanning=True,
    )
    return connected_components(components.toDF("a", "b").union(edges.select("a", "b")))


def _with_core_flag(members: DataFrame) -> DataFrame:
    """Add an `in_core` column that flags the sets in the largest `component` of their group."""
    component_sizes = members.groupBy(*_GROUP, "component").count()
    cores = component_sizes.groupBy(*_GROUP).agg(
        F.max(F.struct("count", "component"))["component"].alias("core")
    )
    return join_lookup(members, cores, _GROUP).withColumn(
        "in_core", col("component") == col("core")
    )


def _split_large_pools(
    members: DataFrame,
    unresolved: DataFrame,
    similarity: JaccardBounds,
    block_shingles: int,
) -> DataFrame:
    """Split each group of `members` whose `unresolved` sets fill more than `_MAX_BLOCKS` blocks into smaller pools.

    Uses prefix filtering: with shingles sorted rarest first, a set's prefix must overlap the prefix of every larger
    similar set (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). If a page's template
    alone is not enough to reach the threshold, its prefix contains only page-specific shingles. Sets connected by
    prefix shingles form a pool; the rest have no match and are dropped.
    """
    large_groups = materialize(
        _block_counts(unresolved, _GROUP, block_shingles).filter(
            col("blocks") > _MAX_BLOCKS
        )
    )
    if large_groups.isEmpty():
        return members
    sets = join_lookup(members, large_groups, _GROUP, "left_semi")
    join_keys = [*_GROUP, "shingle"]
    shingles = sets.select(
        *_GROUP, "set_id", "size", explode("shingles").alias("shingle")
    )
    shared_shingles = join_lookup(
        shingles,
        shingles.groupBy(*join_keys).count().filter("count > 1"),
        join_keys,
        "inner",
    )
    frequency_rank = row_number().over(
        Window.partitionBy("set_id", "band").orderBy(desc("count"), "shingle")
    )
    rank, (index_prefix_len, probe_prefix_len) = col("rank"), similarity.prefix_lengths(
        col("size")
    )
    prefixes = materialize(
        shared_shingles.withColumn("rank", col("size") + 1 - frequency_rank).filter(
            rank <= probe_prefix_len
        )
    )
    hubs = (
        prefixes.filter(rank <= index_prefix_len)
        .groupBy(*join_keys)
        .agg(F.min("set_id").alias("b"))
    )
    pools = _pools_from_hubs(join_lookup(prefixes, hubs, join_keys, "inner"))
    reassigned = sets.drop("pool").join(pools, "set_id")
    return materialize(
        join_lookup(members, large_groups, _GROUP, "left_anti").unionByName(reassigned)
    )


def _pools_from_hubs(edges: DataFrame) -> DataFrame:
    """Assign a `pool` to each `set_id` that is connected to another set through the hub nodes in column `b`."""
    pools = connected_components(edges.select(col("set_id").alias("a"), "b"))
    return pools.union(pools.select("component", "component").distinct()).toDF(
        "set_id", "pool"
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = join_lookup(
        rows, components.withColumnRenamed("node", "set_id"), ["set_id"]
    )
    return labelled.withColumn("component", coalesce("component", "set_id"))


def _assign_blocks(
    members: DataFrame, group_cols: list[str], block_shingles: int
) -> DataFrame:
    """Hash-partition each group's sets into a number of `blocks` proportional to the group's size."""
    with_counts = join_lookup(
        members, _block_counts(members, group_cols, block_shingles), group_cols
    )
    return with_counts.withColumn(
        "block", pmod(xxhash64("set_id", *group_cols), col("blocks"))
    )


def _block_counts(
    members: DataFrame, group_cols: list[str], block_shingles: int
) -> DataFrame:
    return members.groupBy(*group_cols).agg(
        ceil(F.sum(col("size") + _EXTRA_PER_SET) / block_shingles).alias("blocks")
    )


def _compare(
    blocks: DataFrame, against: Column, similarity: JaccardBounds, spanning: bool
) -> DataFrame:
    """Return the similar pairs found by comparing each set's `block` with the blocks listed in `against`."""

    def compare_tile(key: tuple, tile: pa.Table) -> pa.Table:
        _, band, low, high = (scalar.as_py() for scalar in key)
        tile = tile.sort_by("size")
        hashes, bounds = from_list_array(tile["shingles"])
        join_sides = np.arange(len(tile)) if low == high else tile["block"].to_numpy()
        pairs = _find_tile_links(
            ShingleSets(hashes.view(np.uint64), bounds),
            join_sides,
            band,
            similarity,
            spanning,
        )
        left, right, jaccard = np.array(list(pairs)).reshape(-1, 3).T
        a, b = (tile["set_id"].take(indices.astype(int)) for indices in (left, right))
        return pa.table({"a": a, "b": b, "jaccard": jaccard})

    replicated = blocks.select(
        *_GROUP, "block", "set_id", "size", "shingles", explode(against).alias("other")
    )
    tile_keys = {"low": least("block", "other"), "high": greatest("block", "other")}
    tiles = replicated.withColumns(tile_keys).groupBy(*_GROUP, "low", "high")
    return tiles.applyInArrow(compare_tile, "a binary, b binary, jaccard double")


def _find_tile_links(
    sets: ShingleSets,
    join_sides: np.ndarray,
    band: int,
    similarity: JaccardBounds,
    spanning: bool,
) -> Iterator[tuple[int, int, float]]:
    """Yield the similar pairs in `band` between sets on different join sides. `sets` must be sorted smallest first.

    If `spanning` is true, skip pairs that are already connected through earlier pairs.
    """
    sizes = sets.sizes
    components = np.arange(len(join_sides))
    # Use 16 bits per shingle in which a pair may differ, so that few differences cancel out through hash collisions.
    bitmaps = sets.bitmaps(int(similarity.max_difference(sizes[-1])) // 4 + 1)
    starts = np.searchsorted(sizes, similarity.smallest_partner(sizes))
    band_end = np.searchsorted(sizes, 2 << band)
    for probe, start in enumerate(starts.tolist()):
        candidate_range = slice(start, min(probe, band_end))
        candidates = start + np.flatnonzero(
            join_sides[candidate_range] != join_sides[probe]
        )
        size_sums = sizes[candidates] + sizes[probe]
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
            axis=1, dtype=np.int64
        )
        passes_filter = similarity.holds(
            (size_sums - hamming_distances) // 2, size_sums
        )
        candidates = candidates[passes_filter][
            np.argsort(hamming_distances[passes_filter])
        ]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            positions = np.searchsorted(sets[probe], sets[candidate])
            overlap = np.count_nonzero(
                sets[probe].take(positions, mode="clip") == sets[candidate]
            )
            if similarity.holds(overlap, sizes[probe] + sizes[candidate]):
                yield candidate, probe, overlap / (
                    sizes[probe] + sizes[candidate] - overlap
                )
                if spanning:
                    components[components == components[probe]] = components[candidate]
                    candidates = candidates[components[candidates] != components[probe]]
