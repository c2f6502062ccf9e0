"""Exact near-duplicate detection for embeddings using the epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity c are sqrt(2 - 2c) apart. Using that distance as epsilon, vectors are sorted by
their cell in a grid of that width over the leading principal axes. The sorted sequence is then self-joined recursively:
a pair of intervals is pruned if their bounding boxes are more than epsilon apart, and split otherwise. Levels above the
block size run as Spark joins, and levels below it run within tasks.

The data distribution affects the cost but never the result. The more variance the leading axes explain, the more pairs
are pruned; if vectors are spread evenly over many dimensions, nearly every pair of blocks must be multiplied.
"""

from collections.abc import Iterator
from itertools import product
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    equal_null,
    exists,
    explode,
    expr,
    first,
    floor,
    forall,
    lit,
    lpad,
    size,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from leasetrail.llm.arrays import (
    to_list_array,
    segment_ids,
    segment_positions,
    segment_sums,
    from_list_array,
)
from leasetrail.session import materialize
from leasetrail.toolkit.graphs import connected_components
from leasetrail.toolkit.keyed import join_lookup
from leasetrail.toolkit.ordered import with_row_numbers

COSINE_THRESHOLD = 0.9

# Block size limits. The component cap bounds a task's memory, but the minimum vector count takes precedence.
MIN_BLOCK_VECTORS = 4096
MAX_BLOCK_COMPONENTS = 2**22
_TILES_PER_CORE = 4

_NUM_PRINCIPAL_AXES = 12
_BRANCHING_FACTOR = 16
_LEAVES_PER_BLOCK = 8
_MAX_LEAF_VECTORS = 512

# PCA uses at most this many leading vector components, which bounds the size of the covariance matrix.
_MAX_COMPONENTS = 1024

# Safety margin, well above the rounding error of a distance or of a single-precision cosine.
_TOLERANCE = 1e-3


def find_near_duplicate_vectors(
    vectors_df: DataFrame, threshold: float = COSINE_THRESHOLD, block: int | None = None
) -> DataFrame:
    """Group near-duplicate vectors, returning `vec_id`, `n_links`, `component_id` and `kept` for each input row.

    Two rows are linked if the double-precision cosine similarity of their `embedding`s is at least `threshold`.
    `n_links` counts a row's direct links, `component_id` is the smallest id in its connected component, and `kept` is
    true for the row with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite component, have no links. Vectors of different
    lengths are never linked. Rows with null or duplicate ids are treated as separate vectors, so duplicate rows link to
    each other. Other columns are ignored, and empty input yields an empty result. `block` is the number of vectors per
    block and defaults to the result of `block_size`.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    keyed_df = vectors_df.select(
        "vec_id", "embedding", _vector_fingerprint(col("embedding")).alias("node")
    )
    distinct_df = keyed_df.filter("node IS NOT NULL").groupBy("node")
    distinct_df = materialize(
        distinct_df.agg(
            first("embedding").alias("embedding"), count("*").alias("copies")
        )
    )
    epsilon = float(np.sqrt(2 - 2 * threshold)) + _TOLERANCE
    if block is None:
        num_vectors, dimensions = distinct_df.agg(
            count("*"), F.max(size("embedding"))
        ).first()
        block = block_size(
            num_vectors,
            dimensions or 1,
            vectors_df.sparkSession.sparkContext.defaultParallelism,
        )
    sorted_df = _sort_by_grid_cell(distinct_df, epsilon, block)
    links_df = materialize(
        _join_blocks(
            sorted_df,
            _candidate_block_pairs(sorted_df, epsilon),
            threshold,
            epsilon,
            block,
        )
    )

    neighbour_counts_df = links_df.groupBy("node").agg(
        F.sum("neighbours").alias("neighbours")
    )
    components_df = connected_components(
        links_df.select(col("node").alias("a"), col("leader").alias("b"))
    )
    nodes_df = (
        distinct_df.drop("embedding")
        .join(neighbour_counts_df, "node", "left")
        .join(components_df, "node", "left")
    )
    n_links = col("copies") - 1 + zeroifnull("neighbours")
    component = coalesce("component", "node")
    nodes_df = nodes_df.select(
        "node", n_links.alias("n_links"), component.alias("component")
    )
    labelled_df = materialize(
        join_lookup(keyed_df.drop("embedding"), nodes_df, ["node"])
    )
    min_ids_df = (
        labelled_df.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(F.min("vec_id").alias("first"))
    )
    component_id = coalesce("first", "vec_id")
    return join_lookup(labelled_df, min_ids_df, ["component"]).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        equal_null("vec_id", component_id).alias("kept"),
    )


def block_size(num_vectors: int, dimensions: int, cores: int) -> int:
    """Return the largest block size that fits in memory and still produces enough tiles for all `cores`.

    A vector is shuffled once for each block near its own, so fewer blocks mean less shuffled data.
    """
    max_size_for_parallelism = -(
        -num_vectors // (isqrt(2 * _TILES_PER_CORE * cores) + 1)
    )
    return max(
        MIN_BLOCK_VECTORS,
        min(max_size_for_parallelism, MAX_BLOCK_COMPONENTS // dimensions),
    )


def _vector_fingerprint(embedding: Column) -> Column:
    """Return a 128-bit hash of the vector, or null if the vector cannot be normalized."""
    is_finite = forall(embedding, lambda x: F.abs(x.cast("double")) < float("inf"))
    hex_hashes = (
        lpad(F.hex(xxhash64(lit(seed), embedding)), 16, "0") for seed in (1, 2)
    )
    return when(
        is_finite & exists(embedding, lambda x: x != 0), unhex(concat(*hex_hashes))
    )


def _rescale_embeddings(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened doubles and offsets, scaling each vector by a power of two so squares cannot overflow."""
    values, offsets = from_list_array(embeddings)
    exponents = np.frexp(
        np.maximum.reduceat(np.abs(values.astype(float)), offsets[:-1])
    )[1]
    return (
        np.ldexp(values.astype(float), -np.repeat(exponents, np.diff(offsets))),
        offsets,
    )


def _to_unit_vectors(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad them to `dimensions`, which never increases a distance."""
    values, offsets = _rescale_embeddings(embeddings)
    row_idx = segment_ids(offsets)
    col_idx = segment_positions(offsets)
    values = values / np.sqrt(segment_sums(values**2, offsets))[row_idx]
    in_bounds = col_idx < dimensions
    unit_vectors = np.zeros((len(embeddings), dimensions))
    unit_vectors[row_idx[in_bounds], col_idx[in_bounds]] = values[in_bounds]
    return unit_vectors


def _compute_principal_axes(distinct_df: DataFrame) -> np.ndarray:
    """Return the leading covariance eigenvectors of the unit vectors, as columns. Each task emits one moment matrix."""
    dimensions = min(
        distinct_df.agg(F.max(size("embedding"))).first()[0] or 1, _MAX_COMPONENTS
    )

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1, dimensions + 1))
        for batch in batches:
            augmented = np.column_stack(
                [_to_unit_vectors(batch["embedding"], dimensions), np.ones(len(batch))]
            )
            total += augmented.T @ augmented
        yield pa.record_batch(
            [np.flatnonzero(total), total[total != 0]], ["cell", "value"]
        )

    moments_df = (
        distinct_df.select("embedding")
        .mapInArrow(compute_moments, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    flat_idx, sums = moments_df.toArrow().columns
    total = np.bincount(
        flat_idx.to_numpy(), sums.to_numpy(), (dimensions + 1) ** 2
    ).reshape(dimensions + 1, -1)
    covariance = total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1]) / max(
        total[-1, -1], 1
    )
    return np.linalg.eigh(covariance).eigenvectors[:, ::-1][:, :_NUM_PRINCIPAL_AXES]


def _sort_by_grid_cell(distinct_df: DataFrame, epsilon: float, block: int) -> DataFrame:
    """Add each vector's PCA projection as `point`, and assign `block` numbers in grid cell order."""
    axes = _compute_principal_axes(distinct_df)
    axes = np.pad(axes, [(0, 0), (0, _NUM_PRINCIPAL_AXES - axes.shape[1])])

    @arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        return to_list_array(
            (_to_unit_vectors(embeddings, len(axes)) @ axes).ravel(),
            np.arange(len(embeddings) + 1) * _NUM_PRINCIPAL_AXES,
        )

    projected_df = distinct_df.withColumn("point", project("embedding"))
    projected_df = projected_df.withColumn(
        "cell", transform("point", lambda coordinate: floor(coordinate / epsilon))
    )
    numbered_df = with_row_numbers(
        projected_df, "number", col("cell"), col("point"), col("node")
    )
    return materialize(
        numbered_df.withColumn("block", expr(f"(number - 1) div {block}")).drop("cell")
    )


def _candidate_block_pairs(sorted_df: DataFrame, epsilon: float) -> DataFrame:
    """Return the block pairs `a` <= `b` that remain after top-down pruning of interval pairs by bounding box."""

    def compute_bounding_boxes(
        df: DataFrame, interval: Column, low_col: str, high_col: str
    ) -> DataFrame:
        lows = array(
            *(F.min(col(low_col)[axis]) for axis in range(_NUM_PRINCIPAL_AXES))
        )
        highs = array(
            *(F.max(col(high_col)[axis]) for axis in range(_NUM_PRINCIPAL_AXES))
        )
        return df.groupBy(interval.alias("interval")).agg(
            lows.alias("low"), highs.alias("high")
        )

    block_boxes_df = materialize(
        compute_bounding_boxes(sorted_df, col("block"), "point", "point")
    )
    widths, num_blocks = [1], block_boxes_df.count()
    while widths[-1] * _BRANCHING_FACTOR < num_blocks:
        widths.append(widths[-1] * _BRANCHING_FACTOR)
    gaps = (
        f"greatest(low_a[{axis}] - high_b[{axis}], low_b[{axis}] - high_a[{axis}], 0)"
        for axis in range(_NUM_PRINCIPAL_AXES)
    )
    within_epsilon = expr(" + ".join(f"pow({gap}, 2)" for gap in gaps)) <= epsilon**2
    pairs_df = sorted_df.sparkSession.range(0, 1, 1, 1).select(
        col("id").alias("a"), col("id").alias("b")
    )
    for width in reversed(widths):
        level_df = compute_bounding_boxes(
            block_boxes_df, expr(f"`interval` div {width}"), "low", "high"
        )
        level_df = level_df.withColumn(
            "parent", expr(f"`interval` div {_BRANCHING_FACTOR}")
        )
        for side in "ab":
            children_df = level_df.toDF(side, f"low_{side}", f"high_{side}", "parent")
            pairs_df = (
                pairs_df.withColumnRenamed(side, "parent")
                .join(children_df, "parent")
                .drop("parent")
            )
        pairs_df = pairs_df.filter((col("a") <= col("b")) & within_epsilon).select(
            "a", "b"
        )
    return pairs_df


def _join_blocks(
    sorted_df: DataFrame,
    pairs_df: DataFrame,
    threshold: float,
    epsilon: float,
    block: int,
) -> DataFrame:
    """Return each linked `node` per block pair, with its `neighbours` count and local component root (`leader`)."""
    leaf_size = min(-(-block // _LEAVES_PER_BLOCK), _MAX_LEAF_VECTORS)

    def join_tile(key: tuple, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("number")
        points = from_list_array(tile["point"])[0].reshape(-1, _NUM_PRINCIPAL_AXES)
        links = _LinkAccumulator(
            _rescale_embeddings(tile["embedding"])[0].reshape(len(tile), -1),
            tile["copies"].to_numpy(),
            threshold,
        )
        left_block, right_block = (
            range(
                *np.searchsorted(tile["block"].to_numpy(), [k.as_py(), k.as_py() + 1])
            )
            for k in key[:2]
        )
        for left_leaf, right_leaf in _candidate_leaf_pairs(
            points, left_block, right_block, epsilon, leaf_size
        ):
            links.add(left_leaf, right_leaf)
        linked_idx = np.flatnonzero(links.neighbours)
        nodes = tile["node"].take(linked_idx)
        roots = tile["node"].take(links.leaders[linked_idx])
        return pa.table(
            {"node": nodes, "leader": roots, "neighbours": links.neighbours[linked_idx]}
        )

    tile_blocks_df = pairs_df.select(
        "a", "b", explode(array_distinct(array("a", "b"))).alias("block")
    )
    tiles = (
        sorted_df.join(tile_blocks_df, "block")
        .withColumn("length", size("embedding"))
        .groupBy("a", "b", "length")
    )
    return tiles.applyInArrow(join_tile, "node binary, leader binary, neighbours long")


def _candidate_leaf_pairs(
    points: np.ndarray, left: range, right: range, epsilon: float, leaf_size: int
) -> Iterator[tuple]:
    """Split two equal or disjoint intervals recursively, yielding leaf pairs with bounding boxes within epsilon."""
    if not left or not right or left.start > right.start:
        return
    left_points = points[left.start : left.stop]
    right_points = points[right.start : right.stop]
    gaps = np.maximum(
        left_points.min(axis=0) - right_points.max(axis=0),
        right_points.min(axis=0) - left_points.max(axis=0),
    )
    if np.linalg.norm(np.maximum(gaps, 0)) > epsilon:
        return
    if max(len(left), len(right)) <= leaf_size:
        yield left, right
        return
    halves = (
        (
            [span[: len(span) // 2], span[len(span) // 2 :]]
            if len(span) > leaf_size
            else [span]
        )
        for span in (left, right)
    )
    for left_child, right_child in product(*halves):
        yield from _candidate_leaf_pairs(
            points, left_child, right_child, epsilon, leaf_size
        )


class _LinkAccumulator:
    """Tracks neighbour counts and union-find components for one tile, holding only one leaf pair's links at a time."""

    def __init__(self, vectors: np.ndarray, copies: np.ndarray, threshold: float):
        self.vectors = vectors
        self.copies = copies
        self.threshold = threshold
        self.squares = np.einsum("ij,ij->i", vectors, vectors)
        self.rough = (vectors / np.sqrt(self.squares)[:, None]).astype(np.float32)
        self.neighbours = np.zeros(len(vectors), np.int64)
        self.leaders = np.arange(len(vectors))

    def add(self, left: range, right: range) -> None:
        """Add the links between two leaves, prefiltering in single precision and verifying in double precision."""
        approx_cosines = (
            self.rough[left.start : left.stop] @ self.rough[right.start : right.stop].T
        )
        is_candidate = approx_cosines >= self.threshold - _TOLERANCE
        if left == right:
            is_candidate = np.triu(is_candidate, 1)
        if not is_candidate.any():
            return
        rows = left.start + np.flatnonzero(is_candidate.any(axis=1))
        columns = right.start + np.flatnonzero(is_candidate.any(axis=0))
        norms = np.sqrt(np.outer(self.squares[rows], self.squares[columns]))
        cosines = self.vectors[rows] @ self.vectors[columns].T / norms
        is_linked = (cosines >= self.threshold) & (rows[:, None] < columns)
        self.neighbours[rows] += is_linked @ self.copies[columns]
        self.neighbours[columns] += self.copies[rows] @ is_linked
        row_idx, col_idx = np.nonzero(is_linked)
        self._connect(rows[row_idx], columns[col_idx])

    def _connect(self, src: np.ndarray, dst: np.ndarray) -> None:
        while (roots_differ := self.leaders[src] != self.leaders[dst]).any():
            src = self.leaders[src[roots_differ]]
            dst = self.leaders[dst[roots_differ]]
            np.minimum.at(self.leaders, np.maximum(src, dst), np.minimum(src, dst))
            while ((grandparents := self.leaders[self.leaders]) != self.leaders).any():
                self.leaders = grandparents
