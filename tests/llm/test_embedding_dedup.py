"""Tests that the epsilon grid order join finds the same pairs as a brute-force comparison."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import asc_nulls_last, col

from leasetrail.llm import embedding_dedup
from leasetrail.llm.embedding_dedup import (
    MAX_BLOCK_COMPONENTS,
    MIN_BLOCK_VECTORS,
    find_near_duplicate_vectors,
)
from tests.llm.corpora import min_reachable_nodes, with_clashing_columns


def vectors(spark, embeddings, ids=None, kind=pa.float64()):
    ids = pa.array(range(len(embeddings)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table(
            {"vec_id": ids, "embedding": pa.array(list(embeddings), pa.list_(kind))}
        )
    )


@pytest.mark.parametrize(
    "dimensions, threshold, block", [(3, 0.995, 16), (20, 0.9, 256), (8, 0.95, 50_000)]
)
def test_neighbour_counts_and_components_match_brute_force(
    spark, dimensions, threshold, block
):
    rng = np.random.default_rng(dimensions)
    base = rng.normal(size=(250, dimensions))
    perturbed = base[:100] + 0.45 * rng.normal(size=(100, dimensions))
    dense_cluster = base[0] + 0.01 * base[:200]
    rows = rng.permutation(
        np.vstack([base, perturbed, dense_cluster, base[:20], 3 * base[:20]])
    ).astype(np.float32)
    unit_vectors = rows / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(rows), dtype=bool
    )
    component_ids = min_reachable_nodes(range(len(rows)), zip(*np.nonzero(adjacency)))
    result = find_near_duplicate_vectors(
        vectors(spark, rows, kind=pa.float32()), threshold, block
    )
    assert sorted(result.collect()) == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(len(rows))
    ]


def test_prunes_distant_block_pairs(spark):
    angles = np.linspace(0, 2 * np.pi, 2000, endpoint=False)
    circle_df = vectors(
        spark, np.column_stack([np.cos(angles), np.sin(angles)])
    ).withColumn("node", col("vec_id"))
    sorted_df = embedding_dedup._sort_by_grid_cell(circle_df, epsilon=0.1, block=20)
    assert (
        100
        <= embedding_dedup._candidate_block_pairs(sorted_df, epsilon=0.1).count()
        < 100 * 101 / 2 / 8
    )


def test_block_size_is_bounded_by_parallelism_and_memory():
    assert embedding_dedup.block_size(100, 64, cores=8) == MIN_BLOCK_VECTORS
    assert (
        embedding_dedup.block_size(10**9, 64, cores=1000) * 64 == MAX_BLOCK_COMPONENTS
    )
    num_blocks = -(-(10**6) // embedding_dedup.block_size(10**6, 64, cores=1000))
    assert 4000 <= num_blocks * (num_blocks + 1) / 2 < 4200


def test_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ] * 2
    at_threshold = [[1, 0, 0, 0], [9, 3, 3, 1]]
    extremes = [[1e300, 1e300], [1e-300, 1e-300], [-1, -1]]
    rows = [*invalid, *at_threshold, *extremes, [1, 1, 0], [1, 1, 0], [1, 1, 0]]
    result = find_near_duplicate_vectors(
        with_clashing_columns(vectors(spark, rows, [*range(17), 17, 17, None]))
    )
    expected = [
        (12, 1, 12, True),
        (13, 1, 12, False),
        (14, 1, 14, True),
        (15, 1, 14, False),
        (16, 0, 16, True),
    ]
    expected += [(17, 2, 17, True), (17, 2, 17, True), (None, 2, 17, False)]
    assert (
        result.sort(asc_nulls_last("vec_id")).collect()
        == [(n, 0, n, True) for n in range(12)] + expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(vectors(spark, [])).isEmpty()
