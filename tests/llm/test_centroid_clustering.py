"""Test k-means with centroid pruning against a pure-Python implementation of Lloyd's algorithm."""

import math
import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from leasetrail.llm.centroid_clustering import (
    cluster_vectors,
    find_nearest_centroids,
    fit_pca_rotation,
)
from leasetrail.llm.queries import embedding_clusters
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_same_rows, make_df, collect_dicts


def table(spark, ids, vectors):
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns))


def reference_kmeans(
    ids, vectors, dimensions: int, num_clusters: int, seed: int = 0
) -> tuple[list[dict], list[list[int]]]:
    points = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in zip(ids, vectors)
        if vector
        and len(vector) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]

    def get_sampling_key(row: tuple) -> tuple:
        return (
            "z" if row[0] is None else sha256(f"{seed}:{row[0]}".encode()).hexdigest()
        ), row[1]

    def find_nearest(point: list[int]) -> tuple[int, int]:
        return min(
            (sum((a - b) ** 2 for a, b in zip(point, c)), cluster_id)
            for cluster_id, c in enumerate(centroids)
        )

    centroids = [
        point for _, point in sorted(points, key=get_sampling_key)[:num_clusters]
    ]
    for _ in range(10):
        groups = [[] for _ in centroids]
        for _, point in points:
            groups[find_nearest(point)[1]].append(point)
        centroids = [
            [sum(axis) // len(group) for axis in zip(*group)] or prev
            for group, prev in zip(groups, centroids)
        ]
    return [
        dict(zip(("vec_id", "distance", "cluster"), (i, *find_nearest(point))))
        for i, point in points
    ], centroids


def make_blobs(num_vectors: int, dimensions: int) -> np.ndarray:
    """Generate Gaussian blobs with a decaying spectrum, randomly rotated so that the variance is not axis-aligned."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, dimensions))[rng.integers(12, size=num_vectors)]
    scaled = (centres + 0.3 * rng.normal(size=centres.shape)) * 0.7 ** np.arange(
        dimensions
    )
    return scaled @ np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0]


@pytest.mark.parametrize(
    "vectors, variance",
    [
        (make_blobs(400, 16), 0.8),
        (make_blobs(400, 16) + 100_000, 0.0),
        (np.random.default_rng(2).integers(-2, 3, (300, 3)) / 1024, 1.0),
    ],
    ids=["groups", "far from the origin", "many ties"],
)
def test_clusters_match_brute_force_kmeans(spark, vectors, variance):
    ids = range(len(vectors))
    dimensions = vectors.shape[1]
    result = cluster_vectors(
        table(spark, ids, vectors.tolist()).repartition(3),
        dimensions,
        9,
        variance=variance,
    )
    expected_members, expected_centroids = reference_kmeans(
        ids, vectors.tolist(), dimensions, 9
    )
    assert result.centroids.tolist() == expected_centroids
    assert_same_rows(collect_dicts(result.members), expected_members)


def test_distance_bound_prunes_most_centroids_when_few_components_dominate(spark):
    points = np.floor(1024 * make_blobs(2000, 64)).astype(np.int64)
    rotation = fit_pca_rotation(
        make_df(spark, point=points.tolist()), points[0], variance=0.9
    )
    cluster_ids, _, num_evaluated = find_nearest_centroids(
        points, rotation.sketch(points), points[:40], rotation
    )
    assert rotation.leading <= 5 and num_evaluated.mean() < 4
    assert np.array_equal(
        cluster_ids, ((points[:, None] - points[:40]) ** 2).sum(axis=2).argmin(axis=1)
    )


def test_handles_invalid_vectors_and_duplicate_or_null_ids(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    vectors = [
        *invalid_vectors,
        [0.0, 0.0],
        [0.5, -0.5],
        [0.5, -0.5],
        [0.1, 0.2],
        [-3.0, 1e-9],
        [-1e-9, 4.0],
    ]
    ids = [*range(len(invalid_vectors)), 10, 11, 11, 11, None, None]
    for num_clusters in (2, 8):
        result = cluster_vectors(
            with_clashing_columns(table(spark, ids, vectors)), 2, num_clusters
        )
        assert_same_rows(
            collect_dicts(result.members),
            reference_kmeans(ids, vectors, 2, num_clusters)[0],
        )
    with pytest.raises(ValueError, match="overflow"):
        cluster_vectors(table(spark, [1], [[1e30, 0.0]]), 2, 2)


@pytest.mark.parametrize("vectors", [[], [None], [[0.25] * 64] * 3])
def test_job_handles_empty_null_and_constant_input(spark, tmp_path, vectors):
    table(spark, range(len(vectors)), vectors).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    rows = (
        embedding_clusters(spark, str(tmp_path))
        .select("cluster", "distance", "inertia")
        .collect()
    )
    assert rows == [(0, 0, 0) for vector in vectors if vector]


def test_job_matches_reference_on_sample_data(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    embeddings = pq.read_table(f"{data_dir}/embeddings.parquet").to_pydict()
    members, centroids = reference_kmeans(
        embeddings["vec_id"], embeddings["embedding"], 64, 8, seed=3
    )
    for row in members:
        row["cluster_inertia"] = sum(
            other["distance"] for other in members if other["cluster"] == row["cluster"]
        )
        row["inertia"] = sum(other["distance"] for other in members)
        row["centroid_sha256"] = sha256(
            ",".join(map(str, centroids[row["cluster"]])).encode()
        ).hexdigest()
    assert_same_rows(collect_dicts(embedding_clusters(spark, data_dir)), members)
