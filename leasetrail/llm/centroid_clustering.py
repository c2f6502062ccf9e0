"""Exact k-means on integer vectors, using a PCA lower bound to prune most distance computations.

Each vector is stored with a sketch: its leading principal components plus the norm of the remaining ones. The squared
distance between two sketches (the projected distance plus the squared difference of the residual norms) is a lower
bound on the squared distance between their vectors. Exact integer distances are computed only for centroids that the
bound cannot prune. The result therefore matches Lloyd's algorithm regardless of partitioning, retries or rounding.

Each iteration scans the stored vectors once. Every task emits k partial sums, so large clusters do not cause skew.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    arrow_udf,
    col,
    concat,
    floor,
    forall,
    greatest,
    lit,
    sha2,
)

from leasetrail.llm.arrays import to_binary_array, from_bytes, from_list_array
from leasetrail.session import materialize

# Conservative limit on the floating-point error of a lower bound, relative to the sum of the two squared norms.
_ROUNDING_TOLERANCE = 1e-9

# Maximum number of elements of the vector-centroid differences that a task holds in memory at once.
_MAX_CELLS_PER_BATCH = 2**22


@dataclass(frozen=True)
class ClusteringResult:
    """Integer `centroids` and `members`, with each vector's `vec_id`, `cluster` and squared centroid `distance`."""

    members: DataFrame
    centroids: np.ndarray


@dataclass(frozen=True)
class PcaRotation:
    """A fitted PCA: the `mean`, principal `axes` as columns by descending variance, and the `leading` axis count."""

    mean: np.ndarray
    axes: np.ndarray
    leading: int

    def sketch(self, points: np.ndarray) -> np.ndarray:
        rotated = (points - self.mean) @ self.axes
        return np.column_stack(
            [
                rotated[:, : self.leading],
                np.linalg.norm(rotated[:, self.leading :], axis=1),
            ]
        )


def cluster_vectors(
    vectors_df: DataFrame,
    dimensions: int,
    clusters: int,
    rounds: int = 10,
    seed: int = 0,
    scale: int = 1024,
    variance: float = 0.8,
) -> ClusteringResult:
    """Run k-means on the `embedding` column after quantizing each component x to floor(`scale` * x).

    The initial centroids are the vectors with the smallest SHA-256 of "<seed>:<vec_id>". Each iteration assigns every
    vector to its nearest centroid, breaking ties by lowest index, and updates each non-empty cluster's centroid to the
    floor of its mean. A final pass assigns the members. Sketches keep enough axes to explain the `variance` fraction,
    which affects only performance.

    Vectors that are null, have the wrong length or contain a null or non-finite component are dropped. Rows with
    duplicate or null ids are treated as separate vectors; during initialization, ties are broken by their components
    and null ids sort last. If there are fewer vectors than `clusters`, there is one centroid per vector, so empty input
    yields no members. Other columns are ignored. Components that would overflow a 64-bit distance raise ValueError;
    lower `scale` in that case.
    """
    if min(dimensions, clusters) < 1:
        raise ValueError("There must be at least one dimension and one cluster.")
    points_df = _quantize_vectors(vectors_df, dimensions, scale)
    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    seed_rows = (
        points_df.orderBy(sample_key.asc_nulls_last(), "point")
        .limit(clusters)
        .collect()
    )
    centroids = np.array([row.point for row in seed_rows], np.int64).reshape(
        -1, dimensions
    )
    if not seed_rows:
        return ClusteringResult(
            points_df.selectExpr("vec_id", "0 AS cluster", "0L AS distance"), centroids
        )

    rotation = fit_pca_rotation(points_df, centroids[0], variance)
    sketched_df = materialize(_with_sketches(points_df, rotation))
    for _ in range(rounds):
        centroids, prev_centroids = (
            _update_centroids(sketched_df, centroids, rotation),
            centroids,
        )
        if np.array_equal(centroids, prev_centroids):
            break

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, labels, distances = _assign_clusters(batch, centroids, rotation)
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "cluster": np.int32(labels),
                    "distance": distances,
                }
            )

    output_schema = (
        sketched_df.select("vec_id")
        .schema.add("cluster", "integer")
        .add("distance", "long")
    )
    return ClusteringResult(
        materialize(sketched_df.mapInArrow(assign_partition, output_schema)), centroids
    )


def fit_pca_rotation(
    points_df: DataFrame, origin: np.ndarray, variance: float
) -> PcaRotation:
    """Fit a PCA rotation to the `point` column. Pass any of the points as `origin` to keep the sums small."""

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        shifted = from_list_array(batch["point"])[0].reshape(-1, len(origin)) - origin
        augmented = np.column_stack([np.ones(len(shifted)), shifted])
        return augmented.T @ augmented

    totals = _sum_over_batches(
        points_df.select("point"), compute_moments, "double"
    ).reshape(len(origin) + 1, -1)
    mean = totals[0, 1:] / totals[0, 0]
    second_moments = totals[1:, 1:] / totals[0, 0]
    eigenvalues, axes = np.linalg.eigh(second_moments - np.outer(mean, mean))
    cumulative_variance = np.cumsum(np.maximum(eigenvalues[::-1], 0))
    num_leading = min(
        np.searchsorted(cumulative_variance, variance * cumulative_variance[-1]) + 1,
        len(origin),
    )
    return PcaRotation(
        origin + mean, np.ascontiguousarray(axes[:, ::-1]), int(num_leading)
    )


def find_nearest_centroids(
    points: np.ndarray,
    sketches: np.ndarray,
    centroids: np.ndarray,
    rotation: PcaRotation,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's nearest centroid, its squared distance, and the number of exact distances computed."""

    def fill_distances(point_idx: np.ndarray, centroid_idx: np.ndarray) -> None:
        differences = points[point_idx] - centroids[centroid_idx]
        distances[point_idx, centroid_idx] = np.einsum(
            "ij,ij->i", differences, differences
        )

    centroid_sketches = rotation.sketch(centroids)
    all_rows = np.arange(len(points))
    squared_norms = (sketches**2).sum(axis=1)[:, None] + (centroid_sketches**2).sum(
        axis=1
    )
    lower_bounds = (
        squared_norms * (1 - _ROUNDING_TOLERANCE) - 2 * sketches @ centroid_sketches.T
    )
    distances = np.full(lower_bounds.shape, np.iinfo(np.int64).max)
    best_candidate = lower_bounds.argmin(axis=1)
    fill_distances(all_rows, best_candidate)
    is_candidate = lower_bounds <= distances[all_rows, best_candidate, None]
    is_candidate[all_rows, best_candidate] = False
    fill_distances(*np.nonzero(is_candidate))
    return distances.argmin(axis=1), distances.min(axis=1), is_candidate.sum(axis=1) + 1


def _quantize_vectors(vectors_df: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Return `vec_id` and the quantized integer `point` for every valid vector."""
    values = col("embedding").cast("array<double>")
    limit = isqrt(2**61 // dimensions) - 1
    is_finite = forall(values, lambda value: F.abs(value) < float("inf"))
    valid_df = vectors_df.filter((array_size(values) == dimensions) & is_finite)
    max_abs = valid_df.agg(
        F.max(greatest(array_max(values), -array_min(values)))
    ).first()[0]
    if max_abs and max_abs * scale > limit:
        raise ValueError(
            f"A component of {max_abs} times {scale} exceeds {limit}, so distances would overflow."
        )
    return valid_df.select(
        "vec_id",
        F.transform(values, lambda x: floor(x * scale).cast("int")).alias("point"),
    )


def _with_sketches(points_df: DataFrame, rotation: PcaRotation) -> DataFrame:
    """Serialize each `point` and its `sketch` to binary, so iterations can read them without conversion."""

    def to_binary_column(transform: Callable[[np.ndarray], np.ndarray]) -> Column:
        def serialize(column: pa.Array) -> pa.Array:
            rows = transform(from_list_array(column)[0].reshape(-1, len(rotation.mean)))
            return to_binary_array(
                rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1]
            )

        return arrow_udf(serialize, "binary")("point")

    return points_df.select(
        "vec_id",
        to_binary_column(np.asarray).alias("point"),
        to_binary_column(rotation.sketch).alias("sketch"),
    )


def _assign_clusters(
    batch: pa.RecordBatch, centroids: np.ndarray, rotation: PcaRotation
) -> tuple[np.ndarray, ...]:
    """Deserialize a batch and return its points, their cluster labels and their squared distances."""
    points = from_bytes(batch["point"], np.dtype(np.int32))[0].reshape(
        -1, centroids.shape[1]
    )
    sketches = from_bytes(batch["sketch"], np.dtype(np.float64))[0].reshape(
        -1, rotation.leading + 1
    )
    num_chunks = len(points) * centroids.size // _MAX_CELLS_PER_BATCH + 1
    chunks = zip(
        np.array_split(points, num_chunks), np.array_split(sketches, num_chunks)
    )
    labels, distances, _ = np.hstack(
        [find_nearest_centroids(*chunk, centroids, rotation) for chunk in chunks]
    )
    return points, labels, distances


def _update_centroids(
    sketched_df: DataFrame, centroids: np.ndarray, rotation: PcaRotation
) -> np.ndarray:
    def count_and_sum(batch: pa.RecordBatch) -> np.ndarray:
        points, labels, _ = _assign_clusters(batch, centroids, rotation)
        totals = np.zeros((len(centroids), 1 + points.shape[1]), np.int64)
        np.add.at(totals, labels, np.column_stack([np.ones_like(labels), points]))
        return totals

    totals = _sum_over_batches(
        sketched_df.drop("vec_id"), count_and_sum, "long"
    ).reshape(len(centroids), -1)
    counts, sums = totals[:, :1], totals[:, 1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids)


def _sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], value_type: str
) -> np.ndarray:
    """Sum the fixed-size arrays from `batch_fn` element-wise, first within each partition and then across them."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, batches))
        if np.ndim(total):
            yield pa.record_batch(
                {"cell": np.arange(total.size), "value": total.ravel()}
            )

    sums_df = (
        df.mapInArrow(sum_partition, f"cell long, value {value_type}")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    return sums_df.toArrow().sort_by("cell")["value"].to_numpy()
