"""Find the occurrences whose hash is duplicated anywhere in a large corpus.

Shuffling one row per word would move several times the size of the corpus. Instead, each chunk of texts emits one row
per hash bucket with its fingerprints packed into a binary column, and only queried occurrences include their location.

Fingerprints are deduplicated within each chunk, and duplicates inside a chunk are resolved before the shuffle. A passage
that appears in a third of all documents therefore reaches its bucket only once per chunk, and pairs of occurrences are
never materialized.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from leasetrail.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    from_bytes,
    mix64,
    spread,
)
from leasetrail.llm.text import iter_chunk_slices

# Location of an occurrence: a 96-bit document identifier and a position within the document.
OCCURRENCE_DTYPE = np.dtype([("doc", "<i8"), ("check", "<i4"), ("at", "<i4")])

# Bytes of text per chunk. Larger chunks pack more fingerprints per shuffle row; memory use is about 25 times this size.
BATCH_TEXT_BYTES = 2**22


class HashedChunk(NamedTuple):
    """Hashes for one chunk. Equal content has equal `routes` (64-bit partition hashes) and `prints` (fingerprints).

    The partition hash selects the bucket. Within a bucket, only the fingerprints are compared, and they can be any
    width. `asking` holds the ascending indices of the hashes to check for duplicates, and `sites` their locations.
    """

    routes: np.ndarray
    prints: np.ndarray
    asking: np.ndarray
    sites: np.ndarray


def find_duplicate_occurrences(
    texts: DataFrame,
    hash_chunk: Callable[[pa.RecordBatch], HashedChunk],
    fingerprint_type: type,
    buckets: int,
) -> DataFrame:
    """Return `doc`, `check` and `at` for queried occurrences whose hash appears more than once across all chunks.

    `texts` must contain `doc`, `check` and `text`, plus any other columns required by `hash_chunk`.
    """

    def hash_and_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], BATCH_TEXT_BYTES):
                yield _partition_hashes(hash_chunk(batch[chunk]), buckets)

    def find_bucket_duplicates(bucket_rows: pa.Table) -> pa.Table:
        fingerprints, fingerprint_offsets = from_bytes(
            bucket_rows["prints"], np.dtype(fingerprint_type)
        )
        occurrences, occurrence_offsets = from_bytes(
            bucket_rows["asking"], OCCURRENCE_DTYPE
        )
        sorted_fingerprints = np.sort(fingerprints)
        duplicates = sorted_fingerprints[1:][
            sorted_fingerprints[1:] == sorted_fingerprints[:-1]
        ]
        queried = fingerprints[
            spread(fingerprint_offsets[:-1], np.diff(occurrence_offsets))
        ]
        matches = np.concatenate(
            [
                occurrences[np.isin(queried, duplicates)],
                from_bytes(bucket_rows["answered"], OCCURRENCE_DTYPE)[0],
            ]
        )
        return pa.table(
            {
                name: np.ascontiguousarray(matches[name])
                for name in OCCURRENCE_DTYPE.names
            }
        )

    # An occurrence's bucket depends on its chunk, so sort to keep chunk boundaries deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions("doc", "check")
    packed_hashes = sorted_texts.mapInArrow(
        hash_and_partition, "bucket long, prints binary, asking binary, answered binary"
    )
    return packed_hashes.groupBy("bucket").applyInArrow(
        find_bucket_duplicates, "doc long, check int, at int"
    )


def _partition_hashes(hashed: HashedChunk, buckets: int) -> pa.RecordBatch:
    """Deduplicate a chunk's hashes and pack them into one row per non-empty bucket.

    `prints` holds the distinct fingerprints, starting with those of the unresolved occurrences in `asking`. `answered`
    holds the bucket's share of the occurrences already found to be duplicates within the chunk.
    """
    order = np.argsort(hashed.routes)
    same_as_next = np.diff(hashed.routes[order]) == 0
    is_duplicate = np.zeros(len(order), bool)
    is_reference = np.ones(len(order), bool)
    is_duplicate[order[1:][same_as_next]] = is_duplicate[order[:-1][same_as_next]] = (
        True
    )
    is_unresolved = ~is_duplicate[hashed.asking]
    query_indices = hashed.asking[is_unresolved]
    local_duplicates = hashed.sites[~is_unresolved]
    is_reference[order[1:][same_as_next]] = is_reference[query_indices] = False
    output_indices = np.concatenate([query_indices, order[is_reference[order]]])

    payloads = {
        "prints": (
            hashed.prints[output_indices],
            _bucket_of(hashed.routes[output_indices], buckets),
        ),
        "asking": (
            hashed.sites[is_unresolved],
            _bucket_of(hashed.routes[query_indices], buckets),
        ),
        "answered": (
            local_duplicates,
            _bucket_of(mix64(local_duplicates["doc"]), buckets),
        ),
    }
    target_buckets = np.union1d(payloads["prints"][1], payloads["answered"][1])
    packed = {
        name: _pack_by_bucket(values, bucket_ids, target_buckets)
        for name, (values, bucket_ids) in payloads.items()
    }
    return pa.record_batch({"bucket": target_buckets, **packed})


def _bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(buckets) >> 32).astype(np.int64)


def _pack_by_bucket(
    values: np.ndarray, bucket_ids: np.ndarray, target_buckets: np.ndarray
) -> pa.Array:
    order = np.argsort(bucket_ids, kind="stable")
    sizes = np.diff(
        np.searchsorted(bucket_ids[order], target_buckets, "right"), prepend=0
    )
    return to_binary_array(values[order], sizes_to_offsets(sizes))
