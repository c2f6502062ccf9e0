"""NumPy helpers for ragged arrays: short segments stored in one flat array, with `offsets` marking their starts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the two multipliers, and the odd integer closest to 2^64 divided by the golden ratio.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_combine(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Compute an element-wise, order-sensitive hash of several integers or integer arrays."""
    hashed = mix64(first)
    for other in others:
        hashed = mix64(hashed + np.asarray(other).astype(np.uint64))
    return hashed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.repeat(starts, sizes) + segment_positions(sizes_to_offsets(sizes))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment; empty segments sum to 0."""
    totals = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert segments to an Arrow list array, reinterpreting unsigned hashes as Spark's signed longs."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list column, which must not contain nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(), sizes_to_offsets(
        column.value_lengths().to_numpy()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack segments into a binary column, whose values Spark copies in bulk instead of element by element."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def from_bytes(column: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a column created by `to_binary_array`."""
    segments = column.to_pylist()
    return (
        np.frombuffer(b"".join(segments), dtype),
        sizes_to_offsets(np.array([*map(len, segments)])) // dtype.itemsize,
    )


def struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive batches, each with a total size below `limit` plus the size of its last item."""
    batch_starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return map(slice, batch_starts, [*batch_starts[1:], len(sizes)])


class HashIndex:
    """A static open-addressing hash table with linear probing, for uniformly distributed 64-bit hashes."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self.shift = 62 - len(hashes).bit_length()
        order = np.argsort(hashes)
        ranks = np.arange(len(hashes))
        home_slots = (hashes[order] >> self.shift).astype(np.int64)
        self.slots = np.full(2 ** (64 - self.shift) + len(hashes), -1, np.int32)
        self.slots[np.maximum.accumulate(home_slots - ranks) + ranks] = order

    def find(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of each query hash in `hashes`, or -1 if it is not present."""
        probe_slots = (queries >> self.shift).astype(np.int64)
        indices = self.slots[probe_slots]
        pending = np.flatnonzero(indices >= 0)
        while len(
            pending := pending[self.hashes[indices[pending]] != queries[pending]]
        ):
            probe_slots[pending] += 1
            indices[pending] = self.slots[probe_slots[pending]]
            pending = pending[indices[pending] >= 0]
        return indices
