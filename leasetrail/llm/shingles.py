"""Word shingle sets, and the blocking keys used for exact Jaccard similarity joins."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit

from leasetrail.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    hash_combine,
    segment_ids,
    segment_positions,
    mix64,
    spread,
    segment_sums,
)
from leasetrail.llm.text import tokenize_whitespace_lower


@dataclass(frozen=True)
class ShingleSets:
    """Sorted sets of 64-bit shingle hashes in one flat array. Set i is `hashes[bounds[i] : bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build the set of distinct `width`-word shingles for each text.

        A text with fewer than `width` words yields one shingle, and a text with no words yields none.
        """
        words = tokenize_whitespace_lower(texts)
        word_counts = np.diff(words.bounds)
        # Zero-pad each text so that shingles never cross text boundaries and short texts fill a whole shingle.
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width), 0)
        window_hashes = padded[: len(padded) - width].copy()
        for offset in range(1, width):
            window_hashes ^= window_hashes >> 29
            window_hashes *= GOLDEN_GAMMA
            window_hashes += padded[offset : len(window_hashes) + offset]
        sizes = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
        hashes = mix64(
            window_hashes[spread(sizes_to_offsets(word_counts + width)[:-1], sizes)]
        )
        bounds = sizes_to_offsets(sizes)
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = hashes[1:] != hashes[:-1]
        is_first[bounds[:-1][sizes > 0]] = True
        return cls(hashes[is_first], sizes_to_offsets(segment_sums(is_first, bounds)))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def __getitem__(self, number: int) -> np.ndarray:
        return self.hashes[self.bounds[number] : self.bounds[number + 1]]

    def digests(self) -> pa.Array:
        """Return a 16-byte digest per set. Equal sets have equal digests."""
        halves = np.stack(
            [
                segment_sums(self.hashes, self.bounds),
                segment_sums(mix64(self.hashes), self.bounds),
            ],
            axis=1,
        )
        return pa.Array.from_buffers(
            pa.binary(16), len(halves), [None, pa.py_buffer(halves)]
        ).cast(pa.binary())

    def bitmaps(self, words: int) -> np.ndarray:
        """Return an XOR bitmap of `words` 64-bit words per set, in which each shingle toggles one bit."""
        bits = (self.hashes % np.uint64(64 * words)).astype(np.int64)
        bitmaps = np.zeros(len(self.sizes) * words, np.int64)
        np.bitwise_xor.at(
            bitmaps, segment_ids(self.bounds) * words + (bits >> 6), 1 << (bits & 63)
        )
        return bitmaps.view(np.uint64).reshape(-1, words)


class JaccardBounds:
    """Size and overlap bounds for matching sets, i.e. pairs with a Jaccard similarity of at least `threshold`.

    Size band b covers set sizes from 2^b to 2^(b + 1) - 1. A pair is assigned to the band of its smaller set.
    """

    def __init__(self, threshold: float):
        if not 0.5 <= threshold <= 1:
            raise ValueError("The threshold must be between 0.5 and 1.")
        self.shared, self.whole = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )

    def holds(
        self, overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        return overlap * self.whole >= (size_sum - overlap) * self.shared

    def smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.shared // self.whole)

    def prefix_lengths(self, size: Column) -> tuple[Column, Column]:
        """Return the index and probe prefix lengths for prefix filtering.

        Under any fixed shingle order, the index prefix shares a shingle with every larger match, and the probe prefix
        shares one with every match.
        """
        min_overlaps = Fraction(2 * self.shared, self.shared + self.whole), Fraction(
            self.shared, self.whole
        )
        max_missing = (
            (size * (1 - overlap).numerator, lit(overlap.denominator))
            for overlap in min_overlaps
        )
        return tuple(call_function("div", *ratio) + 1 for ratio in max_missing)

    def max_difference(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between a set and any match."""
        return sizes * (self.whole - self.shared) // self.shared

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the one or two bands in which each set can have pairs, and per-set offsets. Empty sets have none."""
        min_band, max_band = (
            np.frexp(size)[1].astype(np.int64) - 1
            for size in (self.smallest_partner(sizes), sizes)
        )
        band_counts = np.where(sizes > 0, max_band - min_band + 1, 0)
        return spread(min_band, band_counts), sizes_to_offsets(band_counts)

    def min_shared_keys(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of blocking keys that a set shares with any match."""
        return self._spare(self.smallest_partner(sizes))

    def key_counts(self, sizes: np.ndarray) -> np.ndarray:
        bands, offsets = self.bands(sizes)
        return segment_sums(self._taken(sizes[segment_ids(offsets)], bands), offsets)

    def keys(self, sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
        """Return the blocking keys of each set, and per-set offsets.

        Each band hash-partitions shingles into more buckets than a matching pair can differ in, so the pair must have
        identical buckets (Deng et al., "An Efficient Partition Based Method for Exact Set Similarity Joins", 2015). A
        key is the hash of one bucket. Each set selects its largest buckets: as many as it can differ in, plus 25%.
        """
        bands, band_offsets = self.bands(sets.sizes)
        set_ids = segment_ids(band_offsets)
        sizes = sets.sizes[set_ids]
        bucket_counts = self._taken(2 ** (bands + 1) - 1, bands)
        hashes = sets.hashes[spread(sets.bounds[set_ids], sizes)]
        bucket_offsets = sizes_to_offsets(bucket_counts)
        bucket_ids = np.repeat(bucket_offsets[:-1], sizes) + (
            (hashes >> 33).astype(np.int64) * np.repeat(bucket_counts, sizes) >> 31
        )
        bucket_sizes = np.bincount(bucket_ids, minlength=bucket_offsets[-1])
        ranked = np.sort(
            segment_ids(bucket_offsets) << 40
            | (255 - np.minimum(bucket_sizes, 255)) << 32
            | np.arange(len(bucket_sizes))
        )
        key_counts = self._taken(sizes, bands)
        selected = ranked[spread(bucket_offsets[:-1], key_counts)] & (2**32 - 1)
        keys = hash_combine(
            segment_sums(hashes, sizes_to_offsets(bucket_sizes))[selected],
            segment_positions(bucket_offsets)[selected],
            np.repeat(bands, key_counts),
        )
        return keys, sizes_to_offsets(key_counts)[band_offsets]

    def _spare(self, sizes: np.ndarray) -> np.ndarray:
        return self.max_difference(sizes) // 4 + 1

    def _taken(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        capped_sizes = np.minimum(sizes, 2 ** (bands + 1) - 1)
        return self.max_difference(capped_sizes) + self._spare(capped_sizes)
