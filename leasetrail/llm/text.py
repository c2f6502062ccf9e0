"""Whole texts as arrays of hashed words, for the operators whose inner loops run on NumPy inside tasks."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from leasetrail.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    segment_positions,
    mix64,
    batch_slices,
    segment_sums,
)

# Text that a task works on at once. Its working memory is a small multiple of this plus its longest text.
CHUNK_BYTES = 2**20

_SPACE = ord(" ")
_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _build_lowercase_table(separators: str) -> bytes:
    """A byte table that lower-cases A-Z and turns the separators into spaces."""
    before = string.ascii_uppercase + separators
    after = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(before.encode(), after.encode())


_CASE_PRESERVING_TABLE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_LOWERCASE_WHITESPACE_TABLE = _build_lowercase_table(string.whitespace)
_LOWERCASE_PUNCTUATION_TABLE = _build_lowercase_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts, as ranges of UTF-8 bytes. Text i has the words from `bounds[i]` to `bounds[i + 1]`."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        hashed = mix64(self.prefixes(8)) + self.lengths.astype(np.uint64)
        long = np.flatnonzero(self.lengths > 8)
        counts = (self.lengths[long] - 1) // 8
        bounds = sizes_to_offsets(counts)
        word = np.repeat(long, counts)
        offsets = 8 * (segment_positions(bounds) + 1)
        pieces = self._read(
            self.starts[word] + offsets, np.minimum(self.lengths[word] - offsets, 8)
        )
        hashed[long] += segment_sums(
            mix64(pieces + offsets.astype(np.uint64) * GOLDEN_GAMMA), bounds
        )
        return mix64(hashed)

    def prefixes(self, size: int) -> np.ndarray:
        """Each word's first `size` bytes, eight at most, as a number."""
        return self._read(self.starts, np.minimum(self.lengths, size))

    def suffixes(self, size: int) -> np.ndarray:
        """Each word's last `size` bytes, eight at most, as a number."""
        taken = np.minimum(self.lengths, size)
        return self._read(self.starts + self.lengths - taken, taken)

    def _read(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        at_every_byte = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return at_every_byte[starts] & _BYTE_PREFIX_MASKS[sizes]


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """The runs between ASCII white space, as written."""
    return _tokenize(texts, _CASE_PRESERVING_TABLE)


def tokenize_whitespace_lower(texts: pa.Array) -> TokenizedTexts:
    """The runs between ASCII white space, with A-Z in lower case and everything else as written."""
    return _tokenize(texts, _LOWERCASE_WHITESPACE_TABLE)


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """The runs of letters and digits of any script, in lower case."""
    return _tokenize(normalize_text(texts), _LOWERCASE_PUNCTUATION_TABLE)


def normalize_text(texts: pa.Array) -> pa.Array:
    """Lower case, with a space for every symbol, punctuation mark and blank outside ASCII."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )


def iter_chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Runs of whole texts of about `size` bytes."""
    return batch_slices(pc.binary_length(texts).to_numpy() + 1, size)


def sanitize_text(text: Column | str) -> Column:
    """The text as tasks get it: null is empty, and broken UTF-8 is replaced."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_text_chunks(
    text: Column | str,
    apply: Callable[[pa.Array], pa.Array],
    returns: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """A column of type `returns` that `apply` computes from chunks of `readable` texts."""

    def over_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [apply(texts[chunk]) for chunk in iter_chunk_slices(texts, chunk_bytes)]
        )

    # Catalyst copies a deterministic function into every filter on its result, which would read each text twice.
    return arrow_udf(over_chunks, returns).asNondeterministic()(sanitize_text(text))


def _tokenize(texts: pa.Array, table: bytes) -> TokenizedTexts:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = b" ".join([b"", *encoded, b" " * 8]).translate(table)
    inside = np.frombuffer(data, np.uint8) != _SPACE
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2].copy(), edges[1::2]
    text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    return TokenizedTexts(
        data, starts, ends - starts, np.searchsorted(starts, text_starts)
    )
