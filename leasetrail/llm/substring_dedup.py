"""Exact substring deduplication: remove every passage that occurs more than once, using fixed blocks as anchors.

1. **Index.** Split texts into non-overlapping blocks of half a window, so every window contains a complete block.
2. **Probe.** Look up every block-length n-gram in the block index. A block that matches only itself cannot be part of
   a duplicate, which rules out most of the corpus at a cost of four bytes per word.
3. **Extend.** Extend each matched block left and right into every candidate window that contains it. Candidates are
   matched by content rather than pairwise, since a passage with n copies would produce n^2 pairs of hits. Matching
   windows are merged into maximal duplicate spans.

Two windows are considered equal when two independent hashes agree: one selects a bucket of a few million entries, and
all 64 bits of the other are compared within it. Nothing is broadcast or collected, and no step depends on how often a
passage recurs.
"""

import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    collect_set,
    octet_length,
    xxhash64,
    zeroifnull,
)

from leasetrail.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    to_list_array,
    segment_ids,
    segment_positions,
    mix64,
    spread,
    struct,
    from_list_array,
)
from leasetrail.llm.recurrence import (
    OCCURRENCE_DTYPE,
    HashedChunk,
    find_duplicate_occurrences,
)
from leasetrail.llm.text import (
    TokenizedTexts,
    iter_chunk_slices,
    tokenize_whitespace,
    sanitize_text,
)
from leasetrail.session import materialize, get_shuffle_partitions

# Bytes of text per index bucket. A bucket stores one fingerprint per word, so at most half this many fingerprints.
BUCKET_TEXT_BYTES = 2**24

_DOC_KEY_COLUMNS = ["doc", "check"]
_DEDUP_RESULT_SCHEMA = "struct<n_words:long,repeats:array<struct<start:int,end:int,first_word:int,n_words:int>>,kept:string>"


def remove_duplicate_substrings(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return `doc_id`, `n_words`, the maximal duplicate spans (`repeats`) and the remaining text (`kept`) for each row.

    A word is a duplicate if it lies in a sequence of `window` words that also starts at another position, in the same
    text or a different one. Duplicates are detected on the original input, and all occurrences are removed. Words are
    split on ASCII whitespace and compared exactly. Each span has `start` and `end` offsets in code points (zero-based,
    end-exclusive), `first_word` and `n_words`. It is removed with its trailing whitespace; all other text is unchanged.

    Null text is treated as empty, and texts shorter than the window are kept. Each text is processed in full by one
    task, whatever its length. Rows with null or duplicate ids are separate documents, so identical rows are duplicates
    of each other. Other columns are ignored, and empty input gives empty output.
    """
    if window < 1:
        raise ValueError("A window has one word at least.")
    doc_columns = "doc_id", sanitize_text("text")
    texts = docs.select(
        *doc_columns, xxhash64(*doc_columns), F.hash(*doc_columns)
    ).toDF("doc_id", "text", *_DOC_KEY_COLUMNS)
    total_bytes = docs.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    num_buckets = max(
        -(-total_bytes // BUCKET_TEXT_BYTES), get_shuffle_partitions(docs.sparkSession)
    )

    block_hits = find_duplicate_occurrences(
        texts.drop("doc_id"),
        partial(_hash_blocks_and_probes, window),
        np.uint32,
        num_buckets,
    )
    candidates = texts.drop("doc_id").join(
        _group_positions_by_document(block_hits), _DOC_KEY_COLUMNS
    )
    duplicates = find_duplicate_occurrences(
        candidates, partial(_hash_candidate_windows, window), np.uint64, num_buckets
    )
    annotated = texts.join(
        _group_positions_by_document(duplicates), _DOC_KEY_COLUMNS, "left"
    )
    deduplicated = annotated.select(
        "doc_id", "text", _remove_spans_column(window).alias("cut")
    )
    return deduplicated.select(
        "doc_id",
        "cut.n_words",
        "cut.repeats",
        coalesce("cut.kept", "text").alias("kept"),
    )


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of `width` values by repeatedly doubling the covered length."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        covered = covered + step
    return hashes


def _block_length(window: int) -> int:
    """Return the largest block length for which every window contains a complete block."""
    return (window + 1) // 2


def _hash_blocks_and_probes(window: int, rows: pa.RecordBatch) -> HashedChunk:
    """Hash all block-length n-grams, marking aligned blocks as queries. False positives only add candidate windows."""
    words = tokenize_whitespace(rows["text"])
    block_length = _block_length(window)
    ngram_counts = np.where(
        np.diff(words.bounds) >= window, np.diff(words.bounds) - block_length + 1, 0
    )
    ngram_hashes = rolling_hashes(words.hashes(), block_length)[
        spread(words.bounds[:-1], ngram_counts)
    ]
    block_bounds = sizes_to_offsets(-(-ngram_counts // block_length))
    row_ids = segment_ids(block_bounds)
    positions = segment_positions(block_bounds) * block_length
    return HashedChunk(
        ngram_hashes,
        ngram_hashes.astype(np.uint32),
        sizes_to_offsets(ngram_counts)[row_ids] + positions,
        _build_occurrences(rows, row_ids, positions),
    )


def _hash_candidate_windows(window: int, rows: pa.RecordBatch) -> HashedChunk:
    """Hash the windows that contain a block at `positions`. Each window is assigned to the first block it contains."""
    words, (anchors, anchor_bounds) = tokenize_whitespace(
        rows["text"]
    ), from_list_array(rows["positions"])
    anchor_rows = segment_ids(anchor_bounds)
    min_starts = np.maximum(anchors - _block_length(window) + 1, 0)
    window_counts = np.maximum(
        np.minimum(anchors, np.diff(words.bounds)[anchor_rows] - window)
        - min_starts
        + 1,
        0,
    )
    row_ids = np.repeat(anchor_rows, window_counts)
    positions = spread(min_starts, window_counts)
    word_hashes = words.hashes()
    bucket_hashes, fingerprints = (
        rolling_hashes(hashes, window)[words.bounds[row_ids] + positions]
        for hashes in (word_hashes, mix64(word_hashes))
    )
    return HashedChunk(
        bucket_hashes,
        fingerprints,
        np.arange(len(positions)),
        _build_occurrences(rows, row_ids, positions),
    )


def _build_occurrences(
    rows: pa.RecordBatch, row_ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    occurrences = np.empty(len(row_ids), OCCURRENCE_DTYPE)
    occurrences["doc"], occurrences["check"], occurrences["at"] = (
        rows["doc"].to_numpy()[row_ids],
        rows["check"].to_numpy()[row_ids],
        positions,
    )
    return occurrences


def _group_positions_by_document(occurrences: DataFrame) -> DataFrame:
    """Collect each document's distinct `positions`, bounded by its length. Materializing frees the upstream shuffle."""
    return materialize(
        occurrences.groupBy(*_DOC_KEY_COLUMNS).agg(collect_set("at").alias("positions"))
    ).hint("merge")


def _remove_spans_column(window: int) -> Column:
    def remove_batch_spans(texts: pa.Array, positions: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans(texts[chunk], positions[chunk], window)
                for chunk in iter_chunk_slices(texts)
            ]
        )

    return arrow_udf(remove_batch_spans, _DEDUP_RESULT_SCHEMA).asNondeterministic()(
        "text", coalesce("positions", array())
    )


def _remove_spans(texts: pa.Array, positions: pa.Array, window: int) -> pa.Array:
    """Remove the duplicate windows that start at `positions` and return `_DEDUP_RESULT_SCHEMA` structs.

    `kept` is null for texts without duplicates, to avoid sending unchanged text back to the JVM.
    """
    words, (window_starts, start_bounds) = tokenize_whitespace(texts), from_list_array(
        positions
    )
    row_ids, span_starts, span_stops = _merge_windows(
        words, np.sort(words.bounds[segment_ids(start_bounds)] + window_starts), window
    )
    text_bounds = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    start = words.starts[span_starts]
    end = words.starts[span_stops - 1] + words.lengths[span_stops - 1]
    byte_offsets = np.stack([start, end], 1) - text_bounds[row_ids, None] - 1
    span_bounds = np.searchsorted(row_ids, range(len(texts) + 1))

    cleaned_texts = [None] * len(texts)
    char_offsets = np.zeros_like(byte_offsets)
    for row_id in np.unique(row_ids).tolist():
        row_spans, encoded = (
            slice(*span_bounds[row_id : row_id + 2]),
            texts[row_id].as_buffer().to_pybytes(),
        )
        split_points = [0, *byte_offsets[row_spans].ravel().tolist(), len(encoded)]
        segments = [
            encoded[low:high].decode()
            for low, high in zip(split_points, split_points[1:])
        ]
        char_offsets[row_spans] = np.cumsum([*map(len, segments[:-1])]).reshape(-1, 2)
        cleaned_texts[row_id] = "".join(
            [
                segments[0],
                *(segment.lstrip(string.whitespace) for segment in segments[2::2]),
            ]
        )
    start, end, first_word, n_words = np.array(
        [
            *char_offsets.T,
            span_starts - words.bounds[row_ids],
            span_stops - span_starts,
        ],
        np.int32,
    )
    repeats = struct(start=start, end=end, first_word=first_word, n_words=n_words)
    return struct(
        n_words=np.diff(words.bounds),
        repeats=to_list_array(repeats, span_bounds),
        kept=pa.array(cleaned_texts, pa.string()),
    )


def _merge_windows(
    words: TokenizedTexts, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows per text. Return each span's row, first word and exclusive end word."""
    row_ids = np.searchsorted(words.bounds, starts, "right") - 1
    is_span_start = (np.diff(row_ids, prepend=-1) > 0) | (
        np.diff(starts, prepend=0) > window
    )
    return (
        row_ids[is_span_start],
        starts[is_span_start],
        starts[np.roll(is_span_start, -1)] + window,
    )
