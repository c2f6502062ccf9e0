"""Candidate segment extraction and hashed segment-level features for the span model."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from leasetrail.llm.span_tokens import (
    ALPHANUMERIC,
    BREAK,
    CAPITALISED,
    MARK,
    OPENING,
    Tokens,
    tokenize,
)

# Maximum entity length in tokens (words, numbers and punctuation marks).
MAX_TOKENS = 14

# Features are hashed to this many bits.
FEATURE_BITS = 22

_START_TOKENS_PER_BATCH = 2**14
_MIX_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Segments:
    """Candidate segments as parallel arrays, sorted by `text` index.

    `first` and `length` give the token range, `start` and `end` the character offsets, and `features` the hashed
    feature IDs.
    """

    text: np.ndarray
    first: np.ndarray
    length: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray


def extract_candidate_segments(
    texts: Sequence[str],
    upper_bounds: np.ndarray | None = None,
    min_scores: Sequence = (),
) -> Segments:
    """Extract all single-line segments of up to `MAX_TOKENS` tokens ending in a word or number, in any case or script.

    If `upper_bounds` gives each feature's maximum score contribution, segments that cannot reach the `min_scores` entry
    for their length are pruned.
    """
    tokens = tokenize([*texts, "\n" * MAX_TOKENS])
    context, candidates = _ContextFeatures(tokens), []
    if upper_bounds is not None:
        max_start_scores, max_end_scores = (
            upper_bounds.take(features).sum(axis=0)
            for features in (context.opening, context.closing)
        )
    for batch_start in range(0, tokens.bounds[-2] or 1, _START_TOKENS_PER_BATCH):
        first_slice = slice(
            batch_start, min(batch_start + _START_TOKENS_PER_BATCH, tokens.bounds[-2])
        )
        for offset, (last_slice, is_candidate, segment_features) in enumerate(
            context.runs_from(first_slice)
        ):
            if upper_bounds is not None:
                is_candidate &= (
                    sum(
                        map(upper_bounds.take, segment_features),
                        max_start_scores[first_slice] + max_end_scores[last_slice],
                    )
                    >= min_scores[offset]
                )
            first = (selected := np.flatnonzero(is_candidate)) + batch_start
            boundary_features = (
                context.opening[:, first],
                context.closing[:, first + offset],
            )
            candidates.append(
                (
                    first,
                    first + offset,
                    np.vstack(
                        [
                            *(feature[selected] for feature in segment_features),
                            *boundary_features,
                        ]
                    ).T,
                )
            )
    first, last, features = map(np.concatenate, zip(*candidates))
    first, last, features = (
        values[np.argsort(first, kind="stable")] for values in (first, last, features)
    )
    text_idx = np.searchsorted(tokens.bounds, first, "right") - 1
    position = first - tokens.bounds[text_idx]
    length = last - first + 1
    return Segments(
        text_idx, position, length, tokens.start[first], tokens.end[last], features
    )


class _ContextFeatures:
    """Per-token features for the start, end and interior of a segment. Texts are separated by line breaks."""

    def __init__(self, tokens: Tokens):
        kind = tokens.kind
        word = tokens.word
        shape = tokens.shape
        spaced = tokens.spaced
        prev_kind = np.roll(kind, 1)
        prev_spaced = np.roll(spaced, 1)
        next_kind = np.roll(kind, -1)
        next_spaced = np.roll(spaced, -1)
        next2_spaced = np.roll(spaced, -2)
        word_idx = np.where(kind & (ALPHANUMERIC | BREAK), np.arange(len(kind)), -1)
        prev_word_idx = np.roll(np.maximum.accumulate(word_idx), 1)
        prev_word = word[prev_word_idx]
        next_word = np.where(kind == CAPITALISED, np.roll(word, -1), 0)

        self.tokens = tokens
        self.opening = _features(
            10,
            (shape, spaced, prev_kind),
            (word,),
            (prev_word, kind),
            (prev_word[prev_word_idx], prev_word, kind),
        )
        self.closing = _features(
            20, (shape, next_spaced, next_kind), (word,), (next_word,)
        )
        self.can_open = kind & (ALPHANUMERIC | OPENING) > 0
        self.can_close = kind & ALPHANUMERIC > 0
        self.first_codes = _hash(30, shape), _hash(31, kind)
        self.later_codes = _hash(32, shape, spaced), _hash(33, kind, spaced)
        self.cue = _hash(34, prev_word)
        self.left = _hash(35, spaced, prev_spaced, prev_kind), _hash(
            36, spaced | prev_spaced
        )
        has_right_boundary = next_spaced | next2_spaced | (np.roll(kind, -2) == MARK)
        self.right = _hash(37, next_spaced, next2_spaced, next_kind), _hash(
            38, has_right_boundary
        )

    def runs_from(
        self, first_slice: slice
    ) -> Iterator[tuple[slice, np.ndarray, list[np.ndarray]]]:
        """For each segment length, yield the slice of last tokens, the candidate mask and the segment-level features."""
        shape_hash, kind_hash = (codes[first_slice] for codes in self.first_codes)
        kind_flags, digit_count, space_count = (
            self.tokens.kind[first_slice],
            self.tokens.digits[first_slice],
            np.uint32(0),
        )
        for offset in range(MAX_TOKENS):
            last_slice = slice(first_slice.start + offset, first_slice.stop + offset)
            if offset:
                shape_hash, kind_hash = (
                    h * _MIX_MULTIPLIER + codes[last_slice]
                    for h, codes in zip((shape_hash, kind_hash), self.later_codes)
                )
                kind_flags, digit_count = (
                    kind_flags | self.tokens.kind[last_slice],
                    digit_count + self.tokens.digits[last_slice],
                )
                space_count = space_count + self.tokens.spaced[last_slice]
            context_hashes = (
                left[first_slice] + right[last_slice]
                for left, right in zip(self.left, self.right)
            )
            count_hashes = (
                ((kind_flags << 22) + count) * _MIX_MULTIPLIER
                for count in (space_count, ~digit_count)
            )
            segment_hashes = (
                shape_hash,
                kind_hash,
                self.cue[first_slice] + kind_hash,
                *map(_mix_hash, count_hashes),
                *context_hashes,
            )
            is_candidate = (
                self.can_open[first_slice]
                & self.can_close[last_slice]
                & (kind_flags & BREAK == 0)
            )
            yield last_slice, is_candidate, [
                hashed >> (32 - FEATURE_BITS) for hashed in segment_hashes
            ]


def _features(first_salt: int, *templates: tuple) -> np.ndarray:
    return np.stack(
        [_hash(salt, *parts) for salt, parts in enumerate(templates, first_salt)]
    ) >> (32 - FEATURE_BITS)


def _hash(salt: int, *parts: np.ndarray) -> np.ndarray:
    hashed = np.uint32(salt * 0x01000193)
    for part in parts:
        hashed = _mix_hash((hashed + part.astype(np.uint32)) * _MIX_MULTIPLIER)
    return hashed


def _mix_hash(hashed: np.ndarray) -> np.ndarray:
    return (hashed ^ hashed >> 15) * _MIX_MULTIPLIER
