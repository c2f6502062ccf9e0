"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A text is segmented into single tokens outside any entity, and entities of up to `MAX_TOKENS` tokens. A segmentation's
score is the sum of its entities' segment-level feature weights and the transition scores between adjacent labels. The
same dynamic program over segment end positions gives the best segmentation (max) or the partition function (sum).

Decoding considers every segment, but prunes those that score lower than labelling their tokens as outside, regardless
of the adjacent labels. These cannot be in an optimal segmentation, so Viterbi only visits the few remaining candidates
and texts of any length are decoded exactly, without chunking.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np

from leasetrail.llm.span_features import (
    FEATURE_BITS,
    MAX_TOKENS,
    Segments,
    extract_candidate_segments,
)

Span = tuple[str, int, int]

_TEXTS_PER_BATCH = 32
_LOG_ZERO = -1e4
_OUTSIDE_LABEL = 0

# Pruning tolerance; exceeds the float32 rounding error from summing the per-feature upper bounds.
_MARGIN = 1e-3


@dataclass(frozen=True)
class SpanModel:
    """Semi-Markov CRF for labelling entity spans.

    Label 0 is outside and label k is `kinds[k - 1]`. `weights` has one row per feature, plus a final row of zeros for
    unknown features.
    """

    kinds: tuple[str, ...]
    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def __getstate__(self) -> dict:
        """Exclude the cached lookup tables from task serialization, as they are large and cheap to rebuild."""
        return {
            name: vars(self)[name]
            for name in ("kinds", "features", "weights", "transitions")
        }

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[str, Sequence[Span]]],
        epochs: int = 3,
        learning_rate: float = 0.4,
    ) -> "SpanModel":
        """Train on short labelled texts by maximising the conditional likelihood with AdaGrad.

        Spans that are not candidate segments, or that overlap an earlier span, are treated as outside.
        """
        kinds = tuple(sorted({kind for _, spans in examples for kind, _, _ in spans}))
        example_batches = [
            examples[i : i + _TEXTS_PER_BATCH]
            for i in range(0, len(examples), _TEXTS_PER_BATCH)
        ]
        segment_batches = [
            extract_candidate_segments([text for text, _ in batch])
            for batch in example_batches
        ]
        observed_features = np.concatenate(
            [
                np.zeros(0, np.uint32),
                *(segments.features.ravel() for segments in segment_batches),
            ]
        )
        features = np.flatnonzero(np.bincount(observed_features) > 2)
        model = cls(
            kinds,
            features,
            np.zeros((len(features) + 1, len(kinds))),
            np.zeros((len(kinds) + 1,) * 2),
        )
        train_batches = [
            (segments, model._rows(segments), _empirical_counts(segments, batch, kinds))
            for segments, batch in zip(segment_batches, example_batches)
        ]
        weight_grad_sq = np.full_like(model.weights, 0.1)
        transition_grad_sq = np.full_like(model.transitions, 0.1)
        for segments, rows, (true_labels, true_transitions) in train_batches * epochs:
            marginals, expected_transitions = model._expectations(segments, rows)
            active_rows, inverse = np.unique(rows, return_inverse=True)
            errors = np.repeat(marginals - true_labels, rows.shape[1], axis=0)
            gradient = np.array(
                [
                    np.bincount(inverse.ravel(), error, len(active_rows))
                    for error in errors.T
                ]
            ).T
            weight_grad_sq[active_rows] += (
                gradient := gradient.reshape(len(active_rows), len(kinds))
            ) ** 2
            transition_grad_sq += (expected_transitions - true_transitions) ** 2
            model.weights[active_rows] -= (
                learning_rate * gradient / np.sqrt(weight_grad_sq[active_rows])
            )
            model.transitions[:] -= (
                learning_rate
                * (expected_transitions - true_transitions)
                / np.sqrt(transition_grad_sq)
            )
            model.weights[-1] = 0
        return model

    def decode(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the entity spans in the highest-scoring segmentation of each text."""
        outside_score = self.transitions[_OUTSIDE_LABEL, _OUTSIDE_LABEL]
        max_entry_gain = (self.transitions[:, 1:] - self.transitions[:, :1]).max(axis=0)
        max_exit_gain = (self.transitions[1:] - self.transitions[:1]).max(axis=1)
        min_scores = (
            np.arange(MAX_TOKENS)[:, None] * outside_score
            - max_entry_gain
            - max_exit_gain
        )
        segments = extract_candidate_segments(
            texts, self._ceilings, min_scores.min(axis=1, initial=np.inf) - _MARGIN
        )
        scores = self._scores(self._rows(segments))
        segment_idx, kind_idx = np.nonzero(scores >= min_scores[segments.length - 1])
        first = segments.first[segment_idx]
        length = segments.length[segment_idx]
        columns = (
            first,
            first + length,
            kind_idx + 1,
            scores[segment_idx, kind_idx] - length * outside_score,
        )
        entities = list(zip(*(column.tolist() for column in columns)))
        predictions = []
        for low, high in pairwise(
            np.searchsorted(
                segments.text[segment_idx], np.arange(len(texts) + 1)
            ).tolist()
        ):
            best_path = [
                (kind_idx[low + i], segment_idx[low + i])
                for i in self._best_division(entities[low:high])
            ]
            predictions.append(
                [
                    (self.kinds[k], int(segments.start[n]), int(segments.end[n]))
                    for k, n in best_path
                ]
            )
        return predictions

    def _best_division(
        self, entities: Sequence[tuple[int, int, int, float]]
    ) -> list[int]:
        """Run Viterbi over the candidate entities and return the indices of those on the best path.

        Each entity is (first token, end token, label, score relative to outside tokens), sorted by first token.
        """
        transitions = self.transitions
        backpointers = []
        active = []
        exit_gain = (
            transitions[:, _OUTSIDE_LABEL] - transitions[_OUTSIDE_LABEL, _OUTSIDE_LABEL]
        )
        # Best path ending in the outside state, as (gain over the all-outside path, index of its last entity).
        best_outside = 0.0, -1
        for idx, (first, end, label, score) in enumerate(entities):
            while active and active[0][0] < first:
                _, prev_label, gain, prev_idx = heappop(active)
                best_outside = max(
                    best_outside, (gain + exit_gain[prev_label], prev_idx)
                )
            adjacent = [
                (gain + transitions[prev_label, label], prev_idx)
                for prev_end, prev_label, gain, prev_idx in active
                if prev_end == first
            ]
            gain, prev_idx = max(
                [
                    (
                        best_outside[0] + transitions[_OUTSIDE_LABEL, label],
                        best_outside[1],
                    ),
                    *adjacent,
                ]
            )
            backpointers.append(prev_idx)
            heappush(active, (end, label, gain + score, idx))
        path = [
            max(
                [
                    best_outside,
                    *((gain + exit_gain[label], idx) for _, label, gain, idx in active),
                ]
            )[1]
        ]
        while path[-1] >= 0:
            path.append(backpointers[path[-1]])
        return path[-2::-1]

    @cached_property
    def _row_of_feature(self) -> np.ndarray:
        rows = np.full(2**FEATURE_BITS, -1, np.int32)
        rows[self.features] = np.arange(len(self.features))
        return rows

    @cached_property
    def _ceilings(self) -> np.ndarray:
        """Upper bound on each feature's score contribution, across all entity kinds."""
        return self.weights.max(axis=1, initial=_LOG_ZERO).astype(np.float32)[
            self._row_of_feature
        ]

    def _rows(self, segments: Segments) -> np.ndarray:
        return self._row_of_feature[segments.features]

    def _scores(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.weights.take(column, axis=0) for column in rows.T)

    def _lattice(self, segments: Segments, rows: np.ndarray) -> np.ndarray:
        """Build the score lattice, indexed by segment end, length (longest first), text and label.

        Texts are padded to the same length with outside tokens.
        """
        scores = np.full((*_lattice_shape(segments), len(self.transitions)), _LOG_ZERO)
        scores[1:, -1, :, _OUTSIDE_LABEL] = 0
        scores[*_cells(segments), 1:] = self._scores(rows)
        return scores

    def _forward(
        self, scores: np.ndarray, reduce_fn: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass, aggregating path scores with `reduce_fn`.

        Return `alpha`, for paths that end at each token with each label, and `alpha_in`, for paths that then
        transition into each label. `alpha_in` is offset by `MAX_TOKENS`, so that `alpha_in[end : end + MAX_TOKENS]`
        aligns with `scores[end]`.
        """
        alpha = np.full((len(scores), *scores.shape[2:]), _LOG_ZERO)
        alpha_in = np.full((len(scores) + MAX_TOKENS, *scores.shape[2:]), _LOG_ZERO)
        alpha[0, :, _OUTSIDE_LABEL] = 0
        for end in range(1, len(scores)):
            alpha_in[end - 1 + MAX_TOKENS] = reduce_fn(
                alpha[end - 1].T[:, :, None] + self.transitions[:, None], axis=0
            )
            alpha[end] = reduce_fn(
                alpha_in[end : end + MAX_TOKENS] + scores[end], axis=0
            )
        return alpha, alpha_in

    def _expectations(
        self, segments: Segments, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's marginal probability per entity kind, and the expected transition counts."""
        scores = self._lattice(segments, rows)
        alpha, alpha_in = self._forward(scores, _logsumexp)
        start_probs = np.zeros_like(alpha_in)
        transition_counts = np.zeros_like(self.transitions)
        end_probs = np.eye(len(self.transitions))[_OUTSIDE_LABEL]
        for end in range(len(scores) - 1, 0, -1):
            scores[end] = end_probs * _clipped_exp(
                alpha_in[end : end + MAX_TOKENS] + scores[end] - alpha[end]
            )
            start_probs[end : end + MAX_TOKENS] += scores[end]
            prev_idx = end - 1 + MAX_TOKENS
            transition_probs = _clipped_exp(
                alpha[end - 1][:, :, None]
                + self.transitions
                - alpha_in[prev_idx][:, None]
            )
            transition_probs *= start_probs[prev_idx][:, None]
            transition_counts = transition_counts + transition_probs.sum(axis=0)
            end_probs = transition_probs.sum(axis=2)
        return scores[*_cells(segments), 1:], transition_counts


def _lattice_shape(segments: Segments) -> tuple[int, int, int]:
    return (
        (segments.first + segments.length).max(initial=0) + 2,
        MAX_TOKENS,
        segments.text.max(initial=0) + 1,
    )


def _cells(segments: Segments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return segments.first + segments.length, MAX_TOKENS - segments.length, segments.text


def _empirical_counts(
    segments: Segments,
    examples: Sequence[tuple[str, Sequence[Span]]],
    kinds: Sequence[str],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label indicators and transition counts of the gold segmentation, in the format of `_expectations`."""
    num_positions, _, num_texts = _lattice_shape(segments)
    labels = np.zeros((len(segments.text), len(kinds)))
    transition_counts = np.zeros((len(kinds) + 1,) * 2)
    for text_idx, (_, spans) in enumerate(examples[:num_texts]):
        candidates = np.arange(
            *np.searchsorted(segments.text, [text_idx, text_idx + 1])
        )
        path, prev_end = [_OUTSIDE_LABEL], 0
        for kind, start, end in sorted(spans, key=lambda span: span[1:]):
            for idx in candidates[
                (segments.start[candidates] == start)
                & (segments.end[candidates] == end)
            ]:
                if segments.first[idx] >= prev_end:
                    labels[idx, kinds.index(kind)] = 1
                    path += [_OUTSIDE_LABEL] * (segments.first[idx] - prev_end) + [
                        kinds.index(kind) + 1
                    ]
                    prev_end = segments.first[idx] + segments.length[idx]
        path += [_OUTSIDE_LABEL] * (num_positions - 1 - prev_end)
        np.add.at(transition_counts, (path[:-1], path[1:]), 1)
    return labels, transition_counts


def _clipped_exp(values: np.ndarray) -> np.ndarray:
    """Compute `exp`, clipping inputs whose result is effectively zero because underflow is many times slower."""
    return np.exp(np.maximum(values, -50))


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_values = values.max(axis=axis, keepdims=True)
    return np.log(
        _clipped_exp(values - max_values).sum(axis=axis)
    ) + max_values.squeeze(axis)
