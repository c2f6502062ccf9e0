"""Approximate matching of passages against indexed items by word edit distance, using CGK embedding and bit sampling.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence: each step emits the current
word, and a hash of the step and the word decides whether to advance. Two walks misaligned by an edit quickly realign,
so a small edit distance maps to a small Hamming distance. Sampling a few output positions then gives a
locality-sensitive hashing (LSH) key (Zhang and Zhang, "EmbedJoin", 2017).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np

from leasetrail.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    segment_ids,
    segment_positions,
    mix64,
    batch_slices,
    spread,
)

# Walks rarely realign after a long insertion or deletion, so longer items are indexed in pieces of at most this many
# words. By the pigeonhole principle, at least one piece has no more than its proportional share of the edits.
PIECE_WORDS = 24

# Calibration edits are scattered or contiguous, and of a single type or mixed. Shifts of a single type never cancel out.
_INSERT, _DELETE, _REPLACE = _KINDS = range(3)
_EDIT_PATTERNS = list(
    product([False, True], [[_INSERT], [_DELETE], [_REPLACE], _KINDS])
)

_SAMPLED_POSITIONS = 3
_MAX_REPETITIONS = 512
_NUM_TRIALS = 1000
_WALKS_PER_BATCH = 2**16


class EditIndex:
    """In-memory LSH index over a bounded set of items, given as hashed `words` and item offsets `bounds`.

    An item of n words matches any passage within floor(n * `max_edit_ratio`) word edits of it. `repetitions` is
    calibrated to the smallest multiple of 32 that reaches the target `recall` on simulated passages with the maximum
    number of edits, for every piece length and edit pattern; `measured_recall` is the lowest recall among these.
    Exact matches are always found.
    """

    def __init__(
        self,
        words: np.ndarray,
        bounds: np.ndarray,
        max_edit_ratio: float,
        recall: float,
    ):
        if not 0 <= max_edit_ratio <= 0.25:
            raise ValueError("max_edit_ratio must be between 0 and 0.25.")
        self.words = words
        self.bounds = bounds
        self.ratio = max_edit_ratio
        item_lengths = np.diff(bounds)
        piece_counts = -(-np.diff(bounds) // PIECE_WORDS)
        self.items = segment_ids(sizes_to_offsets(piece_counts))
        piece_positions = segment_positions(sizes_to_offsets(piece_counts))
        self.offsets, ends = (
            n * item_lengths[self.items] // piece_counts[self.items]
            for n in (piece_positions, piece_positions + 1)
        )
        starts = bounds[self.items] + self.offsets
        lengths = ends - self.offsets
        self.lengths = np.unique(lengths).tolist()
        self._index_word_pairs(starts, lengths)
        self.repetitions, self.measured_recall = self._calibrate(
            starts, lengths, recall
        )
        keys = _compute_lsh_keys(
            _extract_windows(words, starts, lengths), lengths, range(self.repetitions)
        ).ravel()
        order = np.argsort(keys)
        self.keys, self.pieces = keys[order], (order // self.repetitions).astype(
            np.int32
        )

    def search(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> dict[tuple[int, int], int]:
        """Return the edit distance for each matching (text index, item index) pair."""
        # Left-pad, because a window aligned to the end of a shortened passage starts before it, even in the first text.
        words, bounds = np.pad(words, (PIECE_WORDS, 0)), bounds + PIECE_WORDS
        candidates = defaultdict(set)
        for starts, pieces in self._collisions(words, *self._windows_to_embed(words)):
            # A window can extend past either end of a passage, and therefore into adjacent texts.
            first_texts, last_texts = (
                np.searchsorted(bounds[:-1], pos, "right") - 1
                for pos in (starts, starts + PIECE_WORDS)
            )
            for start, piece, first_text, last_text in zip(
                starts.tolist(),
                pieces.tolist(),
                first_texts.tolist(),
                last_texts.tolist(),
            ):
                for text_idx in range(max(first_text, 0), last_text + 1):
                    candidates[text_idx, int(self.items[piece])].add(
                        start - int(self.offsets[piece]) - int(bounds[text_idx])
                    )
        matches = {}
        for (text_idx, item_idx), starts in candidates.items():
            item_words = self.words[self.bounds[item_idx] : self.bounds[item_idx + 1]]
            text_words, max_edits = words[
                bounds[text_idx] : bounds[text_idx + 1]
            ], self._edits(len(item_words))
            regions = _merge_ranges(
                sorted(starts),
                len(item_words),
                max_edits + min(len(item_words), PIECE_WORDS),
            )
            distance = min(
                substring_edit_distance(
                    item_words.tolist(), text_words[region].tolist()
                )
                for region in regions
            )
            if distance <= max_edits:
                matches[text_idx, item_idx] = distance
        return matches

    def _edits(self, length: int) -> int:
        return int(length * self.ratio + 1e-9)

    def _index_word_pairs(self, starts: np.ndarray, lengths: np.ndarray) -> None:
        """Map each hashed word bigram to a bitmask of the lengths of the pieces that contain it."""
        self.shift = 64 - min(21, len(self.words).bit_length() + 4)
        self.pair_lengths = np.zeros(2 ** (64 - self.shift), np.uint64)
        length_bits = np.uint64(1) << np.repeat(lengths - 1, lengths - 1).astype(
            np.uint64
        )
        np.bitwise_or.at(
            self.pair_lengths,
            self._pair_slots(self.words)[spread(starts, lengths - 1)],
            length_bits,
        )
        self.single_words = self.words[starts[lengths == 1]]
        cum_repeats, self.most_repeats = _cumulative_repeat_counts(
            self.words
        ), np.zeros(PIECE_WORDS + 1, int)
        np.maximum.at(
            self.most_repeats,
            lengths,
            cum_repeats[starts + lengths - 1] - cum_repeats[starts],
        )

    def _pair_slots(self, words: np.ndarray) -> np.ndarray:
        return ((words[:-1] * GOLDEN_GAMMA + words[1:]) >> self.shift).astype(np.int64)

    def _windows_to_embed(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of all piece-sized windows, pruning those that provably cannot match.

        An edit changes at most two of a window's bigrams. The window at the start of a match therefore contains most
        bigrams of a piece of that length, and not many more repeated-word bigrams than the piece does.
        """
        masks = self.pair_lengths[self._pair_slots(words)]
        hit_positions = np.flatnonzero(masks)
        masks = masks[hit_positions]
        cum_repeats = _cumulative_repeat_counts(words)
        starts = []
        for length in self.lengths:
            if length == 1:
                starts.append(np.flatnonzero(np.isin(words, self.single_words)))
                continue
            min_bigrams = length - 1 - 2 * self._edits(length)
            bigram_positions = hit_positions[masks & np.uint64(1 << (length - 1)) != 0]
            min_starts = np.maximum(bigram_positions[min_bigrams - 1 :] + 2 - length, 0)
            max_starts = bigram_positions[: len(min_starts)]
            min_starts, max_starts = (
                min_starts[min_starts <= max_starts],
                max_starts[min_starts <= max_starts],
            )
            min_starts[1:] = np.maximum(min_starts[1:], max_starts[:-1] + 1)
            candidate_starts = spread(min_starts, max_starts + 1 - min_starts)
            repeat_counts = (
                cum_repeats.take(candidate_starts + length - 1, mode="clip")
                - cum_repeats[candidate_starts]
            )
            starts.append(
                candidate_starts[
                    repeat_counts <= self.most_repeats[length] + 2 * self._edits(length)
                ]
            )
        return np.concatenate([hit_positions[:0], *starts]), np.repeat(
            np.array(self.lengths, int), list(map(len, starts))
        )

    def _collisions(
        self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield window starts and the pieces they share an LSH key with. Each batch is deduplicated before embedding."""
        for batch in batch_slices(
            np.full(len(starts), self.repetitions), 16 * _WALKS_PER_BATCH
        ):
            windows = _extract_windows(words, starts[batch], lengths[batch])
            window_ids = windows @ (
                mix64(np.arange(windows.shape[1])) | np.uint64(1)
            ) + mix64(lengths[batch])
            _, unique_idx, inverse_idx = np.unique(
                window_ids, return_index=True, return_inverse=True
            )
            keys = _compute_lsh_keys(
                windows[unique_idx], lengths[batch][unique_idx], range(self.repetitions)
            ).ravel()
            probe_idx, entry_idx = _find_equal_pairs(keys, self.keys)
            window_ids, pieces = divmod(
                np.unique(probe_idx // self.repetitions << 32 | self.pieces[entry_idx]),
                2**32,
            )
            window_idx, pair_idx = _find_equal_pairs(inverse_idx, window_ids)
            yield starts[batch][window_idx], pieces[pair_idx]

    def _calibrate(
        self, starts: np.ndarray, lengths: np.ndarray, recall: float
    ) -> tuple[int, float]:
        """Add repetitions until pieces collide with their maximally edited copies at the target `recall`."""
        if not len(starts):
            return 1, 1.0
        rng, trials = np.random.default_rng(0), []
        for length, pattern in product(self.lengths, _EDIT_PATTERNS):
            pieces = self.words[
                rng.choice(starts[lengths == length], (_NUM_TRIALS, 1))
                + np.arange(length)
            ]
            windows = [
                pieces,
                *_simulate_edited_windows(rng, pieces, self._edits(length), *pattern),
            ]
            trials.append(
                np.pad(windows, ((0, 0), (0, 0), (0, PIECE_WORDS + 1 - length)))
            )
        windows, trial_lengths = np.concatenate(trials, axis=1), np.repeat(
            self.lengths, len(_EDIT_PATTERNS) * _NUM_TRIALS
        )
        missed = np.arange(len(trial_lengths))
        for repetitions in range(32, _MAX_REPETITIONS + 1, 32):
            # Most trials collide early, so evaluating a few repetitions at a time avoids most of the walks.
            for first_rep in range(repetitions - 32, repetitions, 4):
                original_keys, *edited_keys = (
                    _compute_lsh_keys(
                        rows, trial_lengths[missed], range(first_rep, first_rep + 4)
                    )
                    for rows in windows[:, missed]
                )
                missed = missed[
                    (original_keys != np.stack(edited_keys)).all(axis=(0, 2))
                ]
            measured_recall = (
                _NUM_TRIALS - int(np.bincount(missed // _NUM_TRIALS).max(initial=0))
            ) / _NUM_TRIALS
            if measured_recall >= recall:
                return repetitions, measured_recall
        raise ValueError(
            f"{_MAX_REPETITIONS} repetitions reach a recall of {measured_recall}, not {recall}."
        )


def substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`.

    Uses Myers' bit-vector algorithm (1999). `vp`/`vn` and `hp`/`hn` are the positive and negative vertical and
    horizontal deltas, and `d0` marks zero diagonal deltas.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    vp = all_ones = (1 << len(pattern)) - 1
    vn, last_bit = 0, len(pattern) - 1
    min_distance = distance = len(pattern)
    for symbol in text:
        eq = symbol_masks.get(symbol, 0)
        d0 = (((eq & vp) + vp) ^ vp | eq | vn) & all_ones
        hp, hn = vn | all_ones ^ (d0 | vp), d0 & vp
        distance += (hp >> last_bit) - (hn >> last_bit)
        min_distance = min(min_distance, distance)
        vp = (hn << 1 | ~(d0 | hp << 1)) & all_ones
        vn = d0 & hp << 1
    return min_distance


def _simulate_edited_windows(
    rng: np.random.Generator,
    pieces: np.ndarray,
    num_edits: int,
    contiguous: bool,
    edit_types: Sequence[int],
) -> list[np.ndarray]:
    """Randomly edit equal-length pieces, pad them with random words, and return the start- and end-aligned windows."""
    num_pieces, length = pieces.shape
    if contiguous:
        positions = rng.integers(
            length - num_edits + 1, size=(num_pieces, 1)
        ) + np.arange(num_edits)
    else:
        positions = rng.random(pieces.shape).argsort(axis=1)[:, :num_edits]
    edit_ops = np.full((num_pieces, length + 2 * num_edits), _REPLACE)
    edit_ops[:, num_edits : num_edits + length] = -1
    np.put_along_axis(
        edit_ops, num_edits + positions, rng.choice(edit_types, positions.shape), axis=1
    )
    random_words = rng.integers(2**64, size=edit_ops.shape, dtype=np.uint64)
    substituted = np.where(
        edit_ops == _REPLACE,
        random_words,
        np.pad(pieces, ((0, 0), (num_edits, num_edits))),
    )
    keep_mask = np.stack([edit_ops == _INSERT, edit_ops != _DELETE], axis=2)
    words = np.stack([random_words, substituted], axis=2)[keep_mask]
    bounds = sizes_to_offsets(keep_mask.sum(axis=(1, 2)))
    return [
        words[starts[:, None] + np.arange(length)]
        for starts in (bounds[:-1] + num_edits, bounds[1:] - num_edits - length)
    ]


def _cumulative_repeat_counts(words: np.ndarray) -> np.ndarray:
    return sizes_to_offsets(words[1:] == words[:-1])


def _extract_windows(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return one row per window, zero-padded past the window's length or the end of `words`."""
    positions = np.arange(PIECE_WORDS + 1)
    in_bounds = positions < np.minimum(lengths, len(words) - starts)[:, None]
    windows = np.zeros(in_bounds.shape, np.uint64)
    windows[in_bounds] = words[(starts[:, None] + positions)[in_bounds]]
    return windows


def _compute_lsh_keys(
    windows: np.ndarray, lengths: np.ndarray, repetitions: range
) -> np.ndarray:
    """Return one key per window and repetition: a hash of the sampled positions of that repetition's embedding."""
    batches = batch_slices(np.full(len(windows), len(repetitions)), _WALKS_PER_BATCH)
    seeds = mix64(np.array(repetitions))
    order = np.argsort(-lengths, kind="stable")
    keys = np.empty((len(windows), len(seeds)), np.uint64)
    for rows in (order[batch] for batch in batches):
        keys[rows] = _embed_windows(windows[rows], lengths[rows], seeds)
    return keys


def _embed_windows(
    windows: np.ndarray, lengths: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Run one CGK walk per window and seed, and hash its sampled positions. Windows must be sorted longest first.

    A walk advances every other step on average, so 2n steps cover n words.
    """
    unique_lengths, length_idx = np.unique(lengths, return_inverse=True)
    sample_hashes = mix64(
        mix64(unique_lengths)[:, None, None]
        + seeds[:, None]
        + np.arange(_SAMPLED_POSITIONS, dtype=np.uint64)
    )
    # Stratified sampling: take one position from each equal part of the output, so samples rarely hit the same word.
    sampled_steps = (
        (np.arange(_SAMPLED_POSITIONS) + sample_hashes / 2.0**64)
        * 2
        * unique_lengths[:, None, None]
        / _SAMPLED_POSITIONS
    )[length_idx]
    row_offsets = (np.arange(len(windows)) * windows.shape[1])[:, None]
    walks = np.zeros((2 * lengths[0] + 1, len(windows), len(seeds)), np.uint8)
    multipliers = mix64(
        np.arange(len(walks), dtype=np.uint64)[:, None] * GOLDEN_GAMMA + seeds
    ) | np.uint64(1)
    for step, num_active in enumerate(
        np.searchsorted(-2 * lengths, -np.arange(len(walks) - 1)).tolist()
    ):
        positions = walks[step, :num_active]
        advances = (
            windows.take(row_offsets[:num_active] + positions) * multipliers[step]
        ).view(np.int64) < 0
        np.add(positions, advances, out=walks[step + 1, :num_active])
    keys = mix64(lengths)[:, None] + seeds
    for positions in np.take_along_axis(
        walks, sampled_steps.astype(int).transpose(2, 0, 1), axis=0
    ):
        keys = mix64(keys + windows.take(row_offsets + positions))
    return keys


def _find_equal_pairs(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs i and j where `values[i] == sorted_values[j]`."""
    first_idx = np.searchsorted(sorted_values, values)
    hits = np.flatnonzero(first_idx < len(sorted_values))
    hits = hits[sorted_values[first_idx[hits]] == values[hits]]
    counts = np.searchsorted(sorted_values, values[hits], "right") - first_idx[hits]
    return np.repeat(hits, counts), spread(first_idx[hits], counts)


def _merge_ranges(starts: list[int], length: int, margin: int) -> Iterator[slice]:
    """Merge the ranges of `length` at the sorted `starts`, after extending each by `margin` on both sides."""
    merged_start = starts[0]
    for start, next_start in zip(starts, [*starts[1:], None]):
        if next_start is None or next_start > start + length + 2 * margin:
            yield slice(max(merged_start - margin, 0), max(start + length + margin, 0))
            merged_start = next_start
