"""Find words at edit distance 1 from a query, using dynamic programming over a sorted word list.

The edit-distance matrix has one row per character of the candidate word. Rows for the longest common prefix (LCP) with
the previous word are reused. Once every cell in a row exceeds distance 1, no word with that prefix can match, so the
whole range is pruned. Only a three-cell band around the diagonal is computed, as no other cell can be within 1 edit.

The scan is vectorized across queries: each step advances every query by one row in a few array operations.
"""

from collections.abc import Sequence

import numpy as np

from leasetrail.llm.arrays import sizes_to_offsets, segment_ids, segment_positions

_DISTANCE_CAP = 2
_NEW_LIST = -1


class SortedWordLists:
    """Concatenated lists of distinct, non-empty words, each sorted by code point.

    `is_list_start` flags the first word of each list.
    """

    def __init__(self, words: Sequence[str], is_list_start: np.ndarray):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = sizes_to_offsets(self.lengths)[:-1]
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.lcp = np.append(
            np.where(is_list_start, _NEW_LIST, self._shared_with_previous()), _NEW_LIST
        )
        self.next_lower = self._next_lower()

    def one_edit_from(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Find the words in each query's list that are at edit distance exactly 1 from it.

        Return the query indices, the matching word indices and the number of matrix rows computed.
        """
        row_offsets = sizes_to_offsets(self.lengths[queries] + 3)
        rows = np.empty((3, row_offsets[-1]), np.int8)
        base = row_offsets[:-1]
        rows[:, base] = [[_DISTANCE_CAP], [0], [1]]
        list_starts = np.flatnonzero(self.lcp == _NEW_LIST)
        word_ids, depth = list_starts[
            np.searchsorted(list_starts, queries, "right") - 1
        ], np.zeros_like(queries)
        matches = [np.zeros((2, 0), np.int64)]
        rows_computed = 0
        while len(queries):
            depth, rows_computed = depth + 1, rows_computed + len(queries)
            row = rows[:, base + depth] = self._next_row(
                rows[:, base + depth - 1], queries, word_ids, depth
            )
            is_pruned = row.min(axis=0) == _DISTANCE_CAP
            is_word_end = depth == self.lengths[word_ids]

            final_cell = self.lengths[queries] - depth + 1
            completed = np.flatnonzero(
                is_word_end & (final_cell >= 0) & (final_cell <= 2)
            )
            matched = completed[row[final_cell[completed], completed] == 1]
            matches.append(np.stack([queries[matched], word_ids[matched]]))

            word_ids = word_ids + (is_pruned | is_word_end)
            skipping = np.flatnonzero(is_pruned)
            while len(
                skipping := skipping[self.lcp[word_ids[skipping]] >= depth[skipping]]
            ):
                word_ids[skipping] = self.next_lower[word_ids[skipping]]
            depth = np.where(is_pruned | is_word_end, self.lcp[word_ids], depth)
            queries, base, word_ids, depth = (
                values[depth != _NEW_LIST]
                for values in (queries, base, word_ids, depth)
            )
        return *np.concatenate(matches, axis=1), rows_computed

    def _next_row(
        self,
        prev_row: np.ndarray,
        queries: np.ndarray,
        word_ids: np.ndarray,
        depth: np.ndarray,
    ) -> np.ndarray:
        """Compute the next row of the banded edit-distance matrix.

        The cells compare the word prefix of length `depth` with the query prefixes of length `depth - 1`, `depth` and
        `depth + 1`.
        """
        char = self.letters[self.starts[word_ids] + depth - 1]
        row = np.empty_like(prev_row)
        diagonal = self.starts[queries] + depth - 1
        remaining_chars = self.lengths[queries] - depth
        for cell, shift in enumerate((-1, 0, 1)):
            distance = prev_row[cell] + (
                self.letters.take(diagonal + shift, mode="clip") != char
            )
            if shift < 1:
                distance = np.minimum(distance, prev_row[cell + 1] + 1)
            if shift > -1:
                distance = np.minimum(distance, row[cell - 1] + 1)
            row[cell] = np.where(
                shift <= remaining_chars,
                np.minimum(distance, _DISTANCE_CAP),
                _DISTANCE_CAP,
            )
        return row

    def _shared_with_previous(self) -> np.ndarray:
        lcp = np.minimum(self.lengths, np.roll(self.lengths, 1))
        word_ids = segment_ids(sizes_to_offsets(lcp))
        positions = segment_positions(sizes_to_offsets(lcp))
        is_mismatch = (
            self.letters[self.starts[word_ids] + positions]
            != self.letters[self.starts[word_ids - 1] + positions]
        )
        np.minimum.at(lcp, word_ids[is_mismatch], positions[is_mismatch])
        return lcp

    def _next_lower(self) -> np.ndarray:
        """Return, per word, the index of the next word with a smaller LCP, which ends the range sharing its prefix."""
        next_ids = np.arange(1, len(self.lcp) + 1)
        pending = np.flatnonzero(self.lcp > 0)
        while len(pending := pending[self.lcp[next_ids[pending]] >= self.lcp[pending]]):
            next_ids[pending] = next_ids[next_ids[pending]]
        return next_ids
