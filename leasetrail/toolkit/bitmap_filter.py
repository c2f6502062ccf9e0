"""Vectorized evaluation of many filters over one bounded table, using bitmaps that pack 64 rows per machine word.

A filter is a row with `<column>_min` and `<column>_max` for each numeric column, and `<column>_choices` for each text
column. A null bound or list imposes no constraint, and a null value fails any constraint on its column.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILTER_BATCH_SIZE = 2048
_ALL_ROWS_MASK = ~np.uint64(0)


def count_and_find_first_matches(
    rows: pa.Table,
    filters: pa.Table,
    numeric_cols: Sequence[str],
    text_cols: Sequence[str],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each filter's number of matching rows and the index of its first match, or 0 if there is none."""
    counts, first_indices = np.zeros((2, len(filters)), np.int64)
    for start in range(0, len(filters), _FILTER_BATCH_SIZE):
        batch_slice = slice(start, start + _FILTER_BATCH_SIZE)
        batch = filters[batch_slice]
        matches = np.tile(_build_bitmaps(np.zeros(len(rows), int), 1), (len(batch), 1))
        for column in numeric_cols:
            for suffix, sign in (("max", 1), ("min", -1)):
                bounds = sign * batch[f"{column}_{suffix}"].to_numpy()
                matches[~np.isnan(bounds)] &= _upper_bound_bitmaps(
                    sign * rows[column].to_numpy(), bounds[~np.isnan(bounds)]
                )
        for column in text_cols:
            matches &= _membership_bitmaps(
                rows[column].combine_chunks(),
                batch[f"{column}_choices"].combine_chunks(),
            )
        counts[batch_slice] = np.bitwise_count(matches).sum(axis=1)
        word_idx = (matches != 0).argmax(axis=1)
        bits = matches[np.arange(len(batch)), word_idx]
        first_indices[batch_slice] = np.where(
            bits != 0,
            64 * word_idx + np.bitwise_count(~bits & (bits - np.uint64(1))),
            0,
        )
    return counts, first_indices


def _build_bitmaps(group_ids: np.ndarray, num_groups: int) -> np.ndarray:
    """Build one bitmap per group, marking the rows that belong to it."""
    bitmaps = np.zeros((num_groups, -(-len(group_ids) // 64)), np.uint64)
    row_idx = np.arange(len(group_ids))
    np.add.at(
        bitmaps.ravel(),
        group_ids * bitmaps.shape[1] + (row_idx >> 6),
        (1 << (row_idx & 63)).view(np.uint64),
    )
    return bitmaps


def _upper_bound_bitmaps(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build one bitmap per bound, marking the rows whose value is at most that bound.

    Each row is assigned to the smallest bound it satisfies, and a cumulative OR propagates it to all larger bounds.
    """
    distinct, inverse = np.unique(bounds, return_inverse=True)
    return np.bitwise_or.accumulate(
        _build_bitmaps(np.searchsorted(distinct, values), len(distinct) + 1)
    )[inverse]


def _membership_bitmaps(values: pa.Array, choices: pa.ListArray) -> np.ndarray:
    distinct = values.drop_null().unique()
    # Reserve two extra groups: one for null values and one for choices that match no row.
    bitmaps = _build_bitmaps(
        pc.index_in(values, distinct).fill_null(len(distinct)).to_numpy().astype(int),
        len(distinct) + 2,
    )
    choice_ids = (
        pc.index_in(choices.flatten(), distinct).fill_null(len(distinct) + 1).to_numpy()
    )
    lengths = choices.value_lengths().fill_null(0).to_numpy()
    offsets = np.cumsum(lengths) - lengths
    matches = np.zeros((len(choices), bitmaps.shape[1]), np.uint64)
    for i in range(lengths.max()):
        matches[lengths > i] |= bitmaps[choice_ids[offsets[lengths > i] + i]]
    matches[choices.is_null().to_numpy(zero_copy_only=False)] = _ALL_ROWS_MASK
    return matches
