"""Bitsets that pack closely spaced integers, such as the runs or days a listing was seen, into 64-bit words."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    expr,
    getbit,
    length,
    sequence,
    shiftleft,
    shiftright,
    substring_index,
    transform,
)

_WORD_SHIFT = 6
_WORD_BITS = 1 << _WORD_SHIFT


def pack_bitset(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Pack each key's distinct integers into rows of `word` and `bits`, using a fixed-width hash aggregation."""
    bit_mask = expr(f"shiftleft(1L, pmod({value_col}, {_WORD_BITS}))")
    return df.groupBy(*keys, word_index(col(value_col)).alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )


def word_index(value: Column) -> Column:
    return shiftright(value, _WORD_SHIFT)


def unpack_word(word: Column, bits: Column) -> Column:
    """Return the integers encoded in one word as an ascending array."""
    binary_str = F.bin(bits)
    lowest_bit = length(substring_index(binary_str, "1", -1))
    highest_bit = length(binary_str) - 1
    offsets = F.filter(
        sequence(lowest_bit, highest_bit), lambda offset: getbit(bits, offset) == 1
    )
    return transform(offsets, lambda offset: shiftleft(word, _WORD_SHIFT) + offset)
