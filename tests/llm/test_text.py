"""Tests for tokenization, token hashing and the underlying array helpers."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from leasetrail.llm.arrays import HashIndex, mix64, batch_slices
from leasetrail.llm.text import (
    map_text_chunks,
    tokenize_alphanumeric,
    tokenize_whitespace_lower,
)


@given(st.lists(st.text("aAbB\x00é😀  \t\n\x0b", max_size=40), max_size=6))
@settings(deadline=None, database=None)
def test_hashes_are_equal_iff_tokens_are_equal(texts):
    expected = [re.findall(rb"[^ \t-\r]+", text.encode().lower()) for text in texts]
    tokens = tokenize_whitespace_lower(pa.array(texts, pa.string()))
    assert np.diff(tokens.bounds).tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), tokens.hashes().tolist()))
    assert (
        len(pairs) == len(dict(pairs)) == len({token_hash for _, token_hash in pairs})
    )


def test_long_token_hash_covers_all_bytes_and_is_order_sensitive():
    block_a, block_b = "abcdefgh", "ijklmnop"
    texts = [
        block_a * 2 + block_b,
        block_a + block_b + block_a,
        block_a * 50 + "x",
        block_a * 50 + "y",
    ]
    assert len(set(tokenize_whitespace_lower(pa.array(texts)).hashes())) == 4


def test_alphanumeric_tokenizer_ignores_unicode_case_and_punctuation():
    raw_hashes, normalized_hashes = (
        tokenize_alphanumeric(pa.array([text])).hashes().tolist()
        for text in ("«ÉTÉ»—Über,so!!", "été über so")
    )
    assert raw_hashes == normalized_hashes


def test_hash_index_finds_only_indexed_hashes():
    hashes = mix64(np.arange(5000))
    assert HashIndex(hashes[:3000]).find(hashes).tolist() == [
        *range(3000),
        *[-1] * 2000,
    ]
    assert HashIndex(hashes[:0]).find(hashes[:2]).tolist() == [-1, -1]


def test_batch_slices_cover_input_without_overlap():
    assert list(batch_slices(np.array([3, 3, 20, 1, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert list(batch_slices(np.array([], int), 5)) == []


def test_map_text_chunks_replaces_nulls_and_invalid_utf8(spark):
    # Deliberately invalid UTF-8.
    df = spark.sql("SELECT explode(array(CAST(X'61FF' AS string), NULL)) AS text")
    identity_col = map_text_chunks(
        col("text"), lambda texts: pa.array(texts.to_pylist()), "string", chunk_bytes=1
    )
    assert [row[0] for row in df.select(identity_col).collect()] == ["a�", ""]
