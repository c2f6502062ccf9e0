"""Tests that decontamination matches benchmark passages within the edit distance limit, with no false positives."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leasetrail.llm.decontamination import drop_contaminated, find_leaks
from leasetrail.llm.edit_index import EditIndex, substring_edit_distance
from leasetrail.llm.text import tokenize_alphanumeric
from leasetrail.session import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    apply_random_edits,
    random_words,
    with_clashing_columns,
)


def reference_edit_distance(pattern, text) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def search(items: list[list[str]], texts: list[list[str]], ratio: float = 0.2) -> dict:
    item_tokens, text_tokens = (
        tokenize_alphanumeric(pa.array(map(" ".join, rows), pa.string()))
        for rows in (items, texts)
    )
    return EditIndex(item_tokens.hashes(), item_tokens.bounds, ratio, 0.99).search(
        text_tokens.hashes(), text_tokens.bounds
    )


def benchmark(spark, texts, ids=None):
    return corpus(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70),
    st.lists(st.integers(0, 3), max_size=90),
)
@settings(deadline=None, database=None)
def test_bit_vector_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("vocabulary", [30, 5000])
def test_recall_at_max_edit_distance(vocabulary):
    rng = Random(vocabulary)
    items = [
        random_words(rng, rng.choice([8, 14, 30, 64, 65, 200]), vocabulary)
        for _ in range(300)
    ]
    padding = [random_words(rng, rng.choice([0, 30]), vocabulary) for _ in range(301)]
    texts = [
        padding[n] + apply_random_edits(rng, item, len(item) // 5) + padding[n + 1]
        for n, item in enumerate(items)
    ]
    matches = search(items, texts)
    assert sum((n, n) in matches for n in range(300)) >= 0.97 * 300
    for (text_idx, item_idx), edits in list(matches.items())[:60]:
        assert (
            edits
            == reference_edit_distance(items[item_idx], texts[text_idx])
            <= len(items[item_idx]) // 5
        )


@pytest.mark.parametrize("length", [15, 20, 24, 40, 50, 64])
@pytest.mark.parametrize("dropped", [True, False])
def test_recall_with_contiguous_deletion_or_insertion(length, dropped):
    # The benchmark items and their edited copies are synthetic.
    rng, edits = Random(length), length // 5
    items = [random_words(rng, length) for _ in range(500)]
    texts = []
    for item in items:
        edit_pos = rng.randrange(length // 4, length // 2 + 1)
        suffix = (
            item[edit_pos + edits :]
            if dropped
            else random_words(rng, edits) + item[edit_pos:]
        )
        texts.append(
            random_words(rng, 30) + item[:edit_pos] + suffix + random_words(rng, 30)
        )
    matches = search(items, texts)
    assert sum((n, n) in matches for n in range(500)) >= 0.99 * 500


@pytest.mark.parametrize("ratio", [0, 0.25])
def test_finds_all_exact_matches_and_respects_edit_limit(ratio):
    rng = Random(2)
    items = [random_words(rng, length, 4) for length in range(1, 13)] + [["la"] * 9]
    texts = [random_words(rng, rng.randrange(40), 4) for _ in range(60)] + [
        ["la"] * 500,
        *items,
    ]
    matches = search(items, texts, ratio)
    distances = {
        (t, i): reference_edit_distance(item, text)
        for t, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    assert {pair for pair, edits in distances.items() if edits == 0} == {
        pair for pair in matches if matches[pair] == 0
    }
    assert all(
        distances[pair] <= edits <= len(items[pair[1]]) * ratio
        for pair, edits in matches.items()
    )


@pytest.mark.parametrize("block_bytes", [800, 10**6])
def test_finds_leaks_in_edge_case_rows_across_block_sizes(spark, block_bytes):
    rng = Random(3)
    item_a = " ".join(random_words(rng, 20))
    item_b = " ".join(random_words(rng, 30))
    items = benchmark(spark, [item_a, item_a, item_b, None, "?!"], [1, 1, None, 3, 4])
    reformatted = item_a.upper().replace(" ", "!!\n")
    long_text = " ".join(
        [*random_words(rng, 50_000), item_b, "and", item_a[item_a.index(" ") :]]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        item_a[:60],
        item_a[60:],
        reformatted,
        reformatted,
        long_text,
    ]
    ids = [*range(len(EDGE_CASE_TEXTS) + 2), None, None, 99]
    docs = with_clashing_columns(corpus(spark, texts, ids))
    result = find_leaks(docs, items, block_bytes=block_bytes).collect()
    leaks = sorted(
        ((row.doc_id, list(map(tuple, row.leaks))) for row in result if row.leaks),
        key=repr,
    )
    assert (len(result), leaks) == (
        len(texts),
        [(99, [(None, 0), (1, 1)]), (None, [(1, 0)]), (None, [(1, 0)])],
    )
    clean_df = drop_contaminated(docs, items, block_bytes=block_bytes)
    assert (clean_df.columns, clean_df.count()) == (docs.columns, len(texts) - 3)


def test_multi_block_benchmark_does_not_materialize_text_column(spark, monkeypatch):
    items = [" ".join(random_words(Random(seed), 20)) for seed in range(12)]
    materialized_columns = []

    def spy_materialize(df):
        materialized_columns.append(df.columns)
        return materialize(df)

    monkeypatch.setattr("leasetrail.llm.decontamination.materialize", spy_materialize)
    clean_df = drop_contaminated(
        corpus(spark, [*items, "clean"]), benchmark(spark, items), block_bytes=1000
    )
    assert len(materialized_columns) >= 3 and not any(
        "text" in columns for columns in materialized_columns
    )
    assert [row.text for row in clean_df.collect()] == ["clean"]


def test_finds_leaks_in_cjk_text_without_spaces(spark):
    item = "一列火车每小时行驶六十公里"
    result = find_leaks(
        corpus(spark, [f"题目说{item}请问多久到达", "今天天气很好"]),
        benchmark(spark, [item]),
    )
    assert [len(row.leaks) for row in sorted(result.collect())] == [1, 0]


def test_empty_tables(spark):
    assert find_leaks(corpus(spark, []), benchmark(spark, ["a b c"])).isEmpty()
    assert find_leaks(
        corpus(spark, ["a b c", None]), benchmark(spark, [])
    ).collect() == [(0, []), (1, [])]
