"""Tests that candidate generation and filtering in the Jaccard similarity join miss no similar pairs."""

import re
from fractions import Fraction
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import asc_nulls_last, explode

from leasetrail.llm import jaccard_join
from leasetrail.llm.frames import BROADCAST_ROWS_SETTING
from leasetrail.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_components,
)
from leasetrail.llm.shingles import ShingleSets, JaccardBounds
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    apply_random_edits,
    min_reachable_nodes,
    random_words,
    with_clashing_columns,
)


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def brute_force_jaccard_join(
    sets: list[frozenset], threshold: float
) -> list[tuple[int, int]]:
    min_similarity = Fraction(str(threshold))
    pairs = combinations([n for n in range(len(sets)) if sets[n]], 2)
    return [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= min_similarity * len(sets[a] | sets[b])
    ]


def make_near_duplicate_texts(seed: int) -> list[str]:
    """Generate shuffled texts with similarities above and below the tested thresholds.

    Includes edited variants, a large cluster, a chain of sliding windows, growing prefixes and shared boilerplate.
    """
    rng = Random(seed)
    texts, boilerplate, chain, base = (
        [],
        random_words(rng, 40),
        random_words(rng, 200),
        random_words(rng, 130),
    )
    for length in (4, 12, 33, 66, 130, 258, 600):
        original = random_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(length // 25 + 2))
            for _ in range(8)
        ]
    texts += [apply_random_edits(rng, base, rng.randrange(5)) for _ in range(90)]
    texts += [chain[start : start + 70] for start in range(0, 130, 3)] + [
        chain[:end] for end in range(1, 40)
    ]
    texts += [boilerplate + random_words(rng, rng.randrange(1, 30)) for _ in range(40)]
    return [" ".join(words) for words in rng.sample(texts, len(texts))]


@pytest.mark.parametrize("width, threshold", [(1, 0.5), (3, 0.9), (5, 0.8), (2, 1.0)])
def test_similar_sets_meet_min_shared_keys(width, threshold):
    texts = make_near_duplicate_texts(width)
    jaccard_bounds = JaccardBounds(threshold)
    sets = ShingleSets.of_texts(pa.array(texts), width)
    keys, offsets = jaccard_bounds.keys(sets)
    key_sets = [set(keys[a:b]) for a, b in zip(offsets, offsets[1:])]
    min_shared = jaccard_bounds.min_shared_keys(sets.sizes)
    assert list(map(len, key_sets)) == jaccard_bounds.key_counts(sets.sizes).tolist()
    similar_pairs = brute_force_jaccard_join(
        [shingles(text, width) for text in texts], threshold
    )
    assert similar_pairs and all(
        len(key_sets[a] & key_sets[b]) >= max(min_shared[a], min_shared[b])
        for a, b in similar_pairs
    )


@pytest.mark.parametrize(
    "width, threshold, block, broadcast_rows",
    [(3, 0.9, 5000, "0"), (5, 0.8, 2**20, "1000")],
)
def test_components_match_brute_force(
    spark, configured, width, threshold, block, broadcast_rows
):
    texts = [
        *make_near_duplicate_texts(7),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "WORD\x0b",
        "la la la la la",
        "É",
        "é",
    ]
    sets = [shingles(text, width) for text in texts]
    component_ids = min_reachable_nodes(
        range(len(texts)), brute_force_jaccard_join(sets, threshold)
    )
    with configured({BROADCAST_ROWS_SETTING: broadcast_rows}):
        result = find_similarity_components(
            with_clashing_columns(corpus(spark, texts)), width, threshold, block
        ).collect()
    assert sorted(result) == [
        (n, len(sets[n]), component_ids[n]) for n in range(len(texts))
    ]


def test_returns_each_similar_pair_of_distinct_sets_once(spark):
    texts = make_near_duplicate_texts(8)
    sets = [shingles(text, 3) for text in texts]
    pairs, members = find_similar_pairs(
        corpus(spark, texts), 3, 0.9, block_shingles=10_000
    )
    sets_by_id = {bytes(row.set_id): sets[row.doc_id] for row in members.collect()}
    actual = {
        frozenset([sets_by_id[bytes(a)], sets_by_id[bytes(b)]]): jaccard
        for a, b, jaccard in pairs.collect()
    }
    expected = {
        (sets[a], sets[b])
        for a, b in brute_force_jaccard_join(sets, 0.9)
        if sets[a] != sets[b]
    }
    assert actual == {frozenset([a, b]): len(a & b) / len(a | b) for a, b in expected}
    assert pairs.count() == len(actual)


def test_keeps_one_row_per_component_with_duplicate_or_null_ids(spark):
    a, b, c, d = (" ".join(random_words(Random(seed), 100)) for seed in range(4))
    rows = [
        (5, a),
        (2, a + " more"),
        (None, a),
        (3, b),
        (3, b),
        (3, c),
        (9, c + " more"),
    ]
    rows += [(None, d), (7, None), (8, "")]
    docs = with_clashing_columns(
        corpus(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (2, a + " more"),
        *sorted([(3, b), (3, c)]),
        (7, None),
        (8, ""),
        (None, d),
    ]
    assert (
        deduplicated_df.select("doc_id", "text")
        .sort(asc_nulls_last("doc_id"), "text")
        .collect()
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similarity_components(corpus(spark, [])).isEmpty()


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = Random(4)
    original_compare = jaccard_join._compare
    comparison_counts = []

    def spy_compare(blocks, against, *args, **kwargs):
        comparison_counts.append(blocks.select(explode(against)).count())
        return original_compare(blocks, against, *args, **kwargs)

    template = random_words(rng, 180)
    pages = [template + random_words(rng, 15, 10**9) for _ in range(600)]
    texts = [" ".join(words) for page in pages for words in (page, [*page, "more"])]
    monkeypatch.setattr(jaccard_join, "_compare", spy_compare)
    result = find_similarity_components(
        corpus(spark, texts), 3, 0.9, block_shingles=20_000
    ).collect()
    assert all(row.component_id == row.doc_id - row.doc_id % 2 for row in result)
    assert len(comparison_counts) == 2 and sum(comparison_counts) < 4 * len(texts)
