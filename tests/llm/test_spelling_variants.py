"""Tests of spelling variant grouping against a brute-force pairwise comparison. All words are synthetic."""

from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leasetrail.llm.sorted_scan import SortedWordLists
from leasetrail.llm.spelling_variants import (
    _build_candidate_lists,
    count_words,
    group_spelling_variants,
    extract_words,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, with_clashing_columns
from tests.support import assert_same_rows, make_df, collect_dicts


def is_within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def brute_force_variants(counts: dict[str, int]) -> list[dict]:
    neighbours = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(others, key=lambda o: (-counts[o], o))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: other
        for word, other in top_neighbour.items()
        if counts[other] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        dict(
            word=w,
            form=forms.get(w),
            root=find_root(w),
            n=n,
            n_near=len(neighbours[w]),
            form_n=counts.get(forms.get(w)),
        )
        for w, n in counts.items()
    ]


@given(
    st.lists(
        st.sets(st.text("abé😀", min_size=1, max_size=6), min_size=1, max_size=40),
        min_size=1,
        max_size=3,
    )
)
@settings(deadline=None, database=None)
def test_scan_finds_exactly_the_one_edit_pairs_within_each_list(word_lists):
    list_ids, words = zip(
        *(
            (list_id, word)
            for list_id, word_set in enumerate(word_lists)
            for word in sorted(word_set)
        )
    )
    queries, matches, _ = SortedWordLists(
        words, np.diff(list_ids, prepend=-1) > 0
    ).one_edit_from(np.arange(len(words)))
    pairs = product(range(len(words)), repeat=2)
    expected = [
        (a, b)
        for a, b in pairs
        if list_ids[a] == list_ids[b] and is_within_one_edit(words[a], words[b])
    ]
    assert sorted(zip(queries, matches)) == expected


def test_scan_reuses_dp_rows_and_prunes_ranges():
    words = ["sharedstem" + "".join(letters) for letters in product("abcdef", repeat=6)]
    _, matches, rows_computed = SortedWordLists(
        words, np.arange(len(words)) == 0
    ).one_edit_from(np.array([12_345]))
    assert len(matches) == 30 and rows_computed < len(words) / 30


@pytest.mark.parametrize("max_list_words", [10_000, 12])
def test_groups_match_brute_force(spark, max_list_words):
    rng = Random(2)
    prefixes = ["", "", "sharedstem", "with space "]
    words = {
        rng.choice(prefixes) + "".join(rng.choices("abÉ", k=rng.randint(1, 7)))
        for _ in range(900)
    }
    counts = {word: 2 ** rng.randrange(12) for word in sorted(words)}
    expected = brute_force_variants(counts)
    assert sum(row["root"] not in (row["word"], row["form"]) for row in expected) > 50
    vocabulary = make_df(spark, word=counts, n=counts.values())
    assert_same_rows(
        collect_dicts(
            group_spelling_variants(vocabulary, max_list_words=max_list_words)
        ),
        expected,
    )


def test_resolves_long_variant_chain_to_root(spark):
    counts = {"a" * (5 + step): 2**step for step in range(12)}
    rows = group_spelling_variants(
        make_df(spark, word=counts, n=counts.values())
    ).collect()
    assert {row.root for row in rows} == {"a" * 16}


def test_shared_prefix_does_not_skew_candidate_lists(spark):
    words = [
        "sharedstemsharedstem" + "".join(letters)
        for letters in product("abcd", repeat=6)
    ]
    entries, _ = _build_candidate_lists(
        make_df(spark, word=words, n=[1] * len(words)), max_words=300
    )
    assert max(size for _, size in entries.groupBy("list").count().collect()) <= 300


def test_extracts_letter_sequences_and_lowercases_only_ascii(spark):
    rows = extract_words(
        corpus(spark, ["Élan, ÉLAN élan×2 STRAßE—naïve_ΣΑΣ x1y"])
    ).collect()
    assert [row.word for row in rows] == [
        "Élan",
        "Élan",
        "élan×",
        "straße",
        "naïve",
        "x",
        "y",
    ]


def test_handles_edge_case_rows(spark):
    long_word = "z" * 3000
    texts = [
        *EDGE_CASE_TEXTS,
        *["Colour colour color"] * 3,
        *[f"{'z' * 3000} {'z' * 3001}"] * 3,
    ]
    docs = with_clashing_columns(corpus(spark, texts, [None, *[1] * (len(texts) - 1)]))
    expected = brute_force_variants(
        {"colour": 6, "color": 3, long_word: 3, long_word + "z": 3}
    )
    assert_same_rows(
        collect_dicts(group_spelling_variants(count_words(extract_words(docs)))),
        expected,
    )

    vocabulary = make_df(
        spark, word=[None, "", "a", "a", "b", "c", "d"], n=[9, 9, 1, 1, 1, None, 0]
    )
    assert_same_rows(
        collect_dicts(group_spelling_variants(with_clashing_columns(vocabulary))),
        brute_force_variants({"a": 2, "b": 1}),
    )
    assert (
        group_spelling_variants(count_words(extract_words(corpus(spark, [])))).collect()
        == []
    )
    with pytest.raises(ValueError):
        group_spelling_variants(vocabulary, ratio=1)
