"""Tests of substring deduplication against brute-force n-gram counting. All texts are synthetic."""

import re
from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest

from leasetrail.llm import recurrence
from leasetrail.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    get_executed_plan,
    random_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_dicts


def brute_force_substring_dedup(ids, texts, window: int) -> list[dict]:
    words_by_doc = [
        list(re.finditer(r"([^ \t-\r]+)[ \t-\r]*", text or "")) for text in texts
    ]
    ngrams_by_doc = [
        list(zip(*([word[1] for word in words[shift:]] for shift in range(window))))
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    rows = []
    for doc_id, text, words, ngrams in zip(ids, texts, words_by_doc, ngrams_by_doc):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        spans = [
            list(positions)
            for is_removed, positions in groupby(
                range(len(words)), removed.__contains__
            )
            if is_removed
        ]
        repeats = [
            {
                "start": words[s[0]].start(),
                "end": words[s[-1]].end(1),
                "first_word": s[0],
                "n_words": len(s),
            }
            for s in spans
        ]
        leading_whitespace = text[: words[0].start()] if words else text or ""
        deduped_text = leading_whitespace + "".join(
            word[0] for i, word in enumerate(words) if i not in removed
        )
        rows.append(
            {
                "doc_id": doc_id,
                "n_words": len(words),
                "repeats": repeats,
                "kept": deduped_text,
            }
        )
    return rows


@pytest.mark.parametrize(
    "window, partitions", [(1, 3), (2, 3), (7, 1), (8, 5), (35, 7)]
)
def test_duplicate_substrings_match_brute_force(spark, window, partitions):
    rng = Random(window)
    passages = [random_words(rng, 2 * window + 3) + ["Üé😀"] for _ in range(40)]
    texts = []
    for _ in range(120):
        words = random_words(rng, rng.randrange(window + 2), 10**6)
        for passage in rng.choices(passages, k=rng.randrange(3)):
            start = rng.randrange(window)
            words += passage[
                start : start + window + rng.randint(-1, window)
            ] + random_words(rng, rng.randrange(3))
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)
        )
    texts += [" ".join(random_words(rng, 60, 2)) for _ in range(5)]
    expected = brute_force_substring_dedup(range(len(texts)), texts, window)
    assert sum(bool(row["repeats"]) and bool(row["kept"]) for row in expected) > 20
    assert_same_rows(
        collect_dicts(
            remove_duplicate_substrings(
                corpus(spark, texts).repartition(partitions), window
            )
        ),
        expected,
    )


def test_detects_window_length_duplicates_at_any_offset_and_ignores_shorter_ones(spark):
    rng, texts = Random(1), []
    for length in (9, 8):
        for offsets in np.ndindex(6, 6):
            passage = random_words(rng, length, 10**9)
            texts += [
                " ".join(
                    random_words(rng, offset, 10**9)
                    + passage
                    + random_words(rng, offset % 2, 10**9)
                )
                for offset in offsets
            ]
    rows = (
        remove_duplicate_substrings(corpus(spark, texts).repartition(4), 9)
        .sort("doc_id")
        .collect()
    )
    assert [sum(repeat.n_words for repeat in row.repeats) for row in rows] == [
        9
    ] * 72 + [0] * 72


def test_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b c d",
        "A b c",
        "x y z",
        " x y z w ",
        "q r s",
        "q r s",
        "x y z",
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, 50, None, None, None, None, 51]
    deduped_df = remove_duplicate_substrings(
        with_clashing_columns(corpus(spark, texts, ids)), 3
    )
    assert_same_rows(
        collect_dicts(deduped_df), brute_force_substring_dedup(ids, texts, 3)
    )
    assert "Broadcast" not in get_executed_plan(deduped_df)
    assert remove_duplicate_substrings(corpus(spark, [])).collect() == []
    with pytest.raises(ValueError):
        remove_duplicate_substrings(corpus(spark, []), 0)


def test_frequent_passage_does_not_skew_buckets():
    occurrences = np.zeros(8000, recurrence.OCCURRENCE_DTYPE)
    occurrences["doc"], hashes = range(len(occurrences)), np.ones(
        len(occurrences), np.uint64
    )
    partitioned = recurrence._partition_hashes(
        recurrence.HashedChunk(
            hashes, hashes, np.arange(len(occurrences)), occurrences
        ),
        buckets=8,
    ).to_pydict()
    assert (len(b"".join(partitioned["prints"])), b"".join(partitioned["asking"])) == (
        8,
        b"",
    )
    assert all(
        900 < len(payload) / occurrences.itemsize < 1100
        for payload in partitioned["answered"]
    )
