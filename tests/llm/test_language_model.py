"""Tests HMM forward-backward against brute-force path enumeration, and base scores against unigram counts."""

import math
import re
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest

from leasetrail.llm.hidden_markov import HiddenMarkov
from leasetrail.llm.language_model import score_texts, train_language_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    random_words,
    with_clashing_columns,
)


def tokens(text: str | None) -> list:
    return [*re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()), "end"]


@pytest.mark.parametrize("piece_tokens", [1, 2, 3, 4096])
def test_forward_backward_matches_brute_force(monkeypatch, piece_tokens):
    monkeypatch.setattr("leasetrail.llm.hidden_markov.PIECE_TOKENS", piece_tokens)
    hmm = HiddenMarkov.from_counts(
        np.random.default_rng(0).random((8, 3)) * 9000, np.ones(4)
    )
    sequences = [[2], [0, 3, 3, 1, 2], [1, 0, 1]]
    expected_counts = hmm.no_counts()
    log_likelihoods = []
    for symbols in sequences:
        paths = np.array(list(product(range(3), repeat=len(symbols))))
        path_probs = hmm.start[paths[:, 0]] * hmm.transitions[
            paths[:, :-1], paths[:, 1:]
        ].prod(axis=1)
        path_probs *= hmm.emissions[symbols, paths].prod(axis=1)
        log_likelihoods.append(np.log10(path_probs.sum()))
        for path, posterior in zip(paths, path_probs / path_probs.sum()):
            np.add.at(
                expected_counts,
                ([0, *(1 + path[:-1]), *(4 + np.array(symbols))], [*path, *path]),
                posterior,
            )
    flat_symbols = np.concatenate(sequences)
    bounds = np.array([0, 1, 6, 9])
    counts = hmm.no_counts()
    assert np.allclose(hmm.log10_likelihoods(flat_symbols, bounds), log_likelihoods)
    assert hmm.add_expected_counts(flat_symbols, bounds, counts) == pytest.approx(
        sum(log_likelihoods)
    )
    assert np.allclose(counts, expected_counts)


def test_chunked_training_matches_unchunked_on_long_text(monkeypatch):
    hmm = HiddenMarkov.initial(4, np.ones(9))
    symbols = np.random.default_rng(1).integers(9, size=14_100)
    bounds = np.array([0, 10_000, 14_096, 14_096, 14_100])
    chunked_counts = hmm.no_counts()
    unchunked_counts = hmm.no_counts()
    log_likelihood = hmm.add_expected_counts(symbols, bounds, chunked_counts)
    monkeypatch.setattr("leasetrail.llm.hidden_markov.PIECE_TOKENS", 10**6)
    assert hmm.add_expected_counts(symbols, bounds, unchunked_counts) == pytest.approx(
        log_likelihood
    )
    assert np.allclose(chunked_counts, unchunked_counts, rtol=1e-3) and chunked_counts[
        0
    ].sum() == pytest.approx(3, rel=1e-3)


@pytest.mark.parametrize("lexicon_size", [500, 2**20])
def test_counts_and_base_scores_match_unigram_reference(spark, lexicon_size):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "WORD É é",
        *(" ".join(random_words(rng, 40, 2 + i**2)) for i in range(100)),
    ]
    train_texts = [*texts[:80], texts[20]]
    counts = Counter(token for text in train_texts for token in tokens(text))
    model = train_language_model(
        corpus(spark, train_texts), states=2, passes=1, lexicon_size=lexicon_size
    )
    assert (model.train_tokens, model.vocabulary_size) == (counts.total(), len(counts))
    docs = corpus(spark, [*texts, texts[-1], texts[30]], [*range(len(texts)), None, 30])
    scored = score_texts(with_clashing_columns(docs), model).collect()
    assert len(scored) == len(texts) + 2
    for row in scored:
        token_counts = [
            counts[token]
            for token in tokens(texts[-1 if row.doc_id is None else row.doc_id])
        ]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert (row.n_tokens, row.n_known, row.base_score) == (
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(base_score),
        )
        assert -math.inf < row.score < 0


def test_training_learns_latent_languages(spark):
    rng = Random(2)
    texts = [
        " ".join("ab"[i % 2] + word for word in random_words(rng, 100, 30))
        for i in range(1002)
    ]
    model = train_language_model(corpus(spark, texts[:1000]).repartition(3), states=2)
    assert list(model.log_likelihoods) == sorted(model.log_likelihoods)
    interleaved = " ".join(
        word for pair in zip(texts[-1].split()[:50], texts[-2].split()) for word in pair
    )
    monolingual, mixed = sorted(
        score_texts(corpus(spark, [texts[-1], interleaved]), model).collect()
    )
    assert (
        monolingual.score > monolingual.base_score + 20
        and mixed.score < mixed.base_score
    )


def test_suffix_probability_is_split_by_smoothed_word_count(spark):
    model = train_language_model(
        corpus(spark, ["the " * 100 + "walking " * 3 + "talking"]),
        passes=1,
        lexicon_size=5,
    )
    scored = sorted(
        score_texts(corpus(spark, ["walking", "talking", "baking"]), model).collect()
    )
    assert [10 ** (row.score - scored[2].score) for row in scored] == pytest.approx(
        [4, 2, 1]
    )


def test_empty_tables(spark):
    model = train_language_model(corpus(spark, []), passes=1)
    assert score_texts(corpus(spark, []), model).isEmpty()
    assert score_texts(corpus(spark, ["a b"]), model).drop("score").collect() == [
        (0, 3, 0, 0.0)
    ]
