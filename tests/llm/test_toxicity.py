"""Tests that the classifier detects abuse and that counterfactual pairing removes identity-term bias. All sentences are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from leasetrail.llm.text import tokenize_alphanumeric
from leasetrail.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    score_toxicity,
    swap_identity_terms,
    train_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    random_words,
    with_clashing_columns,
)

INSULTS = ("wretched", "vile", "foul")


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def score_texts(spark, model, texts) -> list[float]:
    return [
        row.score
        for row in sorted(score_toxicity(corpus(spark, texts), model).collect())
    ]


@pytest.fixture(scope="module")
def biased(spark):
    """Return training documents and labels in which one identity term appears only in toxic examples."""
    rng = Random(1)
    is_toxic = [i % 4 == 0 for i in range(800)]
    injected_words = [
        [rng.choice(INSULTS), "gay"] if label else ["straight"] * (rng.random() < 0.3)
        for label in is_toxic
    ]
    texts = [" ".join(random_words(rng, 8, 50) + words) for words in injected_words]
    return corpus(spark, texts), labels(spark, enumerate(map(int, is_toxic)))


def test_pairing_removes_identity_bias_and_still_detects_abuse(spark, biased):
    probes = [
        "my neighbour is gay",
        "my neighbour is straight",
        "a VILE!! gay person",
        "a vile straight person",
    ]
    baseline, paired = (
        score_texts(spark, train_toxicity(*biased, pairing=weight), probes)
        for weight in (0.0, 1.0)
    )
    assert baseline[0] > 5 * baseline[1] and baseline[3] < baseline[2] / 2
    assert max(paired[:2]) < 0.1 < 0.8 < min(paired[2:])
    assert abs(paired[0] - paired[1]) < 0.01 and abs(paired[2] - paired[3]) < 0.01


def test_training_minimizes_regularized_loss_and_scores_match_weights(spark):
    # Words of up to four letters produce no stem features, so the features are just word counts.
    rng = Random(2)
    vocabulary = ["vile", "foul", "red", "blue", "tea", "cup"]
    is_toxic = np.arange(400) % 3 == 0
    texts = [
        rng.choices(
            vocabulary, [3, 2, 4, 1, 6, 6] if label else [1, 1, 1, 3, 8, 8], k=8
        )
        for label in is_toxic
    ]
    docs = corpus(spark, list(map(" ".join, texts)))
    labels_df = labels(spark, enumerate(map(int, is_toxic)))
    model = train_toxicity(
        docs, labels_df, pairing=0.05, sparsity=0.5, identity_terms=[("red", "blue")]
    )
    features = (
        np.array([list(map(text.count, vocabulary)) for text in texts]) / 1.08**0.5
    )
    swapped = features[:, [0, 1, 3, 2, 4, 5]]

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights[:-1] + weights[-1]
        logit_diffs = (features - swapped)[(features != swapped).any(axis=1)] @ weights[
            :-1
        ]
        mean_loss = (
            np.logaddexp(0, np.where(is_toxic, -logits, logits)).mean()
            + 0.05 * (logit_diffs**2).mean()
        )
        return len(texts) * mean_loss + 0.5 * weights[:-1].sum()

    best = np.zeros(len(vocabulary) + 1)
    for step in np.repeat(0.5 ** np.arange(10), 50):
        candidates = [
            best + sign * step * np.eye(len(best))[i]
            for i in (0, 1, 2, -1)
            for sign in (-1, 0, 1)
        ]
        best = min(
            (candidate for candidate in candidates if candidate[:-1].min() >= 0),
            key=loss,
        )
    weights_by_hash = dict(zip(model.features.tolist(), model.weights))
    fitted = np.array(
        [
            *(
                weights_by_hash.get(word_hash, 0)
                for word_hash in tokenize_alphanumeric(pa.array(vocabulary))
                .hashes()
                .tolist()
            ),
            model.bias,
        ]
    )
    assert fitted == pytest.approx(best, abs=0.02) and loss(fitted) == pytest.approx(
        loss(best), abs=0.02
    )
    expected = 1 / (1 + np.exp(-features @ fitted[:-1] - model.bias))
    assert score_texts(spark, model, list(map(" ".join, texts))) == pytest.approx(
        expected, abs=1e-6
    )


def test_swaps_identity_terms_within_group_and_preserves_other_words():
    swapped = swap_identity_terms(
        pa.array(["Red and blue, not reddish", "none"]), 0, [("red", "blue"), ("none",)]
    )
    assert swapped.to_pylist() == ["blue and red, not reddish", "none"]


def test_handles_edge_case_rows_and_invalid_labels(spark, biased):
    edge_case_docs = corpus(
        spark,
        [*EDGE_CASE_TEXTS, "vile " * 20_000, "vile", "vile"],
        [*range(1000, 1008), None, None],
    )
    noisy_labels = labels(
        spark, [(None, 1), (1000, 0), (1000, 0), (1001, None), (1002, 7), (5000, 1)]
    )
    model = train_toxicity(
        with_clashing_columns(biased[0].union(edge_case_docs).union(edge_case_docs)),
        biased[1].union(noisy_labels),
        max_rows=600,
    )
    scored = score_toxicity(with_clashing_columns(edge_case_docs), model).collect()
    assert [row.predicted for row in scored] == [0] * len(EDGE_CASE_TEXTS) + [1] * 3
    assert (
        all(0 <= row.score <= 1 for row in scored)
        and scored[0].score == scored[1].score
    )
    assert (
        drop_toxic(with_clashing_columns(edge_case_docs), model).collect()
        == with_clashing_columns(edge_case_docs).collect()[:-3]
    )


def test_empty_training_set_flags_nothing_as_toxic(spark, biased):
    for docs, labels_df in (
        (corpus(spark, []), biased[1]),
        (biased[0], labels(spark, [])),
    ):
        model = train_toxicity(docs, labels_df)
        assert max(score_texts(spark, model, ["vile", None])) < THRESHOLD
    assert score_toxicity(corpus(spark, []), model).isEmpty()
