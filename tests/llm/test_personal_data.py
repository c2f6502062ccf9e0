"""Tests for PII detection with the span model and strict formats. All names, numbers and addresses are fictional."""

import re
from dataclasses import replace
from random import Random

import numpy as np
import pytest

from leasetrail.llm.personal_data import (
    STRICT_FORMATS,
    default_model,
    find_personal_data,
    fit_span_model,
)
from leasetrail.llm.span_examples import generate_synthetic_examples
from leasetrail.llm.span_features import extract_candidate_segments
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, with_clashing_columns
from tests.llm.written_sentences import parse_annotated_sentences


def strict_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(c) for c in value if c in "0123456789"]

    def luhn_checksum(digits: list[int]) -> int:
        return (
            sum(
                d if n % 2 == 0 else d * 2 - 9 * (d > 4)
                for n, d in enumerate(reversed(digits))
            )
            % 10
        )

    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and luhn_checksum(extract_digits(value)) == 0,
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in formats.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def test_strict_spans_match_regex_reference(spark):
    rng = Random(1)
    fragments = [
        *"a b.c @ . .1 .255 .256 .0007 - + _ é😀 ٣ 1234".split(),
        " ",
        "4111 1111 1111 1111",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    result = sorted(find_personal_data(corpus(spark, texts)).collect())
    actual = [
        [tuple(span) for span in row.spans if span.kind in STRICT_FORMATS]
        for row in result
    ]
    assert actual == list(map(strict_spans, texts))
    assert {span[0] for spans in actual for span in spans} == set(STRICT_FORMATS)


def test_model_redacts_entities_not_covered_by_strict_formats(spark):
    cases = {
        "Please ask Maria Okonkwo or Dr. Lindqvist today.": "Please ask [name] or Dr. [name] today.",
        "I live at 221 Alder Grove Road now.": "I live at [address] now.",
        "I was born on 3 May 1984.": "I was born on [birthdate].",
        "call (415) 555-0134, or write to kim at example dot org": "call [telephone], or write to [mailbox]",
        "😀 kim@example.org from 10.0.0.12 paid 4111111111111111": "😀 [email] from [ip] paid [card]",
        "the mistyped 4111111111111112 and 078-05-1120 too": "the mistyped [account] and [ssn] too",
        **{
            text: text
            for text in (
                "Apache License, Version 2.0.",
                "published 3 May 1984, it sold 1,200 for $19.99",
            )
        },
    }
    result = sorted(find_personal_data(corpus(spark, list(cases))).collect())
    assert [row.redacted for row in result] == list(cases.values())


def test_redacts_names_with_unicode_letters_and_whitespace_variants(spark):
    cases = {
        "Please ask Dr. Šimek today.": "Please ask Dr. [name] today.",
        "Please ask Dr.\tLindqvist today.": "Please ask Dr.\t[name] today.",
        **{
            f"Please ask {name} today.": "Please ask [name] today."
            for name in (
                "Maria Łukasik",
                "Maria Иванова",
                "Maria  Okonkwo",
                "Maria\u00a0Okonkwo",
            )
        },
    }
    result = sorted(find_personal_data(corpus(spark, list(cases))).collect())
    assert [row.redacted for row in result] == list(cases.values())


def test_spans_match_full_text_decoding(spark):
    rng = Random(3)
    phrases = [
        "ask Dr. Šimek today,",
        "by Maria Łukasik.\n",
        "my name is Maria,",
        "born on 3 May 1984.",
        "see Anna,",
    ]
    parts = [
        f"{'and so on ' * rng.randrange(1, 20)}{rng.choice(phrases)} "
        for _ in range(600)
    ]
    texts = ["".join(parts[offset::6]) for offset in range(6)]
    result = sorted(find_personal_data(corpus(spark, texts)).collect())
    assert [list(map(tuple, row.spans)) for row in result] == [
        sorted(default_model().decode([t])[0]) for t in texts
    ]


def test_precision_and_recall_on_held_out_synthetic_sentences():
    texts, gold_spans = zip(*generate_synthetic_examples(500, seed=99))
    predictions = default_model().decode(texts)
    true_positives = sum(
        len(set(predicted) & set(gold))
        for predicted, gold in zip(predictions, gold_spans)
    )
    assert true_positives >= 0.95 * sum(
        map(len, gold_spans)
    ) and true_positives >= 0.95 * sum(map(len, predictions))


def test_precision_and_recall_on_annotated_sentences():
    texts, gold_spans = zip(*parse_annotated_sentences())
    predictions = default_model().decode(texts)
    true_positives = sum(
        len(set(predicted) & set(gold))
        for predicted, gold in zip(predictions, gold_spans)
    )
    assert true_positives >= 0.9 * sum(
        map(len, gold_spans)
    ) and true_positives >= 0.95 * sum(map(len, predictions))


def test_segment_pruning_preserves_optimal_segmentation_of_long_text():
    model = default_model()
    text = " ".join(
        text for text, _ in generate_synthetic_examples(900, seed=5)
    ).replace("\n", " ")
    segments = extract_candidate_segments([text])
    scores = model._scores(model._rows(segments))
    viterbi_scores, _ = model._forward(
        model._lattice(segments, model._rows(segments)), np.max
    )
    index_by_span = {
        span: idx
        for idx, span in enumerate(zip(segments.start.tolist(), segments.end.tolist()))
    }
    labels, next_token, total_score = [0], 0, 0.0
    for kind, *span in model.decode([text])[0]:
        idx, label = index_by_span[tuple(span)], model.kinds.index(kind) + 1
        labels += [0] * (segments.first[idx] - next_token) + [label]
        next_token = segments.first[idx] + segments.length[idx]
        total_score = total_score + scores[idx, label - 1]
    labels += [0] * (len(viterbi_scores) - 1 - next_token)
    assert len(viterbi_scores) > 2**14
    assert total_score + model.transitions[
        labels[:-1], labels[1:]
    ].sum() == pytest.approx(viterbi_scores[-1, 0, 0], abs=1e-6)


@pytest.mark.parametrize("seed", range(8))
def test_marginals_and_viterbi_decoding_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    text = "Anna Bell 12 of 7"
    model = default_model()
    weights = rng.normal(size=(len(model.weights), 2)) / 3
    model = replace(
        model, kinds=("x", "y"), weights=weights, transitions=rng.normal(size=(3, 3))
    )
    segments = extract_candidate_segments([text])
    scores = weights[model._rows(segments)].sum(axis=1)

    def iter_segmentations(token_idx: int, prev_label: int):
        if token_idx == 5:
            yield model.transitions[prev_label, 0], []
            return
        yield from (
            (model.transitions[prev_label, 0] + score, rest)
            for score, rest in iter_segmentations(token_idx + 1, 0)
        )
        for segment_idx in np.flatnonzero(segments.first == token_idx):
            for kind in range(2):
                step_score = (
                    model.transitions[prev_label, kind + 1] + scores[segment_idx, kind]
                )
                for score, rest in iter_segmentations(
                    token_idx + segments.length[segment_idx], kind + 1
                ):
                    yield step_score + score, [(segment_idx, kind), *rest]

    segmentations = list(iter_segmentations(0, 0))
    marginals = np.zeros_like(scores)
    for score, entities in segmentations:
        for entity in entities:
            marginals[entity] += np.exp(score) / sum(
                np.exp(path_score) for path_score, _ in segmentations
            )
    assert np.allclose(
        model._expectations(segments, model._rows(segments))[0], marginals
    )
    assert model.decode([text]) == [
        [
            ("xy"[kind], segments.start[n], segments.end[n])
            for n, kind in max(segmentations)[1]
        ]
    ]


def test_edge_case_rows_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "9" * 20_000 + ".1.1.1",
        "a" * 100_000 + " @",
        "then ask Laura Quill again, " * 1000,
    ]
    ids = [*range(len(texts) - 1), None]
    docs = with_clashing_columns(corpus(spark, texts * 2, ids * 2))
    result = find_personal_data(docs).collect()
    assert len(result) == 2 * len(texts)
    assert {row.redacted for row in result if row.doc_id is None} == {
        "then ask [name] again, " * 1000
    }
    assert all(
        row.spans == [] and row.redacted == (texts[row.doc_id] or "")
        for row in result
        if row.doc_id in range(7)
    )
    assert find_personal_data(corpus(spark, [])).isEmpty()


def test_fits_model_with_custom_labels(spark):
    rows = [(f"badge {n} of room {n + 1}", [("badge", 6, 9)]) for n in range(100, 300)]
    rows += [(None, None), ("badge 1", [None, ("badge", None, 3), ("badge", 2, 99)])]
    examples = spark.createDataFrame(
        rows, "text string, spans array<struct<kind:string,start:int,end:int>>"
    )
    docs = corpus(spark, ["room 512 and badge 777"])
    assert (
        find_personal_data(docs, fit_span_model(examples)).first().redacted
        == "room 512 and badge [badge]"
    )
    assert (
        find_personal_data(docs, fit_span_model(examples.limit(0))).first().spans == []
    )


def test_fitted_model_finds_entities_without_digits_or_uppercase(spark):
    rng = Random(2)
    handles = ["".join(rng.choices("bdkmrzaiou", k=6)) for _ in range(300)]
    rows = [
        (f"and so we ask user {handle} about it and so on", [("handle", 19, 25)])
        for handle in handles
    ]
    examples = spark.createDataFrame(
        rows, "text string, spans array<struct<kind:string,start:int,end:int>>"
    )
    sentence = "and so we ask user zorbak about it and so on "
    result = sorted(
        find_personal_data(
            corpus(spark, [sentence * 50, None, ""]), fit_span_model(examples)
        ).collect()
    )
    assert [row.redacted for row in result] == [
        sentence.replace("zorbak", "[handle]") * 50,
        "",
        "",
    ]
