"""Tests that the trigram index prefilter causes no false negatives. All credentials are fake."""

import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leasetrail.llm.frames import BROADCAST_ROWS_SETTING
from leasetrail.llm.secret_scan import (
    RULES,
    SecretRule,
    find_secrets,
    build_trigram_index,
)
from leasetrail.llm.trigram_query import MATCH_ALL, AllOf, AnyOf, build_trigram_query
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    get_executed_plan,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    *"token PASSWORD Passwd api_key apikey secret = : = : ' \" abc12 abc123 é 😀 AKIA".split(),
    *(
        " ",
        " ",
        "\n",
        "0123456789AB",
        "0123456789ab",
        "ghp_" + "x" * 36,
        "://me:made-up@",
        "sk_live_" + "0" * 16,
    ),
]
REGEX_TEMPLATES = ["{}{}", "({}|{})", "({})?{}", "({})+{}", "({}){{2}}{}", "({})*{}"]


def brute_force_scan(text: str | None, rules=RULES) -> list[tuple]:
    matches = [
        (i, rule, m)
        for i, rule in enumerate(rules)
        for m in re.finditer(rule.pattern, text or "", re.A)
    ]
    valid_spans = [
        (m.start(), i, m.end())
        for i, rule, m in matches
        if len(m[rule.group]) >= rule.min_length
    ]
    return [(rules[i].kind, start, end) for start, i, end in sorted(valid_spans)]


def matches_query(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


def test_builds_trigram_queries_for_simple_patterns():
    assert build_trigram_query("AKIA[A-Z0-9]+") == AllOf(frozenset({"aki", "kia"}))
    assert build_trigram_query(r"(abc|xyz)\d+end") == AllOf(
        frozenset({AnyOf(frozenset({"abc", "xyz"})), "end"})
    )
    for pattern in (
        "[0-9a-f]{24,}",
        "abc|x",
        "(abc)*",
        r"abc\p{L}",
        "[a[bcd]]xyz",
        "(?iu)secret",
    ):
        assert build_trigram_query(pattern) == MATCH_ALL


@given(
    st.recursive(
        st.sampled_from(
            ["a", "B", "abc", "cab", "[ab]", "[^a]", ".", r"\b", "(?=a)", "é"]
        ),
        lambda inner: st.builds(
            str.format, st.sampled_from(REGEX_TEMPLATES), inner, inner
        ),
        max_leaves=6,
    ),
    st.lists(
        st.lists(
            st.sampled_from(["a", "B", "b", "abc", "cab", " ", "é"]), max_size=6
        ).map("".join),
        min_size=20,
    ),
)
@settings(deadline=None, database=None)
def test_trigram_query_has_no_false_negatives(pattern, texts):
    assert all(
        matches_query(build_trigram_query(pattern), text)
        for text in texts
        if re.search(pattern, text)
    )


@pytest.mark.parametrize("broadcast_rows", ["0", "1000"])
def test_spans_match_brute_force_scan(spark, configured, broadcast_rows):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30)))
            for _ in range(400)
        ),
    ]
    texts += [
        "token:token: abcdefg",
        "😀 secret = 'abcdef' " * 5000,
        "-----BEGIN RSA PRIVATE KEY-----",
    ]
    ids = [rng.choice([None, 7, -i, i * 2**40]) for i in range(len(texts))]
    with configured({BROADCAST_ROWS_SETTING: broadcast_rows}):
        rows = find_secrets(with_clashing_columns(corpus(spark, texts, ids))).collect()
    assert sorted(map(repr, zip(ids, texts))) == sorted(
        repr((row.doc_id, row.text)) for row in rows
    )
    assert all(
        list(map(tuple, row.spans)) == brute_force_scan(row.text) for row in rows
    )
    assert len({span.kind for row in rows for span in row.spans}) >= 7


def test_prebuilt_index_selects_candidate_documents(spark):
    docs = corpus(spark, ["PIN 1234", "pin 5678", "1234"])
    rules = [SecretRule("pin", r"(?i)pin \d+"), SecretRule("number", r"\d+")]
    index = build_trigram_index(docs.where("doc_id != 1"))
    kinds = [
        [span.kind for span in row.spans]
        for row in sorted(find_secrets(docs, rules, index).collect())
    ]
    assert kinds == [["pin", "number"], ["number"], ["number"]]


def test_uses_no_python_udfs_and_handles_empty_input(spark):
    docs = corpus(spark, ["text"])
    assert not re.search(
        "Python|Arrow|Pandas",
        get_executed_plan(find_secrets(docs))
        + get_executed_plan(build_trigram_index(docs)),
    )
    assert find_secrets(corpus(spark, [])).isEmpty()
