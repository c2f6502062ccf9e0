"""Derive the trigrams a text must contain to match a regular expression (after Cox, "Trigram Index", 2012).

A query is a trigram, or an `AllOf` or `AnyOf` of queries. Trigrams are lowercase ASCII, so one index serves patterns
in either case. A query may produce false positives, but never false negatives.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# A subpattern that matches more strings than this is no longer tracked as an exact set.
_MAX_EXACT_STRINGS = 8

# Syntax that Java, which runs the patterns, interprets differently from Python, which analyses them: nested and
# intersected character classes, \v, octal escapes, and the flags for Unicode case and comments.
_DIALECT_SPECIFIC_SYNTAX = re.compile(
    r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\[v0]|\(\?[a-zA-Z-]*[uUx]"
)


@dataclass(frozen=True)
class AllOf:
    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset["Query"]


Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Return the trigram query for a pattern, or `MATCH_ALL` if it has no required trigrams or cannot be analysed."""
    if _DIALECT_SPECIFIC_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def collect_trigrams(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else {trigram for part in query.parts for trigram in collect_trigrams(part)}
    )


def _analyze_sequence(nodes: Iterable) -> set[str] | Query:
    """Return the exact set of strings that a sequence of nodes matches if it is small enough, otherwise a query."""
    required, exact_strings = [], {""}
    for known in (_analyze_node(*node) for node in nodes):
        if not isinstance(known, set):
            required, exact_strings = [*required, exact_strings, known], {""}
        elif len(exact_strings) * len(known) > _MAX_EXACT_STRINGS:
            required, exact_strings = [*required, exact_strings], known
        else:
            exact_strings = {left + right for left in exact_strings for right in known}
    return (
        _combine_queries(AllOf, map(_as_query, [*required, exact_strings]))
        if required
        else exact_strings
    )


def _analyze_node(opcode: object, value: object) -> set[str] | Query:
    match opcode:
        case syntax.LITERAL:
            return _analyze_node(syntax.RANGE, (value, value))
        case syntax.RANGE if value[1] < 128:
            return _analyze_alternation(
                [{chr(code).lower()} for code in range(value[0], value[1] + 1)]
            )
        case syntax.IN:
            return _analyze_alternation([_analyze_node(*member) for member in value])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in value[1]]
            )
        case syntax.SUBPATTERN:
            return _analyze_sequence(value[3])
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = value
            if (min_repeats, max_repeats) == (0, 1):
                return _analyze_alternation([{""}, _analyze_sequence(body)])
            prefix = _analyze_sequence(list(body) * min(min_repeats, 3))
            return prefix if min_repeats == max_repeats <= 3 else _as_query(prefix)
    return MATCH_ALL


def _analyze_alternation(branches: list[set[str] | Query]) -> set[str] | Query:
    if (
        all(isinstance(branch, set) for branch in branches)
        and len(exact_strings := set().union(*branches)) <= _MAX_EXACT_STRINGS
    ):
        return exact_strings
    return _combine_queries(AnyOf, map(_as_query, branches))


def _as_query(known: set[str] | Query) -> Query:
    if not isinstance(known, set):
        return known
    minimal_strings = [
        text for text in known if not any(other in text for other in known - {text})
    ]
    return _combine_queries(
        AnyOf,
        (
            _combine_queries(AllOf, (text[i : i + 3] for i in range(len(text) - 2)))
            for text in minimal_strings
        ),
    )


def _combine_queries(
    query_type: type[AllOf | AnyOf], queries: Iterable[Query]
) -> Query:
    parts = frozenset(
        part
        for query in queries
        for part in (query.parts if isinstance(query, query_type) else [query])
    )
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else query_type(parts)
