"""Detect credentials with a trigram inverted index, using only built-in Spark functions.

Each rule's regex is compiled to a Boolean query over trigrams. Postings are bitmaps over 64 consecutive document ids,
so intersections and unions are bitwise operations. The regex then runs only on the candidate documents, or on every
document if it has no required trigrams.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    arrays_zip,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    floor,
    greatest,
    isnull,
    length,
    lit,
    log2,
    map_from_entries,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import IntegralType

from leasetrail.functions.binding import bind_once
from leasetrail.llm.frames import broadcast_if_small
from leasetrail.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    collect_trigrams,
)

SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int>>"

# Split texts into chunks before exploding them into trigrams, so that a long text is not copied once per byte.
_CHUNK_BYTES = 512


@dataclass(frozen=True)
class SecretRule:
    """A detection rule: a Java regex that must not match the empty string, and a minimum length for one capture group."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus the published formats of other common credentials.
RULES = (
    *BASE_RULES,
    SecretRule("pem", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)authorization: *bearer +[\w.~+/-]{16,}=*"),
    SecretRule("url", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return `doc_id`, `text` and the `spans` of detected secrets for each row of `docs`.

    Each span has the rule's `kind` and the `start` and exclusive `end` of the full match, as zero-based code point
    offsets. Each rule finds its leftmost non-overlapping matches and then drops those below its minimum length. Spans
    from different rules may overlap, and are sorted by start, then by rule order.

    `index` is a precomputed `build_trigram_index` result for the same documents. If omitted, an index of the required
    trigrams is built on the fly. Null and empty texts have no spans. Rows with null or duplicate ids are scanned
    independently. Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    queries = {
        f"rule{n}": query
        for n, rule in enumerate(rules)
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    rows = docs.select("doc_id", "text", *_place(docs))
    if queries:
        query_trigrams = sorted(
            {gram for query in queries.values() for gram in collect_trigrams(query)}
        )
        postings = (
            build_trigram_index(docs, query_trigrams)
            if index is None
            else index.filter(col("trigram").isin(query_trigrams))
        )
        rows = rows.join(
            broadcast_if_small(_find_candidate_blocks(postings, queries)),
            "block",
            "left",
        )
    rule_spans = [
        _match_rule(
            rule,
            n,
            (
                col(f"rule{n}").bitwiseAND(col("bit")) != 0
                if f"rule{n}" in queries
                else lit(True)
            ),
        )
        for n, rule in enumerate(rules)
    ]
    sorted_spans = sort_array(flatten(array_compact(array(*rule_spans))))
    spans = transform(
        sorted_spans, lambda span: struct(span["kind"], span["start"], span["end"])
    )
    return rows.select("doc_id", "text", spans.cast(SPANS_SCHEMA).alias("spans"))


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index of the given trigrams (all ASCII trigrams by default), with A-Z lowercased.

    Each row has a `trigram`, a `block` of 64 document ids, and a `members` bitmap of the documents in that block that
    contain the trigram. A frequent trigram therefore produces many small rows instead of one long posting list.
    """

    def sliding_windows(size: int, step: int) -> tuple[Column, Column]:
        starts = sequence(lit(1), greatest(length("bytes") - 2, lit(1)), lit(step))
        return explode(starts).alias("at"), substring("bytes", col("at"), size).alias(
            "bytes"
        )

    rows = docs.select(*_place(docs), col("text").cast("binary").alias("bytes"))
    for starts, window in (
        sliding_windows(_CHUNK_BYTES + 2, _CHUNK_BYTES),
        sliding_windows(3, 1),
    ):
        rows = rows.select("*", starts).select("block", "bit", window)
    raw_trigram = col("bytes").cast("string")
    if trigrams is None:
        rows = rows.filter(raw_trigram.rlike(r"\A\p{ASCII}{3}\z"))
    else:
        case_variants = {
            "".join(letters)
            for gram in trigrams
            for letters in product(*zip(gram, gram.upper()))
        }
        rows = rows.filter(raw_trigram.isin(sorted(case_variants)))
    trigram = translate(raw_trigram, ascii_uppercase, ascii_lowercase).alias("trigram")
    return rows.groupBy(trigram, "block").agg(bit_or("bit").alias("members"))


def _place(docs: DataFrame) -> tuple[Column, Column]:
    """Return a document's bitmap position as `block` and `bit`. Collisions only produce false-positive candidates."""
    is_integer = isinstance(docs.select("doc_id").schema[0].dataType, IntegralType)
    numeric_id = col("doc_id").cast("long") if is_integer else xxhash64("doc_id")
    numeric_id = when(isnull("doc_id"), xxhash64("text")).otherwise(numeric_id)
    bit = call_function(
        "shiftleft", lit(1).cast("long"), numeric_id.bitwiseAND(63).cast("int")
    )
    return shiftright(numeric_id, 6).alias("block"), bit.alias("bit")


def _find_candidate_blocks(postings: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Return the blocks that contain candidate documents, with one bitmap column per query."""

    def evaluate_query(query: Query) -> Column:
        if isinstance(query, str):
            return coalesce(try_element_at("postings", lit(query)), lit(0))
        return reduce(
            Column.bitwiseAND if isinstance(query, AllOf) else Column.bitwiseOR,
            map(evaluate_query, query.parts),
        )

    entries = collect_list(struct("trigram", "members"))
    blocks = postings.groupBy("block").agg(map_from_entries(entries).alias("postings"))
    bitmaps = blocks.select(
        "block", *(evaluate_query(query).alias(name) for name, query in queries.items())
    )
    return bitmaps.filter(" OR ".join(f"{name} != 0" for name in queries))


def _match_rule(rule: SecretRule, rule_index: int, is_candidate: Column) -> Column:
    """Return the rule's spans, or null if the text is not a candidate or the pattern does not match."""
    text, pattern = col("text"), lit(rule.pattern)

    def get_lengths(strings: Column) -> Column:
        return transform(strings, lambda s: length(s))

    # Spark does not expose the offsets of all matches, so derive them from cumulative gap and match lengths.
    match_lengths = arrays_zip(
        get_lengths(split(text, rule.pattern)).alias("gap"),
        get_lengths(regexp_extract_all(text, pattern, 0)).alias("whole"),
        get_lengths(regexp_extract_all(text, pattern, rule.group)).alias("checked"),
    )

    def build_span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - match["whole"],
            "rank": lit(rule_index),
            "end": end,
            "kind": lit(rule.kind),
        }
        return when(
            match["checked"] >= rule.min_length,
            struct(*(v.alias(k) for k, v in fields.items())),
        )

    def build_spans(matches: Column) -> Column:
        ends = _prefix_sums(
            transform(matches, lambda match: match["gap"] + match["whole"]),
            F.size(matches),
        )
        return array_compact(zip_with(matches, ends, build_span))

    return when(
        is_candidate,
        when(text.rlike(rule.pattern), bind_once(match_lengths, build_spans)),
    )


def _prefix_sums(values: Column, size: Column) -> Column:
    """Compute prefix sums in O(n log n) by adding the array to itself shifted by 1, 2, 4, ... (Hillis-Steele scan)."""

    def add_shifted(totals: Column, shift: Column) -> Column:
        shifted = F.slice(concat(array_repeat(lit(0), shift), totals), 1, size)
        return zip_with(totals, shifted, lambda x, y: x + y)

    shifts = transform(
        sequence(lit(0), floor(log2(size))), lambda power: F.pow(2, power).cast("int")
    )
    return aggregate(shifts, values, add_shifted)
