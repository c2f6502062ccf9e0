"""Detect licences by the digest of their canonical text, loosely following the SPDX matching guidelines.

Matching is exact after normalization, so a licence with a modified clause never matches the standard one.
"""

import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    isnotnull,
    lit,
    replace,
    sha2,
    sort_array,
    split,
    when,
)

from leasetrail.llm.frames import broadcast_if_small
from leasetrail.llm.licence_texts import FULL_TEXT_DIGESTS, iter_known_licences
from leasetrail.llm.text import normalize_text, map_text_chunks

# Maps spelling variants that are equivalent in a licence to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorise": "authorize",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "offence": "offense",
    "organisation": "organization",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "utilise": "utilize",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_PREFIX = r"(?m)^[^\pL\pN\n]*"
_NOTICE_START = (
    r"(?i:copyright[^\w\n]*(?:\(c\)|©|\d{4}|year\b|yyyy)|(?:©|\(c\)) *\d{4})"
)
_NOTICE = re.compile(
    rf"(?m)^[^\w\n]*?{_NOTICE_START}(.*(?:\n[^\w\n]*(?i:(?:all )?(?:rights )?reserved))?)"
)
# A notice ends at a sentence boundary (not after an initial or inside a company name) or where the licence text begins.
_NOTICE_END = re.compile(
    r"(?<!\b\w)\. +(?=[A-Z])(?!Inc\b|Ltd\b|KG\b)|;|\n|(?=Permission |Redistribution |(?i:all\W+rights\W+reserved))"
)
_RIGHTS_RESERVED = re.compile(r"^\W*all\W+rights\W+reserved", re.IGNORECASE)
# Lowercase words allowed in a copyright holder's name. More than two other lowercase words indicate a statement to keep.
_HOLDER_WORDS = """affiliates and author authors by contributors copyright da de der developers et file holder holders
individual its name of other others owner present project see team the van von year""".split()
_TITLE_WORDS = "the|licen[cs]e|mit|expat|isc|bsd|clause|zero|two|three|new|revised|modified|simplified|[0-9]"

# Strip a short licence's title, and the holder's name wherever the standard wording has a placeholder for it.
_VARIABLE_PARTS = (
    (
        rf"\A[^\pL\pN]*(?:(?:{_TITLE_WORDS})[^\pL\pN\n]*)+\s*\W*(permission |redistribution )",
        r"\1",
    ),
    (r"(neither\W+the\W+name\W+of)(?s:.{1,100}?)(nor\W+the\W+names)", r"\1 \2"),
    (r"(software\W+is\W+provided\W+by)(?s:.{1,100}?)\b(as\W+is)\b", r"\1 \2"),
    (r"(in\W+no\W+event\W+shall)(?s:.{1,100}?)\b(be\W+liable)", r"\1 \2"),
)
# Normalize list markers, ampersands, version prefixes and a version's trailing ".0".
_REWRITES = (
    (rf"{_LINE_PREFIX}(?:\d\d?[.)]|[a-z]\)|[ivx]+\)) +(\pL)", r"\1"),
    (r"(\s)&(\s)", r"\1and\2"),
    (r"\b(?:version|v\.?)[^\w.]*(\d)", r"\1"),
    (r"(\d)\.0\b", r"\1"),
)
_SPELLING_VARIANTS = "|".join(
    variant.replace(" ", r"\W+") for variant in EQUIVALENT_SPELLINGS
)
_PUNCTUATION = bytes(
    code for code in range(128) if not chr(code).isalnum() and chr(code) != "\n"
)


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return the `digest`, matched `licences` and `is_licence` flag for each distinct `doc_id` and canonical text.

    The full text is matched against the catalogue to detect licence files (`is_licence`). Each complete paragraph and
    line is also matched, to detect notices embedded in other text. Each `catalogue` row has a `licence` and either its
    `text` (for example from the SPDX list) or a precomputed `digest`. The default is `build_licence_catalogue`.
    `licences` is sorted and includes every licence with a matching digest. A licence file reports only its full-text
    matches, ignoring any notices it quotes.

    Null and empty texts get the digest of the empty string and no licences. Duplicate rows are deduplicated, null ids
    are kept, and other columns are ignored. Texts are never truncated, and empty input produces empty output.
    Catalogue rows with a null name or no words are ignored.
    """
    catalogue = (
        build_licence_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    digest = coalesce(
        *{"digest"}.intersection(catalogue.columns), _digest(canonicalize_text("text"))
    )
    known_digests = catalogue.filter("licence IS NOT NULL").select(
        "licence", digest.alias("digest")
    )
    known_digests = broadcast_if_small(
        known_digests.filter(col("digest") != _digest(lit(""))).distinct()
    )

    def split_text(separator: str) -> Column:
        return when(
            col("text").contains(separator), split("text", separator)
        ).otherwise(array())

    texts = docs.select("doc_id", canonicalize_text("text").alias("text"))
    texts = texts.withColumn("whole", _digest(col("text")))
    # A null `part` is a placeholder for the full text.
    segments = texts.withColumn(
        "part", explode(concat(array(lit(None)), split_text("\n\n"), split_text("\n")))
    )
    segments = segments.select(
        "doc_id", "whole", coalesce(_digest(col("part")), "whole").alias("digest")
    )
    is_full_text = col("digest") == col("whole")
    is_match = isnotnull("licence")
    is_licence = bool_or(is_full_text & is_match)
    full_text_licences = collect_set(when(is_full_text, col("licence")))
    licences = sort_array(
        when(is_licence, full_text_licences).otherwise(collect_set("licence"))
    )
    return (
        segments.join(known_digests, "digest", "left")
        .filter(is_full_text | is_match)
        .groupBy("doc_id", "whole")
        .agg(licences.alias("licences"), is_licence.alias("is_licence"))
        .select("doc_id", col("whole").alias("digest"), "licences", "is_licence")
    )


def build_licence_catalogue(
    spark: SparkSession, texts: Iterable[tuple[str, str]] | None = None
) -> DataFrame:
    """Build a catalogue from (`licence`, `text`) pairs, defaulting to the built-in texts, notices and digests."""
    rows = [
        {"licence": licence, "text": text}
        for licence, text in (iter_known_licences() if texts is None else texts)
    ]
    if texts is None:
        rows += [
            {"licence": name, "digest": digest}
            for name, digests in FULL_TEXT_DIGESTS.items()
            for digest in digests
        ]
    schema = pa.schema(dict.fromkeys(["licence", "text", "digest"], pa.string()))
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def canonicalize_text(text: Column | str) -> Column:
    """Reduce a text to lowercase letters, digits and line breaks, with normalized spelling.

    Removes copyright notices, list markers, and a short licence's title and embedded holder name. "&" becomes "and",
    and "Version 2.0", "v2.0" and "2" are treated as equal.
    """
    return map_text_chunks(text, _canonicalize_batch, "string")


def _digest(canonical_text: Column) -> Column:
    return sha2(replace(canonical_text, lit("\n")), 256)


def _canonicalize_batch(texts: pa.Array) -> pa.Array:
    texts = pc.replace_substring_regex(texts, r"\r\n?", "\n")
    has_notice = pc.match_substring_regex(texts, _NOTICE_START)
    stripped = [
        _NOTICE.sub(_strip_copyright_notice, text)
        for text in texts.filter(has_notice).to_pylist()
    ]
    texts = normalize_text(
        pc.replace_with_mask(texts, has_notice, pa.array(stripped, texts.type))
    )
    for pattern, replacement in (*_VARIABLE_PARTS, *_REWRITES):
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    has_variant = pc.match_substring_regex(texts, _SPELLING_VARIANTS).to_pylist()
    encoded = texts.cast(pa.large_binary()).to_pylist()
    normalized = (
        _normalize_spelling(text.decode()).encode() if matched else text
        for text, matched in zip(encoded, has_variant)
    )
    return pa.array(
        [text.translate(None, _PUNCTUATION) for text in normalized], pa.string()
    )


def _strip_copyright_notice(notice: re.Match) -> str:
    """Return the text that follows the years and the holder's name in a matched copyright line."""
    holder, rest, *_ = *_NOTICE_END.split(notice[1], maxsplit=1), ""
    non_holder_words = [
        word
        for word in re.finditer(r"(?<!\S)[a-z]+(?![\w@:-])", holder)
        if word[0] not in _HOLDER_WORDS
    ]
    statement = (
        holder[non_holder_words[0].start() :] if len(non_holder_words) > 2 else ""
    )
    return f"{statement} {_RIGHTS_RESERVED.sub('', rest)}"


def _normalize_spelling(text: str) -> str:
    return re.sub(
        _SPELLING_VARIANTS,
        lambda match: EQUIVALENT_SPELLINGS[re.sub(r"\W+", " ", match[0])],
        text,
    )
