"""Detect personal data (PII) with a semi-Markov conditional random field and validators for four strict formats.

The model predicts entity boundaries and kinds: `name`, `address`, `birthdate`, `ssn`, `mailbox`, `host`, `account` and
`telephone`. Spans that match a strict format are reported as `email`, `ip`, `card` or `phone` and override any
overlapping model predictions. Each text is processed within a single task, without a shuffle.
"""

import re
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat,
    isnotnull,
    size,
    when,
    xxhash64,
)

from leasetrail.llm.span_crf import Span, SpanModel
from leasetrail.llm.span_examples import generate_synthetic_examples
from leasetrail.llm.text import map_text_chunks, sanitize_text

_SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def _is_valid_ipv4(found: str) -> bool:
    return all(
        octet.lstrip("0").zfill(3) <= "255" and len(octet.lstrip("0")) <= 3
        for octet in found.split(".")
    )


def _is_valid_card_number(found: str) -> bool:
    digits = [int(digit) for digit in reversed(found) if digit.isdigit()]
    return (
        16 <= len(digits) <= 19
        and sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0
    )


# Regex and validator per strict format. The first two patterns accept or reject a long run of characters as a whole,
# which keeps matching linear in the text length.
STRICT_FORMATS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda found: "@" in found,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), _is_valid_ipv4),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_valid_card_number),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda found: 8 <= sum(map(str.isdigit, found)) <= 15,
    ),
}


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return `doc_id`, the personal data `spans` and the `redacted` text for each row of `docs`.

    Each span has a `kind`, a `start` and an exclusive `end`, as zero-based code point offsets. Strict kinds come first,
    in `STRICT_FORMATS` order, followed by model kinds sorted by name. Within a kind, spans are sorted by start. Each
    strict format keeps its leftmost non-overlapping matches that pass validation. Only strict spans can overlap.

    `redacted` replaces each span, or each group of overlapping spans, with "[kind]". Null text is treated as empty.
    Rows with null or duplicate ids are scanned independently, other columns are ignored, and empty input produces empty
    output. Both the default model and models from `fit_span_model` decode texts of any length in a single pass.
    """
    model = model or default_model()
    rows = docs.select(
        "doc_id",
        "text",
        map_text_chunks(
            "text", lambda texts: _detect_spans(texts, model), _SPANS_SCHEMA
        ).alias("spans"),
    )

    @arrow_udf("string")
    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(_redact, texts.to_pylist(), spans.to_pylist()), pa.string())

    redacted = redact(when(size("spans") > 0, sanitize_text("text")), "spans")
    return rows.select(
        "doc_id", "spans", coalesce(redacted, sanitize_text("text")).alias("redacted")
    )


def fit_span_model(examples: DataFrame, max_rows: int = 10_000) -> SpanModel:
    """Fit a span model on up to `max_rows` labelled sentences, sampled by hash.

    `examples` needs a `text` column and a `spans` column in the format returned by `find_personal_data`.
    """
    valid_spans = F.filter(
        "spans",
        lambda span: isnotnull(concat(span["kind"], span["start"], span["end"])),
    )
    rows = examples.select(
        sanitize_text("text").alias("text"),
        coalesce(valid_spans, array()).alias("spans"),
    )
    sample = rows.orderBy(xxhash64("text"), "spans").limit(max_rows).collect()
    labelled = [
        (text, [(span.kind, span.start, span.end) for span in spans])
        for text, spans in sample
    ]
    return SpanModel.fit(labelled)


@cache
def default_model() -> SpanModel:
    """Return a model fitted on synthetic sentences. Fitting on labelled corpus data gives better results for names."""
    return SpanModel.fit(generate_synthetic_examples(6000), epochs=2)


def _detect_spans(texts: pa.Array, model: SpanModel) -> pa.Array:
    rows = texts.to_pylist()
    return pa.array(map(_resolve_spans, rows, model.decode(rows)), _SPANS_ARROW_TYPE)


def _resolve_spans(text: str, proposed: list[Span]) -> list[Span]:
    """Return the strict-format spans, followed by the proposed spans that do not overlap an already accepted span."""
    has_at = "@" in text
    has_digit = any(digit in text for digit in "0123456789")
    strict_spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in STRICT_FORMATS.items()
        if (has_at if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    covered, model_spans = bytearray(len(text)), []
    for i, (kind, start, end) in enumerate([*strict_spans, *proposed]):
        if i >= len(strict_spans):
            if any(covered[start:end]):
                continue
            model_spans.append((kind, start, end))
        covered[start:end] = b"\1" * (end - start)
    return strict_spans + sorted(model_spans)


def _redact(text: str | None, spans: list[dict]) -> str | None:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind']}]"]
        cursor = max(cursor, span["end"])
    return text and "".join([*parts, text[cursor:]])
