"""A toxicity classifier with counterfactual logit pairing (Garg et al., "Counterfactual Fairness in Text", 2019).

Abusive text often names the group it targets, so a naive classifier learns that the identity term itself is toxic. To
counter this, every labelled text that mentions a group is paired with counterfactuals that mention other groups, and
training penalises any difference between their scores. The model is a sparse logistic regression on words and stems.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, desc, sqrt, xxhash64

from leasetrail.llm.arrays import (
    HashIndex,
    hash_combine,
    to_list_array,
    segment_ids,
    struct,
    segment_sums,
    from_list_array,
)
from leasetrail.llm.text import (
    iter_chunk_slices,
    map_text_chunks,
    tokenize_alphanumeric,
    sanitize_text,
)
from leasetrail.session import materialize

THRESHOLD = 0.3

# Terms within a group are interchangeable: swapping them does not make a sentence more or less toxic.
IDENTITY_TERMS = (
    (
        "gay",
        "straight",
        "lesbian",
        "bisexual",
        "queer",
        "transgender",
        "heterosexual",
        "homosexual",
    ),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "latino", "african", "european", "arab", "indigenous"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("blind", "deaf", "disabled", "autistic", "elderly"),
    ("immigrants", "refugees", "foreigners", "citizens"),
)

_STEM_BYTE_LENGTHS = (4, 5, 6)
_SWAPS_PER_TEXT = 3
_TRAINING_STEPS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed features and their weights. Scores depend only on a document's text."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts are scored from the bias alone."""
        index = HashIndex(self.features)
        return map_text_chunks(
            text,
            lambda t: pa.array(
                _sigmoid(_vectorize(t, index) @ self.weights + self.bias)
            ),
            "double",
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 40_000,
    max_features: int = 2048,
    pairing: float = 1.0,
    sparsity: float = 0.1,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train a model on the documents whose `doc_id` has a `toxic` label of 0 or 1.

    At most `max_rows` labelled documents are sampled by a hash of their id, and texts are not truncated. Spark selects
    the `max_features` words and stems most overrepresented in toxic texts, and only their counts are collected to the
    driver. `pairing` weights the mean squared logit difference of counterfactual pairs against the mean log loss, and
    `sparsity` weights the L1 penalty against the summed log loss.

    Null ids and labels are ignored. Duplicate ids are deduplicated by taking the maximum label and text. With no
    labelled documents, the model flags nothing as toxic.
    """
    valid_labels = (
        labels.filter("doc_id IS NOT NULL")
        .select("doc_id", col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
    )
    sample = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        broadcast(sample), "doc_id"
    )
    labelled = materialize(
        labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )
    features = _select_features(labelled, max_features)
    index = HashIndex(features)

    def encode(texts: pa.Array) -> pa.Array:
        encoded = {"own": _vectorize(texts, index).to_arrow()}
        identity_texts = pc.if_else(
            pc.equal(texts, swap_identity_terms(texts, 0, identity_terms)), "", texts
        )
        for swap_index in range(_SWAPS_PER_TEXT):
            counterfactuals = swap_identity_terms(
                identity_texts, swap_index, identity_terms
            )
            encoded[f"swap{swap_index}"] = (
                _vectorize(identity_texts, index) - _vectorize(counterfactuals, index)
            ).to_arrow()
        return struct(**encoded)

    field_names = ["own", *(f"swap{n}" for n in range(_SWAPS_PER_TEXT))]
    schema = ", ".join(
        f"{name} struct<columns:array<int>,values:array<float>>" for name in field_names
    )
    encoded = labelled.select(
        "doc_id", "toxic", map_text_chunks("text", encode, schema).alias("x")
    )
    table = encoded.select("doc_id", "toxic", "x.*").toArrow().sort_by("doc_id")
    originals, *swap_diffs = (table[name].combine_chunks() for name in field_names)
    examples = _Sparse.from_arrow(originals)
    pair_diffs = _Sparse.from_arrow(pa.concat_arrays(swap_diffs))
    weights, bias = _fit(
        examples,
        table["toxic"].to_numpy(),
        pair_diffs,
        len(features),
        pairing,
        sparsity,
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (0 or 1) for each row of `docs`, regardless of its id or other columns.

    Null text is treated as empty, long texts are not truncated, and duplicate rows get the same score. Empty input
    gives empty output.
    """
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    return docs.filter(model.score("text") < threshold)


def swap_identity_terms(
    texts: pa.Array, swap_index: int, groups: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> pa.Array:
    """Replace each identity term with another from its group, chosen by a hash of the text and `swap_index`."""
    alternatives = {
        term: [other for other in group if other != term]
        for group in groups
        if len(group) > 1
        for term in group
    }
    if not alternatives:
        return texts
    pattern = rf"(?i)\b(?:{'|'.join(map(re.escape, alternatives))})\b"

    def swap_terms(text: str) -> str:
        seed = crc32(text.encode()) + swap_index
        replacements = {
            term: candidates[seed % len(candidates)]
            for term, candidates in alternatives.items()
        }
        return re.sub(
            pattern, lambda match: replacements.get(match[0].lower(), match[0]), text
        )

    has_term = pc.match_substring_regex(texts, pattern.replace(r"\b", ""))
    return pc.replace_with_mask(
        texts,
        has_term,
        pa.array(map(swap_terms, texts.filter(has_term).to_pylist()), texts.type),
    )


@dataclass(frozen=True)
class _Sparse:
    """A matrix in compressed sparse row (CSR) format."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def summed(
        cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, row_count: int
    ) -> "_Sparse":
        cell_keys, inverse = np.unique(rows << 32 | columns, return_inverse=True)
        totals = np.bincount(inverse, values, len(cell_keys)).astype(np.float32)
        cell_keys = cell_keys[totals != 0]
        totals = totals[totals != 0]
        return cls(
            cell_keys.astype(np.int32),
            totals,
            np.searchsorted(cell_keys >> 32, np.arange(row_count + 1)),
        )

    @classmethod
    def from_arrow(cls, column: pa.StructArray) -> "_Sparse":
        return cls(
            from_list_array(column.field("columns"))[0].astype(np.intp),
            *from_list_array(column.field("values")),
        )

    def to_arrow(self) -> pa.StructArray:
        return struct(
            columns=to_list_array(self.columns, self.bounds),
            values=to_list_array(self.values, self.bounds),
        )

    def __sub__(self, other: "_Sparse") -> "_Sparse":
        rows = np.concatenate([segment_ids(self.bounds), segment_ids(other.bounds)])
        columns = np.concatenate([self.columns, other.columns])
        values = np.concatenate([self.values, -other.values])
        return _Sparse.summed(rows, columns, values, len(self.bounds) - 1)

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(self.values * weights[self.columns], self.bounds)

    def weighted_column_sums(
        self, row_weights: np.ndarray, num_columns: int
    ) -> np.ndarray:
        return np.bincount(
            self.columns,
            self.values * np.repeat(row_weights, np.diff(self.bounds)),
            num_columns,
        )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem, and the word count of each text."""
    words = tokenize_alphanumeric(texts)
    word_rows = segment_ids(words.bounds)
    rows, hashes = [word_rows], [words.hashes()]
    for stem_length in _STEM_BYTE_LENGTHS:
        has_stem = words.lengths > stem_length
        rows.append(word_rows[has_stem])
        hashes.append(hash_combine(words.prefixes(stem_length)[has_stem], -stem_length))
    return np.concatenate(rows), np.concatenate(hashes), np.diff(words.bounds)


def _vectorize(texts: pa.Array, index: HashIndex) -> _Sparse:
    """Count features, normalized by the square root of text length so chance matches do not inflate long texts."""
    rows, hashes, word_counts = _hash_tokens(texts)
    columns = index.find(hashes)
    rows = rows[columns >= 0]
    columns = columns[columns >= 0]
    return _Sparse.summed(
        rows, columns, (1 + word_counts[rows] / 100) ** -0.5, len(texts)
    )


def _select_features(labelled: DataFrame, max_features: int) -> np.ndarray:
    """Select the features whose toxic rate exceeds the overall rate by the most standard errors."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                rows, hashes, _ = _hash_tokens(batch["text"][chunk])
                unique_hashes, columns = np.unique(hashes, return_inverse=True)
                doc_term_matrix = _Sparse.summed(
                    rows, columns, np.ones(len(rows)), chunk.stop - chunk.start
                )
                is_toxic = (
                    batch["toxic"][chunk].to_numpy()[
                        segment_ids(doc_term_matrix.bounds)
                    ]
                    == 1
                )
                counts = [
                    np.bincount(
                        doc_term_matrix.columns[mask], minlength=len(unique_hashes)
                    )
                    for mask in (slice(None), is_toxic)
                ]
                yield pa.record_batch(
                    [unique_hashes.view(np.int64), *counts],
                    ["feature", "texts", "toxic"],
                )

    text_count, toxic_count = labelled.agg(
        count("*"), count_if(col("toxic") == 1)
    ).first()
    counts = labelled.select("text", "toxic").mapInArrow(
        count_doc_frequencies, "feature long, texts long, toxic long"
    )
    excess = (
        F.sum("toxic") - F.sum("texts") * (toxic_count / (text_count + 1))
    ) / sqrt(F.sum("texts"))
    feature_scores = counts.groupBy("feature").agg(
        excess.alias("excess"), F.sum("toxic").alias("toxic")
    )
    top_features = (
        feature_scores.filter("excess > 0 AND toxic > 1")
        .orderBy(desc("excess"), "feature")
        .limit(max_features)
    )
    return np.array([row.feature for row in top_features.collect()], np.int64).view(
        np.uint64
    )


def _fit(
    examples: _Sparse,
    labels: np.ndarray,
    pair_diffs: _Sparse,
    num_features: int,
    pairing: float,
    sparsity: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias with projected Adam. Weights are non-negative, so no added word can offset toxic ones."""
    pair_weight = (
        pairing * len(labels) / max(1, np.count_nonzero(np.diff(pair_diffs.bounds)))
    )
    # Initialize the bias to the log-odds of the labels, smoothed with a prior of one toxic text in ten.
    params = np.append(
        np.zeros(num_features),
        np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 9)),
    )
    first_moment = np.zeros(num_features + 1)
    second_moment = np.zeros(num_features + 1)
    for step in range(1, _TRAINING_STEPS + 1):
        errors = _sigmoid(examples @ params + params[-1]) - labels
        gradient = examples.weighted_column_sums(errors, num_features) + sparsity
        gradient = gradient + 2 * pair_weight * pair_diffs.weighted_column_sums(
            pair_diffs @ params, num_features
        )
        gradient = np.append(gradient, errors.sum())
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        learning_rate = 0.3 * (1 - (step - 1) / _TRAINING_STEPS)
        params -= (
            learning_rate
            * first_moment
            / np.sqrt((1 - 0.9**step) * second_moment + 1e-12)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
