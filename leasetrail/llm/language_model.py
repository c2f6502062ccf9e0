"""Score texts with a hidden Markov language model trained by Baum-Welch (Rabiner, "A Tutorial on HMMs", 1989).

Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end token appended. Hidden states emit symbols. The
end token and each frequent word have a dedicated symbol. Other words are bucketed by suffix into shared symbols, whose
probability is divided among the words using add-one smoothing, with one pseudo-count reserved for unseen words. This
keeps the matrices at a fixed size, while the word counts cover the full vocabulary and stay in a DataFrame.

Words are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from leasetrail.llm.arrays import (
    HashIndex,
    to_binary_array,
    from_bytes,
    to_list_array,
    mix64,
    struct,
    segment_sums,
    from_list_array,
)
from leasetrail.llm.hidden_markov import HiddenMarkov
from leasetrail.llm.text import (
    CHUNK_BYTES,
    iter_chunk_slices,
    map_text_chunks,
    sanitize_text,
    tokenize_whitespace_lower,
)
from leasetrail.session import materialize

# A word gets a dedicated symbol if its count is >= 2 and its relative frequency is >= 2^-15, so at most 2^15 words do.
_MAX_DEDICATED_SYMBOLS = 2**15
_NUM_SHARED_SYMBOLS = 2**10
_SYMBOL_DTYPE = np.dtype("<u2")

_END_TOKEN = np.uint64(0)


@dataclass(frozen=True)
class _Lexicon:
    """The vocabulary broadcast to every task: the end token, followed by words in descending order of frequency."""

    index: HashIndex
    counts: np.ndarray
    own_symbols: int

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's rank in the lexicon (-1 if absent) and its symbol."""
        ranks = self.index.find(tokens)
        shared_symbols = (tokens & np.uint64(_NUM_SHARED_SYMBOLS - 1)).astype(np.int32)
        return ranks, np.where(
            (ranks >= 0) & (ranks < self.own_symbols),
            ranks + _NUM_SHARED_SYMBOLS,
            shared_symbols,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `rare_words` holds the `token` and `count` of every training word not in the lexicon."""

    chain: HiddenMarkov
    lexicon: _Lexicon
    rare_words: DataFrame
    symbol_shares: np.ndarray
    train_tokens: int
    vocabulary_size: int
    log_likelihoods: tuple[float, ...]


def train_language_model(
    docs: DataFrame, states: int = 8, passes: int = 5, lexicon_size: int = 2**20
) -> LanguageModel:
    """Count all tokens in the `text` column, then run `passes` Baum-Welch iterations over the full corpus.

    Words with a relative frequency of at least 1 / `lexicon_size` are broadcast, which caps their number at
    `lexicon_size` and leaves no hot keys among the rest. Null texts are treated as empty, and duplicate rows are
    counted each time. Empty input produces a model with an empty vocabulary and uniform emissions.
    """
    texts = docs.select(sanitize_text("text").alias("text"))
    counts = texts.mapInArrow(_count_tokens, "token long, count long")
    counts = materialize(counts.groupBy("token").agg(F.sum("count").alias("count")))
    total_tokens, vocabulary_size = counts.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    in_lexicon = (col("count") * lexicon_size >= total_tokens) | (
        col("token") == int(_END_TOKEN)
    )
    lexicon = _build_lexicon(counts.filter(in_lexicon).toArrow(), total_tokens)
    rare_words = counts.filter(~in_lexicon)
    symbol_counts, symbol_denominators = _symbol_totals(lexicon, rare_words)

    def encode(chunk: pa.Array) -> pa.Array:
        tokens, bounds = _tokenize(chunk)
        return to_binary_array(lexicon.look_up(tokens)[1].astype(_SYMBOL_DTYPE), bounds)

    sequences = materialize(
        texts.select(map_text_chunks("text", encode, "binary").alias("symbols"))
    )
    hmm = HiddenMarkov.initial(states, symbol_counts)
    log_likelihoods = []
    for _ in range(passes):
        expected_counts, log_likelihood = _expected_counts(sequences, hmm)
        hmm = HiddenMarkov.from_counts(expected_counts, symbol_counts)
        log_likelihoods.append(log_likelihood)
    return LanguageModel(
        hmm,
        lexicon,
        rare_words,
        symbol_denominators,
        total_tokens,
        vocabulary_size,
        tuple(log_likelihoods),
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score`.

    `score` is the log10 probability of the full text, summed over all state sequences by the scaled forward algorithm.
    `base_score` is the baseline score from a unigram model with add-one smoothing. A null or empty text consists of
    just the end token. Rows with null or duplicate ids are scored independently, other columns are ignored, and empty
    input produces empty output.
    """
    lexicon = model.lexicon
    hmm = model.chain
    log_denominators = np.log10(model.symbol_shares)

    def compute_stats(texts: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays(
            [
                _encode_texts(texts[chunk], lexicon, log_denominators)
                for chunk in iter_chunk_slices(texts)
            ]
        )
        stats = {
            field.name: encoded.field(field.name)
            for field in encoded.type
            if field.name != "symbols"
        }
        return struct(
            **stats,
            chain=hmm.log10_likelihoods(*from_list_array(encoded.field("symbols"))),
        )

    schema = "n_tokens long, known long, counts double, shares double, rare array<long>, chain double"
    # The forward pass is vectorized across all texts in a chunk, so larger chunks need fewer steps overall.
    stats_col = map_text_chunks(
        "text", compute_stats, schema, chunk_bytes=32 * CHUNK_BYTES
    )
    doc_stats = docs.select("doc_id", stats_col.alias("text")).select(
        "doc_id", "text.*"
    )
    doc_stats = materialize(doc_stats.withColumn("row", monotonically_increasing_id()))
    rare_word_stats = (
        doc_stats.select("row", explode("rare").alias("token"))
        .join(model.rare_words, "token")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_counts"),
        )
    )
    log_counts = col("counts") + zeroifnull("rare_counts")
    log_total = float(np.log10(model.train_tokens + model.vocabulary_size + 1))
    return doc_stats.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("known") + zeroifnull("rare_known")).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (col("chain") + log_counts - col("shares")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes and per-text offsets. The low bits of each hash encode the word's suffix bucket."""
    words = tokenize_whitespace_lower(texts)
    suffix_mask = np.uint64(_NUM_SHARED_SYMBOLS - 1)
    hashes = (words.hashes() & ~suffix_mask) | (mix64(words.suffixes(3)) & suffix_mask)
    return np.insert(hashes, words.bounds[1:], _END_TOKEN), words.bounds + np.arange(
        len(words.bounds)
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in (
            batch["text"][chunk]
            for chunk in iter_chunk_slices(batch["text"], 16 * CHUNK_BYTES)
        ):
            tokens = np.concatenate(
                [_tokenize(texts[chunk])[0] for chunk in iter_chunk_slices(texts)]
            )
            yield pa.record_batch(
                [*np.unique(tokens.view(np.int64), return_counts=True)],
                ["token", "count"],
            )


def _build_lexicon(frequent_words: pa.Table, total_tokens: int) -> _Lexicon:
    tokens = frequent_words["token"].to_numpy().view(np.uint64)
    counts = frequent_words["count"].to_numpy()
    if _END_TOKEN not in tokens:
        tokens = np.append(tokens, _END_TOKEN)
        counts = np.append(counts, 0)
    order = np.lexsort((tokens, -counts, tokens != _END_TOKEN))
    num_dedicated = np.count_nonzero(
        (
            counts * _MAX_DEDICATED_SYMBOLS
            >= max(total_tokens, 2 * _MAX_DEDICATED_SYMBOLS)
        )
        | (tokens == _END_TOKEN)
    )
    return _Lexicon(HashIndex(tokens[order]), counts[order], int(num_dedicated))


def _symbol_totals(
    lexicon: _Lexicon, rare_words: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's training token count and the add-one smoothing denominator for its words."""
    symbols = lexicon.look_up(lexicon.index.hashes)[1]
    num_symbols = _NUM_SHARED_SYMBOLS + lexicon.own_symbols
    token_counts = np.bincount(symbols, lexicon.counts, num_symbols)
    word_counts = np.bincount(symbols, minlength=num_symbols)
    suffix_totals = rare_words.groupBy(
        col("token").bitwiseAND(_NUM_SHARED_SYMBOLS - 1)
    ).agg(F.sum("count"), count("*"))
    for symbol, rare_token_count, rare_word_count in suffix_totals.collect():
        token_counts[symbol] += rare_token_count
        word_counts[symbol] += rare_word_count
    return token_counts, token_counts + word_counts + (
        np.arange(num_symbols) < _NUM_SHARED_SYMBOLS
    )


def _expected_counts(
    sequences: DataFrame, hmm: HiddenMarkov
) -> tuple[np.ndarray, float]:
    """Run the E-step: accumulate expected counts per partition, then sum the partial counts by matrix row."""
    state_cols = [f"state{state}" for state in range(hmm.states)]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts, log_likelihood = hmm.no_counts(), 0.0
        for batch in batches:
            log_likelihood += hmm.add_expected_counts(
                *from_bytes(batch["symbols"], _SYMBOL_DTYPE), counts
            )
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [
                nonzero_rows,
                np.where(nonzero_rows == 0, log_likelihood, 0),
                *counts[nonzero_rows].T,
            ],
            ["row", "fit", *state_cols],
        )

    partial_counts = sequences.mapInArrow(
        aggregate_partition,
        ", ".join(["row long", *(f"{name} double" for name in ["fit", *state_cols])]),
    )
    agg_exprs = F.sum("fit").alias("fit"), array(*map(F.sum, state_cols)).alias(
        "counts"
    )
    aggregated = partial_counts.groupBy("row").agg(*agg_exprs).toArrow()
    total_counts = hmm.no_counts()
    total_counts[aggregated["row"].to_numpy()] = from_list_array(aggregated["counts"])[
        0
    ].reshape(-1, hmm.states)
    return total_counts, float(aggregated["fit"].to_numpy().sum())


def _encode_texts(
    texts: pa.Array, lexicon: _Lexicon, log_denominators: np.ndarray
) -> pa.StructArray:
    """Return each text's symbols, its token statistics from the lexicon, and the `rare` tokens left to look up."""
    tokens, bounds = _tokenize(texts)
    ranks, symbols = lexicon.look_up(tokens)
    counts = np.where(ranks >= 0, lexicon.counts[ranks], 0)
    rare_indices = np.flatnonzero(ranks < 0)
    return struct(
        symbols=to_list_array(symbols, bounds),
        n_tokens=np.diff(bounds),
        known=segment_sums(counts > 0, bounds),
        counts=segment_sums(np.log10(counts + 1), bounds),
        shares=segment_sums(log_denominators[symbols], bounds),
        rare=to_list_array(tokens[rare_indices], np.searchsorted(rare_indices, bounds)),
    )
