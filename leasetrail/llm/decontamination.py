"""Benchmark decontamination: find documents that contain a benchmark item, verbatim or within a few word edits.

Texts are compared word by word, ignoring case and punctuation; in scripts without spaces, each character is a word.
The benchmark's `EditIndex` is broadcast to the executors, and every key collision is verified by exact edit distance.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_set,
    concat,
    explode,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    unhex,
    xxhash64,
)

from leasetrail.llm.arrays import to_list_array, struct
from leasetrail.llm.edit_index import EditIndex
from leasetrail.llm.frames import unique_column_name
from leasetrail.llm.text import (
    TokenizedTexts,
    map_text_chunks,
    tokenize_alphanumeric,
    sanitize_text,
)
from leasetrail.session import materialize
from leasetrail.toolkit.keyed import join_lookup, stack

MAX_EDIT_RATIO = 0.2
RECALL = 0.99

# Bytes of benchmark text per broadcast index. Larger benchmarks are split into blocks of about this size, one pass each.
BLOCK_BYTES = 8 * 2**20
_BYTES_PER_ITEM = 200

# Scripts that do not separate words with spaces.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    max_edit_ratio: float = MAX_EDIT_RATIO,
    recall: float = RECALL,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's `doc_id` and `leaks`: the `item_id` and `edits` of every benchmark item it matches.

    An item of n words matches if some passage is within floor(n * `max_edit_ratio`) word insertions, deletions or
    substitutions of it. Exact matches are always found, matches at the maximum edit distance are found with probability
    `recall`, and nothing beyond that distance is reported.

    Null and empty texts have no matches. Items without words never match, duplicate items are reported once, and a
    null `item_id` is reported as null. Rows with null or duplicate ids are searched independently. Texts are never
    truncated, other columns are ignored, and empty input yields an empty result.
    """
    texts_df = docs_df.select("doc_id", "text")
    return _with_leaks(
        texts_df, "leaks", benchmark_df, max_edit_ratio, recall, block_bytes
    ).drop("text")


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    max_edit_ratio: float = MAX_EDIT_RATIO,
    recall: float = RECALL,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows for which `find_leaks` reports no matches, preserving all columns."""
    leaks_col = unique_column_name(docs_df, "leaks")
    annotated_df = _with_leaks(
        docs_df, leaks_col, benchmark_df, max_edit_ratio, recall, block_bytes
    )
    return annotated_df.filter(size(leaks_col) == 0).drop(leaks_col)


def _with_leaks(
    docs_df: DataFrame,
    output_col: str,
    benchmark_df: DataFrame,
    max_edit_ratio: float,
    recall: float,
    block_bytes: int,
) -> DataFrame:
    """Add each document's benchmark matches as `output_col`.

    Runs one pass per benchmark block, so a task never holds more than one index. Every pass but the last materializes
    only its matches, keyed by text digest, without the text itself.
    """
    searches = _iter_block_searches(benchmark_df, max_edit_ratio, recall, block_bytes)
    digest_col = unique_column_name(docs_df, "digest")
    match_dfs = []
    keyed_df = docs_df.withColumn(digest_col, unhex(sha2(sanitize_text("text"), 256)))
    matches = next(searches)
    for next_matches in searches:
        match_dfs.append(
            materialize(keyed_df.select(digest_col, explode(matches).alias(output_col)))
        )
        matches = next_matches
    if match_dfs:
        prior_matches_df = (
            stack(*match_dfs)
            .groupBy(digest_col)
            .agg(collect_set(output_col).alias(output_col))
        )
        docs_df = join_lookup(keyed_df, prior_matches_df, [digest_col]).drop(digest_col)
        matches = concat(coalesce(output_col, array()), matches)
    return docs_df.withColumn(output_col, sort_array(array_distinct(matches)))


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return tokenize_alphanumeric(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPTS, r" \0 ")
    )


def _iter_block_searches(
    benchmark_df: DataFrame, max_edit_ratio: float, recall: float, block_bytes: int
) -> Iterator[Column]:
    items_df = benchmark_df.select(
        "item_id", sanitize_text("text").alias("text")
    ).distinct()
    total_bytes = (
        items_df.agg(F.sum(octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 1
    )
    num_blocks = -(-total_bytes // block_bytes)
    for block_id in range(num_blocks):
        yield _build_block_search(
            items_df.filter(pmod(xxhash64("item_id", "text"), num_blocks) == block_id),
            max_edit_ratio,
            recall,
        )


def _build_block_search(
    items_df: DataFrame, max_edit_ratio: float, recall: float
) -> Column:
    """Index one block of benchmark items and return an expression that finds their matches in the `text` column."""
    table = items_df.toArrow().sort_by("text")
    item_ids = table["item_id"].combine_chunks()
    item_words = _tokenize(table["text"].combine_chunks())
    index = EditIndex(item_words.hashes(), item_words.bounds, max_edit_ratio, recall)

    def search_texts(texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        matches = sorted(
            (*pair, edits)
            for pair, edits in index.search(words.hashes(), words.bounds).items()
        )
        text_idx, item_idx, edits = np.array(matches, np.int32).reshape(-1, 3).T
        return to_list_array(
            struct(item_id=item_ids.take(item_idx), edits=edits),
            np.searchsorted(text_idx, np.arange(len(texts) + 1)),
        )

    return map_text_chunks(
        "text",
        search_texts,
        f"array<struct<item_id:{dict(items_df.dtypes)['item_id']},edits:int>>",
    )
