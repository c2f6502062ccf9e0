"""Group rare spelling variants under a frequent word at edit distance 1.

Neighbours are found by scanning sorted word lists (see `sorted_scan`). Blocking keeps any one task from receiving the
whole vocabulary: two neighbours differ in length by at most one, and a single edit leaves either their first or their
second half unchanged. Each candidate list therefore holds words of two adjacent lengths that share one half. Oversized
lists are split recursively on the remaining characters, which loses no pairs however many words share a stem.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    shiftright,
    struct,
    translate,
    when,
    xxhash64,
)

from leasetrail.llm.sorted_scan import SortedWordLists
from leasetrail.session import materialize
from leasetrail.toolkit.keyed import join_lookup, stack

LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"

# Longer lists are split until their words differ in at most two letters. Also the approximate batch size per task.
MAX_LIST_WORDS = 50_000


def extract_words(
    docs: DataFrame, letters: str = LATIN_LETTERS, min_length: int = 1
) -> DataFrame:
    """Return `doc_id` and `word` for every maximal run of `min_length` or more `letters`, lowercasing only A-Z.

    Texts are never truncated, null or empty texts yield no words, and duplicate rows are not deduplicated.
    """
    tokens = regexp_extract_all("text", lit(f"{letters}{{{min_length},}}"), 0)
    token = col("run")
    ascii_lowercased = translate(token, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = when(octet_length(token) == length(token), lower(token)).otherwise(
        ascii_lowercased
    )
    return docs.select("doc_id", explode(tokens).alias("run")).select(
        "doc_id", lowercased.alias("word")
    )


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Build the vocabulary: each `word` of at least `min_length` code points with a count `n` of at least `min_count`."""
    counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    # A single predicate is not pushed below the aggregation, so each occurrence's word is computed only once.
    return counts.filter(when(length("word") >= min_length, col("n")) >= min_count)


def group_spelling_variants(
    vocabulary: DataFrame, ratio: float = 2, max_list_words: int = MAX_LIST_WORDS
) -> DataFrame:
    """Return each `word` and its count `n` with its canonical `form`, `form_n`, `root` and neighbour count `n_near`.

    Neighbours differ by exactly one inserted, deleted or substituted code point. `form` is the most frequent neighbour
    (ties broken by code-point order), provided it is at least `ratio` times as frequent as the word; otherwise it is
    null. `root` is the end of the chain of forms, or the word itself if it has no form.

    Counts of duplicate words are summed. Null and empty words are dropped, as are words without a positive count.
    Words may have any length, other columns are ignored, and empty input gives empty output.
    """
    if ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variant, so the ratio must exceed 1."
        )
    word_counts = (
        vocabulary.select("word", "n").groupBy("word").agg(F.sum("n").alias("n"))
    )
    words = materialize(word_counts).filter((col("word") != "") & (col("n") > 0))
    symmetric_pairs = array(
        struct("word", (-col("other_n")).alias("rank"), "other"),
        struct(
            col("other").alias("word"),
            (-col("n")).alias("rank"),
            col("word").alias("other"),
        ),
    )
    top_neighbour = F.min(when(isnotnull("other"), struct("rank", "other")))
    neighbours = (
        stack(
            words,
            find_one_edit_pairs(words, max_list_words).select(inline(symmetric_pairs)),
        )
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            count("other").alias("n_near"),
            top_neighbour.alias("best"),
        )
    )
    form_n = -col("best.rank")
    has_form = form_n >= ratio * col("n")
    forms = neighbours.withColumns(
        {"form": when(has_form, col("best.other")), "form_n": when(has_form, form_n)}
    )
    return _with_roots(materialize(forms.drop("best"))).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def find_one_edit_pairs(
    words: DataFrame, max_list_words: int = MAX_LIST_WORDS
) -> DataFrame:
    """Return each pair of distinct, non-empty `words` at edit distance 1 once, as `word`, `n`, `other`, `other_n`."""
    entries, entry_count = _build_candidate_lists(words, max_list_words)
    infix = col("word").substr(
        col("front") + 1, length("word") - col("front") - col("back")
    )
    num_tasks = max(
        -(-entry_count // max_list_words),
        int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        entries.select(
            "list",
            "word",
            "n",
            "size",
            infix.alias("rest"),
            pmod(xxhash64("list"), num_tasks).alias("task"),
        )
        .groupBy("task")
        .applyInArrow(
            _scan_candidate_lists, "word string, n long, other string, other_n long"
        )
        .distinct()
    )


def _build_candidate_lists(words: DataFrame, max_words: int) -> tuple[DataFrame, int]:
    """Return one entry per word and candidate `list` it belongs to, along with an entry count.

    Words in a list share a `front`-letter prefix and a `back`-letter suffix, with `size` or `size` + 1 letters between.
    """
    sizes = explode(array(length("word"), length("word") - 1))
    pending = words.select(
        "word", "n", sizes.alias("size"), lit(0).alias("front"), lit(0).alias("back")
    )
    completed, entry_count = [], 0
    while True:
        entries = materialize(
            pending.select("word", "n", inline(_split_list()))
        ).withColumn("list", _list_key())
        oversized = materialize(
            entries.filter("size > 1")
            .groupBy("list")
            .count()
            .filter(col("count") > max_words)
        )
        entry_count += entries.count()
        if oversized.isEmpty():
            return stack(*completed, entries), entry_count
        completed.append(join_lookup(entries, oversized, ["list"], "left_anti"))
        pending = join_lookup(entries, oversized, ["list"], "left_semi")


def _split_list() -> Column:
    """Split an entry's list into two sublists, keyed on the first and second half of its remaining letters."""
    size = col("size")
    front = col("front")
    back = col("back")
    half = shiftright("size", 1)
    by_prefix = struct((size - half).alias("size"), (front + half).alias("front"), back)
    by_suffix = struct(half.alias("size"), front, (back + size - half).alias("back"))
    return when(size > 1, array(by_prefix, by_suffix)).when(size == 1, array(by_prefix))


def _list_key() -> Column:
    affixes = F.left("word", "front"), F.right("word", "back")
    return concat_ws(" ", "size", "front", *affixes)


def _scan_candidate_lists(entries: pa.Table) -> pa.Table:
    """Query each list with its shorter words. Shared affixes are skipped because they cannot affect edit distance."""
    entries = entries.sort_by(
        [("list", "ascending"), ("rest", "ascending")]
    ).combine_chunks()
    is_list_start = np.append(
        True, pc.not_equal(entries["list"][1:], entries["list"][:-1]).to_numpy()
    )
    lists = SortedWordLists(entries["rest"].to_pylist(), is_list_start)
    query, match, _ = lists.one_edit_from(
        np.flatnonzero(lists.lengths == entries["size"].to_numpy())
    )
    dedup_mask = (query < match) | (lists.lengths[query] < lists.lengths[match])
    left, right = (
        entries.select(["word", "n"]).take(indices[dedup_mask])
        for indices in (query, match)
    )
    return pa.table([*left.columns, *right.columns], ["word", "n", "other", "other_n"])


def _with_roots(words: DataFrame) -> DataFrame:
    """Add `root` by pointer jumping. Counts grow geometrically along a chain of forms, so a few iterations suffice."""
    ancestors = words.filter(isnotnull("form")).select(
        "word", col("form").alias("root")
    )
    while True:
        next_hops = materialize(
            join_lookup(ancestors, ancestors.toDF("root", "further"), ["root"])
        )
        ancestors = next_hops.select("word", coalesce("further", "root").alias("root"))
        if next_hops.filter(isnotnull("further")).isEmpty():
            return words.join(ancestors, "word", "left").withColumn(
                "root", coalesce("root", "word")
            )
