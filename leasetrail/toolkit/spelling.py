"""An exact edit-distance join that avoids all-pairs comparison within a block.

If a text is split into d + 1 segments, any text within d edits contains one of them near the same position (Li et al.,
"Pass-Join"), so only texts that share a segment are compared. A common segment, such as " street", has low
selectivity: it is removed from both sides, and the remainders, which are still within d edits, are split recursively.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    floor,
    inline,
    length,
    levenshtein,
    lit,
    overlay,
    substr,
    xxhash64,
)

from leasetrail.session import materialize

BUCKET_SIZE = 200


def find_fuzzy_matches(
    texts_df: DataFrame,
    known_df: DataFrame,
    max_edits: int,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return all pairs within Levenshtein distance `max_edits`, as `block`, `text`, `known_text` and `edits`.

    Both inputs have the columns `block` and `text`; only texts with the same blocking key are paired.
    """
    initial_cols = {"bucket": xxhash64("block"), "rest": col("text")}
    texts_df, known_df = (
        df.select("block", "text").distinct().withColumns(initial_cols)
        for df in (texts_df, known_df)
    )
    segments = range(max_edits + 1)
    deltas = range(-max_edits, max_edits + 1)
    index_splits = [(segment, 0, 0) for segment in segments]
    probe_splits = [
        (segment, length_diff, shift)
        for segment in segments
        for length_diff in deltas
        for shift in deltas
        if abs(shift) <= segment and abs(length_diff - shift) <= max_edits - segment
    ]

    candidate_dfs = []
    while True:
        texts_df, known_df = _split_buckets(
            texts_df, probe_splits, len(segments)
        ), _split_buckets(known_df, index_splits, len(segments))
        bucket_sizes_df = (
            known_df.filter(length("rest") > max_edits).groupBy("bucket").count()
        )
        oversized_df = materialize(
            bucket_sizes_df.filter(col("count") > bucket_size).select("bucket")
        )
        index_df = (
            known_df.join(oversized_df, "bucket", "left_anti")
            .withColumnRenamed("text", "known_text")
            .drop("rest")
        )
        candidate_dfs.append(
            texts_df.join(index_df.hint("merge"), ["block", "bucket"]).select(
                "block", "text", "known_text"
            )
        )
        if oversized_df.isEmpty():
            break
        texts_df = materialize(
            texts_df.join(oversized_df, "bucket", "left_semi").distinct()
        )
        known_df = materialize(
            known_df.join(texts_df.select("bucket").distinct(), "bucket", "left_semi")
        )

    distances_df = reduce(DataFrame.union, candidate_dfs).withColumn(
        "edits", levenshtein("text", "known_text", max_edits)
    )
    return distances_df.filter(col("edits") >= 0).distinct()


def _split_buckets(
    df: DataFrame, splits: list[tuple[int, int, int]], segment_count: int
) -> DataFrame:
    """Emit one row per split, removing that split's segment from `rest` and hashing it into `bucket`.

    Each split is a tuple of the segment index, this text's length minus the known text's, and the segment's shift.
    """
    split_structs = array(
        *(
            expr(f"struct({a} AS segment, {b} AS growth, {c} AS shift)")
            for a, b, c in splits
        )
    )
    known_length = length("rest") - col("growth")
    start, end = (
        floor((col("segment") + step) * known_length / segment_count).cast("int")
        for step in (0, 1)
    )
    segment_pos = start + col("shift") + 1
    segment_length = end - start
    return (
        df.select("*", inline(split_structs))
        .filter(known_length >= 0)
        .select(
            "block",
            "text",
            xxhash64(
                "bucket",
                known_length,
                "segment",
                substr("rest", segment_pos, segment_length),
            ).alias("bucket"),
            overlay("rest", lit(""), segment_pos, segment_length).alias("rest"),
        )
    )
