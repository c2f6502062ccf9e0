"""Tests that every prefix of the mixed output follows the source weights."""

import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import ceil, floor
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    every,
    expr,
    greatest,
    length,
    lit,
    struct,
)

from leasetrail.llm.earliest_deadline import schedule_earliest_deadline_first
from leasetrail.llm.mixing import (
    OTHER_SOURCES,
    compute_damped_weights,
    mix_sources,
    schedule_sources,
    to_integer_weights,
)
from leasetrail.llm.queries import source_mixture
from tests.llm.corpora import corpus, get_executed_plan, with_clashing_columns


def sources(spark, sizes: dict):
    names = [name for name, size in sizes.items() for _ in range(size)]
    return corpus(spark, ["x" * (i % 7) for i in range(len(names))], sources=names)


def brute_force_schedule(weights: dict, num_slots: int) -> list[tuple]:
    """Return (source, block, release, deadline) for each slot, picking the released block with the earliest deadline."""
    shares = {s: Fraction(w, sum(weights.values())) for s, w in weights.items()}
    block_counts = Counter()
    schedule = []
    for slot in range(num_slots):
        candidates = [
            (
                s,
                block_counts[s],
                floor(block_counts[s] / w),
                ceil((block_counts[s] + 1) / w),
            )
            for s, w in shares.items()
        ]
        schedule.append(
            min(
                (block for block in candidates if block[2] <= slot),
                key=lambda block: block[3],
            )
        )
        block_counts[schedule[-1][0]] += 1
    return schedule


def max_deviation(schedule_df, weights_df) -> float:
    """Return the largest deviation, in blocks, of any source from its exact target.

    Lead is measured just after each slot and lag just before it.
    """
    period = weights_df.agg(F.sum("weight")).first()[0]
    blocks = (
        schedule_df.where("selected")
        .select("source", "block", "slot")
        .distinct()
        .join(weights_df, "source")
    )
    lead = expr(f"(block + 1) * {period} - (slot + 1) * weight")
    lag = expr(f"slot * weight - block * {period}")
    max_scaled_deviation, *counts = blocks.agg(
        F.max(greatest(lead, lag)),
        count("*"),
        count_distinct("slot"),
        F.max("slot") + 1,
    ).first()
    assert len(set(counts)) == 1, "every slot holds exactly one block"
    return max_scaled_deviation / period


def count_text_shuffles(plan) -> int:
    """Count the Exchange nodes in a physical plan whose schema includes `text`, even as a nested field."""
    children = plan.children()
    child_shuffles = sum(
        count_text_shuffles(children.apply(index)) for index in range(children.size())
    )
    return child_shuffles + (
        plan.nodeName() == "Exchange" and "text:string" in plan.schema().catalogString()
    )


@pytest.mark.parametrize("fan_out", [6, 1000])
def test_parallel_range_scheduling_matches_sequential_order(spark, fan_out):
    rng = Random(fan_out)
    weights = dict(
        enumerate(
            [300, 131, *(rng.randint(1, 3) ** rng.randint(1, 3) for _ in range(40))]
        )
    )
    period = sum(weights.values())
    expected = [
        (deadline * 100 + source, release, deadline)
        for source, _, release, deadline in brute_force_schedule(weights, period)
    ]
    jobs = spark.createDataFrame(
        sorted(expected), "key long, release long, deadline long"
    )
    actual = (
        schedule_earliest_deadline_first(jobs, period - 50, fan_out)
        .sort("slot")
        .collect()
    )
    assert actual == [(key, slot) for slot, (key, _, _) in enumerate(expected[:-50])]


def test_schedule_matches_earliest_deadline_first(spark):
    sizes = {None: 40, "a": 300, "b": 25, "c": 31}
    weights = {None: 1, "a": 7, "b": 1, "c": 1}
    rows = schedule_sources(sources(spark, sizes), weights, block_size=3).collect()
    expected = brute_force_schedule(weights, 200)
    cutoff_slot = next(
        slot
        for slot, (source, block, _, _) in enumerate(expected)
        if block * 3 >= sizes[source]
    )
    assert all(
        (row.source, row.block, row.release, row.deadline) == expected[row.slot]
        for row in rows
    )
    assert all(
        row.selected == (row.slot < cutoff_slot) and row.block == row.source_offset // 3
        for row in rows
    )
    for source, size in sizes.items():
        assert sorted(
            row.source_offset for row in rows if row.source == source
        ) == list(range(size))


def test_mixing_preserves_rows_regardless_of_partitioning(spark):
    docs = with_clashing_columns(sources(spark, {"a": 60, "b": 10, "unwanted": 5}))
    weights = {"a": 0.4, "b": 0.2, "absent": 0.4, "unwanted": 0}
    mixed = mix_sources(docs, weights)
    assert mixed.columns == docs.columns
    assert [row.source for row in mixed.collect()] == list("aab" * 10 + "aa")
    assert mixed.collect() == mix_sources(docs.repartition(7), weights).collect()
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", get_executed_plan(mixed)
    )


def test_text_is_shuffled_only_twice_with_broadcast_disabled(
    spark, configured, tmp_path
):
    sources(spark, {"a": 60, "b": 10}).write.parquet(f"{tmp_path}/docs")
    with configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    ):
        mixed = mix_sources(spark.read.parquet(f"{tmp_path}/docs"), {"a": 2, "b": 1})
        assert [row.source for row in mixed.collect()] == list("aab" * 10 + "aa")
        assert count_text_shuffles(mixed._jdf.queryExecution().executedPlan()) == 2


def test_rows_with_duplicate_or_null_ids_get_distinct_positions(spark):
    rng = Random(1)
    column_values = (
        [None, None, 1, 2, 3],
        [None, "", "x", "yy", "zzzzz"],
        [None, "a", "b", "c"],
    )
    rows = [tuple(map(rng.choice, column_values)) for _ in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = {"a": 3, None: 1, OTHER_SOURCES: 2}
    size = greatest(length("text"), lit(1)).cast("long")
    nested_df = docs.select(
        "doc_id", "source", size.alias("size"), struct("*").alias("whole")
    )
    schedule_df = (
        schedule_sources(nested_df, weights, 4, col("size"))
        .where("selected")
        .sort("slot", "source_offset")
    )
    expected = schedule_df.select("whole.*").collect()
    assert len(set(expected)) < len(expected) < len(rows)
    assert mix_sources(docs, weights, 4, size).collect() == expected


def test_no_rows_lost_with_hash_collisions_or_nondeterministic_columns(spark):
    # Spark's hash functions skip nulls, so each pair of these rows collides.
    rows = [
        (doc_id, *rest, "a")
        for doc_id in (None, 1)
        for rest in (("en", None), (None, "en"))
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string"
    )
    assert Counter(map(tuple, mix_sources(docs, {"a": 1}).collect())) == Counter(rows)
    nondeterministic_df = sources(spark, {"a": 20}).withColumn(
        "stamp", expr("reflect('java.util.UUID', 'randomUUID')")
    )
    assert (
        len(
            {row.doc_id for row in mix_sources(nondeterministic_df, {"a": 1}).collect()}
        )
        == 20
    )


def test_block_size_can_be_measured_in_characters(spark):
    rows = (
        schedule_sources(sources(spark, {"a": 50}), {"a": 1}, 10, length("text"))
        .sort("source_offset")
        .collect()
    )
    offsets = accumulate((max(len(row.text), 1) for row in rows[:-1]), initial=0)
    assert [(row.source_offset, row.slot) for row in rows] == [
        (offset, offset // 10) for offset in offsets
    ]


def test_edge_case_rows_each_get_a_slot(spark):
    docs = corpus(
        spark,
        [None, "", "same", "same", "x" * 10**6, "y"],
        [None, None, 1, 1, 1, 2],
        [*"aaaaa", "other"],
    )
    rows = schedule_sources(with_clashing_columns(docs), {"a": 1}).collect()
    assert sorted(row.slot for row in rows if row.selected) == list(range(5))
    assert [
        (row.slot, row.weight, row.selected) for row in rows if row.source == "other"
    ] == [(None, None, False)]
    assert Counter(mix_sources(docs, {"a": 1}).collect()) == Counter(
        docs.where("source = 'a'").collect()
    )
    assert mix_sources(docs, {}).isEmpty()
    assert mix_sources(
        corpus(spark, []), compute_damped_weights(corpus(spark, []))
    ).isEmpty()


def test_damped_weights_downsample_only_large_sources(spark):
    docs = sources(spark, {"hot": 90, "a": 20, "b": 9, None: 1})
    assert dict(compute_damped_weights(docs).collect()) == {
        "hot": 52,
        "a": 20,
        "b": 9,
        None: 1,
    }
    source_counts = Counter(
        row.source for row in mix_sources(docs, compute_damped_weights(docs)).collect()
    )
    assert abs(source_counts["hot"] - source_counts.total() * 52 / 82) < 1
    assert (source_counts["a"], source_counts["b"], source_counts[None]) == (20, 9, 1)


def test_high_precision_weights_are_applied_exactly(spark):
    assert to_integer_weights({"a": 0.5, "b": 0.3, "c": 0.2, "d": None}) == {
        "a": 5,
        "b": 3,
        "c": 2,
    }
    weights = {"a": 10**12 + 1, "b": 3 * 10**11, "tiny": 1}
    assert to_integer_weights(weights) == weights
    mixed = [
        row.source
        for row in mix_sources(
            sources(spark, {"a": 300, "b": 99, "tiny": 2}), weights
        ).collect()
    ]
    assert mixed.count("a") == 300 and mixed == [
        source for source, *_ in brute_force_schedule(weights, len(mixed))
    ]
    with pytest.raises(ValueError):
        to_integer_weights({"a": -1})


def test_unlisted_sources_share_catch_all_weight(spark):
    docs = sources(spark, {"a": 40, "b": 3, "c": 2, None: 1, "unwanted": 5})
    mixed = [
        row.source
        for row in mix_sources(
            docs, {"a": 2, "unwanted": 0, OTHER_SOURCES: 1}
        ).collect()
    ]
    assert [source == "a" for source in mixed] == [True, True, False] * 6 + [True, True]
    assert Counter(mixed) == {"a": 14, "b": 3, "c": 2, None: 1}


@pytest.mark.parametrize(
    "rows, source",
    [
        (2_000_000, "IF(id % 3 = 0, 'hot', string(int(700 * pow(id / 2000000, 0.4))))"),
        (
            400_000,
            "CASE WHEN id < 200000 THEN string(id) WHEN id % 4 = 0 THEN 'mid' ELSE 'hot' END",
        ),
    ],
    ids=["700 unequal sources", "200,000 tiny sources"],
)
def test_source_deviation_stays_below_one_block_on_large_corpus(
    spark, tmp_path, rows, source
):
    docs = spark.range(rows).select(
        col("id").alias("doc_id"), expr(source).alias("source")
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    schedule_df = source_mixture(spark, str(tmp_path))
    weights_df = compute_damped_weights(docs, 4)
    assert max_deviation(schedule_df, weights_df) < 1
    source_stats = schedule_df.groupBy("source").agg(
        count("*").alias("rows"), every("selected").alias("whole")
    )
    assert source_stats.where("NOT whole").agg(
        F.min("rows") > 1000, bool_or(col("source") == "hot")
    ).first() == (1, 1)
