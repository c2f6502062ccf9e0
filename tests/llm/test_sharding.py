"""Tests that shards are balanced, stay stable when resharding, and preserve every row."""

import json
from collections import Counter
from hashlib import sha256

import pytest

from leasetrail.llm.sharding import (
    assign_shards,
    repartition_by_shard,
    build_lookup_table,
    compute_shard_count,
    stored_order,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    get_executed_plan,
    with_clashing_columns,
)


@pytest.mark.parametrize("shards, size", [(1, 2), (7, 7), (12, 101), (100, 65_537)])
def test_slot_counts_per_shard_differ_by_at_most_one(shards, size):
    slot_counts = Counter(build_lookup_table(shards, size))
    assert (
        set(slot_counts) == set(range(shards))
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )


@pytest.mark.parametrize("shards, size", [(1, 2), (3, 7), (12, 101), (9, 1009)])
def test_lookup_table_matches_naive_maglev_hashing(shards, size):
    preference_lists, slot_to_shard = [], {}
    for shard in range(shards):
        shard_hash = int(sha256(f"shard-{shard}".encode()).hexdigest(), 16)
        preference_lists.append(
            [
                (shard_hash + rank * (shard_hash // size % (size - 1) + 1)) % size
                for rank in range(size)
            ]
        )
        assert sorted(preference_lists[-1]) == list(range(size))
    for turn in range(size):
        slot = preference_lists[turn % shards][0]
        slot_to_shard[slot] = turn % shards
        preference_lists = [
            [candidate for candidate in preferences if candidate != slot]
            for preferences in preference_lists
        ]
    assert dict(enumerate(build_lookup_table(shards, size))) == slot_to_shard


def test_lookup_table_size_is_fixed_and_too_many_shards_raise(spark):
    before = build_lookup_table(1310)
    after = build_lookup_table(1311)
    assert (
        len(before) == len(after)
        and sum(old != new for old, new in zip(before, after)) < len(before) / 100
    )
    with pytest.raises(ValueError, match="moves nearly all rows"):
        assign_shards(corpus(spark, ["a"]), 6554)


def test_shards_preserve_sort_order_with_uneven_file_sizes(spark, tmp_path):
    docs = corpus(spark, [sha256(bytes(i)).hexdigest() * (i // 40) for i in range(400)])
    docs.repartitionByRange(7, "doc_id").sortWithinPartitions("doc_id").write.parquet(
        f"{tmp_path}/sorted"
    )
    rows = (
        repartition_by_shard(
            spark.read.parquet(f"{tmp_path}/sorted"), 3, order=stored_order()
        )
        .sort("doc_id")
        .collect()
    )
    for shard in range(3):
        positions = [row.shard_position for row in rows if row.shard == shard]
        assert positions == list(range(len(positions)))


def test_adding_shard_reassigns_few_slots():
    before = build_lookup_table(40)
    after = build_lookup_table(41)
    assert sum(old != new for old, new in zip(before, after)) < 1.5 * len(before) / 41


@pytest.mark.parametrize("shards, size", [(0, 7), (3, 100), (8, 7), (1, 1)])
def test_rejects_invalid_lookup_table_parameters(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_assigns_shards_from_lookup_table_without_shuffle(spark):
    sharded_df = assign_shards(corpus(spark, ["the same text"] * 4000), 8)
    lookup_table = build_lookup_table(8)
    hashed_df = sharded_df.selectExpr("shard", "xxhash64(doc_id)")
    assert all(
        shard == lookup_table[key % len(lookup_table)]
        for shard, key in hashed_df.collect()
    )
    assert all(
        400 < count < 600 for _, count in sharded_df.groupBy("shard").count().collect()
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        sharded_df
    ) and "hashpartitioning" not in get_executed_plan(sharded_df)


def test_write_shards_round_trips_all_rows(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", *map(str, range(40))]
    docs = corpus(spark, texts, [*range(len(EDGE_CASE_TEXTS)), 9, 9, *[None] * 40])
    written_df = write_shards(docs, 4, str(tmp_path / "shards")).drop("shard_position")
    assert json.loads((tmp_path / "shards" / "_sharding.json").read_text()) == {
        "shards": 4,
        "table_size": 65_537,
    }
    assert Counter(written_df.drop("shard").collect()) == Counter(docs.collect())
    assert Counter(written_df.collect()) == Counter(assign_shards(docs, 4).collect())
    assert written_df.filter("doc_id IS NULL").select("shard").distinct().count() == 4
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == 4


def test_handles_extra_columns_and_empty_input(spark, tmp_path):
    docs = with_clashing_columns(corpus(spark, ["a", "b"]))
    assert (
        repartition_by_shard(docs, 3)
        .drop("shard", "shard_position")
        .sort("doc_id")
        .collect()
        == docs.collect()
    )
    assert assign_shards(assign_shards(docs, 3), 1).select("shard").collect() == [
        (0,),
        (0,),
    ]
    assert write_shards(corpus(spark, []), 2, str(tmp_path / "none")).isEmpty()
    assert (
        compute_shard_count(docs),
        compute_shard_count(docs, rows_per_shard=1, at_least=1),
    ) == (32, 2)
