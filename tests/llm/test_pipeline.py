"""End-to-end tests on a synthetic corpus: each stage drops the expected rows and keeps clean documents."""

from collections import Counter
from random import Random

import corpus_pipeline
from leasetrail.llm.queries import source_mixture
from leasetrail.session import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    random_words,
    with_clashing_columns,
)


def write_tables(spark, data_dir, docs, labels, items) -> str:
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_expected_rows(spark, tmp_path):
    rng = Random(1)
    item = " ".join(random_words(rng, 25))
    texts = [" ".join(random_words(rng, 100, 300)) for _ in range(400)]
    toxic_ids = range(0, 400, 8)
    duplicate_ids = (101, 102, 103)
    contaminated_ids = (201, 202)
    for doc_id in toxic_ids:
        texts[doc_id] += " vile vile"
    for doc_id in duplicate_ids:
        texts[doc_id] = texts[99] + " again" * (doc_id - 101)
    for doc_id in contaminated_ids:
        texts[doc_id] += f" {item}"
    sources = (
        ["hot"] * 280 + ["a", "b", None] * 40 + ["odd"] * (len(EDGE_CASE_TEXTS) + 2)
    )
    ids = [*range(400 + len(EDGE_CASE_TEXTS)), None, None]
    docs = with_clashing_columns(
        corpus(spark, [*texts, *EDGE_CASE_TEXTS, "twice", "twice"], ids, sources)
    )
    data_dir = write_tables(
        spark,
        tmp_path,
        docs,
        [(n, int(n in toxic_ids)) for n in range(300)],
        [(1, item), (None, None)],
    )

    removed_by_stage, input_columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        ids_before, docs = Counter(row.doc_id for row in docs.collect()), materialize(
            stage(spark, docs, data_dir)
        )
        removed_by_stage[name] = set(
            ids_before - Counter(row.doc_id for row in docs.collect())
        )
        assert docs.columns == input_columns + ["shard", "shard_position"] * (
            name == "sharding"
        )
    removed_by_mixing = removed_by_stage.pop("mixing")
    assert not removed_by_stage.pop("sharding")
    assert removed_by_stage == {
        "toxicity": {*toxic_ids},
        "jaccard_join": {*duplicate_ids, None},
        "decontamination": {*contaminated_ids},
    }
    assert len(removed_by_mixing) > 50 and all(
        sources[doc_id] == "hot" for doc_id in removed_by_mixing
    )


def test_shards_preserve_mixture_order(spark, tmp_path, monkeypatch, configured):
    rng = Random(2)
    sources = rng.choices(["hot", "warm", "cool", None], [20, 6, 3, 1], k=1500)
    docs = corpus(
        spark,
        [" ".join(random_words(rng, rng.randrange(60))) for _ in sources],
        sources=sources,
    )
    data_dir = write_tables(spark, tmp_path, docs.repartition(5), [], [])
    sort_keys = {
        row.doc_id: (row.slot, row.source_offset)
        for row in source_mixture(spark, data_dir).collect()
    }
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = corpus_pipeline.run(spark, data_dir).collect()
    for shard in range(32):
        shard_rows = [
            (row.shard_position, sort_keys[row.doc_id])
            for row in rows
            if row.shard == shard
        ]
        assert len(shard_rows) > 10 and shard_rows == list(
            enumerate(sorted(sort_key for _, sort_key in shard_rows))
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, corpus(spark, []), [], [])
    )
    assert (result.columns, result.count()) == (
        ["doc_id", "text", "source", "shard", "shard_position"],
        0,
    )
