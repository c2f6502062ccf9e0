"""Corpus pipeline from raw documents to training shards: filter toxicity, deduplicate, decontaminate, mix and shard.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory with the `labels` and `benchmark` tables. It
processes the full output of the previous stage and returns rows with the columns of `docs`; the last stage adds `shard`
and `shard_position`. All stages pass extra columns through regardless of name, never truncate text, and return an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from leasetrail.llm.decontamination import drop_contaminated
from leasetrail.llm.frames import read_table
from leasetrail.llm.jaccard_join import drop_near_duplicates
from leasetrail.llm.mixing import BLOCK_SIZE, compute_damped_weights, mix_sources
from leasetrail.llm.sharding import (
    repartition_by_shard,
    compute_shard_count,
    stored_order,
)
from leasetrail.llm.toxicity import drop_toxic, train_toxicity
from leasetrail.session import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags.

    Null text is scored as empty, long text is not truncated, and duplicate rows are all kept or all dropped.
    """
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by Jaccard similarity (threshold 0.8, 5-word shingles) and keep the lowest id per cluster.

    Documents without words are not clustered and are kept. Long text is not truncated. Duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, allowing up to 20% of the item's words to differ.

    Null and empty texts are kept, long text is not truncated, and duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources using damped weights that downsample the large ones, dropping their excess rows.

    Null is treated as its own source. Every row, including duplicates, counts as one document regardless of length.
    """
    return mix_sources(docs, compute_damped_weights(docs, BLOCK_SIZE), BLOCK_SIZE)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add a `shard` column and repartition so that each shard is in a single partition, in mixture order.

    Rows are assigned by id, falling back to text of any length, so duplicates share a shard. No rows are dropped.
    """
    return repartition_by_shard(docs, compute_shard_count(docs), order=stored_order())


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to the shared directory for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
