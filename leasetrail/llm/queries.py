"""Jobs that run each corpus operator on the tables in a data directory, using production parameters."""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    broadcast,
    col,
    concat_ws,
    crc32,
    equal_null,
    get,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    transform,
    trim,
    try_sum,
)

from leasetrail.llm.centroid_clustering import cluster_vectors
from leasetrail.llm.decontamination import find_leaks
from leasetrail.llm.embedding_dedup import find_near_duplicate_vectors
from leasetrail.llm.frames import read_table
from leasetrail.llm.jaccard_join import find_similarity_components
from leasetrail.llm.language_model import score_texts, train_language_model
from leasetrail.llm.licence_scan import scan_licences
from leasetrail.llm.mixing import BLOCK_SIZE, compute_damped_weights, schedule_sources
from leasetrail.llm.personal_data import STRICT_FORMATS, find_personal_data
from leasetrail.llm.secret_scan import BASE_RULES, find_secrets
from leasetrail.llm.sharding import compute_shard_count, write_shards
from leasetrail.llm.substring_dedup import remove_duplicate_substrings
from leasetrail.llm.toxicity import score_toxicity, train_toxicity
from leasetrail.session import new_scratch_path


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical text digest and a comma-separated list of its detected licences."""
    scanned = scan_licences(read_table(spark, data_dir, "documents"))
    return scanned.withColumns(
        {"n_licences": F.size("licences"), "licences": array_join("licences", ",")}
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest for the three base secret kinds, plus the spans of all kinds."""
    return _build_span_report(
        find_secrets(read_table(spark, data_dir, "documents")),
        [rule.kind for rule in BASE_RULES],
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum word-level edit distance."""
    leaks = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return leaks.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        array_join("leaks.item_id", ",").alias("item_ids"),
        array_min("leaks.edits").alias("min_edits"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's block, window, slot and selection flag in a mixture that downsamples large sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return schedule_sources(docs, compute_damped_weights(docs, BLOCK_SIZE), BLOCK_SIZE)


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest for the four strict personal data kinds, plus the spans of all kinds."""
    return _build_span_report(
        find_personal_data(read_table(spark, data_dir, "documents")),
        list(STRICT_FORMATS),
    )


def shard_placement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents to shard files, then read them back and return each document's shard and text digest."""
    docs = read_table(spark, data_dir, "documents")
    written = write_shards(
        docs, compute_shard_count(docs), out_dir or new_scratch_path(spark)
    )
    size = octet_length("text").cast("long")
    digest = sha2("text", 256)
    return written.select(
        "doc_id", "shard", size.alias("n_bytes"), digest.alias("text_sha256")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, its duplicate group, and whether it is retained."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 3-word shingle count and its connected component at Jaccard similarity >= 0.9."""
    return find_similarity_components(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score. Labels in the `held_out` fold (one of four) are reserved for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=4)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained without the `held_out` fold (one of seven)."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=7)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    scores = score_texts(docs, model).withColumn("held_out", held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, number of words in duplicated 35-word windows, and a digest of the rest."""
    cleaned = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window=35
    )
    num_removed = aggregate(
        "repeats.n_words", lit(0).cast("long"), lambda acc, n_words: acc + n_words
    )
    normalized_text = trim(regexp_replace("kept", r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " "))
    digest = sha2(normalized_text, 256)
    return cleaned.select(
        "doc_id", "n_words", num_removed.alias("n_removed"), digest.alias("kept_sha256")
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's assignment to one of eight clusters, the cluster and total inertia, and a centroid digest.

    Inertia is the sum of distances, and is null if it overflows 64 bits.
    """
    clustering = cluster_vectors(
        read_table(spark, data_dir, "embeddings"),
        dimensions=64,
        clusters=8,
        rounds=10,
        seed=3,
    )
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids.tolist()
    ]
    cluster_inertia = clustering.members.groupBy("cluster").agg(
        try_sum("distance").alias("cluster_inertia")
    )
    return clustering.members.join(broadcast(cluster_inertia), "cluster").select(
        *clustering.members.columns,
        "cluster_inertia",
        clustering.members.agg(try_sum("distance")).scalar().alias("inertia"),
        get(lit(digests).cast("array<string>"), "cluster").alias("centroid_sha256"),
    )


def _is_held_out(folds: int) -> Column:
    """Check whether the CRC32 of `doc_id` assigns a document to fold 2. Documents with null ids are never held out."""
    return equal_null(crc32(col("doc_id").cast("string")) % folds, lit(2))


def _build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
