"""End-to-end tests of the LLM data jobs on the sample tables."""

import os
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
import pytest

from leasetrail.llm import definitions, queries
from tests.support import assert_same_rows, collect_dicts


@pytest.fixture(scope="module")
def sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


def column(folder: str, table: str, key_col: str, value_col: str) -> dict:
    return {
        row[key_col]: row[value_col]
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    }


def run_job_per_document(job, spark, folder: str) -> list[tuple[str, dict]]:
    """Run the job, assert that it returns one row per document, and return (text, result row) pairs."""
    rows = collect_dicts(job(spark, folder))
    texts_by_id = column(folder, "documents", "doc_id", "text")
    assert sorted(row["doc_id"] for row in rows) == sorted(texts_by_id)
    return [(texts_by_id[row["doc_id"]], row) for row in rows]


@pytest.mark.parametrize(
    "name",
    [
        "jaccard_classes",
        "embedding_duplicates",
        "repeated_passages",
        "embedding_clusters",
    ],
)
def test_jobs_match_reference_sql(spark, sample, name):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        result = conn.sql(getattr(definitions, name.upper()))
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(collect_dicts(getattr(queries, name)(spark, sample)), expected)


def test_licence_scan_detects_mit_notices(spark, sample):
    for text, row in run_job_per_document(queries.licence_scan, spark, sample):
        assert ("MIT" in row["licences"]) == (
            "Released under the MIT License." in text.splitlines()
        )


@pytest.mark.parametrize("job", [queries.secret_scan, queries.personal_data_scan])
def test_report_checksums_and_counts_match_spans(spark, sample, job):
    rows = [row for _, row in run_job_per_document(job, spark, sample)]
    assert any(row["spans"] for row in rows)
    for row in rows:
        base_spans = [
            span for span in row["spans"].split(",") if f"n_{span.split(':')[0]}" in row
        ]
        assert row["base_sha256"] == sha256(",".join(base_spans).encode()).hexdigest()
        assert len(base_spans) == sum(
            value for name, value in row.items() if name.startswith("n_")
        )


def test_detects_all_verbatim_benchmark_leaks(spark, sample):
    benchmark_texts = column(sample, "benchmark", "item_id", "text").values()
    results = run_job_per_document(queries.benchmark_leaks, spark, sample)
    verbatim_rows = [
        row
        for text, row in results
        if any(item.lower() in text.lower() for item in benchmark_texts)
    ]
    assert verbatim_rows and all(row["min_edits"] == 0 for row in verbatim_rows)
    assert sum(row["contaminated"] for _, row in results) <= 1.2 * len(verbatim_rows)


def test_blocks_are_scheduled_between_release_and_deadline(spark, sample):
    assert all(
        r["release"] <= r["slot"] < r["deadline"]
        for _, r in run_job_per_document(queries.source_mixture, spark, sample)
    )


def test_shard_checksums_match_source_texts(spark, sample):
    for text, row in run_job_per_document(queries.shard_placement, spark, sample):
        assert row["text_sha256"] == sha256(text.encode()).hexdigest()


def test_toxicity_precision_and_recall_on_held_out_labels(spark):
    folder = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    labels = column(folder, "labels", "doc_id", "toxic")
    rows = collect_dicts(queries.toxicity_scores(spark, folder))
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 4 == 2) for row in rows
    )
    outcomes = [
        (labels[r["doc_id"]], r["predicted"])
        for r in rows
        if r["held_out"] and r["doc_id"] in labels
    ]
    assert outcomes.count((1, 1)) > 9 * max(
        outcomes.count((1, 0)), outcomes.count((0, 1))
    )


def test_language_model_outperforms_baseline_on_held_out_texts(spark, sample):
    held_out = [
        row
        for _, row in run_job_per_document(queries.language_model_scores, spark, sample)
        if row["held_out"]
    ]
    assert all(crc32(str(row["doc_id"]).encode()) % 7 == 2 for row in held_out)
    assert sum(row["score"] > row["base_score"] for row in held_out) > 0.9 * len(
        held_out
    )
