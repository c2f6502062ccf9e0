"""Straightforward DuckDB SQL reference implementations of selected jobs. Used only by tests."""

from importlib.resources import files

JACCARD_CLASSES = (
    files("leasetrail.llm")
    .joinpath("sql", "jaccard_classes.sql")
    .read_text(encoding="utf-8")
)
EMBEDDING_DUPLICATES = (
    files("leasetrail.llm")
    .joinpath("sql", "embedding_duplicates.sql")
    .read_text(encoding="utf-8")
)
REPEATED_PASSAGES = (
    files("leasetrail.llm")
    .joinpath("sql", "repeated_passages.sql")
    .read_text(encoding="utf-8")
)
EMBEDDING_CLUSTERS = (
    files("leasetrail.llm")
    .joinpath("sql", "embedding_clusters.sql")
    .read_text(encoding="utf-8")
)
