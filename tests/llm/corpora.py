"""Small test corpora. All texts are synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "word",
    "Ünï 😀 ΣΑΣ \x00 İ",
    "x" * 100_000,
    "la " * 30_000,
]

# Column names that the operators use internally, plus two that need quoting.
CLASHING_NAMES = """row order offset size share turn at whole block bit rule0 bytes key count set set_id identity first
component pool band leaks spans score digest part node point number _band _key0 _leaks0 _slot0 _lookup_source a.b
Slot""".split()


def corpus(
    spark: SparkSession,
    texts: Sequence,
    ids: Iterable | None = None,
    sources: Iterable | None = None,
) -> DataFrame:
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "source": pa.array(
            ["web"] * len(texts) if sources is None else sources, pa.string()
        ),
    }
    return spark.createDataFrame(pa.table(columns))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(lit(name).alias(name) for name in CLASHING_NAMES),
        expr("map(1, 2) AS pairs"),
    )


def random_words(rng: Random, length: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def apply_random_edits(rng: Random, words: Sequence[str], num_edits: int) -> list[str]:
    """Return a copy of `words` with `num_edits` random edits, each an insertion, deletion or substitution."""
    words = list(words)
    for _ in range(num_edits):
        index, (num_removed, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[index : index + num_removed] = [
            f"new{rng.randrange(10**6)}"
        ] * num_inserted
    return words


def min_reachable_nodes(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
