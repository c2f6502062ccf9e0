"""Partitioned, bucketed Parquet tables that Spark can join on the bucket key without a shuffle.

Spark only gets bucketing metadata from the catalog, so a table is registered for the duration of each read or write.
The tables are external, so dropping them does not delete the data files. No persistent metastore is required.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from leasetrail.schemas import to_ddl
from leasetrail.session import new_scratch_path
from leasetrail.sources.outputs import ReplaceParts


@dataclass(frozen=True)
class ReplaceBucketedPartitions(ReplaceParts):
    """A `ReplaceParts` write that hashes rows into `buckets` buckets by `key` and sorts each file by `key`."""

    key: str
    buckets: int

    def write(self, path: str) -> None:
        writer = self.rows.withColumns(dict(self.levels)).write.partitionBy(
            *self.levels
        )
        with _temp_table_name(self.rows.sparkSession) as table_name:
            writer.bucketBy(self.buckets, self.key).sortBy(self.key).saveAsTable(
                table_name, "parquet", path=path
            )


@contextmanager
def read_bucketed(
    spark: SparkSession, parts: Mapping[str, str], key: str, buckets: int
) -> Iterator[DataFrame]:
    """Yield a bucketed table of the string column `key` and the partition columns. `parts` maps partition names to paths."""
    specs_by_path = {
        path: dict(segment.split("=") for segment in name.split("/"))
        for name, path in parts.items()
    }
    partition_cols = list(next(iter(specs_by_path.values())))
    partition_clauses = (
        f"PARTITION ({', '.join(f'{col} = {_quote_sql_string(spec[col])}' for col in partition_cols)}) LOCATION {_quote_sql_string(path)}"
        for path, spec in specs_by_path.items()
    )
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({to_ddl(dict.fromkeys([key, *partition_cols], 'string'))}) USING parquet "
            f"PARTITIONED BY ({', '.join(partition_cols)}) CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS "
            f"LOCATION {_quote_sql_string(new_scratch_path(spark))}"
        )
        spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_clauses)}")
        yield spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"leasetrail_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
