"""DataFrame helpers shared by the corpus operators."""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, struct, xxhash64

from leasetrail.session import materialize

BROADCAST_ROWS_SETTING = "spark.leasetrail.corpus.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of `df` (case-insensitive)."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for n in count() if (name := f"_{prefix}{n}") not in existing_names
    )


def row_hash(df: DataFrame) -> Column:
    """Hash all columns for tie-breaking. Spark cannot hash maps or variants, so such rows are cast to string first."""
    is_hashable = not any(
        type_name in df.schema.simpleString() for type_name in ("map<", "variant")
    )
    return xxhash64(struct("*") if is_hashable else struct("*").cast("string"))


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Materialize a narrow table of fixed-width columns and add a hint for joining it to the documents.

    Tables with up to `spark.leasetrail.corpus.broadcastRows` rows (default: one million) are broadcast, which avoids
    shuffling the documents. Larger tables use a shuffle hash join, which shuffles both sides but avoids sorting the
    documents. The join result is the same either way.
    """
    keys_df = materialize(keys)
    max_rows = int(
        keys.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS))
    )
    return (
        broadcast(keys_df)
        if keys_df.count() <= max_rows
        else keys_df.hint("shuffle_hash")
    )
