"""Input helpers shared across jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leasetrail.functions.times import timestamp
from leasetrail.operators import history
from leasetrail.sources.tables import DataDir, Tables


def read_sightings_and_runs(
    spark: SparkSession, data_dir: DataDir
) -> tuple[DataFrame, DataFrame]:
    """Return the sightings log and the finished crawl runs."""
    tables = Tables(spark, data_dir)
    return tables.read("sightings"), history.finished_runs(tables.read("crawl_runs"))


def filter_by_run(df: DataFrame, run_ts: datetime | None) -> DataFrame:
    """Filter to one run using a predicate that supports pushdown, or return all rows if `run_ts` is None."""
    return df.filter(col("run_ts") == timestamp(run_ts)) if run_ts else df
