"""Readers for the crawler's input tables, each stored as a Parquet file or folder named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from leasetrail.schemas import TABLE_SCHEMAS, TIMESTAMP_TYPE, to_ddl, create_empty_df
from leasetrail.sources.files import Location
from leasetrail.sources.outputs import OutputFolder

PARSE_PARTITIONS_SETTING = "spark.leasetrail.parsePartitions"

# For each declared type, the stored types that Spark can read as that type losslessly.
_COMPATIBLE_TYPES = {TIMESTAMP_TYPE: ("timestamp",), "bigint": ("int",)}


class SchemaMismatch(ValueError):
    """A stored table is missing a declared column, or the column has an incompatible type."""


class MissingTable(LookupError):
    """An output folder configured as an input does not contain the requested table."""


@dataclass(frozen=True)
class Inputs:
    """The `folder` of input tables, plus optional output folders of other jobs that override individual tables.

    `state_dir` overrides the two sheets, `history_dir` overrides `sightings` and `crawl_runs`, and `archive_dir`
    overrides `trip_legs`. Every job accepts an `Inputs` in place of an input folder path.
    """

    folder: str
    state_dir: str | None = None
    history_dir: str | None = None
    archive_dir: str | None = None


DataDir = str | Inputs


class Tables:
    """Reads the input tables with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: DataDir):
        inputs = data_dir if isinstance(data_dir, Inputs) else Inputs(data_dir)
        self.spark, self.folder = spark, inputs.folder
        self._maintained_in = {
            **dict.fromkeys(["live_listings", "lost_listings"], inputs.state_dir),
            **dict.fromkeys(["sightings", "crawl_runs"], inputs.history_dir),
            "trip_legs": inputs.archive_dir,
        }
        self._versions = {
            path: OutputFolder(spark, path)
            for path in set(self._maintained_in.values())
            if path
        }

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def maintained(self, name: str) -> OutputFolder | None:
        """Return the output folder configured to override the table, if any."""
        folder = self._versions.get(self._maintained_in.get(name))
        if folder and name.removesuffix("_listings") not in folder:
            raise MissingTable(
                f"{folder.path} holds nothing that could take the place of {name}."
            )
        return folder

    def read(self, name: str) -> DataFrame:
        if folder := self.maintained(name):
            df = folder.read(name.removesuffix("_listings"))
            if missing := [
                column
                for column in TABLE_SCHEMAS[name]
                if column not in ("row_no", *df.columns)
            ]:
                raise SchemaMismatch(
                    f"{folder.path} cannot take the place of {name}: it lacks {', '.join(missing)}."
                )
            # State tables are unordered with one row per URL, so a URL hash works as a surrogate `row_no`.
            return df.select(
                *(
                    xxhash64("url").alias(c) if c == "row_no" else c
                    for c in TABLE_SCHEMAS[name]
                )
            )
        return self.spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
            self.path(name)
        )

    def read_spread(self, name: str) -> DataFrame:
        """Read a table for expensive per-row processing. By default it is not shuffled, regardless of its size.

        If the files have too few row groups to keep all cores busy, set `spark.leasetrail.parsePartitions` to
        repartition the rows into that many partitions first.
        """
        num_partitions = int(self.spark.conf.get(PARSE_PARTITIONS_SETTING, "0"))
        return (
            self.read(name).repartition(num_partitions)
            if num_partitions
            else self.read(name)
        )

    def read_sheet(self, name: str) -> DataFrame:
        """Read a sheet, or return an empty DataFrame if the folder does not contain it.

        A corrupt sheet raises an error, so that history is never silently dropped.
        """
        if not self.maintained(name):
            if (
                Location(self.spark, self.folder).exists()
                and not Location(self.spark, self.path(name)).exists()
            ):
                return create_empty_df(self.spark, TABLE_SCHEMAS[name])
            self.check_schema(name)
        return self.read(name)

    def read_sheets(self) -> tuple[DataFrame, DataFrame]:
        """Read the Live and Lost sheets."""
        return self.read_sheet("live_listings"), self.read_sheet("lost_listings")

    def check_schema(self, name: str) -> None:
        """Raise `SchemaMismatch` if a declared column is missing or has an incompatible type.

        Without this check, Spark would silently read a missing column as null.
        """
        actual_types = dict(self.spark.read.parquet(self.path(name)).dtypes)
        mismatches = [
            f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in TABLE_SCHEMAS[name].items()
            if actual_types.get(column)
            not in (expected_type, *_COMPATIBLE_TYPES.get(expected_type, ()))
        ]
        if mismatches:
            raise SchemaMismatch(f"{self.path(name)}: {'; '.join(mismatches)}")
