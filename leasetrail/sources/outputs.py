"""Versioned output folders with atomic multi-table commits.

Spark writes each table to a new directory that is not yet visible to readers. A small numbered manifest then commits
the version by listing its directories. A job that fails before writing the manifest has no visible effect, and since
files are never overwritten or deleted, readers of the previous version are unaffected.

    <folder>/versions/00000002.json
    <folder>/live/00000002-3fa9c1d2/part-*.parquet
"""

import json
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import KW_ONLY, dataclass, field
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import translate

from leasetrail.schemas import to_ddl, create_empty_df
from leasetrail.session import run_in_parallel, new_scratch_path
from leasetrail.sources.files import Location


@dataclass(frozen=True)
class TableWrite:
    """A pending write of `rows` in a given file format. `replacing` names parts to drop besides those it overwrites."""

    rows: DataFrame
    _: KW_ONLY
    replacing: Collection[str] = ()
    format: str = "parquet"
    options: Mapping[str, Any] = field(default_factory=dict)

    def write(self, path: str) -> None:
        self.rows.write.save(path, self.format, **self.options)


class Replace(TableWrite):
    """Overwrite the whole table with `rows`."""


@dataclass(frozen=True)
class Append(TableWrite):
    """Append `rows` as the part `name`. Reusing a name overwrites only that part."""

    name: str


@dataclass(frozen=True)
class ReplaceParts(TableWrite):
    """Partition `rows` by `levels` and overwrite only the resulting partitions, such as "week=2025-01-06/bucket=3".

    When tables are staged together, a partition written to any of them is replaced in all of them, including tables
    that no longer have rows for it.
    """

    levels: Mapping[str, Column]

    def write(self, path: str) -> None:
        keyed_df = self.rows.withColumns(dict(self.levels))
        keyed_df.write.save(
            path, self.format, partitionBy=list(self.levels), **self.options
        )


def replace_runs(rows: DataFrame, runs: Iterable[datetime] = ()) -> ReplaceParts:
    """Build a write that overwrites the run partitions in `rows`, plus the given `runs` even if they have no rows."""
    partition_value = translate(F.col("run_ts").cast("string"), " -:", "T")
    return ReplaceParts(rows, {"run": partition_value}, replacing=run_parts(runs))


def run_parts(runs: Iterable[datetime]) -> list[str]:
    """Return the partition names that `replace_runs` uses for the given runs."""
    return [f"run={run:%Y%m%dT%H%M%S.%f}".rstrip("0").rstrip(".") for run in runs]


class OutputFolder:
    """The latest version of an output folder. If `path` is omitted, a new folder in the scratch directory is used."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path or new_scratch_path(spark))
        manifest_files = Location(spark, f"{self.path}/versions").children()
        self.version = (
            int(manifest_files[-1].removesuffix(".json")) if manifest_files else 0
        )
        manifest = self._read_manifest()
        self._tables: dict[str, dict] = manifest["tables"]
        self.notes: dict[str, Any] = manifest["notes"]

    def __iter__(self) -> Iterator[str]:
        """Iterate over the table names."""
        return iter(self._tables)

    def parts(self, table: str) -> dict[str, str]:
        """Map the name of each of the table's current parts to its directory."""
        return {
            name: f"{self.path}/{part_dir}"
            for name, part_dir in self._tables[table]["parts"].items()
        }

    def folders(
        self, table: str, part_names: Collection[str] | None = None
    ) -> list[str]:
        """Return the table's current data directories, optionally limited to `part_names`."""
        selected = None if part_names is None else set(part_names)
        return [
            part_dir
            for name, part_dir in self.parts(table).items()
            if selected is None or name in selected
        ]

    def read(self, table: str, part_names: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to `part_names`, using the schema recorded at write time."""
        metadata = self._tables[table]
        part_dirs = self.folders(table, part_names)
        if not part_dirs:
            return create_empty_df(self.spark, metadata["columns"])
        return self.spark.read.load(
            part_dirs,
            metadata["format"],
            to_ddl(metadata["columns"]),
            **metadata["options"],
        )

    def save(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite one table, publish the new version and read the table back."""
        self.publish({table: Replace(rows)})
        return self.read(table)

    def stage(self, changes: Mapping[str, TableWrite], **notes: Any) -> None:
        """Write changes and record `notes` metadata for the next version. Only this instance sees them until published."""
        version_dir = f"{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        writes = [
            partial(self._write, change, f"{table}/{version_dir}")
            for table, change in changes.items()
        ]
        written_parts = dict(zip(changes, run_in_parallel(self.spark, writes)))
        overwritten_names = {name for parts in written_parts.values() for name in parts}
        for table, change in changes.items():
            previous_parts = (
                self._tables[table]["parts"]
                if table in self and not isinstance(change, Replace)
                else {}
            )
            dropped_names = overwritten_names.union(change.replacing)
            retained_parts = {
                name: part_dir
                for name, part_dir in previous_parts.items()
                if name not in dropped_names
            }
            metadata = {
                "format": change.format,
                "options": change.options,
                "columns": dict(change.rows.dtypes),
            }
            self._tables[table] = {
                **metadata,
                "parts": retained_parts | written_parts[table],
            }
        self.notes |= notes

    def publish(
        self, changes: Mapping[str, TableWrite] | None = None, **notes: Any
    ) -> None:
        """Commit these and all staged changes as a new version. Fails if another writer already committed that version."""
        self.stage(changes or {}, **notes)
        manifest = json.dumps({"tables": self._tables, "notes": self.notes}, indent=1)
        self._manifest(self.version + 1).create_text(manifest)
        self.version += 1

    def unused_paths(self) -> list[str]:
        """List old manifests, replaced parts and orphaned writes that a retention job can delete."""
        referenced_dirs = {
            part_dir for table in self for part_dir in self.folders(table)
        }
        ancestor_dirs = {
            part_dir.rsplit("/", depth)[0]
            for part_dir in referenced_dirs
            for depth in range(1, part_dir.count("/"))
        }

        def list_children(directory: str) -> list[str]:
            return [
                f"{directory}/{name}"
                for name in Location(self.spark, directory).children()
            ]

        def find_unused(path: str) -> list[str]:
            if path in ancestor_dirs:
                return [
                    unused_path
                    for child in list_children(path)
                    for unused_path in find_unused(child)
                ]
            return [] if path in referenced_dirs else [path]

        all_paths = [
            path
            for parent in (*self, "versions")
            for path in list_children(f"{self.path}/{parent}")
        ]
        older_paths = [
            path
            for path in all_paths
            if path.rpartition("/")[2] < f"{self.version:08d}"
        ]
        return [
            unused_path for path in older_paths for unused_path in find_unused(path)
        ]

    def _read_manifest(self) -> dict:
        return (
            json.loads(self._manifest(self.version).read_text())
            if self.version
            else {"tables": {}, "notes": {}}
        )

    def _manifest(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/versions/{version:08d}.json")

    def _write(self, change: TableWrite, target_dir: str) -> dict[str, str]:
        """Write one change under `target_dir` and return the relative path of each written part, keyed by name."""
        change.write(f"{self.path}/{target_dir}")
        if isinstance(change, ReplaceParts):
            partitions = Location(self.spark, f"{self.path}/{target_dir}").matches(
                "/".join(f"{col}=*" for col in change.levels)
            )
            return {name: f"{target_dir}/{name}" for name in partitions}
        return {change.name if isinstance(change, Append) else target_dir: target_dir}
