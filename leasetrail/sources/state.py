"""Persistent storage for the Live and Lost state tables."""

import re
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict
from datetime import datetime
from functools import cached_property, partial
from itertools import chain
from operator import itemgetter
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasetrail.operators.reconcile import State, build_state_from_sheets
from leasetrail.schemas import (
    LIVE_STATE_SCHEMA,
    LOSS_FIELDS,
    LOST_STATE_SCHEMA,
    SHEET_FIELDS,
    create_empty_df,
)
from leasetrail.session import run_in_parallel, materialize, get_shuffle_partitions
from leasetrail.sources import buckets
from leasetrail.sources.bucketed_tables import ReplaceBucketedPartitions, read_bucketed
from leasetrail.sources.exports import (
    Exports,
    stage_export,
    resolve_export_location,
    commit_exports,
)
from leasetrail.sources.files import Location
from leasetrail.sources.outputs import Append, TableWrite, OutputFolder, Replace
from leasetrail.sources.sheet_csv import CSV_FORMAT, build_csv_export
from leasetrail.sources.tables import Tables

_REQUIRED_COLUMNS = {"live": SHEET_FIELDS, "lost": SHEET_FIELDS | LOSS_FIELDS}
_LOST_WEEK_PARTITION_EXPR = (
    "coalesce(string(trunc(to_date(lost_date), 'week')), 'unknown')"
)

# Placeholder partition written when Lost is empty, so that readers can still get its schema.
_SCHEMA_ONLY_PART = "schema"


class OutdatedRun(RuntimeError):
    """A run predates the state, so merging it would mark listings as lost before they were first seen."""


class IncompatibleState(RuntimeError):
    """A folder contains a Live or Lost table in an unsupported format. Such a folder is never written to."""


class CorruptState(RuntimeError):
    """A state folder's manifest or files are missing or unreadable. Use `state_recovery` to restore it."""


class StateFolder(OutputFolder):
    """An output folder whose `live`, `lost` and `live_csv` tables always reflect the same run.

    Until a state has been stored, it falls back to the sheets in `start`, or to an empty state. Lost grows without
    bound, so it is partitioned by week of loss and URL bucket, and a run rewrites only the partitions where listings
    are added or removed. A Lost table with a different partition layout is read in full and migrated by the next run.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, start: Tables | None = None
    ):
        super().__init__(spark, path)
        self._start = start
        source_folder = (
            start and "live" not in self and start.maintained("live_listings")
        )
        if source_folder and "last_run" in source_folder.notes:
            self.notes["last_run"] = source_folder.notes["last_run"]

    @property
    def last_run(self) -> datetime | None:
        return (
            datetime.fromisoformat(self.notes["last_run"])
            if "last_run" in self.notes
            else None
        )

    def is_pending(self, run_ts: datetime) -> bool:
        return self.last_run is None or run_ts > self.last_run

    def load(self, parts: Collection[str] | None = None) -> State:
        """Load the current state. If `parts` is given, read only those partitions of a stored Lost table."""
        if "live" not in self:
            return self._first_state
        lost_df = (
            self._read_whole("lost") if parts is None else self.read("lost", parts)
        )
        return State(self._read_whole("live"), lost_df).conformed()

    def preload(self) -> None:
        """Materialize the state if it still comes from the sheets, so repeated reads clean them only once."""
        if "live" not in self and self._start:
            self._first_state = State(
                *run_in_parallel(
                    self.spark, [partial(materialize, df) for df in self._first_state]
                )
            )

    def verify(self) -> None:
        """Scan Live and Lost in full, and raise `CorruptState` if a file is missing or unreadable."""
        for table in _REQUIRED_COLUMNS:
            try:
                self._read_whole(table).write.format("noop").mode("append").save()
            except (Py4JJavaError, PySparkException) as exc:
                if "FAILED_READ_FILE" not in str(exc):
                    raise
                raise CorruptState(
                    f"A file of {self.path}/{table} cannot be read."
                ) from exc

    @contextmanager
    def lost_among(self, urls_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the `url`, `week` and `bucket` of the given URLs found in Lost. Valid only inside the context.

        The stored Lost files act as the lookup index. They are bucketed by URL, so the history is never shuffled.
        """
        if not self._is_bucketed():
            yield self._with_partitions(self.load().lost).join(
                urls_df.select("url"), "url", "left_semi"
            )
            return
        partition_paths = {
            name: str(Location(self.spark, folder))
            for name, folder in self.parts("lost").items()
        }
        with read_bucketed(
            self.spark, partition_paths, "url", buckets.get_bucket_count(self)
        ) as index_df:
            yield index_df.join(urls_df.select("url"), "url", "left_semi")

    def parts_touched(
        self, urls_df: DataFrame, losses_df: DataFrame
    ) -> list[str] | None:
        """Return the Lost partitions that contain a URL from `urls_df` or will receive a row from `losses_df`.

        Returns None if the whole table must be rewritten.
        """
        if not self._is_bucketed():
            return None
        with self.lost_among(urls_df) as matched_df:
            return buckets.list_partitions(
                matched_df.union(self._with_partitions(losses_df)),
                {"week": "week", "bucket": "bucket"},
            )

    def stage_state(
        self,
        state: State,
        run_ts: datetime | None,
        parts: Collection[str] | None = None,
        **extra_writes: TableWrite,
    ) -> None:
        """Stage the state as of run `run_ts`, along with any related tables. See `load` for `parts`."""
        writes = [
            partial(self._stage_live, state.live),
            partial(self._stage_lost, state.lost, parts),
        ]
        run_in_parallel(self.spark, [*writes, partial(self.stage, extra_writes)])
        file_counts = {
            table: len(self.read(table).inputFiles()) for table in _REQUIRED_COLUMNS
        }
        self.stage(
            {}, files=file_counts, **({"last_run": str(run_ts)} if run_ts else {})
        )

    def stage_live(self, live: DataFrame, **extra_writes: TableWrite) -> None:
        """Stage updated column values for the same live URLs, leaving Lost and the last run unchanged."""
        parts = [] if "live" in self else None
        self.stage_state(
            State(live.select(*LIVE_STATE_SCHEMA), self.load().lost),
            self.last_run,
            parts,
            **extra_writes,
        )

    def keep_exports(self, exports: Exports | None) -> None:
        """Register export paths to refresh whenever any job changes the state, and finish any interrupted export."""
        paths = exports and {
            table: str(path) for table, path in asdict(exports).items()
        }
        if paths and paths != self.notes.get("exports"):
            for path in paths.values():
                resolve_export_location(self, path)
            self.publish(exports=paths)
        else:
            self._export()

    def publish(
        self, changes: Mapping[str, TableWrite] | None = None, **notes: Any
    ) -> None:
        super().publish(changes, **notes)
        self._export()

    def _read_manifest(self) -> dict:
        """Read the latest manifest, validating that any state in the folder is complete and compatible."""
        folder = Location(self.spark, self.path)
        data_dirs = [
            name for table in _REQUIRED_COLUMNS for name in (folder / table).children()
        ]
        if folder.matches("{live,lost}.*") or not all(
            re.fullmatch(r"\d{8}-\w{8}", name) for name in data_dirs
        ):
            raise IncompatibleState(
                f"{self.path} holds a Live or Lost that something else wrote; name another folder."
            )
        try:
            tables, notes = itemgetter("tables", "notes")(super()._read_manifest())
            schemas = {table: dict(tables[table]["columns"]) for table in tables}
        except (ValueError, LookupError, TypeError, Py4JJavaError) as exc:
            raise CorruptState(
                f"The latest manifest in {self.path}/versions cannot be read."
            ) from exc
        if schemas.keys() & _REQUIRED_COLUMNS.keys():
            if not all(
                columns.items() <= schemas.get(t, {}).items()
                for t, columns in _REQUIRED_COLUMNS.items()
            ):
                raise IncompatibleState(
                    f"Live and Lost in {self.path} lack columns of the sheets; name another folder."
                )
        elif any(int(name[:8]) > self.version + 1 for name in data_dirs):
            raise CorruptState(
                f"{self.path} holds a state whose manifests are missing."
            )
        return {"tables": tables, "notes": notes}

    def _read_whole(self, table: str) -> DataFrame:
        """Read a full table and validate its file count against the manifest.

        Spark does not detect a file missing from a folder, so its listings would otherwise be dropped permanently.
        """
        try:
            df = self.read(table)
        except AnalysisException as exc:
            raise CorruptState(f"A folder of {self.path}/{table} is missing.") from exc
        if "files" in self.notes and len(df.inputFiles()) != self.notes["files"][table]:
            raise CorruptState(
                f"The files of {self.path}/{table} are not the ones that were published."
            )
        return df

    @cached_property
    def _first_state(self) -> State:
        if self._start is None:
            return State(
                create_empty_df(self.spark, LIVE_STATE_SCHEMA),
                create_empty_df(self.spark, LOST_STATE_SCHEMA),
            )
        return build_state_from_sheets(*self._start.read_sheets())

    def _lost_layout(self) -> buckets.PartitionLayout:
        return {"week": _LOST_WEEK_PARTITION_EXPR, **buckets.bucket_layout(self, "url")}

    def _with_partitions(self, lost_df: DataFrame) -> DataFrame:
        return lost_df.selectExpr(
            "url",
            *(
                f"string({expr}) AS {name}"
                for name, expr in self._lost_layout().items()
            ),
        )

    def _is_bucketed(self) -> bool:
        return buckets.has_layout(
            self, "lost", self._lost_layout()
        ) and _SCHEMA_ONLY_PART not in self.parts("lost")

    def _stage_live(self, live: DataFrame) -> None:
        """Stage Live and its CSV export. If Live is empty, the previous CSV is kept."""
        self.stage({"live": Replace(live)})
        if not (staged_df := self.read("live")).isEmpty():
            self.stage({"live_csv": build_csv_export(staged_df)})

    def _stage_lost(self, lost_df: DataFrame, parts: Collection[str] | None) -> None:
        if parts is None:
            parts = self.parts("lost") if "lost" in self else ()
        elif not parts:
            return
        layout = self._lost_layout()
        partition_cols = {name: F.expr(expr) for name, expr in layout.items()}
        df = lost_df.repartition(
            get_shuffle_partitions(self.spark), *partition_cols.values()
        )
        self.stage(
            {
                "lost": ReplaceBucketedPartitions(
                    df,
                    partition_cols,
                    "url",
                    buckets.get_bucket_count(self),
                    replacing=parts,
                )
            }
        )
        buckets.record_layout(self, "lost", layout)
        if not self.parts("lost"):
            self.stage(
                {
                    "lost": Append(
                        create_empty_df(self.spark, LOST_STATE_SCHEMA),
                        _SCHEMA_ONLY_PART,
                    )
                }
            )

    def _export(self) -> None:
        def stage_table(table: str, path: str) -> list:
            layout = (
                self._lost_layout() if table == "lost" and self._is_bucketed() else {}
            )
            return stage_export(
                self, table, path, layout, **(CSV_FORMAT if table == "live_csv" else {})
            )

        paths = self.notes.get("exports", {})
        staged = run_in_parallel(
            self.spark,
            [
                partial(stage_table, table, paths[table])
                for table in paths
                if table in self
            ],
        )
        commit_exports(chain(*staged))


class RebuiltStateFolder(StateFolder):
    """A state folder whose next version starts empty, keeping only the export paths and bucket settings.

    Earlier versions remain on disk.
    """

    def _read_manifest(self) -> dict:
        try:
            notes = super()._read_manifest()["notes"]
        except CorruptState:
            notes = {}
        return {
            "tables": {},
            "notes": {
                name: notes[name] for name in ("exports", "buckets") if name in notes
            },
        }
