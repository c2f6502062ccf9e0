"""Export an output folder's tables to fixed paths for tools that cannot read versioned output.

Each exported directory contains a hidden marker file that identifies its source, so only changed partitions are copied
again and an interrupted export is completed by the next one. Data is written to a staging directory next to the target
and then renamed into place. Replaced data is kept in `<path>.replaced`.
"""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import functions as F

from leasetrail.sources.buckets import PartitionLayout
from leasetrail.sources.files import Location
from leasetrail.sources.outputs import OutputFolder, ReplaceParts

_OWNER_MARKER = "_LEASETRAIL"
_SOURCE_MARKER_PREFIX = "_SOURCE-"
_ROOT_PATH = "."

Rename = tuple[Location, Location]


class UnmanagedExportError(RuntimeError):
    """Raised when an export path contains data that this library did not write."""


@dataclass(frozen=True)
class Exports:
    """Export paths for the latest Live, Lost and Live CSV tables. Relative paths resolve against the state folder."""

    live: str = "latest/live"
    lost: str = "latest/lost"
    live_csv: str = "latest/live_csv"

    @classmethod
    def below(cls, base_dir: str) -> "Exports":
        return cls(f"{base_dir}/live", f"{base_dir}/lost", f"{base_dir}/live_csv")


def resolve_export_location(out: OutputFolder, path: str) -> Location:
    """Resolve an export path and validate that it is missing, empty or contains a previous export."""
    target = Location(out.spark, out.path) / path
    if target.exists() and (
        target.is_file() or target.children() and not (target / _OWNER_MARKER).exists()
    ):
        raise UnmanagedExportError(
            f"{target} is in use; name another path for the export."
        )
    return target


def stage_export(
    out: OutputFolder,
    table: str,
    path: str,
    layout: PartitionLayout,
    **file_format: object,
) -> list[Rename]:
    """Stage changes to the export at `path`, per partition if `layout` is set, and return the renames that commit them."""
    target = resolve_export_location(out, path)
    source_paths = out.parts(table)
    expected_markers = (
        {
            name: _source_marker(source_path)
            for name, source_path in source_paths.items()
        }
        if layout
        else {_ROOT_PATH: _source_marker(*source_paths.values())}
    )
    marker_paths = target.matches(
        "/".join([*(f"{col}=*" for col in layout), f"{_SOURCE_MARKER_PREFIX}*"])
    )
    existing_markers = {
        name or _ROOT_PATH: marker
        for name, _, marker in (p.rpartition("/") for p in marker_paths)
    }
    if existing_markers == expected_markers:
        return []

    backup_dir = Location(
        out.spark, f"{target}.replaced/{out.version:08d}-{uuid.uuid4().hex[:8]}"
    )
    staging_dir = backup_dir / "_draft"
    changed = [
        name
        for name in expected_markers
        if existing_markers.get(name) != expected_markers[name]
    ]
    partition_exprs = {col: F.expr(expr) for col, expr in layout.items()}
    ReplaceParts(
        out.read(table, changed if layout else None), partition_exprs, **file_format
    ).write(str(staging_dir))
    for marker in (
        _OWNER_MARKER,
        *(f"{name}/{expected_markers[name]}" for name in changed),
    ):
        (staging_dir / marker).create_text("")
    paths_to_swap = (
        [*(existing_markers.keys() - expected_markers.keys()), *changed]
        if existing_markers
        else [_ROOT_PATH]
    )
    return [
        rename
        for p in paths_to_swap
        for rename in (
            (target / p, backup_dir / table / p),
            (staging_dir / p, target / p),
        )
    ]


def commit_exports(renames: Iterable[Rename]) -> None:
    """Rename staged exports into place. Tables committed in one call are out of sync only while the renames run."""
    for source, target in renames:
        if source.exists():
            source.move_to(target)


def _source_marker(*source_paths: str) -> str:
    return (
        _SOURCE_MARKER_PREFIX
        + sha256("\n".join(source_paths).encode()).hexdigest()[:16]
    )
