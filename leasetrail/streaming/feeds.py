"""Helpers for reading input tables as file streams and running queries until all available data is processed."""

import math
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from leasetrail.schemas import TABLE_SCHEMAS, to_ddl, create_empty_df
from leasetrail.sources.buckets import PartitionLayout, MergeFn, stage_merge
from leasetrail.sources.files import Location
from leasetrail.sources.outputs import Append, OutputFolder
from leasetrail.sources.tables import Tables

MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 2000

_MIN_ROWS_PER_CHUNK = 500

# By default, Spark ignores files that are more than a week older than the newest one.
_UNLIMITED_FILE_AGE = "36500d"


def read_feed(
    tables: Tables, name: str, columns: Sequence[str], out: OutputFolder
) -> DataFrame:
    """Read the given columns of a table as a file stream.

    A backlog is split into several micro-batches, so an interruption loses little work. A table stored as a folder is
    streamed in place, and files added later are picked up on the next start. A file stream cannot track a single file
    or a versioned table, so their rows are first copied to an inbox folder under `out`.
    """
    spark, folder = tables.spark, tables.path(name)
    if override := tables.maintained(name):
        folder, num_files = _copy_to_inbox(
            {path: path for path in override.folders(name)}, name, columns, out
        )
    elif (source := Location(spark, folder)).is_file():
        folder, num_files = _copy_to_inbox(
            {f"{folder}, {source.stamp()}": folder}, name, columns, out
        )
    else:
        num_files = source.count_files("*.parquet")
    files_per_batch = (
        min(math.ceil(num_files / MIN_BATCHES), MAX_FILES_PER_BATCH)
        or MAX_FILES_PER_BATCH
    )
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return (
        reader.option("maxFileAge", _UNLIMITED_FILE_AGE)
        .parquet(folder)
        .select(*columns)
    )


def deduplicate(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, however far apart they arrive.

    Streaming deduplication has no map-side step, so each task first deduplicates within its own Arrow batches.
    Otherwise, every duplicate of a hot row would be shuffled to the single task that holds its state.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return stream.mapInArrow(
        deduplicate_batches, to_ddl(dict(stream.dtypes))
    ).dropDuplicates()


def for_each_batch(
    stream: DataFrame,
    out: OutputFolder,
    stage_fn: Callable[[DataFrame], object],
    mode: str = "append",
) -> None:
    """Call `stage_fn` on each new micro-batch and publish the changes it staged in `out`.

    A batch may be replayed after a restart. If no data has ever arrived, `stage_fn` is called once with an empty batch
    so that its tables exist for readers.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stage_fn(batch_df)
        out.publish()

    _run_available_now(
        stream.writeStream.outputMode(mode).foreachBatch(process_batch), out
    )
    if not out.version:
        process_batch(create_empty_df(out.spark, dict(stream.dtypes)), -1)


def merge_each_batch(
    stream: DataFrame,
    out: OutputFolder,
    table: str,
    layout: PartitionLayout,
    merge_fn: MergeFn,
    mode: str = "append",
) -> DataFrame:
    """Merge each new micro-batch into the affected partitions of `table`, and return the table."""
    for_each_batch(
        stream,
        out,
        lambda batch_df: stage_merge(out, table, batch_df, layout, merge_fn),
        mode,
    )
    return out.read(table)


def append_to_files(stream: DataFrame, out: OutputFolder, name: str) -> DataFrame:
    """Append the stream's new rows exactly once to the Parquet folder `name`, and return its full contents."""
    path = f"{out.path}/{name}"
    _run_available_now(stream.writeStream.format("parquet").option("path", path), out)
    return out.spark.read.schema(stream.schema).parquet(path)


def _run_available_now(writer: DataStreamWriter, out: OutputFolder) -> None:
    """Process all data that has arrived since the checkpoint in `out`, then stop."""
    writer.option("checkpointLocation", f"{out.path}/checkpoint").trigger(
        availableNow=True
    ).start().awaitTermination()


def _copy_to_inbox(
    sources: Mapping[str, str], name: str, columns: Sequence[str], out: OutputFolder
) -> tuple[str, int]:
    """Copy sources with new fingerprints to the inbox, and return its glob pattern and the latest copy's file count.

    `sources` maps fingerprints to paths. A modified file is copied again in full, which is safe because every
    streaming job in this package is idempotent to duplicate rows.
    """
    spark = out.spark
    inbox = OutputFolder(out.spark, f"{out.path}/inbox")
    new_paths = [
        path
        for fingerprint, path in sources.items()
        if fingerprint not in inbox.notes.get(name, ())
    ]
    if new_paths or name not in inbox:
        df = (
            spark.read.schema(to_ddl(TABLE_SCHEMAS[name]))
            .parquet(*new_paths)
            .select(*columns)
        )
        rows_per_batch = max(df.count() / MIN_BATCHES, 1)
        files_per_batch = min(
            math.ceil(rows_per_batch / _MIN_ROWS_PER_CHUNK),
            spark.sparkContext.defaultParallelism,
        )
        options = {"maxRecordsPerFile": math.ceil(rows_per_batch / files_per_batch)}
        inbox.publish(
            {name: Append(df, f"delivery {inbox.version}", options=options)},
            **{name: list(sources)},
        )
    return f"{inbox.path}/{name}/*", Location(
        spark, inbox.folders(name)[-1]
    ).count_files("*.parquet")
