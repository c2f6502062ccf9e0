"""The command line: list the jobs, run one, look into an output folder, or bring in a sheet saved as CSV."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from leasetrail.catalog import discover_jobs
from leasetrail.operators.quality_gate import Limits
from leasetrail.plans.crawl_run import IncompleteSnapshotError, RejectedRunError
from leasetrail.session import build_session
from leasetrail.sources.exports import Exports, UnmanagedExportError
from leasetrail.sources.files import Location
from leasetrail.sources.outputs import OutputFolder
from leasetrail.sources.sheet_csv import read_csv_sheet
from leasetrail.sources.state import CorruptState, IncompatibleState, OutdatedRun
from leasetrail.sources.tables import Inputs, MissingTable, SchemaMismatch, Tables

_REFUSED_RUNS = IncompleteSnapshotError, OutdatedRun, RejectedRunError
_REFUSED_FOLDERS = (
    CorruptState,
    UnmanagedExportError,
    IncompatibleState,
    MissingTable,
    SchemaMismatch,
)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("leasetrail").setLevel(logging.INFO)
    try:
        options.command(options)
    except (*_REFUSED_RUNS, *_REFUSED_FOLDERS) as error:
        raise SystemExit(f"leasetrail: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="leasetrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--out", required=True, help="the job's own output or state folder"
    )
    run_parser.add_argument(
        "--run",
        type=datetime.fromisoformat,
        help="the run to process, for jobs that take one",
    )
    run_parser.add_argument(
        "--state", help="a state folder to read in place of the two sheets"
    )
    run_parser.add_argument(
        "--history",
        help="an output folder to read in place of sightings and crawl_runs",
    )
    run_parser.add_argument(
        "--archive", help="an output folder to read in place of trip_legs"
    )
    run_parser.add_argument(
        "--export",
        help="a folder in which to keep the latest live, lost and live_csv from now on",
    )
    run_parser.add_argument(
        "--max-unparsed",
        type=float,
        help="refuse a run with a greater share of unreadable new pages",
    )
    run_parser.add_argument(
        "--max-unlocated",
        type=float,
        help="refuse a run with a greater share of new pages not geocoded",
    )
    run_parser.set_defaults(command=_run_job)

    show_parser = subparsers.add_parser(
        "show", help="print where an output folder's current tables are"
    )
    show_parser.add_argument("out", metavar="FOLDER")
    show_parser.set_defaults(command=_show_outputs)

    unused_parser = subparsers.add_parser(
        "unused", help="print the parts of an output folder that are no longer needed"
    )
    unused_parser.add_argument("out", metavar="FOLDER")
    unused_parser.set_defaults(command=_list_unused_paths)

    import_parser = subparsers.add_parser(
        "import-sheet", help="turn a sheet saved as CSV into an input table"
    )
    import_parser.add_argument("table", choices=("live_listings", "lost_listings"))
    import_parser.add_argument("csv", metavar="CSV")
    import_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    import_parser.set_defaults(command=_import_sheet)
    return parser


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:<27}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    """Run a job. Jobs that take `out_dir` publish their own outputs; other results are saved under the job name."""
    job = discover_jobs()[options.job]
    job_params = inspect.signature(job).parameters
    spark, thresholds = build_session(), {
        "unparsed": options.max_unparsed,
        "unlocated": options.max_unlocated,
    }
    thresholds = {
        check: threshold
        for check, threshold in thresholds.items()
        if threshold is not None
    }
    optional_args = {
        ("run_ts", "--run"): options.run,
        ("limits", "limits"): thresholds and Limits(**thresholds),
        ("exports", "--export"): options.export
        and Exports.below(str(Location(spark, options.export))),
    }
    if unsupported := [
        flag
        for (name, flag), value in optional_args.items()
        if value and name not in job_params
    ]:
        raise SystemExit(f"leasetrail: {options.job} does not take {unsupported[0]}")
    job_kwargs = {name: value for (name, _), value in optional_args.items() if value}
    inputs = Inputs(options.data, options.state, options.history, options.archive)
    if "out_dir" in job_params:
        job(spark, inputs, out_dir=options.out, **job_kwargs)
    else:
        OutputFolder(spark, options.out).save(
            options.job, job(spark, inputs, **job_kwargs)
        )
    _show_outputs(options)


def _show_outputs(options: argparse.Namespace) -> None:
    output = OutputFolder(build_session(), options.out)
    for key, value in {"version": output.version, **output.notes}.items():
        print(f"{key}: {value}")
    for table in output:
        for folder in output.folders(table):
            print(f"{table}\t{folder}")


def _list_unused_paths(options: argparse.Namespace) -> None:
    for path in OutputFolder(build_session(), options.out).unused_paths():
        print(path)


def _import_sheet(options: argparse.Namespace) -> None:
    spark = build_session()
    read_csv_sheet(spark, options.csv, options.table).write.parquet(
        Tables(spark, options.data).path(options.table)
    )


if __name__ == "__main__":
    main()
