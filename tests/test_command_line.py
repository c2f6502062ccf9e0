import pyarrow.parquet as pq
import pytest

from leasetrail import __main__ as command_line
from leasetrail.catalog import discover_jobs
from leasetrail.schemas import SHEET_FIELDS
from tests.awkward_tables import CAPTURED_RUNS
from tests.exact_jobs import expected_rows
from tests.support import (
    assert_same_rows,
    write_crawl_tables,
    day,
    read_parquet_rows,
    run_reference_sql,
    url,
)


@pytest.fixture
def leasetrail(spark, monkeypatch, capsys):
    """Return a function that runs a CLI command on the test Spark session and returns its stdout lines."""
    monkeypatch.setattr(command_line, "build_session", lambda: spark)

    def run_cli(*args: object) -> list[str]:
        command_line.main([str(arg) for arg in args])
        return capsys.readouterr().out.splitlines()

    return run_cli


def test_list_prints_every_job_with_description(leasetrail):
    descriptions = dict(line.split(maxsplit=1) for line in leasetrail("list"))
    assert descriptions.keys() == discover_jobs().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_run_saves_report_under_job_name(leasetrail, folders, tmp_path):
    command = ["run", "search_filter", "--data", folders["sample"], "--out", tmp_path]
    first_output = leasetrail(*command)
    second_output = leasetrail(*command)
    table_name, table_path = second_output[-1].split("\t")
    assert (second_output[0], table_name) == ("version: 2", "search_filter")
    assert_same_rows(
        pq.read_table(table_path).to_pylist(),
        expected_rows("search_filter", folders["sample"]),
    )
    assert leasetrail("unused", tmp_path) == [
        first_output[-1].split("\t")[1],
        f"{tmp_path}/versions/00000001.json",
    ]


def test_run_option_applies_specified_run(leasetrail, folders, tmp_path):
    options = [
        "--data",
        folders["awkward"],
        "--out",
        tmp_path,
        "--run",
        CAPTURED_RUNS[2].isoformat(),
    ]
    assert f"last_run: {CAPTURED_RUNS[2]}" in leasetrail(
        "run", "incremental_run", *options
    )
    with pytest.raises(SystemExit):
        leasetrail("run", "search_filter", *options)
    with pytest.raises(SystemExit, match="the state is already at"):
        leasetrail(
            "run",
            "state_reconcile",
            "--data",
            folders["awkward"],
            "--state",
            tmp_path,
            "--out",
            tmp_path / "x",
        )


def test_quality_thresholds_reject_run_and_accepted_run_writes_to_export_dir(
    leasetrail, tmp_path
):
    options = [
        "--data",
        write_crawl_tables(tmp_path, ["AB"]),
        "--out",
        tmp_path / "state",
        "--export",
        tmp_path / "shared",
    ]
    with pytest.raises(SystemExit, match="refused as bad_geocodes"):
        leasetrail("run", "incremental_run", *options, "--max-unparsed", 0)
    assert not (tmp_path / "shared").exists()
    leasetrail("run", "incremental_run", *options, "--max-unlocated", 1)
    assert sorted(
        row["url"] for row in read_parquet_rows(tmp_path / "shared" / "live")
    ) == [url("A"), url("B")]


def test_import_sheet_converts_csv_to_input_table(leasetrail, tmp_path):
    # Synthetic sheet data.
    header = ",".join(name.title().replace("n_T", "nT") for name in SHEET_FIELDS)
    rows = [
        f'"1 Elm St,\nrear",,,"${rent}",N/A,,2,{url(1)},2025-01-06 06:00:00,0.40,,,,,,,'
        for rent in (1, 2)
    ]
    (tmp_path / "live.csv").write_bytes("\r\n".join([header, *rows, ""]).encode())
    leasetrail(
        "import-sheet", "live_listings", tmp_path / "live.csv", "--data", tmp_path
    )
    expected = {
        "raw_address": "1 Elm St,\nrear",
        "price": "$2",
        "sqft": "N/A",
        "included_count": 2,
        "url": url(1),
    }
    expected |= {"row_no": 1, "first_seen": day(0), "min_transfers_duration": "0.40"}
    assert run_reference_sql("current_live", tmp_path) == [
        dict.fromkeys(SHEET_FIELDS) | expected
    ]
    with pytest.raises(SystemExit, match="no column for lost_date, status"):
        leasetrail(
            "import-sheet", "lost_listings", tmp_path / "live.csv", "--data", tmp_path
        )
