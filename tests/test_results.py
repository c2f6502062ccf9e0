"""Check each job against its independent reference implementation on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.exact_jobs import EXACT_JOBS, JOBS, expected_rows
from tests.support import assert_same_rows, collect_dicts


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield result futures for the selected jobs, run concurrently since one small job leaves most cores idle."""

    def run_job(job: str, tables: str) -> list[dict]:
        return collect_dicts(JOBS[job](spark, folders[tables]))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["tables"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("job", EXACT_JOBS)
def test_result_matches_reference(results, folders, job, tables):
    expected = expected_rows(job, folders[tables])
    assert expected, "these tables do not exercise the job"
    assert_same_rows(results[job, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(results, job, tables):
    assert results[job, tables].result() == []
