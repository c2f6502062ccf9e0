"""Jobs with deterministic results and their independent reference implementations (plain SQL or brute-force Python)."""

from leasetrail.catalog import discover_jobs
from leasetrail.definitions import has_sql_definition
from tests.brute_force import mending, pages, places, runs, upkeep
from tests.support import read_tables, run_reference_sql

JOBS = discover_jobs()
_BRUTE_FORCE_MODULES = mending, pages, places, runs, upkeep
BRUTE_FORCE = {
    name: vars(module)[name]
    for module in _BRUTE_FORCE_MODULES
    for name in JOBS
    if name in vars(module)
}
EXACT_JOBS = [name for name in JOBS if name in BRUTE_FORCE or has_sql_definition(name)]


def expected_rows(job_name: str, data_dir: str) -> list[dict]:
    return (
        BRUTE_FORCE[job_name](read_tables(data_dir))
        if job_name in BRUTE_FORCE
        else run_reference_sql(job_name, data_dir)
    )
