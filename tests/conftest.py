import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from leasetrail.schemas import TABLE_SCHEMAS
from leasetrail.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables


def pytest_configure():
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to catch any step that applies the session time zone to a timezone-naive timestamp.
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Toronto",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return the directories of three full input datasets: a realistic sample, edge cases and empty tables."""
    return {
        "sample": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
        ),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, [])
        ),
    }


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(settings: dict[str, str]):
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf
