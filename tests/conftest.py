"""Shared fixtures for the Spark session and the input datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from shoptrail.spark import build_session
from tests.messy_shop import make_messy_tables
from tests.support import append_rows

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session in a time zone with daylight saving, which must not affect any result."""
    session = build_session(
        "shoptrail tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_shop():
    """Return a function that maps a scale factor to its sample dataset directory."""
    root = Path(os.environ["TEST_DATA_DIR"])
    return lambda scale: str(root / f"sf{scale}")


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory):
    return append_rows(tmp_path_factory.mktemp("messy"), **make_messy_tables())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return append_rows(
        tmp_path_factory.mktemp("empty"), **{table: [] for table in make_messy_tables()}
    )


@pytest.fixture(scope="session")
def finished_cases():
    return {}


@pytest.fixture
def side_by_side(request, name, finished_cases):
    """Run ``check(name)`` concurrently for a test's selected cases and report this case's outcome.

    Spark's scheduling overhead dominates on small tables, so several jobs take about as long as one.
    """

    def run_check(check):
        test_func = request.function
        if test_func not in finished_cases:
            cases = [
                item for item in request.session.items if item.function is test_func
            ]
            case_names = [case.callspec.params["name"] for case in cases]
            with ThreadPoolExecutor(4) as pool:
                finished_cases[test_func] = {
                    case_name: pool.submit(check, case_name) for case_name in case_names
                }
        finished_cases[test_func][name].result()

    return run_check
