from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from daybeam.operators.long_sites import ROW_LIMIT_SETTING
from daybeam.runtime import create_session_builder
from tests.fleet import make_edge_case_fleet, write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        create_session_builder("daybeam tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def limit_site_rows(configure):
    """Lower the large-site row threshold so that test sites use the distributed code paths."""
    return lambda row_limit: configure(ROW_LIMIT_SETTING, row_limit)


@pytest.fixture(scope="session")
def finished_jobs() -> dict:
    return {}


@pytest.fixture
def run_job(request, finished_jobs):
    """Speed up a test parametrized by job: the first case runs all jobs concurrently and caches results."""

    def get_result(run_fn):
        if request.function not in finished_jobs:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(6) as pool:
                jobs = [case.callspec.params["job"] for case in cases]
                finished_jobs[request.function] = {
                    job: pool.submit(run_fn, job) for job in jobs
                }
        return finished_jobs[request.function][request.getfixturevalue("job")].result()

    return get_result


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def fleet():
    return make_edge_case_fleet()


@pytest.fixture(scope="session")
def fleet_dir(fleet, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("fleet"), fleet)
