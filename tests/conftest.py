"""Shared fixtures: the Spark session, input directories, and `db` for querying a job's result."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from slotcast.catalog import discover_jobs
from slotcast.session import build_session
from tests import made_up
from tests.support import connect_duckdb, write_tables


def pytest_collection_modifyitems(items):
    """Run tests without a `job` marker first, while the jobs for the marked tests run in the background."""
    items.sort(key=lambda item: item.get_closest_marker("job") is not None)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    return {
        "sample": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"),
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["sample", "odd"])
def tables(request) -> str:
    """Parametrize tests over the sample dataset and a small edge-case dataset, unless overridden."""
    return request.param


@pytest.fixture(scope="session", autouse=True)
def results(request, spark, folders):
    """Run the jobs for all selected tests in a thread pool, since one job on small tables cannot use all cores."""
    catalog = discover_jobs()

    def run_job(job_name: str, tables: str):
        return catalog[job_name](spark, folders[tables]).toArrow()

    cases = dict.fromkeys(
        _get_case_key(item)
        for item in request.session.items
        if item.get_closest_marker("job")
    )
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_job, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def db(request, results, folders, tables):
    """Return a DuckDB connection with the input tables and, as `result`, the output of the job in the `job` marker."""
    return connect_duckdb(
        folders[tables], result=results[_get_case_key(request.node)].result()
    )


def _get_case_key(item: pytest.Function) -> tuple[str, str]:
    return item.get_closest_marker("job").args[0], item.callspec.params["tables"]
