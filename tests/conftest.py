"""Fixtures for the shared Spark session and the data directories used by query tests."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from ratewright.plans.workspace import Workspace
from ratewright.session import build_session
from ratewright.sources.location import Location
from tests.awkward import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def delivered():
    """Return the path to the smallest input dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger():
    """Return the path to an input dataset large enough for tree models to learn from."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Write small tables of edge-case rows and return their directory."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    write_empty_tables(folder)
    return str(folder)


@pytest.fixture(params=["delivered", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def results(request, spark):
    """Run the queries of all selected tests concurrently, since a small query leaves most cores idle."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    test_params = (
        item.callspec.params
        for item in request.session.items
        if "rows" in item.fixturenames
    )
    unique_cases = dict.fromkeys(
        (params["query"], request.getfixturevalue(params["data_dir"]))
        for params in test_params
    )
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {case: pool.submit(run_query, *case) for case in unique_cases}


@pytest.fixture
def rows(results, query, data_dir):
    """Return the result rows of the ``query`` that a test selects with ``@parametrize_queries``."""
    return results[query, data_dir].result().to_pylist()


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))


@pytest.fixture
def workspace(folder):
    return Workspace(folder / "workspace")
