"""Shared fixtures for the Spark session and the test datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from tenorlake.lake.store import Lake
from tenorlake.plans.registry import jobs
from tenorlake.session import build_session
from tests.awkward import write_edge_case_tables
from tests.support import DataFolder


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the sample dataset, at a scale factor large enough to fit every model."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return DataFolder(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Generate a small dataset of edge-case rows."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return DataFolder(data_dir)


@pytest.fixture(params=["awkward", "sample"])
def data(request):
    """Parametrize a test over the edge-case and sample datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="module")
def job_result(request, spark):
    """Yield a function that returns a job's result for a data directory.

    Tests must be parametrized by the job's ``name``. Small jobs leave most cores idle, so all
    jobs selected in the module are submitted together and run concurrently.
    """
    items = [item for item in request.session.items if item.module is request.module]
    names = [
        item.callspec.params["name"]
        for item in items
        if "job_result" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)

    def run_job(name, data_dir):
        return jobs()[name](spark, data_dir).toArrow()

    @cache
    def submit_jobs(data_dir):
        return {
            name: pool.submit(run_job, name, data_dir) for name in dict.fromkeys(names)
        }

    yield lambda name, data_dir: submit_jobs(data_dir)[name].result()
    pool.shutdown(cancel_futures=True)
