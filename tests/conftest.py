"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.odd_data import edge_case_tables
from tests.support.tables import write_data_folder
from ticketmill.session import SINGLE_TASK_ROWS_CONF, build_session
from ticketmill.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        # Use a zone with daylight saving time; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        # These settings only reduce startup overhead for the many small jobs.
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spreading_spark(spark):
    """Return a session that forces large-data code paths for small keys, graphs and join inputs."""
    session = spark.newSession()
    session.conf.set(SINGLE_TASK_ROWS_CONF, "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return the directories of the generated, edge-case and empty datasets, keyed by name."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    generated_dir = os.environ["TEST_DATA_DIR"]
    return {
        "small": f"{generated_dir}/sf0.001",
        "medium": f"{generated_dir}/sf0.01",
        "large": f"{generated_dir}/sf0.1",
        "odd": write_data_folder(tmp_path_factory.mktemp("odd"), edge_case_tables()),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def result_of(request, spark, spreading_spark, data_dirs):
    """Yield a function that returns a query's result on a named dataset as an Arrow table.

    Small jobs leave most cores idle, so queries for all tests with ``query`` and ``data``
    parameters are submitted to a thread pool up front. The edge-case dataset runs through the
    large-data code paths.
    """

    def run_query(query, data):
        return query(
            spreading_spark if data == "odd" else spark, data_dirs[data]
        ).toArrow()

    def submit_query(query, data):
        if (query, data) not in futures:
            futures[query, data] = pool.submit(run_query, query, data)
        return futures[query, data]

    pool, futures = ThreadPoolExecutor(4), {}
    for test in request.session.items:
        parameters = test.callspec.params if hasattr(test, "callspec") else {}
        if {"query", "data"} <= parameters.keys():
            submit_query(parameters["query"], parameters["data"])
    yield lambda query, data: submit_query(query, data).result()
    pool.shutdown(cancel_futures=True)
