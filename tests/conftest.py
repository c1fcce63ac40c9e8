"""Shared fixtures for the Spark session, test tables and built-in job results."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import hypothesis
import pytest

from tests import odd_tables
from tests.comparison import connect_duckdb
from wattloom import Location, ParquetWarehouse, build_session

_MAX_CONCURRENT_JOBS = 4

# Disable timing checks: background Spark jobs make per-example timings unreliable.
hypothesis.settings.register_profile(
    "beside_spark",
    deadline=None,
    database=None,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("beside_spark")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the ready-made jobs on this folder, absolute or inside TEST_DATA_DIR",
    )
    parser.addoption(
        "--spark-conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )


def pytest_configure(config):
    config.addinivalue_line(
        "markers",
        "job(run): the ready-made job whose output the `result` fixture holds",
    )


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Match cluster behaviour: Python workers cannot import the library from the working directory.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        **dict(
            setting.split("=", 1)
            for setting in request.config.getoption("--spark-conf", [])
        ),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def unbroadcast(spark):
    """Return a session with automatic broadcast joins disabled, to simulate tables too large to broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory containing the smallest test dataset with edge-case rows added."""
    return odd_tables.write(
        Path(os.environ["TEST_DATA_DIR"], "sf0.001"), tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def data_dir(request, odd_dir):
    tables_dir = request.config.getoption("--tables", None)
    return str(Path(os.environ["TEST_DATA_DIR"], tables_dir) if tables_dir else odd_dir)


@pytest.fixture
def warehouse(spark, odd_dir):
    return ParquetWarehouse(spark, odd_dir)


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, tmp_path)


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture(scope="session")
def running_jobs(request, spark, data_dir):
    """Run the jobs needed by the selected tests concurrently, since a single job leaves most cores idle."""
    markers = [item.get_closest_marker("job") for item in request.session.items]
    jobs = dict.fromkeys(marker.kwargs["run"] for marker in markers if marker)
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_JOBS)
    yield {
        job: pool.submit(lambda job=job: job(spark, data_dir).toArrow()) for job in jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, running_jobs):
    return running_jobs[request.node.get_closest_marker("job").kwargs["run"]].result()
