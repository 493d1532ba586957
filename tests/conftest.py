from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import SparkSession

from tests.definitions import DEFINITIONS
from tests.odd_tables import write_edge_case_tables
from tests.sql_check import run_sql

# Spark jobs run concurrently with the property tests, so per-example timings are unreliable.
settings.register_profile(
    "beside_spark", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("beside_spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "10000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cramped(spark) -> SparkSession:
    """A session with thresholds low enough for small tables to exercise the large-table code paths.

    Its time zone is far from UTC and has a daylight saving transition within the test data's date range.
    """
    session = spark.newSession()
    session.conf.set("spark.shapegrid.broadcastBytes", "256")
    session.conf.set("spark.shapegrid.tileRows", "100")
    session.conf.set("spark.shapegrid.taskRows", "25")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "77")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.01",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session", autouse=True)
def sql_runs(request):
    """Futures for the results of the selected jobs and their reference SQL.

    They run in the background from the start of the session, since on small tables each leaves most cores idle.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path.name == "test_sql_definitions.py"
    ]
    fixture_names = {"shared": ("spark", "data_dir"), "odd": ("cramped", "odd_dir")}

    def run_job_and_sql(name: str, session: SparkSession, folder: str):
        job, sql = DEFINITIONS[name]
        return job(session, folder).toArrow(), run_sql(sql, folder)

    pool, futures = ThreadPoolExecutor(3), {}
    for case in cases:
        session, folder = map(request.getfixturevalue, fixture_names[case["tables"]])
        ensure_callback_server_started(session.sparkContext._gateway)
        futures[case["name"], case["tables"]] = pool.submit(
            run_job_and_sql, case["name"], session, folder
        )
    yield futures
    pool.shutdown(cancel_futures=True)
