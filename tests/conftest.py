"""Shared fixtures for the Spark session, sample tables and edge-case tables."""

import os
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerlens.operators.joins import MAX_BROADCAST_BYTES_SETTING
from ledgerlens.operators.skew import MIN_SLICE_ROWS_SETTING
from ledgerlens.queries.catalog import all_queries
from ledgerlens.scratch import checkpoint
from ledgerlens.session import build_session, temporary_settings
from tests.awkward_tables import write_edge_case_tables
from tests.support import connect_duckdb, physical_plan, write_tables

# Force the large-data code paths on small tables: split groups, salt keys and disable broadcasts.
LARGE_DATA_CONFIG = {
    MIN_SLICE_ROWS_SETTING: 4,
    MAX_BROADCAST_BYTES_SETTING: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
FAILURE_INTERVAL_SECONDS = 0.9
MAX_INJECTED_FAILURES = 25


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "ledgerlens-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.showConsoleProgress": "false",
            # The optimising JIT compiler is not worth its overhead for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sample_db(sample_dir):
    return connect_duckdb(sample_dir)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tmp_dir)
    return str(tmp_dir)


@pytest.fixture(scope="session")
def awkward_db(awkward_dir):
    return connect_duckdb(awkward_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    with temporary_settings(spark, LARGE_DATA_CONFIG):
        yield


@pytest.fixture
def losses(spark):
    """Simulate executor loss by repeatedly dropping all shuffle output and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event, failures = threading.Event(), []

    def inject_failures():
        while len(failures) < MAX_INJECTED_FAILURES and not stop_event.wait(
            FAILURE_INTERVAL_SECONDS
        ):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)
            failures.append(True)

    thread = threading.Thread(target=inject_failures)
    thread.start()
    yield failures
    stop_event.set()
    thread.join()


@pytest.fixture(params=["sample", "awkward"])
def tables(request):
    return request.param


@pytest.fixture
def data_dir(request, tables):
    return request.getfixturevalue(f"{tables}_dir")


@pytest.fixture
def db(data_dir):
    return connect_duckdb(data_dir)


def wanted_run(test):
    """Return the query name from the test's marker and the dataset to run it on."""
    parameters = test.callspec.params if hasattr(test, "callspec") else {}
    return test.get_closest_marker("query").args[0], parameters.get("tables", "sample")


@pytest.fixture(scope="session")
def finished_runs(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run each query the selected tests need in its own session and return the completed futures.

    Query planning dominates the runtime on small tables, so the queries run concurrently.
    """
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def run_query(name, tables):
        session = spark.newSession()
        if tables == "awkward":
            for setting in LARGE_DATA_CONFIG.items():
                session.conf.set(*setting)
        result_df = all_queries()[name](session, data_dirs[tables])
        return checkpoint(result_df).frame, physical_plan(result_df)

    query_tests = (
        test for test in request.session.items if test.get_closest_marker("query")
    )
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            key: pool.submit(run_query, *key)
            for key in dict.fromkeys(map(wanted_run, query_tests))
        }


@pytest.fixture
def result(request, finished_runs):
    """Return the query result, rejecting Cartesian or nested loop joins and row-wise Python UDFs."""
    df, plan = finished_runs[wanted_run(request.node)].result()
    assert not [
        node for node in ("Cartesian", "NestedLoop", "BatchEvalPython") if node in plan
    ]
    return df
