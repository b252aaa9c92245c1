from __future__ import annotations

import os
import threading
from pathlib import Path

import pytest

from haulbook.session import build_session
from haulbook.sources.scratch import scratch_scope
from haulbook.sources.store import TableStore
from tests.build import SCHEMAS, append_parquet_files
from tests.odd_data import generate_edge_case_tables

RETRIED_STAGES = 6


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.stage.maxConsecutiveAttempts": "50",
        # The tests run thousands of tiny plans, many of them more than once.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.buffer.pageSize": "1m",
        # Use a time zone far from UTC to expose results that depend on it.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("haulbook-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def own_scratch():
    with scratch_scope():
        yield


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(name: str, value: str) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def without_broadcasts(configure):
    """Disable automatic broadcast joins so that joins run as they would on large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for file_index in range(3):
        append_parquet_files(
            data_dir,
            **{
                name: rows[file_index::3]
                for name, rows in generate_edge_case_tables().items()
            },
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return append_parquet_files(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ())
    )


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def losing_shuffle_output(spark):
    """Simulate executor loss by repeatedly dropping all shuffle output, pausing after each observed stage retry."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    retried_stage_ids = set()

    def drop_shuffle_output():
        delay_seconds = 0
        while len(retried_stage_ids) < RETRIED_STAGES and not stop_event.wait(
            delay_seconds
        ):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            jobs = filter(
                None, map(status_tracker.getJobInfo, status_tracker.getActiveJobsIds())
            )
            stages = filter(
                None,
                (
                    status_tracker.getStageInfo(stage_id)
                    for job in jobs
                    for stage_id in job.stageIds
                ),
            )
            new_retries = {
                stage.stageId for stage in stages if stage.currentAttemptId > 0
            } - retried_stage_ids
            retried_stage_ids.update(new_retries)
            delay_seconds = 0.7 if new_retries else 0.02

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()
    assert retried_stage_ids, "no output was lost"
