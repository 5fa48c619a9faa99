import os
from pathlib import Path

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables
from wireloom.operators import skew
from wireloom.session import local_session
from wireloom.sinks.store import Store
from wireloom.streaming import runner


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(
        8,
        {
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # The test data spans a DST gap in this time zone; results must not depend on it.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {name}"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Force large-data code paths: disable auto-broadcast joins and lower the hot-key threshold."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def losses(spark, monkeypatch):
    """Simulate executor loss after every checkpoint and after every batch is cached."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    loss_events = []

    def with_executor_loss(func):
        def wrapper(*args):
            result = func(*args)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in java_context.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            loss_events.append(func)
            return result

        return wrapper

    dataframe_cls = type(spark.range(0))
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", with_executor_loss(dataframe_cls.checkpoint)
    )
    monkeypatch.setattr(
        runner, "cut_into_batches", with_executor_loss(runner.cut_into_batches)
    )
    return loss_events
