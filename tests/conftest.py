from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from clerkwork.operators import skew
from tests.support.awkward import make_edge_case_tables
from tests.support.query_runs import QueryResultCache
from tests.support.tables import write_tables

settings.register_profile(
    "spark", deadline=None, max_examples=5, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a session in a time zone with daylight saving, to expose incorrect conversions of naive timestamps."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize tests over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def result_of(spark, data_dir) -> QueryResultCache:
    return QueryResultCache(spark, data_dir)


@pytest.fixture
def small_keys_are_hot(monkeypatch) -> None:
    """Lower the hot-key threshold to three rows, so that small tables exercise the skew-handling code paths."""
    monkeypatch.setattr(skew, "HOT_KEY_MIN_ROWS", 3)
    monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)


@pytest.fixture
def no_table_is_small(spark, monkeypatch) -> Iterator[None]:
    """Disable whole-table broadcasts, so that small tables exercise the code paths for large data."""
    monkeypatch.setattr(skew, "BROADCAST_MAX_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
