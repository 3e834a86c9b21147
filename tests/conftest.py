import os
from pathlib import Path

import pytest

from meterline.catalog import JOBS
from meterline.operators import keys
from meterline.session import build_session, temporary_settings
from tests import awkward_data
from tests.support import write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST. Results must not depend on the time zone."""
    settings = {
        # Four cores, and two attempts per task.
        "spark.master": "local[4, 2]",
        "spark.driver.memory": "4g",
        # Thousands of tiny queries gain nothing from the JVM's optimising compiler or large pages.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.local.dir": str(tmp_path_factory.mktemp("shuffles")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    with pytest.MonkeyPatch.context() as patch:
        # SPARK_LOCAL_DIRS overrides spark.local.dir, which tests use to locate shuffle files.
        patch.setenv("SPARK_LOCAL_DIRS", settings["spark.local.dir"])
        session = build_session("meterline-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("awkward data"), **awkward_data.tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a data directory where every table except the zone lookup is empty."""
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def make_data(tmp_path_factory):
    """Return a factory that writes tables, given as lists of records, to a new data directory."""
    return lambda **tables: write_data_dir(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def rows_of(spark, make_data):
    """Return a job runner that collects rows, rounds doubles to six places and sorts nulls first."""

    def run_job(job: str, trips: list[dict], **tables: list[dict]) -> list[tuple]:
        result = JOBS[job](spark, make_data(trips=trips, **tables)).collect()
        rows = [
            tuple(round(v, 6) if isinstance(v, float) else v for v in row)
            for row in result
        ]
        return sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_job


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable size-based broadcasts so that every job uses its large-input code path."""
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", 0)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
