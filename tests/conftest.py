"""Shared fixtures for the Spark session and staging directories."""

import os
from pathlib import Path

import pytest

from cropledger.session import build_session, local_settings
from cropledger.sources.staging import Staging
from cropledger.sources.warehouse import Warehouse
from tests.odd_tables import write_empty_tables, write_edge_case_tables

TEST_SETTINGS = {
    # Tests run many tiny jobs, so favor fast JIT compilation over full optimization.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.shuffle.partitions": "2",
    # Use a DST time zone other than the farm's: results must not depend on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("cropledger-tests", {**local_settings(4), **TEST_SETTINGS})
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a staging directory of small tables with edge-case rows."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory, data_dir) -> str:
    """Return a staging directory of the smallest sample tables with edge-case rows added."""
    return write_edge_case_tables(
        tmp_path_factory.mktemp("mixed"), seed=2, base=data_dir / "sf0.001"
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a staging directory of empty tables."""
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def odd(spark, odd_dir) -> Staging:
    return Staging(spark, odd_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def shuffled_rows(spark):
    """Return a function that runs an action and counts the shuffle records it writes."""
    jvm_context = spark.sparkContext._jsc.sc()

    def next_stage_id() -> int:
        spark.range(1).collect()
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().jobsList(None).head().stageIds().head()

    def count_shuffle_records(action) -> int:
        first_stage_id = next_stage_id()
        action()
        stages = map(
            jvm_context.statusStore().lastStageAttempt,
            range(first_stage_id, next_stage_id()),
        )
        return sum(stage.shuffleWriteRecords() for stage in stages)

    return count_shuffle_records


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
