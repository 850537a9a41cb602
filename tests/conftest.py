import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from caregauge.session import start_session
from tests.records import Records
from tests.untidy import generate_dirty_records


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "6g",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving time to expose arithmetic that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = start_session("tests", settings)
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def written_plans(settings, monkeypatch) -> dict[str, str]:
    """Capture the query plan of each Parquet write by path, with auto-broadcast disabled to mimic large tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans[path] = writer._df._sc._jvm.PythonSQLUtils.explainString(
            writer._df._jdf.queryExecution(), "formatted"
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def _sample_site_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to the sample site with about 6,000 visits."""
    return _sample_site_path("sf0.01")


@pytest.fixture(scope="session")
def small_sample() -> str:
    return _sample_site_path("sf0.001")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return _sample_site_path("sf0.1")


@pytest.fixture(scope="session")
def untidy(tmp_path_factory) -> str:
    """Path to a small site with frequent data quality issues of every kind."""
    return generate_dirty_records(seed=1).write(tmp_path_factory.mktemp("untidy"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to a site with lookup tables but no visits."""
    return Records().write(tmp_path_factory.mktemp("empty"))
