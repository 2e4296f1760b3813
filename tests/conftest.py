import os
from functools import partial

import pytest

from cohortflow import build_session
from tests import builders
from tests.comparison import open_tables, record_plans


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Daylight saving and a half-hour offset expose any dependency on the session time zone.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config until the end of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(dict(original_conf))


@pytest.fixture
def no_automatic_broadcasts(settings):
    """Disable auto-broadcast joins to get large-table plans, and AQE so it cannot mask the operators' own behavior."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


@pytest.fixture
def intermediate_plans(spark, monkeypatch):
    """Capture the plans of checkpointed and written DataFrames, which no longer appear in the final plan."""
    return record_plans(spark, monkeypatch)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def duck(data_dir):
    return open_tables(data_dir)


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return partial(builders.frame, spark)


@pytest.fixture
def school_of(spark):
    """Return a factory that builds a School from lists of partial rows. Unspecified tables are empty."""
    return partial(builders.school, spark)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
