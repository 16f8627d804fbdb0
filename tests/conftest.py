"""Fixtures for the shared Spark session and the sample tables in ``TEST_DATA_DIR``."""

import os
import time
from pathlib import Path

import pytest

from listinglake.operators.ordered import HOT_KEY_ROWS_SETTING
from listinglake.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # PySpark converts timestamps using this process's time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Tests read executed query plans from Spark's SQL execution history.
            "spark.sql.ui.retainedExecutions": "3000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def setting(spark, request):
    """Return a function that overrides a Spark config default for the duration of one test."""

    def set_conf(key, value):
        spark.conf.set(key, value)
        request.addfinalizer(lambda: spark.conf.unset(key))

    return set_conf


@pytest.fixture
def hot_keys(setting):
    """Treat keys with more than 12 rows as hot, so that small tables exercise skew handling."""
    setting(HOT_KEY_ROWS_SETTING, "12")
