import os
from functools import partial
from pathlib import Path

import pytest

from tallyward.session import build_session, session_settings
from tests.odd_data import generate_edge_case_tables, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
    }
    return build_session("local[4]", settings)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides session settings."""
    return partial(session_settings, spark)


@pytest.fixture
def no_broadcast(configured):
    """Disable automatic broadcast joins and partition coalescing to mimic plans on a large cluster."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(settings):
        yield


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_data_dir(
        spark, tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_data_dir(spark, tmp_path_factory.mktemp("empty"), {})
