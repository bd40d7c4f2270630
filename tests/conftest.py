import os
import tempfile

import pytest

from votegrid.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[8]", app_name="votegrid-tests", shuffle_partitions=8,
        extra_conf={"spark.ui.enabled": "false",
                    "spark.checkpoint.dir": tempfile.mkdtemp(prefix="votegrid-tests-"),
                    "spark.driver.memory": "8g",
                    "spark.sql.execution.arrow.pyspark.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark):
    """A fresh folder for one test's stored output."""
    return tempfile.mkdtemp(prefix="votegrid-test-")
