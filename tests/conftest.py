import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    # Folder holding sf0.001, sf0.01, sf0.1 (and the odd-rows copy); no default on purpose.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="run-")
    s = (
        SparkSession.builder.master("local[8]")
        .appName("caseflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", ck)
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="run-"))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(ck)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")
