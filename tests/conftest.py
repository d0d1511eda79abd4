import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tickwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="tickwise-warehouse-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickwise-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="tickwise-test-")
