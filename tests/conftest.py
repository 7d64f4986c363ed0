import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from chamberflow.session import recommended_conf

    builder = SparkSession.builder.master("local[*]").appName("chamberflow-tests")
    for key, value in recommended_conf(8).items():
        builder = builder.config(key, value)
    checkpoint = tempfile.mkdtemp(prefix="chamberflow-tests-")
    builder = builder.config("spark.checkpoint.dir", checkpoint)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
