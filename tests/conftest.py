import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("reelstats-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="reelstats-tests-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (and the odd copy)."""
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture()
def scratch(spark):
    """A fresh folder under the session's checkpoint directory."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    return tempfile.mkdtemp(prefix="case-", dir=root)
