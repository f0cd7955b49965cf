import uuid

import pytest
from pyspark.sql import SparkSession

from dataset_paths import data_dir

@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("pulsekit-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        import tempfile
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="pulsekit-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark):
    """A fresh folder under the session's checkpoint root for one test."""
    from pulsekit.config import checkpoint_root
    root = checkpoint_root(spark)
    return f"{root}/pulsekit-tests/{uuid.uuid4().hex}"


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
