import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tunestar.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("tunestar-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "America/New_York"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # Tests own their session, so they name the shared folder when none is set.
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        root = tempfile.mkdtemp(prefix="tunestar-test-")
        session.sparkContext._conf.set("spark.checkpoint.dir", root)
        session.sparkContext.setCheckpointDir(root + "/checkpoints")
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark):
    from tunestar.session import new_work_dir
    return new_work_dir(spark, "test")
