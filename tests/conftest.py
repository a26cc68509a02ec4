import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (SparkSession.builder.master("local[4]").appName("streamward-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", str(checkpoints))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def messages_frame(spark, values, partition=0, start_offset=0, topic="txn.events"):
    """Broker-style rows around made-up message values, one offset each."""
    import datetime as dt
    base = dt.datetime(2026, 3, 1, 12, 0, 0)
    rows = [(topic, partition, start_offset + i, base + dt.timedelta(seconds=i), v)
            for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "topic string, partition int, offset bigint, msg_ts timestamp, value string")
