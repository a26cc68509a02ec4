"""Session settings and shared working folders.

Jobs that cut lineage or keep streaming state need a folder every executor can
reach. On a cluster that folder is named by ``spark.checkpoint.dir``; this
module reads it from the session and only falls back to a private folder when
the session runs in local mode and names none.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: The folders of the tables that ``stage`` wrote.
_staged: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(app_name: str = "streamward", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, Arrow, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC: reports bucket times by UTC minute and date."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. When unset and Spark runs in local
    mode, a private folder is created and recorded in the session so later
    calls agree; on a cluster an unset value is an error, because a
    machine-local folder would not be visible to other executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="streamward-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared checkpoint root."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{checkpoint_root(spark)}/rdd")


def stage(df, name: str):
    """Write ``df`` under the shared work folder and return it read back.

    Used where one intermediate result feeds several outputs: later reads come
    from storage, so lineage is cut, nothing stays cached in the session, and
    a lost executor cannot change what the outputs see.
    """
    spark = df.sparkSession
    path = work_folder(spark, name)
    df.write.parquet(path)
    stored = spark.read.parquet(path)
    _staged[stored] = path
    return stored


def discard(*stored: DataFrame) -> None:
    """Delete tables that ``stage`` returned, once nothing reads them any more; other frames are left alone."""
    for df in stored:
        if path := _staged.pop(df, None):
            folder = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)

