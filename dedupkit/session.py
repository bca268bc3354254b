"""Session settings and the shared folder jobs write to.

Jobs that materialize tables (snapshots, merged counters, sketches, stream
state) write under the folder named by ``spark.checkpoint.dir``, the shared,
fault-tolerant location of the cluster. Each run takes a fresh subfolder, so
a job never overwrites or removes anything it did not make in the same run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "dedupkit", driver_memory: str = "12g") -> SparkSession:
    """Return a session configured the way the jobs expect.

    UTC session time zone (event days and hours are UTC), adaptive execution
    with partition coalescing and skew-join splitting, stream state in
    RocksDB (off the JVM heap), and no web UI. ``driver_memory`` only takes
    effect when this call starts the JVM, as in local mode.
    """
    spark = (
        SparkSession.builder.master(master)
        .config("spark.driver.memory", driver_memory)
        .config(STATE_PROVIDER_KEY, ROCKSDB_STATE)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. On a local master with
    no setting, a private temporary folder is made and registered; on a
    cluster the setting is required, since a machine-local folder would not
    be visible to the executors.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get(CHECKPOINT_KEY, None)
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running jobs that write tables")
    folder = tempfile.mkdtemp(prefix="dedupkit-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def checkpointed(df):
    """Cut the lineage of an iterative job with a reliable checkpoint."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
