"""Session settings the jobs rely on, and where jobs keep their state."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC calendar, AQE for runtime re-planning
# and skew splitting, microsecond Parquet timestamps. Decoding costs CPU
# per payload byte far beyond what shuffle sizes suggest, so AQE is allowed
# to keep small partitions after the de-duplicating shuffle instead of
# merging a whole table's payloads into one task.
JOB_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (open windows, de-duplication keys) lives in RocksDB on
    # local disk with checkpointed snapshots, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings of :data:`JOB_CONF` to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for trying the jobs on one machine."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tagstream")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "16g")
        .config("spark.ui.showConsoleProgress", "false")
        # Delete the checkpoints of plans that are gone (a startup setting).
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only when that is unset and
    the session is local, as on a laptop, a fresh local folder is created and
    registered; a cluster's executors could not see it, so there it is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tagstream-state-")
        sc.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder name, unique to this call, under the shared state folder."""
    return os.path.join(state_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once into a new Parquet folder of the shared state folder, and read from there.

    Spark then knows its size, so a join broadcasts it only below the session's threshold."""
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and return a
    DataFrame reading it, for plans that use one input in several branches
    (Spark would otherwise recompute the input per branch). Lineage is cut,
    so a lost executor re-reads the checkpoint instead of recomputing."""
    state_root(df.sparkSession)
    return df.checkpoint(eager=True)
