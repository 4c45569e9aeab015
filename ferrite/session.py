"""Session set-up and shared work folders.

Jobs that write (stream checkpoints, sinks, staged tables) put their files
under the folder named by ``spark.checkpoint.dir``. On a cluster that folder
is shared storage every executor can reach; the library reads it from the
session and never invents a machine-local one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(
    app_name: str = "ferrite",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
    rocksdb_state: bool = False,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on so Spark can coalesce small shuffle
    partitions and split skewed join partitions at run time.
    ``rocksdb_state=True`` keeps streaming state in RocksDB, for queries
    whose state outgrows executor heap; for small state the default store
    has less overhead per micro-batch. The session time zone is UTC; the
    jobs build their timestamps in UTC explicitly, so results do not depend
    on it, but displayed values do.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if rocksdb_state:
        # Stream state (window totals, running stats, join buffers) off the
        # JVM heap, so large state causes no long GC pauses, checkpointed as
        # per-batch changelogs rather than full snapshots.
        conf["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_STATE_STORE
        conf["spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"] = "true"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output, from the session.

    Raises when the session names none: a job that writes must not guess a
    location that other executors cannot see.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        try:
            root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a folder on shared storage before running jobs that write"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/ferrite/{name}-{uuid.uuid4().hex[:12]}"
