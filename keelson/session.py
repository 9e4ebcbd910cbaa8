"""Session settings and the shared working folder used by jobs that write files.

Jobs that materialise results (sinks, checkpoints, stand-in files) write below the folder the
cluster names in ``spark.checkpoint.dir``.  On a cluster that folder must be shared storage
(HDFS, S3, ...).  Only a ``local[...]`` session without that setting gets a private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"

# Settings every job relies on: UTC session time, adaptive execution with skew-join splitting
# and partition coalescing, streaming state in RocksDB (state larger than executor memory spills
# to local disk and is checkpointed incrementally), checkpoint files removed by Spark once the
# data they hold is no longer referenced, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# Starting points for a large cluster (about 100 TB of input): 128 MB scan splits, shuffle
# partitions sized for roughly 200 MB each after adaptive coalescing, and the broadcast limit
# kept at Spark's checked default.
CLUSTER_CONF = {
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(200 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "keelson",
                  extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the session is local,
    a private folder is created and recorded in the session; a cluster session without the
    setting is an error, because executors could not see a machine-local folder.
    """
    path = spark.conf.get(_CONF_KEY, None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            path = jdir.get()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage before running jobs that write")
        path = tempfile.mkdtemp(prefix="keelson-")
        spark.conf.set(_CONF_KEY, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below :func:`shared_dir` for one run of one job."""
    base = shared_dir(spark)
    if "://" in base and not base.startswith("file:"):
        return f"{base.rstrip('/')}/keelson-runs/{label}-{uuid.uuid4().hex}"
    base = base[len("file:"):] if base.startswith("file:") else base
    path = os.path.join(base, "keelson-runs", f"{label}-{uuid.uuid4().hex}")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    return path
