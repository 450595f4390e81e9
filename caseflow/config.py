"""Session-level settings the jobs read: shared work folder and broadcast bound."""

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Largest dimension, in rows, that a lookup join broadcasts; larger ones shuffle.
BROADCAST_MAX_ROWS_KEY = "spark.caseflow.broadcastMaxRows"
DEFAULT_BROADCAST_MAX_ROWS = 1_000_000


def broadcast_max_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_MAX_ROWS_KEY, str(DEFAULT_BROADCAST_MAX_ROWS)))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir (or SparkContext.setCheckpointDir).

    On a cluster this must be set to a shared file system.  In local mode only, an
    unset value is replaced by a fresh folder of this process so tests can run.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        # named for the session after the context started: apply it so checkpoint() works
        sc.setCheckpointDir(named)
        return sc.getCheckpointDir()
    if sc.master.startswith("local-cluster") or not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for streaming state and staged tables")
    local = tempfile.mkdtemp(prefix="caseflow-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), "caseflow", f"{name}-{uuid.uuid4().hex}")


def cluster_settings(shuffle_partitions: int = 8000) -> dict:
    """Session settings the jobs are designed around, for a large cluster.

    Many initial shuffle partitions keep each task's share of a big shuffle small;
    AQE then coalesces the small ones, splits skewed join partitions (a product or
    centre holding a large share of cases) and can turn a join into a broadcast once
    a side's real size is known.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.sources.partitionOverwriteMode": "static",
        # streaming state (dedup's seen events) kept in RocksDB off the JVM heap
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
