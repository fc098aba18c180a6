"""Session helpers: building a session and finding shared scratch storage."""

from __future__ import annotations

import os
import tempfile
import urllib.parse
import uuid

from pyspark.sql import SparkSession

# Settings every job benefits from: adaptive execution re-plans joins and
# coalesces shuffle partitions from runtime sizes, and splits skewed
# partitions of a join.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Long-running sessions run many jobs; keep only recent job, stage, task
    # and SQL execution history in the driver's status store.
    "spark.ui.retainedJobs": "100",
    "spark.ui.retainedStages": "100",
    "spark.ui.retainedTasks": "10000",
    "spark.sql.ui.retainedExecutions": "50",
    # Checkpoints go once nothing refers to them, so that no data stays behind in scratch storage.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming deduplication keeps one digest per distinct item for good;
    # RocksDB holds that state on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "jobfeed",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults applied.

    On a cluster, pass ``master=None`` and let ``spark-submit`` decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting one only if unset.

    On a cluster the directory must be shared storage named by
    ``spark.checkpoint.dir``; only a local-mode session falls back to a fresh
    local temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name shared storage on a cluster")
        configured = tempfile.mkdtemp(prefix="jobfeed-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint directory.

    Jobs that must write intermediate or published tables but were given no
    output location use this, so that every executor can read the result.
    """
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/jobfeed/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path of ``path`` if it is a ``file:`` URI or bare; else None."""
    parsed = urllib.parse.urlparse(path)
    if parsed.scheme == "file":
        return parsed.path
    if parsed.scheme:
        return None
    return os.path.abspath(path)
