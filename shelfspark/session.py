"""Session settings and the shared work folder for written outputs."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. AQE coalesces small shuffles, splits skewed
# join partitions and turns joins with a small runtime side into broadcasts.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Remove checkpoint files of data no longer referenced (each k-means fit
    # checkpoints its compacted vectors once).
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Growing stream state lives on local disk, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "shelfspark",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster this must be set (a folder every executor can reach). In local
    mode, when it is unset, a fresh folder is made for this session.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
        return root.rstrip("/")
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    root = tempfile.mkdtemp(prefix="shelfspark-")
    sc.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """Folder for one job's outputs and stream checkpoints.

    The folder depends on the job and on its input locations, so rerunning a job
    on the same input reuses (and replaces) its outputs, while runs over other
    inputs never share a stream checkpoint.
    """
    tag = hashlib.sha1("\n".join(inputs).encode()).hexdigest()[:12] if inputs else "default"
    return f"{checkpoint_root(spark)}/shelfspark/{job}/{tag}"
