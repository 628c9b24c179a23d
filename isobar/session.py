"""Session construction and shared scratch storage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # merge session windows inside each partition before the shuffle (a partial
    # aggregation for sessions), so a place with many messages is pre-combined
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def cluster_conf(input_bytes: int, executors: int, cores_per_executor: int,
                 target_partition_bytes: int = 128 << 20) -> dict[str, str]:
    """Settings sized for a cluster job over ``input_bytes`` of input.

    Initial shuffle partitions are sized so each holds about ``target_partition_bytes``
    (never fewer than two per core); AQE then coalesces small ones and splits skewed
    ones. Streaming state lives in RocksDB so large windowed state spills to disk.
    """
    cores = executors * cores_per_executor
    partitions = max(2 * cores, -(-input_bytes // target_partition_bytes))
    return {
        **DEFAULT_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def build_session(app_name: str = "isobar", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume (UTC session zone, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``, which a cluster points at shared
    storage. Only a local session without the setting gets a fresh temporary
    folder, which is then recorded in the session so later calls reuse it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name shared storage on a cluster")
        root = tempfile.mkdtemp(prefix="isobar-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers by shipping it with ``addPyFile``.

    Called by the jobs that run Python on executors (``mapInPandas``); a no-op after
    the first call in a session. The archive is written under the checkpoint root
    when that is a local or ``file:`` path (local and single-machine sessions); on a
    cluster with remote shared storage the package is expected on the executors
    already (``--py-files`` or an installed wheel).
    """
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_isobar_shipped", False):
        return
    root = checkpoint_root(spark)
    local_root = root[len("file:"):] if root.startswith("file:") else root
    if "://" in local_root or not local_root.startswith("/"):
        sc._isobar_shipped = True
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = os.path.join(local_root, f"pyfiles-{uuid.uuid4().hex[:12]}")
    os.makedirs(folder, exist_ok=True)
    archive = os.path.join(folder, "isobar.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._isobar_shipped = True
