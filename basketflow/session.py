"""Session defaults and the shared working folder for tables, channels and checkpoints."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job of this library relies on; everything else is left to the cluster.
DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.json.enablePartialResults": "true",
    "spark.ui.enabled": "false",
    # Stream state (join buffers, per-order status, dedup keys) on local disk in RocksDB rather
    # than on the JVM heap, so large state does not pressure executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Python tasks run one per core; one BLAS thread each avoids oversubscribing the cores.
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
}


def build_session(master: str | None = None, app_name: str = "basketflow",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the library's defaults.

    On a cluster, leave ``master`` unset and let spark-submit decide. ``spark.checkpoint.dir``
    should name a shared folder; when it is unset (local runs) a fresh folder is made.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset, a local master gets a fresh local folder; on a cluster, where machines don't
    share their disks, that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    if not root:
        root = tempfile.mkdtemp(prefix="basketflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint root.

    Each run gets its own folder, so runs never see each other's tables or checkpoints and
    nothing has to be deleted between runs. Whatever Spark writes there creates it.
    """
    return f"{checkpoint_root(spark)}/basketflow/{job}-{uuid.uuid4().hex[:12]}"


def table_path(source_dir: str, name: str) -> str:
    """Path of a named table inside a folder of tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"

