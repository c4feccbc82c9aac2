"""Session settings and shared working folders.

Jobs that write intermediate tables (stores, stream checkpoints, lineage cuts) put them
under the folder the cluster names in ``spark.checkpoint.dir``. Only when a local session
(a laptop or a unit test) has none is a private temporary folder taken.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins from measured sizes
# (broadcasting only sides it has measured), splits skewed partitions and coalesces
# small ones; stream state lives in RocksDB so it can exceed memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "linkspark", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings and the web UI off."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data, as named by ``spark.checkpoint.dir``.

    A local session without one gets a private temporary folder. On a cluster such a folder would
    be another disk on every machine, so there a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="linkspark-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/linkspark/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialize ``df`` in the shared checkpoint folder and return the reloaded frame.

    Iterative jobs call this so that a lost executor recomputes from the saved copy
    rather than from the start of a long plan. The frame is cached while it is written,
    because writing a checkpoint otherwise computes the whole plan a second time.
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
