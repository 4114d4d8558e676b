"""Session helpers: recommended settings and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Times are wall-clock values with no zone,
# so the session zone is pinned to UTC to keep any zone conversion an
# identity.  AQE re-plans joins and coalesces small shuffle partitions at
# run time, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # streaming de-duplication keeps every distinct key; RocksDB keeps that
    # state off the JVM heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "marketlake",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder where the cluster keeps checkpoints.

    On a cluster ``spark.checkpoint.dir`` names a shared file system and
    Spark registers it when the context starts.  Only a session with a
    ``local`` master and nothing set (a laptop, a test) gets a fresh local
    folder, registered so that every later call agrees on it; on a cluster
    executors would each write to their own disk, so an unset folder raises.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="marketlake-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run's output."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def write_table(df, path: str, mode: str = "error") -> None:
    """Write a frame as Parquet files, compressed so that ids take half the space."""
    df.write.mode(mode).option("compression", "zstd").parquet(path)


def materialize(df, name: str):
    """Write a frame to a new folder in the shared checkpoint location and read it back.

    This cuts the lineage like a reliable checkpoint: later passes read the
    stored rows, and a lost executor re-reads them instead of recomputing
    the plan.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    write_table(df, path)
    return spark.read.parquet(path)


def stored_model(spark: SparkSession, model, name: str):
    """Save a fitted Spark ML model in the shared checkpoint location and load it back.

    A freshly fitted model carries a training summary that holds the session,
    which can't be sent to executors once the session has used an
    ``Observation``.  The loaded model has none.
    """
    path = scratch_path(spark, name)
    model.write().save(path)
    return type(model).load(path)
