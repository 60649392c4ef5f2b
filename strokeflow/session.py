"""Session-level helpers: shared scratch space for checkpoints and job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be on storage every executor can reach, so it
    is read from the session. Only a local-mode session without the setting gets
    a private folder, which is then registered as the checkpoint folder.
    """
    registered = spark.sparkContext._jsc.sc().getCheckpointDir()
    if registered.isDefined():
        return registered.get().rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="strokeflow-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get().rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    checkpoint_root(spark)


def materialized(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` once as Parquet to a new folder under the shared checkpoint
    root and reads it back.

    Like a reliable checkpoint this cuts the lineage and survives lost
    executors, since later stages read the files from shared storage. Unlike
    ``DataFrame.checkpoint()``, which runs the plan's last stage a second time
    to write its files, the plan runs once.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
