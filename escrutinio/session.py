"""Spark session helpers shared by the command line, tests and jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "escrutinio",
                  shuffle_partitions: int | None = None,
                  checkpoint: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on so that joins against small dimensions turn
    into broadcasts only when their measured size allows it, skewed shuffle
    partitions are split and tiny ones coalesced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint:
        builder = builder.config("spark.checkpoint.dir", checkpoint)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the cluster.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as
    is. Only when it is unset (a local session) does this create a fresh
    private folder and register it with the context.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="escrutinio-ckpt-"))
    return sc.getCheckpointDir()


def table_path(root: str, name: str) -> str:
    """Path of an input table ``name`` stored as Parquet under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def materialize(df):
    """Write ``df`` to the checkpoint folder and return a frame reading it back.

    For an intermediate that several later jobs read (the cleaned feed, a
    dimension joined to many facts): it is computed once instead of once per
    job, and its lineage is cut, so a lost executor costs a re-read rather
    than a rerun of the whole upstream plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df):
    """Write ``df`` to the checkpoint folder as Parquet and return a frame reading it back.

    Does what ``materialize`` does for large facts: their columns repeat values, so they
    take a fraction of the space, and the plan runs once. Small results keep ``materialize``,
    as Spark takes the size of a compressed file for the size of its rows when it
    chooses what to broadcast.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
