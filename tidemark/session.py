"""Session helpers: a tuned local session for tests and tools, and shared state folders.

Jobs never create their own session; they take the caller's. Where a job needs durable
state (checkpoints, stored tables, stream progress) it asks :func:`state_dir`, which
prefers the cluster's shared ``spark.checkpoint.dir`` and falls back to the warehouse.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", partitions: int = 8, app: str = "tidemark",
                  extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _warehouse(spark: SparkSession) -> str:
    path = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints: ``spark.checkpoint.dir`` when the cluster names one.

    When it is unset (a laptop or a test), a folder under the warehouse is registered
    as the checkpoint directory so ``DataFrame.checkpoint`` works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = os.path.join(_warehouse(spark), "_checkpoints")
        spark.sparkContext.setCheckpointDir(root)
    return root


def state_dir(spark: SparkSession, *parts: str) -> str:
    """A durable folder for a job's own state, below the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), "tidemark", *parts)


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused durable folder for one run of a job."""
    return state_dir(spark, *parts, uuid.uuid4().hex)


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and continue from the stored copy.

    Used before iterative or multi-pass work so each pass rereads the stored rows instead
    of recomputing the plan, and so lost executors do not replay a long lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
