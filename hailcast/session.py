"""Session helpers: a configured local session and the shared folder for durable state."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(app_name: str = "hailcast", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory). Only when
    neither is set, and only in a local session, a fresh temporary folder is made and
    registered. On a cluster a machine's own folder would be out of other machines' reach,
    so there the missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        configured = tempfile.mkdtemp(prefix="hailcast-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint location for one job's stored tables."""
    base = checkpoint_dir(spark)
    path = base.rstrip("/") + f"/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def stored(frame: DataFrame) -> DataFrame:
    """The same rows, stored once as a Parquet table in the shared folder, which takes less room than a checkpoint."""
    spark = frame.sparkSession
    path = shared_work_dir(spark, "table") + "/rows"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
