"""Session settings and work folders.

Every job computes in UTC. Folders that jobs write (exports, checkpoints,
saved models, served tables) live under the cluster's shared checkpoint
folder, read from the session's ``spark.checkpoint.dir``; a job never picks a
machine-local folder on its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the SQL settings the jobs rely on (UTC, adaptive execution)."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (also set as the RDD checkpoint folder).

    On a cluster the session must name one, since it has to be a folder every
    executor can reach; it is never guessed there. Only a local-mode session
    (one machine) that names none gets a fresh scratch folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="matchlake-checkpoints-")
    sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/matchlake/{name}-{uuid.uuid4().hex[:12]}"
