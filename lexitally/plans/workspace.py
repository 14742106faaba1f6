"""Where jobs put their intermediate and output tables.

Jobs write below the session's ``spark.checkpoint.dir``, the folder a cluster shares between its
executors. Each run takes a fresh sub-folder, so runs never overwrite each other. Only a local
session without that setting gets a new folder under the system's temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="lexitally-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``."""
    return f"{checkpoint_root(spark).rstrip('/')}/lexitally/{job}-{uuid.uuid4().hex[:12]}"
