"""Session helpers: a shared work area for jobs that write before they read back.

On a cluster, intermediate tables, stream checkpoints and report files must
live on storage every executor sees. The cluster names that storage in
``spark.checkpoint.dir``; jobs read it from the session. Only a local session
without that setting gets a private scratch folder, so tests run anywhere.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage every executor can read"
        )
    root = tempfile.mkdtemp(prefix="cablake-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, writing under the shared root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd")
    return spark.sparkContext.getCheckpointDir()


def work_area(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    slug = re.sub(r"[^A-Za-z0-9_]+", "_", job)
    return f"{shared_root(spark)}/cablake/{slug}/{uuid.uuid4().hex}"