"""Where jobs keep the folders they write: models, result tables and stream checkpoints.

Everything a job writes goes below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so that every executor and a restarted driver can reach it.
Only a local-mode session without that setting gets a private scratch folder, which is
then also registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
        return folder.rstrip("/")
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every node of the cluster can reach"
        )
    folder = tempfile.mkdtemp(prefix="revsift-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: it writes below the shared folder."""
    shared_dir(spark)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/revsift-runs/{job}-{uuid.uuid4().hex[:12]}"
