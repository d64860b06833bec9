"""Where jobs put the tables they write when the caller names no folder.

Jobs that land data (typed tables, quarantines, stream checkpoints) need a folder that every
executor can reach.  The cluster names one in ``spark.checkpoint.dir``; we take a fresh sub-folder
of it per job run so that runs never collide and nothing written earlier is touched.  Only a
local-mode session (one machine, as in tests) without that setting gets a private temporary
folder instead; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as configured in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach "
                "or pass an explicit output folder"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tally-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder path for one run of ``job`` under the shared folder."""
    return f"{shared_root(spark)}/tally/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/tally/rdd-checkpoints")
