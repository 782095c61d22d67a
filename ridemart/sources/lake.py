"""Locating shared storage for job outputs.

Outputs that later stages read (snapshots, exports, stream checkpoints) must
live on storage every executor can reach.  A cluster names such a folder in
``spark.checkpoint.dir``; jobs that are not given an explicit output root put
a fresh run folder under it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder (``spark.checkpoint.dir``).

    Falls back to the folder set with ``SparkContext.setCheckpointDir``.
    Raises when neither is set, rather than guessing a machine-local path.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    set_dir = spark.sparkContext.getCheckpointDir()
    if set_dir:
        return set_dir.rstrip("/")
    raise RuntimeError(
        f"{CHECKPOINT_DIR_KEY} is not set; name a folder on shared storage for job outputs"
    )


def new_run_root(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/ridemart/{purpose}/{uuid.uuid4().hex}"
