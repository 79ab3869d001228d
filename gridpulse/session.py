"""The shared work folder of a session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """Folder for stage results and side outputs.

    Uses the checkpoint folder the cluster configures (``spark.checkpoint.dir``
    or ``SparkContext.setCheckpointDir``). Only a local-mode session without one
    gets a fresh local folder; on a cluster the setting is required, since a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridpulse-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder, for one run of one job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession, job: str) -> str:
    """Stable folder for a job's side outputs; reruns replace what is there."""
    return f"{work_dir(spark)}/outputs/{job}"
