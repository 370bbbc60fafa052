"""Session settings the jobs are written for, and where jobs keep state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for clusters running these jobs: adaptive execution (runtime
# re-planning, partition coalescing and skew-join splitting), UTC session time
# and Arrow transfer for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def state_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or None


def fresh_folder(spark: SparkSession, prefix: str) -> str | None:
    """A new, unused folder under the shared checkpoint folder."""
    root = state_root(spark)
    if root is None:
        return None
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, prefix: str) -> str:
    """A new output folder for a job that writes, under ``spark.checkpoint.dir``.

    Where that is unset, local sessions get a temporary folder; a cluster has
    no folder that all its machines could read, so the job is refused.
    """
    if state_root(spark) is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir: this job writes its output there")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="meterbill-"))
    return fresh_folder(spark, prefix)


def shared(df):
    """Cut lineage at a small result that several branches of a plan reuse.

    With a shared checkpoint folder the frame is checkpointed there (reliable,
    so it survives lost executors); without one it is returned unchanged.
    """
    if state_root(df.sparkSession) is None:
        return df
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(state_root(df.sparkSession))
    return df.checkpoint(eager=True)
