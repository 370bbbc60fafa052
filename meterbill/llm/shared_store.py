"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from meterbill.session import fresh_folder


def shared_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder under ``spark.checkpoint.dir``.

    Where that setting is unset, local sessions get a temporary folder; a
    cluster has no folder that all its machines could read, so it is refused.
    """
    folder = fresh_folder(spark, prefix)
    if folder is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="meterbill-"))
        folder = fresh_folder(spark, prefix)
    return folder


def stored(df: DataFrame, prefix: str) -> DataFrame:
    """Write a frame as Parquet and read it back.

    Later steps then start from files that outlive lost executors, and read
    only the columns that they use.
    """
    folder = shared_folder(df.sparkSession, prefix)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
