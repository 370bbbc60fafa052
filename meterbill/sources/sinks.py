"""Run-keyed Parquet sinks.

Every job output is kept by run id.  Each time a run is written, its rows go to
a new attempt folder, and a marker beside it says that the attempt is complete.
Readers use the latest complete attempt of each run, so a run replaces its
earlier output in one step, also when the new result is empty, and one that
fails half-way leaves what was there readable.  Nothing is ever deleted here:
superseded attempts can be removed by whoever owns the folder.
"""

from __future__ import annotations

import re
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

_ATTEMPT = re.compile(r"/run_id=([^/]*)/(?:version=|_complete-)(\d+)/?$")


def _attempts(spark: SparkSession, path: str, run: str, name: str) -> dict[str, int]:
    """The highest attempt of each run among the entries called ``name``.

    Spark's own file systems list them, whatever store the path is on.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    pattern = hadoop.Path(f"{path}/run_id={run}/{name}")
    found: dict[str, int] = {}
    for entry in pattern.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(pattern) or ():
        run_id, number = _ATTEMPT.search(entry.getPath().toString()).groups()
        found[run_id] = max(found.get(run_id, 0), int(number))
    return found


def write_run(df: DataFrame, path: str, run_id: str) -> DataFrame:
    """Make ``df`` the output of ``run_id`` in the table at ``path`` and
    return these rows read back from storage."""
    spark, run = df.sparkSession, quote(run_id, safe="")
    number = max(_attempts(spark, path, run, "version=*").values(), default=0) + 1
    folder = f"{path}/run_id={run}/version={number:06d}"
    out = df.drop("run_id")
    out.write.parquet(folder)
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/run_id={run}/_complete-{number:06d}")
    marker.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).create(marker, True).close()
    return spark.read.schema(out.schema).parquet(folder)


def has_run(spark: SparkSession, path: str, run_id: str) -> bool:
    """Whether ``run_id`` was ever completely written to ``path``, also without rows."""
    return bool(_attempts(spark, path, quote(run_id, safe=""), "_complete-*"))


def read_runs(spark: SparkSession, path: str, exclude_run: str | None = None) -> DataFrame | None:
    """The output of all runs written to ``path`` (optionally without one run);
    None if nothing was ever written there.  Run ids are text, also when all of
    them look like numbers."""
    runs = _attempts(spark, path, "*", "_complete-*")
    if not runs:
        return None
    folders = [f"{path}/run_id={run}/version={number:06d}" for run, number in runs.items()
               if exclude_run is None or unquote(run) != exclude_run]
    schema = _schema(spark, path, runs)
    keys = [StructField("run_id", StringType()), StructField("version", IntegerType())]
    read = spark.read.schema(StructType([*schema.fields, *keys]))
    if not folders:
        return spark.createDataFrame([], StructType([*schema.fields, keys[0]]))
    return read.option("basePath", path).parquet(*folders).drop("version")


def _schema(spark: SparkSession, path: str, runs: dict[str, int]) -> StructType:
    """Columns of the latest run that has any files."""
    for run, number in reversed(runs.items()):
        try:
            return spark.read.parquet(f"{path}/run_id={run}/version={number:06d}").schema
        except AnalysisException:
            continue
    raise ValueError(f"no run in {path} has a schema")
