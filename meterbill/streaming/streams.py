"""Structured Streaming versions of the ingest, the hourly windows and the
prepaid job.

* ``hourly_cost_stream`` is a native event-time aggregation: a one-hour
  watermark on ``stat_time`` and tumbling [h:10, h+1:10) windows in append
  mode, so each window is emitted exactly once, after it closes.
* ``response_ingest_stream`` takes each micro-batch into the usage store, and
  ``prepaid_hourly_stream`` drives the batch job from ``foreachBatch``.  Both
  write under the batch id, so a batch replayed after a failure replaces its own
  output and a restart from the stream checkpoint writes nothing twice.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterbill.functions.columns import COST_SUM, hour10_start
from meterbill.functions.periods import utc_lit
from meterbill.operators import prepaid as ops
from meterbill.operators.accounts import is_single
from meterbill.plans.context import Context
from meterbill.plans.prepaid import PrepaidRun, PrepaidState
from meterbill.session import state_root
from meterbill.sources import responses
from meterbill.sources.sinks import read_runs, write_run
from meterbill.sources.tables import SCHEMAS, Tables
from meterbill.sources.usage_store import UsageStore


def response_stream(spark: SparkSession, folder: str, max_files: int | None = None,
                    pattern: str = "api_responses.parquet") -> DataFrame:
    """Landed responses read as a stream with the declared schema.

    ``folder`` is watched for new entries matching ``pattern``, each a file or,
    as Spark writes tables, a directory of files; a landing directory of
    response files is read with ``pattern="*.parquet"``.
    """
    r = spark.readStream.schema(SCHEMAS["api_responses"])
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    # A stream takes a single file only from a glob, which the braces make of a plain name.
    return r.parquet(f"{folder.rstrip('/')}/{{{pattern}}}")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for a stream's checkpoint and outputs: under the shared
    checkpoint folder, or, in local mode without one, a temporary folder."""
    root = state_root(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for streaming jobs")
        return tempfile.mkdtemp(prefix=f"{name}-")
    import uuid

    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


# ---- hourly windows: native streaming aggregation ---------------------------

def hourly_cost_windows(stream: DataFrame) -> DataFrame:
    """Per-user one-hour effective cost windows from a response stream.

    Retries stop at the first success, so a request has one code-200 attempt
    and its landed copies are identical: de-duplicating on request_id within
    the watermark counts each request once.
    """
    ok = stream.where((F.col("kind") == "user_stat") & (F.col("http_code") == 200))
    s = responses.user_stats(responses.typed_attempts(ok)).samples.where(F.col("stat_time").isNotNull())
    s = s.withWatermark("stat_time", "1 hour").dropDuplicatesWithinWatermark(["request_id"])
    w = s.groupBy(F.window("stat_time", "1 hour", "1 hour", "10 minutes").alias("w"), "server_id", "cloud_user_id")
    return w.agg(F.sum("effective_cost").cast(COST_SUM).alias("cost"), F.count(F.lit(1)).alias("samples")).select(
        "server_id", "cloud_user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "cost", "samples",
    )


# Every request and every open window of a first, long batch is state at once;
# RocksDB keeps it on disk where the default store holds it in executor memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings for what is started inside; the former ones return afterwards."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def start_hourly_cost_stream(spark: SparkSession, path: str, folder: str, available_now: bool = True) -> StreamingQuery:
    """Append closed windows to ``{folder}/windows`` (checkpoint in ``{folder}/_checkpoint``)."""
    w = hourly_cost_windows(response_stream(spark, path))
    writer = w.writeStream.outputMode("append").format("parquet").option(
        "checkpointLocation", f"{folder}/_checkpoint"
    ).option("path", f"{folder}/windows")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with session_settings(spark, STATE_ON_DISK):
        return writer.start()


def hourly_cost_stream(spark: SparkSession, path: str) -> DataFrame:
    folder = work_folder(spark, "hourly-windows")
    q = start_hourly_cost_stream(spark, path, folder)
    q.awaitTermination()
    return spark.read.parquet(f"{folder}/windows")


# ---- ingest: micro-batch runner ---------------------------------------------

def start_response_ingest_stream(spark: SparkSession, path: str, folder: str,
                                 available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Take each micro-batch into the usage store in ``folder``.

    A batch reads only the days that it touches, and one that is repeated after
    a failure stores nothing twice.
    """
    store = UsageStore(folder)
    w = response_stream(spark, path, max_files).writeStream.foreachBatch(
        lambda batch, batch_id: store.refresh(batch, f"{batch_id:010d}")).option(
        "checkpointLocation", f"{folder}/_checkpoint"
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def response_ingest_stream(spark: SparkSession, path: str) -> DataFrame:
    folder = work_folder(spark, "ingest")
    start_response_ingest_stream(spark, path, folder).awaitTermination()
    return UsageStore(folder).ingest(spark).outcomes.where(F.col("outcome").isin("parsed", "malformed"))


# ---- prepaid: micro-batch runner --------------------------------------------

class PrepaidSink:
    """foreachBatch target running the prepaid job on each micro-batch.

    The event-time cut-off is the latest stat_time seen minus one hour (a
    one-hour watermark).  VDC statistics land once their whole period is over,
    so accounts costed from them have a cut-off of their own: the end of the
    latest VDC period received, if that is earlier.  A batch charges the windows
    that closed since the previous cut-off; user and VDC samples arriving for
    windows closed before it are written to ``late`` and ``late_vdc`` for a
    batch backfill with ``since``.
    """

    def __init__(self, tables: Tables, folder: str, start: datetime):
        self.tables, self.folder, self.start = tables, folder, start
        self.state = PrepaidState(folder)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rid = f"{batch_id:010d}"
        write_run(batch, self.state.path("landed"), rid)
        marks = read_runs(spark, self.state.path("marks"), rid)
        prev, prev_vdc = marks.agg(F.max("max_stat_time"), F.max("vdc_until")).first() if marks is not None else (None, None)
        prev_cut = ops.cut_off(prev) if prev is not None else None
        prev_vdc_cut = min(prev_cut, prev_vdc) if prev_cut is not None and prev_vdc is not None else None
        landed = read_runs(spark, self.state.path("landed")).drop("run_id")
        if prev_vdc_cut is not None:
            # Only requests whose period reaches past the previous cut-off can
            # hold samples of hours still to charge (daily VDC requests
            # included, whose periods start up to a day earlier).
            landed = landed.where(F.col("period_end") >= utc_lit(prev_vdc_cut - timedelta(hours=2)))
        ctx = Context(self.tables.replace(api_responses=landed))
        seen = ctx.samples.agg(F.max("stat_time")).first()[0]
        latest = max([t for t in (prev, seen) if t is not None], default=None)
        vdc_seen = landed.where("kind = 'vdc_stat' and http_code = 200").agg(F.max("period_end")).first()[0]
        vdc_until = max([t for t in (prev_vdc, vdc_seen) if t is not None], default=None)
        mark = spark.range(1).select(*(
            (F.lit(None).cast("timestamp") if t is None else utc_lit(t)).alias(name)
            for name, t in (("max_stat_time", latest), ("vdc_until", vdc_until))))
        write_run(mark, self.state.path("marks"), rid)
        if latest is None:
            return
        if prev_cut is not None:
            # Late samples come from this batch's own rows, whatever their age.
            arrived = Context(self.tables.replace(api_responses=batch))
            window_end = hour10_start("stat_time") + ops.hour()
            write_run(arrived.samples.where(window_end <= utc_lit(prev_cut)), self.state.path("late"), rid)
            if prev_vdc_cut is not None:
                write_run(arrived.vdc_rows.where(window_end <= utc_lit(prev_vdc_cut)), self.state.path("late_vdc"), rid)
        run = PrepaidRun(ctx, latest, rid, since=self.start, ledger=self.state.ledger(spark, rid))
        scanned = ctx.accounts.where(~is_single("org_type")).select(*ops.CHECKPOINT_KEY).distinct()
        by_user = run.new_rows.join(scanned, ops.CHECKPOINT_KEY, "left_anti")
        by_scan = run.new_rows.join(scanned, ops.CHECKPOINT_KEY, "left_semi").where(
            F.lit(False) if vdc_until is None else F.col("window_end") <= utc_lit(vdc_until))
        if prev_cut is not None:
            by_user = by_user.where(F.col("window_end") > utc_lit(prev_cut))
        if prev_vdc_cut is not None:
            by_scan = by_scan.where(F.col("window_end") > utc_lit(prev_vdc_cut))
        rows = by_user.unionByName(by_scan)
        new_rows = write_run(rows, self.state.path("ledger"), rid)
        debits = write_run(run.debits(new_rows), self.state.path("debits"), rid)
        write_run(run.exhausted(debits), self.state.path("actions"), rid)


def start_prepaid_stream(spark: SparkSession, path: str, folder: str, start: datetime,
                         available_now: bool = True, max_files: int | None = None,
                         landing: str | None = None, pattern: str = "api_responses.parquet") -> StreamingQuery:
    """Run the prepaid job on each micro-batch of landed responses.

    Host tables are read from ``path``; responses are watched in ``landing``
    (default ``path``) for files matching ``pattern``.
    """
    sink = PrepaidSink(Tables(spark, path), folder, start)
    src = response_stream(spark, landing or path, max_files, pattern)
    w = src.writeStream.foreachBatch(sink).option(
        "checkpointLocation", f"{folder}/_checkpoint"
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def prepaid_hourly_stream(spark: SparkSession, path: str) -> DataFrame:
    folder = work_folder(spark, "prepaid-stream")
    start_prepaid_stream(spark, path, folder, datetime(2024, 2, 1, 0, 0)).awaitTermination()
    return read_runs(spark, f"{folder}/ledger").select(
        "server_id", "client_id", "cloud_user_id", "window_start", "window_end", "cost", "rate"
    )
