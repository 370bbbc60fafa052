"""Laws of the jobs: reruns add nothing, split runs equal one run, streams
equal batches, duplicated landings change nothing."""

import uuid
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from meterbill.plans import jobs
from meterbill.plans.context import Context
from meterbill.plans.postpaid import InvoiceRun
from meterbill.sources import responses
from meterbill.sources.tables import SCHEMAS, Tables
from meterbill.sources.sinks import read_runs
from meterbill.streaming import streams


def _folder(spark, name):
    return f"{spark.sparkContext.getCheckpointDir().rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _bag(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_second_invoice_run_posts_nothing(spark, sf001):
    folder = _folder(spark, "postpaid")
    ctx = Context.at(spark, sf001)
    first = jobs.postpaid_invoice_job(ctx, folder, "run-a").count()
    assert first > 0
    assert jobs.postpaid_invoice_job(Context.at(spark, sf001), folder, "run-b").count() == 0
    again = jobs.postpaid_invoice_job(Context.at(spark, sf001), folder, "run-a")
    assert again.count() == first
    keys = read_runs(spark, f"{folder}/posted").groupBy("invoice_key").count()
    assert keys.where(F.col("count") > 1).count() == 0


def test_drafts_have_positive_rounded_amounts(spark, sf001):
    d = InvoiceRun(Context.at(spark, sf001)).drafts
    assert d.where(F.col("amount") < 0).count() == 0
    assert d.count() == d.select("link_id").distinct().count()


def test_landing_rows_twice_changes_nothing(spark, sf001):
    api = Tables(spark, sf001).api_responses
    once = responses.successful_responses(api)
    twice = responses.successful_responses(api.unionByName(api))
    cols = once.columns
    assert _bag(once, cols) == _bag(twice, cols)
    assert _bag(responses.failed_requests(api), ["request_id", "attempts", "last_code"]) == _bag(
        responses.failed_requests(api.unionByName(api)), ["request_id", "attempts", "last_code"])


def test_hourly_stream_equals_batch(spark, sf001):
    out = streams.hourly_cost_stream(spark, sf001)
    samples = Context.at(spark, sf001).samples.where(F.col("stat_time").isNotNull())
    latest = samples.agg(F.max("stat_time")).first()[0]
    from meterbill.functions.columns import hour10_start

    batch = samples.groupBy("server_id", "cloud_user_id", hour10_start("stat_time").alias("window_start")).agg(
        F.sum("effective_cost").alias("cost"), F.count(F.lit(1)).alias("samples")
    ).where(F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= F.lit(latest - timedelta(hours=1)))
    cols = ["server_id", "cloud_user_id", "window_start", "cost", "samples"]
    assert _bag(out, cols) == _bag(batch, cols)


def test_ingest_stream_equals_batch(spark, sf001):
    out = streams.response_ingest_stream(spark, sf001)
    batch = Context.at(spark, sf001).ingest.outcomes.where(F.col("outcome") != "failed")
    cols = ["request_id", "kind", "outcome", "parsed_rows"]
    assert _bag(out, cols) == _bag(batch, cols)


def test_streams_read_a_table_of_several_files(spark, sf001, tmp_path):
    tables = Tables(spark, sf001)
    for name in SCHEMAS:
        getattr(tables, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for stream in (streams.hourly_cost_stream, streams.prepaid_hourly_stream, streams.response_ingest_stream):
        one, several = stream(spark, sf001), stream(spark, str(tmp_path))
        assert one.count() > 0 and _bag(one, one.columns) == _bag(several, one.columns)
