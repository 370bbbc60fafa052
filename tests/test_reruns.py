"""Reruns and interrupted runs: a run replaces its own output, and the next one
completes what a stopped one left open."""

import subprocess
import sys
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meterbill.functions.periods import zone_suffix
from meterbill.operators import lifecycle
from meterbill.plans import jobs
from meterbill.plans.context import Context
from meterbill.sources.sinks import read_runs, write_run
from meterbill.sources.tables import SCHEMAS

KEYS = ["server_id", "client_id", "cloud_user_id", "window_start"]


def _folder(spark, name):
    return f"{spark.sparkContext.getCheckpointDir().rstrip('/')}/{name}-{uuid.uuid4().hex}"


def test_empty_rerun_replaces_old_rows(spark):
    path = _folder(spark, "sink")
    assert write_run(spark.range(2), path, "a").count() == 2
    assert write_run(spark.range(3), path, "b").count() == 3
    assert write_run(spark.range(0), path, "a").count() == 0
    assert {r.run_id for r in read_runs(spark, path).collect()} == {"b"}


def test_run_ids_stay_text(spark):
    path = _folder(spark, "sink")
    write_run(spark.range(1), path, "0000000001")
    assert read_runs(spark, path).first().run_id == "0000000001"
    assert read_runs(spark, path, exclude_run="20240229T2310").count() == 1
    write_run(spark.range(1), path, "2024-02-29 23:10")
    assert read_runs(spark, path, exclude_run="2024-02-29 23:10").count() == 1


def test_failed_rerun_keeps_the_earlier_result(spark):
    path = _folder(spark, "sink")
    write_run(spark.range(4), path, "a")
    broken = spark.range(0, 100, 1, 4).select(F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error(F.lit("made to fail"))).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        write_run(broken, path, "a")
    assert read_runs(spark, path).count() == 4
    assert write_run(spark.range(5), path, "a").count() == 5 and read_runs(spark, path).count() == 5


def test_invoices_are_posted_once_after_a_failed_rerun(spark, sf001, monkeypatch):
    folder, ctx = _folder(spark, "invoices"), Context.at(spark, sf001)
    posted = jobs.postpaid_invoice_job(ctx, folder, "first").count()

    def fail(*args):
        raise RuntimeError("made to fail")

    monkeypatch.setattr(jobs.invoices, "post_invoices", fail)
    with pytest.raises(RuntimeError):
        jobs.postpaid_invoice_job(ctx, folder, "first")
    monkeypatch.undo()
    assert posted > 0 and jobs.postpaid_invoice_job(ctx, folder, "second").count() == 0


def test_zone_suffix_on_both_sides_of_a_clock_change():
    # New York leaves UTC-5 on 10 March 2024 at 07:00 UTC.
    assert zone_suffix("America/New_York", datetime(2024, 3, 10, 6, 59)) == "UTC-5"
    assert zone_suffix("America/New_York", datetime(2024, 3, 10, 7, 0)) == "UTC-4"


def test_time_literals_do_not_depend_on_the_machine():
    code = ("import time; from datetime import datetime; from pyspark.sql import SparkSession; "
            "from meterbill.functions.periods import utc_lit; "
            "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false')"
            ".config('spark.sql.session.timeZone', 'UTC').getOrCreate(); "
            "print('at', s.range(1).select(utc_lit(datetime(2024, 2, 1, 0, 30)).cast('long')).first()[0])")
    import os
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300,
                         env=os.environ | {"TZ": "America/New_York", "PYTHONPATH": os.pathsep.join(sys.path)})
    assert "at 1706747400" in out.stdout


def test_rejected_link_change_never_doubles_a_provider_user(spark):
    links = spark.createDataFrame([(n, 10 + n, 9, 99 + n, 1, "postpaid", False) for n in (1, 2, 3)], SCHEMAS["links"])
    objects = spark.createDataFrame(
        [(1, "user", u, 5, "u", 0, datetime(2024, 1, 1)) for u in range(100, 104)], SCHEMAS["cloud_objects"])
    changes = spark.createDataFrame(
        [(1, "update", 2, 12, 9, 102, 1, "postpaid", False),   # takes link 3's user
         (2, "update", 3, 13, 9, 100, 1, "postpaid", False)],  # link 1 keeps that user, so link 3 stays
        "change_id bigint, op string, link_id bigint, service_id bigint, client_id bigint, cloud_user_id bigint, "
        "server_id bigint, billing_type string, is_trial boolean")
    out, rejects = lifecycle.apply_link_changes(links, changes, objects)
    assert sorted((r.link_id, r.cloud_user_id) for r in out.collect()) == [(1, 100), (2, 101), (3, 102)]
    assert {r.link_id for r in rejects.collect()} == {2, 3}
