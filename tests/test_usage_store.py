"""The usage store against parsing all landed responses at once."""

import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meterbill.plans import postpaid
from meterbill.sources import responses, usage_store
from meterbill.sources.tables import SCHEMAS, Tables
from meterbill.sources.usage_store import UsageStore


def _store(spark):
    return UsageStore(f"{spark.sparkContext.getCheckpointDir().rstrip('/')}/store-{uuid.uuid4().hex}")


def _rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def _tables(ingest):
    u, v, b = ingest.users, ingest.vdcs, ingest.bills
    failures = ingest.requests.select("request_id", "outcome", "failures")
    return [u.samples, u.metrics, u.vm_costs, u.costs, v.rows, v.accepted, b.rows, b.accepted, ingest.outcomes, ingest.rejected, failures]


def _kept(api):
    """Outcome, rows and kept response of each request, from the plain rules."""
    attempts = {}
    for r in api.select("request_id", "attempt", "response_id", "http_code").distinct().collect():
        attempts.setdefault(r.request_id, []).append((r.http_code != 200, r.attempt, r.response_id))
    outcome = {r.request_id: (r.outcome, r.parsed_rows) for r in responses.ingest(api).outcomes.collect()}
    return {i: (*outcome[i], None if min(a)[0] else min(a)[2]) for i, a in attempts.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_second_delivery(spark, folder, request):
    path = request.getfixturevalue(folder)
    api = Tables(spark, path).api_responses
    before, after = _kept(api.where(F.col("fetched_at") < F.lit(postpaid.SECOND_DELIVERY))), _kept(api)
    want = {(i, *(before[i][:2] if i in before else (None, None)), *now[:2]) for i, now in after.items() if before.get(i) != now}
    got = postpaid.usage_store_refresh(spark, path)
    assert got.columns == ["request_id", "kind", "day", "old_outcome", "new_outcome", "old_rows", "new_rows"]
    assert {(r.request_id, r.old_outcome, r.old_rows, r.new_outcome, r.new_rows) for r in got.collect()} == want
    assert got.count() == len(want) > 0


def test_store_equals_a_batch_ingest_after_every_order_of_deliveries(spark, odd):
    api, store = Tables(spark, odd).api_responses, _store(spark)
    for part in (2, 0, 1):
        store.refresh(api.where(F.pmod("response_id", F.lit(3)) == part))
    for stored, whole in zip(_tables(store.ingest(spark)), _tables(responses.ingest(api))):
        assert _rows(stored) == _rows(whole)
    start, end = datetime(2024, 2, 3, 4), datetime(2024, 2, 5, 6)
    assert _rows(store.requests(spark, start, end)) == _rows(responses.requested_between(store.requests(spark), start, end))
    assert store.refresh(api).count() == 0 and store.refresh(api.limit(0)).count() == 0


def test_an_interrupted_refresh_is_repeated_and_other_days_keep_their_files(spark, monkeypatch):
    # Made-up provider payloads for the test.
    body = '{"user_stat":{"stat_time":"2024-01-%02dT10:10:00Z","total_cost":%d}}'

    def landed(*rows):
        return spark.createDataFrame(
            [(n, request, 1, 7, "user_stat", 5, datetime(2024, 1, day, 10, 10), datetime(2024, 1, day, 11, 10), attempt, code,
              datetime(2024, 1, day, 12), body % (day, n) if code == 200 else None) for n, request, day, attempt, code in rows],
            SCHEMAS["api_responses"])

    store = _store(spark)
    assert store.refresh(landed((1, 1, 3, 2, 200), (2, 2, 4, 1, 500), (3, 3, 5, 1, 200)), "a").count() == 3
    folders = {r.day.day: r.folder for r in store._folders(spark).collect()}
    second = landed((4, 1, 3, 1, 200), (5, 2, 4, 2, 503), (6, 3, 5, 2, 500), (3, 3, 5, 1, 200))
    write, written = usage_store.write_run, []

    def stop_before_the_end(df, path, run_id):
        written.append(path)
        if path.endswith("/folders"):
            raise RuntimeError("made to stop")
        return write(df, path, run_id)

    monkeypatch.setattr(usage_store, "write_run", stop_before_the_end)
    with pytest.raises(RuntimeError):
        store.refresh(second, "b")
    monkeypatch.undo()
    assert {r.day.day: r.folder for r in store._folders(spark).collect()} == folders and len(written) == 2
    for _ in range(2):  # the second time it is already finished
        changes = store.refresh(second, "b").collect()
        assert [(c.request_id, c.old_outcome, c.new_outcome) for c in changes] == [(1, "parsed", "parsed")]
    now = {r.day.day: r.folder for r in store._folders(spark).collect()}
    assert now[5] == folders[5] and now[3] != folders[3] and now[4] != folders[4]
    costs = {r.request_id: int(r.effective_cost) for r in store.ingest(spark).users.samples.collect()}
    failed = store.requests(spark).where("outcome = 'failed'").first()
    assert costs == {1: 4, 3: 3} and failed.failures.attempts == [1, 2] and failed.failures.last.http_code == 503


def test_a_refresh_moves_delivered_bodies_once(spark, sf001):
    stored = _store(spark).requests(spark)
    altered = usage_store._altered(Tables(spark, sf001).api_responses, stored)
    plan = altered._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
