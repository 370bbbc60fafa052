"""The daily runs keep what they decided, and a rerun replaces it."""

from meterbill.operators.lifecycle import link_cleanup_plan
from meterbill.plans.context import Context
from meterbill.plans.jobs import daily_collections_job, link_cleanup_job, provisioning_job
from meterbill.plans.lifecycle import provisioning
from meterbill.sources.sinks import read_runs
from meterbill.sources.tables import Tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_collections_and_their_counts(spark, sf01, tmp_path):
    ctx = Context.at(spark, sf01)
    for _ in range(2):
        actions = daily_collections_job(ctx, str(tmp_path), "day")
    written = read_runs(spark, f"{tmp_path}/collections")
    assert rows(written.drop("run_id")) == rows(actions) != []
    counts = {r["action"]: r["count"] for r in read_runs(spark, f"{tmp_path}/collection_counts").collect()}
    assert counts == {r["action"]: r["count"] for r in actions.groupBy("action").count().collect()}


def test_cleanup_splits_the_links(spark, odd, tmp_path):
    t = Tables(spark, odd)
    plan = link_cleanup_job(t.links, t.services, str(tmp_path), "a")
    assert rows(plan) == rows(link_cleanup_plan(t.links, t.services))
    left, gone = (read_runs(spark, f"{tmp_path}/{name}").select("link_id") for name in ("links", "deleted"))
    assert rows(left) == rows(plan.where("action = 'keep'").select("link_id"))
    assert rows(gone) == rows(plan.where("action = 'delete'").select("link_id"))


def test_provisioning_keeps_links_and_refusals(spark, sf01, tmp_path):
    plan = provisioning_job(provisioning(Tables(spark, sf01)), str(tmp_path), "a")
    links, refused = (read_runs(spark, f"{tmp_path}/{name}") for name in ("links_to_create", "rejected"))
    assert links.count() + refused.count() == plan.count() > 0
    assert refused.where("reason is null").count() == 0
