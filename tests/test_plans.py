"""Physical plan checks: no Python evaluation, Cartesian products or
nested-loop joins; filters and column lists reach the Parquet scans."""

import pytest

from meterbill.plans import collections, lifecycle, postpaid
from meterbill.plans.context import Context
from meterbill.sources.tables import Tables


def collections_before_writing(spark, path):
    return collections.collections(Tables(spark, path))


def provisioning_before_writing(spark, path):
    return lifecycle.provisioning(Tables(spark, path))


QUERIES = [
    postpaid.billable_accounts, postpaid.invoice_terms, postpaid.invoice_drafts, postpaid.explicit_period_invoices,
    postpaid.user_period_costs, postpaid.org_monthly_costs, postpaid.response_ingest,
    collections_before_writing, collections.payment_settlements, collections.overdue_services_overview,
    lifecycle.teardown_steps, provisioning_before_writing, lifecycle.server_catalog,
    lifecycle.notifications, lifecycle.orphaned_provider_objects,
    
    
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", QUERIES, ids=lambda f: f.__name__)
def test_no_python_or_pair_joins(spark, sf01, fn):
    plan = _plan(fn(spark, sf01))
    assert not [k for k in FORBIDDEN if k in plan]


def test_filters_and_columns_reach_the_scan(spark, sf01):
    plan = _plan(postpaid.failed_requests(spark, sf01))
    assert "api_responses.parquet" in plan and "body" not in plan.split("ReadSchema:")[1].split("\n")[0]
    ok = _plan(postpaid.successful_responses(spark, sf01))
    assert "EqualTo(http_code,200)" in ok
    suspend = _plan(collections.services_to_suspend(spark, sf01))
    assert "EqualTo(item_type,cloud)" in suspend and "EqualTo(module,cloud)" in suspend


def test_each_body_and_metric_list_is_read_once(spark, sf01):
    plan = _plan(postpaid.user_stat_metrics(spark, sf01))
    assert plan.count("parseJson") == 1 and plan.count("jsonObjectKeys") == 1


def test_typed_rows_are_not_sorted_before_their_shuffle(spark, sf01):
    before = _plan(Context.at(spark, sf01).users.costs).split("Exchange hashpartitioning(request_id")[1]
    assert "Sort" not in before


def test_teardown_steps_sorts_for_few_joins_at_once(spark, sf01):
    assert _plan(lifecycle.teardown_steps(spark, sf01)).count("Join") <= 4
