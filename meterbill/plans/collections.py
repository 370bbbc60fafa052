"""Daily collections and the invoice-paid job, with their standard entry points."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill.operators import accounts as acc
from meterbill.operators import conform, dunning
from meterbill.operators.replay import dunning_history
from meterbill.plans.context import COLLECTIONS_AS_OF, PAID_FROM, PAID_UNTIL, Context
from meterbill.plans.postpaid import InvoiceRun
from meterbill.session import job_folder
from meterbill.sources.tables import Tables

REPLAY_FIRST, REPLAY_LAST = date(2023, 7, 1), date(2024, 3, 1)


def matches(t: Tables, paid_from: datetime = PAID_FROM, paid_until: datetime = PAID_UNTIL) -> DataFrame:
    return dunning.paid_invoice_matches(
        t.invoices, t.invoice_items, t.services, t.products, t.links, paid_from, paid_until
    )


def collections(t: Tables, as_of: datetime = COLLECTIONS_AS_OF) -> DataFrame:
    return dunning.daily_collections(t.invoices, t.invoice_items, t.services, t.products, t.links, as_of)


def unsuspensions(t: Tables, m: DataFrame) -> DataFrame:
    return dunning.services_to_unsuspend(m, t.invoices, t.invoice_items)


def paid_invoice_matches(spark: SparkSession, path: str) -> DataFrame:
    return matches(Tables(spark, path))


def services_to_unsuspend(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return unsuspensions(t, matches(t))


def payment_settlements(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return dunning.payment_settlements(matches(t), t.module_cache)


def payment_settlement_run(spark: SparkSession, path: str, run_id: str = "paid-2024-02") -> DataFrame:
    """The invoice-paid job; its outputs go to a new folder under the shared
    checkpoint folder."""
    from meterbill.plans.jobs import payment_settlement_job
    from meterbill.session import job_folder

    return payment_settlement_job(Context.at(spark, path), job_folder(spark, "settlement"), run_id)


def services_to_suspend(spark: SparkSession, path: str, as_of: datetime = COLLECTIONS_AS_OF) -> DataFrame:
    t = Tables(spark, path)
    return dunning.services_to_suspend(t.invoices, t.invoice_items, t.services, t.products, as_of)


def services_to_terminate(spark: SparkSession, path: str, as_of: datetime = COLLECTIONS_AS_OF) -> DataFrame:
    t = Tables(spark, path)
    return dunning.services_to_terminate(t.invoices, t.invoice_items, t.services, t.products, as_of)


def expired_trials(spark: SparkSession, path: str, as_of: datetime = COLLECTIONS_AS_OF) -> DataFrame:
    t = Tables(spark, path)
    return dunning.expired_trials(t.links, t.services, t.products, as_of)


def daily_collections(spark: SparkSession, path: str, run_id: str = "daily-2024-03-01") -> DataFrame:
    """The daily dunning run; its actions and their counts go to a new folder under the shared checkpoint folder."""
    from meterbill.plans.jobs import daily_collections_job

    return daily_collections_job(Context.at(spark, path), job_folder(spark, "collections"), run_id)


def services_after_collections(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return dunning.services_after_collections(t.services, collections(t))


def overdue_services_overview(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return dunning.overdue_services_overview(t.invoices, t.invoice_items, t.services, t.products)


def stale_pending_amounts(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return dunning.stale_pending_amounts(t.module_cache, t.invoices)


def run_summary(spark: SparkSession, path: str) -> DataFrame:
    ctx = Context.at(spark, path)
    t = ctx.t
    run = InvoiceRun(ctx)
    return dunning.run_summary(
        collections(t), run.drafts, acc.unbillable_accounts(ctx.accounts),
        dunning.payment_settlements(matches(t), t.module_cache),
    )


def dunning_replay(spark: SparkSession, path: str, first: date = REPLAY_FIRST, last: date = REPLAY_LAST) -> DataFrame:
    """When each service would have been suspended, reinstated and terminated under today's settings."""
    t = Tables(spark, path)
    return dunning_history(t.invoices, t.invoice_items, t.services, t.products, t.links, first, last)
