"""The monthly postpaid invoice job and its standard entry points.

Chain: accounts → period costs (user samples, monthly bill or VDC scan) →
currency → terms and text → drafts → posting.  It is one lazy plan; the
shuffles are the usage aggregations and the account joins.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill.functions.periods import utc_lit
from meterbill.operators import accounts as acc
from meterbill.operators import conform, costs, invoices
from meterbill.plans.context import EXPLICIT_SINCE, EXPLICIT_TILL, INVOICE_AS_OF, Context
from meterbill.session import job_folder, shared
from meterbill.sources import responses
from meterbill.sources.tables import Tables
from meterbill.sources.usage_store import UsageStore

SECOND_DELIVERY = datetime(2024, 2, 15)


class InvoiceRun:
    """Costs, conversion and drafts of one invoice run."""

    def __init__(self, ctx: Context, as_of: datetime = INVOICE_AS_OF, tz: str = "UTC",
                 since: str | None = None, till: str | None = None,
                 labels: dict[str, str] = invoices.METRIC_LABELS):
        self.ctx, self.as_of, self.tz, self.labels = ctx, as_of, tz, labels
        self.explicit = bool(since or till)
        self.period = ctx.period(as_of, tz, since, till)
        p = self.period
        self.since = p.local_since.strftime("%Y-%m-%d %H:%M")
        self.till = p.local_till.strftime("%Y-%m-%d %H:%M")

    @cached_property
    def user_costs(self) -> DataFrame:
        return shared(self.ctx.user_costs(self.period))

    @cached_property
    def org_costs(self) -> DataFrame:
        return shared(self.ctx.org_costs(self.since, self.till, self.tz))

    @cached_property
    def account_costs(self) -> DataFrame:
        c = self.ctx
        if self.explicit:
            return costs.account_costs(
                c.accounts, self.user_costs, organizations=c.organizations, org_costs=self.org_costs
            )
        return costs.account_costs(c.accounts, self.user_costs, monthly=shared(c.monthly(self.as_of)))

    @property
    def converted(self) -> DataFrame:
        c = self.ctx
        if self.explicit:
            return costs.converted_costs(self.account_costs, c.accounts, self.user_costs,
                                         c.organizations, self.org_costs)
        return costs.converted_costs(self.account_costs, c.accounts, self.user_costs)

    @property
    def descriptions(self) -> DataFrame:
        return invoices.invoice_descriptions(self.converted, self.ctx.accounts, self.period, self.as_of, self.labels)

    @property
    def terms(self) -> DataFrame:
        return acc.invoice_terms(self.ctx.accounts, self.ctx.t.tax_rules, self.as_of)

    @property
    def drafts(self) -> DataFrame:
        return invoices.invoice_drafts(
            self.ctx.accounts, self.account_costs, self.terms, self.descriptions, self.period
        )


# ---- standard entry points: (spark, path) → DataFrame ---------------------

def conformed_products(spark: SparkSession, path: str) -> DataFrame:
    return conform.conformed_products(Tables(spark, path).products)


def conformed_services(spark: SparkSession, path: str) -> DataFrame:
    return conform.conformed_services(Tables(spark, path).services)


def conformed_clients(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return conform.conformed_clients(t.host_clients, t.currencies)


def server_endpoints(spark: SparkSession, path: str, group_id: int | None = None) -> DataFrame:
    return conform.server_endpoints(Tables(spark, path).servers, group_id)


def billable_accounts(spark: SparkSession, path: str) -> DataFrame:
    return Context.at(spark, path).accounts


def account_organizations(spark: SparkSession, path: str) -> DataFrame:
    return Context.at(spark, path).organizations


def invoice_terms(spark: SparkSession, path: str, as_of: datetime = INVOICE_AS_OF) -> DataFrame:
    ctx = Context.at(spark, path)
    return acc.invoice_terms(ctx.accounts, ctx.t.tax_rules, as_of)


def unbillable_accounts(spark: SparkSession, path: str) -> DataFrame:
    return acc.unbillable_accounts(Context.at(spark, path).accounts)


def period_usage_samples(spark: SparkSession, path: str, as_of: datetime = INVOICE_AS_OF,
                         tz: str = "UTC", since: str | None = None, till: str | None = None) -> DataFrame:
    ctx = Context.at(spark, path)
    period = ctx.period(as_of, tz, since, till)
    return costs.period_usage_samples(ctx.during(period.from_utc, period.till_utc).samples, period)


def successful_responses(spark: SparkSession, path: str) -> DataFrame:
    return responses.successful_responses(Tables(spark, path).api_responses)


def failed_requests(spark: SparkSession, path: str) -> DataFrame:
    return responses.failed_requests(Tables(spark, path).api_responses)


def duplicate_response_audit(spark: SparkSession, path: str) -> DataFrame:
    return responses.duplicate_response_audit(Tables(spark, path).api_responses)


def user_stat_samples(spark: SparkSession, path: str) -> DataFrame:
    return Context.at(spark, path).samples


def user_stat_metrics(spark: SparkSession, path: str) -> DataFrame:
    return Context.at(spark, path).users.metrics.select("request_id", "metric", "pos", "amount")


def user_stat_vm_costs(spark: SparkSession, path: str) -> DataFrame:
    return Context.at(spark, path).users.vm_costs


def vdc_cost_samples(spark: SparkSession, path: str) -> DataFrame:
    return Context.at(spark, path).vdc_rows


def monthly_bill_rows(spark: SparkSession, path: str) -> DataFrame:
    return Context.at(spark, path).bill_rows


def usage_store_refresh(spark: SparkSession, path: str, landed_until: datetime = SECOND_DELIVERY) -> DataFrame:
    """What the second of two deliveries changes in the usage store.

    The landed responses arrive in two parts, those fetched before
    ``landed_until`` first; the store goes to a new folder under the shared
    checkpoint folder.
    """
    api, store = Tables(spark, path).api_responses, UsageStore(job_folder(spark, "usage"))
    store.refresh(api.where(F.col("fetched_at") < utc_lit(landed_until)), "first")
    return store.refresh(api.where(F.col("fetched_at") >= utc_lit(landed_until)), "second")


def response_ingest(spark: SparkSession, path: str) -> DataFrame:
    return Context.at(spark, path).ingest.outcomes


def user_period_costs(spark: SparkSession, path: str) -> DataFrame:
    return InvoiceRun(Context.at(spark, path)).user_costs


def org_vdc_costs(spark: SparkSession, path: str, since: str = EXPLICIT_SINCE,
                  till: str = EXPLICIT_TILL, tz: str = "UTC") -> DataFrame:
    return Context.at(spark, path).org_costs(since, till, tz)


def org_monthly_costs(spark: SparkSession, path: str, as_of: datetime = INVOICE_AS_OF) -> DataFrame:
    return Context.at(spark, path).monthly(as_of)


def account_costs(spark: SparkSession, path: str) -> DataFrame:
    return InvoiceRun(Context.at(spark, path)).account_costs


def converted_costs(spark: SparkSession, path: str) -> DataFrame:
    return InvoiceRun(Context.at(spark, path)).converted


def invoice_descriptions(spark: SparkSession, path: str) -> DataFrame:
    return InvoiceRun(Context.at(spark, path)).descriptions


def invoice_drafts(spark: SparkSession, path: str) -> DataFrame:
    return InvoiceRun(Context.at(spark, path)).drafts


def invoice_dry_run(spark: SparkSession, path: str) -> DataFrame:
    return invoices.invoice_dry_run(InvoiceRun(Context.at(spark, path)).drafts)


def post_invoices(spark: SparkSession, path: str) -> DataFrame:
    return invoices.post_invoices(InvoiceRun(Context.at(spark, path)).drafts)


def explicit_period_invoices(spark: SparkSession, path: str, since: str = EXPLICIT_SINCE,
                             till: str = EXPLICIT_TILL) -> DataFrame:
    d = InvoiceRun(Context.at(spark, path), since=since, till=till).drafts
    return d.drop("payment_method")


def client_bill_preview(spark: SparkSession, path: str, client_id: int = 4242, since: str = "2024-01-10 00:00",
                        till: str | None = None, tz: str = "UTC", labels: dict[str, str] | None = None,
                        point: str = ",", thousands: str = ".") -> DataFrame:
    """One client's postpaid bill from a chosen date, line by line; nothing is posted."""
    labels = {"vm_cost": "Virtuelle Server", "total_cost": "Summe"} if labels is None else labels
    ctx = Context.at(spark, path).for_client(client_id)
    run = InvoiceRun(ctx, tz=tz, since=since, till=till, labels=labels)
    suffixes = ctx.t.host_clients.join(ctx.t.currencies, "currency_id").select("client_id", "suffix")
    return invoices.bill_lines(run.converted, run.drafts, suffixes, labels, point, thousands)


def postpaid_invoice_run(spark: SparkSession, path: str, run_id: str = "monthly-2024-02") -> DataFrame:
    """The monthly invoice run: its ingest, refusals, invoices, items, pending
    amounts and counts go to a new folder under the shared checkpoint folder,
    and the posted rows are returned as read back."""
    from meterbill.plans.jobs import postpaid_invoice_job

    return postpaid_invoice_job(Context.at(spark, path), job_folder(spark, "postpaid"), run_id)


def response_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Kept code-200 bodies that their kind's parser rejects, with the reason
    (invalid or cut-short JSON, no user_stat object, not an array)."""
    return Context.at(spark, path).ingest.rejected.select("request_id", "kind", "server_id", "entity_id", "period_start", "reason")
