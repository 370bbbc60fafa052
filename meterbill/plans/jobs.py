"""Jobs that write their outputs: the monthly invoice run, the invoice-paid
run, the daily collections run and the daily teardown run.

Every output table lives under the job's state folder and is kept by run id;
running an id again replaces its rows once the new ones are complete.  Outputs that later steps consume are read back
from storage, which also cuts the lineage of long plans.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbill.operators import accounts as acc
from meterbill.operators import dunning, invoices, lifecycle
from meterbill.operators.link_log import replay_link_changes
from meterbill.plans.context import COLLECTIONS_AS_OF, INVOICE_AS_OF, PAID_FROM, PAID_UNTIL, Context
from meterbill.plans.postpaid import InvoiceRun
from meterbill.sources.sinks import read_runs, write_run
from meterbill.sources.usage_store import UsageStore


def postpaid_invoice_job(ctx: Context, folder: str, run_id: str, as_of: datetime = INVOICE_AS_OF,
                         tz: str = "UTC", since: str | None = None, till: str | None = None,
                         store: UsageStore | None = None) -> DataFrame:
    """The monthly invoice run: ingest, refuse, draft, post, count.

    Usage comes from ``store``, which is taken as up to date.  Without one the
    landed responses about the billed period, and no others, are first taken
    into the job's own store.
    Services already invoiced for the period by other runs are skipped, so a
    second run on the same inputs posts nothing new.
    """
    period = ctx.period(as_of, tz, since, till)
    if store is None:
        store = UsageStore(f"{folder}/usage")
        store.refresh(ctx.during(period.from_utc, period.till_utc).t.api_responses)
    ctx = Context(ctx.t, store.ingest(ctx.spark, period.from_utc, period.till_utc))
    run = InvoiceRun(ctx, as_of, tz, since, till)
    refused = write_run(acc.unbillable_accounts(ctx.accounts), f"{folder}/refused", run_id)
    earlier = read_runs(ctx.spark, f"{folder}/posted", exclude_run=run_id)
    posted = write_run(invoices.post_invoices(run.drafts, earlier), f"{folder}/posted", run_id)
    write_run(posted.select("invoice_key", "client_id", "invoice_date", "due_date", "payment_method",
                            "taxed", "tax_rate", "amount", "service_id", "period_start", "period_end"),
              f"{folder}/invoices", run_id)
    write_run(posted.select("invoice_key", "item_type", "rel_id", "description", "amount", "taxed"),
              f"{folder}/invoice_items", run_id)
    write_run(posted.select("invoice_key", "pending_amount"), f"{folder}/pending_amounts", run_id)
    counts = (
        posted.select(F.lit("invoice").alias("kind"))
        .unionByName(refused.select(F.lit("invoice_error").alias("kind")))
        .unionByName(ctx.ingest.outcomes.where(F.col("outcome") != "parsed").select(F.col("outcome").alias("kind")))
        .groupBy("kind").agg(F.count(F.lit(1)).alias("count"))
    )
    write_run(counts, f"{folder}/run_summary", run_id)
    return posted


def payment_settlement_job(ctx: Context, folder: str, run_id: str, paid_from: datetime = PAID_FROM,
                           paid_until: datetime = PAID_UNTIL) -> DataFrame:
    """The invoice-paid run: unsuspensions, provider payments, cleared and
    remaining pending amounts and errors."""
    t = ctx.t
    m = dunning.paid_invoice_matches(t.invoices, t.invoice_items, t.services, t.products, t.links, paid_from, paid_until)
    m = write_run(m, f"{folder}/matches", run_id)
    u = dunning.services_to_unsuspend(m, t.invoices, t.invoice_items)
    s = dunning.payment_settlements(m, t.module_cache)
    actions = dunning.payment_settlement_run(m, u, s)
    actions = write_run(actions, f"{folder}/actions", run_id)
    write_run(dunning.cleared_pending(m, t.module_cache), f"{folder}/cleared_pending", run_id)
    write_run(dunning.remaining_pending(m, t.module_cache), f"{folder}/pending_amounts", run_id)
    return actions


def daily_collections_job(ctx: Context, folder: str, run_id: str, as_of: datetime = COLLECTIONS_AS_OF,
                          suspend: bool = True, terminate: bool = True) -> DataFrame:
    """The daily dunning run: action rows and counts per action."""
    t = ctx.t
    c = dunning.daily_collections(t.invoices, t.invoice_items, t.services, t.products, t.links, as_of, suspend, terminate)
    c = write_run(c, f"{folder}/collections", run_id)
    write_run(c.groupBy("action").agg(F.count(F.lit(1)).alias("count")), f"{folder}/collection_counts", run_id)
    return c


def teardown_job(ctx: Context, folder: str, run_id: str, actions: DataFrame) -> DataFrame:
    """The daily termination path: commands with notifications, validation
    with refusals, ordered teardown steps and the links left afterwards."""
    t = ctx.t
    cmds = lifecycle.status_change_commands(actions, t.services, t.links)
    cmds = write_run(cmds, f"{folder}/commands", run_id)
    write_run(lifecycle.notifications(cmds, t.services, t.host_clients), f"{folder}/notifications", run_id)
    v = lifecycle.teardown_validation(cmds, t.services, t.products, t.cloud_objects, t.servers)
    v = write_run(v, f"{folder}/validation", run_id)
    write_run(v.where(F.col("verdict") != "ok"), f"{folder}/refused", run_id)
    steps = write_run(lifecycle.teardown_steps(v, t.cloud_objects), f"{folder}/steps", run_id)
    deleted = steps.where(F.col("kind") == "link").select(F.col("resource_id").alias("link_id"))
    write_run(t.links.join(deleted, "link_id", "left_anti"), f"{folder}/links", run_id)
    return steps


def link_change_job(links: DataFrame, changes: DataFrame, folder: str, run_id: str) -> DataFrame:
    """Apply a log of link changes: outcomes, rejected changes and the links left afterwards."""
    done = write_run(replay_link_changes(links, changes), f"{folder}/outcomes", run_id)
    write_run(done.where("outcome = 'rejected'"), f"{folder}/rejected", run_id)
    users = done.where("not (change <=> 'delete')").select("link_id", "cloud_user_id")
    write_run(links.drop("cloud_user_id").join(users, "link_id").select(links.columns), f"{folder}/links", run_id)
    return done


def provisioning_job(plan: DataFrame, folder: str, run_id: str) -> DataFrame:
    """Keep a provisioning plan, the links to create once the provider has made the accounts, and refused requests."""
    plan = write_run(plan, f"{folder}/plan", run_id)
    write_run(plan.where("status = 'planned'").select("service_id", "client_id", "server_id", "login"), f"{folder}/links_to_create", run_id)
    write_run(plan.where("status = 'rejected'").select("service_id", "client_id", "server_id", "reason"), f"{folder}/rejected", run_id)
    return plan


def link_cleanup_job(links: DataFrame, services: DataFrame, folder: str, run_id: str) -> DataFrame:
    """Keep a cleanup plan, the links that remain after it, and the deleted ones with their reason."""
    plan = write_run(lifecycle.link_cleanup_plan(links, services), f"{folder}/plan", run_id)
    deleted = plan.where("action = 'delete'").select("link_id", "reason")
    write_run(links.join(deleted, "link_id", "left_anti").select(links.columns), f"{folder}/links", run_id)
    write_run(links.join(deleted, "link_id"), f"{folder}/deleted", run_id)
    return plan
