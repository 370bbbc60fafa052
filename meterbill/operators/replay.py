"""Dunning over a range of past days, folded per service instead of run day by day.

What the daily run looks at only changes on some days: when an invoice opens,
falls due or is paid, when a protection ends, when a trial runs out.  Between
two such days a service does nothing after the first one.  So its history is
one short list of changes, and its statuses follow from folding that list once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbill.functions.columns import host_date, int_text, status_is
from meterbill.operators.conform import MODULE

FLAGS = ["open", "suspendable", "terminable", "expired"]

# One stretch of days d: the day's steps in their order, each seeing the status that the one before left.
_STEPS = """
aggregate(stretches, named_struct('status', 'Active', 'actions', cast(array() as array<struct<day:date,action:string>>)),
  (s, d) -> aggregate(array(
      struct('unsuspend' as action, 'Suspended' as was, 'Active' as becomes, not d.open as due),
      struct('suspend' as action, 'Active' as was, 'Suspended' as becomes, d.suspendable as due),
      struct('terminate' as action, 'Suspended' as was, 'Terminated' as becomes, d.terminable as due),
      struct('terminate_trial' as action, '' as was, 'Terminated' as becomes, d.expired as due)), s,
    (s, step) -> if(step.due and (s.status = step.was or step.was = '' and s.status <> 'Terminated'),
      named_struct('status', step.becomes, 'actions', array_append(s.actions, named_struct('day', d.day, 'action', step.action))),
      s)),
  s -> s.actions)
"""


def _open_days(invoices: DataFrame) -> DataFrame:
    """First and last day (NULL: none yet) on which each invoice is unpaid at noon UTC."""
    paid = status_is("status", "Paid")
    last_unpaid = F.to_date(F.col("date_paid") - F.expr("INTERVAL 12 HOURS 0.000001 SECONDS"))
    return invoices.where(status_is("status", "Unpaid") | (paid & F.col("date_paid").isNotNull())).select(
        "invoice_id", "due_date", F.col("date").alias("opens"), F.when(paid, last_unpaid).alias("closes"))


def _changes(rows: DataFrame, flag: str, starts: Column, ends: Column, first: date, last: date) -> DataFrame:
    """Changes of how many reasons a service has for a flag: one more from the day ``starts``, one less after ``ends``."""
    span = rows.select("service_id", F.greatest(starts, F.lit(first)).alias("starts"), ends.alias("ends"), starts.alias("given")).where(
        F.col("given").isNotNull() & (F.col("starts") <= F.lit(last)) & (F.col("ends").isNull() | (F.col("ends") >= F.col("starts"))))
    edges = F.array(F.struct(F.col("starts").alias("day"), F.lit(1).alias("by")),
                    F.struct(F.date_add("ends", 1).alias("day"), F.lit(-1).alias("by")))
    return span.select("service_id", F.explode(edges).alias("e")).where(F.col("e.day") <= F.lit(last)).select(
        "service_id", "e.day", *(F.when(F.lit(f == flag), F.col("e.by")).otherwise(F.lit(0)).alias(f) for f in FLAGS))


def dunning_history(invoices: DataFrame, invoice_items: DataFrame, services: DataFrame, products: DataFrame,
                    links: DataFrame, first: date, last: date) -> DataFrame:
    """What the daily run would have done to each service on every day from ``first`` to ``last``, at noon UTC.

    This module's services that are Active, Suspended or Terminated today all
    start Active.  Each day works on the statuses that the day before left:
    suspended services without any open invoice are reinstated, then overdue
    ones suspended and terminated and expired trials ended.  Settings and
    protections are those stored now.  Returns day, service_id, action and
    client_id.  Invoices that never were paid or unpaid (drafts, cancelled
    ones, paid ones without a date) are never open.
    """
    policy = products.where(F.col("module") == MODULE).select(
        "product_id", F.coalesce(int_text("option3"), F.lit(0)).alias("suspend_days"),
        F.coalesce(int_text("option6"), F.lit(0)).alias("terminate_days"), int_text("option4").alias("trial_days"))
    own = services.where(status_is("status", "Active", "Suspended", "Terminated")).select(
        "service_id", "client_id", "product_id", "reg_date",
        F.when(F.col("override_suspend") == 1, F.coalesce(host_date("override_until"), F.lit(date(9999, 1, 1)))).alias("protected_until"),
    ).join(policy, "product_id")
    items = _open_days(invoices).join(invoice_items.select("invoice_id", "item_type", F.col("rel_id").alias("service_id")), "invoice_id")
    items = items.join(own, "service_id")
    ours = items.where(F.col("item_type") == MODULE)
    opens, closes = F.col("opens"), F.col("closes")
    trials = own.join(links.where("is_trial").select("service_id").distinct(), "service_id", "left_semi").where("trial_days <> 0")

    def after(days: str) -> Column:
        """The day an item's grace ends, or that its invoice opens if later; NULL if it never falls due."""
        due = F.date_add("due_date", F.col(days))
        return F.when(due.isNotNull(), F.greatest(opens, due))

    changes = (
        _changes(items, "open", opens, closes, first, last)
        .unionByName(_changes(ours, "suspendable", F.greatest(after("suspend_days"), F.when(
            F.col("due_date").isNotNull(), F.col("protected_until"))), closes, first, last))
        .unionByName(_changes(ours, "terminable", after("terminate_days"), closes, first, last))
        .unionByName(_changes(trials, "expired", F.date_add("reg_date", F.col("trial_days")), F.lit(None).cast("date"), first, last)))
    # However many items a service has, it keeps at most one row a day.
    daily = changes.groupBy("service_id", "day").agg(*(F.sum(f).alias(f) for f in FLAGS))
    so_far = Window.partitionBy("service_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = daily.select("service_id", "day", *((F.sum(f).over(so_far) > 0).alias(f) for f in FLAGS)).groupBy("service_id").agg(
        F.array_sort(F.collect_list(F.struct("day", *FLAGS))).alias("stretches"))
    actions = stretches.select("service_id", F.explode(F.expr(_STEPS)).alias("a"))
    return actions.join(own.select("service_id", "client_id"), "service_id").select("a.day", "service_id", "a.action", "client_id")
