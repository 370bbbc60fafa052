"""Collections: paid-invoice matching, unsuspension, payment settlement,
suspension and termination of overdue services, trial expiry and the daily
run that chains them.  Every action is a row; nothing is called."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbill.functions.periods import utc_lit
from meterbill.functions.columns import COST, canonical_status, host_date, int_text, status_is
from meterbill.operators.conform import MODULE


def _cloud_products(products: DataFrame, *cols) -> DataFrame:
    """This module's products."""
    return (products.where(F.col("module") == MODULE).select("product_id", *cols))


def paid_invoice_matches(
    invoices: DataFrame, invoice_items: DataFrame, services: DataFrame, products: DataFrame,
    links: DataFrame, paid_from: datetime, paid_until: datetime,
) -> DataFrame:
    """Each invoice paid in [paid_from, paid_until) with one of this module's
    items, tied to its service and provider user (lowest service, then link)."""
    inv = invoices.where(
        status_is("status", "Paid")
        & (F.col("date_paid") >= utc_lit(paid_from)) & (F.col("date_paid") < utc_lit(paid_until))
    ).select("invoice_id", "client_id", "subtotal", "total")
    items = invoice_items.where(F.col("item_type") == MODULE).select(
        "invoice_id", F.col("rel_id").alias("service_id")
    )
    svc = services.select(
        "service_id", "client_id", "product_id", "server_id",
        canonical_status("status").alias("service_status"),
    ).join(_cloud_products(products), "product_id")
    lk = links.select("service_id", "client_id", "server_id", "link_id", "cloud_user_id")
    m = inv.join(items, "invoice_id").join(svc, ["service_id", "client_id"]).join(
        lk, ["service_id", "client_id", "server_id"]
    )
    best = m.groupBy("invoice_id").agg(
        F.min(F.struct("service_id", "link_id", "client_id", "server_id", "cloud_user_id",
                       "service_status", "subtotal", "total")).alias("b")
    )
    return best.select(
        "invoice_id", "b.client_id", "b.service_id", "b.server_id", "b.cloud_user_id",
        "b.service_status", "b.subtotal", "b.total",
    )


def services_to_unsuspend(matches: DataFrame, invoices: DataFrame, invoice_items: DataFrame) -> DataFrame:
    """Suspended services with a matched paid invoice and no Unpaid invoice
    of any kind pointing at them."""
    unpaid = invoices.where(status_is("status", "Unpaid")).select("invoice_id")
    blocked = invoice_items.where("rel_id > 0").join(unpaid, "invoice_id").select(F.col("rel_id").alias("service_id")).distinct()
    s = matches.where(F.col("service_status") == "Suspended").join(blocked, "service_id", "left_anti")
    g = s.groupBy("service_id").agg(
        F.min(F.struct("invoice_id", "client_id", "server_id", "cloud_user_id")).alias("m")
    )
    return g.select(
        "service_id", "m.client_id", "m.server_id", "m.cloud_user_id",
        F.col("m.invoice_id").alias("paid_invoice_id"), F.lit("unsuspend").alias("action"),
    )


def pending_entries(module_cache: DataFrame) -> DataFrame:
    """Pending unconverted amounts recorded when invoices were posted."""
    return module_cache.where(F.col("type") == "invoiceData").select(
        "cache_id", F.col("item_id").alias("invoice_id"), "data"
    )


def payment_settlements(matches: DataFrame, module_cache: DataFrame) -> DataFrame:
    """Forward each matched invoice's pending amount to the provider, or
    report 'missing' / 'zero' amounts as errors."""
    pend = pending_entries(module_cache).groupBy("invoice_id").agg(
        F.min(F.struct("cache_id", "data")).alias("p")
    ).select("invoice_id", F.trim("p.data").try_cast(COST).alias("amount"), F.lit(True).alias("has_row"))
    j = matches.select("invoice_id", "server_id", "cloud_user_id").join(pend, "invoice_id", "left")
    pay = F.col("amount").isNotNull() & (F.col("amount") != 0)
    return j.select(
        "invoice_id", "server_id", "cloud_user_id",
        F.when(pay, F.col("amount")).alias("amount"),
        F.when(pay, F.lit("payment")).otherwise(F.lit("error")).alias("status"),
        F.when(pay, F.lit(None).cast("string"))
        .when(F.col("has_row").isNull(), F.lit("missing"))
        .otherwise(F.lit("zero")).alias("reason"),
    )


def cleared_pending(matches: DataFrame, module_cache: DataFrame) -> DataFrame:
    """Pending rows cleared by a settlement run: all rows of each paid invoice."""
    return pending_entries(module_cache).join(matches.select("invoice_id"), "invoice_id", "left_semi")


def remaining_pending(matches: DataFrame, module_cache: DataFrame) -> DataFrame:
    return pending_entries(module_cache).join(matches.select("invoice_id"), "invoice_id", "left_anti")


def payment_settlement_run(matches: DataFrame, unsuspend: DataFrame, settlements: DataFrame) -> DataFrame:
    """Actions of the invoice-paid job: unsuspensions, payments and errors."""
    u = unsuspend.select(
        F.lit("unsuspend").alias("kind"), F.col("paid_invoice_id").alias("invoice_id"),
        "service_id", "server_id", "cloud_user_id",
        F.lit(None).cast(COST).alias("amount"), F.lit(None).cast("string").alias("reason"),
    )
    p = settlements.join(matches.select("invoice_id", "service_id"), "invoice_id").select(
        F.when(F.col("status") == "payment", F.lit("payment")).otherwise(F.lit("payment_error")).alias("kind"),
        "invoice_id", "service_id", "server_id", "cloud_user_id", "amount", "reason",
    )
    return u.unionByName(p)


def _overdue(
    invoices: DataFrame, invoice_items: DataFrame, services: DataFrame, products: DataFrame,
    as_of: datetime, status: str, days_slot: str, use_override: bool,
) -> DataFrame:
    inv = invoices.where(status_is("status", "Unpaid")).select("invoice_id", "due_date")
    items = invoice_items.where(F.col("item_type") == MODULE).select(
        "invoice_id", F.col("rel_id").alias("service_id")
    )
    prod = _cloud_products(products, F.coalesce(int_text(days_slot), F.lit(0)).alias("grace"))
    svc = services.where(status_is("status", status)).select(
        "service_id", "client_id", "product_id", "override_suspend", "override_until"
    ).join(prod, "product_id")
    if use_override:
        until = host_date("override_until")
        protected = (F.col("override_suspend") == 1) & ~(
            until.isNotNull() & (until.cast("timestamp") <= utc_lit(as_of))
        )
        svc = svc.where(~protected)
    j = inv.join(items, "invoice_id").join(svc, "service_id")
    late = utc_lit(as_of) > F.date_add("due_date", F.col("grace")).cast("timestamp")
    return j.where(late).select("service_id", "client_id").distinct()


def services_to_suspend(invoices, invoice_items, services, products, as_of: datetime, enabled: bool = True) -> DataFrame:
    """Active services with an Unpaid item of this module past the suspend
    grace, unless a still-running override protects them."""
    d = _overdue(invoices, invoice_items, services, products, as_of, "Active", "option3", True)
    d = d if enabled else d.where(F.lit(False))
    return d.select("service_id", "client_id", F.lit("suspend").alias("action"))


def services_to_terminate(invoices, invoice_items, services, products, as_of: datetime, enabled: bool = True) -> DataFrame:
    """Suspended services with an Unpaid item of this module past the
    terminate grace; overrides do not apply."""
    d = _overdue(invoices, invoice_items, services, products, as_of, "Suspended", "option6", False)
    d = d if enabled else d.where(F.lit(False))
    return d.select("service_id", "client_id", F.lit("terminate").alias("action"))


def expired_trials(links: DataFrame, services: DataFrame, products: DataFrame, as_of: datetime) -> DataFrame:
    """Trial links whose service outlived the product's trial days."""
    trial = links.where(F.col("is_trial")).select("service_id").distinct()
    prod = _cloud_products(products, int_text("option4").alias("trial_days")).where(
        F.col("trial_days").isNotNull() & (F.col("trial_days") != 0)
    )
    svc = services.where(~F.coalesce(status_is("status", "Terminated"), F.lit(False))).select(
        "service_id", "client_id", "product_id", "reg_date"
    ).join(prod, "product_id")
    j = svc.join(trial, "service_id", "left_semi")
    j = j.where(utc_lit(as_of) > F.date_add("reg_date", F.col("trial_days")).cast("timestamp"))
    return j.select("service_id", "client_id", F.lit("terminate_trial").alias("action"))


def daily_collections(
    invoices, invoice_items, services, products, links, as_of: datetime,
    suspend: bool = True, terminate: bool = True,
) -> DataFrame:
    """Suspend (step 1), terminate (step 2, seeing step 1's suspensions as
    Suspended) and expire trials (step 3, skipping step-2 terminations)."""
    s1 = services_to_suspend(invoices, invoice_items, services, products, as_of, suspend)
    overlay = services.join(s1.select("service_id", F.lit(True).alias("s1")), "service_id", "left").withColumn(
        "status", F.when(F.col("s1"), F.lit("Suspended")).otherwise(F.col("status"))
    ).drop("s1")
    s2 = services_to_terminate(invoices, invoice_items, overlay, products, as_of, terminate)
    s3 = expired_trials(links, services, products, as_of).join(s2.select("service_id"), "service_id", "left_anti")
    return (
        s1.select(F.lit(1).alias("step"), "service_id", "client_id", "action")
        .unionByName(s2.select(F.lit(2).alias("step"), "service_id", "client_id", "action"))
        .unionByName(s3.select(F.lit(3).alias("step"), "service_id", "client_id", "action"))
    )


def services_after_collections(services: DataFrame, collections: DataFrame) -> DataFrame:
    """Statuses that result from applying a day's actions in step order."""
    last = collections.groupBy("service_id").agg(F.max(F.struct("step", "action")).alias("l"))
    new = F.when(F.col("l.action") == "suspend", F.lit("Suspended")).otherwise(F.lit("Terminated"))
    j = last.join(services.select("service_id", canonical_status("status").alias("old_status")), "service_id")
    return j.select("service_id", "old_status", new.alias("new_status"), F.col("l.step").alias("last_step")).where(
        ~F.col("old_status").eqNullSafe(F.col("new_status"))
    )


def overdue_services_overview(invoices, invoice_items, services, products) -> DataFrame:
    """Per service with Unpaid items of this module: oldest due date, unpaid
    invoices and amount, and when it becomes suspendable and terminable.

    Aggregates per (service, invoice) first so a service with many unpaid
    items never needs a distinct count over raw rows.
    """
    inv = invoices.where(status_is("status", "Unpaid")).select("invoice_id", "due_date")
    items = invoice_items.where(F.col("item_type") == MODULE).select(
        "invoice_id", F.col("rel_id").alias("service_id"), "amount"
    )
    prod = _cloud_products(
        products,
        F.coalesce(int_text("option3"), F.lit(0)).alias("suspend_days"),
        F.coalesce(int_text("option6"), F.lit(0)).alias("terminate_days"),
    )
    svc = services.select("service_id", "client_id", "product_id", canonical_status("status").alias("status")).join(
        prod, "product_id"
    )
    per_inv = inv.join(items, "invoice_id").groupBy("service_id", "invoice_id").agg(
        F.sum("amount").alias("amount"), F.min("due_date").alias("due_date")
    )
    per_svc = per_inv.groupBy("service_id").agg(
        F.min("due_date").alias("oldest_due"), F.count(F.lit(1)).alias("unpaid_invoices"),
        F.sum("amount").cast("decimal(28,2)").alias("unpaid_amount"),
    )
    j = per_svc.join(svc, "service_id")
    return j.select(
        "service_id", "client_id", "status", "oldest_due", "unpaid_invoices", "unpaid_amount",
        F.date_add("oldest_due", F.col("suspend_days")).alias("suspend_after"),
        F.date_add("oldest_due", F.col("terminate_days")).alias("terminate_after"),
    )


def stale_pending_amounts(module_cache: DataFrame, invoices: DataFrame) -> DataFrame:
    """Pending amounts that can never be settled, with the first reason."""
    p = pending_entries(module_cache)
    first = p.groupBy("invoice_id").agg(F.min("cache_id").alias("first_cache_id"))
    inv = invoices.select("invoice_id", F.col("status").alias("invoice_status"), F.lit(True).alias("found"))
    j = p.join(first, "invoice_id").join(inv, "invoice_id", "left")
    reason = (
        F.when(F.col("found").isNull(), F.lit("no_invoice"))
        .when(status_is("invoice_status", "Cancelled", "Refunded"), F.lit("cancelled"))
        .when(F.col("cache_id") > F.col("first_cache_id"), F.lit("duplicate"))
    )
    return j.select("cache_id", "invoice_id", "invoice_status", "data", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


RUN_KINDS = ["suspend", "terminate", "terminate_trial", "invoice", "invoice_error", "payment", "payment_error"]


def run_summary(collections: DataFrame, drafts: DataFrame, refused: DataFrame, settlements: DataFrame) -> DataFrame:
    """Counts per kind of a day's work; all seven kinds, 0 when none."""
    spark = collections.sparkSession
    kinds = spark.createDataFrame([(k,) for k in RUN_KINDS], "kind string")
    rows = (
        collections.select(F.col("action").alias("kind"))
        .unionByName(drafts.select(F.lit("invoice").alias("kind")))
        .unionByName(refused.select(F.lit("invoice_error").alias("kind")))
        .unionByName(settlements.select(
            F.when(F.col("status") == "payment", F.lit("payment")).otherwise(F.lit("payment_error")).alias("kind")
        ))
    )
    counts = rows.groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
    return (kinds).join(counts, "kind", "left").select(
        "kind", F.coalesce("n", F.lit(0)).cast("bigint").alias("count")
    )


# Reference SQL (DuckDB) for the collection rules above, as run on
# 2024-03-01 12:00 UTC and for payments from 2024-02-01 to 2024-03-01 12:00.
SERVICES_TO_SUSPEND_SQL = """
SELECT DISTINCT s.service_id, s.client_id, 'suspend' AS action
FROM invoices i
JOIN invoice_items it ON it.invoice_id = i.invoice_id AND it.item_type = 'cloud'
JOIN services s ON s.service_id = it.rel_id
JOIN products p ON p.product_id = s.product_id AND p.module = 'cloud'
WHERE lower(trim(i.status)) = 'unpaid' AND lower(trim(s.status)) = 'active'
  AND TIMESTAMP '2024-03-01 12:00:00' > CAST(i.due_date + coalesce(TRY_CAST(trim(p.option3) AS INT), 0) AS TIMESTAMP)
  AND NOT (s.override_suspend = 1 AND NOT coalesce(
        regexp_full_match(trim(s.override_until), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND trim(s.override_until) <> '0000-00-00'
        AND TRY_CAST(trim(s.override_until) AS DATE) <= DATE '2024-03-01', false))
"""

SERVICES_TO_TERMINATE_SQL = """
SELECT DISTINCT s.service_id, s.client_id, 'terminate' AS action
FROM invoices i
JOIN invoice_items it ON it.invoice_id = i.invoice_id AND it.item_type = 'cloud'
JOIN services s ON s.service_id = it.rel_id
JOIN products p ON p.product_id = s.product_id AND p.module = 'cloud'
WHERE lower(trim(i.status)) = 'unpaid' AND lower(trim(s.status)) = 'suspended'
  AND TIMESTAMP '2024-03-01 12:00:00' > CAST(i.due_date + coalesce(TRY_CAST(trim(p.option6) AS INT), 0) AS TIMESTAMP)
"""

EXPIRED_TRIALS_SQL = """
SELECT DISTINCT s.service_id, s.client_id, 'terminate_trial' AS action
FROM links l JOIN services s ON s.service_id = l.service_id
JOIN products p ON p.product_id = s.product_id AND p.module = 'cloud'
WHERE l.is_trial AND coalesce(TRY_CAST(trim(p.option4) AS INT), 0) <> 0
  AND TIMESTAMP '2024-03-01 12:00:00' > CAST(s.reg_date + TRY_CAST(trim(p.option4) AS INT) AS TIMESTAMP)
  AND lower(trim(s.status)) <> 'terminated'
"""

OVERDUE_SERVICES_OVERVIEW_SQL = """
WITH u AS (
  SELECT it.rel_id AS service_id, i.invoice_id, i.due_date, it.amount
  FROM invoices i JOIN invoice_items it ON it.invoice_id = i.invoice_id AND it.item_type = 'cloud'
  WHERE lower(trim(i.status)) = 'unpaid')
SELECT s.service_id, s.client_id,
       CASE lower(trim(s.status)) WHEN 'active' THEN 'Active' WHEN 'suspended' THEN 'Suspended'
            WHEN 'terminated' THEN 'Terminated' WHEN 'pending' THEN 'Pending'
            WHEN 'cancelled' THEN 'Cancelled' WHEN 'fraud' THEN 'Fraud' END AS status,
       min(u.due_date) AS oldest_due, count(DISTINCT u.invoice_id) AS unpaid_invoices,
       sum(u.amount)::DECIMAL(28,2) AS unpaid_amount,
       min(u.due_date) + coalesce(TRY_CAST(trim(any_value(p.option3)) AS INT), 0) AS suspend_after,
       min(u.due_date) + coalesce(TRY_CAST(trim(any_value(p.option6)) AS INT), 0) AS terminate_after
FROM u JOIN services s ON s.service_id = u.service_id
JOIN products p ON p.product_id = s.product_id AND p.module = 'cloud'
GROUP BY s.service_id, s.client_id, s.status
"""

STALE_PENDING_AMOUNTS_SQL = """
WITH p AS (SELECT cache_id, item_id AS invoice_id, data,
                  min(cache_id) OVER (PARTITION BY item_id) AS first_id
           FROM module_cache WHERE type = 'invoiceData'),
r AS (SELECT p.cache_id, p.invoice_id, i.status AS invoice_status, p.data,
             CASE WHEN i.invoice_id IS NULL THEN 'no_invoice'
                  WHEN lower(trim(i.status)) IN ('cancelled', 'refunded') THEN 'cancelled'
                  WHEN p.cache_id > p.first_id THEN 'duplicate' END AS reason
      FROM p LEFT JOIN invoices i ON i.invoice_id = p.invoice_id)
SELECT * FROM r WHERE reason IS NOT NULL
"""

PAID_INVOICE_MATCHES_SQL = """
SELECT DISTINCT ON (i.invoice_id) i.invoice_id, i.client_id, s.service_id, s.server_id, l.cloud_user_id,
       CASE lower(trim(s.status)) WHEN 'active' THEN 'Active' WHEN 'suspended' THEN 'Suspended'
            WHEN 'terminated' THEN 'Terminated' WHEN 'pending' THEN 'Pending'
            WHEN 'cancelled' THEN 'Cancelled' WHEN 'fraud' THEN 'Fraud' END AS service_status,
       i.subtotal, i.total
FROM invoices i
JOIN invoice_items it ON it.invoice_id = i.invoice_id AND it.item_type = 'cloud'
JOIN services s ON s.service_id = it.rel_id AND s.client_id = i.client_id
JOIN products p ON p.product_id = s.product_id AND p.module = 'cloud'
JOIN links l ON l.service_id = s.service_id AND l.client_id = i.client_id AND l.server_id = s.server_id
WHERE lower(trim(i.status)) = 'paid'
  AND i.date_paid >= TIMESTAMPTZ '2024-02-01 00:00:00+00' AND i.date_paid < TIMESTAMPTZ '2024-03-01 12:00:00+00'
ORDER BY i.invoice_id, s.service_id, l.link_id
"""

PAYMENT_SETTLEMENTS_SQL = """
WITH m AS (""" + PAID_INVOICE_MATCHES_SQL + """),
c AS (SELECT item_id AS invoice_id, arg_min(data, cache_id) AS data
      FROM module_cache WHERE type = 'invoiceData' GROUP BY item_id),
j AS (SELECT m.invoice_id, m.server_id, m.cloud_user_id, c.invoice_id IS NOT NULL AS has_row,
             TRY_CAST(trim(c.data) AS DECIMAL(20,12)) AS amount
      FROM m LEFT JOIN c USING (invoice_id))
SELECT invoice_id, server_id, cloud_user_id,
       CASE WHEN coalesce(amount <> 0, false) THEN amount END AS amount,
       CASE WHEN coalesce(amount <> 0, false) THEN 'payment' ELSE 'error' END AS status,
       CASE WHEN coalesce(amount <> 0, false) THEN NULL WHEN has_row THEN 'zero' ELSE 'missing' END AS reason
FROM j
"""

DAILY_COLLECTIONS_SQL = """
WITH s1 AS (""" + SERVICES_TO_SUSPEND_SQL + """),
svc AS (SELECT s.* REPLACE (CASE WHEN s1.service_id IS NOT NULL THEN 'Suspended' ELSE s.status END AS status)
        FROM services s LEFT JOIN s1 USING (service_id)),
s2 AS (""" + SERVICES_TO_TERMINATE_SQL.replace("JOIN services s ", "JOIN svc s ") + """),
s3 AS (SELECT * FROM (""" + EXPIRED_TRIALS_SQL + """) WHERE service_id NOT IN (SELECT service_id FROM s2))
SELECT 1 AS step, service_id, client_id, action FROM s1
UNION ALL SELECT 2, service_id, client_id, action FROM s2
UNION ALL SELECT 3, service_id, client_id, action FROM s3
"""

SERVICES_TO_UNSUSPEND_SQL = """
WITH m AS (""" + PAID_INVOICE_MATCHES_SQL + """),
blocked AS (SELECT it.rel_id FROM invoice_items it JOIN invoices i ON i.invoice_id = it.invoice_id
            WHERE lower(trim(i.status)) = 'unpaid')
SELECT DISTINCT ON (service_id) service_id, client_id, server_id, cloud_user_id, invoice_id AS paid_invoice_id,
       'unsuspend' AS action
FROM m WHERE service_status = 'Suspended' AND service_id NOT IN (SELECT rel_id FROM blocked WHERE rel_id IS NOT NULL)
ORDER BY service_id, invoice_id
"""

SERVICES_AFTER_COLLECTIONS_SQL = """
WITH c AS (""" + DAILY_COLLECTIONS_SQL + """),
l AS (SELECT service_id, max(step) AS last_step, arg_max(action, step) AS action FROM c GROUP BY service_id),
s AS (SELECT service_id, CASE lower(trim(status)) WHEN 'active' THEN 'Active' WHEN 'suspended' THEN 'Suspended'
            WHEN 'terminated' THEN 'Terminated' WHEN 'pending' THEN 'Pending'
            WHEN 'cancelled' THEN 'Cancelled' WHEN 'fraud' THEN 'Fraud' END AS old_status FROM services)
SELECT service_id, old_status, CASE WHEN action = 'suspend' THEN 'Suspended' ELSE 'Terminated' END AS new_status,
       last_step
FROM l JOIN s USING (service_id)
WHERE old_status IS DISTINCT FROM (CASE WHEN action = 'suspend' THEN 'Suspended' ELSE 'Terminated' END)
"""

PAYMENT_SETTLEMENT_RUN_SQL = """
WITH m AS (""" + PAID_INVOICE_MATCHES_SQL + """),
u AS (""" + SERVICES_TO_UNSUSPEND_SQL + """),
p AS (""" + PAYMENT_SETTLEMENTS_SQL + """)
SELECT 'unsuspend' AS kind, paid_invoice_id AS invoice_id, service_id, server_id, cloud_user_id,
       NULL::DECIMAL(20,12) AS amount, NULL AS reason FROM u
UNION ALL
SELECT CASE WHEN p.status = 'payment' THEN 'payment' ELSE 'payment_error' END, p.invoice_id, m.service_id,
       p.server_id, p.cloud_user_id, p.amount, p.reason
FROM p JOIN m USING (invoice_id)
"""


def _run_summary_sql():
    from meterbill.operators.accounts import UNBILLABLE_ACCOUNTS_SQL
    from meterbill.operators.invoices import INVOICE_DRAFTS_SQL

    kinds = ", ".join(f"('{k}')" for k in RUN_KINDS)
    return """
WITH k AS (SELECT * FROM (VALUES """ + kinds + """) v(kind)),
r AS (SELECT action AS kind FROM (""" + DAILY_COLLECTIONS_SQL + """)
      UNION ALL SELECT 'invoice' FROM (""" + INVOICE_DRAFTS_SQL + """)
      UNION ALL SELECT 'invoice_error' FROM (""" + UNBILLABLE_ACCOUNTS_SQL + """)
      UNION ALL SELECT CASE WHEN status = 'payment' THEN 'payment' ELSE 'payment_error' END
                FROM (""" + PAYMENT_SETTLEMENTS_SQL + """))
SELECT k.kind, count(r.kind) AS count FROM k LEFT JOIN r USING (kind) GROUP BY k.kind
"""


# Reference SQL (DuckDB) for the counts of the standard runs.
RUN_SUMMARY_SQL = _run_summary_sql()
