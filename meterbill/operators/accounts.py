"""Billable accounts: links joined to live services, products, clients and
currencies; organization resolution; invoice terms and refusals."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbill.functions.columns import canonical_status, empty_to_null, int_text, long_text, status_is, truthy
from meterbill.operators.conform import MODULE, client_country, distinct_objects, objects_of


def billable_accounts(
    links: DataFrame,
    services: DataFrame,
    products: DataFrame,
    host_clients: DataFrame,
    currencies: DataFrame,
) -> DataFrame:
    """Every module link whose service is Active or Suspended, as the billing
    runs see it.

    Links and services join on (service, client, server).  Join strategies
    are left to the optimizer: small sides are broadcast only when their
    measured size is under the broadcast threshold, otherwise they shuffle.
    """
    svc = services.where(status_is("status", "Active", "Suspended")).select(
        "service_id", "client_id", "server_id", "product_id",
        canonical_status("status").alias("status"), "payment_method",
    )
    prod = products.where(F.col("module") == MODULE).select(
        F.col("product_id").alias("p_product_id"),
        F.col("name").alias("product_name"),
        long_text("option1").alias("product_server_id"),
        int_text("option7").alias("org_type"),
        int_text("option5").alias("due_days"),
        (F.col("tax") == 1).alias("taxable"),
    )
    cli = host_clients.select(
        F.col("client_id").alias("c_client_id"), "currency_id",
        truthy("tax_exempt").alias("tax_exempt"),
        client_country().alias("country"),
        empty_to_null("state").alias("state"),
    )
    cur = currencies.select(F.col("currency_id").alias("cur_id"), "rate")
    a = links.join(svc, ["service_id", "client_id", "server_id"], "inner")
    a = a.join((prod), F.col("product_id") == F.col("p_product_id"), "left")
    a = a.drop("product_id").withColumnRenamed("p_product_id", "product_id")
    a = a.join(cli, a.client_id == cli.c_client_id, "left")
    a = a.join((cur), F.col("currency_id") == F.col("cur_id"), "left")
    return a.select(
        "link_id", "service_id", "client_id", "cloud_user_id", "server_id", "billing_type",
        "status", "payment_method", "product_id", "product_name", "product_server_id",
        "org_type", "due_days", "taxable", "tax_exempt", "country", "state", "rate",
    )


def is_single(accounts_org_type="org_type") -> F.Column:
    return F.coalesce(F.col(accounts_org_type) == 1, F.lit(False))


def user_groups(objects: DataFrame) -> DataFrame:
    """(server, provider user) → group, for users whose group id is above 0."""
    return objects_of(objects, "user").where(F.col("parent_id") > 0).select(
        "server_id", F.col("object_id").alias("cloud_user_id"), F.col("parent_id").alias("group_id")
    )


def group_organizations(objects: DataFrame) -> DataFrame:
    """(server, group) → organization; with several, the highest list position
    wins, ties to the highest id."""
    orgs = objects_of(objects, "organization").groupBy(
        "server_id", F.col("parent_id").alias("group_id")
    ).agg(F.max(F.struct("pos", "object_id")).alias("best"))
    return orgs.select("server_id", "group_id", F.col("best.object_id").alias("org_id"))


def account_organizations(accounts: DataFrame, cloud_objects: DataFrame) -> DataFrame:
    """Multi-organization accounts with their provider group and organization."""
    objs = distinct_objects(cloud_objects)
    multi = accounts.where(~is_single())
    return (
        multi.join(user_groups(objs), ["server_id", "cloud_user_id"])
        .join(group_organizations(objs), ["server_id", "group_id"])
        .select("link_id", "service_id", "client_id", "server_id", "cloud_user_id", "group_id", "org_id")
    )


def tax_rate_column(accounts: DataFrame, tax_rules: DataFrame) -> DataFrame:
    """``accounts`` with the level-1 tax rate of their place: a rule for the
    country and state beats one for the country alone, which beats the
    default rule; the lowest tax id breaks ties; 0 when nothing matches.

    Both specific levels are equi-joins on pre-reduced rule tables (one row
    per place); the default rule is a scalar subquery.  Nothing compares
    every account with every rule.
    """
    rules = tax_rules.where(F.col("level") == 1).select(
        "tax_id", "rate", F.upper(F.trim("country")).alias("r_country"), F.lower(F.trim("state")).alias("r_state")
    )
    by_state = rules.where(F.col("r_country").isNotNull() & F.col("r_state").isNotNull()).groupBy(
        "r_country", "r_state").agg(F.min_by("rate", "tax_id").alias("state_rate"))
    by_country = rules.where(F.col("r_country").isNotNull() & F.col("r_state").isNull()).groupBy(
        "r_country").agg(F.min_by("rate", "tax_id").alias("country_rate"))
    default = rules.where(F.col("r_country").isNull() & F.col("r_state").isNull()).agg(
        F.min_by("rate", "tax_id")).scalar()
    a = accounts.withColumn("l_state", F.lower(F.trim("state")))
    a = a.join(by_state, (a.country == by_state.r_country) & (a.l_state == by_state.r_state), "left").drop(
        "r_country", "r_state")
    a = a.join(by_country, a.country == by_country.r_country, "left").drop("r_country")
    rate = F.coalesce(F.col("state_rate"), F.col("country_rate"), default, F.lit(0)).cast("decimal(6,3)")
    return a.withColumn("tax_rate", rate).drop("l_state", "state_rate", "country_rate")


def invoice_terms(accounts: DataFrame, tax_rules: DataFrame, as_of: datetime) -> DataFrame:
    """Invoice date, due date, tax flag and level-1 tax rate per account."""
    invoice_date = F.lit(as_of.date())
    taxed = F.coalesce(F.col("taxable"), F.lit(False)) & ~F.coalesce(F.col("tax_exempt"), F.lit(False))
    a = tax_rate_column(accounts, tax_rules)
    return a.select(
        "link_id", "service_id",
        invoice_date.alias("invoice_date"),
        F.date_add(invoice_date, F.coalesce(F.col("due_days"), F.lit(0))).alias("due_date"),
        taxed.alias("taxed"),
        F.when(taxed, F.col("tax_rate")).alias("tax_rate"),
    )


def unbillable_accounts(accounts: DataFrame) -> DataFrame:
    """Postpaid accounts the invoice run refuses, with the first reason."""
    reason = F.when(F.col("product_id").isNull(), F.lit("no_product")).when(
        F.col("rate").isNull(), F.lit("no_rate")
    )
    return accounts.where(F.col("billing_type") == "postpaid").select(
        "link_id", "service_id", "client_id", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


# Reference SQL (DuckDB) for billable_accounts, account_organizations and
# unbillable_accounts; the tests compare the operators with it.
BILLABLE_ACCOUNTS_SQL = """
SELECT l.link_id, l.service_id, l.client_id, l.cloud_user_id, l.server_id, l.billing_type,
       CASE lower(trim(s.status)) WHEN 'active' THEN 'Active' WHEN 'suspended' THEN 'Suspended' END AS status,
       s.payment_method, p.product_id, p.name AS product_name,
       TRY_CAST(trim(p.option1) AS BIGINT) AS product_server_id,
       TRY_CAST(trim(p.option7) AS INT) AS org_type,
       TRY_CAST(trim(p.option5) AS INT) AS due_days,
       p.tax = 1 AS taxable,
       coalesce(trim(c.tax_exempt) <> '' AND trim(c.tax_exempt) <> '0', false) AS tax_exempt,
       upper(trim(c.country)) AS country, NULLIF(trim(c.state), '') AS state, cu.rate
FROM links l
JOIN services s ON s.service_id = l.service_id AND s.client_id = l.client_id AND s.server_id = l.server_id
LEFT JOIN products p ON p.product_id = s.product_id AND p.module = 'cloud'
LEFT JOIN host_clients c ON c.client_id = l.client_id
LEFT JOIN currencies cu ON cu.currency_id = c.currency_id
WHERE lower(trim(s.status)) IN ('active', 'suspended')
"""

ACCOUNT_ORGANIZATIONS_SQL = """
WITH a AS (""" + BILLABLE_ACCOUNTS_SQL + """),
o AS (SELECT DISTINCT server_id, kind, object_id, parent_id, pos FROM cloud_objects),
u AS (SELECT server_id, object_id AS cloud_user_id, parent_id AS group_id FROM o WHERE kind = 'user'),
g AS (SELECT server_id, parent_id AS group_id, arg_max(object_id, (pos, object_id)) AS org_id
      FROM o WHERE kind = 'organization' GROUP BY ALL)
SELECT a.link_id, a.service_id, a.client_id, a.server_id, a.cloud_user_id, u.group_id, g.org_id
FROM a JOIN u USING (server_id, cloud_user_id) JOIN g USING (server_id, group_id)
WHERE coalesce(a.org_type, 0) <> 1 AND u.group_id > 0
"""

UNBILLABLE_ACCOUNTS_SQL = """
SELECT link_id, service_id, client_id,
       CASE WHEN product_id IS NULL THEN 'no_product' ELSE 'no_rate' END AS reason
FROM (""" + BILLABLE_ACCOUNTS_SQL + """)
WHERE billing_type = 'postpaid' AND (product_id IS NULL OR rate IS NULL)
"""

INVOICE_TERMS_SQL = """
WITH a AS (""" + BILLABLE_ACCOUNTS_SQL + """),
t AS (SELECT *, coalesce(taxable, false) AND NOT coalesce(tax_exempt, false) AS taxed FROM a),
r AS (SELECT tax_id, rate, upper(trim(country)) AS country, lower(trim(state)) AS state FROM tax_rules WHERE level = 1),
m AS (SELECT t.link_id,
             arg_max(r.rate, (CASE WHEN r.state IS NOT NULL THEN 3 WHEN r.country IS NOT NULL THEN 2 ELSE 1 END, -r.tax_id)) AS rate
      FROM t JOIN r ON (r.country IS NULL AND r.state IS NULL)
                    OR (r.country = t.country AND r.state IS NULL)
                    OR (r.country = t.country AND r.state = lower(trim(t.state)))
      WHERE t.taxed GROUP BY t.link_id)
SELECT t.link_id, t.service_id, DATE '2024-02-01' AS invoice_date,
       DATE '2024-02-01' + coalesce(t.due_days, 0) AS due_date, t.taxed,
       CASE WHEN t.taxed THEN coalesce(m.rate, 0) END AS tax_rate
FROM t LEFT JOIN m USING (link_id)
"""

ORG_MONTHLY_COSTS_SQL = """
WITH a AS (""" + BILLABLE_ACCOUNTS_SQL + """),
o AS (SELECT DISTINCT server_id, kind, object_id, parent_id FROM cloud_objects),
u AS (SELECT server_id, object_id AS cloud_user_id, parent_id AS group_id FROM o WHERE kind = 'user' AND parent_id > 0),
ok AS (SELECT DISTINCT ON (request_id) * FROM api_responses WHERE http_code = 200 ORDER BY request_id, attempt, response_id),
b AS (SELECT request_id, server_id, entity_id AS group_id, year(period_start) AS year, (i - 1) AS pos,
             TRY_CAST(json_extract_string(body, '$[' || (i - 1) || '].billing_company_statistics_monthly_stat.month') AS INT) AS month,
             TRY_CAST(json_extract_string(body, '$[' || (i - 1) || '].billing_company_statistics_monthly_stat.cost') AS DECIMAL(20,12)) AS cost
      FROM ok, range(1, CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) ELSE 0 END::BIGINT + 1) t(i)
      WHERE kind = 'monthly_bill'),
f AS (SELECT server_id, group_id, arg_min(cost, (request_id, pos)) AS cost FROM b
      WHERE year = 2024 AND month = 1 GROUP BY ALL)
SELECT a.link_id, a.service_id, a.server_id, u.group_id, f.cost AS total_cost
FROM a JOIN u USING (server_id, cloud_user_id) JOIN f USING (server_id, group_id)
WHERE coalesce(a.org_type, 0) <> 1
"""
