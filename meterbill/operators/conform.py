"""Typing of the host application's tables: named policy slots, canonical
statuses, real dates and booleans in place of flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbill.functions.columns import (
    canonical_status, empty_to_null, host_date, int_text, long_text, truthy,
)

MODULE = "cloud"


def billing_type(c) -> F.Column:
    """'postpaid'/'prepaid', also from the form's positions '1'/'2'."""
    t = F.lower(F.trim(c))
    return (
        F.when(t.isin("postpaid", "1"), F.lit("postpaid"))
        .when(t.isin("prepaid", "2"), F.lit("prepaid"))
    )


def conformed_products(products: DataFrame) -> DataFrame:
    """This module's products with the numbered option slots as named columns."""
    org_type = int_text("option7")
    return products.where(F.col("module") == MODULE).select(
        "product_id", "name",
        long_text("option1").alias("server_id"),
        billing_type(F.col("option2")).alias("billing_type"),
        int_text("option3").alias("suspend_days"),
        int_text("option4").alias("trial_days"),
        int_text("option5").alias("due_days"),
        int_text("option6").alias("terminate_days"),
        org_type.alias("org_type"),
        F.coalesce(org_type == 1, F.lit(False)).alias("is_single"),
        F.coalesce(F.col("tax") == 1, F.lit(False)).alias("taxable"),
    )


def conformed_services(services: DataFrame) -> DataFrame:
    """Host services with canonical status, real dates and a trimmed org name."""
    return services.select(
        "service_id", "client_id", "product_id", "server_id",
        canonical_status("status").alias("status"),
        "payment_method", "reg_date",
        host_date("next_due_date").alias("next_due_date"),
        F.coalesce(F.col("override_suspend") == 1, F.lit(False)).alias("override_suspend"),
        host_date("override_until").alias("override_until"),
        empty_to_null("org_name").alias("org_name"),
    )


def client_country(c="country") -> F.Column:
    return F.upper(F.trim(F.col(c)))


def conformed_clients(host_clients: DataFrame, currencies: DataFrame) -> DataFrame:
    """Host clients with typed tax exemption, normalised place and currency."""
    cur = currencies.select("currency_id", "rate", "prefix", "suffix")
    return host_clients.join((cur), "currency_id", "left").select(
        "client_id",
        client_country().alias("country"),
        empty_to_null("state").alias("state"),
        truthy("tax_exempt").alias("tax_exempt"),
        "currency_id", "rate", "prefix", "suffix", "credit", "email", "language",
    )


def server_endpoints(servers: DataFrame, group_id: int | None = None) -> DataFrame:
    """This module's servers: scheme, preferred address, URL and API version.

    With ``group_id`` only the enabled members of that server group remain.
    """
    s = servers.where(F.col("module") == MODULE)
    if group_id is not None:
        s = s.where(F.array_contains("group_ids", F.lit(group_id)) & ~truthy("disabled"))
    address = F.coalesce(empty_to_null("ip"), F.when(F.col("hostname") != "", F.col("hostname")))
    scheme = F.when(truthy("secure"), F.lit("https")).otherwise(F.lit("http"))
    return s.select(
        "server_id", "name",
        scheme.alias("scheme"),
        address.alias("address"),
        F.when(address.isNotNull(), F.concat(scheme, F.lit("://"), address)).alias("url"),
        address.isNotNull().alias("has_address"),
        F.trim("api_version").try_cast("decimal(4,2)").alias("api_version"),
        F.coalesce(F.col("disabled") == 1, F.lit(False)).alias("disabled"),
    )


def distinct_objects(cloud_objects: DataFrame) -> DataFrame:
    """Provider objects with repeated listings of one (server, kind, id) once."""
    g = cloud_objects.groupBy("server_id", "kind", "object_id").agg(
        F.min(F.struct("parent_id", "label", "pos")).alias("o")
    )
    return g.select(
        "server_id", "kind", "object_id",
        F.col("o.parent_id").alias("parent_id"), F.col("o.label").alias("label"),
        F.col("o.pos").alias("pos"),
    )


def objects_of(objects: DataFrame, kind: str) -> DataFrame:
    return objects.where(F.col("kind") == kind).drop("kind")


# Reference SQL (DuckDB, tables as views under their names) for the typed
# dimension tables above; the tests compare the operators with it.
CONFORMED_PRODUCTS_SQL = """
SELECT product_id, name,
       TRY_CAST(trim(option1) AS BIGINT) AS server_id,
       CASE WHEN lower(trim(option2)) IN ('postpaid', '1') THEN 'postpaid'
            WHEN lower(trim(option2)) IN ('prepaid', '2') THEN 'prepaid' END AS billing_type,
       TRY_CAST(trim(option3) AS INT) AS suspend_days,
       TRY_CAST(trim(option4) AS INT) AS trial_days,
       TRY_CAST(trim(option5) AS INT) AS due_days,
       TRY_CAST(trim(option6) AS INT) AS terminate_days,
       TRY_CAST(trim(option7) AS INT) AS org_type,
       coalesce(TRY_CAST(trim(option7) AS INT) = 1, false) AS is_single,
       coalesce(tax = 1, false) AS taxable
FROM products WHERE module = 'cloud'
"""

CONFORMED_SERVICES_SQL = """
SELECT service_id, client_id, product_id, server_id,
       CASE lower(trim(status)) WHEN 'active' THEN 'Active' WHEN 'suspended' THEN 'Suspended'
            WHEN 'terminated' THEN 'Terminated' WHEN 'pending' THEN 'Pending'
            WHEN 'cancelled' THEN 'Cancelled' WHEN 'fraud' THEN 'Fraud' END AS status,
       payment_method, reg_date,
       CASE WHEN regexp_full_match(trim(next_due_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND trim(next_due_date) <> '0000-00-00' THEN TRY_CAST(trim(next_due_date) AS DATE) END AS next_due_date,
       coalesce(override_suspend = 1, false) AS override_suspend,
       CASE WHEN regexp_full_match(trim(override_until), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND trim(override_until) <> '0000-00-00' THEN TRY_CAST(trim(override_until) AS DATE) END AS override_until,
       NULLIF(trim(org_name), '') AS org_name
FROM services
"""

CONFORMED_CLIENTS_SQL = """
SELECT c.client_id, upper(trim(c.country)) AS country, NULLIF(trim(c.state), '') AS state,
       coalesce(trim(c.tax_exempt) <> '' AND trim(c.tax_exempt) <> '0', false) AS tax_exempt,
       c.currency_id, cu.rate, cu.prefix, cu.suffix, c.credit, c.email, c.language
FROM host_clients c LEFT JOIN currencies cu ON cu.currency_id = c.currency_id
"""

SERVER_ENDPOINTS_SQL = """
WITH s AS (
  SELECT *, CASE WHEN coalesce(trim(secure) <> '' AND trim(secure) <> '0', false) THEN 'https' ELSE 'http' END AS scheme,
         coalesce(NULLIF(trim(ip), ''), NULLIF(hostname, '')) AS address
  FROM servers WHERE module = 'cloud')
SELECT server_id, name, scheme, address,
       CASE WHEN address IS NOT NULL THEN scheme || '://' || address END AS url,
       address IS NOT NULL AS has_address,
       TRY_CAST(trim(api_version) AS DECIMAL(4,2)) AS api_version,
       coalesce(disabled = 1, false) AS disabled
FROM s
"""
