"""Declared schemas of the input tables and a lazy, typed reader.

Schemas are declared, never inferred, so a scan reads exactly the columns a
plan asks for and a drifted file fails loudly instead of changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "servers": (
        "server_id BIGINT, name STRING, module STRING, secure STRING, ip STRING, "
        "hostname STRING, disabled INT, api_version STRING, group_ids ARRAY<BIGINT>"
    ),
    "currencies": (
        "currency_id BIGINT, code STRING, prefix STRING, suffix STRING, "
        "rate DECIMAL(10,5), is_default BOOLEAN"
    ),
    "products": (
        "product_id BIGINT, name STRING, module STRING, tax INT, option1 STRING, "
        "option2 STRING, option3 STRING, option4 STRING, option5 STRING, "
        "option6 STRING, option7 STRING, option24 STRING"
    ),
    "tax_rules": (
        "tax_id BIGINT, level INT, name STRING, country STRING, state STRING, rate DECIMAL(6,3)"
    ),
    "host_clients": (
        "client_id BIGINT, first_name STRING, last_name STRING, company_name STRING, "
        "email STRING, country STRING, state STRING, currency_id BIGINT, tax_exempt STRING, "
        "language STRING, credit DECIMAL(18,2), status STRING, created_at TIMESTAMP"
    ),
    "services": (
        "service_id BIGINT, client_id BIGINT, product_id BIGINT, server_id BIGINT, "
        "status STRING, payment_method STRING, domain STRING, billing_cycle STRING, "
        "reg_date DATE, next_due_date STRING, override_suspend INT, override_until STRING, "
        "org_name STRING"
    ),
    "links": (
        "link_id BIGINT, service_id BIGINT, client_id BIGINT, cloud_user_id BIGINT, "
        "server_id BIGINT, billing_type STRING, is_trial BOOLEAN"
    ),
    "invoices": (
        "invoice_id BIGINT, client_id BIGINT, invoice_num STRING, date DATE, due_date DATE, "
        "date_paid TIMESTAMP, status STRING, subtotal DECIMAL(18,2), tax DECIMAL(18,2), "
        "total DECIMAL(18,2), payment_method STRING"
    ),
    "invoice_items": (
        "item_id BIGINT, invoice_id BIGINT, client_id BIGINT, item_type STRING, rel_id BIGINT, "
        "description STRING, amount DECIMAL(18,2), taxed INT, due_date DATE"
    ),
    "module_cache": "cache_id BIGINT, item_id BIGINT, type STRING, data STRING",
    "cloud_objects": (
        "server_id BIGINT, kind STRING, object_id BIGINT, parent_id BIGINT, label STRING, "
        "pos INT, listed_at TIMESTAMP"
    ),
    "api_responses": (
        "response_id BIGINT, request_id BIGINT, server_id BIGINT, client_id BIGINT, kind STRING, "
        "entity_id BIGINT, period_start TIMESTAMP, period_end TIMESTAMP, attempt INT, "
        "http_code INT, fetched_at TIMESTAMP, body STRING"
    ),
}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table from ``{base}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazily opened input tables of one data folder.

    Attribute access (``t.services``) returns the typed DataFrame; nothing is
    read until a plan that uses it runs.  ``overrides`` replaces a table, which
    is how tests and incremental jobs feed their own rows.
    """

    def __init__(self, spark: SparkSession, base: str | None, **overrides: DataFrame):
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = dict(overrides)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            if self.base is None:
                raise AttributeError(f"table {name} was not given")
            frames[name] = read_table(self.spark, self.base, name)
        return frames[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy of this bundle with some tables replaced."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.base, **merged)
