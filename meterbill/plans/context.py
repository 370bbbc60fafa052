"""Frames shared by the jobs of one run, derived lazily from the input tables."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill.functions.periods import Period, billing_period, daily_slice_range
from meterbill.operators import accounts as acc
from meterbill.operators import conform, costs
from meterbill.sources import responses
from meterbill.sources.tables import Tables

# Standard run parameters: the monthly invoice run, the daily collections run
# and the hourly prepaid run, all in UTC.
INVOICE_AS_OF = datetime(2024, 2, 1, 1, 0)
COLLECTIONS_AS_OF = datetime(2024, 3, 1, 12, 0)
PREPAID_AS_OF = datetime(2024, 2, 29, 23, 10)
EXPLICIT_SINCE = "2024-01-08 00:00"
EXPLICIT_TILL = "2024-01-22 00:00"
PAID_FROM = datetime(2024, 2, 1, 0, 0)
PAID_UNTIL = datetime(2024, 3, 1, 12, 0)
REPORT_START = datetime(2024, 2, 27, 0, 0)
REPORT_END = datetime(2024, 2, 29, 0, 0)


class Context:
    """Lazily derived frames over one set of input tables."""

    def __init__(self, tables: Tables, ingest: responses.Ingest | None = None):
        self.t = tables
        self.spark = tables.spark
        self.typed = ingest is not None  # responses come from stored typed tables
        if self.typed:
            self.__dict__["ingest"] = ingest

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Context":
        return cls(Tables(spark, path))

    def for_client(self, client_id: int) -> "Context":
        """This context with the accounts of one client only, so that a run bills nobody else."""
        return Context(self.t.replace(links=self.t.links.where(F.col("client_id") == client_id)),
                       self.ingest if self.typed else None)

    # --- responses -------------------------------------------------------
    def during(self, start: datetime, end: datetime) -> "Context":
        """This context with only the responses to requests about [start, end].

        Typed tables stay whole: their readers filter on the usage's own time.
        """
        if self.typed:
            return self
        return Context(self.t.replace(api_responses=responses.requested_between(self.t.api_responses, start, end)))

    @cached_property
    def ingest(self) -> responses.Ingest:
        return responses.ingest(self.t.api_responses)

    @property
    def users(self) -> responses.UserStats:
        return self.ingest.users

    @property
    def samples(self) -> DataFrame:
        return self.users.samples

    @property
    def vdc_rows(self) -> DataFrame:
        return self.ingest.vdcs.rows

    @property
    def bill_rows(self) -> DataFrame:
        return self.ingest.bills.rows

    # --- dimensions ------------------------------------------------------
    @cached_property
    def accounts(self) -> DataFrame:
        t = self.t
        return acc.billable_accounts(t.links, t.services, t.products, t.host_clients, t.currencies)

    @cached_property
    def organizations(self) -> DataFrame:
        return acc.account_organizations(self.accounts, self.t.cloud_objects)

    @cached_property
    def objects(self) -> DataFrame:
        return conform.distinct_objects(self.t.cloud_objects)

    # --- costs -----------------------------------------------------------
    def period(self, as_of: datetime = INVOICE_AS_OF, tz: str = "UTC",
               since: str | None = None, till: str | None = None) -> Period:
        return billing_period(as_of, tz, since, till)

    def user_costs(self, period: Period) -> DataFrame:
        return costs.user_period_costs(self.during(period.from_utc, period.till_utc).users.costs, period)

    def org_costs(self, since: str, till: str, tz: str = "UTC") -> DataFrame:
        days = daily_slice_range(since, till, tz)
        rows = (self.during(*days) if days else self).vdc_rows
        return costs.org_vdc_costs(rows, self.t.cloud_objects, since, till, tz)

    def monthly(self, as_of: datetime = INVOICE_AS_OF) -> DataFrame:
        year, month = costs.last_month(as_of)
        first = datetime(year, month, 1)
        return costs.org_monthly_costs(self.accounts, self.t.cloud_objects,
                                       self.during(first, first + timedelta(days=27)).bill_rows, as_of)
