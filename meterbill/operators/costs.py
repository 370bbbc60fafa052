"""Period costs: user samples of a billing period, VDC scans, monthly bills,
the choice between them per account, and currency conversion."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbill.functions.columns import CONVERTED, COST, COST_SUM
from meterbill.functions.periods import Period, daily_slice_starts, utc_lit
from meterbill.operators.accounts import is_single, user_groups
from meterbill.operators.conform import distinct_objects, objects_of


def period_usage_samples(samples: DataFrame, period: Period) -> DataFrame:
    """User samples with from_utc <= stat_time < till_utc, bounds attached."""
    lo, hi = utc_lit(period.from_utc), utc_lit(period.till_utc)
    return samples.where((F.col("stat_time") >= lo) & (F.col("stat_time") < hi)).select(
        "request_id", "server_id", "cloud_user_id", "stat_time", "effective_cost",
        lo.alias("from_utc"), hi.alias("till_utc"),
    )


def user_period_costs(entries: DataFrame, period: Period) -> DataFrame:
    """Per user of the period: one row per metric (sum, first position) and
    one 'effective_total' row.

    ``entries`` (``costs`` of ``responses.user_stats``) carries every metric and
    the effective cost of each sample from one parse, so the whole result is
    one filtered scan and one partially aggregated shuffle.
    """
    lo, hi = utc_lit(period.from_utc), utc_lit(period.till_utc)
    in_period = (F.col("stat_time") >= lo) & (F.col("stat_time") < hi)
    return entries.where(in_period).groupBy("server_id", "cloud_user_id", "metric").agg(
        F.sum("amount").cast(COST_SUM).alias("amount"), F.min("pos").alias("first_pos")
    )


def vdcs(cloud_objects: DataFrame) -> DataFrame:
    """Listed VDCs, each once, with their organization."""
    return objects_of(distinct_objects(cloud_objects), "vdc").select(
        "server_id", F.col("object_id").alias("vdc_id"), F.col("parent_id").alias("org_id"), "label"
    )


def org_vdc_costs(vdc_rows: DataFrame, cloud_objects: DataFrame, since: str, till: str, tz: str = "UTC") -> DataFrame:
    """VDC cost per VDC and per organization over the daily slices of an
    explicit period; idle VDCs count 0, samples of unlisted VDCs are ignored.

    The slice starts are literals, so the filter reaches the scan; one
    rollup produces both levels in a single aggregation.
    """
    starts = daily_slice_starts(since, till, tz)
    per_vdc = (
        vdc_rows.where(F.col("period_start").isin(*map(utc_lit, starts)) if starts else F.lit(False))
        .groupBy("server_id", "vdc_id")
        .agg(F.sum("cost").alias("cost"))
    )
    v = vdcs(cloud_objects).join(per_vdc, ["server_id", "vdc_id"], "left")
    v = v.select("server_id", "org_id", "vdc_id", F.coalesce("cost", F.lit(0)).alias("cost"))
    r = v.rollup("server_id", "org_id", "vdc_id").agg(
        F.sum("cost").cast(COST_SUM).alias("cost"), F.grouping_id().alias("gid")
    )
    return r.where(F.col("gid") <= 1).select("server_id", "org_id", "vdc_id", "cost")


def first_bills(bill_rows: DataFrame, year: int, month: int) -> DataFrame:
    """One bill per (server, group) for a month: lowest request, then position."""
    g = bill_rows.where((F.col("year") == year) & (F.col("month") == month)).groupBy(
        "server_id", "group_id"
    ).agg(F.min(F.struct("request_id", "pos", "cost")).alias("b"))
    return g.select("server_id", "group_id", F.col("b.cost").alias("cost"))


def last_month(as_of: datetime) -> tuple[int, int]:
    y, m = as_of.year, as_of.month - 1
    return (y - 1, 12) if m == 0 else (y, m)


def org_monthly_costs(accounts: DataFrame, cloud_objects: DataFrame, bill_rows: DataFrame, as_of: datetime) -> DataFrame:
    """Last month's provider bill of each multi-organization account's group."""
    year, month = last_month(as_of)
    groups = user_groups(distinct_objects(cloud_objects))
    a = accounts.where(~is_single()).join(groups, ["server_id", "cloud_user_id"])
    b = a.join(first_bills(bill_rows, year, month), ["server_id", "group_id"])
    return b.select("link_id", "service_id", "server_id", "group_id", F.col("cost").cast(COST).alias("total_cost"))


def account_costs(
    accounts: DataFrame,
    user_costs: DataFrame,
    *,
    monthly: DataFrame | None = None,
    organizations: DataFrame | None = None,
    org_costs: DataFrame | None = None,
) -> DataFrame:
    """Each account's unconverted period cost from its source.

    Single-organization accounts take their user total ('user').  The others
    take the monthly bill ('monthly_bill') when ``monthly`` is given, else
    their organization's VDC total ('vdc'); every service linked to an
    organization carries the full cost.  Accounts without data drop out.
    """
    base = accounts.select("link_id", "service_id", "client_id", "server_id", "cloud_user_id", "org_type")
    totals = user_costs.where(F.col("metric") == "effective_total").select(
        "server_id", "cloud_user_id", F.col("amount").alias("cost")
    )
    single = base.where(is_single()).join(totals, ["server_id", "cloud_user_id"]).select(
        "link_id", "service_id", "client_id", F.lit("user").alias("source"), "cost"
    )
    if monthly is not None:
        multi = monthly.select("link_id", F.col("total_cost").alias("cost")).join(
            base.where(~is_single()), "link_id"
        ).select("link_id", "service_id", "client_id", F.lit("monthly_bill").alias("source"), "cost")
    else:
        org_tot = org_costs.where(F.col("vdc_id").isNull()).select("server_id", "org_id", "cost")
        multi = organizations.select("link_id", "server_id", "org_id").join(
            org_tot, ["server_id", "org_id"]
        ).join(base.drop("server_id"), "link_id").select(
            "link_id", "service_id", "client_id", F.lit("vdc").alias("source"), "cost"
        )
    return single.unionByName(multi).select(
        "link_id", "service_id", "client_id", "source", F.col("cost").cast(COST_SUM).alias("cost")
    )


def converted_costs(
    costs: DataFrame,
    accounts: DataFrame,
    user_costs: DataFrame,
    organizations: DataFrame | None = None,
    org_costs: DataFrame | None = None,
) -> DataFrame:
    """Period metrics per account in the client's currency.

    'user' accounts list their user's metrics except the effective total and
    user_resources_cost; bill-costed accounts give total_cost and vdcs; VDC-
    costed accounts give total_cost and one 'vdcs<id>' per VDC.
    """
    acc = accounts.where(F.col("rate").isNotNull()).select("link_id", "server_id", "cloud_user_id", "rate")
    c = costs.join(acc, "link_id")
    user_m = user_costs.where(~F.col("metric").isin("effective_total", "user_resources_cost")).select(
        "server_id", "cloud_user_id", "metric", F.col("first_pos").alias("pos"), "amount"
    )
    users = c.where(F.col("source") == "user").join(user_m, ["server_id", "cloud_user_id"]).select(
        "link_id", "metric", "pos", "amount", "rate"
    )
    bills = c.where(F.col("source") == "monthly_bill").select(
        "link_id", "rate",
        F.explode(F.array(
            F.struct(F.lit("total_cost").alias("metric"), F.lit(0).alias("pos"), F.col("cost").alias("amount")),
            F.struct(F.lit("vdcs").alias("metric"), F.lit(1).alias("pos"), F.col("cost").alias("amount")),
        )).alias("m"),
    ).select("link_id", "m.metric", "m.pos", "m.amount", "rate")
    parts = [users, bills]
    if organizations is not None and org_costs is not None:
        vdc_acc = c.where(F.col("source") == "vdc").select("link_id", "rate", "cost").join(
            organizations.select("link_id", "server_id", "org_id"), "link_id"
        )
        tot = vdc_acc.select("link_id", F.lit("total_cost").alias("metric"), F.lit(0).alias("pos"),
                             F.col("cost").alias("amount"), "rate")
        per_vdc = org_costs.where(F.col("vdc_id").isNotNull()).withColumn(
            "pos", F.row_number().over(Window.partitionBy("server_id", "org_id").orderBy("vdc_id"))
        )
        vdc_lines = vdc_acc.drop("cost").join(per_vdc, ["server_id", "org_id"]).select(
            "link_id", F.concat(F.lit("vdcs"), F.col("vdc_id").cast("string")).alias("metric"),
            "pos", F.col("cost").alias("amount"), "rate",
        )
        parts += [tot, vdc_lines]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "link_id", "metric", F.col("pos").cast("int").alias("pos"),
        F.col("amount").cast(COST_SUM).alias("amount"),
        (F.col("amount").cast(COST_SUM) * F.col("rate")).cast(CONVERTED).alias("converted"),
    )


def _org_vdc_costs_sql():
    from meterbill.sources.responses import VDC_COST_SAMPLES_SQL

    return """
WITH v AS (""" + VDC_COST_SAMPLES_SQL + """),
vdc AS (SELECT DISTINCT server_id, object_id AS vdc_id, parent_id AS org_id FROM cloud_objects WHERE kind = 'vdc'),
per AS (SELECT vdc.server_id, vdc.org_id, vdc.vdc_id, coalesce(sum(v.cost), 0) AS cost
        FROM vdc LEFT JOIN v ON v.server_id = vdc.server_id AND v.vdc_id = vdc.vdc_id
             AND v.period_start >= TIMESTAMPTZ '2024-01-08 00:30:00+00' AND v.period_start < TIMESTAMPTZ '2024-01-22 00:30:00+00'
             AND minute(v.period_start) = 30 AND hour(v.period_start) = 0
        GROUP BY ALL)
SELECT server_id, org_id, vdc_id, cost::DECIMAL(26,12) AS cost FROM per
UNION ALL
SELECT server_id, org_id, NULL, sum(cost)::DECIMAL(26,12) FROM per GROUP BY server_id, org_id
"""


# Reference SQL (DuckDB) for the VDC scan of 2024-01-08 to 2024-01-22 (UTC).
ORG_VDC_COSTS_SQL = _org_vdc_costs_sql()


def _period_sql():
    from meterbill.sources.responses import USER_STAT_METRICS_SQL, USER_STAT_SAMPLES_SQL

    samples = """
SELECT request_id, server_id, cloud_user_id, stat_time, effective_cost,
       TIMESTAMPTZ '2024-01-01 00:30:00+00' AS from_utc, TIMESTAMPTZ '2024-02-01 00:30:00+00' AS till_utc
FROM (""" + USER_STAT_SAMPLES_SQL + """)
WHERE stat_time >= TIMESTAMPTZ '2024-01-01 00:30:00+00' AND stat_time < TIMESTAMPTZ '2024-02-01 00:30:00+00'
"""
    user_costs = """
WITH p AS (""" + samples + """),
m AS (""" + USER_STAT_METRICS_SQL + """)
SELECT p.server_id, p.cloud_user_id, m.metric, sum(m.amount)::DECIMAL(26,12) AS amount, min(m.pos) AS first_pos
FROM p JOIN m USING (request_id) GROUP BY ALL
UNION ALL
SELECT server_id, cloud_user_id, 'effective_total', sum(effective_cost)::DECIMAL(26,12), NULL::INT FROM p GROUP BY ALL
"""
    return samples, user_costs


# Reference SQL (DuckDB) for the default period [2024-01-01 00:30, 2024-02-01 00:30) UTC.
PERIOD_USAGE_SAMPLES_SQL, USER_PERIOD_COSTS_SQL = _period_sql()
