"""Usage charged to whoever owned a VDC at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbill.functions.columns import COST_SUM

VDC = ["server_id", "vdc_id"]


def holdings(listings: DataFrame) -> DataFrame:
    """The times during which each organization held a VDC.

    ``listings``: server_id, vdc_id, org_id and listed_at, one per VDC and time.
    An organization holds a VDC from the listing that names it until the next
    one that names another.  The first also holds it before (owned_from is
    null), the last ever after (owned_until is null).
    """
    in_time = Window.partitionBy(*VDC).orderBy("listed_at")
    seen = listings.withColumn("nth", F.row_number().over(in_time)).withColumn("before", F.lag("org_id").over(in_time))
    changed = seen.where((F.col("nth") == 1) | ~F.col("org_id").eqNullSafe(F.col("before")))
    return changed.select(*VDC, "org_id", F.when(F.col("nth") > 1, F.col("listed_at")).alias("owned_from"),
                          F.lead("listed_at").over(in_time).alias("owned_until"))


def costs_by_owner(held: DataFrame, vdc_rows: DataFrame) -> DataFrame:
    """``held`` with the cost of the samples inside each holding, 0 without any.

    ``vdc_rows``: server_id, vdc_id, stat_time and cost; samples without a time
    count nowhere.
    """
    samples = vdc_rows.where("stat_time is not null").select(*VDC, "stat_time", "cost")
    inside = (F.col("owned_from").isNull() | (F.col("stat_time") >= F.col("owned_from"))) & (
        F.col("owned_until").isNull() | (F.col("stat_time") < F.col("owned_until")))
    found = held.join(samples, VDC).where(inside).groupBy(*VDC, "owned_from").agg(F.sum("cost").alias("cost"))
    h, f = held.alias("h"), found.alias("f")
    same = (F.col("h.server_id") == F.col("f.server_id")) & (F.col("h.vdc_id") == F.col("f.vdc_id")) & F.col(
        "h.owned_from").eqNullSafe(F.col("f.owned_from"))
    return h.join(f, same, "left").select("h.*", F.coalesce("f.cost", F.lit(0)).cast(COST_SUM).alias("cost"))
