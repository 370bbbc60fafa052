"""Which usage is still missing, as the fewest requests that fetch it."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterbill.functions.periods import utc_lit

ENTITY = ["server_id", "entity_id"]


def missing_spans(entities: DataFrame, received: DataFrame, start: datetime, end: datetime, step: timedelta) -> DataFrame:
    """Unbroken runs of slices in [start, end) for which nothing was received.

    ``entities`` has (server_id, entity_id), ``received`` also the period_start
    of each slice.  Slices are ``step`` long.  The runs are the spaces between
    received slices, so no missing slice is ever listed by itself.  Repeated
    rows change nothing; entities that were not asked about are left out.
    """
    seconds, slices = int(step.total_seconds()), (end - start) // step
    asked, origin = entities.select(*ENTITY).distinct(), F.unix_seconds(utc_lit(start))
    offset = F.unix_seconds("period_start") - origin
    there = received.where((offset % seconds == 0) & (offset >= 0) & (offset < slices * seconds)).select(
        *ENTITY, F.floor(offset / seconds).alias("slice")).join(asked, ENTITY, "left_semi")
    marks = there.unionByName(asked.withColumn("slice", F.lit(-1).cast("bigint")))
    following = F.lead("slice", 1, slices).over(Window.partitionBy(*ENTITY).orderBy("slice"))
    spans = marks.withColumn("next", following).where("next - slice > 1")
    return spans.select(
        *ENTITY, F.timestamp_seconds(origin + (F.col("slice") + 1) * seconds).alias("from_time"),
        F.timestamp_seconds(origin + F.col("next") * seconds).alias("until_time"),
        (F.col("next") - F.col("slice") - 1).cast("bigint").alias("slices"))


def _refetch_sql():
    from meterbill.operators.accounts import BILLABLE_ACCOUNTS_SQL
    from meterbill.sources.responses import SUCCESSFUL_RESPONSES_SQL, USER_STAT_SAMPLES_SQL

    return """
WITH ok AS (""" + SUCCESSFUL_RESPONSES_SQL + """),
asked AS (
  SELECT DISTINCT 'user_stat' AS kind, server_id, cloud_user_id AS entity_id, slice_start, slice_start + INTERVAL 1 HOUR AS slice_end
  FROM (""" + BILLABLE_ACCOUNTS_SQL + """),
       range(TIMESTAMPTZ '2024-01-01 00:10:00+00', TIMESTAMPTZ '2024-03-01 00:10:00+00', INTERVAL 1 HOUR) t(slice_start)
  WHERE org_type = 1
  UNION ALL
  SELECT DISTINCT 'vdc_stat', server_id, object_id, slice_start, slice_start + INTERVAL 1 DAY
  FROM cloud_objects, range(TIMESTAMPTZ '2024-01-01 00:30:00+00', TIMESTAMPTZ '2024-03-01 00:30:00+00', INTERVAL 1 DAY) t(slice_start)
  WHERE kind = 'vdc'),
got AS (
  SELECT 'user_stat' AS kind, server_id, cloud_user_id AS entity_id, period_start AS slice_start FROM (""" + USER_STAT_SAMPLES_SQL + """)
  UNION SELECT kind, server_id, entity_id, period_start FROM ok
  WHERE kind = 'vdc_stat' AND json_valid(body) AND json_type(body) = 'ARRAY'),
missing AS (SELECT * FROM asked ANTI JOIN got USING (kind, server_id, entity_id, slice_start)),
runs AS (SELECT *, slice_start - row_number() OVER (PARTITION BY kind, server_id, entity_id ORDER BY slice_start)
                   * CASE kind WHEN 'user_stat' THEN INTERVAL 1 HOUR ELSE INTERVAL 24 HOUR END AS run FROM missing)
SELECT kind, server_id, entity_id, min(slice_start) AS from_time, max(slice_end) AS until_time, count(*) AS slices
FROM runs GROUP BY kind, server_id, entity_id, run
"""


# Reference SQL (DuckDB) for January and February 2024: every slice is listed, then missing neighbours are merged.
REFETCH_PLAN_SQL = _refetch_sql()
