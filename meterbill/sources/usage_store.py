"""A store of typed usage by day that is brought up to date with each delivery.

One row per provider request holds its outcome and, typed, what its kept
response said (see ``responses.typed_requests``).  Rejected bodies are kept as
text, and requests that never succeeded with what is known of their attempts.

Rows lie in one folder per kind and UTC day of the request's period.  A refresh
reads only the days that its delivery touches, writes new folders for those
that change, and ends by listing these folders as the current ones.  One that
stops before leaves the store as it was, and can simply be repeated.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill.functions.periods import utc_lit
from meterbill.sources import responses
from meterbill.sources.sinks import has_run, read_runs, write_run
from meterbill.sources.tables import SCHEMAS


PARTS = 4  # tasks that share a busy day


def _altered(delivery: DataFrame, stored: DataFrame) -> DataFrame:
    """Delivered requests as the store has to hold them, where that differs from what it
    holds, each with its ``old`` outcome.

    The success with the lowest attempt stays; failures add up until there is one.
    All attempts of a request share its kind and period, so one shuffle by day brings
    bodies, failures and what is known of stored requests together, and leaves the rows
    where their day is written.
    """
    about, day = responses.ABOUT, F.to_date("period_start").alias("day")
    attempts = delivery.select(
        "request_id", *about, day, "response_id", "attempt", "http_code", "fetched_at", responses.attempt_order().alias("nth"),
        F.when(F.col("http_code") == 200, F.col("body")).alias("body"))
    known = stored.select("request_id", *about, "day", F.struct("nth", "response_id", "outcome", "parsed_rows", "failures").alias("old"))
    key = ["kind", "day", "part", "request_id"]
    one = attempts.unionByName(known, allowMissingColumns=True).withColumn("part", F.pmod(F.hash("request_id"), F.lit(PARTS))).repartition(
        *key[:3]).groupBy(*key).agg(
        *(F.max(c).alias(c) for c in about if c not in ("kind", "client_id")), F.min("nth").alias("nth"),
        F.when(F.min("nth").isNull(), F.max("client_id")).otherwise(F.min_by("client_id", "nth")).alias("client_id"),
        *(F.min_by(c, "nth").alias(c) for c in ("response_id", "attempt", "http_code", "fetched_at", "body")),
        F.first("old", ignorenulls=True).alias("old"), F.array_sort(F.collect_set("attempt")).alias("attempts"),
        F.max(F.struct("attempt", "response_id", "http_code")).alias("last"),
        F.min("fetched_at").alias("first_fetched"), F.max("fetched_at").alias("last_fetched"))
    a, failed = F.col("old.failures"), F.col("nth").isNull()
    failures = F.when(failed, F.struct(
        F.array_sort(F.array_union(F.coalesce(a["attempts"], F.array().cast("array<int>")), "attempts")).alias("attempts"),
        F.greatest(a["last"], "last").alias("last"), F.least(a["first_fetched"], "first_fetched").alias("first_fetched"),
        F.greatest(a["last_fetched"], "last_fetched").alias("last_fetched")))
    keeps_old = F.col("old.nth").isNotNull() & (failed | (F.col("old.nth") <= F.col("nth")))
    other = ~F.col("old.response_id").eqNullSafe(F.col("response_id")) | ~a.eqNullSafe(F.col("failures"))
    altered = one.where(F.size("attempts") > 0).withColumn("failures", failures).where(
        F.col("old").isNull() | (~F.coalesce(keeps_old, F.lit(False)) & other))
    typed = responses.typed_attempts(altered, "day", "nth", "failures", "old")
    return typed.withColumns({
        "outcome": F.when(failed, "failed").otherwise(F.col("outcome")), "reason": F.when(~failed, F.col("reason"))})


@dataclass
class UsageStore:
    """The store in one folder that all machines share."""

    root: str

    def _folders(self, spark: SparkSession) -> DataFrame | None:
        """The current folder of every kind and day, with the latest period end in it."""
        listed = read_runs(spark, f"{self.root}/folders")
        return None if listed is None else listed.groupBy("kind", "day").agg(
            F.max(F.struct("number", "folder", "until")).alias("f")).select("kind", "day", "f.number", "f.folder", "f.until")

    def _read(self, spark: SparkSession, folders: DataFrame | None) -> DataFrame:
        """The rows in some of the store's folders, of which there is one for each kind and day."""
        none = spark.createDataFrame([], SCHEMAS["api_responses"])
        schema = responses.typed_requests(none).withColumn("day", F.to_date("period_start")).schema
        names = [] if folders is None else [f.folder for f in folders.select("folder").collect()]
        return spark.read.schema(schema).parquet(*names) if names else spark.createDataFrame([], schema)

    def _of_days(self, spark: SparkSession, rows: DataFrame) -> DataFrame:
        """Everything stored for the kinds and days of ``rows``."""
        current = self._folders(spark)
        return self._read(spark, None if current is None else current.join(
            rows.select("kind", "day").distinct(), ["kind", "day"], "left_semi"))

    def refresh(self, delivery: DataFrame, refresh_id: str | None = None) -> DataFrame:
        """Take in newly landed responses and return the requests whose stored usage changed.

        A request changes if it is new, if its outcome changes, or if another
        response is kept for it.  A refresh id stands for one delivery: running
        a finished refresh again returns its changes and stores nothing.
        """
        spark, rid = delivery.sparkSession, refresh_id or uuid.uuid4().hex
        if has_run(spark, f"{self.root}/folders", rid):
            return read_runs(spark, f"{self.root}/changes").where(F.col("run_id") == rid).drop("run_id")
        listed = read_runs(spark, f"{self.root}/folders")
        number = 1 + ((listed.agg(F.max("number")).first()[0] if listed is not None else None) or 0)

        folder = f"{self.root}/days/{uuid.uuid4().hex}"
        days = {"of_kind": F.col("kind"), "of_day": F.col("day")}
        requests = self._read(spark, None).schema
        delivered = delivery.select("kind", F.to_date("period_start").alias("day"))
        new = _altered(delivery, self._of_days(spark, delivered)).select(*requests.names, "old")
        new.withColumns(days).write.partitionBy(*days).parquet(f"{folder}/rows")
        altered = spark.read.schema(new.schema).parquet(f"{folder}/rows")
        # What else is stored for these days moves from folder to folder, without a shuffle unless very much was replaced.
        replaced = altered.where("old is not null").select("request_id")
        self._of_days(spark, altered).join(replaced, "request_id", "left_anti").withColumns(days).write.mode("append").partitionBy(
            *days).parquet(f"{folder}/rows")

        changed = altered.where(F.col("old").isNull() | ~F.col("old.response_id").eqNullSafe(F.col("response_id")))
        changes = write_run(changed.select(
            "request_id", "kind", "day", F.col("old.outcome").alias("old_outcome"), F.col("outcome").alias("new_outcome"),
            F.col("old.parsed_rows").alias("old_rows"), F.col("parsed_rows").alias("new_rows")), f"{self.root}/changes", rid)
        written = spark.read.schema(requests).parquet(f"{folder}/rows")
        place = F.concat(F.lit(f"{folder}/rows/of_kind="), F.col("kind"), F.lit("/of_day="), F.col("day").cast("string"))
        write_run(written.groupBy("kind", "day").agg(F.max("period_end").alias("until")).select(
            F.lit(number).alias("number"), "kind", "day", place.alias("folder"), "until"), f"{self.root}/folders", rid)
        return changes

    def requests(self, spark: SparkSession, start: datetime | None = None, end: datetime | None = None, kind: str | None = None) -> DataFrame:
        """Stored requests whose period touches [start, end]; only the folders that can hold them are read."""
        current = self._folders(spark)
        if current is None:
            return self._read(spark, None)
        if kind is not None:
            current = current.where(F.col("kind") == kind)
        if start is None or end is None:
            return self._read(spark, current)
        near = current.where((F.col("until") >= utc_lit(start)) & (F.col("day") <= F.lit((end + timedelta(days=1)).date())))
        return responses.requested_between(self._read(spark, near), start, end)

    def ingest(self, spark: SparkSession, start: datetime | None = None, end: datetime | None = None) -> responses.Ingest:
        """The stored usage as the typed tables that parsing all landed responses would give."""
        users, vdcs, bills = (self.requests(spark, start, end, kind) for kind in ("user_stat", "vdc_stat", "monthly_bill"))
        return responses.Ingest(responses.user_stats(users), responses.vdc_stats(vdcs), responses.monthly_bills(bills),
                                self.requests(spark, start, end))
