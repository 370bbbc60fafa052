"""Landed provider responses: first success per request, failures, and typed
payloads.

Each attempt at a statistics request is one landed row; a row can be landed
twice (same ``response_id``, identical content).  Duplicates never need a
separate de-duplication shuffle here: the first code-200 attempt of a request
is the same row whichever copy is seen, so one partially aggregated
``groupBy(request_id)`` both collapses copies and picks the attempt.

Bodies are parsed once into Spark's VARIANT type (``try_parse_json``), which
keeps every digit of a JSON number and returns NULL for invalid or cut-short
text, so rejection needs no Python.  Key order, which the invoice text relies
on, comes from ``json_object_keys``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbill.functions.columns import COST
from meterbill.functions.periods import utc_lit

_RESPONSE_COLUMNS = [
    "request_id", "response_id", "server_id", "client_id", "kind", "entity_id",
    "period_start", "period_end", "attempt", "fetched_at", "body",
]

# Keys of the user_stat object that describe the sample rather than a cost.
USER_STAT_FIELDS = ["user_id", "currency_code", "stat_time", "vm_stats"]


def successful_responses(api_responses: DataFrame) -> DataFrame:
    """The code-200 row with the lowest attempt of every request.

    Body content is not checked here.  Copies landed twice are identical, so
    the minimum over (attempt, response_id, ...) is the same with or without
    them; the aggregation is partial per map task before the shuffle.
    """
    rest = [c for c in _RESPONSE_COLUMNS if c not in ("request_id", "attempt", "response_id")]
    ok = api_responses.where(F.col("http_code") == 200)
    first = ok.groupBy("request_id").agg(
        F.min(F.struct("attempt", "response_id", *rest)).alias("r")
    )
    return first.select(
        "request_id",
        F.col("r.response_id").alias("response_id"),
        *[F.col(f"r.{c}").alias(c) for c in rest if c not in ("fetched_at", "body")],
        F.col("r.attempt").alias("attempt"),
        F.col("r.fetched_at").alias("fetched_at"),
        F.col("r.body").alias("body"),
    ).select(
        "request_id", "response_id", "server_id", "client_id", "kind", "entity_id",
        "period_start", "period_end", "attempt", "fetched_at", "body",
    )


def requested_between(api_responses: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Responses whose request period touches [start, end].

    All attempts of a request share its period and its usage lies inside it,
    so this goes before the choice of the attempt and reaches the scan.
    """
    return api_responses.where((F.col("period_start") <= utc_lit(end)) & (F.col("period_end") >= utc_lit(start)))


def failed_requests(api_responses: DataFrame) -> DataFrame:
    """Requests none of whose attempts returned code 200."""
    g = api_responses.groupBy("request_id").agg(
        F.max((F.col("http_code") == 200).cast("int")).alias("any_ok"),
        F.max("server_id").alias("server_id"),
        F.max("client_id").alias("client_id"),
        F.max("kind").alias("kind"),
        F.max("entity_id").alias("entity_id"),
        F.max("period_start").alias("period_start"),
        F.max("period_end").alias("period_end"),
        F.size(F.collect_set("attempt")).alias("attempts"),
        F.max_by("http_code", F.struct("attempt", "response_id")).alias("last_code"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )
    return g.where(F.col("any_ok") == 0).select(
        "request_id", "server_id", "client_id", "kind", "entity_id", "period_start",
        "period_end", "attempts", "last_code", "first_fetched", "last_fetched",
    )


def duplicate_response_audit(api_responses: DataFrame) -> DataFrame:
    """Response rows landed more than once, with the number of copies."""
    g = api_responses.groupBy("response_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("request_id").alias("request_id"),
        F.max("kind").alias("kind"),
        F.max("attempt").alias("attempt"),
        F.max("http_code").alias("http_code"),
    )
    return g.where(F.col("copies") > 1).select(
        "response_id", "request_id", "kind", "attempt", "http_code", "copies"
    )


def _number(v, dtype: str = COST):
    return F.try_variant_get(v, "$", dtype)


def _effective(obj):
    """Effective cost of a user or VM object (a map of key → variant).

    0 without ``total_cost``; else the discount when its key is present (a
    JSON null counting 0); else ``total_cost``, again 0 for a JSON null.
    """
    total = _number(obj["total_cost"])
    disc = _number(obj["total_cost_with_discount"])
    zero = F.lit(0).cast(COST)
    return (
        F.when(~F.map_contains_key(obj, "total_cost"), zero)
        .when(F.map_contains_key(obj, "total_cost_with_discount"), F.coalesce(disc, zero))
        .otherwise(F.coalesce(total, zero))
        .cast(COST)
    )


def _costs_of(obj) -> list:
    return [_number(obj["total_cost"]).alias("total_cost"), _number(obj["total_cost_with_discount"]).alias("discounted_cost"),
            _effective(obj).alias("effective_cost")]


ABOUT = ["server_id", "client_id", "kind", "entity_id", "period_start", "period_end"]
CONTENT = ["outcome", "parsed_rows", "reason", "body", "sample", "metrics", "vms", "entries"]
BILL = "$.billing_company_statistics_monthly_stat"


def attempt_order() -> Column:
    """One number that sorts the successes of a request by attempt, then response; NULL for failures."""
    return F.when(F.col("http_code") == 200, F.expr("attempt * 10000000000000000000BD + response_id"))


def typed_attempts(ok: DataFrame, *also: str) -> DataFrame:
    """Code-200 attempts with their typed content in place of the body; a rejected body stays, with the reason.

    Columns named in ``also`` are passed on.
    """
    us = F.col("us")
    # Filters move below plain columns and take their expressions along, which
    # would parse a body again for every filter and cost key.  They stay above
    # the rows of an explode, so each body is parsed once.
    read = ok.withColumn("v", F.try_parse_json("body")).select("*", F.inline(F.array(F.struct(
        F.col("v").isNull().alias("invalid"),
        F.when(F.col("kind") == "user_stat", F.try_variant_get("v", "$.user_stat", "map<string,variant>")).alias("us"),
        F.when(F.col("kind").isin("vdc_stat", "monthly_bill"), F.try_variant_get("v", "$", "array<variant>")).alias("list")))))
    # Key order, which the invoice text relies on, is that of the text.
    keys = F.filter(F.json_object_keys(F.get_json_object("body", "$.user_stat")), lambda k: ~k.isin(USER_STAT_FIELDS))
    vms = F.try_variant_get(us["vm_stats"], "$", "array<map<string,variant>>")

    def entry(e, pos):
        cost = F.when(F.col("kind") == "vdc_stat", F.coalesce(F.try_variant_get(e, "$.cost", COST), F.lit(0).cast(COST))
                      ).otherwise(F.try_variant_get(e, f"{BILL}.cost", COST))
        return F.struct(pos.cast("int").alias("pos"), F.try_variant_get(e, "$.stat_time", "string").try_cast("timestamp").alias("stat_time"),
                        F.try_variant_get(e, f"{BILL}.month", "int").alias("month"), cost.alias("cost"))

    accepted = us.isNotNull() | F.col("list").isNotNull()
    return read.select(
        "request_id", "attempt", "response_id", "http_code", "fetched_at", *ABOUT, *also,
        F.when(accepted, "parsed").otherwise("malformed").alias("outcome"),
        F.when(us.isNotNull(), 1).otherwise(F.coalesce(F.size("list"), F.lit(0))).cast("int").alias("parsed_rows"),
        F.when(~accepted, F.when(F.col("invalid"), "invalid_json").when(F.col("kind") == "user_stat", "no_user_stat_object")
               .otherwise("not_an_array")).alias("reason"),
        F.when(~accepted, F.col("body")).alias("body"),
        F.when(us.isNotNull(), F.struct(
            _number(us["user_id"], "bigint").alias("user_id"), _number(us["currency_code"], "string").alias("currency_code"),
            _number(us["stat_time"], "string").try_cast("timestamp").alias("stat_time"), *_costs_of(us))).alias("sample"),
        F.when(us.isNotNull(), F.transform(keys, lambda k, i: F.struct(
            k.alias("metric"), i.cast("int").alias("pos"), _number(us[k]).alias("amount")))).alias("metrics"),
        F.transform(vms, lambda vm, i: F.struct(
            i.cast("int").alias("pos"), _number(vm["virtual_machine_id"], "bigint").alias("vm_id"), *_costs_of(vm))).alias("vms"),
        F.transform("list", entry).alias("entries"))


def typed_requests(api_responses: DataFrame, failures: bool = True) -> DataFrame:
    """One row per request: its first code-200 attempt, typed, or what is known of its ``failures``.

    Bodies are parsed before this shuffle, so it moves none that was accepted,
    and of the typed columns only those that a query goes on to use.  It is
    asked for before the grouping: nearly all requests have one success, so
    grouping on each side of it would only sort all typed rows once more, in
    tasks as large as an input split.
    """
    ok = F.col("http_code") == 200
    rows = typed_attempts(api_responses.where(ok))
    if failures:
        rows = rows.unionByName(api_responses.where(~ok).select(
            "request_id", "attempt", "response_id", "http_code", "fetched_at", *ABOUT,
            *(F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in CONTENT)))
    one = rows.withColumn("nth", attempt_order()).repartition("request_id").groupBy("request_id").agg(
        *(F.max(c).alias(c) for c in ABOUT if c != "client_id"), F.min("nth").alias("nth"),
        F.when(F.min("nth").isNull(), F.max("client_id")).otherwise(F.min_by("client_id", "nth")).alias("client_id"), *(F.min_by(c, "nth").alias(c) for c in ["response_id", *CONTENT]),
        F.array_sort(F.collect_set("attempt")).alias("attempts"), F.max(F.struct("attempt", "response_id", "http_code")).alias("last"),
        F.min("fetched_at").alias("first_fetched"), F.max("fetched_at").alias("last_fetched"))
    return one.select(
        "request_id", *ABOUT, F.coalesce("outcome", F.lit("failed")).alias("outcome"), F.coalesce("parsed_rows", F.lit(0)).alias("parsed_rows"),
        *CONTENT[2:], "nth", "response_id",
        F.when(F.col("nth").isNull(), F.struct("attempts", "last", "first_fetched", "last_fetched")).alias("failures"))


@dataclass
class UserStats:
    """Typed outputs of the hourly user statistics responses."""

    samples: DataFrame
    metrics: DataFrame
    vm_costs: DataFrame
    rejected: DataFrame
    costs: DataFrame  # metrics plus one 'effective_total' (position NULL) per sample, from a single read


def _rejected(requests: DataFrame) -> DataFrame:
    return requests.where("reason is not null").select("request_id", "kind", "reason")


def _each(requests: DataFrame, items, *columns) -> DataFrame:
    """One row per item of a list, as ``e``, beside ``columns``.

    Items are never null.  An inner explode would first filter on the list's
    size, and build each list three more times for that.
    """
    return requests.select(*columns, F.explode_outer(items).alias("e")).where("e is not null")


def user_stats(requests: DataFrame) -> UserStats:
    """The samples, metrics and virtual machines of typed ``user_stat`` requests or attempts."""
    users = requests.where("sample is not null")
    user = ["server_id", F.col("entity_id").alias("cloud_user_id")]
    at = F.col("sample.stat_time").alias("stat_time")
    total = F.struct(F.lit("effective_total").alias("metric"), F.lit(None).cast("int").alias("pos"), F.col("sample.effective_cost").alias("amount"))
    entries = F.concat(F.coalesce("metrics", F.array().cast(requests.schema["metrics"].dataType)), F.array(total))
    return UserStats(
        users.select("request_id", "server_id", "client_id", user[1], "sample.user_id", "sample.currency_code", at, "period_start",
                     "sample.total_cost", "sample.discounted_cost", "sample.effective_cost"),
        _each(users, "metrics", "request_id", *user, at).select(
            "request_id", "e.metric", "e.pos", "e.amount", "server_id", "cloud_user_id", "stat_time"),
        _each(users, "vms", "request_id", *user, at).select(
            "request_id", "e.pos", "server_id", "cloud_user_id", "stat_time", "e.vm_id", "e.total_cost", "e.discounted_cost", "e.effective_cost"),
        _rejected(requests),
        _each(users, entries, *user, at).select(
            "server_id", "cloud_user_id", "stat_time", "e.metric", "e.pos", "e.amount"))


@dataclass
class ArrayPayload:
    rows: DataFrame
    rejected: DataFrame
    accepted: DataFrame  # request_id, server_id, entity_id, period_start, period_end, n


def _array_payload(requests: DataFrame, entity: str, about: list, content: list) -> ArrayPayload:
    listed = requests.where("entries is not null")
    rows = _each(listed, "entries", "request_id", "server_id", F.col("entity_id").alias(entity), *about)
    names = [c if isinstance(c, str) else "year" for c in about]
    return ArrayPayload(rows.select("request_id", "e.pos", "server_id", entity, *names, *content), _rejected(requests), listed.select(
        "request_id", "server_id", "entity_id", "period_start", "period_end", F.col("parsed_rows").alias("n")))


def vdc_stats(requests: DataFrame) -> ArrayPayload:
    """One row per cost sample of typed daily ``vdc_stat`` requests or attempts."""
    return _array_payload(requests, "vdc_id", ["period_start", "period_end"], ["e.stat_time", "e.cost"])


def monthly_bills(requests: DataFrame) -> ArrayPayload:
    """One row per month entry of typed yearly ``monthly_bill`` requests or attempts."""
    return _array_payload(requests, "group_id", [F.year("period_start").cast("int").alias("year")], ["e.month", "e.cost"])


@dataclass
class Ingest:
    """Typed tables of provider responses, and one outcome per request.

    ``outcomes`` holds 'failed' (no code 200), 'malformed' (kept body rejected
    by its kind's parser) or 'parsed', and the number of typed rows.
    """

    users: UserStats
    vdcs: ArrayPayload
    bills: ArrayPayload
    requests: DataFrame

    @property
    def outcomes(self) -> DataFrame:
        return self.requests.select("request_id", "kind", "outcome", "parsed_rows")

    @property
    def rejected(self) -> DataFrame:
        return self.requests.where("reason is not null").select("request_id", "kind", "server_id", "entity_id", "period_start", "reason")


def ingest(api_responses: DataFrame) -> Ingest:
    """Parse all landed responses.

    All attempts of a request share its kind, so each kind's tables only read
    its own rows and only their successes.  Samples, their metrics and costs are
    typed before the first success of a request is chosen.  Other lists are typed
    after it: spelled out, they are larger than the bodies they come from.
    """
    def of(kind: str) -> DataFrame:
        ok = successful_responses(api_responses.where(F.col("kind") == kind))
        return typed_attempts(ok.withColumn("http_code", F.lit(200)))

    users = user_stats(of("user_stat"))
    single = user_stats(typed_requests(api_responses.where(F.col("kind") == "user_stat"), failures=False))
    users.samples, users.metrics, users.costs = single.samples, single.metrics, single.costs
    return Ingest(users, vdc_stats(of("vdc_stat")), monthly_bills(of("monthly_bill")), typed_requests(api_responses))


# Reference SQL (DuckDB) for the response bookkeeping above.
SUCCESSFUL_RESPONSES_SQL = """
SELECT DISTINCT ON (request_id) request_id, response_id, server_id, client_id, kind, entity_id,
       period_start, period_end, attempt, fetched_at, body
FROM api_responses WHERE http_code = 200
ORDER BY request_id, attempt, response_id
"""

FAILED_REQUESTS_SQL = """
SELECT request_id, max(server_id) AS server_id, max(client_id) AS client_id, max(kind) AS kind,
       max(entity_id) AS entity_id, max(period_start) AS period_start, max(period_end) AS period_end,
       count(DISTINCT attempt)::INT AS attempts, arg_max(http_code, (attempt, response_id)) AS last_code,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM api_responses GROUP BY request_id
HAVING NOT bool_or(http_code = 200)
"""

DUPLICATE_RESPONSE_AUDIT_SQL = """
SELECT response_id, max(request_id) AS request_id, max(kind) AS kind, max(attempt) AS attempt,
       max(http_code) AS http_code, count(*) AS copies
FROM api_responses GROUP BY response_id HAVING count(*) > 1
"""

VDC_COST_SAMPLES_SQL = """
WITH ok AS (""" + SUCCESSFUL_RESPONSES_SQL + """),
v AS (SELECT * FROM ok WHERE kind = 'vdc_stat' AND json_valid(body) AND json_type(body) = 'ARRAY')
SELECT request_id, (i - 1)::INT AS pos, server_id, entity_id AS vdc_id, period_start, period_end,
       TRY_CAST(json_extract_string(body, '$[' || (i - 1) || '].stat_time') AS TIMESTAMPTZ) AS stat_time,
       coalesce(TRY_CAST(json_extract_string(body, '$[' || (i - 1) || '].cost') AS DECIMAL(20,12)), 0) AS cost
FROM v, range(1, json_array_length(body)::BIGINT + 1) t(i)
"""

USER_STAT_SAMPLES_SQL = """
WITH ok AS (""" + SUCCESSFUL_RESPONSES_SQL + """),
u AS (SELECT *, json_extract(body, '$.user_stat') AS us FROM ok
      WHERE kind = 'user_stat' AND json_valid(body) AND json_type(body, '$.user_stat') = 'OBJECT')
SELECT request_id, server_id, client_id, entity_id AS cloud_user_id,
       TRY_CAST(json_extract_string(us, '$.user_id') AS BIGINT) AS user_id,
       json_extract_string(us, '$.currency_code') AS currency_code,
       TRY_CAST(json_extract_string(us, '$.stat_time') AS TIMESTAMPTZ) AS stat_time, period_start,
       TRY_CAST(json_extract_string(us, '$.total_cost') AS DECIMAL(20,12)) AS total_cost,
       TRY_CAST(json_extract_string(us, '$.total_cost_with_discount') AS DECIMAL(20,12)) AS discounted_cost,
       CASE WHEN json_extract_string(us, '$.total_cost') IS NULL THEN 0
            WHEN json_exists(us, '$.total_cost_with_discount')
              THEN coalesce(TRY_CAST(json_extract_string(us, '$.total_cost_with_discount') AS DECIMAL(20,12)), 0)
            ELSE TRY_CAST(json_extract_string(us, '$.total_cost') AS DECIMAL(20,12)) END::DECIMAL(20,12) AS effective_cost
FROM u
"""

MONTHLY_BILL_ROWS_SQL = """
WITH ok AS (""" + SUCCESSFUL_RESPONSES_SQL + """),
b AS (SELECT * FROM ok WHERE kind = 'monthly_bill' AND json_valid(body) AND json_type(body) = 'ARRAY')
SELECT request_id, (i - 1)::INT AS pos, server_id, entity_id AS group_id, year(period_start)::INT AS year,
       TRY_CAST(json_extract_string(body, '$[' || (i - 1) || '].billing_company_statistics_monthly_stat.month') AS INT) AS month,
       TRY_CAST(json_extract_string(body, '$[' || (i - 1) || '].billing_company_statistics_monthly_stat.cost') AS DECIMAL(20,12)) AS cost
FROM b, range(1, json_array_length(body)::BIGINT + 1) t(i)
"""

USER_STAT_METRICS_SQL = """
WITH ok AS (""" + SUCCESSFUL_RESPONSES_SQL + """),
u AS (SELECT request_id, json_extract(body, '$.user_stat') AS us FROM ok
      WHERE kind = 'user_stat' AND json_valid(body) AND json_type(body, '$.user_stat') = 'OBJECT'),
k AS (SELECT request_id, us,
             list_filter(json_keys(us), lambda x: x NOT IN ('user_id', 'currency_code', 'stat_time', 'vm_stats')) AS keys
      FROM u)
SELECT request_id, keys[i] AS metric, (i - 1)::INT AS pos,
       TRY_CAST(json_extract_string(us, '$."' || keys[i] || '"') AS DECIMAL(20,12)) AS amount
FROM k, range(1, len(keys) + 1) t(i)
"""

USER_STAT_VM_COSTS_SQL = """
WITH s AS (""" + USER_STAT_SAMPLES_SQL + """),
ok AS (""" + SUCCESSFUL_RESPONSES_SQL + """),
b AS (SELECT s.request_id, s.server_id, s.cloud_user_id, s.stat_time, json_extract(ok.body, '$.user_stat.vm_stats') AS vms
      FROM s JOIN ok USING (request_id)),
e AS (SELECT b.*, i, json_extract(vms, '$[' || i || ']') AS e
      FROM b, range(CASE WHEN json_type(vms) = 'ARRAY' THEN json_array_length(vms) ELSE 0 END::BIGINT) t(i))
SELECT request_id, i::INT AS pos, server_id, cloud_user_id, stat_time,
       TRY_CAST(json_extract_string(e, '$.virtual_machine_id') AS BIGINT) AS vm_id,
       TRY_CAST(json_extract_string(e, '$.total_cost') AS DECIMAL(20,12)) AS total_cost,
       TRY_CAST(json_extract_string(e, '$.total_cost_with_discount') AS DECIMAL(20,12)) AS discounted_cost,
       CASE WHEN json_extract_string(e, '$.total_cost') IS NULL THEN 0
            WHEN json_exists(e, '$.total_cost_with_discount')
              THEN coalesce(TRY_CAST(json_extract_string(e, '$.total_cost_with_discount') AS DECIMAL(20,12)), 0)
            ELSE TRY_CAST(json_extract_string(e, '$.total_cost') AS DECIMAL(20,12)) END::DECIMAL(20,12) AS effective_cost
FROM e
"""

RESPONSE_INGEST_SQL = """
WITH ok AS (""" + SUCCESSFUL_RESPONSES_SQL + """),
f AS (""" + FAILED_REQUESTS_SQL + """),
n AS (SELECT request_id, kind,
             CASE WHEN kind = 'user_stat' THEN
                    CASE WHEN json_valid(body) AND json_type(body, '$.user_stat') = 'OBJECT' THEN 1 END
                  WHEN kind IN ('vdc_stat', 'monthly_bill') THEN
                    CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) END
             END AS n
      FROM ok)
SELECT request_id, kind, CASE WHEN n IS NULL THEN 'malformed' ELSE 'parsed' END AS outcome,
       coalesce(n, 0)::INT AS parsed_rows FROM n
UNION ALL
SELECT request_id, kind, 'failed', 0 FROM f
"""

RESPONSE_INGEST_STREAM_SQL = """
SELECT * FROM (""" + RESPONSE_INGEST_SQL + """) WHERE outcome IN ('parsed', 'malformed')
"""

RESPONSE_QUARANTINE_SQL = """
WITH ok AS (""" + SUCCESSFUL_RESPONSES_SQL + """)
SELECT request_id, kind, server_id, entity_id, period_start,
       CASE WHEN NOT coalesce(json_valid(body), false) THEN 'invalid_json'
            WHEN kind = 'user_stat' THEN 'no_user_stat_object' ELSE 'not_an_array' END AS reason
FROM ok
WHERE (kind = 'user_stat'
       AND NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.user_stat') = 'OBJECT' END, false))
   OR (kind IN ('vdc_stat', 'monthly_bill')
       AND NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false))
"""
