"""Account lifecycle as bulk plans: provider commands for status changes,
teardown validation and ordered deletion plans, provisioning plans, product
settings, the server lookup catalog and link audits.  They call nothing;
each returns what must happen as rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbill.functions.columns import empty_to_null, status_is
from meterbill.operators.accounts import group_organizations
from meterbill.operators.conform import MODULE, distinct_objects, objects_of

NEWER_API = 5.99  # servers above this version have organizations above groups
DEFAULT_PLAN_API = 6.1  # above this version new organizations take the default plan
BUCKET_API = 5.5  # above this version the plan field is a bucket


def _api_version(servers: DataFrame) -> DataFrame:
    return (servers.select("server_id", F.trim("api_version").try_cast("decimal(4,2)").alias("api")))


def command_links(actions: DataFrame, services: DataFrame, links: DataFrame) -> DataFrame:
    """Each action with the link of its service on the service's server
    (lowest link id when several); link columns NULL when there is none."""
    svc = services.select("service_id", F.col("server_id").alias("svc_server_id"))
    lk = links.groupBy("service_id", "server_id").agg(
        F.min(F.struct("link_id", "cloud_user_id")).alias("l")
    ).select("service_id", F.col("server_id").alias("svc_server_id"), "l.link_id", "l.cloud_user_id")
    a = actions.select("service_id", "action").join(svc, "service_id", "left")
    return a.join(lk, ["service_id", "svc_server_id"], "left")


def status_change_commands(actions: DataFrame, services: DataFrame, links: DataFrame) -> DataFrame:
    """Provider commands for suspend, unsuspend and terminate actions, or a
    rejection when no provider user is linked."""
    j = command_links(actions, services, links)
    linked = F.col("link_id").isNotNull()
    return j.select(
        "service_id", "action",
        F.col("svc_server_id").alias("server_id"),
        F.when(linked, F.col("cloud_user_id")).alias("cloud_user_id"),
        F.when(linked, F.lit("command")).otherwise(F.lit("rejected")).alias("status"),
        F.when(linked, F.lit(None).cast("string")).otherwise(F.lit("user not found")).alias("reason"),
        "link_id",
    )


# Mail templates of the host system by action.
TEMPLATES = {
    "suspend": "Account has been suspended",
    "unsuspend": "Account has been unsuspended",
    "terminate": "Account has been terminated",
    "terminate_trial": "Account has been terminated",
}


def notifications(commands: DataFrame, services: DataFrame, host_clients: DataFrame) -> DataFrame:
    """One mail per provider command: its client, address and template.

    Rejected commands notify nobody; an unknown client leaves the address NULL.
    """
    template = F.create_map(*(F.lit(x) for pair in TEMPLATES.items() for x in pair))[F.col("action")]
    return (
        commands.where(F.col("status") == "command").select("service_id", "action")
        .join(services.select("service_id", "client_id"), "service_id", "left")
        .join(host_clients.select("client_id", "email"), "client_id", "left")
        .select("service_id", "action", "client_id", "email", template.alias("template")))


# The kind of an object's parent; a user's group is the top.
PARENT_KIND = {"user": "group", "organization": "group", "vm": "user", "vdc": "organization", "catalog": "organization",
               "network": "vdc", "gateway": "vdc", "media": "catalog", "template": "catalog"}
DELETED_WITH_PARENT = ["network", "gateway", "media", "template", "catalog", "user", "vdc"]
TEARDOWN_STEP = {kind: n for n, kind in enumerate([*DELETED_WITH_PARENT, "link", "organization", "group"], 1)}
DEEPEST = 3  # steps from a network or template up to its group


def orphaned_objects(cloud_objects: DataFrame, links: DataFrame, services: DataFrame, settings: DataFrame) -> DataFrame:
    """Provider objects that no live service uses, each with the top of the unused branch it hangs on.

    A user is in use through a link to an Active or Suspended service, a group
    through a user in use or because product settings name it, and anything
    else through its parent.  The newest listing of an object counts.  The
    tree has a fixed depth, so parents are followed in as many joins.
    """
    key = ["server_id", "kind", "object_id"]
    parent_kind = F.create_map(*(F.lit(x) for pair in PARENT_KIND.items() for x in pair))[F.col("kind")]
    objects = cloud_objects.groupBy(*key).agg(F.max(F.struct("listed_at", "parent_id"))["parent_id"].alias("parent_id"))
    live = services.where(status_is("status", "Active", "Suspended")).select("service_id", "client_id", "server_id")
    users = links.join(live, ["service_id", "client_id", "server_id"], "left_semi").select(
        "server_id", F.lit("user").alias("kind"), F.col("cloud_user_id").alias("object_id")).distinct()
    groups = objects.join(users, key, "left_semi").select(
        "server_id", F.lit("group").alias("kind"), F.col("parent_id").alias("object_id")).unionByName(
        settings.select("server_id", F.lit("group").alias("kind"), F.col("user_group_id").alias("object_id")))
    used = users.unionByName(groups).distinct().withColumn("used", F.lit(True))
    nodes = objects.select(*key, parent_kind.alias("up_kind"), F.col("parent_id").alias("up_id")).join(used, key, "left")
    above = nodes.select("server_id", F.col("kind").alias("up_kind"), F.col("object_id").alias("up_id"),
                         F.col("up_kind").alias("next_kind"), F.col("up_id").alias("next_id"),
                         F.coalesce("used", F.lit(False)).alias("above_used"))
    # The top reached so far is where the walk stands; users and groups are judged by themselves, not by what is above.
    own = F.col("top_kind").isin("user", "group")
    walk = nodes.select(*key, "up_kind", "up_id", F.coalesce("used", F.lit(False)).alias("in_use"),
                        F.col("kind").alias("top_kind"), F.col("object_id").alias("top_id"))
    for _ in range(DEEPEST):
        listed = F.col("above_used").isNotNull()
        free = listed & ~F.col("above_used")
        walk = walk.join(above, ["server_id", "up_kind", "up_id"], "left").select(
            *key, F.when(free, F.col("next_kind")).alias("up_kind"), F.when(free, F.col("next_id")).alias("up_id"),
            (F.col("in_use") | (~own & F.coalesce("above_used", F.lit(False)))).alias("in_use"),
            F.when(free, F.col("up_kind")).otherwise(F.col("top_kind")).alias("top_kind"),
            F.when(free, F.col("up_id")).otherwise(F.col("top_id")).alias("top_id"))
    return walk.where("not in_use").select(*key, "top_kind", "top_id")


def teardown_validation(
    commands: DataFrame, services: DataFrame, products: DataFrame, cloud_objects: DataFrame, servers: DataFrame
) -> DataFrame:
    """Checks before any deletion: the stored organization name must be set
    and equal the group's label; on newer servers the group must have exactly
    one organization.  Single-organization services always pass."""
    term = commands.where(
        (F.col("status") == "command") & F.col("action").isin("terminate", "terminate_trial")
    ).groupBy("service_id").agg(
        F.min(F.struct("server_id", "cloud_user_id", "link_id")).alias("c")
    ).select("service_id", "c.server_id", "c.cloud_user_id", "c.link_id")
    objs = distinct_objects(cloud_objects)
    users = objects_of(objs, "user").select(
        "server_id", F.col("object_id").alias("cloud_user_id"), F.col("parent_id").alias("group_id")
    )
    groups = objects_of(objs, "group").select(
        "server_id", F.col("object_id").alias("group_id"), F.col("label").alias("group_label")
    )
    orgs = objects_of(objs, "organization")
    org_count = orgs.groupBy("server_id", F.col("parent_id").alias("group_id")).agg(
        F.count(F.lit(1)).alias("n_orgs")
    )
    prod = (products.where(F.col("module") == MODULE).select(
        "product_id", (F.trim("option7") == "1").alias("single")
    ))
    svc = services.select("service_id", "product_id", empty_to_null("org_name").alias("name"))
    j = (
        term.join(svc, "service_id", "left").join(prod, "product_id", "left")
        .join(users, ["server_id", "cloud_user_id"], "left")
        .join(groups, ["server_id", "group_id"], "left")
        .join(org_count, ["server_id", "group_id"], "left")
        .join(group_organizations(objs), ["server_id", "group_id"], "left")
        .join(_api_version(servers), "server_id", "left")
    )
    verdict = (
        F.when(F.coalesce(F.col("single"), F.lit(False)), F.lit("ok"))
        .when(F.col("name").isNull(), F.lit("blank_name"))
        .when(F.col("group_id").isNull() | (F.col("group_id") <= 0), F.lit("no_group"))
        .when(~F.col("group_label").eqNullSafe(F.col("name")), F.lit("label_mismatch"))
        .when((F.col("api") > NEWER_API) & (F.coalesce("n_orgs", F.lit(0)) != 1), F.lit("org_count"))
        .otherwise(F.lit("ok"))
    )
    return j.select(
        "service_id", "server_id", "cloud_user_id", "group_id", "org_id", verdict.alias("verdict"),
        F.coalesce(F.col("single"), F.lit(False)).alias("single"), "link_id", "api",
    )


def teardown_steps(validation: DataFrame, cloud_objects: DataFrame) -> DataFrame:
    """Ordered deletion plan per validated termination, leaves first.

    Two equi-joins on the parent find what hangs below an organization and its
    group, all kinds at once; nothing walks a tree per record.
    """
    parent_kind = F.create_map(*(F.lit(x) for pair in PARENT_KIND.items() for x in pair))[F.col("kind")]
    below = distinct_objects(cloud_objects).where(F.col("kind").isin(*DELETED_WITH_PARENT)).select(
        "server_id", F.col("kind").alias("next_kind"), F.col("object_id").alias("next_id"),
        parent_kind.alias("kind"), F.col("parent_id").alias("resource_id"))

    def own(kind: str, rid: str, planned: Column, deleted: Column = F.lit(True)) -> Column:
        return F.struct(planned.alias("planned"), F.coalesce(deleted, F.lit(False)).alias("deleted"),
                        F.lit(kind).alias("kind"), F.col(rid).cast("bigint").alias("resource_id"))

    single = F.col("single")
    tops = validation.where(F.col("verdict") == "ok").select("service_id", "server_id", F.explode(F.array(
        own("user", "cloud_user_id", single),
        own("link", "link_id", F.col("link_id").isNotNull()),
        own("organization", "org_id", ~single & F.col("org_id").isNotNull(), F.col("api") > NEWER_API),
        own("group", "group_id", ~single & F.col("group_id").isNotNull()))).alias("r")).where("r.planned").select(
        "service_id", "server_id", "r.deleted", "r.kind", "r.resource_id")

    def under(parents: DataFrame) -> DataFrame:
        return parents.join(below, ["server_id", "kind", "resource_id"]).select(
            "service_id", "server_id", F.col("next_kind").alias("kind"), F.col("next_id").cast("bigint").alias("resource_id"))

    children = under(tops)
    rows = tops.where("deleted").drop("deleted").unionByName(children).unionByName(under(children))
    step = F.create_map(*(F.lit(x) for pair in TEARDOWN_STEP.items() for x in pair))[F.col("kind")]
    return rows.select("service_id", step.alias("step"), "kind", "resource_id").distinct()


def product_server_settings(products: DataFrame) -> DataFrame:
    """One typed row per (product, server) of the per-server settings JSON."""
    p = products.where((F.col("module") == MODULE) & F.col("option24").isNotNull()).select(
        "product_id", F.try_variant_get(F.try_parse_json("option24"), "$", "map<string,variant>").alias("m")
    )
    e = p.select("product_id", F.explode("m").alias("k", "v"))

    def text(field: str) -> F.Column:
        return F.try_variant_get("v", f"$.{field}", "string")

    def opt_id(field: str) -> F.Column:
        n = F.trim(text(field)).try_cast("bigint")
        return F.when(n != 0, n)

    def id_list(field: str) -> F.Column:
        arr = F.try_variant_get("v", f"$.{field}", "array<string>")
        return F.coalesce(F.transform(arr, lambda x: F.trim(x).try_cast("bigint")), F.array().cast("array<bigint>"))

    bt = F.trim(text("BillingType"))
    return e.select(
        "product_id",
        F.trim("k").try_cast("bigint").alias("server_id"),
        F.trim(text("OrganizationType")).try_cast("int").alias("organization_type"),
        F.when(bt == "1", F.lit("postpaid")).when(bt == "2", F.lit("prepaid")).alias("billing_type"),
        opt_id("HyperVisor").alias("hypervisor_id"),
        opt_id("BillingPlanDefault").alias("default_plan_id"),
        opt_id("UserGroups").alias("user_group_id"),
        id_list("GroupBillingPlans").alias("group_plan_ids"),
        id_list("Roles").alias("role_ids"),
        text("TimeZone").alias("time_zone"),
        F.when(text("Locale") != "", text("Locale")).alias("locale"),
        F.trim(text("DueDays")).try_cast("int").alias("due_days"),
        F.trim(text("SuspendDays")).try_cast("int").alias("suspend_days"),
        F.trim(text("TerminateDays")).try_cast("int").alias("terminate_days"),
    )


CATALOG_KINDS = ["BillingPlans", "BillingCompanyPlans", "HyperVisors", "Roles", "UserGroups"]


def server_catalog(module_cache: DataFrame) -> DataFrame:
    """Id → label rows per server from the cached lookup blob (the newest
    cache row of a server counts)."""
    latest = module_cache.where(F.col("type") == "serverData").groupBy("item_id").agg(
        F.max(F.struct("cache_id", "data")).alias("c")
    ).select(F.col("item_id").alias("server_id"), F.try_parse_json("c.data").alias("v"))
    maps = latest.select(
        "server_id",
        F.explode(F.array(*[
            F.struct(F.lit(k).alias("kind"), F.try_variant_get("v", f"$.{k}", "map<string,string>").alias("m"))
            for k in CATALOG_KINDS
        ])).alias("x"),
    ).select("server_id", "x.kind", F.explode("x.m").alias("key", "label"))
    loc = latest.where(F.col("v").isNotNull()).select(
        "server_id",
        F.posexplode_outer(F.try_variant_get("v", "$.Locales", "array<map<string,string>>")).alias("pos", "e"),
    )
    name, code = F.col("e")["name"], F.col("e")["code"]
    loc = loc.where(name.isNotNull() & (name != "")).select(
        "server_id", "pos", F.when(code.isNotNull() & (code != ""), code).otherwise(name).alias("key"),
        name.alias("label"),
    )
    loc = loc.groupBy("server_id", "key").agg(F.max_by("label", "pos").alias("label"))
    has_en = loc.where(F.col("key") == "en").select("server_id")
    en = latest.where(F.col("v").isNotNull()).select("server_id").join(has_en, "server_id", "left_anti").select(
        "server_id", F.lit("en").alias("key"), F.lit("en").alias("label")
    )
    locales = loc.unionByName(en).select("server_id", F.lit("Locales").alias("kind"), "key", "label")
    return maps.unionByName(locales)


def provisioning_plan(
    services: DataFrame, products: DataFrame, host_clients: DataFrame, servers: DataFrame, settings: DataFrame
) -> DataFrame:
    """Provider accounts to create for Pending services, by server API version."""
    req = services.where(status_is("status", "Pending")).join(
        (products.where(F.col("module") == MODULE).select("product_id")), "product_id"
    ).select("service_id", "client_id", "product_id", "server_id", empty_to_null("org_name").alias("name"))
    s = settings.select(
        "product_id", "server_id", F.lit(True).alias("has_settings"), "organization_type", "user_group_id",
        "default_plan_id", "group_plan_ids", "role_ids", "time_zone", "locale",
    )
    j = (
        req.join(s, ["product_id", "server_id"], "left")
        .join(host_clients.select("client_id", F.col("email").alias("login")), "client_id", "left")
        .join(_api_version(servers), "server_id", "left")
    )
    single = F.coalesce(F.col("organization_type") == 1, F.lit(False))
    v = F.col("api")
    creates = F.when(single, F.lit("user")).when(v > NEWER_API, F.lit("organization")).otherwise(F.lit("group"))
    plan = F.when(single, F.col("default_plan_id")).when(v > DEFAULT_PLAN_API, F.col("default_plan_id")).otherwise(
        F.try_element_at("group_plan_ids", F.lit(1))
    )
    reason = F.when(F.col("has_settings").isNull(), F.lit("no_settings")).when(
        ~single & F.col("name").isNull(), F.lit("blank_name")
    )
    return j.select(
        "service_id", "client_id", "server_id", "login", creates.alias("creates"),
        F.when(single, F.col("user_group_id")).alias("group_id"),
        F.when(~single, F.col("name")).alias("org_name"),
        plan.alias("plan_id"),
        F.when(v > BUCKET_API, F.lit("bucket")).otherwise(F.lit("billing_plan")).alias("plan_field"),
        "role_ids", "time_zone", "locale",
        F.when(reason.isNull(), F.lit("planned")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
    )


def link_integrity_audit(links: DataFrame, services: DataFrame, cloud_objects: DataFrame) -> DataFrame:
    """Links with problems, listed in a fixed order."""
    svc = services.select(
        "service_id", F.col("client_id").alias("s_client"), F.col("server_id").alias("s_server"),
        status_is("status", "Terminated").alias("terminated"), F.lit(True).alias("found"),
    )
    users = cloud_objects.where(F.col("kind") == "user").select(
        "server_id", F.col("object_id").alias("cloud_user_id")
    ).distinct().withColumn("has_user", F.lit(True))
    j = links.join(svc, "service_id", "left").join(users, ["server_id", "cloud_user_id"], "left")
    problems = F.array_compact(F.array(
        F.when(F.col("found").isNull(), F.lit("no_service")),
        F.when(F.col("found") & (F.col("s_client") != F.col("client_id")), F.lit("client_mismatch")),
        F.when(F.col("found") & (F.col("s_server") != F.col("server_id")), F.lit("server_mismatch")),
        F.when(F.col("has_user").isNull(), F.lit("no_provider_user")),
        F.when(F.coalesce(F.col("terminated"), F.lit(False)), F.lit("service_terminated")),
    ))
    return j.select("link_id", "service_id", problems.alias("problems")).where(F.size("problems") > 0)


def link_cleanup_plan(links: DataFrame, services: DataFrame) -> DataFrame:
    """Delete links of removed or terminated services; keep the rest."""
    svc = services.select("service_id", status_is("status", "Terminated").alias("terminated"), F.lit(True).alias("found"))
    j = links.join(svc, "service_id", "left")
    reason = F.when(F.col("found").isNull(), F.lit("service_removed")).when(
        F.coalesce(F.col("terminated"), F.lit(False)), F.lit("service_terminated")
    )
    return j.select(
        "link_id", "service_id",
        F.when(reason.isNull(), F.lit("keep")).otherwise(F.lit("delete")).alias("action"),
        reason.alias("reason"),
    )


# Reference SQL (DuckDB) for the link maintenance plans above.
LINK_CLEANUP_PLAN_SQL = """
SELECT l.link_id, l.service_id,
       CASE WHEN s.service_id IS NULL OR lower(trim(s.status)) = 'terminated' THEN 'delete' ELSE 'keep' END AS action,
       CASE WHEN s.service_id IS NULL THEN 'service_removed'
            WHEN lower(trim(s.status)) = 'terminated' THEN 'service_terminated' END AS reason
FROM links l LEFT JOIN services s ON s.service_id = l.service_id
"""

LINK_INTEGRITY_AUDIT_SQL = """
WITH u AS (SELECT DISTINCT server_id, object_id FROM cloud_objects WHERE kind = 'user'),
j AS (
  SELECT l.link_id, l.service_id, list_filter([
           CASE WHEN s.service_id IS NULL THEN 'no_service' END,
           CASE WHEN s.client_id <> l.client_id THEN 'client_mismatch' END,
           CASE WHEN s.server_id <> l.server_id THEN 'server_mismatch' END,
           CASE WHEN u.object_id IS NULL THEN 'no_provider_user' END,
           CASE WHEN lower(trim(s.status)) = 'terminated' THEN 'service_terminated' END], lambda x: x IS NOT NULL) AS problems
  FROM links l LEFT JOIN services s ON s.service_id = l.service_id
  LEFT JOIN u ON u.server_id = l.server_id AND u.object_id = l.cloud_user_id)
SELECT * FROM j WHERE len(problems) > 0
"""


def apply_link_changes(links: DataFrame, changes: DataFrame, cloud_objects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply a change log to the link table.

    ``changes``: (change_id, op, link_id, service_id, client_id, cloud_user_id,
    server_id, billing_type, is_trial) with op 'insert', 'update' or 'delete'.
    Only the latest change of each link counts.  Inserts and updates naming a
    provider user the server does not list, one that another remaining link
    held before, or one that two changes name, are rejected and leave the link
    as it was; so a user passes from link to link only over a deletion.  Returns (links, rejects).
    """
    cols = ["link_id", "service_id", "client_id", "cloud_user_id", "server_id", "billing_type", "is_trial"]
    latest = changes.groupBy("link_id").agg(F.max_by(F.struct(*[c for c in changes.columns]), "change_id").alias("c"))
    latest = latest.select("c.*")
    users = cloud_objects.where(F.col("kind") == "user").select(
        "server_id", F.col("object_id").alias("cloud_user_id")
    ).distinct().withColumn("known", F.lit(True))
    upserts = latest.where(F.col("op").isin("insert", "update")).join(users, ["server_id", "cloud_user_id"], "left")
    unknown = upserts.where(F.col("known").isNull())
    known = upserts.where(F.col("known").isNotNull())
    # A change may only take a provider user that no other remaining link held before, so a rejected one can always go back.
    deleted = latest.where(F.col("op") == "delete").select("link_id")
    held = links.join(deleted, "link_id", "left_anti").select("cloud_user_id", "server_id", F.col("link_id").alias("holder"))
    taken = known.join(held, ["cloud_user_id", "server_id"]).where("holder != link_id").select("link_id").distinct()
    wanted = known.groupBy("cloud_user_id", "server_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    duplicate = known.select("link_id", "change_id", "cloud_user_id", "server_id").join(
        wanted, ["cloud_user_id", "server_id"], "left_semi").select("link_id", "change_id").unionByName(
        known.join(taken, "link_id", "left_semi").select("link_id", "change_id")).distinct()
    accepted = known.join(duplicate, "link_id", "left_anti").select(*cols)
    replaced = accepted.select("link_id").unionByName(deleted)
    out = links.join(replaced, "link_id", "left_anti").select(*cols).unionByName(accepted)
    rejects = unknown.select("change_id", "link_id", F.lit("unknown_provider_user").alias("reason")).unionByName(
        duplicate.select("change_id", "link_id", F.lit("duplicate_provider_user").alias("reason")))
    return out, rejects


def _commands_sql():
    from meterbill.operators.dunning import DAILY_COLLECTIONS_SQL, SERVICES_TO_UNSUSPEND_SQL

    return """
WITH c AS (""" + DAILY_COLLECTIONS_SQL + """),
u AS (""" + SERVICES_TO_UNSUSPEND_SQL + """),
act AS (SELECT service_id, action FROM c UNION ALL SELECT service_id, action FROM u),
lk AS (SELECT service_id, server_id, min(link_id) AS link_id, arg_min(cloud_user_id, link_id) AS cloud_user_id
       FROM links GROUP BY ALL)
SELECT act.service_id, act.action, s.server_id, lk.cloud_user_id,
       CASE WHEN lk.link_id IS NULL THEN 'rejected' ELSE 'command' END AS status,
       CASE WHEN lk.link_id IS NULL THEN 'user not found' END AS reason
FROM act LEFT JOIN services s USING (service_id)
LEFT JOIN lk ON lk.service_id = act.service_id AND lk.server_id = s.server_id
"""


# Reference SQL (DuckDB) for the commands of the run on 2024-03-01 12:00 UTC.
STATUS_CHANGE_COMMANDS_SQL = _commands_sql()

NOTIFICATIONS_SQL = """
SELECT c.service_id, c.action, s.client_id, h.email,
       'Account has been ' || CASE c.action WHEN 'suspend' THEN 'suspended' WHEN 'unsuspend' THEN 'unsuspended' ELSE 'terminated' END AS template
FROM (""" + STATUS_CHANGE_COMMANDS_SQL + """) c LEFT JOIN services s USING (service_id) LEFT JOIN host_clients h ON h.client_id = s.client_id
WHERE c.status = 'command'
"""

LINKS_AFTER_CLEANUP_SQL = """
SELECT l.* FROM links l JOIN (""" + LINK_CLEANUP_PLAN_SQL + """) c USING (link_id) WHERE c.action = 'keep'
"""


def _teardown_sql():
    from meterbill.operators.dunning import DAILY_COLLECTIONS_SQL, SERVICES_TO_UNSUSPEND_SQL

    validation = """
WITH c AS (""" + DAILY_COLLECTIONS_SQL + """),
un AS (""" + SERVICES_TO_UNSUSPEND_SQL + """),
act AS (SELECT service_id, action FROM c UNION ALL SELECT service_id, action FROM un),
lk AS (SELECT service_id, server_id, min(link_id) AS link_id, arg_min(cloud_user_id, link_id) AS cloud_user_id
       FROM links GROUP BY ALL),
cmd AS (SELECT act.service_id, act.action, s.server_id, lk.cloud_user_id, lk.link_id
        FROM act JOIN services s USING (service_id)
        JOIN lk ON lk.service_id = act.service_id AND lk.server_id = s.server_id),
term AS (SELECT service_id, arg_min(server_id, (server_id, cloud_user_id, link_id)) AS server_id,
                arg_min(cloud_user_id, (server_id, cloud_user_id, link_id)) AS cloud_user_id,
                arg_min(link_id, (server_id, cloud_user_id, link_id)) AS link_id
         FROM cmd WHERE action IN ('terminate', 'terminate_trial') GROUP BY service_id),
o AS (SELECT DISTINCT server_id, kind, object_id, parent_id, label, pos FROM cloud_objects),
u AS (SELECT server_id, object_id AS cloud_user_id, parent_id AS group_id FROM o WHERE kind = 'user'),
g AS (SELECT server_id, object_id AS group_id, label FROM o WHERE kind = 'group'),
oc AS (SELECT server_id, parent_id AS group_id, count(*) AS n FROM o WHERE kind = 'organization' GROUP BY ALL),
best AS (SELECT server_id, parent_id AS group_id, arg_max(object_id, (pos, object_id)) AS org_id
         FROM o WHERE kind = 'organization' GROUP BY ALL),
p AS (SELECT product_id, trim(option7) = '1' AS single FROM products WHERE module = 'cloud'),
sv AS (SELECT service_id, product_id, NULLIF(trim(org_name), '') AS name FROM services),
api AS (SELECT server_id, TRY_CAST(trim(api_version) AS DECIMAL(4,2)) AS api FROM servers),
v AS (SELECT term.service_id, term.server_id, term.cloud_user_id, u.group_id, best.org_id, term.link_id,
             coalesce(p.single, false) AS single, api.api,
             CASE WHEN coalesce(p.single, false) THEN 'ok'
                  WHEN sv.name IS NULL THEN 'blank_name'
                  WHEN u.group_id IS NULL OR u.group_id <= 0 THEN 'no_group'
                  WHEN g.label IS DISTINCT FROM sv.name THEN 'label_mismatch'
                  WHEN api.api > 5.99 AND coalesce(oc.n, 0) <> 1 THEN 'org_count'
                  ELSE 'ok' END AS verdict
      FROM term LEFT JOIN sv USING (service_id) LEFT JOIN p USING (product_id)
      LEFT JOIN u USING (server_id, cloud_user_id) LEFT JOIN g USING (server_id, group_id)
      LEFT JOIN oc USING (server_id, group_id) LEFT JOIN best USING (server_id, group_id)
      LEFT JOIN api USING (server_id))"""
    validation_sql = validation + """
SELECT service_id, server_id, cloud_user_id, group_id, org_id, verdict FROM v
"""
    steps_sql = validation + """,
ok AS (SELECT * FROM v WHERE verdict = 'ok'),
mo AS (SELECT * FROM ok WHERE NOT single AND org_id IS NOT NULL),
vd AS (SELECT mo.service_id, o.server_id, o.object_id AS vdc_id FROM mo JOIN o ON o.kind = 'vdc'
       AND o.server_id = mo.server_id AND o.parent_id = mo.org_id),
ca AS (SELECT mo.service_id, o.server_id, o.object_id AS catalog_id FROM mo JOIN o ON o.kind = 'catalog'
       AND o.server_id = mo.server_id AND o.parent_id = mo.org_id)
SELECT vd.service_id, 1 AS step, 'network' AS kind, o.object_id AS resource_id
FROM vd JOIN o ON o.kind = 'network' AND o.server_id = vd.server_id AND o.parent_id = vd.vdc_id
UNION SELECT vd.service_id, 2, 'gateway', o.object_id
FROM vd JOIN o ON o.kind = 'gateway' AND o.server_id = vd.server_id AND o.parent_id = vd.vdc_id
UNION SELECT ca.service_id, 3, 'media', o.object_id
FROM ca JOIN o ON o.kind = 'media' AND o.server_id = ca.server_id AND o.parent_id = ca.catalog_id
UNION SELECT ca.service_id, 4, 'template', o.object_id
FROM ca JOIN o ON o.kind = 'template' AND o.server_id = ca.server_id AND o.parent_id = ca.catalog_id
UNION SELECT service_id, 5, 'catalog', catalog_id FROM ca
UNION SELECT ok.service_id, 6, 'user', o.object_id FROM ok JOIN o ON o.kind = 'user' AND o.server_id = ok.server_id
      AND o.parent_id = ok.group_id WHERE NOT ok.single
UNION SELECT service_id, 7, 'vdc', vdc_id FROM vd
UNION SELECT service_id, 8, 'link', link_id FROM ok WHERE link_id IS NOT NULL
UNION SELECT service_id, 9, 'organization', org_id FROM mo WHERE api > 5.99
UNION SELECT service_id, 10, 'group', group_id FROM ok WHERE NOT single AND group_id IS NOT NULL
UNION SELECT service_id, 6, 'user', cloud_user_id FROM ok WHERE single
"""
    return validation_sql, steps_sql


# Reference SQL (DuckDB) for the termination path of 2024-03-01 12:00 UTC.
TEARDOWN_VALIDATION_SQL, TEARDOWN_STEPS_SQL = _teardown_sql()

PRODUCT_SERVER_SETTINGS_SQL = """
WITH p AS (SELECT product_id, option24 AS j FROM products
           WHERE module = 'cloud' AND option24 IS NOT NULL AND json_valid(option24) AND json_type(option24) = 'OBJECT'),
e AS (SELECT product_id, k, json_extract(j, '$."' || k || '"') AS v FROM p, unnest(json_keys(j)) t(k))
SELECT product_id, TRY_CAST(trim(k) AS BIGINT) AS server_id,
       TRY_CAST(trim(v->>'OrganizationType') AS INT) AS organization_type,
       CASE trim(v->>'BillingType') WHEN '1' THEN 'postpaid' WHEN '2' THEN 'prepaid' END AS billing_type,
       NULLIF(TRY_CAST(trim(v->>'HyperVisor') AS BIGINT), 0) AS hypervisor_id,
       NULLIF(TRY_CAST(trim(v->>'BillingPlanDefault') AS BIGINT), 0) AS default_plan_id,
       NULLIF(TRY_CAST(trim(v->>'UserGroups') AS BIGINT), 0) AS user_group_id,
       coalesce(list_transform(CAST(v->'GroupBillingPlans' AS VARCHAR[]), lambda x: TRY_CAST(trim(x) AS BIGINT)), []::BIGINT[]) AS group_plan_ids,
       coalesce(list_transform(CAST(v->'Roles' AS VARCHAR[]), lambda x: TRY_CAST(trim(x) AS BIGINT)), []::BIGINT[]) AS role_ids,
       v->>'TimeZone' AS time_zone, NULLIF(v->>'Locale', '') AS locale,
       TRY_CAST(trim(v->>'DueDays') AS INT) AS due_days,
       TRY_CAST(trim(v->>'SuspendDays') AS INT) AS suspend_days,
       TRY_CAST(trim(v->>'TerminateDays') AS INT) AS terminate_days
FROM e
"""

ACCOUNT_PROVISIONING_PLAN_SQL = """
WITH st AS (""" + PRODUCT_SERVER_SETTINGS_SQL + """),
r AS (SELECT s.service_id, s.client_id, s.product_id, s.server_id, NULLIF(trim(s.org_name), '') AS name
      FROM services s JOIN products p ON p.product_id = s.product_id AND p.module = 'cloud'
      WHERE lower(trim(s.status)) = 'pending'),
j AS (SELECT r.*, st.product_id IS NOT NULL AS has_settings, coalesce(st.organization_type = 1, false) AS single,
             st.user_group_id, st.default_plan_id, st.group_plan_ids, st.role_ids, st.time_zone, st.locale,
             c.email AS login, TRY_CAST(trim(sv.api_version) AS DECIMAL(4,2)) AS v
      FROM r LEFT JOIN st USING (product_id, server_id)
      LEFT JOIN host_clients c USING (client_id) LEFT JOIN servers sv USING (server_id)),
x AS (SELECT *, CASE WHEN NOT has_settings THEN 'no_settings' WHEN NOT single AND name IS NULL THEN 'blank_name' END AS reason
      FROM j)
SELECT service_id, client_id, server_id, login,
       CASE WHEN single THEN 'user' WHEN v > 5.99 THEN 'organization' ELSE 'group' END AS creates,
       CASE WHEN single THEN user_group_id END AS group_id,
       CASE WHEN NOT single THEN name END AS org_name,
       CASE WHEN single OR v > 6.1 THEN default_plan_id ELSE group_plan_ids[1] END AS plan_id,
       CASE WHEN v > 5.5 THEN 'bucket' ELSE 'billing_plan' END AS plan_field,
       role_ids, time_zone, locale,
       CASE WHEN reason IS NULL THEN 'planned' ELSE 'rejected' END AS status, reason
FROM x
"""

SERVER_CATALOG_SQL = """
WITH c AS (SELECT item_id AS server_id, arg_max(data, cache_id) AS data FROM module_cache
           WHERE type = 'serverData' GROUP BY item_id),
v AS (SELECT server_id, data FROM c WHERE json_valid(data)),
kinds AS (SELECT * FROM (VALUES ('BillingPlans'), ('BillingCompanyPlans'), ('HyperVisors'), ('Roles'), ('UserGroups')) t(kind)),
maps AS (SELECT v.server_id, kinds.kind, k AS key, json_extract_string(v.data, '$.' || kinds.kind || '."' || k || '"') AS label
         FROM v, kinds, unnest(coalesce(json_keys(v.data, '$.' || kinds.kind), [])) t(k)
         WHERE json_type(v.data, '$.' || kinds.kind) = 'OBJECT'),
loc AS (SELECT v.server_id, i, json_extract_string(v.data, '$.Locales[' || i || '].code') AS code,
               json_extract_string(v.data, '$.Locales[' || i || '].name') AS name
        FROM v, range(coalesce(json_array_length(v.data, '$.Locales'), 0)::BIGINT) t(i)),
lk AS (SELECT server_id, CASE WHEN code IS NOT NULL AND code <> '' THEN code ELSE name END AS key, name, i
       FROM loc WHERE name IS NOT NULL AND name <> ''),
ll AS (SELECT server_id, key, arg_max(name, i) AS label FROM lk GROUP BY ALL)
SELECT server_id, kind, key, label FROM maps
UNION ALL SELECT server_id, 'Locales', key, label FROM ll
UNION ALL SELECT server_id, 'Locales', 'en', 'en' FROM v
          WHERE NOT EXISTS (SELECT 1 FROM ll WHERE ll.server_id = v.server_id AND ll.key = 'en')
"""

ORPHANED_OBJECTS_SQL = """
WITH RECURSIVE o AS (
  SELECT server_id, kind, object_id, parent_id,
         CASE WHEN kind IN ('user', 'organization') THEN 'group' WHEN kind = 'vm' THEN 'user' WHEN kind IN ('vdc', 'catalog') THEN 'organization'
              WHEN kind IN ('network', 'gateway') THEN 'vdc' WHEN kind IN ('media', 'template') THEN 'catalog' END AS parent_kind
  FROM cloud_objects
  QUALIFY row_number() OVER (PARTITION BY server_id, kind, object_id ORDER BY listed_at DESC, parent_id DESC NULLS LAST) = 1),
live AS (
  SELECT DISTINCT o.* FROM o JOIN links l ON o.kind = 'user' AND l.server_id = o.server_id AND l.cloud_user_id = o.object_id
  JOIN services s ON s.service_id = l.service_id AND s.client_id = l.client_id AND s.server_id = l.server_id
  WHERE lower(trim(s.status)) IN ('active', 'suspended')),
used AS (
  SELECT server_id, kind, object_id FROM live
  UNION SELECT o.server_id, o.kind, o.object_id FROM o WHERE o.kind = 'group' AND (
    (o.server_id, o.object_id) IN (SELECT (server_id, parent_id) FROM live WHERE parent_id IS NOT NULL)
    OR (o.server_id, o.object_id) IN (SELECT (server_id, user_group_id) FROM (""" + PRODUCT_SERVER_SETTINGS_SQL + """) WHERE user_group_id IS NOT NULL))
  UNION SELECT o.server_id, o.kind, o.object_id FROM o JOIN used u
    ON u.server_id = o.server_id AND u.kind = o.parent_kind AND u.object_id = o.parent_id WHERE o.kind NOT IN ('user', 'group')),
free AS (SELECT * FROM o WHERE (server_id, kind, object_id) NOT IN (SELECT (server_id, kind, object_id) FROM used)),
up AS (
  SELECT server_id, kind, object_id, kind AS top_kind, object_id AS top_id, parent_kind, parent_id, 0 AS steps FROM free
  UNION ALL SELECT up.server_id, up.kind, up.object_id, f.kind, f.object_id, f.parent_kind, f.parent_id, steps + 1
  FROM up JOIN free f ON f.server_id = up.server_id AND f.kind = up.parent_kind AND f.object_id = up.parent_id)
SELECT server_id, kind, object_id, arg_max(top_kind, steps) AS top_kind, arg_max(top_id, steps) AS top_id FROM up GROUP BY ALL
"""
