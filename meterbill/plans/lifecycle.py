"""Account lifecycle jobs: provider commands, teardown and provisioning plans,
settings, catalog and link maintenance, with their standard entry points."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill.operators import dunning, lifecycle
from meterbill.plans.collections import collections, matches, unsuspensions
from meterbill.plans.context import COLLECTIONS_AS_OF
from meterbill.session import job_folder, shared
from meterbill.sources.tables import Tables


def day_actions(t: Tables, as_of: datetime = COLLECTIONS_AS_OF) -> DataFrame:
    """The day's collection actions plus unsuspensions of paid services."""
    c = collections(t, as_of).select("service_id", "action")
    u = unsuspensions(t, matches(t)).select("service_id", "action")
    return c.unionByName(u)


def commands(t: Tables, as_of: datetime = COLLECTIONS_AS_OF) -> DataFrame:
    return lifecycle.status_change_commands(day_actions(t, as_of), t.services, t.links)


def validation(t: Tables, cmds: DataFrame) -> DataFrame:
    return lifecycle.teardown_validation(cmds, t.services, t.products, t.cloud_objects, t.servers)


def status_change_commands(spark: SparkSession, path: str) -> DataFrame:
    return commands(Tables(spark, path)).drop("link_id")


def notifications(spark: SparkSession, path: str) -> DataFrame:
    """The day's mails about suspended, unsuspended and terminated accounts."""
    t = Tables(spark, path)
    return lifecycle.notifications(commands(t), t.services, t.host_clients)


def orphaned_provider_objects(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return lifecycle.orphaned_objects(t.cloud_objects, t.links, t.services, lifecycle.product_server_settings(t.products))


def teardown_validation(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return validation(t, commands(t)).select(
        "service_id", "server_id", "cloud_user_id", "group_id", "org_id", "verdict"
    )


def teardown_steps(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return lifecycle.teardown_steps(shared(validation(t, commands(t))), t.cloud_objects)


def account_teardown_run(spark: SparkSession, path: str, run_id: str = "daily-2024-03-01") -> DataFrame:
    """The daily termination path: commands, notifications, refusals, steps and
    remaining links go to a new folder under the shared checkpoint folder."""
    from meterbill.plans.context import Context
    from meterbill.plans.jobs import teardown_job

    t = Tables(spark, path)
    return teardown_job(Context(t), job_folder(spark, "teardown"), run_id, day_actions(t))


def product_server_settings(spark: SparkSession, path: str) -> DataFrame:
    return lifecycle.product_server_settings(Tables(spark, path).products)


def server_catalog(spark: SparkSession, path: str) -> DataFrame:
    return lifecycle.server_catalog(Tables(spark, path).module_cache)


def provisioning(t: Tables) -> DataFrame:
    return lifecycle.provisioning_plan(
        t.services, t.products, t.host_clients, t.servers, lifecycle.product_server_settings(t.products)
    )


def account_provisioning_plan(spark: SparkSession, path: str, run_id: str = "provisioning") -> DataFrame:
    """Accounts to create; the plan, its links and refusals go to a new folder under the shared checkpoint folder."""
    from meterbill.plans.jobs import provisioning_job

    return provisioning_job(provisioning(Tables(spark, path)), job_folder(spark, "provisioning"), run_id)


def link_integrity_audit(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return lifecycle.link_integrity_audit(t.links, t.services, t.cloud_objects)


def link_cleanup_plan(spark: SparkSession, path: str, run_id: str = "cleanup") -> DataFrame:
    """Links to delete or keep; the remaining and the deleted ones go to a new folder under the shared checkpoint folder."""
    from meterbill.plans.jobs import link_cleanup_job

    t = Tables(spark, path)
    return link_cleanup_job(t.links, t.services, job_folder(spark, "link-cleanup"), run_id)


def links_after_cleanup(spark: SparkSession, path: str) -> DataFrame:
    """The link table after applying the cleanup plan's deletions through the
    change-log operator (rejected changes leave their link unchanged)."""
    t = Tables(spark, path)
    plan = lifecycle.link_cleanup_plan(t.links, t.services).where(F.col("action") == "delete")
    changes = plan.join(t.links, ["link_id", "service_id"]).select(
        F.col("link_id").alias("change_id"), F.lit("delete").alias("op"), "link_id", "service_id", "client_id",
        "cloud_user_id", "server_id", "billing_type", "is_trial",
    )
    out, _ = lifecycle.apply_link_changes(t.links, changes, t.cloud_objects)
    return out
