"""Apply an ordered log of link changes to the whole link table at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbill.session import shared

SLOT = ["server_id", "wanted_user_id"]


def replay_link_changes(links: DataFrame, changes: DataFrame) -> DataFrame:
    """What each link's change did, as if the log had been applied one change at a time.

    ``changes``: link_id, at (unique place in the log), change ('delete' or
    'move') and wanted_user_id, with at most one change per link.  A move
    succeeds if no other link has the wanted provider user of its server at
    that moment; otherwise the link keeps its user for good.  Returns link_id,
    server_id, change, wanted_user_id, outcome ('applied' or 'rejected') and
    cloud_user_id, the user after the whole log (null once deleted), for every
    link; change and outcome are null where the log does not name the link.

    A user can only pass to the first link that asks for it after its holder's
    own change, so each move waits for one earlier move at most.  These chains
    are followed by doubling: the number of joins grows with the logarithm of
    the longest one.
    """
    links = links.select("link_id", "server_id", "cloud_user_id").join(
        changes.select("link_id", "at", "change", "wanted_user_id"), "link_id", "left")
    held = links.where("cloud_user_id is not null").select(
        "server_id", F.col("cloud_user_id").alias("wanted_user_id"), F.col("link_id").alias("holder"),
        F.col("at").alias("left_at"), (F.col("change") == "move").alias("moves"),
        F.coalesce((F.col("change") == "move") & (F.col("wanted_user_id") == F.col("cloud_user_id")), F.lit(False)).alias("stays"))
    moves = links.where("change = 'move' and wanted_user_id is not null and not (wanted_user_id <=> cloud_user_id)")
    able = moves.join(held, SLOT, "left").where("holder is null or (left_at < at and not stays)")
    first = able.groupBy(*SLOT).agg(F.min(F.struct("at", "link_id", F.when(F.col("moves"), F.col("holder")).alias("waits_for"))).alias("m"))
    state = shared(first.select("m.link_id", "m.waits_for", F.lit(True).alias("ok")))
    while not state.where("waits_for is not null").isEmpty():
        ahead = state.select(F.col("link_id").alias("waits_for"), F.col("waits_for").alias("then"), F.col("ok").alias("ahead_ok"))
        state = shared(state.join(ahead, "waits_for", "left").select(
            "link_id", F.col("then").alias("waits_for"),
            F.when(F.col("waits_for").isNull(), F.col("ok")).otherwise(F.coalesce("ahead_ok", F.lit(False))).alias("ok")))
    taken = state.where("ok").select("link_id", F.lit(True).alias("taken"))
    applied = (F.col("change") == "delete") | F.col("taken").isNotNull() | (
        F.col("wanted_user_id").isNotNull() & F.col("wanted_user_id").eqNullSafe(F.col("cloud_user_id")))
    return links.join(taken, "link_id", "left").select(
        "link_id", "server_id", "change", "wanted_user_id",
        F.when(applied, "applied").when(F.col("change").isNotNull(), "rejected").alias("outcome"),
        F.when(F.col("change") == "delete", None).when(F.col("taken"), F.col("wanted_user_id"))
        .otherwise(F.col("cloud_user_id")).alias("cloud_user_id"))
