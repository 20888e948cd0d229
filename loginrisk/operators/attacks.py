"""Marks of attacks in login sessions: worn-down users, bursts over many accounts, and campaigns.

All of them look back or ahead by one hour. Sessions are cut into hours and the
results stitched together, so a shared account or a busy address is worked on
by many tasks and no pairs of sessions are built.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import runtime
from . import graph, ordering

HOUR = timedelta(hours=1)


def _address() -> Column:
    """The network address at the end of a session's location; empty if it has none."""
    return F.regexp_extract("location_or_ip", r"(\d{1,3}(?:\.\d{1,3}){3})\)?$", 1)


def approvals_after_denials(sessions: DataFrame) -> DataFrame:
    """Approved sessions that follow denied ones of the same user within less than an hour.

    Each denied session also counts in the next hour's rows, so every window
    lies within one hour of one user.
    """
    s = sessions.filter("user_id IS NOT NULL AND ts IS NOT NULL AND (is_approved OR is_denied)").select(
        "auth_id", "user_id", "ts", "is_approved", "is_denied", "phone_versions")
    hour = F.date_trunc("hour", "ts").cast("timestamp_ntz")
    own = s.withColumn("hour", hour).withColumn("is_answer", F.col("is_approved"))
    carried = s.filter("is_denied").withColumn("hour", hour + F.lit(HOUR)).withColumn("is_answer", F.lit(False))
    frame = "ORDER BY ts RANGE BETWEEN INTERVAL '3599.999999' SECOND PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING"
    same_user = f"OVER (PARTITION BY user_id, hour {frame})"
    same_device = f"OVER (PARTITION BY user_id, hour, phone_versions {frame})"
    return (own.unionByName(carried)
            .withColumn("denials", F.expr(f"count_if(is_denied) {same_user}"))
            .withColumn("first_denial", F.expr(f"min(CASE WHEN is_denied THEN ts END) {same_user}"))
            .withColumn("other_device", F.expr(f"count_if(is_denied) {same_device}") == 0)
            .filter("is_answer AND denials > 0")
            .select("auth_id", "user_id", "ts", "denials", "first_denial", "other_device"))


def denial_bursts(sessions: DataFrame) -> DataFrame:
    """Per network address, the most users denied within one hour and when that began.

    A user's denied session is the first in the hours that begin after the
    user's previous one there, and at most an hour earlier. Counting how many
    of these spans cover a moment gives the distinct users of its hour.
    """
    denied = sessions.filter("is_denied").select(_address().alias("address"), "user_id", "ts").filter("address != ''")
    totals = denied.groupBy("address").agg(F.count("*").alias("denials"), F.count_distinct("user_id").alias("users"))
    times = denied.filter("ts IS NOT NULL").distinct()
    spans = ordering.with_previous(times.filter("user_id IS NOT NULL"), ["address", "user_id"], ["ts"], ["ts"],
                                   ordering.hour_bucket("ts"))
    steps = spans.select("address", F.inline(F.array(
        F.struct(F.greatest("prev_ts", F.col("ts") - F.lit(HOUR)).alias("ts"), F.lit(1).alias("step")),
        F.struct(F.col("ts"), F.lit(-1).alias("step"))))).groupBy("address", "ts").agg(F.sum("step").alias("step"))
    # Steps take effect after their moment, so starting times come first among equal ones.
    starts = times.select("address", "ts").distinct().withColumn("is_step", F.lit(False)).withColumn("step", F.lit(0).cast("long"))
    covered = ordering.running_sums(starts.unionByName(steps.withColumn("is_step", F.lit(True))), ["address"],
                                    ["ts", "is_step"], {"peak": F.col("step")}, ordering.hour_bucket("ts"))
    peaks = covered.filter("NOT is_step").groupBy("address").agg(
        F.max("peak").alias("peak_users"), F.min_by("ts", F.struct(-F.col("peak"), "ts")).alias("peak_start"))
    return totals.join(peaks, "address", "left").select("address", "denials", "users", "peak_users", "peak_start")


def _chains(pieces: DataFrame, who: str) -> DataFrame:
    """Per ``who`` and hour, the name of the chain of denied sessions that it belongs to.

    Sessions of one hour always hang together, so only neighbouring hours are
    compared. A chain is named by a session of its first hour.
    """
    hours = pieces.filter(F.col(who).isNotNull()).groupBy(who, "hour").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.min("auth_id").alias("name"))
    in_order = Window.partitionBy(who).orderBy("hour")
    goes_on = F.col("first_ts") < F.lag("last_ts").over(in_order) + F.lit(HOUR)
    return (hours.withColumn("start", F.when(~F.coalesce(goes_on, F.lit(False)), F.col("name")))
            .select(who, "hour", F.last("start", ignorenulls=True).over(in_order).alias(f"{who}_chain")))


def attack_campaigns(sessions: DataFrame) -> DataFrame:
    """Denied sessions grouped as far as shared users and addresses lead, each step in less than an hour.

    One row per campaign, named by its lowest ``auth_id``. Sessions are first
    summed up per user, address and hour; chains of hours per user and per
    address are then linked wherever a session belongs to both. A session
    with neither user nor address is a campaign of its own, and sessions
    without a time are left out.
    """
    denied = sessions.filter("is_denied AND ts IS NOT NULL").select("auth_id", "user_id", "ts", F.nullif(_address(), F.lit("")).alias("address"))
    alone = F.when(F.col("user_id").isNull() & F.col("address").isNull(), F.col("auth_id"))
    pieces = runtime.materialize(denied.groupBy("user_id", "address", F.date_trunc("hour", "ts").alias("hour"), alone.alias("alone")).agg(
        F.min("auth_id").alias("auth_id"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("denials")))
    for who in ("user_id", "address"):
        pieces = pieces.join(runtime.materialize(_chains(pieces, who)), [who, "hour"], "left")
    pieces = runtime.materialize(pieces.withColumn("node", F.coalesce("user_id_chain", "address_chain", "alone")))
    groups = runtime.materialize(graph.groups_of(pieces.select("user_id_chain", "address_chain")))
    return (pieces.join(groups, "node", "left").groupBy(F.coalesce("first", "node").alias("_group")).agg(
        F.min("auth_id").alias("campaign"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.sum("denials").alias("denials"), F.count_distinct("user_id").alias("users"), F.count_distinct("address").alias("addresses"))
        .drop("_group"))
