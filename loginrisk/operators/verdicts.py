"""The verdict store: latest verdicts, verdict re-derivation and verdict counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from . import settings as st

VERDICT_COLUMNS = ("verdict_id", "detector", "user_id", "auth_id", "ts", "hour_of_timestamp", "session_duration",
                   "is_denied", "ios_sum", "phone_versions", "location_or_ip", "score", "prediction", "scored_at")


def current_verdicts(past: DataFrame) -> DataFrame:
    """Latest verdict per (detector, auth_id): latest scored_at, then larger verdict_id."""
    w = Window.partitionBy("detector", "auth_id").orderBy(F.desc("scored_at"), F.desc("verdict_id"))
    return past.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(*VERDICT_COLUMNS)


def verdict_of(total: Column, second_check: Column, invalid: Column) -> Column:
    """Three-way verdict of a total score; NULL or NaN totals are errors, never valid."""
    return (F.when(total.isNull() | F.isnan(total), F.lit(config.ERROR))
            .when(total <= invalid, F.lit(config.INVALID))
            .when(total <= second_check, F.lit(config.SECOND_CHECK))
            .otherwise(F.lit(config.VALID)))


def risk_verdicts(current: DataFrame, settings: DataFrame) -> DataFrame:
    """Re-derive each stored verdict from its score and flag disagreements."""
    th = F.broadcast(st.thresholds(settings))
    j = current.join(th, "detector", "left")
    verdict = F.when(F.col("threshold_invalid").isNotNull(),
                     verdict_of(F.col("score"), F.col("threshold_second_check"), F.col("threshold_invalid")))
    return j.select("detector", "auth_id", "score", verdict.alias("verdict"),
                    F.col("prediction").alias("stored_prediction"),
                    (verdict == F.col("prediction")).alias("agrees"))


def user_verdict_counts(current: DataFrame) -> DataFrame:
    p = F.col("prediction")
    return current.groupBy("detector", "user_id").agg(
        F.count("*").alias("total"),
        F.count_if(p.isin(config.SECOND_CHECK, config.INVALID)).alias("anomalous"),
        F.count_if(p == config.VALID).alias("valid"),
        F.count_if(p == config.SECOND_CHECK).alias("need_second_check"),
        F.count_if(p == config.INVALID).alias("invalid"),
        F.count_if(p == config.ERROR).alias("error"),
    )


def verdict_summary(current: DataFrame) -> DataFrame:
    """Per detector: count and share of each of the three verdicts (errors left out)."""
    p = F.col("prediction")
    t = current.groupBy("detector").agg(*[F.count_if(p == v).alias(v) for v in config.VERDICTS])
    total = sum((F.col(v) for v in config.VERDICTS), F.lit(0))
    long = t.select("detector", total.alias("_t"), F.explode(F.array(*[
        F.struct(F.lit(v).alias("verdict"), F.col(v).alias("actions")) for v in config.VERDICTS])).alias("x"))
    return long.select("detector", "x.verdict", "x.actions",
                       F.coalesce(F.try_divide(100.0 * F.col("x.actions"), F.col("_t")), F.lit(0.0)).alias("pct"))


def split_by_verdict(current: DataFrame) -> DataFrame:
    """Normal (valid) and anomalous (second check, invalid) scored actions."""
    p = F.col("prediction")
    subset = F.when(p == config.VALID, F.lit("normal")) \
        .when(p.isin(config.SECOND_CHECK, config.INVALID), F.lit("anomalous"))
    return current.select("detector", "auth_id", "user_id", subset.alias("subset")).filter(F.col("subset").isNotNull())


def seeded_order(col: str, seed: int) -> Column:
    """A pseudo-random but fixed order: md5 of seed and value."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(col)))


def sample_flagged_users(current: DataFrame, seed: int = 42, k: int = 3) -> DataFrame:
    """Per detector and non-valid verdict, ``k`` seeded-random users who have it.

    Top-k in two steps so that no task sees all users of a verdict: the
    best ``k`` of each of 256 hash slices first, then the best ``k`` of those.
    """
    p = F.col("prediction")
    users = (current.filter(p.isin(config.SECOND_CHECK, config.INVALID))
             .groupBy("detector", F.col("prediction").alias("verdict"), "user_id").agg(F.count("*").alias("actions"))
             .withColumn("_h", seeded_order("user_id", seed)))
    slice_w = Window.partitionBy("detector", "verdict", F.substring("_h", 1, 2)).orderBy("_h", "user_id")
    top_w = Window.partitionBy("detector", "verdict").orderBy("_h", "user_id")
    return (users.withColumn("_r", F.row_number().over(slice_w)).filter(F.col("_r") <= k)
            .withColumn("_r", F.row_number().over(top_w)).filter(F.col("_r") <= k)
            .select("detector", "verdict", "user_id", "actions"))


def flagged_user_details(current: DataFrame, profiles: DataFrame, seed: int = 42, k: int = 3) -> DataFrame:
    """Every action with the sampled verdict of each sampled user, with profile figures.

    The sample holds at most ``k`` users per detector and verdict, so it is
    broadcast.
    """
    chosen = F.broadcast(sample_flagged_users(current, seed, k).select(
        "detector", F.col("verdict").alias("prediction"), "user_id"))
    rows = current.join(chosen, ["detector", "prediction", "user_id"])
    prof = profiles.select("user_id", "average_login_hour", "denial_rate", "device_changes")
    return rows.join(prof, "user_id", "left").select(
        "detector", F.col("prediction").alias("verdict"), "user_id", "auth_id", "ts", "score",
        "average_login_hour", "denial_rate", "device_changes")


def daily_anomalies(current: DataFrame) -> DataFrame:
    return (current.filter(F.col("prediction").isin(config.SECOND_CHECK, config.INVALID))
            .groupBy("detector", F.to_date("ts").alias("day")).agg(F.count("*").alias("flagged")))
