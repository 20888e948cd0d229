"""Jobs that profile each user's sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import runtime
from ..operators import profiles
from .inputs import sessions


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every user's profile and write the profile table keyed by user."""
    prof = profiles.user_profiles(sessions(spark, data_dir))
    return runtime.write_table(prof, runtime.run_dir(spark, "user_profiles"), sort_within=["user_id"])


def user_profile(spark: SparkSession, data_dir: str, user: str = "svc-relay-01") -> DataFrame:
    """The profile of one user (the busiest shared account by default)."""
    wanted = spark.createDataFrame([(user,)], "user_id string")
    return profiles.user_profile(sessions(spark, data_dir, users=wanted), user)


def login_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.login_time_profile(sessions(spark, data_dir))


def duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.duration_stats(sessions(spark, data_dir))


def denial_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.denial_rate_trend(sessions(spark, data_dir))


def user_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.user_locations(sessions(spark, data_dir))


def device_change_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.device_change_flags(sessions(spark, data_dir))


def login_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.login_summary(sessions(spark, data_dir, with_os_version=True))


def os_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.os_distribution(sessions(spark, data_dir))


def approval_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.approval_distribution(sessions(spark, data_dir))


def device_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.device_distribution(sessions(spark, data_dir))


def profile_at_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each past login with its user's profile as known when it began, to fit or test models without looking ahead."""
    return profiles.profile_at_login(sessions(spark, data_dir))
