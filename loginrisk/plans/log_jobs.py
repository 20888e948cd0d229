"""Jobs over the raw log: parsing, quarantine, pairing and approval figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import runtime
from ..functions import logtext
from ..operators import attacks, logs
from ..sources import tables
from .inputs import sessions


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line parsed into time, auth id, type, flags, OS, device and location."""
    return logs.parse_log_lines(tables.read_auth_log(spark, data_dir))


def log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines with a missing or malformed timestamp or message to their own table."""
    bad = logs.log_quarantine(tables.read_auth_log(spark, data_dir))
    return runtime.write_table(bad, runtime.run_dir(spark, "log_quarantine"))


def build_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bad lines, pair the rest into sessions and write the sessions table.

    The sessions table is clustered by auth id within files, so lookups by
    id skip row groups.
    """
    raw = tables.read_auth_log(spark, data_dir)
    out = runtime.run_dir(spark, "build_sessions")
    runtime.write_table(logs.log_quarantine(raw), out + "/quarantine")
    return runtime.write_table(logs.build_sessions(raw), out + "/sessions", sort_within=["auth_id"])


def unmatched_auth_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Auth ids that started but never finished, and the reverse."""
    return logs.unmatched_auth_ids(tables.read_auth_log(spark, data_dir))


def overfull_auth_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Auth ids dropped because they carry more than two lines."""
    return logs.overfull_auth_ids(tables.read_auth_log(spark, data_dir))


def approval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global approved and denied session counts and shares."""
    return logs.approval_stats(logs.build_sessions(tables.read_auth_log(spark, data_dir)))


def imported_log(spark: SparkSession, path: str) -> DataFrame:
    """Log lines from CSV export files, with parsed times and without echoed search queries."""
    raw = tables.read_log_csv(spark, path)
    return raw.filter(~logtext.is_query_line(F.col("message"))).select(
        "line_id", logtext.parse_log_timestamp(F.col("log_timestamp")).alias("ts"), "message", "user_id", "source_host")


def approvals_after_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved logins that follow denied ones of the same user within an hour."""
    return attacks.approvals_after_denials(sessions(spark, data_dir))


def denial_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most users denied within one hour at each network address."""
    return attacks.denial_bursts(sessions(spark, data_dir))


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denied logins grouped into campaigns that move between accounts and addresses."""
    return attacks.attack_campaigns(logs.build_sessions(tables.read_auth_log(spark, data_dir)))
