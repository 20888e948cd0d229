"""Raw log lines -> parsed lines -> sessions.

A login attempt is a start line and a finish line that name the same auth
id. ``build_sessions`` pairs them with a single aggregation keyed by auth id
(one exchange, no join); regular-expression work runs only on finish lines,
before the shuffle, so the several-kilobyte trace tails some messages carry
never cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import logtext as lt

SESSION_COLUMNS = ("auth_id", "ts", "user_id", "android_sum", "ios_sum", "is_denied", "is_approved",
                   "location_or_ip", "phone_type", "phone_versions", "hour_of_timestamp",
                   "session_duration")


def parse_log_lines(raw: DataFrame) -> DataFrame:
    """One parsed row per log line; query-echo lines are left out.

    Extractions (OS, device, location) apply to finish lines only; other
    lines get NULL and 0.
    """
    msg = F.col("message")
    kind = F.when(msg.isNull(), F.lit("other")).otherwise(lt.line_type(msg))
    fin = F.col("line_type") == "finish"
    pt = lt.phone_type(msg)
    ts = lt.parse_log_timestamp(F.col("log_timestamp"))
    return (raw.filter(~lt.is_query_line(msg))
            .select("line_id", ts.alias("ts"), "user_id", lt.auth_key(msg).alias("auth_key"),
                    kind.alias("line_type"), msg)
            .select(
                "line_id", "ts", "user_id", "auth_key", "line_type",
                lt.flag(msg, "denied").alias("is_denied"),
                lt.flag(msg, "approved").alias("is_approved"),
                F.when(fin, pt).alias("phone_type"),
                F.when(fin & (pt == "iOS"), 1).otherwise(0).alias("ios_sum"),
                F.when(fin & (pt == "Android"), 1).otherwise(0).alias("android_sum"),
                F.when(fin, lt.device(msg)).alias("phone_versions"),
                F.when(fin, lt.location(msg)).alias("location_or_ip"),
                F.hour("ts").alias("hour_of_timestamp"),
            ))


def log_quarantine(raw: DataFrame) -> DataFrame:
    """Lines that cannot join a session, with the first reason that applies."""
    msg, stamp = F.col("message"), F.col("log_timestamp")
    reason = (F.when(msg.isNull(), F.lit("null_message"))
              .when(stamp.isNull(), F.lit("null_timestamp"))
              .when(lt.parse_log_timestamp(stamp).isNull(), F.lit("bad_timestamp")))
    return (raw.filter(~lt.is_query_line(msg))
            .select("line_id", "log_timestamp", "message", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def usable_lines(raw: DataFrame) -> DataFrame:
    """Lines that may take part in a session: message, time and auth id present.

    Each line keeps what the session needs from it: time, user and hour for
    starts, the parsed finish details for finishes.
    """
    msg = F.col("message")
    return (raw.filter(~lt.is_query_line(msg) & msg.isNotNull())
            .select(lt.parse_log_timestamp(F.col("log_timestamp")).alias("ts"), "user_id",
                    lt.auth_key(msg).alias("auth_id"), lt.line_type(msg).alias("line_type"), msg)
            .filter(F.col("ts").isNotNull() & F.col("auth_id").isNotNull()))


def line_counts(lines: DataFrame) -> DataFrame:
    """Per auth id: lines of each type (repeated lines counted)."""
    t = F.col("line_type")
    return lines.groupBy("auth_id").agg(
        F.count_if(t == "start").alias("starts"),
        F.count_if(t == "finish").alias("finishes"),
        F.count_if(t == "other").alias("others"),
    )


def unmatched_auth_ids(raw: DataFrame) -> DataFrame:
    """Auth ids that started but never finished, or finished but never started."""
    c = line_counts(usable_lines(raw))
    side = (F.when((F.col("starts") > 0) & (F.col("finishes") == 0), F.lit("no_finish"))
            .when((F.col("finishes") > 0) & (F.col("starts") == 0), F.lit("no_start")))
    return (c.select("auth_id", side.alias("side"),
                     (F.col("starts") + F.col("finishes") + F.col("others")).alias("lines"))
            .filter(F.col("side").isNotNull()))


def overfull_auth_ids(raw: DataFrame) -> DataFrame:
    """Auth ids with a start and a finish but more than two lines in all."""
    c = line_counts(usable_lines(raw))
    total = F.col("starts") + F.col("finishes") + F.col("others")
    return c.filter((F.col("starts") > 0) & (F.col("finishes") > 0) & (total > 2)) \
        .select("auth_id", "starts", "finishes", "others")


def build_sessions(raw: DataFrame, with_os_version: bool = False) -> DataFrame:
    """One session per auth id with exactly one start line and one finish line.

    Time, user and hour come from the start line; outcome, OS, device and
    location from the finish line; the duration is finish minus start in
    seconds (negatives kept). Pass ``with_os_version`` to keep the OS name and
    version read from the finish message as an extra column.
    """
    lines = usable_lines(raw)
    t = F.col("line_type")
    start_part = F.when(t == "start", F.struct("ts", "user_id"))
    finish_part = F.when(t == "finish", F.struct(F.col("ts"), lt.finish_details(F.col("message")).alias("d")))
    agg = lines.select("auth_id", t, start_part.alias("s"), finish_part.alias("f")).groupBy("auth_id").agg(
        F.count("*").alias("n"),
        F.count("s").alias("n_start"),
        F.count("f").alias("n_finish"),
        F.max("s").alias("s"),
        F.max("f").alias("f"),
    )
    kept = agg.filter((F.col("n") == 2) & (F.col("n_start") == 1) & (F.col("n_finish") == 1))
    d = "f.d."
    cols = [
        F.col("auth_id"),
        F.col("s.ts").alias("ts"),
        F.col("s.user_id").alias("user_id"),
        F.col(d + "android_sum").alias("android_sum"),
        F.col(d + "ios_sum").alias("ios_sum"),
        F.col(d + "is_denied").alias("is_denied"),
        F.col(d + "is_approved").alias("is_approved"),
        F.col(d + "location_or_ip").alias("location_or_ip"),
        F.col(d + "phone_type").alias("phone_type"),
        F.col(d + "phone_versions").alias("phone_versions"),
        F.hour("s.ts").alias("hour_of_timestamp"),
        (F.timestamp_diff("MICROSECOND", F.col("s.ts"), F.col("f.ts")) / F.lit(1e6)).alias("session_duration"),
    ]
    if with_os_version:
        cols.append(F.col(d + "os_version").alias("os_version"))
    return kept.select(*cols)


def lines_of_users(raw: DataFrame, users: DataFrame) -> DataFrame:
    """All lines of the logins that ``users`` (user_id) started.

    The users' own start lines name the auth ids. Only lines with such an id
    go on to be parsed and paired, and a short list of ids is broadcast to
    the scan, so the rest of the log is never shuffled.
    """
    msg = F.col("message")
    ids = (raw.join(users, "user_id", "left_semi").filter(lt.line_type(msg) == "start")
           .select(lt.auth_key(msg).alias("_auth")).distinct())
    return raw.withColumn("_auth", lt.auth_key(msg)).join(ids, "_auth", "left_semi").drop("_auth")


def approval_stats(sessions: DataFrame) -> DataFrame:
    """Global totals and shares of approved and denied sessions."""
    total = F.count("*")
    return sessions.agg(
        total.alias("total"),
        F.count_if("is_approved").alias("approved"),
        F.count_if("is_denied").alias("denied"),
    ).select(
        "total", "approved", "denied",
        F.try_divide(100.0 * F.col("approved"), F.col("total")).alias("approved_pct"),
        F.try_divide(100.0 * F.col("denied"), F.col("total")).alias("denied_pct"),
    )
