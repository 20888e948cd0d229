"""Per-user behaviour profiles and distributions over sessions.

All of them are aggregations keyed by user with map-side partial
aggregation, so a very busy account costs one pre-aggregated row per task
rather than a hot partition. Lists in first-seen order are built from the
distinct values only (at most one row per user and value).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import ordering


def known_users(sessions: DataFrame) -> DataFrame:
    """Sessions that have a user; ids compare exactly (case and spaces kept)."""
    return sessions.filter(F.col("user_id").isNotNull())


def _first_seen(sessions: DataFrame, col: str) -> DataFrame:
    """One row per user and distinct value (NULL included) with first (ts, auth_id) and count."""
    return sessions.groupBy("user_id", col).agg(
        F.min(F.struct("ts", "auth_id")).alias("first"),
        F.count("*").alias("sessions"),
    )


def _ordered_list(first_seen: DataFrame, col: str, name: str) -> DataFrame:
    """Per user, the distinct values in first-seen order (NULL kept as an element)."""
    return first_seen.groupBy("user_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col("first"), F.col(col).alias("v")))),
                    lambda x: x["v"]).alias(name))


def user_profiles(sessions: DataFrame) -> DataFrame:
    """One behaviour profile per user."""
    s = known_users(sessions)
    base = s.groupBy("user_id").agg(
        F.avg("hour_of_timestamp").alias("average_login_hour"),
        F.stddev_samp("hour_of_timestamp").alias("login_hour_std_dev"),
        F.sum("ios_sum").cast("long").alias("total_ios_actions"),
        F.sum("android_sum").cast("long").alias("total_android_actions"),
        (F.count_if("is_denied") / F.count("*")).alias("denial_rate"),
        F.avg("session_duration").alias("average_session_duration"),
        F.stddev_samp("session_duration").alias("session_duration_std_dev"),
    )
    locs = _ordered_list(_first_seen(s, "location_or_ip"), "location_or_ip", "locations")
    dev_seen = _first_seen(s, "phone_versions")
    devs = dev_seen.groupBy("user_id").agg(
        F.count("phone_versions").alias("device_changes"),
        F.transform(F.array_sort(F.collect_list(F.struct(F.col("first"), F.col("phone_versions").alias("v")))),
                    lambda x: x["v"]).alias("device_list"))
    return base.join(locs, "user_id").join(devs, "user_id").select(
        "user_id", "average_login_hour", "login_hour_std_dev", "device_changes", "total_ios_actions",
        "total_android_actions", "denial_rate", "average_session_duration", "session_duration_std_dev",
        "locations", "device_list")


def user_profile(sessions: DataFrame, user: str) -> DataFrame:
    """The profile of one user (exact id); empty when the user has no session.

    The filter is applied to the sessions first so only that user's rows
    are aggregated.
    """
    return user_profiles(sessions.filter(F.col("user_id") == F.lit(user)))


def login_time_profile(sessions: DataFrame) -> DataFrame:
    """Login-hour mean and spread, and logins per part of the day."""
    h = F.col("hour_of_timestamp")
    return known_users(sessions).groupBy("user_id").agg(
        F.avg(h).alias("mean_hour"),
        F.stddev_samp(h).alias("std_hour"),
        F.count_if((h >= 5) & (h < 12)).alias("morning"),
        F.count_if((h >= 12) & (h < 17)).alias("afternoon"),
        F.count_if((h >= 17) & (h < 21)).alias("evening"),
        F.count_if(~((h >= 5) & (h < 21))).alias("night"),
    )


def duration_stats(sessions: DataFrame) -> DataFrame:
    """Session count and duration mean and sample spread per user."""
    return known_users(sessions).groupBy("user_id").agg(
        F.count("*").alias("sessions"),
        F.avg("session_duration").alias("mean_duration"),
        F.stddev_samp("session_duration").alias("std_duration"),
    )


def denial_rate_trend(sessions: DataFrame) -> DataFrame:
    """Denial rate per user overall (month NULL) and per calendar month with sessions."""
    s = known_users(sessions).withColumn("month", F.trunc(F.to_date("ts"), "month"))
    return (s.rollup("user_id", "month")
            .agg(F.count("*").alias("sessions"), (F.count_if("is_denied") / F.count("*")).alias("denial_rate"),
                 F.grouping("user_id").alias("_gu"))
            .filter(F.col("_gu") == 0)
            .select("user_id", "month", "sessions", "denial_rate"))


def user_locations(sessions: DataFrame) -> DataFrame:
    """Distinct locations per user with their first-seen rank, time and count."""
    seen = _first_seen(known_users(sessions), "location_or_ip")
    ranked = ordering.positions(seen, ["user_id"], ["first"], ordering.hour_bucket("first.ts"), "position")
    return ranked.select("user_id", "location_or_ip", "position", F.col("first.ts").alias("first_seen"), "sessions")


def device_change_flags(sessions: DataFrame) -> DataFrame:
    """Device list and two device-use flags per user.

    ``is_suspicious``: more than one distinct device (NULL counts) and, among
    sessions whose device occurs at least twice, two consecutive ones less
    than an hour apart. ``has_rapid_switch``: two consecutive sessions with
    different devices less than an hour apart.
    """
    s = known_users(sessions).select("user_id", "auth_id", "ts", F.col("phone_versions").alias("device"))
    seen = _first_seen(s, "device")
    devices = seen.groupBy("user_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col("first"), F.col("device").alias("v")))),
                    lambda x: x["v"]).alias("devices"),
        F.count("*").alias("n_devices"))
    order = ["ts", "auth_id"]
    gap = F.timestamp_diff("MICROSECOND", F.col("prev_ts"), F.col("ts"))
    hour_us = 3600 * 1_000_000
    allp = ordering.with_previous(s, ["user_id"], order, ["ts", "device"], ordering.hour_bucket("ts"))
    rapid = allp.groupBy("user_id").agg(
        F.coalesce(F.bool_or(~F.col("device").eqNullSafe(F.col("prev_device")) & (gap < hour_us)),
                   F.lit(False)).alias("has_rapid_switch"))
    twice = seen.filter(F.col("sessions") >= 2).select("user_id", F.col("device").alias("_d"))
    repeated = s.join(twice, (s.user_id == twice.user_id) & s.device.eqNullSafe(twice._d), "left_semi")
    keptp = ordering.with_previous(repeated, ["user_id"], order, ["ts"], ordering.hour_bucket("ts"))
    close = keptp.groupBy("user_id").agg(F.bool_or(gap < hour_us).alias("_close"))
    return (devices.join(rapid, "user_id").join(close, "user_id", "left")
            .select("user_id", "devices",
                    ((F.col("n_devices") > 1) & F.coalesce(F.col("_close"), F.lit(False))).alias("is_suspicious"),
                    "has_rapid_switch"))


def _mode(df: DataFrame, col: str, name: str) -> DataFrame:
    """Commonest non-NULL value per user; ties go to the smallest string."""
    counts = df.filter(F.col(col).isNotNull()).groupBy("user_id", col).agg(F.count("*").alias("_c"))
    return counts.groupBy("user_id").agg(F.min_by(col, F.struct(-F.col("_c"), F.col(col))).alias(name))


def login_summary(sessions_with_os: DataFrame) -> DataFrame:
    """Per-user summary: means, commonest device and OS version, logins per OS.

    Expects sessions carrying ``os_version`` (see ``build_sessions``).
    """
    s = known_users(sessions_with_os)
    base = s.groupBy("user_id").agg(
        F.avg("session_duration").alias("avg_start_finish_login_time_seconds"),
        F.avg("hour_of_timestamp").alias("avg_hour_of_login"),
        F.sum("android_sum").cast("long").alias("login_with_android"),
        F.sum("ios_sum").cast("long").alias("login_with_iOS"),
    )
    return (base.join(_mode(s, "phone_versions", "most_common_device"), "user_id", "left")
            .join(_mode(s, "os_version", "os_used"), "user_id", "left")
            .select("user_id", "avg_start_finish_login_time_seconds", "avg_hour_of_login",
                    "most_common_device", "os_used", "login_with_android", "login_with_iOS",
                    (F.col("login_with_android") + F.col("login_with_iOS")).alias("num_logins")))


def os_distribution(sessions: DataFrame) -> DataFrame:
    """iOS and Android session counts per user and their shares of the two."""
    t = known_users(sessions).groupBy("user_id").agg(
        F.sum("ios_sum").cast("long").alias("iOS"), F.sum("android_sum").cast("long").alias("Android"))
    both = F.col("iOS") + F.col("Android")
    long = t.select("user_id", both.alias("_both"),
                    F.explode(F.array(F.struct(F.lit("iOS").alias("os"), F.col("iOS").alias("sessions")),
                                      F.struct(F.lit("Android").alias("os"), F.col("Android").alias("sessions"))))
                    .alias("x"))
    return long.select("user_id", "x.os", "x.sessions",
                       F.try_divide(100.0 * F.col("x.sessions"), F.col("_both")).alias("pct"))


def approval_distribution(sessions: DataFrame) -> DataFrame:
    """Denied and not-denied session counts per user with their shares."""
    t = known_users(sessions).groupBy("user_id").agg(
        F.count_if("is_denied").alias("denied"), F.count("*").alias("_n"))
    long = t.select("user_id", "_n", F.explode(F.array(
        F.struct(F.lit("denied").alias("status"), F.col("denied").alias("sessions")),
        F.struct(F.lit("approved").alias("status"), (F.col("_n") - F.col("denied")).alias("sessions")))).alias("x"))
    return long.select("user_id", "x.status", "x.sessions",
                       (100.0 * F.col("x.sessions") / F.col("_n")).alias("pct"))


def device_distribution(sessions: DataFrame) -> DataFrame:
    """Sessions per non-NULL device per user, with the share of all the user's sessions."""
    counts = known_users(sessions).groupBy("user_id", "phone_versions").agg(F.count("*").alias("sessions"))
    total = F.sum("sessions").over(Window.partitionBy("user_id"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("sessions"), F.col("device")))
    return (counts.withColumn("_total", total)
            .filter(F.col("phone_versions").isNotNull())
            .select("user_id", F.col("phone_versions").alias("device"), "sessions",
                    (100.0 * F.col("sessions") / F.col("_total")).alias("pct"))
            .withColumn("rank", rank.cast("int")))


def action_novelty(actions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Flags for each new action: device, location or login hour never seen for its user.

    ``known_user`` is false when the user has no session at all (then every
    flag is NULL). A NULL device or location is never called new. The
    lookups are joins against per-user distinct values, so the history
    side stays one row per user and value however busy the user is.
    """
    s = known_users(sessions)
    users = s.select("user_id").distinct().withColumn("_known", F.lit(True))
    def seen(col: str, tag: str) -> DataFrame:
        return (s.filter(F.col(col).isNotNull())
                .select(F.col("user_id").alias(f"_u{tag}"), F.col(col).alias(f"_v{tag}")).distinct()
                .withColumn(f"_seen{tag}", F.lit(True)))

    a = actions.select("action_id", "user_id", "auth_id", "phone_versions", "location_or_ip", "hour_of_timestamp")
    j = a.join(users, "user_id", "left")
    for col, tag in (("phone_versions", "d"), ("location_or_ip", "l"), ("hour_of_timestamp", "h")):
        j = j.join(seen(col, tag), (F.col("user_id") == F.col(f"_u{tag}")) & (F.col(col) == F.col(f"_v{tag}")), "left")
    known = F.coalesce(F.col("_known"), F.lit(False))

    def new(value: str, seen: str):
        return F.when(known & F.col(value).isNotNull(), F.col(seen).isNull())

    return j.select("action_id", "user_id", "auth_id", known.alias("known_user"),
                    new("phone_versions", "_seend").alias("new_device"),
                    new("location_or_ip", "_seenl").alias("new_location"),
                    new("hour_of_timestamp", "_seenh").alias("new_hour"))


def profile_at_login(sessions: DataFrame) -> DataFrame:
    """Every session with its user's profile as it was known when the login began.

    A session is known once it has begun and finished, to the millisecond;
    one without a duration never is. Each brings its figures to the user's
    timeline at that moment, and running sums carry them to later logins. A
    value of ``phone_versions`` or ``location_or_ip`` is new until the first
    known session with it; a null is never new.
    """
    ms = F.round(F.col("session_duration") * 1000).cast("long")
    s = known_users(sessions).select("auth_id", "user_id", "ts", "phone_versions", "location_or_ip", "hour_of_timestamp", "is_denied",
                                     "ios_sum", "android_sum", ms.alias("ms"))
    known = s.filter("ms IS NOT NULL").withColumn("ts", F.greatest("ts", F.timestamp_add("MILLISECOND", F.col("ms"), F.col("ts"))))
    hour, length = F.col("hour_of_timestamp").cast("long"), F.col("ms").cast("decimal(19,0)")
    figures = {"known_sessions": F.lit(1).cast("long"), "_hours": hour, "_hours2": hour * hour, "_ms": F.col("ms"),
               "_ms2": (length * length).cast("decimal(28,0)"), "_denied": F.col("is_denied").cast("long"),
               "total_ios_actions": F.col("ios_sum").cast("long"), "total_android_actions": F.col("android_sum").cast("long"),
               "device_changes": F.lit(0).cast("long")}
    login = s.select("auth_id", "user_id", "ts", "phone_versions", "location_or_ip", F.lit(False).alias("_known"))
    steps = known.select("user_id", "ts", F.lit(True).alias("_known"), *(f.alias(n) for n, f in figures.items()))
    first = {c: known.filter(F.col(c).isNotNull()).groupBy("user_id", c).agg(F.min("ts").alias("ts")).withColumn("_known", F.lit(True))
             for c in ("phone_versions", "location_or_ip")}
    devices = first["phone_versions"].select("user_id", "ts", "_known", F.lit(1).cast("long").alias("device_changes"))
    # Logins come before what becomes known at the same moment.
    rows = ordering.running_sums(
        login.unionByName(steps, allowMissingColumns=True).unionByName(devices, allowMissingColumns=True), ["user_id"], ["ts", "_known"],
        {n: F.coalesce(n, F.lit(0)) for n in figures}, ordering.hour_bucket("ts")).filter("NOT _known")
    for col, name in (("phone_versions", "new_device"), ("location_or_ip", "new_location")):
        value = F.coalesce(col, F.lit(""))
        seen = ordering.running_sums(rows.unionByName(first[col], allowMissingColumns=True).withColumn("_value", value), ["user_id", "_value"],
                                     ["ts", "_known"], {"_seen": F.col("_known").cast("int")}, ordering.hour_bucket("ts"))
        rows = seen.filter("NOT _known").withColumn(name, F.col(col).isNotNull() & (F.col("_seen") == 0)).drop("_value", "_seen")
    n = F.nullif("known_sessions", F.lit(0))
    return rows.select(
        "auth_id", "user_id", "ts", "known_sessions", (F.col("_hours") / n).alias("average_login_hour"),
        _spread(n, F.col("_hours"), F.col("_hours2")).alias("login_hour_std_dev"), "device_changes", (F.col("_denied") / n).alias("denial_rate"),
        (F.col("_ms") / n / 1000).alias("average_session_duration"),
        (_spread(n, F.col("_ms"), F.col("_ms2")) / 1000).alias("session_duration_std_dev"),
        "total_ios_actions", "total_android_actions", "new_device", "new_location")


def _spread(n: Column, total: Column, squares: Column) -> Column:
    """Sample standard deviation of ``n`` whole numbers from their sum and the sum of their squares; null below two.

    Squares are taken around the whole part of the mean, in whole numbers, so
    large values that lie close together lose no digits.
    """
    total, squares = total.cast("decimal(19,0)"), squares.cast("decimal(38,0)")
    middle = F.floor(total.cast("double") / n).cast("decimal(19,0)")
    rest = (total - middle * n).cast("double")
    around = (squares - (middle * (total * 2 - middle * n)).cast("decimal(38,0)")).cast("double")
    return F.when(n > 1, F.sqrt(F.greatest(around - rest * rest / n, F.lit(0.0)) / (n - 1)))
