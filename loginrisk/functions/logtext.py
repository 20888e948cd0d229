"""Native column expressions that read the free-text log message."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config

# English month abbreviations as they appear in log timestamps.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Shape of a log timestamp such as "Mar 5, 2024 @ 09:03:07.120".
TIMESTAMP_SHAPE = r"^([A-Z][a-z]{2}) (\d{1,2}), (\d{4}) @ (\d{2}):(\d{2}):(\d{2})\.(\d{3})$"


def parse_log_timestamp(c: Column) -> Column:
    """Parse ``MMM d, yyyy @ HH:mm:ss.SSS`` to a zone-less timestamp.

    Returns NULL for NULL, other formats and impossible dates or times
    (day 30 of February, hour 25). After one shape check the parts are put in
    the order of an ISO timestamp, which Spark reads fastest; this runs twice
    for every log line.
    """
    comma = F.instr(c, ",")
    month = ((F.position(c.substr(1, 3), F.lit("".join(MONTHS))) + 2) / 3).cast("int")
    iso = F.concat(c.substr(comma + 2, F.lit(4)), F.lit("-"), month, F.lit("-"), c.substr(F.lit(5), comma - 5), F.lit(" "),
                   c.substr(comma + 9, F.lit(12)))
    return F.when(c.rlike(TIMESTAMP_SHAPE), iso.try_cast("timestamp_ntz"))


def extract_or_null(c: Column, pattern: str, group: int = 1) -> Column:
    """Group ``group`` of the first match, NULL when there is none."""
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def auth_key(message: Column) -> Column:
    """The login id named in a message: first ``auth <id>``."""
    return F.nullif(F.regexp_extract(message, config.AUTH_PATTERN, 1), F.lit(""))


def line_type(message: Column) -> Column:
    """``start`` beats ``finish``; both matched case-insensitively."""
    low = F.lower(message)
    return (F.when(low.contains("start"), F.lit("start"))
            .when(low.contains("finish"), F.lit("finish"))
            .otherwise(F.lit("other")))


def is_query_line(message: Column) -> Column:
    """Lines echoing a search query; NULL messages are not query lines."""
    return F.coalesce(message.contains(config.QUERY_LINE_MARKER), F.lit(False))


def flag(message: Column, word: str) -> Column:
    return F.coalesce(F.lower(message).contains(word), F.lit(False))


def phone_type(message: Column) -> Column:
    return (F.when(message.contains("iOS"), F.lit("iOS"))
            .when(message.contains("Android"), F.lit("Android")))


def device(message: Column) -> Column:
    """Device model: the Android pattern if the text names Android, else the iOS one."""
    return F.when(message.contains("Android"), extract_or_null(message, config.ANDROID_PATTERN)) \
        .otherwise(extract_or_null(message, config.IOS_PATTERN))


def location(message: Column) -> Column:
    """``<town>, <region> (<ip>)`` after ``at``, else ``ip: <ip>``, else NULL."""
    ip = extract_or_null(message, config.IP_PATTERN)
    return F.coalesce(extract_or_null(message, config.PLACE_PATTERN), F.concat(F.lit("ip: "), ip))


def os_version(message: Column, phone: Column) -> Column:
    """OS name and version from a finish message, e.g. ``iOS 17.4.1``."""
    return (F.when(phone == "iOS", extract_or_null(message, config.OS_VERSION_IOS_PATTERN))
            .when(phone == "Android", extract_or_null(message, config.OS_VERSION_ANDROID_PATTERN)))


def finish_details(message: Column) -> Column:
    """Everything read from a finish line, as one struct."""
    pt = phone_type(message)
    return F.struct(
        flag(message, "denied").alias("is_denied"),
        flag(message, "approved").alias("is_approved"),
        pt.alias("phone_type"),
        F.when(pt == "iOS", 1).otherwise(0).alias("ios_sum"),
        F.when(pt == "Android", 1).otherwise(0).alias("android_sum"),
        device(message).alias("phone_versions"),
        location(message).alias("location_or_ip"),
        os_version(message, pt).alias("os_version"),
    )
