"""Joins of sessions with one row per user when some users have a large share of all sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 1000


def join_users(rows: DataFrame, users: DataFrame, spread_by: str = "auth_id") -> DataFrame:
    """Inner join of ``rows`` with ``users``, which has one row per ``user_id`` and its number of rows ``_n``.

    A user with over a thousandth of all rows is busy, so there are fewer than
    a thousand of them and their list is broadcast. Their rows are dealt over
    slices by the hash of ``spread_by``, and their row of ``users`` is
    repeated for each slice; no task receives more than a thousandth of all
    rows for one user. Everyone else has a single slice.
    """
    share = F.col("_n") * PARTS / users.agg(F.sum("_n")).scalar()
    busy = F.broadcast(users.filter(share > 1).select("user_id", F.ceil(share).alias("_slices")))
    slices = F.coalesce("_slices", F.lit(1))
    dealt = rows.join(busy, "user_id", "left").withColumn("_slice", F.pmod(F.xxhash64(spread_by), slices)).drop("_slices")
    copies = users.join(busy, "user_id", "left").withColumn("_slice", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)))
    return dealt.join(copies.drop("_slices"), ["user_id", "_slice"]).drop("_slice")
