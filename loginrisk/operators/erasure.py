"""Which stored rows belong to users who are to be forgotten."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import logtext as lt

BY_USER = ("pending_logins", "past_verdicts", "model_store")
BY_MODEL = ("model_parameters", "model_points", "model_holdouts")


def _theirs(users: Sequence[str]) -> Column:
    """Whether ``user_id`` is one of ``users``, whatever the case and outer spaces."""
    ids = [F.lower(F.trim(F.lit(user))) for user in users]
    return F.coalesce(F.lower(F.trim("user_id")).isin(*ids), F.lit(False))


def marked_rows(tables: dict[str, DataFrame], users: Sequence[str]) -> dict[str, DataFrame]:
    """Every table with a column ``gone``, true for rows of ``users``.

    Log lines without a user belong to whoever another line of the same auth
    id names; parts of stored models go with their model.
    """
    log, auth = tables["auth_log_lines"], lt.auth_key(F.col("message"))
    ids = log.filter(_theirs(users)).select(auth.alias("_auth")).filter("_auth IS NOT NULL").distinct().withColumn("_found", F.lit(True))
    nameless = log.withColumn("_auth", F.when(F.col("user_id").isNull(), auth)).join(ids, "_auth", "left")
    marked = {"auth_log_lines": nameless.withColumn("gone", _theirs(users) | F.col("_found").isNotNull()).drop("_auth", "_found")}
    for name in BY_USER:
        marked[name] = tables[name].withColumn("gone", _theirs(users))
    models = marked["model_store"].filter("gone").select("store_id").distinct().withColumn("_found", F.lit(True))
    for name in BY_MODEL:
        marked[name] = tables[name].join(models, "store_id", "left").withColumn("gone", F.col("_found").isNotNull()).drop("_found")
    return marked
