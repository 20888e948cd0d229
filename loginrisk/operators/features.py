"""Model inputs: coerced features, vocabularies, scalers, holdout and encoding.

Each model sees one feature of one user, so every detector is fitted from
``points``: the distinct values of a (user, feature) with their counts.
Hours have at most 24 points and flags 2, so even the busiest account's
models are fitted from small groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config, runtime
from . import ordering
from .busy import join_users

SLICE_ACTIONS = 1000


def _counted_sessions(sessions: DataFrame, min_samples: int) -> DataFrame:
    """Sessions of users with at least ``min_samples`` sessions, with that number as ``_n``."""
    s = sessions.filter(F.col("user_id").isNotNull())
    counts = s.groupBy("user_id").agg(F.count("*").alias("_n")).filter(F.col("_n") >= min_samples)
    return join_users(s, counts)


def eligible_sessions(sessions: DataFrame, min_samples: int = 2) -> DataFrame:
    """Sessions of users with at least ``min_samples`` sessions."""
    if min_samples <= 1:
        return sessions.filter(F.col("user_id").isNotNull())
    return _counted_sessions(sessions, min_samples).select(sessions.columns)


def _num(c: str) -> Column:
    x = F.col(c).cast("double")
    return F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x)


def long_features(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Seven rows per input row: numeric features coerced (NULL/NaN -> 0), categories as is."""
    entries = [F.struct(F.lit(f).alias("feature"), _num(f).alias("num"), F.lit(None).cast("string").alias("cat"))
               for f in config.NUMERIC_FEATURES]
    entries += [F.struct(F.lit(f).alias("feature"), F.lit(None).cast("double").alias("num"),
                         F.col(f).cast("string").alias("cat")) for f in config.CATEGORICAL_FEATURES]
    return rows.select(*keys, F.explode(F.array(*entries)).alias("x")).select(*keys, "x.feature", "x.num", "x.cat")


def session_features(sessions: DataFrame, min_samples: int = 2) -> DataFrame:
    """Long-form model inputs of every session of eligible users."""
    return long_features(eligible_sessions(sessions, min_samples), ["user_id", "auth_id"])


def points(features: DataFrame) -> DataFrame:
    """Distinct (user, feature, value) with counts and the user's session count ``n``."""
    vc = features.groupBy("user_id", "feature", "num", "cat").agg(F.count("*").alias("cnt"))
    n = vc.groupBy("user_id", "feature").agg(F.sum("cnt").alias("n"))
    return vc.join(n, ["user_id", "feature"])


def category_vocabulary(sessions: DataFrame, min_samples: int = 2) -> DataFrame:
    """Per user and categorical feature, the non-NULL categories with count, share and rank."""
    s = _counted_sessions(sessions, min_samples)
    cats = s.select("user_id", "_n", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("category")) for f in config.CATEGORICAL_FEATURES
    ])).alias("x")).select("user_id", "_n", "x.feature", "x.category").filter(F.col("category").isNotNull())
    counts = cats.groupBy("user_id", "feature", "category").agg(F.count("*").alias("sessions"), F.max("_n").alias("_total"))
    ranked = ordering.positions(ordering.text_bucket(counts, ["user_id", "feature"], "category"), ["user_id", "feature"],
                                ["category"], F.col("_vb"), "position")
    return ranked.select(
        "user_id", "feature", "category", "sessions", (F.col("sessions") / F.col("_total")).alias("share"), "position")


def standardize(sessions: DataFrame, min_samples: int = 2) -> DataFrame:
    """Per user: mean and scale of every model input column.

    Numeric features use the population standard deviation (1 when the
    column is constant); each category's 0/1 column has mean p and scale
    sqrt(p (1 - p)), or 1 when p = 1.
    """
    s = eligible_sessions(sessions, min_samples)
    aggs = []
    for f in config.NUMERIC_FEATURES:
        x = _num(f)
        aggs += [F.avg(x).alias(f"{f}__m"), F.when(F.min(x) == F.max(x), 0.0).otherwise(F.stddev_pop(x)).alias(f"{f}__s"), F.count(F.col(f)).alias(f"{f}__c")]
    num = s.groupBy("user_id").agg(F.count("*").alias("n"), *aggs)
    num_rows = num.select("user_id", "n", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"{f}__m").alias("mean"), F.col(f"{f}__s").alias("sd"),
                 F.col(f"{f}__c").alias("c")) for f in config.NUMERIC_FEATURES])).alias("x")).filter("x.c > 0").select(
        "user_id", "x.feature", F.lit(None).cast("string").alias("category"), "n", "x.mean",
        F.when(F.col("x.sd") == 0, F.lit(1.0)).otherwise(F.col("x.sd")).alias("scale"))
    voc = category_vocabulary(sessions, min_samples)
    p = F.col("share")
    cat_rows = voc.join(num.select("user_id", "n"), "user_id").select(
        "user_id", "feature", "category", "n", p.alias("mean"),
        F.when(p >= 1.0, F.lit(1.0)).otherwise(F.sqrt(p * (1 - p))).alias("scale"))
    return num_rows.unionByName(cat_rows)


def holdout_split(sessions: DataFrame, min_samples: int = 2, seed: int = 42) -> DataFrame:
    """Mark ceil(n / 5) seeded-random sessions of each eligible user as holdout.

    Sessions are ranked within the user by md5(seed, auth_id); the ranking
    is split into 4096 hash buckets so a busy user is ranked by many tasks.
    """
    s = _counted_sessions(sessions, min_samples).select("auth_id", "user_id", F.col("_n").alias("_total"))
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col("auth_id")))
    s = s.withColumn("_h", h)
    ranked = ordering.positions(s, ["user_id"], ["_h", "auth_id"], F.substring("_h", 1, 3), "_r")
    return ranked.select("auth_id", "user_id", (F.col("_r") <= F.ceil(F.col("_total") / 5)).alias("in_holdout"))


def pending_actions(pending: DataFrame) -> DataFrame:
    """One row per action id: the copy with the earliest arrival (redeliveries dropped)."""
    w = Window.partitionBy("action_id").orderBy("received_at")
    return pending.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def encode_actions(actions: DataFrame, scalers: DataFrame) -> DataFrame:
    """z-value of every model input column of each action, with its user's scaler.

    Numeric: (x - mean) / scale, NULL when x is NULL or NaN. Categorical: the
    action's 0/1 indicator for the category, scaled the same way; NULL and
    unseen values are 0 for every category.

    A busy account has many actions and many columns, and each meets each. Its
    actions are dealt over slices of about ``SLICE_ACTIONS``, each with a copy
    of its scalers, so that no task makes all of its rows.
    """
    a = actions.select("action_id", "user_id", *config.FEATURES)
    slices = a.groupBy("user_id").agg(F.ceil(F.count("*") / SLICE_ACTIONS).alias("_slices"))
    busy = F.broadcast(slices.filter("_slices > 1"))
    of_user = F.coalesce("_slices", F.lit(1))
    dealt = a.join(busy, "user_id", "left").withColumn("_slice", F.pmod(F.xxhash64("action_id"), of_user)).drop("_slices")
    copies = scalers.join(busy, "user_id", "left").withColumn(
        "_slice", F.explode(F.sequence(F.lit(0).cast("long"), of_user - 1))).drop("_slices")
    # The slices are small before they are joined; spread, they are not merged into few tasks.
    keys = ["user_id", "_slice"]
    j = runtime.spread_groups(dealt, *keys).join(runtime.spread_groups(copies, *keys), keys)
    f = F.col("feature")
    raw_num = F.coalesce(*[F.when(f == c, F.col(c).cast("double")) for c in config.NUMERIC_FEATURES])
    raw_cat = F.coalesce(*[F.when(f == c, F.col(c).cast("string")) for c in config.CATEGORICAL_FEATURES])
    is_cat = f.isin(*config.CATEGORICAL_FEATURES)
    x = F.when(is_cat, F.when(raw_cat.eqNullSafe(F.col("category")), 1.0).otherwise(0.0)) \
        .otherwise(F.when(raw_num.isNull() | F.isnan(raw_num), F.lit(None)).otherwise(raw_num))
    return j.select("action_id", "user_id", "feature", "category",
                    ((x - F.col("mean")) / F.col("scale")).alias("z"))


def profile_weights(sessions: DataFrame, profiles: DataFrame, min_samples: int = 2,
                    mapping: dict[str, str] | None = None) -> DataFrame:
    """Weight 1 / (1 + |profile value - feature value|) per session and feature.

    A feature is weighted only when it maps to a profile column; by default
    a feature maps to a profile column of the same name, and no feature has
    one, so every weight is 1. Pass ``mapping`` (feature -> profile column,
    e.g. hours to ``average_login_hour``) to turn the formula on.
    """
    mapping = mapping if mapping is not None else {f: f for f in config.FEATURES if f in profiles.columns}
    feats = session_features(sessions, min_samples)
    if not mapping:
        return feats.select("auth_id", "user_id", "feature", F.lit(1.0).alias("weight"))
    prof = profiles.select("user_id", *[F.col(c).alias(f"_p_{f}") for f, c in mapping.items()])
    pv = F.coalesce(*[F.when(F.col("feature") == f, F.col(f"_p_{f}")) for f in mapping])
    weight = F.when(F.col("feature").isin(*mapping), 1.0 / (1.0 + F.abs(pv - F.col("num")))).otherwise(1.0)
    return feats.join(prof, "user_id", "left").select("auth_id", "user_id", "feature",
                                                      F.coalesce(weight, F.lit(1.0)).alias("weight"))
