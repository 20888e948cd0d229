"""From fitted models to verdicts: weighted totals and three-way verdicts.

A login's total is the sum over the seven features of raw score x profile
weight x feature weight, added in the fixed feature order and rounded to 9
decimals before the thresholds apply. Lower totals are riskier.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config, runtime
from . import features as fx
from . import iforest, lof, ocsvm
from .settings import Detector
from .verdicts import verdict_of


@dataclass
class FittedModels:
    """One detector's models for a set of users, with what scoring needs."""

    detector: str
    points: DataFrame
    scalers: DataFrame
    model: object

    def history_raw(self, cfg: config.DetectorConfig) -> DataFrame:
        """Raw score of each distinct training value."""
        if self.detector == "lof":
            return lof.point_scores(self.model, cfg.lof)
        if self.detector == "iforest":
            return iforest.point_scores(self.model)
        return ocsvm.point_scores(self.model)

    def query_raw(self, queries: DataFrame, cfg: config.DetectorConfig) -> DataFrame:
        """Raw score of each distinct (user_id, feature, num, cat) query."""
        if self.detector == "lof":
            return lof.lof_scores(self.model, queries, cfg.lof)
        if self.detector == "iforest":
            return iforest.iforest_scores(self.model, queries)
        return ocsvm.ocsvm_scores(self.model, queries, self.scalers, cfg.svm)

    def users(self) -> DataFrame:
        return self.points.select("user_id").distinct()


def scalers_of(eligible: DataFrame) -> DataFrame:
    """Scalers of already-eligible sessions (every user has enough sessions)."""
    return fx.standardize(eligible, min_samples=1)


def model_inputs(eligible: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Points and scalers of already-eligible sessions, from which every detector is fitted."""
    points = runtime.materialize(fx.points(fx.long_features(eligible, ["user_id", "auth_id"])))
    return points, runtime.materialize(scalers_of(eligible))


def fit_detector(name: str, eligible: DataFrame, cfg: config.DetectorConfig = config.DetectorConfig(),
                 inputs: tuple[DataFrame, DataFrame] | None = None) -> FittedModels:
    """Fit ``name``'s seven models for every user of ``eligible``, whose ``inputs`` are computed unless they are given."""
    if name not in ("lof", "iforest", "ocsvm"):
        raise ValueError(f"unknown detector {name!r}")
    pts, sc = inputs or model_inputs(eligible)
    if name == "lof":
        num, cat = lof.lof_fit(pts, sc, cfg.lof)
        model = (runtime.materialize(num), runtime.materialize(cat))
    elif name == "iforest":
        model = iforest.iforest_fit(pts, cfg.forest)
    else:
        model = runtime.materialize(ocsvm.ocsvm_fit(pts, sc, cfg.svm))
    return FittedModels(name, pts, sc, model)


def fit_detectors(sessions: DataFrame, detectors: Iterable[Detector],
                  cfg: config.DetectorConfig = config.DetectorConfig()) -> dict[str, FittedModels]:
    """Fit several detectors by name. Those that need equally many sessions of a user share their inputs."""
    shared, fitted = {}, {}
    for det in detectors:
        if det.min_samples not in shared:
            eligible = runtime.materialize(fx.eligible_sessions(sessions, det.min_samples))
            shared[det.min_samples] = eligible, model_inputs(eligible)
        eligible, inputs = shared[det.min_samples]
        fitted[det.name] = fit_detector(det.name, eligible, cfg, inputs)
    return fitted


def _weight_map(det: Detector) -> Column:
    return F.create_map(*[x for f in config.FEATURES for x in (F.lit(f), F.lit(float(det.weights.get(f, 0.0))))])


def weighted_scores(scored_long: DataFrame, det: Detector, keys: list[str]) -> DataFrame:
    """Per key: total = sum of raw x profile weight x feature weight in feature order.

    ``scored_long`` has one row per key and feature with ``raw_score`` and an
    optional ``profile_weight``. Any NULL raw score makes the total NULL.
    """
    pw = F.col("profile_weight") if "profile_weight" in scored_long.columns else F.lit(1.0)
    term = F.col("raw_score") * pw * _weight_map(det)[F.col("feature")]
    parts = scored_long.select(*keys, "feature", term.alias("_t"))
    # One plain sum per feature needs no lists or sorting, and keeps the order of addition.
    summed = parts.groupBy(*keys).agg(F.count_if(F.col("_t").isNull()).alias("_missing"),
                                      *(F.sum(F.when(F.col("feature") == f, F.col("_t"))).alias(f"_{f}") for f in config.FEATURES))
    total = reduce(Column.__add__, (F.coalesce(f"_{f}", F.lit(0.0)) for f in config.FEATURES))
    return summed.select(*keys, F.when(F.col("_missing") == 0, F.round(total, 9)).alias("score"))


def risk_verdict(det: Detector) -> Column:
    return verdict_of(F.col("score"), F.lit(det.threshold_second_check), F.lit(det.threshold_invalid))


def join_raw(long: DataFrame, raw: DataFrame, how: str = "left") -> DataFrame:
    """Add the raw score of each row's value. A hash of the value leads the join's keys, as numbers are sorted faster than texts."""
    value = F.xxhash64("user_id", "feature", "num", "cat")
    r = raw.select(value.alias("_h"), F.col("user_id").alias("_u"), F.col("feature").alias("_f"), F.col("num").alias("_n"),
                   F.col("cat").alias("_c"), "raw_score")
    rows = long.withColumn("_value", value)
    cond = ((rows["_value"] == r["_h"]) & (rows["user_id"] == r["_u"]) & (rows["feature"] == r["_f"])
            & rows["num"].eqNullSafe(r["_n"]) & rows["cat"].eqNullSafe(r["_c"]))
    return rows.join(r, cond, how).drop("_value", "_h", "_u", "_f", "_n", "_c")


SESSION_OUT = ("user_id", "auth_id", "ts", "hour_of_timestamp", "session_duration", "is_denied", "ios_sum",
               "phone_versions", "location_or_ip")


def score_history(sessions: DataFrame, det: Detector, cfg: config.DetectorConfig = config.DetectorConfig(),
                  fitted: FittedModels | None = None, only: DataFrame | None = None) -> DataFrame:
    """Verdict of every past session of each modelled user.

    ``only`` (auth_id column) restricts which sessions are scored; the models
    are still fitted on all of the users' sessions.
    """
    eligible = fx.eligible_sessions(sessions, det.min_samples)
    if fitted is None:
        eligible = runtime.materialize(eligible)
    fm = fitted or fit_detector(det.name, eligible, cfg)
    target = eligible if only is None else eligible.join(only.select("auth_id").distinct(), "auth_id", "left_semi")
    long = fx.long_features(target, ["user_id", "auth_id"])
    totals = weighted_scores(join_raw(long, fm.history_raw(cfg)), det, ["auth_id"])
    return target.join(totals, "auth_id").select(
        F.lit(det.name).alias("detector"), *SESSION_OUT, "score", risk_verdict(det).alias("prediction"))


def action_features(actions: DataFrame) -> DataFrame:
    """Long-form features of new actions; numbers are not coerced (NULL/NaN score as errors).

    Feature columns the actions lack are skipped.
    """
    present = [f for f in config.FEATURES if f in actions.columns]
    entries = []
    for f in present:
        if f in config.NUMERIC_FEATURES:
            x = F.col(f).cast("double")
            entries.append(F.struct(F.lit(f).alias("feature"), F.when(F.isnan(x), F.lit(None)).otherwise(x).alias("num"),
                                    F.lit(None).cast("string").alias("cat")))
        else:
            entries.append(F.struct(F.lit(f).alias("feature"), F.lit(None).cast("double").alias("num"),
                                    F.col(f).cast("string").alias("cat")))
    return actions.select("action_id", "user_id", F.explode(F.array(*entries)).alias("x")).select(
        "action_id", "user_id", "x.feature", "x.num", "x.cat")


def score_actions(actions: DataFrame, fm: FittedModels, det: Detector,
                  cfg: config.DetectorConfig = config.DetectorConfig()) -> DataFrame:
    """Verdict of each new action: ``no_model`` for users without models, ``error`` for missing numbers."""
    long = action_features(actions)
    q = long.select("user_id", "feature", "num", "cat").distinct()
    raw = fm.query_raw(q, cfg)
    scored = join_raw(long.join(fm.users(), "user_id", "left_semi"), raw)
    totals = weighted_scores(scored, det, ["action_id"])
    modelled = actions.join(fm.users().withColumn("_m", F.lit(True)), "user_id", "left")
    out = modelled.join(totals, "action_id", "left")
    prediction = F.when(F.col("_m").isNull(), F.lit(config.NO_MODEL)).otherwise(risk_verdict(det))
    cols = [c for c in ("action_id", "auth_id", "user_id", "event_time", "received_at") if c in actions.columns]
    return out.select(F.lit(det.name).alias("detector"), *cols,
                      F.when(F.col("_m").isNotNull(), F.col("score")).alias("score"), prediction.alias("prediction"))


def holdout_evaluation(sessions: DataFrame, det: Detector, cfg: config.DetectorConfig = config.DetectorConfig(),
                       exclude_holdout: bool = False, fitted: FittedModels | None = None) -> DataFrame:
    """Verdicts on each user's holdout sessions with per-user verdict counts.

    By default models are fitted on all sessions and the holdout is drawn
    afterwards; ``exclude_holdout`` fits on the other sessions only.
    ``fitted`` are models that were fitted in that way before.
    """
    split = fx.holdout_split(sessions, det.min_samples, cfg.holdout_seed)
    hold = split.filter("in_holdout").select("auth_id")
    eligible = fx.eligible_sessions(sessions, det.min_samples)
    train = eligible.join(hold, "auth_id", "left_anti") if exclude_holdout else eligible
    fm = fitted or fit_detector(det.name, train, cfg)
    if exclude_holdout:
        acts = eligible.join(hold, "auth_id", "left_semi").withColumn("action_id", F.col("auth_id"))
        v = score_actions(acts.withColumn("event_time", F.col("ts")), fm, det, cfg)
        v = v.select("detector", "user_id", "auth_id", "score",
                     F.when(F.col("prediction") == config.NO_MODEL, F.lit(config.ERROR))
                     .otherwise(F.col("prediction")).alias("prediction"))
    else:
        v = score_history(sessions, det, cfg, fitted=fm, only=hold).select(
            "detector", "user_id", "auth_id", "score", "prediction")
    p = F.col("prediction")
    counts = v.groupBy("detector", "user_id").agg(
        F.count("*").alias("holdout_rows"),
        *[F.count_if(p == x).alias(x) for x in (*config.VERDICTS, config.ERROR)])
    return v.join(counts, ["detector", "user_id"])
