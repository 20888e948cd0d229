"""Jobs that prepare model inputs, fit detectors and score sessions and new actions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config, runtime
from ..operators import features as fx
from ..operators import profiles, scoring, trials
from ..operators import settings as st
from ..sources import tables
from .inputs import sessions

CFG = config.DetectorConfig()


def _detector(spark: SparkSession, data_dir: str, name: str) -> st.Detector:
    return st.detectors(tables.read_settings(spark, data_dir))[name]


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.pending_actions(tables.read_pending(spark, data_dir))


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.session_features(sessions(spark, data_dir))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.category_vocabulary(sessions(spark, data_dir))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every eligible user's scalers and write the scaler table for later scoring."""
    sc = fx.standardize(sessions(spark, data_dir))
    return runtime.write_table(sc, runtime.run_dir(spark, "scalers"), sort_within=["user_id", "feature"])


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.holdout_split(sessions(spark, data_dir), CFG.min_samples, CFG.holdout_seed)


def _sessions_of(spark: SparkSession, data_dir: str, actions: DataFrame) -> DataFrame:
    """Sessions of the users with new actions; only their models and scalers are needed."""
    users = runtime.materialize(actions.select("user_id").distinct())
    return sessions(spark, data_dir).join(users, "user_id", "left_semi")


def encode_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    actions = _actions(spark, data_dir)
    return fx.encode_actions(actions, fx.standardize(_sessions_of(spark, data_dir, actions)))


def profile_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    s = sessions(spark, data_dir)
    return fx.profile_weights(s, profiles.user_profiles(s))


def _fitted(spark: SparkSession, data_dir: str, name: str) -> tuple[scoring.FittedModels, DataFrame]:
    """Models of one detector and the sessions they were fitted on."""
    det = _detector(spark, data_dir, name)
    eligible = runtime.materialize(fx.eligible_sessions(sessions(spark, data_dir), det.min_samples))
    return scoring.fit_detector(name, eligible, CFG), eligible


def lof_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's LOF training points with k-distance and reachability density."""
    fm, _ = _fitted(spark, data_dir, "lof")
    num, cat = fm.model
    return (num.select("user_id", "feature", "num", F.lit(None).cast("string").alias("cat"), "cnt", "n", "k",
                       "kdist", "lrd")
            .unionByName(cat.select("user_id", "feature", F.lit(None).cast("double").alias("num"), "cat", "cnt",
                                    "n", "k", "kdist", "lrd")))


def iforest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's forests, one model row per user and feature."""
    fm, _ = _fitted(spark, data_dir, "iforest")
    return fm.model.filter(F.col("row_type") == "model").drop("num", "cat", "raw_score")


def ocsvm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's SVMs, one model row per user and feature."""
    fm, _ = _fitted(spark, data_dir, "ocsvm")
    return fm.model.filter(F.col("row_type") == "model").drop("num", "cat", "raw_score")


def _raw_scores(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Raw per-feature scores of every past session and every new action."""
    fm, eligible = _fitted(spark, data_dir, name)
    hist = scoring.join_raw(fx.long_features(eligible, ["user_id", "auth_id"]), fm.history_raw(CFG), "inner").select(
        F.lit("session").alias("kind"), F.col("auth_id").alias("key"), "user_id", "feature", "raw_score")
    acts = scoring.action_features(_actions(spark, data_dir))
    raw = fm.query_raw(acts.select("user_id", "feature", "num", "cat").distinct(), CFG)
    act = scoring.join_raw(acts, raw, "inner").select(
        F.lit("action").alias("kind"), F.col("action_id").cast("string").alias("key"), "user_id", "feature", "raw_score")
    return hist.unionByName(act)


def lof_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw_scores(spark, data_dir, "lof")


def iforest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw_scores(spark, data_dir, "iforest")


def ocsvm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw_scores(spark, data_dir, "ocsvm")


def weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted total score of every past session for each detector."""
    cfg = st.detectors(tables.read_settings(spark, data_dir))
    s = sessions(spark, data_dir)
    fitted = scoring.fit_detectors(s, cfg.values(), CFG)
    return reduce(DataFrame.unionByName, (
        scoring.score_history(s, cfg[name], CFG, models).select("detector", "user_id", "auth_id", "score")
        for name, models in fitted.items()))


def _history(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return scoring.score_history(sessions(spark, data_dir), _detector(spark, data_dir, name), CFG)


def score_history_lof(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir, "lof")


def score_history_iforest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir, "iforest")


def score_history_ocsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir, "ocsvm")


def _score_actions(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    det, actions = _detector(spark, data_dir, name), _actions(spark, data_dir)
    eligible = runtime.materialize(fx.eligible_sessions(_sessions_of(spark, data_dir, actions), det.min_samples))
    return scoring.score_actions(actions, scoring.fit_detector(name, eligible, CFG), det, CFG)


def score_actions_lof(spark: SparkSession, data_dir: str) -> DataFrame:
    return _score_actions(spark, data_dir, "lof")


def score_actions_iforest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _score_actions(spark, data_dir, "iforest")


def score_actions_ocsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    return _score_actions(spark, data_dir, "ocsvm")


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout verdicts and counts for every configured detector."""
    cfg = st.detectors(tables.read_settings(spark, data_dir))
    s = sessions(spark, data_dir)
    fitted = scoring.fit_detectors(s, cfg.values(), CFG)
    return reduce(DataFrame.unionByName, (
        scoring.holdout_evaluation(s, cfg[name], CFG, fitted=models) for name, models in fitted.items()))


def action_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each new action's device, location or hour is new for its user."""
    return profiles.action_novelty(_actions(spark, data_dir), sessions(spark, data_dir))


def walk_forward_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every detector on each month's sessions, with models fitted on the months before it."""
    s = sessions(spark, data_dir)
    return trials.walk_forward(s, *st.detectors(tables.read_settings(spark, data_dir)).values(), cfg=CFG)
