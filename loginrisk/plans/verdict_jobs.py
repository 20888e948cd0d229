"""Jobs over the verdict store: latest verdicts, counts, samples and comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import runtime
from ..operators import comparison as cmp
from ..operators import profiles, verdicts
from ..operators import settings as st
from ..sources import tables
from .inputs import sessions


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.current_verdicts(tables.read_past_verdicts(spark, data_dir))


def current_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest verdict of each detector for each action."""
    return _current(spark, data_dir)


def risk_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.risk_verdicts(_current(spark, data_dir), tables.read_settings(spark, data_dir))


def user_verdict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.user_verdict_counts(_current(spark, data_dir))


def verdict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.verdict_summary(_current(spark, data_dir))


def split_by_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.split_by_verdict(_current(spark, data_dir))


def sample_flagged_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.sample_flagged_users(_current(spark, data_dir))


def flagged_user_details(spark: SparkSession, data_dir: str) -> DataFrame:
    current = _current(spark, data_dir)
    users = runtime.materialize(verdicts.sample_flagged_users(current).select("user_id").distinct())
    return verdicts.flagged_user_details(current, profiles.user_profiles(sessions(spark, data_dir, users=users)))


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.daily_anomalies(_current(spark, data_dir))


def detector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.detector_coverage(_current(spark, data_dir), tables.read_settings(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.confusion_matrix(_current(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.classification_report(_current(spark, data_dir))


def performance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.performance_table(_current(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.feature_importance(tables.read_settings(spark, data_dir))


def user_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.user_consistency(_current(spark, data_dir), tables.read_settings(spark, data_dir))


def consistency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.consistency_histogram(_current(spark, data_dir), tables.read_settings(spark, data_dir))


def disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.disagreements(_current(spark, data_dir), tables.read_settings(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.precision_recall_curve(_current(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.average_precision(_current(spark, data_dir))


def user_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.user_weighted_f1(_current(spark, data_dir))


def f1_by_tertile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.f1_by_tertile(_current(spark, data_dir))


REPORT_SCHEMA = T.StructType([
    T.StructField("detector", T.StringType()), T.StructField("users", T.LongType()),
    T.StructField("metric_rows", T.LongType()), T.StructField("accuracy", T.DoubleType()),
    T.StructField("anomaly_f1", T.DoubleType()), T.StructField("average_precision", T.DoubleType()),
    T.StructField("flagged_days", T.LongType()),
])


def comparison_figures(current: DataFrame, settings: DataFrame) -> dict[str, DataFrame]:
    """The per-detector figures of the comparison report, as lazy DataFrames."""
    cov = cmp.detector_coverage(current, settings)
    conf = cmp.confusion_matrix(current)
    perf = cmp.performance_table(current)
    return {
        "users": cov.filter("has_verdicts").groupBy("detector").agg(F.count("*").alias("users")),
        "metric_rows": conf.select("detector", (F.col("tp") + F.col("fn") + F.col("fp") + F.col("tn")).alias("metric_rows")),
        "accuracy": perf.select("detector", "accuracy"),
        "anomaly_f1": perf.select("detector", F.col("f1").alias("anomaly_f1")),
        "average_precision": cmp.average_precision(current),
        "flagged_days": verdicts.daily_anomalies(current).groupBy("detector").agg(F.count("*").alias("flagged_days")),
    }


def comparison_report_of(spark: SparkSession, past: DataFrame, cfg: DataFrame) -> DataFrame:
    """Comparison report over a verdict store (see ``comparison_report``)."""
    names = st.detector_names(cfg)
    shared = runtime.write_table(verdicts.current_verdicts(past), runtime.run_dir(spark, "comparison_verdicts"),
                                 sort_within=["detector", "user_id"])
    results = {}
    for key, fig in comparison_figures(shared, cfg).items():
        try:
            results[key] = [r.asDict() for r in fig.collect()]
        except Exception:
            results[key] = None
    return spark.createDataFrame(cmp.comparison_report(results, names), REPORT_SCHEMA)


def comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per configured detector.

    The latest verdicts are written once to a shared table; every figure is
    computed from that table on its own, and a figure that fails leaves
    NULLs (counts 0) while the others are kept. Each figure has at most one
    row per detector.
    """
    return comparison_report_of(spark, tables.read_past_verdicts(spark, data_dir), tables.read_settings(spark, data_dir))


def tune_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score threshold that best picks out denied actions, next to the configured one."""
    return cmp.tune_thresholds(_current(spark, data_dir), tables.read_settings(spark, data_dir))
