"""Plan shape and invariance properties."""

from __future__ import annotations

from pyspark.sql import functions as F

from loginrisk import runtime
from loginrisk.operators import features as fx
from loginrisk.operators import lof, logs, scoring
from loginrisk.operators import settings as st
from loginrisk.sources import tables

from .test_streaming import rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sessions_need_one_keyed_exchange(spark, sf001):
    plan = _plan(logs.build_sessions(tables.read_auth_log(spark, sf001)))
    assert plan.count("hashpartitioning(auth_id") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_results_ignore_partitioning(spark, sf001):
    raw = tables.read_auth_log(spark, sf001)
    a = rows(logs.build_sessions(raw))
    b = rows(logs.build_sessions(raw.repartition(3, F.rand(1))))
    assert a == b


def test_totals_are_plain_sums(spark, sf001):
    """Lists of a login's scores would be sorted twice and added up outside generated code."""
    det = st.detectors(tables.read_settings(spark, sf001))["lof"]
    scored = spark.createDataFrame([("a", "is_denied", -1.0), ("a", "ios_sum", -2.0), ("b", "is_denied", -1.0), ("b", "ios_sum", None)],
                                   "auth_id string, feature string, raw_score double")
    totals = scoring.weighted_scores(scored, det, ["auth_id"])
    plan = _plan(totals)
    assert "HashAggregate" in plan and "ObjectHashAggregate" not in plan and "SortAggregate" not in plan
    total = round(-2.0 * det.weights["ios_sum"] - det.weights["is_denied"], 9)
    assert {r["auth_id"]: r["score"] for r in totals.collect()} == {"a": total, "b": None}


def test_detectors_share_their_inputs(spark, sf001):
    s = runtime.materialize(logs.build_sessions(tables.read_auth_log(spark, sf001)))
    lof_models, svms = scoring.fit_detectors(s, [st.default_detector("lof"), st.default_detector("ocsvm")]).values()
    assert lof_models.points is svms.points and lof_models.scalers is svms.scalers
    assert (lof_models.detector, svms.detector) == ("lof", "ocsvm")


def test_history_equals_action_scoring(spark, sf001):
    s = logs.build_sessions(tables.read_auth_log(spark, sf001))
    dets = st.detectors(tables.read_settings(spark, sf001))
    for name in ("lof", "iforest", "ocsvm"):
        det = dets[name]
        eligible = fx.eligible_sessions(s, det.min_samples)
        fm = scoring.fit_detector(name, eligible, scoring.config.DetectorConfig())
        h = scoring.score_history(s, det, fitted=fm).select("auth_id", F.col("score").alias("h"))
        acts = eligible.withColumn("action_id", F.col("auth_id"))
        a = scoring.score_actions(acts, fm, det).select("auth_id", F.col("score").alias("a"))
        j = h.join(a, "auth_id")
        assert j.count() == eligible.count()
        assert j.filter(~F.col("h").eqNullSafe(F.col("a"))).count() == 0, name
