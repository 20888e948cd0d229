"""Detector goldens, a brute-force LOF check and the SVM optimality conditions."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from hashlib import md5

import numpy as np
import pytest
from pyspark.sql import functions as F

from loginrisk import runtime
from loginrisk.config import LofParams
from loginrisk.functions import forest, svm
from loginrisk.operators import features as fx
from loginrisk.operators import iforest, lof, ocsvm, scoring
from loginrisk.operators.settings import default_detector
from loginrisk.plans.inputs import sessions

from .helpers import numeric_points, scaler_rows


def _query(spark, rows):
    return spark.createDataFrame(rows, "user_id string, feature string, num double, cat string")


def test_lof_closed_form(spark):
    pts = numeric_points(spark, "a", "hour_of_timestamp", [1, 2, 4]).unionByName(
        numeric_points(spark, "b", "hour_of_timestamp", [7] * 10))
    sc = scaler_rows(spark, [("a", "hour_of_timestamp", None, 3, 0.0, 1.0), ("b", "hour_of_timestamp", None, 10, 0.0, 1.0)])
    model = lof.lof_fit(pts, sc)
    q = _query(spark, [("a", "hour_of_timestamp", 10.0, None), ("b", "hour_of_timestamp", 7.0, None),
                       ("b", "hour_of_timestamp", 8.0, None)])
    got = {(r["user_id"], r["num"]): r["raw_score"] for r in lof.lof_scores(model, q).collect()}
    assert got[("a", 10.0)] == pytest.approx(-2.566667, abs=1e-6)
    assert got[("b", 7.0)] == pytest.approx(-1.0)
    assert got[("b", 8.0)] == pytest.approx(-6.0)


def brute_lof(train: np.ndarray, queries: np.ndarray, k: int, eps: float = 1e-10):
    """Novelty-mode LOF by definition; ties go to the smaller value."""
    n = len(train)

    def knn(x, exclude=None):
        idx = [i for i in range(n) if i != exclude]
        idx.sort(key=lambda i: (abs(train[i] - x), train[i]))
        return idx[:k]

    kd = np.array([abs(train[knn(train[i], i)[-1]] - train[i]) for i in range(n)])
    lrd = np.array([1 / (np.mean([max(kd[j], abs(train[i] - train[j])) for j in knn(train[i], i)]) + eps)
                    for i in range(n)])
    out = []
    for x in queries:
        nb = knn(x)
        lx = 1 / (np.mean([max(kd[j], abs(x - train[j])) for j in nb]) + eps)
        out.append(max(-np.mean(lrd[nb]) / lx, -6))
    return np.array(out)


def test_lof_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    train = rng.integers(0, 30, 40).astype(float)
    queries = np.unique(np.concatenate([train, [-5.0, 12.5, 31.0, 100.0]]))
    pts = numeric_points(spark, "u", "session_duration", list(train))
    sc = scaler_rows(spark, [("u", "session_duration", None, 40, 0.0, 1.0)])
    q = _query(spark, [("u", "session_duration", float(x), None) for x in queries])
    got = {r["num"]: r["raw_score"] for r in lof.lof_scores(lof.lof_fit(pts, sc), q).collect()}
    want = brute_lof(train, queries, 5)
    for x, w in zip(queries, want):
        assert got[x] == pytest.approx(w, rel=1e-9, abs=1e-9)


def direct_forest(values, counts, n_trees=100, seed=11):
    """Cuts and training scores, relative to their 10 % quantile, of a forest fitted to all values at once."""
    values, counts = np.array(values, float), np.array(counts)
    cuts, scores = forest.fit_numeric(values, np.cumsum(counts), int(counts.sum()), n_trees, 256, seed)
    train = scores[np.searchsorted(cuts, values, side="left")]
    return cuts, train - np.percentile(np.repeat(train, counts), 10)


def test_forest_goldens():
    _, train = direct_forest([0, 1], [9, 1])
    assert train == pytest.approx([0.039887, -0.358987], abs=1e-6)
    cuts, train = direct_forest([5], [12])
    assert len(cuts) == 0 and train == pytest.approx([0.0])


def test_each_tree_samples_every_row_with_the_same_chance():
    ranks = forest.sampled_ranks(1000, 2000, 256, 3)
    assert ranks.shape == (2000, 256) and (np.diff(ranks, axis=1) > 0).all()
    assert np.bincount(ranks.ravel(), minlength=1000) == pytest.approx(np.full(1000, 512), abs=120)


def test_spark_forest_and_lookup(spark):
    pts = numeric_points(spark, "u", "hour_of_timestamp", [0] * 9 + [1])
    model = iforest.iforest_fit(pts)
    pts_scores = {r["num"]: r["raw_score"] for r in iforest.point_scores(model).collect()}
    assert pts_scores[0.0] == pytest.approx(0.039887, abs=1e-6)
    q = _query(spark, [("u", "hour_of_timestamp", 0.0, None), ("u", "hour_of_timestamp", 1.0, None)])
    looked = {r["num"]: r["raw_score"] for r in iforest.iforest_scores(model, q).collect()}
    assert looked == pytest.approx(pts_scores)


def test_svm_golden(spark):
    pts = spark.createDataFrame([("u", "phone_versions", None, "X", 40, 40)],
                                "user_id string, feature string, num double, cat string, cnt long, n long")
    sc = scaler_rows(spark, [("u", "phone_versions", "X", 40, 1.0, 1.0)])
    model = ocsvm.ocsvm_fit(pts, sc)
    q = _query(spark, [("u", "phone_versions", None, "X"), ("u", "phone_versions", None, "Y")])
    got = {r["cat"]: r["raw_score"] for r in ocsvm.ocsvm_scores(model, q, sc).collect()}
    assert got["X"] == pytest.approx(0.0, abs=1e-9)
    assert got["Y"] == pytest.approx(4 * (1 / np.e - 1), abs=1e-6)


def test_svm_meets_optimality_conditions():
    rng = np.random.default_rng(7)
    z = rng.normal(size=60)
    c = rng.integers(1, 3, 60).astype(float)
    pts = svm.Points(z=z)
    alpha, rho = svm.solve(pts, c, 0.1, "rbf", 1.0, tol=1e-6)
    assert alpha.sum() == pytest.approx(0.1 * c.sum())
    assert np.all(alpha >= -1e-12) and np.all(alpha <= c + 1e-12)
    grad = sum(alpha[i] * svm.kernel_row(pts, i, "rbf", 1.0, 3, 0.0) for i in range(60))
    free = (alpha > 1e-9) & (alpha < c - 1e-9)
    assert np.all(grad[alpha < c - 1e-9] >= rho - 1e-4)
    assert np.all(grad[alpha > 1e-9] <= rho + 1e-4)
    assert free.any()


def test_categorical_forest_constant_and_unseen():
    scores = forest.fit_categorical(np.array([1]), np.array([12]), 12, 100, 256, 3)
    assert scores[0] == pytest.approx(scores[1])
    scores = forest.fit_categorical(np.array([0, 1, 2, 3]), np.array([2, 32, 33, 34]), 34, 100, 256, 3)
    assert scores[1] > scores[2] and scores[1] > scores[3]


def test_lof_neighbours_tie_on_tenths_of_seconds(spark):
    train = np.arange(1, 60) * 11 / 10  # 3.3 - 2.2 and 2.2 - 1.1 differ as floating-point numbers
    sc = scaler_rows(spark, [("u", "session_duration", None, 59, 0.0, 1.0)])
    model = lof.lof_fit(numeric_points(spark, "u", "session_duration", list(train)), sc, LofParams(n_neighbors=7))
    q = _query(spark, [("u", "session_duration", float(x), None) for x in train])
    got = {r["num"]: r["raw_score"] for r in lof.lof_scores(model, q, LofParams(n_neighbors=7)).collect()}
    want = brute_lof(np.arange(1.0, 60), np.arange(1.0, 60), 7)  # the same steps in whole numbers
    assert [got[x] for x in train] == pytest.approx(want, rel=1e-6)


def test_lof_chunked_fit_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lof, "CHUNK", 16)
    rng = np.random.default_rng(11)
    train = rng.integers(0, 400, 300).astype(float)
    queries = np.unique(np.concatenate([train[::7], [-3.0, 55.5, 401.0]]))
    pts = numeric_points(spark, "u", "session_duration", list(train))
    sc = scaler_rows(spark, [("u", "session_duration", None, 300, 0.0, 1.0)])
    q = _query(spark, [("u", "session_duration", float(x), None) for x in queries])
    num_model, _ = lof.lof_fit(pts, sc)
    assert num_model.count() == len(np.unique(train))
    got = {r["num"]: r["raw_score"] for r in lof.lof_scores((num_model, lof.lof_fit(pts, sc)[1]), q).collect()}
    want = brute_lof(train, queries, 5)
    for x, w in zip(queries, want):
        assert got[x] == pytest.approx(w, rel=1e-9, abs=1e-9)


def test_two_level_lookup_matches_training_scores(spark, monkeypatch):
    monkeypatch.setattr(iforest, "STRIDE", 3)
    rng = np.random.default_rng(8)
    values = list(rng.normal(50, 10, 200).round(1))
    pts = numeric_points(spark, "u", "session_duration", values)
    model = iforest.iforest_fit(pts)
    train = {r["num"]: r["raw_score"] for r in iforest.point_scores(model).collect()}
    q = _query(spark, [("u", "session_duration", float(x), None) for x in train])
    looked = {r["num"]: r["raw_score"] for r in iforest.iforest_scores(model, q).collect()}
    assert looked == pytest.approx(train, abs=1e-12)


def test_busy_group_matches_a_forest_fitted_at_once(spark, monkeypatch):
    monkeypatch.setattr(iforest, "PIECE_ROWS", 9000)
    rng = np.random.default_rng(4)
    values = np.unique(rng.normal(100, 5, 4000).round(3))
    counts = rng.integers(1, 30, len(values))
    pts = spark.createDataFrame([("busy", "session_duration", float(v), None, int(c), int(counts.sum()))
                                 for v, c in zip(values, counts)], "user_id string, feature string, num double, cat string, cnt long, n long")
    quiet = numeric_points(spark, "quiet", "session_duration", [1.0, 2.0, 2.0, 3.0, 9.0])
    rows = iforest.iforest_fit(pts.unionByName(quiet)).filter("row_type = 'point'").toPandas()
    for user, v, c in (("busy", values, counts), ("quiet", [1, 2, 3, 9], [1, 2, 1, 1])):
        got = rows[rows.user_id == user].sort_values("num")
        _, want = direct_forest(v, c, seed=forest.group_seed(42, user, "session_duration"))
        assert got["num"].tolist() == list(v)
        assert got["raw_score"].to_numpy() == pytest.approx(want, abs=1e-12)


def test_busy_categories_match_a_forest_fitted_at_once(spark):
    counts = {None: 900, **{f"place {i}": 1 + i * i % 97 for i in range(900)}}
    n = sum(counts.values())
    pts = spark.createDataFrame([("u", "location_or_ip", None, c, k, n) for c, k in counts.items()],
                                "user_id string, feature string, num double, cat string, cnt long, n long")
    model = iforest.iforest_fit(pts).cache()
    got = {r["cat"]: r["raw_score"] for r in iforest.point_scores(model).collect()}
    assert got.keys() == counts.keys()
    assert np.percentile(np.repeat(list(got.values()), [counts[c] for c in got]), 10) == pytest.approx(0, abs=1e-12)
    q = _query(spark, [("u", "location_or_ip", None, c) for c in [*counts, "elsewhere"]])
    looked = {r["cat"]: r["raw_score"] for r in iforest.iforest_scores(model, q).collect()}
    assert looked == pytest.approx(got | {"elsewhere": got[None]})


def test_svm_covers_busy_and_quiet_groups(spark):
    rng = np.random.default_rng(6)
    busy = list(rng.normal(20, 2, 150).round(2)) + [60.0]
    pts = numeric_points(spark, "busy", "session_duration", busy).unionByName(
        numeric_points(spark, "quiet", "session_duration", [1.0, 2.0, 2.0, 3.0, 9.0]))
    sc = scaler_rows(spark, [("busy", "session_duration", None, len(busy), float(np.mean(busy)), float(np.std(busy))),
                             ("quiet", "session_duration", None, 5, 3.4, float(np.std([1, 2, 2, 3, 9])))])
    model = ocsvm.ocsvm_fit(pts, sc).cache()
    rows = model.toPandas()
    busy_pts = rows[(rows.user_id == "busy") & (rows.row_type == "point")]
    assert len(busy_pts) == len(set(busy)) and len(rows[(rows.user_id == "busy") & (rows.row_type == "model")]) == 1
    scores = dict(zip(busy_pts["num"], busy_pts["raw_score"]))
    assert scores[60.0] < min(v for k, v in scores.items() if abs(k - 20) < 1)
    outside = np.mean([scores[v] < 0 for v in busy])
    assert 0.02 <= outside <= 0.25
    q = _query(spark, [("busy", "session_duration", float(x), None) for x in scores])
    looked = {r["num"]: r["raw_score"] for r in ocsvm.ocsvm_scores(model, q, sc).collect()}
    assert looked == pytest.approx(scores, abs=1e-9)
    quiet = rows[(rows.user_id == "quiet") & (rows.row_type == "point")]
    assert len(quiet) == 4


def test_svm_of_a_busy_group_is_the_optimum_over_every_row(spark):
    values = np.unique(np.random.default_rng(9).normal(20, 2, 21000).round(6))
    mean, scale = float(values.mean()), float(values.std())
    model = ocsvm.ocsvm_fit(numeric_points(spark, "busy", "session_duration", values.tolist()), scaler_rows(
        spark, [("busy", "session_duration", None, len(values), mean, scale)])).toPandas()
    fitted, points = model[model.row_type == "model"].iloc[0], model[model.row_type == "point"].sort_values("num")
    alpha = {round(v["z"], 9): v["alpha"] for v in fitted["sv"]}
    assert len(values) > 20000 and sum(alpha.values()) == pytest.approx(0.1 * len(values))
    weight = np.array([alpha.get(round(z, 9), 0.0) for z in (points["num"] - mean) / scale])
    assert points["raw_score"][weight < 1 - 1e-9].min() > -1e-3
    assert points["raw_score"][weight > 0].max() < 1e-3


def test_svm_shares_weights_among_categories_of_equal_count():
    counts = np.array([1] * 40 + [2] * 30 + [50])
    p = counts / counts.sum()
    spread = p * (1 - p)
    pts = svm.Points(u=p / spread, v=(1 - 2 * p) / spread, s_const=float(np.sum(p * p / spread)))
    alpha, rho = svm.solve(pts, counts, 0.1, "rbf", 1 / len(counts), tol=1e-8)
    grad = sum(alpha[i] * svm.kernel_row(pts, i, "rbf", 1 / len(counts), 3, 0.0) for i in range(len(counts)))
    assert alpha.sum() == pytest.approx(0.1 * counts.sum())
    assert np.all(grad[alpha < counts - 1e-9] >= rho - 1e-6) and np.all(grad[alpha > 1e-9] <= rho + 1e-6)
    assert svm.decision(pts, alpha, rho, "rbf", 1 / len(counts)) == pytest.approx(grad - rho, abs=1e-9)


def test_training_values_score_alike_from_their_own_neighbourhood(spark, sf001):
    eligible = runtime.materialize(fx.eligible_sessions(sessions(spark, sf001)))
    fitted = scoring.fit_detector("lof", eligible)
    placed = lof.lof_scores(fitted.model, fitted.points)
    assert sorted(map(str, lof.point_scores(fitted.model).collect())) == sorted(map(str, placed.collect()))


def test_holdout_sessions_are_judged_apart_or_with_the_rest(spark):
    # Made up for the test: one user's sessions are all alike but for a long one at night, which is among those held out.
    ids = [f"s{i}" for i in range(12)]
    held = sorted(ids, key=lambda i: md5(f"42:{i}".encode()).hexdigest())[:3]
    start = datetime(2024, 3, 1, 9)
    made = [(i, "a", start + timedelta(days=d), 3 if i == held[0] else 9, 500.0 if i == held[0] else 5.0) for d, i in enumerate(ids)]
    table = spark.createDataFrame(
        [(*row, 0, 1, False, True, "ip: 10.0.0.1", "iOS", "P1") for row in [*made, ("t0", "b", start, 9, 5.0)]],
        "auth_id string, user_id string, ts timestamp_ntz, hour_of_timestamp int, session_duration double, android_sum int, ios_sum int, "
        "is_denied boolean, is_approved boolean, location_or_ip string, phone_type string, phone_versions string")
    det = default_detector("lof")
    apart = {r.auth_id: r for r in scoring.holdout_evaluation(table, det, exclude_holdout=True).collect()}
    alike = -sum(det.weights.values())
    far = alike - 5 * (det.weights["hour_of_timestamp"] + det.weights["session_duration"])
    assert {i: r.score for i, r in apart.items()} == pytest.approx({i: far if i == held[0] else alike for i in held})
    together = {r.auth_id: r for r in scoring.holdout_evaluation(table, det).collect()}
    history = {r.auth_id: (r.score, r.prediction) for r in scoring.score_history(table, det).collect()}
    assert {i: (r.score, r.prediction) for i, r in together.items()} == {i: history[i] for i in held}
    for found in (apart, together):
        verdicts = Counter(r.prediction for r in found.values())
        for r in found.values():
            assert (r.holdout_rows, r.valid, r.need_second_check, r.invalid, r.error) == (
                3, *(verdicts[v] for v in ("valid", "need_second_check", "invalid", "error")))


def test_svm_scores_many_values_of_a_busy_account(spark):
    """30,000 values and as many support vectors: comparing each with each would take minutes."""
    size = 30_000
    vectors = spark.range(size).select(F.struct(
        (F.col("id") / 1000).alias("z"), F.lit(None).cast("string").alias("cat"), F.lit(None).cast("double").alias("u"),
        F.lit(None).cast("double").alias("v"), F.lit(0.5).alias("alpha"), (F.col("id") / 100 + 7).alias("num"),
        F.lit(1).cast("long").alias("cnt")).alias("s")).agg(F.collect_list("s").alias("sv"))
    model = vectors.select(F.lit("model").alias("row_type"), F.lit("busy").alias("user_id"), F.lit("session_duration").alias("feature"),
                           "sv", F.lit(0.0).alias("s_const"), F.lit(2.0).alias("gamma"), F.lit(3.0).alias("rho"),
                           F.lit(7.0).alias("mean"), F.lit(10.0).alias("scale"))
    asked = spark.range(size).select(F.lit("busy").alias("user_id"), F.lit("session_duration").alias("feature"),
                                     (F.col("id") / 90).alias("num"), F.lit(None).cast("string").alias("cat"))
    nobody = asked.limit(3).withColumn("user_id", F.lit("nobody"))
    missing = asked.limit(1).withColumn("num", F.lit(None).cast("double"))
    rows = ocsvm.ocsvm_scores(model, asked.union(nobody).union(missing), scaler_rows(spark, [])).collect()
    got = {r["num"]: r["raw_score"] for r in rows}
    assert {r["user_id"] for r in rows} == {"busy"} and len(got) == size + 1 and got.pop(None) is None
    z = np.arange(size) / 1000
    for num in list(got)[::3000]:
        assert got[num] == pytest.approx(0.5 * np.exp(-2.0 * ((num - 7) / 10 - z) ** 2).sum() - 3.0, abs=1e-8)


def test_svm_scores_categories_like_training_values(spark):
    counts = {"a": 40, "b": 9, "c": 1, None: 2}
    n = sum(counts.values())
    pts = spark.createDataFrame([("u", "location_or_ip", None, cat, count, n) for cat, count in counts.items()],
                                "user_id string, feature string, num double, cat string, cnt long, n long")
    shares = {cat: count / n for cat, count in counts.items() if cat}
    sc = scaler_rows(spark, [("u", "location_or_ip", cat, n, p, (p * (1 - p)) ** 0.5) for cat, p in shares.items()])
    model = ocsvm.ocsvm_fit(pts, sc).cache()
    trained = {r["cat"]: r["raw_score"] for r in ocsvm.point_scores(model).collect()}
    asked = pts.select("user_id", "feature", "num", "cat").union(pts.limit(1).select("user_id", "feature", "num", F.lit("new")))
    got = {r["cat"]: r["raw_score"] for r in ocsvm.ocsvm_scores(model, asked, sc).collect()}
    assert got.pop("new") == pytest.approx(trained[None], abs=1e-12)
    assert got == pytest.approx(trained, abs=1e-12)
