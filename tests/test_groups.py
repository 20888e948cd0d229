"""Groups are fitted whole, wherever the batches that bring them end."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from loginrisk.functions import forest, groups, svm
from loginrisk.operators import iforest, ocsvm


def test_groups_may_span_batches():
    users, values = list("aaabbccccd"), list(range(10))
    schema = pa.schema([("user_id", pa.string()), ("total", pa.int64()), ("rest", pa.string())])
    fit = groups.fitted_groups(lambda g: {"user_id": [g["user_id"][0]], "total": [int(g["x"].sum())]}, ["user_id"], schema)
    for size in (1, 2, 3, 10):
        batches = [pa.record_batch({"user_id": users[i:i + size], "x": values[i:i + size]}) for i in range(0, 10, size)]
        got = pa.Table.from_batches(fit(iter(batches)), schema).to_pylist()
        assert [(r["user_id"], r["total"], r["rest"]) for r in got] == [("a", 3, None), ("b", 7, None), ("c", 26, None), ("d", 9, None)]
    assert pa.Table.from_batches(fit(iter([])), schema).num_rows == 0


def test_many_small_groups_are_fitted_in_one_batch():
    size, users = 3, 40
    columns = {"user_id": np.repeat([f"u{i:02}" for i in range(users)], size), "feature": ["hour_of_timestamp"] * size * users,
               "num": [1.0, 2.0, 9.0] * users, "cat": pa.nulls(size * users, pa.string()), "cnt": [2, 1, 1] * users,
               "n": [4] * size * users, "end": pa.nulls(size * users, pa.int64()), "mean": [3.25] * size * users,
               "scale": [3.3] * size * users, "p": pa.nulls(size * users, pa.float64())}
    schema = pa.schema([("user_id", pa.string()), ("row_type", pa.string()), ("num", pa.float64()), ("raw_score", pa.float64())])
    for module, params in ((ocsvm, ocsvm.SvmParams()), (iforest, iforest.ForestParams())):
        batches = list(groups.fitted_groups(module._fitter(params), ["user_id", "feature"], schema)(iter([pa.record_batch(columns)])))
        rows = batches[0].to_pylist()
        assert len(batches) == 1 and len(rows) == users * (size + 1)
        assert sum(r["row_type"] == "model" for r in rows) == users
        assert all(r["raw_score"] is not None for r in rows if r["row_type"] == "point")


def test_svms_solved_in_step_are_those_solved_alone():
    rng = np.random.default_rng(4)
    sizes = np.array([1, 2, 9, 9, 30, 5, 70, 150, 9, 600])
    counts, gamma = rng.integers(1, 6, sizes.sum()), np.linspace(0.5, 2, len(sizes))
    groups_of = lambda values: np.split(values, np.cumsum(sizes)[:-1])
    z = np.concatenate([np.sort(rng.normal(size=size)) for size in sizes])
    share = np.concatenate([c / c.sum() for c in groups_of(counts)])
    spread = np.where(share < 1, share * (1 - share), 1)
    u, v, s_const = share / spread, (1 - 2 * share) / spread, np.array([x.sum() for x in groups_of(share * share / spread)])
    for pts, alone in ((svm.Points(z=z), [svm.Points(z=x) for x in groups_of(z)]),
                       (svm.Points(u=u, v=v), [svm.Points(u=a, v=b, s_const=s) for a, b, s in zip(groups_of(u), groups_of(v), s_const)])):
        alpha, scores, rho = svm.solve_many(pts, s_const, counts, sizes, gamma, 0.1, "rbf")
        for own, c, g, found, score, offset in zip(alone, groups_of(counts), gamma, groups_of(alpha), groups_of(scores), rho):
            weights, middle = svm.solve(own, c, 0.1, "rbf", g)
            assert found == pytest.approx(weights, abs=1e-9) and offset == pytest.approx(middle, abs=1e-9)
            assert score == pytest.approx(svm.decision(own, weights, middle, "rbf", g), abs=1e-9)


def test_forests_grown_together_are_those_grown_alone():
    rng = np.random.default_rng(5)
    sizes, seeds = np.array([1, 2, 9, 40, 3, 1, 120]), [11, 12, 13, 14, 15, 16, 17]
    values = [np.sort(rng.normal(size=size)) for size in sizes]
    counts = [rng.integers(1, 3, size) for size in sizes]
    together = forest.fit_numbers(np.concatenate(values), np.concatenate(counts), sizes, 100, seeds)
    for v, c, seed, (cuts, scores) in zip(values, counts, seeds, together, strict=True):
        alone = forest.fit_numeric(v, np.cumsum(c), int(c.sum()), 100, 256, seed)
        assert np.array_equal(cuts, alone[0]) and np.array_equal(scores, alone[1])
