"""One-class SVMs per user and feature, fitted in parallel.

Each group is the distinct values of one (user, feature) with counts and
their scaling. ``model`` rows keep the support vectors and rho, with which new
values are scored group by group; ``point`` rows keep the decision value of
every training value for history scoring.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from .. import runtime
from ..config import CATEGORICAL_FEATURES, SvmParams
from ..functions import groups, svm

MODEL_SCHEMA = T.StructType([
    T.StructField("row_type", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("num", T.DoubleType()),
    T.StructField("cat", T.StringType()),
    T.StructField("raw_score", T.DoubleType()),
    T.StructField("sv", T.ArrayType(T.StructType([
        T.StructField("z", T.DoubleType()), T.StructField("cat", T.StringType()),
        T.StructField("u", T.DoubleType()), T.StructField("v", T.DoubleType()),
        T.StructField("alpha", T.DoubleType()), T.StructField("num", T.DoubleType()),
        T.StructField("cnt", T.LongType())]))),
    T.StructField("s_const", T.DoubleType()),
    T.StructField("gamma", T.DoubleType()),
    T.StructField("rho", T.DoubleType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
    T.StructField("n", T.LongType()),
])
VECTOR = list(to_arrow_schema(MODEL_SCHEMA["sv"].dataType.elementType))


def _gammas(params: SvmParams, n_features: np.ndarray, var: np.ndarray) -> np.ndarray:
    if params.gamma == "scale":
        return np.where(var > 0, 1.0 / np.where(var > 0, n_features * var, 1.0), 1.0)
    if params.gamma == "auto":
        return 1.0 / n_features
    return np.full(len(var), float(params.gamma))


def _sizes(starts: np.ndarray, rows: int) -> np.ndarray:
    return np.diff(np.append(starts, rows))


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of each group, rounded as if it were summed alone."""
    return np.array([group.sum() for group in np.split(values, starts[1:])])


def _fit_numbers(rows: groups.Columns, starts: np.ndarray, params: SvmParams) -> list[dict[str, Any]]:
    counts, mean, scale = rows["cnt"].astype(np.int64), rows["mean"][starts], rows["scale"][starts]
    z = (rows["num"] - rows["mean"]) / rows["scale"]
    var = _sums(counts * z * z, starts) / np.add.reduceat(counts, starts)
    return _fitted(rows, starts, svm.Points(z=z), np.zeros(len(starts)), _gammas(params, np.ones(len(starts)), var), params,
                   {"z": z, "num": rows["num"]}, {"mean": mean, "scale": scale})


def _fit_categories(rows: groups.Columns, starts: np.ndarray, params: SvmParams) -> list[dict[str, Any]]:
    seen = np.array([c is not None for c in rows["cat"]])
    p = np.where(np.isnan(rows["p"]), 0.0, rows["p"])
    s = np.where(np.isnan(rows["scale"]), 1.0, rows["scale"])
    u = np.where(seen, p / (s * s), 0.0)
    v = np.where(seen, (1.0 - 2.0 * p) / (s * s), 0.0)
    s_const = _sums(np.where(seen, p * p / (s * s), 0.0), starts)
    d = np.maximum(np.add.reduceat(seen.astype(int), starts), 1)
    gamma = _gammas(params, d, np.add.reduceat((seen & (p < 1.0)).astype(int), starts) / d)
    return _fitted(rows, starts, svm.Points(u=u, v=v), s_const, gamma, params, {"cat": rows["cat"], "u": u, "v": v}, {})


def _fitted(rows: groups.Columns, starts: np.ndarray, pts: svm.Points, s_const: np.ndarray, gamma: np.ndarray, params: SvmParams,
            place: dict[str, np.ndarray], scaling: dict[str, np.ndarray]) -> list[dict[str, Any]]:
    """A model row of each group, then a row of each of its values. ``place`` tells where values lie."""
    counts, sizes = rows["cnt"].astype(np.int64), _sizes(starts, len(rows["cnt"]))
    alpha, raw, rho = svm.solve_many(pts, s_const, counts, sizes, gamma, params.nu, params.kernel, params.degree, params.coef0, params.tol)
    used, n = alpha > 0, np.add.reduceat(counts, starts)
    own = place | {"alpha": alpha, "cnt": counts}
    vectors = pa.StructArray.from_arrays([
        pa.array(own[f.name][used], f.type, from_pandas=True) if f.name in own else pa.nulls(int(used.sum()), f.type) for f in VECTOR], fields=VECTOR)
    ends = np.append(0, np.cumsum(np.add.reduceat(used.astype(np.int32), starts), dtype=np.int32))
    models = {"row_type": ["model"] * len(starts), "user_id": rows["user_id"][starts], "feature": rows["feature"][starts],
              "sv": pa.ListArray.from_arrays(ends, vectors), "s_const": s_const, "gamma": gamma, "rho": rho, "n": n} | scaling
    points = {"row_type": ["point"] * len(raw), "user_id": rows["user_id"], "feature": rows["feature"], "num": rows["num"],
              "cat": rows["cat"], "raw_score": raw, "n": np.repeat(n, sizes)}
    return [models, points]


def _fitter(params: SvmParams) -> groups.Together:
    def fit(rows: groups.Columns, starts: np.ndarray) -> list[dict[str, Any]]:
        categories = np.isin(rows["feature"][starts], CATEGORICAL_FEATURES)
        fitted = []
        for chosen, fit_values in ((~categories, _fit_numbers), (categories, _fit_categories)):
            if chosen.any():
                sizes = _sizes(starts, len(rows["cnt"]))
                own = np.repeat(chosen, sizes)
                fitted += fit_values({name: column[own] for name, column in rows.items()},
                                     np.cumsum(sizes[chosen]) - sizes[chosen], params)
        return fitted

    return groups.Together(fit)


def ocsvm_fit(points: DataFrame, scalers: DataFrame, params: SvmParams = SvmParams()) -> DataFrame:
    """Fit an SVM for every (user, feature) group of ``points``.

    Each group is solved over all of its distinct values with their counts,
    in one task whose time and memory grow about linearly with them.
    """
    keys = ["user_id", "feature"]
    num_sc = scalers.filter(F.col("category").isNull()).select("user_id", "feature", "mean", "scale")
    cat_sc = scalers.filter(F.col("category").isNotNull()).select(
        "user_id", "feature", F.col("category").alias("cat"), F.col("mean").alias("p"), F.col("scale").alias("cscale"))
    src = (points.select("user_id", "feature", "num", "cat", "cnt")
           .join(num_sc, ["user_id", "feature"], "left")
           .join(cat_sc, ["user_id", "feature", "cat"], "left")
           .select("user_id", "feature", "num", "cat", "cnt", "mean",
                   F.coalesce("cscale", "scale").alias("scale"), "p"))
    # The solver's path depends on the order of the values.
    return runtime.fit_groups(src, keys, ["num", "cat"], _fitter(params), MODEL_SCHEMA)


def point_scores(model: DataFrame) -> DataFrame:
    return model.filter(F.col("row_type") == "point").select("user_id", "feature", "num", "cat", "raw_score")


def _scorer(params: SvmParams) -> Callable[[groups.Columns], dict[str, list]]:
    """Score a group's values, which have no ``alpha``, with the support vectors beside them."""
    def score(group: groups.Columns) -> dict[str, list]:
        asked = np.isnan(group["alpha"])
        if asked.all() or not asked.any():
            return {"user_id": []}
        vectors = {name: column[~asked] for name, column in group.items()}
        values = {name: column[asked] for name, column in group.items()}
        user, feature, size = group["user_id"][0], group["feature"][0], int(asked.sum())
        kernel = (params.kernel, float(vectors["gamma"][0]), params.degree, params.coef0)
        raw = np.full(size, np.nan)
        if feature in CATEGORICAL_FEATURES:
            seen = ~np.isnan(values["u"])
            u, v = (np.concatenate([vectors[c], np.where(seen, values[c], 0.0)]) for c in ("u", "v"))
            sums = svm.kernel_sums(svm.Points(u=u, v=v, s_const=vectors["s_const"][0]),
                                   np.concatenate([vectors["alpha"], np.zeros(size)]), *kernel)
            # A category that is a support vector itself takes that one's sum. Unseen ones count as NULL.
            place = {cat: i for i, cat in enumerate(vectors["cat"])}
            own = [place.get(cat if known else None, len(u) - size + i) for i, (cat, known) in enumerate(zip(values["cat"], seen))]
            raw = sums[own]
        else:
            given = ~np.isnan(values["num"])
            mean, scale = vectors["mean"][0], vectors["scale"][0]
            raw[given] = svm.kernel_sums_at((values["num"][given] - mean) / scale, (vectors["num"] - mean) / scale,
                                            vectors["alpha"], *kernel)
        num, scores = (np.where(np.isnan(x), None, x).tolist() for x in (values["num"], raw - vectors["rho"][0]))
        return {"user_id": [user] * size, "feature": [feature] * size, "num": num, "cat": values["cat"].tolist(), "raw_score": scores}

    return score


def ocsvm_scores(model: DataFrame, queries: DataFrame, scalers: DataFrame,
                 params: SvmParams = SvmParams()) -> DataFrame:
    """Decision value of each distinct query (user_id, feature, num, cat).

    A model's support vectors go once to the task that scores its queries,
    not beside each query, so a busy account costs no more than its values.
    """
    keys = ["user_id", "feature"]
    vectors = (model.filter(F.col("row_type") == "model")
               .select(*keys, "gamma", "rho", "mean", "scale", "s_const", F.explode("sv").alias("s"))
               .select(*keys, "gamma", "rho", "mean", "scale", "s_const", "s.num", "s.cat", "s.u", "s.v", "s.alpha"))
    p, square = F.col("mean"), F.col("scale") * F.col("scale")
    seen = scalers.filter(F.col("category").isNotNull()).select(
        *keys, F.col("category").alias("cat"), (p / square).alias("u"), ((1 - 2 * p) / square).alias("v"))
    asked = queries.select(*keys, "num", "cat").distinct().join(seen, [*keys, "cat"], "left")
    return runtime.fit_groups(vectors.unionByName(asked, allowMissingColumns=True), keys, ["num", "cat"], _scorer(params),
                              "user_id string, feature string, num double, cat string, raw_score double")
