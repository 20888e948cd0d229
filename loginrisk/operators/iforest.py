"""Isolation forests per user and feature, fitted in parallel.

Input groups are the distinct values of one (user, feature) with counts. Each
tree samples rows by their rank among all rows of its group. Most groups have
fewer rows than their trees sample together; they are fitted and scored in one
go. For busy groups, running counts tell which values the sampled ranks fall on,
so a group brings no more values to the task that fits it than its trees sample,
whatever its size. Its training values are then scored in pieces of bounded size.

The result holds two kinds of rows: ``model`` rows (one per user and feature:
a step function for numbers, a score per category otherwise) and ``point`` rows
(the score of each training value, used for history).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import runtime
from ..config import CATEGORICAL_FEATURES, ForestParams
from ..functions import forest, groups
from . import ordering

PIECE_ROWS = 1 << 18  # training rows whose values one task scores
STRIDE = 128  # cuts per slice in two-level step-function lookups
KEYS = ["user_id", "feature"]

_FITTED = (
    "row_type string, user_id string, feature string, cuts array<double>, scores array<double>, cats array<string>, "
    "cat_scores array<double>, unseen_score double, offset double, psi int, n bigint, num double, cat string, raw_score double")
FITTED = [column.split()[0] for column in _FITTED.split(", ")]
_SCORED = "user_id string, feature string, num double, cat string, cnt bigint, raw_score double"


def _placed(points: DataFrame) -> DataFrame:
    """Add ``at``, by which values are sorted in their group. Categories stand in hash order."""
    return points.select(*KEYS, "num", "cat", F.col("cnt").cast("long").alias("cnt"), F.col("n").cast("long").alias("n"),
                         F.coalesce(F.col("num"), F.xxhash64("cat").cast("double")).alias("at"))


def _ranked(placed: DataFrame) -> DataFrame:
    """Add ``end``, the number of the group's rows up to each value, and ``piece``."""
    ends = ordering.running_sums(ordering.quantile_bucket(placed, KEYS, "at", size_col="n"), KEYS, ["at", "cat"],
                                 {"end": F.col("cnt")}, F.col("_vb"))
    return ends.select(*placed.columns, "end", F.floor(F.col("end") / PIECE_ROWS).alias("piece"))


def _sampled(params: ForestParams) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Leave out values that no tree samples."""
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for (user, feature, n), rows in pdf.groupby([*KEYS, "n"]):
                ranks = np.unique(forest.sampled_ranks(int(n), params.n_estimators, params.max_samples,
                                                       forest.group_seed(params.seed, user, feature)))
                end = rows["end"].to_numpy()
                yield rows[np.searchsorted(ranks, end) > np.searchsorted(ranks, end - rows["cnt"].to_numpy())]

    return keep


def _low_score(scores: np.ndarray, counts: np.ndarray, share: float) -> float:
    """The ``share`` quantile of the rows' scores, as ``ordering.weighted_percentiles`` has it."""
    order = np.argsort(scores)
    ends = np.cumsum(counts[order])
    place = float(ends[-1] - 1) * share
    part = place - np.floor(place)
    low, high = scores[order[np.searchsorted(ends, [np.floor(place), np.ceil(place)], side="right")]]
    return float(high - (high - low) * (1 - part) if part >= 0.5 else low + (high - low) * part)


def _fitter(params: ForestParams) -> groups.Together:
    """Fit each group's forest. If all of its values are there (``end`` is null), they are scored as well."""
    def fit(group: groups.Columns, seed: int, grown: tuple[np.ndarray, np.ndarray] | None) -> dict[str, list]:
        user, feature, n = group["user_id"][0], group["feature"][0], int(group["n"][0])
        whole = bool(np.isnan(group["end"][0]))
        ends = np.cumsum(group["cnt"]) if whole else group["end"].astype(np.int64)
        settings = (n, params.n_estimators, params.max_samples, seed)
        if feature in CATEGORICAL_FEATURES:
            seen = np.array([c is not None for c in group["cat"]])
            columns = np.where(seen, np.cumsum(seen), 0)
            scores = forest.fit_categorical(columns, ends, *settings)
            raw = scores[columns]
        else:
            cuts, scores = grown or forest.fit_numeric(group["num"], ends, *settings)
            raw = scores[np.searchsorted(cuts, group["num"])]
        offset = _low_score(raw, group["cnt"], params.contamination) if whole else 0.0
        scores = scores - offset
        if feature in CATEGORICAL_FEATURES:
            model = {"cats": group["cat"][seen].tolist(), "cat_scores": scores[1:], "unseen_score": float(scores[0])}
        else:
            model = {"cuts": cuts, "scores": scores}
        model |= {"offset": offset if whole else None, "psi": min(params.max_samples, n)}
        size = len(raw) if whole else 0
        rows = {"row_type": ["model"] + ["point"] * size, "user_id": [user] * (size + 1), "feature": [feature] * (size + 1),
                **{name: [figure] + [None] * size for name, figure in model.items()}, "n": [n] + [None] * size}
        if whole:
            value = "cat" if feature in CATEGORICAL_FEATURES else "num"
            rows |= {value: [None, *group[value].tolist()], "raw_score": [None, *(raw - offset).tolist()]}
        return rows

    def fit_all(rows: groups.Columns, starts: np.ndarray) -> list[dict[str, list]]:
        sizes = np.diff(np.append(starts, len(rows["cnt"])))
        seeds = [forest.group_seed(params.seed, *group) for group in zip(*(rows[k][starts] for k in KEYS))]
        # Trees of small groups have all rows; those of many groups grow together.
        small = (rows["n"][starts] <= params.max_samples) & ~np.isin(rows["feature"][starts], CATEGORICAL_FEATURES)
        own = np.repeat(small, sizes)
        grown = forest.fit_numbers(rows["num"][own], rows["cnt"][own], sizes[small], params.n_estimators,
                                   [seed for seed, chosen in zip(seeds, small) if chosen])
        out: dict[str, list] = {name: [] for name in FITTED}
        for start, size, seed, together in zip(starts, sizes, seeds, small):
            fitted = fit({name: column[start:start + size] for name, column in rows.items()}, seed, next(grown) if together else None)
            more = len(fitted["user_id"])
            for name, values in out.items():
                values.extend(fitted.get(name) or [None] * more)
        return [out]

    return groups.Together(fit_all)


def _score_piece(points: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
    """Raw scores of some training values of one group."""
    m = model.iloc[0]
    if m["feature"] in CATEGORICAL_FEATURES:
        scores = points["cat"].map(dict(zip(m["cats"], m["cat_scores"]))).astype(float).fillna(m["unseen_score"])
    else:
        scores = np.asarray(m["scores"])[np.searchsorted(np.asarray(m["cuts"], float), points["num"], side="left")]
    return points[[*KEYS, "num", "cat", "cnt"]].assign(raw_score=scores)


def iforest_fit(points: DataFrame, params: ForestParams = ForestParams()) -> DataFrame:
    """Fit a forest for every (user, feature) group of ``points``.

    Scores are relative to the group's offset, the ``contamination`` quantile
    of its training rows' scores.
    """
    placed = _placed(points)
    busy = F.col("n") > params.n_estimators * params.max_samples
    ranked = runtime.materialize(_ranked(placed.filter(busy)))
    runtime.ship_package(points.sparkSession)
    sampled = ranked.mapInPandas(_sampled(params), ranked.schema).drop("piece")
    whole = placed.filter(~busy).withColumn("end", F.lit(None).cast("long"))
    fitted = runtime.materialize(runtime.fit_groups(whole.unionByName(sampled), KEYS, ["at", "cat"], _fitter(params), _FITTED))

    unscored = (F.col("row_type") == "model") & F.col("offset").isNull()
    forests = fitted.filter(unscored)
    part, of_part = [*KEYS, "piece"], [*KEYS, "of_piece"]
    pieces = forests.drop("num", "cat", "raw_score").join(ranked.select(*KEYS, F.col("piece").alias("of_piece")).distinct(), KEYS)
    raw = runtime.materialize(
        runtime.spread_groups(ranked, *part).groupBy(*part)
        .cogroup(runtime.spread_groups(pieces, *of_part).groupBy(*of_part)).applyInPandas(_score_piece, _SCORED))
    offsets = runtime.materialize(ordering.weighted_percentiles(raw, KEYS, "raw_score", "cnt", [params.contamination]))

    low = F.col("_p0")
    models = forests.join(offsets, KEYS).select(
        F.lit("model").alias("row_type"), *KEYS, "cuts", F.transform("scores", lambda x: x - low).alias("scores"), "cats",
        F.transform("cat_scores", lambda x: x - low).alias("cat_scores"), (F.col("unseen_score") - low).alias("unseen_score"),
        low.alias("offset"), "psi", "n")
    scored = raw.join(offsets, KEYS).select(
        F.lit("point").alias("row_type"), *KEYS, "num", "cat", (F.col("raw_score") - low).alias("raw_score"))
    return fitted.filter(~unscored).unionByName(models, allowMissingColumns=True).unionByName(scored, allowMissingColumns=True)


def point_scores(model: DataFrame) -> DataFrame:
    return model.filter(F.col("row_type") == "point").select("user_id", "feature", "num", "cat", "raw_score")


def with_coarse(model: DataFrame) -> DataFrame:
    """Add every STRIDE-th cut of each model row, for two-level step lookups."""
    return model.withColumn("_coarse", F.filter("cuts", lambda c, i: i % STRIDE == 0))


def _cuts_below(num: Column) -> Column:
    """How many cuts lie below ``num``: a scan of the coarse cuts, then of one STRIDE-long slice."""
    j = F.size(F.filter(F.col("_coarse"), lambda c: c < num))
    start = (j - 1) * STRIDE
    fine = F.size(F.filter(F.slice(F.col("cuts"), start + 1, STRIDE), lambda c: c < num))
    return F.when(j == 0, F.lit(0)).otherwise(start + fine)


def value_score(num: Column, cat: Column, feature: Column) -> Column:
    """Score a value with a model row (prepared by ``with_coarse``): a step-function or category lookup."""
    idx = _cuts_below(num)
    pos = F.array_position(F.col("cats"), cat)
    num_score = F.when(num.isNull() | F.isnan(num), F.lit(None)).otherwise(F.element_at(F.col("scores"), idx + 1))
    cat_score = F.when(cat.isNotNull() & (pos > 0), F.element_at(F.col("cat_scores"), pos.cast("int"))) \
        .otherwise(F.col("unseen_score"))
    return F.when(feature.isin(*CATEGORICAL_FEATURES), cat_score).otherwise(num_score)


def iforest_scores(model: DataFrame, queries: DataFrame) -> DataFrame:
    """Raw score of each distinct query (user_id, feature, num, cat) from the model rows."""
    m = with_coarse(model.filter(F.col("row_type") == "model").drop("num", "cat", "raw_score"))
    q = queries.select("user_id", "feature", "num", "cat").distinct()
    return q.join(m, ["user_id", "feature"]).select(
        "user_id", "feature", "num", "cat", value_score(F.col("num"), F.col("cat"), F.col("feature")).alias("raw_score"))
