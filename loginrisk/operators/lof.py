"""Local outlier factor per user and feature, written as native Spark SQL.

Each model sees one feature of one user. Numeric points are the user's
distinct values on a number line; with counts attached, a value's k nearest
rows lie among the k distinct values on either side, so a sliding window of
2k + 1 sorted points holds every candidate. The sorted values are cut into
chunks of a fixed rank range that borrow a few rows from their neighbours,
so the windows of one busy account run in many tasks. Categorical points
are the user's categories (NULL is the all-zero one-hot vector); after
scaling, two categories a and b lie sqrt(w_a + w_b) apart with
w = 1 / (p (1 - p)), so a point's neighbours are itself and the categories
with the smallest w.

Fitting follows the novelty-mode definition: in fitting a row is not its
own neighbour (its duplicates are); in scoring every training row is a
candidate. k = min(n_neighbors, n - 1); distances are compared in whole
millionths (microseconds of durations), and ties go to the smaller value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import CATEGORICAL_FEATURES, LofParams
from . import ordering

CHUNK = 1 << 16  # ranked values fitted together by one task

_KNN = """aggregate({arr},
  named_struct('t', CAST(0 AS BIGINT), 'kd', CAST(0 AS DOUBLE), 'rs', CAST(0 AS DOUBLE), 'ls', CAST(0 AS DOUBLE)),
  (acc, c) -> named_struct(
    't', acc.t + least(c.m, greatest(k - acc.t, CAST(0 AS BIGINT))),
    'kd', IF(least(c.m, greatest(k - acc.t, CAST(0 AS BIGINT))) > 0, c.d, acc.kd),
    'rs', acc.rs + least(c.m, greatest(k - acc.t, CAST(0 AS BIGINT))) * greatest(coalesce(c.kdist, 0D), c.d),
    'ls', acc.ls + least(c.m, greatest(k - acc.t, CAST(0 AS BIGINT))) * coalesce(c.lrd, 0D)))"""


def _num_cands(arr: str, x: str, self_discount: bool) -> str:
    minus = f" - IF(e.num = {x}, 1, 0)" if self_discount else ""
    return (f"array_sort(transform({arr}, e -> named_struct('d', round(abs(e.num - {x}) * 1e6) / 1e6 / scale, 'tie', e.num, "
            f"'m', e.cnt{minus}, 'kdist', e.kdist, 'lrd', e.lrd)))")


def _cat_cands(top: str, key: str, w: str, self_struct: str | None, self_discount: bool) -> str:
    others = (f"transform(filter({top}, e -> NOT (e.cat <=> {key})), e -> named_struct('d', sqrt({w} + e.w), "
              f"'tie', e.cat, 'm', e.cnt, 'kdist', e.kdist, 'lrd', e.lrd))")
    if self_struct is None:
        return f"array_sort({others})"
    minus = " - 1" if self_discount else ""
    own = (f"named_struct('d', 0D, 'tie', {key}, 'm', {self_struct}.cnt{minus}, 'kdist', {self_struct}.kdist, "
           f"'lrd', {self_struct}.lrd)")
    return f"array_sort(IF({self_struct} IS NULL, {others}, concat(array({own}), {others})))"


def _knn(cands: str) -> F.Column:
    return F.expr(_KNN.format(arr=cands))


def _lrd(acc: F.Column, params: LofParams) -> F.Column:
    return F.lit(1.0) / (acc["rs"] / F.col("k") + F.lit(params.epsilon))


def _chunked(p: DataFrame, keys: list[str], halo: int) -> DataFrame:
    """Rank the values of each (user, feature) and cut the ranks into chunks.

    Each chunk also receives the ``halo`` nearest rows of its neighbouring
    chunks (``_core`` false), enough for the three chained neighbourhood
    windows of the fit to be exact for the chunk's own rows. A busy
    (user, feature) is thus fitted by many tasks.
    """
    ranked = ordering.positions(ordering.quantile_bucket(p, keys, "num", size_col="n"), keys, ["num"],
                                F.col("_vb"), "rank")
    r = F.col("rank") - 1
    own = F.floor(r / CHUNK)
    at = r - own * CHUNK
    homes = F.filter(F.array(
        F.struct(own.alias("c"), F.lit(True).alias("core")),
        F.struct((own - 1).alias("c"), F.lit(False).alias("core")),
        F.struct((own + 1).alias("c"), F.lit(False).alias("core"))),
        lambda h: h["core"] | ((h["c"] == own - 1) & (at < halo) & (own > 0))
        | ((h["c"] == own + 1) & (at >= CHUNK - halo)))
    return ranked.select("*", F.explode(homes).alias("_h")).select(
        "*", F.col("_h.c").alias("_chunk"), F.col("_h.core").alias("_core")).drop("_h", "_vb")


def _numeric_model(points: DataFrame, scalers: DataFrame, params: LofParams) -> DataFrame:
    keys = ["user_id", "feature"]
    sc = scalers.filter(F.col("category").isNull()).select("user_id", "feature", "scale")
    p = points.filter(~F.col("feature").isin(*CATEGORICAL_FEATURES)).join(sc, keys)
    p = p.withColumn("k", F.least(F.lit(params.n_neighbors), F.col("n") - 1).cast("long"))
    # k-distance, density and neighbourhood each look n_neighbors values further.
    p = _chunked(p, keys, 3 * params.n_neighbors)
    w = Window.partitionBy(*keys, "_chunk").orderBy("num").rowsBetween(-params.n_neighbors, params.n_neighbors)

    p = p.withColumn("_c", F.collect_list(F.struct("num", "cnt", F.lit(None).cast("double").alias("kdist"),
                                                    F.lit(None).cast("double").alias("lrd"))).over(w))
    p = p.withColumn("kdist", _knn(_num_cands("_c", "num", True))["kd"])
    p = p.withColumn("_c", F.collect_list(F.struct("num", "cnt", "kdist",
                                                    F.lit(None).cast("double").alias("lrd"))).over(w))
    p = p.withColumn("lrd", _lrd(_knn(_num_cands("_c", "num", True)), params))
    p = p.withColumn("nbhd", F.collect_list(F.struct("num", "cnt", "kdist", "lrd")).over(w))
    return p.filter(F.col("_core")).select("user_id", "feature", "num", "cnt", "n", "k", "scale", "kdist", "lrd",
                                           "nbhd", "rank")


def _top(model: DataFrame, fields: list[str], params: LofParams) -> DataFrame:
    """Per (user, feature): the n_neighbors + 2 categorical points with the smallest w."""
    w = Window.partitionBy("user_id", "feature").orderBy("w", "cat")
    return (model.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= params.n_neighbors + 2)
            .groupBy("user_id", "feature").agg(F.collect_list(F.struct(*fields)).alias("top")))


def _categorical_model(points: DataFrame, scalers: DataFrame, params: LofParams) -> DataFrame:
    sc = scalers.filter(F.col("category").isNotNull()).select(
        "user_id", "feature", F.col("category").alias("cat"), "scale")
    p = points.filter(F.col("feature").isin(*CATEGORICAL_FEATURES)).join(sc, ["user_id", "feature", "cat"], "left")
    p = p.select("user_id", "feature", "cat", "cnt", "n",
                 F.least(F.lit(params.n_neighbors), F.col("n") - 1).cast("long").alias("k"),
                 F.when(F.col("cat").isNull(), F.lit(0.0)).otherwise(1.0 / (F.col("scale") * F.col("scale"))).alias("w"))
    none = F.lit(None).cast("double")
    t1 = _top(p.withColumn("kdist", none).withColumn("lrd", none), ["w", "cat", "cnt", "kdist", "lrd"], params)
    p = (p.join(t1, ["user_id", "feature"]).withColumn("_self", F.struct("cnt", none.alias("kdist"), none.alias("lrd")))
         .withColumn("kdist", _knn(_cat_cands("top", "cat", "w", "_self", True))["kd"]).drop("top", "_self"))
    t2 = _top(p.withColumn("lrd", none), ["w", "cat", "cnt", "kdist", "lrd"], params)
    p = (p.join(t2, ["user_id", "feature"]).withColumn("_self", F.struct("cnt", "kdist", none.alias("lrd")))
         .withColumn("lrd", _lrd(_knn(_cat_cands("top", "cat", "w", "_self", True)), params)).drop("top", "_self"))
    return p


def lof_fit(points: DataFrame, scalers: DataFrame, params: LofParams = LofParams()) -> tuple[DataFrame, DataFrame]:
    """Fit every user's LOF models: (numeric model points, categorical model points).

    Each row is a training point with its k-distance and local reachability
    density; numeric rows also carry their sorted neighbourhood.
    """
    return _numeric_model(points, scalers, params), _categorical_model(points, scalers, params)


def _final(acc: F.Column, params: LofParams) -> F.Column:
    lrd_q = _lrd(acc, params)
    return F.greatest(-(acc["ls"] / F.col("k")) / lrd_q, F.lit(params.score_floor))


def _category_scores(cat_model: DataFrame, queries: DataFrame, params: LofParams) -> DataFrame:
    """Raw scores of distinct categorical queries; unseen categories score as the all-zero vector."""
    keys = ["user_id", "feature"]
    qc = queries.filter(F.col("feature").isin(*CATEGORICAL_FEATURES))
    seen = cat_model.filter(F.col("cat").isNotNull()).select(
        F.col("user_id").alias("_su"), F.col("feature").alias("_sf"), F.col("cat").alias("_seen"))
    qc = qc.join(seen, (F.col("user_id") == F.col("_su")) & (F.col("feature") == F.col("_sf"))
                 & (F.col("cat") == F.col("_seen")), "left").select(*keys, "cat", F.col("_seen").alias("key"))
    selfp = cat_model.select(F.col("user_id").alias("_pu"), F.col("feature").alias("_pf"), F.col("cat").alias("_sc"),
                             F.struct("cnt", "kdist", "lrd", "w").alias("_self"))
    kk = cat_model.groupBy(*keys).agg(F.max("k").alias("k"))
    top = _top(cat_model, ["w", "cat", "cnt", "kdist", "lrd"], params)
    j = (qc.join(kk, keys).join(top, keys)
         .join(selfp, (F.col("user_id") == F.col("_pu")) & (F.col("feature") == F.col("_pf"))
               & F.col("key").eqNullSafe(F.col("_sc")), "left")
         .select(*keys, "cat", "key", "top", "_self", "k"))
    j = j.withColumn("_w", F.coalesce(F.col("_self.w"), F.lit(0.0)))
    return j.select(*keys, F.lit(None).cast("double").alias("num"), "cat",
                    _final(_knn(_cat_cands("top", "key", "_w", "_self", False)), params).alias("raw_score"))


def point_scores(model: tuple[DataFrame, DataFrame], params: LofParams = LofParams()) -> DataFrame:
    """Raw LOF score of each distinct training value. A number's neighbourhood lies beside it already."""
    num_model, cat_model = model
    numbers = num_model.select("user_id", "feature", "num", F.lit(None).cast("string").alias("cat"),
                               _final(_knn(_num_cands("nbhd", "num", False)), params).alias("raw_score"))
    return numbers.unionByName(_category_scores(cat_model, cat_model.select("user_id", "feature", "cat"), params))


def lof_scores(model: tuple[DataFrame, DataFrame], queries: DataFrame,
               params: LofParams = LofParams()) -> DataFrame:
    """Raw LOF score of each distinct query (user_id, feature, num, cat).

    Numeric queries find their place among the training values with a
    running count over the sorted union, then take the neighbourhood stored
    at that place. Unseen categories score as the all-zero vector. A NULL
    numeric query gets a NULL score; queries of users without a model get
    no row.
    """
    num_model, cat_model = model
    q = queries.select("user_id", "feature", "num", "cat").distinct()
    qn = q.filter(~F.col("feature").isin(*CATEGORICAL_FEATURES))
    keys = ["user_id", "feature"]
    both = (num_model.select(*keys, "num", F.lit(1).alias("_t"))
            .unionByName(qn.filter(F.col("num").isNotNull()).select(*keys, "num", F.lit(0).alias("_t"))))
    both = ordering.quantile_bucket(both, keys, "num")
    placed = ordering.running_sums(both, keys, [F.col("num"), F.desc("_t")], {"_pos": F.col("_t")},
                                   F.col("_vb")).filter("_t = 0").select(
        *keys, "num", F.greatest(F.col("_pos"), F.lit(1)).alias("rank"))
    nm = num_model.select(*keys, "rank", "k", "scale", "nbhd")
    scored_n = placed.join(nm, [*keys, "rank"]).select(
        *keys, "num", F.lit(None).cast("string").alias("cat"),
        _final(_knn(_num_cands("nbhd", "num", False)), params).alias("raw_score"))
    null_n = qn.filter(F.col("num").isNull()).join(nm.select(*keys).distinct(), keys, "left_semi").select(
        *keys, "num", F.lit(None).cast("string").alias("cat"), F.lit(None).cast("double").alias("raw_score"))
    return scored_n.unionByName(null_n).unionByName(_category_scores(cat_model, q, params))
