"""Optimal two-cluster 1-D k-means per user and feature, with silhouette and outliers.

On a number line the optimal 2-means split is a cut between two adjacent
distinct values, so it is found exactly with prefix sums over the sorted
distinct values (Wang and Song 2011), and silhouettes follow from the same
prefix sums without any pairwise comparison. Prefix sums run over the
distinct values of one (user, feature), not over its rows, and a
(user, feature) with very many distinct values is cut into value ranges
that separate tasks sum. Split costs are
compared at 6 decimals, so float noise cannot break a tie; ties go to the
split with fewer rows below.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import runtime
from ..functions.partition import cluster_figures
from . import ordering

CLUSTER_FEATURES = ("hour_of_timestamp", "session_duration")


def _values(sessions: DataFrame) -> DataFrame:
    s = sessions.filter(F.col("user_id").isNotNull())
    return s.select("user_id", "auth_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in CLUSTER_FEATURES
    ])).alias("x")).select("user_id", "auth_id", "x.feature", "x.value")


def _split(counts: DataFrame) -> DataFrame:
    """Per (user, feature): the value at which the lower cluster ends."""
    keys = ["user_id", "feature"]
    lows = counts.groupBy(*keys).agg(F.min("value").alias("_vmin"), F.count("*").alias("_k"))
    c = counts.join(lows, keys).withColumn("_d", F.col("value") - F.col("_vmin"))
    cnt, d = F.col("cnt"), F.col("_d")
    totals = c.groupBy(*keys).agg(F.sum(cnt).alias("_nt"), F.sum(cnt * d).alias("_st"),
                                  F.sum(cnt * d * d).alias("_qt"))
    c = ordering.quantile_bucket(c, keys, "value", size_col="_k")
    c = ordering.running_sums(c, keys, ["value"], {"_n": cnt, "_s": cnt * d, "_q": cnt * d * d}, F.col("_vb"))
    c = c.join(totals, keys)
    n2, s2, q2 = F.col("_nt") - F.col("_n"), F.col("_st") - F.col("_s"), F.col("_qt") - F.col("_q")
    cost = (F.col("_q") - F.col("_s") * F.col("_s") / F.col("_n")) + (q2 - s2 * s2 / n2)
    # Costs count as equal within a millionth of a millionth of the unsplit cost, whatever the values' scale.
    whole = F.col("_qt") - F.col("_st") * F.col("_st") / F.col("_nt")
    cand = c.filter((F.col("_k") >= 2) & (n2 > 0)).withColumn("_cost", F.round(cost / whole * 1e12))
    return cand.groupBy(*keys).agg(F.min_by("value", F.struct("_cost", "_n")).alias("cut"), F.max("_k").alias("_k"))


def value_counts(sessions: DataFrame) -> DataFrame:
    return _values(sessions).groupBy("user_id", "feature", "value").agg(F.count("*").alias("cnt"))


def assign(counts: DataFrame) -> DataFrame:
    """Distinct values of clustered (user, feature) pairs with their cluster (0 lower, 1 upper)."""
    cut = _split(counts)
    return counts.join(cut, ["user_id", "feature"]).withColumn(
        "cluster", F.when(F.col("value") <= F.col("cut"), 0).otherwise(1))


def kmeans_centers(sessions: DataFrame) -> DataFrame:
    a = assign(value_counts(sessions))
    return a.groupBy("user_id", "feature", "cluster").agg(
        (F.sum(F.col("cnt") * F.col("value")) / F.sum("cnt")).alias("center"),
        F.sum("cnt").alias("size"), F.min("value").alias("min_value"), F.max("value").alias("max_value"))


def kmeans_silhouette(sessions: DataFrame) -> DataFrame:
    """Mean silhouette per user and feature from prefix sums over distinct values."""
    keys = ["user_id", "feature"]
    x, cnt = F.col("value"), F.col("cnt")
    a = runtime.materialize(ordering.quantile_bucket(assign(value_counts(sessions)), keys, "value", size_col="_k"))
    a = ordering.running_sums(a, [*keys, "cluster"], ["value"], {"_lc": cnt, "_ls": cnt * x}, F.col("_vb"))
    per_cluster = a.groupBy(*keys, "cluster").agg(F.sum(cnt).alias("_cc"), F.sum(cnt * x).alias("_cs"))
    sizes = per_cluster.groupBy(*keys).agg(
        F.max(F.when(F.col("cluster") == 0, F.col("_cc"))).alias("_n0"),
        F.max(F.when(F.col("cluster") == 0, F.col("_cs"))).alias("_s0"),
        F.max(F.when(F.col("cluster") == 1, F.col("_cc"))).alias("_n1"),
        F.max(F.when(F.col("cluster") == 1, F.col("_cs"))).alias("_s1"))
    a = a.join(per_cluster, [*keys, "cluster"]).join(sizes, keys)
    inside = x * F.col("_lc") - F.col("_ls") + (F.col("_cs") - F.col("_ls")) - x * (F.col("_cc") - F.col("_lc"))
    a_dist = inside / (F.col("_cc") - 1)
    b_dist = F.when(F.col("cluster") == 0, (F.col("_s1") - x * F.col("_n1")) / F.col("_n1")) \
        .otherwise((x * F.col("_n0") - F.col("_s0")) / F.col("_n0"))
    s = F.when(F.col("_cc") == 1, F.lit(0.0)).otherwise((b_dist - a_dist) / F.greatest(a_dist, b_dist))
    out = a.groupBy(*keys).agg((F.sum(cnt * s) / F.sum(cnt)).alias("silhouette"))
    return out.select(*keys, "silhouette", (F.col("silhouette") * 100).alias("quality"))


def kmeans_outliers(sessions: DataFrame) -> DataFrame:
    """Sessions farther from the nearer centre than the user's 95th-percentile distance."""
    vals = _values(sessions)
    counts = vals.groupBy("user_id", "feature", "value").agg(F.count("*").alias("cnt"))
    centers = kmeans_centers(sessions).groupBy("user_id", "feature").agg(
        F.max(F.when(F.col("cluster") == 0, F.col("center"))).alias("_c0"),
        F.max(F.when(F.col("cluster") == 1, F.col("center"))).alias("_c1"))
    dist = F.least(F.abs(F.col("value") - F.col("_c0")), F.abs(F.col("value") - F.col("_c1")))
    d = counts.join(centers, ["user_id", "feature"]).withColumn("distance", dist)
    th = ordering.weighted_percentiles(d, ["user_id", "feature"], "distance", "cnt", [0.95]).withColumnRenamed(
        "_p0", "threshold")
    far = d.join(th, ["user_id", "feature"]).filter(F.col("distance") > F.col("threshold")).select(
        "user_id", "feature", "value", "distance", "threshold")
    return vals.join(far, ["user_id", "feature", "value"]).select(
        "user_id", "feature", "auth_id", "value", "distance", "threshold")


def login_patterns(sessions: DataFrame, n_clusters: int = 3) -> DataFrame:
    """Each user's login hours and durations in ``n_clusters`` clusters, with quality and outliers.

    A task receives the distinct values of one user and feature with their
    counts. Durations are whole milliseconds, so even a very busy account has
    far fewer of these than sessions.
    """
    runtime.ship_package(sessions.sparkSession)
    counts = value_counts(sessions).filter("value IS NOT NULL AND NOT isnan(value)")

    kinds = pa.schema([("user_id", pa.string()), ("feature", pa.string()), ("cluster", pa.int32()), ("center", pa.float64()),
                       ("size", pa.int64()), ("outliers", pa.int64()), ("silhouette", pa.float64())])

    def split(key: tuple, rows: pa.Table) -> pa.Table:
        if len(rows) < n_clusters:
            return kinds.empty_table()
        rows = rows.sort_by("value")
        found = cluster_figures(rows["value"].to_numpy(), rows["cnt"].to_numpy(), n_clusters)
        names = {"user_id": [key[0].as_py()] * n_clusters, "feature": [key[1].as_py()] * n_clusters}
        return pa.Table.from_pydict({**names, "cluster": range(n_clusters), **found}, schema=kinds)

    return runtime.spread_groups(counts, "user_id", "feature").groupBy("user_id", "feature").applyInArrow(
        split, "user_id string, feature string, cluster int, center double, size bigint, outliers bigint, silhouette double")
