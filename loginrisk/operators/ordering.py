"""Order-dependent per-user results without one task per user.

A shared account can hold a large share of all sessions, so a window
partitioned by user alone would put all of its rows in one task. These
helpers split each user's timeline into buckets (hours by default), work
inside the buckets in parallel and stitch the buckets together with a small
per-bucket summary table, giving exactly what a per-user window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def hour_bucket(ts: str) -> Column:
    return F.date_trunc("hour", F.col(ts))


def positions(df: DataFrame, group: Sequence[str], order: Sequence[str], bucket: Column,
              name: str = "position") -> DataFrame:
    """Add the 1-based rank of each row within ``group`` ordered by ``order``.

    ``bucket`` must be non-decreasing in ``order`` (for example the hour of
    the ordering timestamp, or a prefix of an ordering hash).
    """
    g = list(group)
    with_b = df.withColumn(BUCKET, bucket)
    counts = with_b.groupBy(*g, BUCKET).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*g).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*g, BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*g, BUCKET).orderBy(*order)
    return (with_b.join(offsets, [*g, BUCKET])
            .withColumn(name, (F.row_number().over(inside) + F.col("_offset")).cast("int"))
            .drop(BUCKET, "_offset"))


def with_previous(df: DataFrame, group: Sequence[str], order: Sequence[str], values: Sequence[str],
                  bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add the previous row's ``values`` within ``group`` in ``order``.

    The first row of a user gets NULLs. Inside a bucket the previous row
    comes from a window; the first row of a bucket takes the last row of the
    user's previous non-empty bucket.
    """
    g, o, v = list(group), list(order), list(values)
    with_b = df.withColumn(BUCKET, bucket)
    payload = F.struct(*[F.col(c) for c in v])
    inside = Window.partitionBy(*g, BUCKET).orderBy(*o)
    lagged = with_b.withColumn("_prev", F.lag(payload).over(inside)) \
        .withColumn("_first", F.row_number().over(inside) == 1)
    last = with_b.groupBy(*g, BUCKET).agg(F.max_by(payload, F.struct(*o)).alias("_last"))
    prev_bucket = Window.partitionBy(*g).orderBy(BUCKET)
    carry = last.select(*g, BUCKET, F.lag("_last").over(prev_bucket).alias("_carry"))
    out = lagged.join(carry, [*g, BUCKET], "left") \
        .withColumn("_prev", F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev")))
    return out.select(*df.columns, *[F.col("_prev." + c).alias(prefix + c) for c in v])


def quantile_bucket(df: DataFrame, group: Sequence[str], col: str, pieces: int = 1024,
                    min_rows: int = 1 << 16, size_col: str | None = None) -> DataFrame:
    """Add a bucket ``_vb`` that is non-decreasing in ``col`` within each group.

    Only groups with more than ``min_rows`` rows are split: their bucket
    edges are approximate quantiles (one small row per split group), so the
    buckets hold similar row counts. Other groups stay in bucket 0 and cost
    no sketch. Ranks and running sums computed over these buckets are still
    exact. ``size_col`` names a column that already holds the row's group
    size (or an upper bound of it), which saves counting the groups again.
    """
    g = list(group)
    if size_col is None:
        sizes = df.groupBy(*g).agg(F.count("*").alias("_gn"))
        big = df.join(sizes.filter(F.col("_gn") > min_rows).select(*g), g, "left_semi")
    else:
        big = df.filter(F.col(size_col) > min_rows)
    probs = F.array(*[F.lit(i / pieces) for i in range(1, pieces)])
    edges = big.groupBy(*g).agg(F.percentile_approx(col, probs, 10 * pieces).alias("_edges"))
    x = F.col(col)
    vb = F.when(F.col("_edges").isNull(), F.lit(0)).otherwise(F.size(F.filter("_edges", lambda e: e < x)))
    return df.join(edges, g, "left").withColumn("_vb", vb).drop("_edges")


def text_bucket(df: DataFrame, group: Sequence[str], col: str, pieces: int = 1024, min_rows: int = 1 << 16) -> DataFrame:
    """Like ``quantile_bucket``, for texts in binary order that differ within a group.

    The edges are a hashed choice of about ``pieces`` of the group's own
    texts, so texts with a long common prefix are split as well as any.
    """
    g = list(group)
    sizes = df.groupBy(*g).agg(F.count("*").alias("_gn")).filter(F.col("_gn") > min_rows)
    chosen = df.join(sizes, g).filter(F.pmod(F.xxhash64(col), F.greatest(F.floor(F.col("_gn") / pieces), F.lit(1))) == 0)
    edges = chosen.groupBy(*g).agg(F.sort_array(F.collect_list(col)).alias("_edges"))
    below = F.size(F.filter("_edges", lambda e: e < F.col(col)))
    return df.join(edges, g, "left").withColumn("_vb", F.when(F.col("_edges").isNull(), 0).otherwise(below)).drop("_edges")


def running_sums(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], sums: dict[str, Column],
                 bucket: Column) -> DataFrame:
    """Add, for each name in ``sums``, the sum of its expression over the rows
    of the row's group up to and including the row, in ``order``.

    ``bucket`` must be non-decreasing in ``order``. Each bucket is summed by
    its own task; a small per-bucket table carries the totals of the earlier
    buckets, so no task ever holds a whole group.
    """
    g = list(group)
    with_b = df.withColumn(BUCKET, bucket)
    per = with_b.groupBy(*g, BUCKET).agg(*[F.sum(e).alias(f"_t_{n}") for n, e in sums.items()])
    before = Window.partitionBy(*g).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per.select(*g, BUCKET, *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}")
                                       for n in sums])
    inside = Window.partitionBy(*g, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = with_b.join(offsets, [*g, BUCKET])
    for n, e in sums.items():
        out = out.withColumn(n, F.sum(e).over(inside) + F.col(f"_o_{n}"))
    return out.drop(BUCKET, *[f"_o_{n}" for n in sums])


def weighted_percentiles(df: DataFrame, group: Sequence[str], value: str, count: str,
                         qs: Sequence[float], min_rows: int = 1 << 16) -> DataFrame:
    """Exact percentiles of the rows that ``count`` expands each value to.

    Same definition as NumPy's default (linear between the two nearest
    ranks). Returns one row per group with columns ``_p0``, ``_p1``, ...
    in the order of ``qs``. Rows are ranked with running counts over
    quantile buckets, so a group with many distinct values is spread over
    many tasks instead of being held by one aggregation buffer.
    """
    g = list(group)
    stats = df.groupBy(*g).agg(F.sum(count).alias("_n"), F.count("*").alias("_d"))
    b = quantile_bucket(df.select(*g, value, count).join(stats, g), g, value, min_rows=min_rows, size_col="_d")
    ranked = running_sums(b, g, [value], {"_cum": F.col(count)}, F.col("_vb"))
    lo_rank = F.col("_cum") - F.col(count)
    aggs = []
    for i, q in enumerate(qs):
        pos = (F.col("_n") - 1) * F.lit(float(q))
        for side, r in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (lo_rank <= r) & (r < F.col("_cum"))
            aggs.append(F.max(F.when(hit, F.col(value))).alias(f"_{side}{i}"))
        aggs.append(F.max(pos - F.floor(pos)).alias(f"_f{i}"))
    picked = ranked.groupBy(*g).agg(*aggs)

    def lerp(i: int) -> Column:
        lo, hi, f = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_f{i}")
        return F.when(f >= 0.5, hi - (hi - lo) * (1 - f)).otherwise(lo + (hi - lo) * f)

    return picked.select(*g, *[lerp(i).alias(f"_p{i}") for i in range(len(qs))])
