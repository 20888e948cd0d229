"""Bucketed per-group helpers give exactly what one window per group would.

The inputs hold one busy group, large enough to be cut into value ranges
at the lowered split threshold used here, next to small groups that stay
whole, plus repeated values and a group with a single row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loginrisk.operators import ordering


def _groups(spark):
    rng = np.random.default_rng(7)
    rows = []
    busy = np.unique(rng.normal(100.0, 30.0, 3000).round(3))
    rows += [("busy", float(v), int(rng.integers(1, 5))) for v in busy]
    rows += [("small", float(v), int(c)) for v, c in [(1.0, 3), (2.5, 1), (4.0, 2), (-1.0, 1)]]
    rows += [("single", 7.0, 4)]
    return pd.DataFrame(rows, columns=["g", "value", "cnt"])


def test_running_sums_match_cumulative_sums(spark):
    pdf = _groups(spark)
    df = spark.createDataFrame(pdf)
    b = ordering.quantile_bucket(df, ["g"], "value", pieces=16, min_rows=100)
    assert b.filter("g = 'busy'").select("_vb").distinct().count() > 8
    assert b.filter("g != 'busy'").select("_vb").distinct().collect() == [(0,)]
    out = ordering.running_sums(b, ["g"], ["value"], {"c": F.col("cnt"), "s": F.col("cnt") * F.col("value")},
                                F.col("_vb")).toPandas()
    want = pdf.sort_values(["g", "value"]).copy()
    want["c"] = want.groupby("g")["cnt"].cumsum()
    want["s"] = (want["cnt"] * want["value"]).groupby(want["g"]).cumsum()
    got = out.sort_values(["g", "value"])
    assert got["c"].tolist() == want["c"].tolist()
    assert np.allclose(got["s"].to_numpy(), want["s"].to_numpy(), rtol=1e-12)


@pytest.mark.parametrize("qs", [[0.95], [0.25, 0.75], [0.0, 0.5, 1.0]])
def test_weighted_percentiles_match_numpy(spark, qs):
    pdf = _groups(spark)
    df = spark.createDataFrame(pdf)
    got = ordering.weighted_percentiles(df, ["g"], "value", "cnt", qs, min_rows=100).toPandas().set_index("g")
    for g, part in pdf.groupby("g"):
        expanded = np.repeat(part["value"].to_numpy(), part["cnt"].to_numpy())
        for i, q in enumerate(qs):
            assert got.loc[g, f"_p{i}"] == pytest.approx(np.percentile(expanded, 100 * q), rel=1e-12, abs=1e-12)


def test_positions_over_split_groups_are_exact(spark):
    pdf = _groups(spark)
    df = spark.createDataFrame(pdf)
    b = ordering.quantile_bucket(df, ["g"], "value", pieces=16, min_rows=100)
    got = ordering.positions(b, ["g"], ["value"], F.col("_vb"), "p").toPandas().sort_values(["g", "value"])
    want = pdf.sort_values(["g", "value"]).groupby("g").cumcount() + 1
    assert got["p"].tolist() == want.tolist()
