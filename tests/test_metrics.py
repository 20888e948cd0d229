"""Comparison metrics on a hand-written verdict table (made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest
from loginrisk.operators import verdicts
from loginrisk.sources.tables import VERDICT_SCHEMA


def verdict_rows(spark):
    preds = [(True, "invalid"), (True, "need_second_check"), (True, "valid"),
             (False, "need_second_check"), (False, "need_second_check")] + [(False, "valid")] * 5
    ts = dt.datetime(2024, 3, 1, 9)
    rows = [(i, "lof", f"u{i % 2}", f"A{i}", ts, 9, 3.0, d, 0, "X", "ip: null", -1.0, p, ts)
            for i, (d, p) in enumerate(preds)]
    rows.append((99, "lof", "u0", "A0", ts, 9, 3.0, True, 0, "X", "ip: null", None, "error", ts - dt.timedelta(days=1)))
    return spark.createDataFrame(rows, VERDICT_SCHEMA)


def test_verdict_thresholds(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(-3.0,), (-2.0,), (-1.99,), (None,), (float("nan"),)], "t double")
    got = [r[0] for r in df.select(verdicts.verdict_of(F.col("t"), F.lit(-2.0), F.lit(-3.0))).collect()]
    assert got == ["invalid", "need_second_check", "valid", "error", "error"]
