"""Small builders for hand-written test inputs."""

from __future__ import annotations

from collections import Counter

from loginrisk.sources.tables import AUTH_LOG_SCHEMA


def log_frame(spark, lines):
    """A raw log from (timestamp text, message, user) triples; line ids follow the list order."""
    rows = [(i, ts, msg, user, None, None, None, None, "test-host") for i, (ts, msg, user) in enumerate(lines)]
    return spark.createDataFrame(rows, AUTH_LOG_SCHEMA)


def numeric_points(spark, user, feature, values):
    c = Counter(values)
    rows = [(user, feature, float(v), None, int(k), len(values)) for v, k in c.items()]
    return spark.createDataFrame(rows, "user_id string, feature string, num double, cat string, cnt long, n long")


def scaler_rows(spark, rows):
    return spark.createDataFrame(rows, "user_id string, feature string, category string, n long, mean double, scale double")
