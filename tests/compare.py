"""Compare a Spark result with a DuckDB reference result, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("auth_log_lines", "pending_logins", "past_verdicts", "model_store", "detector_settings")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 4)) if isinstance(x, float) else (2, repr(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con, sql: str, limit_report: int = 5) -> int:
    got = sorted((_norm(tuple(r)) for r in spark_df.collect()), key=_key)
    exp = sorted((_norm(tuple(r)) for r in con.execute(sql).fetchall()), key=_key)
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} reference {len(exp)}"
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:limit_report]}"
    return len(got)
