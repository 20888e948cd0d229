"""Profile rules on hand-written sessions (made up for the test)."""

from __future__ import annotations

import datetime as dt

from loginrisk.operators import clusters, profiles
from loginrisk.sources.tables import SESSION_SCHEMA


def sessions(spark, rows):
    """rows: (auth_id, user, ts, device, hour, duration)."""
    full = [(a, ts, u, 0, 1, False, True, "Town, Land (192.0.2.1)", "iOS", dev, h, d) for a, u, ts, dev, h, d in rows]
    return spark.createDataFrame(full, SESSION_SCHEMA)


def at(day, minute=0, hour=9):
    return dt.datetime(2024, 3, day, hour, minute)


def test_device_flags(spark):
    s = sessions(spark, [
        ("a1", "u1", at(1, 0), "X", 9, 1.0), ("a2", "u1", at(1, 10), "X", 9, 1.0), ("a3", "u1", at(2, 0), "Y", 9, 1.0),
        ("b1", "u2", at(1, 0), "X", 9, 1.0), ("b2", "u2", at(1, 10), "Y", 9, 1.0),
    ])
    got = {r["user_id"]: (r["devices"], r["is_suspicious"], r["has_rapid_switch"])
           for r in profiles.device_change_flags(s).collect()}
    assert got == {"u1": (["X", "Y"], True, False), "u2": (["X", "Y"], False, True)}


def test_parts_of_day(spark):
    hours = [4, 5, 11, 12, 16, 17, 20, 21]
    s = sessions(spark, [(f"a{h}", "u1", at(1, 0, h), "X", h, 1.0) for h in hours])
    r = profiles.login_time_profile(s).collect()[0]
    assert (r["morning"], r["afternoon"], r["evening"], r["night"]) == (2, 2, 2, 2)


def test_single_session_has_null_spread(spark):
    r = profiles.user_profiles(sessions(spark, [("a1", "u1", at(1), None, 9, 3.0)])).collect()[0]
    assert r["login_hour_std_dev"] is None and r["session_duration_std_dev"] is None
    assert r["device_changes"] == 0 and r["device_list"] == [None]


def test_kmeans_golden(spark):
    vals = [1, 2, 3, 10, 11, 15]
    s = sessions(spark, [(f"a{v}", "u1", at(1, i), "X", 9, float(v)) for i, v in enumerate(vals)])
    cents = {(r["feature"], r["cluster"]): r["center"] for r in clusters.kmeans_centers(s).collect()}
    assert cents[("session_duration", 0)] == 2.0 and cents[("session_duration", 1)] == 12.0
    sil = {r["feature"]: r["silhouette"] for r in clusters.kmeans_silhouette(s).collect()}
    assert abs(sil["session_duration"] - 0.766340) < 1e-6
    out = clusters.kmeans_outliers(s).filter("feature = 'session_duration'").collect()
    assert [(r["value"], round(r["threshold"], 6)) for r in out] == [(15.0, 2.75)]
