"""Look-back and sliding-hour results, thresholds, drift and clusters against brute force."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loginrisk.functions.partition import cluster_edges, cluster_figures
from loginrisk.operators import attacks, clusters, logs, profiles
from loginrisk.plans.log_jobs import imported_log
from loginrisk.sources import tables

HOUR = timedelta(hours=1)


@pytest.fixture(scope="module")
def sessions(spark, sf01):
    return logs.build_sessions(tables.read_auth_log(spark, sf01)).persist()


def test_approvals_after_denials(sessions):
    by_user = defaultdict(list)
    rows = sessions.collect()
    for r in rows:
        if r.is_denied and r.user_id is not None:
            by_user[r.user_id].append(r)
    expected = {}
    for r in rows:
        before = [d for d in by_user[r.user_id] if timedelta(0) < r.ts - d.ts < HOUR] if r.is_approved else []
        if before:
            expected[r.auth_id] = (len(before), min(d.ts for d in before), all(d.phone_versions != r.phone_versions for d in before))
    found = {r.auth_id: (r.denials, r.first_denial, r.other_device) for r in attacks.approvals_after_denials(sessions).collect()}
    assert found == expected and found


def _bursts(rows):
    by_address = defaultdict(list)
    for r in rows:
        by_address[r.location_or_ip.rstrip(")").split("(")[-1].removeprefix("ip: ")].append(r)
    out = {}
    for address, denied in by_address.items():
        peaks = [(len({r.user_id for r in denied if t.ts <= r.ts < t.ts + HOUR} - {None}), t.ts) for t in denied]
        best = max(n for n, _ in peaks)
        out[address] = (len(denied), len({r.user_id for r in denied} - {None}), best, min(t for n, t in peaks if n == best))
    return out


def test_denial_bursts(spark, sessions):
    start = datetime(2024, 3, 1, 9, 50)
    # Made up for the test: repeated users, times that tie, a missing user and one address under two towns.
    made = [(u, start + timedelta(minutes=m), place) for u, m, place in [
        ("a", 0, "Town A, X (10.0.0.1)"), ("b", 5, "Town B, Y (10.0.0.1)"), ("a", 5, "ip: 10.0.0.1"), ("c", 60, "ip: 10.0.0.1"),
        (None, 61, "ip: 10.0.0.1"), ("a", 64, "ip: 10.0.0.1"), ("b", 65, "ip: 10.0.0.1"), (None, 0, "ip: 10.0.0.2")]]
    small = spark.createDataFrame([(*r, True) for r in made], "user_id string, ts timestamp_ntz, location_or_ip string, is_denied boolean")
    for table in (small, sessions):
        denied = table.filter("is_denied AND location_or_ip != 'ip: null'").collect()
        found = {r.address: (r.denials, r.users, r.peak_users, r.peak_start) for r in attacks.denial_bursts(table).collect()}
        assert found == _bursts(denied)


def _campaigns(rows):
    """Grow each campaign session by session from all pairs that share a user or an address within an hour."""
    def address(r):
        place = (r.location_or_ip or "").rstrip(")").split("(")[-1].removeprefix("ip: ")
        return place if place.count(".") == 3 else None

    left, out = {r.auth_id: r for r in rows}, set()
    while left:
        group, todo = [], [left.pop(min(left))]
        while todo:
            r = todo.pop()
            group.append(r)
            near = [o for o in left.values() if abs(o.ts - r.ts) < HOUR and (
                o.user_id == r.user_id is not None or address(o) == address(r) is not None)]
            todo += [left.pop(o.auth_id) for o in near]
        out.add((min(r.auth_id for r in group), min(r.ts for r in group), max(r.ts for r in group), len(group),
                 len({r.user_id for r in group} - {None}), len({address(r) for r in group} - {None})))
    return out


def test_attack_campaigns(spark, sessions):
    start = datetime(2024, 3, 1, 9, 50)
    # Made up for the test: a chain that moves over users and addresses, gaps of exactly an hour, and rows that link with nothing.
    made = [("s1", "a", 0, "ip: 10.0.0.1"), ("s2", "b", 59, "Town, X (10.0.0.1)"), ("s0", "b", 118, None), ("s3", "b", 178, "ip: null"),
            ("s4", None, 5, None), ("s5", None, 5, None), ("s6", None, 100, "ip: 10.0.0.2"), ("s7", "c", 101, "ip: 10.0.0.2"),
            ("s8", "c", 160, "ip: 10.0.0.3"), ("s9", "d", 219, "ip: 10.0.0.3"), ("t0", "", 0, "ip: 10.0.0.9"), ("t1", "", 59, "ip: null")]
    schema = "auth_id string, user_id string, ts timestamp_ntz, location_or_ip string, is_denied boolean"
    small = spark.createDataFrame([(i, u, start + timedelta(minutes=m), place, True) for i, u, m, place in made], schema)
    for table in (small, small.limit(0), sessions):
        found = [tuple(r) for r in attacks.attack_campaigns(table).collect()]
        assert len(found) == len(set(found)) and set(found) == _campaigns(table.filter("is_denied").collect())


def test_profile_at_login_looks_only_back(spark, sessions):
    start = datetime(2024, 3, 1, 9, 0)
    # Made up for the test: sessions still open, begun together, ending just then, finished before they began, and without a user.
    made = [("s1", "a", 0, 60.0, "P1", "x"), ("s2", "a", 1, 7200.0, "P2", None), ("s3", "a", 1, 0.0, None, "y"), ("s4", "a", 2, -30.0, "P2", "y"),
            ("s5", "a", 121, 1.5, "P2", "x"), ("s6", "a", 122, 1.0, "", ""), ("s7", "b", 5, 1.0, "P1", "x"), ("s8", None, 6, 1.0, "P1", "x")]
    small = spark.createDataFrame(
        [(i, u, start + timedelta(minutes=m), d, p, where, 9, i == "s1", 1, 0) for i, u, m, d, p, where in made],
        "auth_id string, user_id string, ts timestamp_ntz, session_duration double, phone_versions string, location_or_ip string, "
        "hour_of_timestamp int, is_denied boolean, ios_sum int, android_sum int")
    found = {r.auth_id: (r.known_sessions, r.device_changes, r.denial_rate, r.new_device, r.new_location)
             for r in profiles.profile_at_login(small).collect()}
    assert found == {"s1": (0, 0, None, True, True), "s2": (0, 0, None, True, False), "s3": (0, 0, None, False, True),
                     "s4": (2, 1, 0.5, True, False), "s5": (3, 2, 1 / 3, False, False), "s6": (5, 2, 0.2, True, True),
                     "s7": (0, 0, None, True, True)}
    middle = sessions.agg(F.percentile_approx(F.col("ts").cast("timestamp"), 0.5).cast("timestamp_ntz")).first()[0]
    early = profiles.profile_at_login(sessions.filter(F.col("ts") <= middle)).collect()
    assert set(early) == set(profiles.profile_at_login(sessions).filter(F.col("ts") <= middle).collect())


@pytest.mark.parametrize("n_clusters", [2, 3, 4])
def test_clusters_are_the_best_split(n_clusters):
    rng = np.random.default_rng(n_clusters)
    for size in (n_clusters, 6, 11):
        values, counts = np.sort(rng.choice(60, size, replace=False)) / 4 + 80000, rng.integers(1, 5, size)

        def cost(edges):
            runs = [np.repeat(values[a:b], counts[a:b]) for a, b in zip(edges, edges[1:])]
            return sum(((x - x.mean()) ** 2).sum() for x in runs)

        splits = [(0, *cuts, size) for cuts in combinations(range(1, size), n_clusters - 1)]
        least = min(map(cost, splits))
        assert tuple(cluster_edges(values, counts, n_clusters)) == min(s for s in splits if cost(s) <= least * (1 + 1e-9) + 1e-12)


def test_cluster_figures_match_every_pair():
    values, counts = np.array([1.0, 2, 3, 20, 22, 90]), np.array([3, 1, 2, 4, 1, 1])
    found = cluster_figures(values, counts, 3)
    rows, own = np.repeat(values, counts), np.repeat([0, 0, 0, 1, 1, 2], counts)
    quality = []
    for i, x in enumerate(rows):
        means = [np.abs(rows[own == c] - x).sum() / max((own == c).sum() - (own[i] == c), 1) for c in range(3)]
        a, b = means[own[i]], min(m for c, m in enumerate(means) if c != own[i])
        quality.append((b - a) / max(a, b) if (own == own[i]).sum() > 1 else 0)
    assert found["silhouette"] == pytest.approx(np.mean(quality))
    centers = np.array([rows[own == c].mean() for c in range(3)])
    distance = np.abs(rows[:, None] - centers).min(axis=1)
    far = distance > np.percentile(distance, 95) + 1e-9
    assert found["center"] == pytest.approx(centers)
    assert list(found["outliers"]) == [far[own == c].sum() for c in range(3)] and list(found["size"]) == [6, 5, 1]


def test_login_patterns_of_each_user(sessions):
    values = defaultdict(list)
    for r in sessions.filter("user_id IS NOT NULL").collect():
        for feature in ("hour_of_timestamp", "session_duration"):
            values[r.user_id, feature].append(float(r[feature]))
    expected = {}
    for (user, feature), xs in values.items():
        distinct, counts = np.unique(xs, return_counts=True)
        if len(distinct) >= 3:
            for i, size in enumerate(cluster_figures(distinct, counts, 3)["size"]):
                expected[user, feature, i] = size
    assert {(r.user_id, r.feature, r.cluster): r["size"] for r in clusters.login_patterns(sessions).collect()} == expected


def test_log_csv_round_trip(spark, tmp_path):
    # Made up for the test: texts that a careless CSV reader changes, in files with their own column order.
    texts = [None, "", " outer spaces ", 'a "quoted", word', "back\\slash\\", "two\nlines\r\nand more", "Zürich", "I <query> x", '"', "x" * 200_000]
    rows = [(f"host,{i}", t, i, "Mar 5, 2024 @ 09:03:07.120", t) for i, t in enumerate(texts)]
    path = str(tmp_path / "log")
    table = spark.createDataFrame(rows, "source_host string, message string, line_id long, log_timestamp string, user_id string")
    table.repartition(3).write.options(header=True, **tables.CSV_FORMAT).csv(path)
    found = {r.line_id: (r.message, r.user_id, r.source_host, r.ts) for r in imported_log(spark, path).collect()}
    when = datetime(2024, 3, 5, 9, 3, 7, 120000)
    assert found == {i: (t, t, f"host,{i}", when) for i, t in enumerate(texts) if t != "I <query> x"}
