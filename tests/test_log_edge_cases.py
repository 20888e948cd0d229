"""Parsing and pairing rules on hand-written log lines (all made up for the test)."""

from __future__ import annotations

from loginrisk.operators import logs

from .helpers import log_frame

T0 = "Mar 5, 2024 @ 09:59:58.000"
T1 = "Mar 5, 2024 @ 10:00:03.500"


def sessions_of(spark, lines):
    return {r["auth_id"]: r.asDict() for r in logs.build_sessions(log_frame(spark, lines)).collect()}


def test_pairs_start_and_finish(spark):
    s = sessions_of(spark, [
        (T0, "start auth A1", "u1"),
        (T1, "finish auth A1 approved at Town, Land (192.0.2.1) (iOS 17.1; iPhone14_5)", None),
    ])
    r = s["A1"]
    assert r["user_id"] == "u1" and r["hour_of_timestamp"] == 9
    assert abs(r["session_duration"] - 5.5) < 1e-9
    assert (r["phone_type"], r["ios_sum"], r["android_sum"]) == ("iOS", 1, 0)
    assert r["phone_versions"] == "iPhone14_5" and r["location_or_ip"] == "Town, Land (192.0.2.1)"
    assert r["is_approved"] and not r["is_denied"]


def test_denied_ip_null_android(spark):
    s = sessions_of(spark, [(T0, "start auth A2", "u1"),
                            (T1, "finish auth A2 DENIED ip: null (Android 13; Model-1, Acme)", None)])
    r = s["A2"]
    assert r["is_denied"] and r["location_or_ip"] == "ip: null"
    assert r["phone_type"] == "Android" and r["phone_versions"] == "Model-1"


def test_incomplete_and_overfull_ids_give_no_session(spark):
    s = sessions_of(spark, [
        (T0, "start auth B1", "u1"),
        (T1, "finish auth B2 approved", None),
        (T0, "start auth B3", "u1"), (T0, "start auth B3", "u1"), (T1, "finish auth B3 approved", None),
        (T0, "start auth A3", "u1"), (T1, "finish auth A3 approved", None), (T1, "retry auth A3", None),
        (T0, "start auth A4", "u1"), (T1, "finish auth A4 approved", None), (T0, "I <query> start auth A4", "u1"),
    ])
    assert set(s) == {"A4"}


def test_negative_duration_kept_and_user_from_start(spark):
    s = sessions_of(spark, [(T1, "start auth A5", None), (T0, "finish auth A5 approved", "u9")])
    assert s["A5"]["session_duration"] < 0 and s["A5"]["user_id"] is None


def test_lines_without_id_or_message_or_time_are_ignored(spark):
    s = sessions_of(spark, [
        (T0, "start session without id", "u1"), (T1, None, None), (None, "start auth C1", "u1"),
        (T1, "finish auth C1 approved", None), ("Feb 30, 2024 @ 25:61:00.000", "start auth C2", "u1"),
        (T1, "finish auth C2 approved", None),
    ])
    assert s == {}


def test_loose_parsing_quirks(spark):
    parsed = {r["line_id"]: r for r in logs.parse_log_lines(log_frame(spark, [
        (T0, "restart finished auth ab-12", None),
        (T1, "finish auth D1 approved (Android 8.1; M, A)", None),
        (T1, "finish auth D2 approved (Android 13; Pixel)", None),
        (T1, "finish auth D3 approved (iOS 16.6; iPhone14,5)", None),
        (T1, "finish chat x at Town (192.0.2.1)", None),
    ])).collect()}
    assert (parsed[0]["line_type"], parsed[0]["auth_key"]) == ("start", "ab")
    assert parsed[1]["phone_versions"] is None and parsed[2]["phone_versions"] is None
    assert parsed[3]["phone_versions"] == "iPhone14"
    assert parsed[4]["location_or_ip"] == "x at Town (192.0.2.1)"


def test_quarantine_reasons(spark):
    q = {r["line_id"]: r["reason"] for r in logs.log_quarantine(log_frame(spark, [
        (T0, None, None), (None, "start auth E1", "u"), ("Feb 30, 2024 @ 01:00:00.000", "x", None),
        ("2024-06-17T11:51:32.967Z", "y", None), (T0, "fine auth E2", None),
        ("Jan 1, 2024 @ 25:00:00.000", "I <query> start auth E3", None),
    ])).collect()}
    assert q == {0: "null_message", 1: "null_timestamp", 2: "bad_timestamp", 3: "bad_timestamp"}


def test_times_are_read_to_the_millisecond_or_not_at_all(spark):
    stamps = ["Mar 5, 2024 @ 09:03:07.120", "Feb 29, 2024 @ 23:59:59.999", "Feb 29, 2023 @ 01:00:00.000", "Foo 1, 2024 @ 01:00:00.000",
              "Dec 31, 2024 @ 23:59:60.000", "Dec 31, 2024 @ 24:00:00.000"]
    parsed = logs.parse_log_lines(log_frame(spark, [(stamp, "start auth F1", "u") for stamp in stamps])).orderBy("line_id").collect()
    assert [r["ts"] and r["ts"].isoformat(timespec="milliseconds") for r in parsed] == [
        "2024-03-05T09:03:07.120", "2024-02-29T23:59:59.999", None, None, None, None]
