"""Periodic runs, quality rules and conversation repair against brute-force versions, over rows made up for the tests."""

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from loginrisk.llm import conversation_repair, jobs, periodic_runs, quality_rules

SCHEMA = "doc_id long, text string, runs string, n_words string"


def _looping(seed: int) -> str:
    rng = random.Random(seed)
    words = [rng.choice("abcde"[:1 + seed % 5]) for _ in range(rng.randint(1, 6))]
    for _ in range(rng.randint(1, 4)):
        words = words * rng.randint(1, 6) + words[:rng.randint(1, len(words))]
        words = words[:900] * rng.randint(1, 2)
    words[rng.randrange(len(words))] = "z"
    return " \n".join(words)


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_those_of_comparing_every_lag(spark):
    texts = [None, "", " \t ", "one", "a " * 12, "x" * 9000, *map(_looping, range(60)), "a " * 12]
    docs = spark.createDataFrame([(i or None, t, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    rows = {(r.doc_id or 0): r for r in periodic_runs.periodic_runs(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = _runs(words)
        again = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert [tuple(r) for r in rows[i].runs] == runs
        assert rows[i].n_words == len(words)
        assert rows[i].collapsed == " ".join(w for at, w in enumerate(words) if at not in again)


def test_the_longest_run_is_reported_and_texts_without_runs_have_none(spark):
    docs = spark.createDataFrame([(1, "a b " * 8 + "c " * 20, "", ""), (2, "plain", "", "")], SCHEMA)
    looping, plain = sorted(jobs.run_digests(docs).collect())
    assert looping[1:6] == (2, 16, 20, 1, 20000)
    assert plain[1:6] == (0, None, None, None, None) and plain.runs_sha256 == hashlib.sha256(b"").hexdigest()


def test_empty_tables_stay_empty(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert periodic_runs.periodic_runs(docs).count() == quality_rules.judge(docs).count() == 0
    assert conversation_repair.summarize(conversation_repair.repair(_turns(spark, []))).count() == 0


def test_figures_equal_those_of_plain_counting(spark):
    texts = [None, "", "a line\n\na line\r\na line\n" * 3, "#1 & <b>|*$% naïve", *map(_looping, range(20)),
             " ".join(f"word{i % 40}" for i in range(90))]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA)
    for row in quality_rules.judge(docs, list(quality_rules.FIGURES)).collect():
        text = texts[row.doc_id] or ""
        words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
        passages = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        copies = Counter(passages)
        again = {i + k for i, p in enumerate(passages) if copies[p] > 1 for k in range(8)}
        assert row[1:-1] == (len(words), len("".join(words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def test_rules_reject_junk_and_keep_prose(spark):
    prose = " ".join(f"Word{i} follows the word before it." for i in range(9))
    junk = ["too short", prose.upper(), "## ".join(prose.split()), f"{prose[:60]}\n" * 9, "so " * 30 + prose[:40], "12 345 " * 5 + " ".join(map(str, range(40)))]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate([prose, *junk, prose])], SCHEMA)
    assert [r.kept for r in quality_rules.judge(docs).orderBy("doc_id").collect()] == [True, *[False] * len(junk), True]


def test_the_cascade_runs_first_what_newly_rejects_most_for_its_time():
    fails = {"slow": [1, 1, 1, 0], "copy": [1, 1, 0, 0], "fast": [1, 1, 0, 0], "idle": [0, 0, 0, 0]}
    seconds = {"slow": 9.0, "copy": 2.0, "fast": 1.0, "idle": 3.0}
    assert quality_rules.cascade(seconds, {k: np.array(v, bool) for k, v in fails.items()}) == ["fast", "slow", "copy", "idle"]


def _turns(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, block string, letters string")


def _all_repairs(initials: str, faults: str):
    """Cost and letters of every way to edit a few turns with at most three inserted ones."""
    for inserted in range(4):
        for letters in set(itertools.permutations("I" * inserted + "." * len(initials))):
            for choice in itertools.product("DKR", repeat=len(initials)):
                row, edits, cost, roles = 0, "", 0, ""
                for letter in letters:
                    letter = letter if letter == "I" else choice[row]
                    edits += letter
                    spoken = "a" if roles[-1:] == "u" else "u"
                    if letter == "I":
                        cost, roles = cost + 5, roles + spoken
                        continue
                    if letter == "D":
                        cost += 2
                    else:
                        roles += initials[row] if letter == "K" else spoken
                        cost += (letter == "R") + 5 * (faults[row] == "t") + 1000 * (faults[row] in "bd")
                    row += 1
                if re.fullmatch("(s?(ua)+)?", roles):
                    yield cost, edits


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4])
def test_edits_are_the_cheapest_of_all(size):
    rng = random.Random(size)
    for _ in range(8):
        initials, faults = ("".join(rng.choices(x, k=size)) for x in ("suua-", "...tbd"))
        found = [conversation_repair.cheapest_edits(initials, faults, "", end) for end in conversation_repair.COMPLETE]
        assert min(x for x in found if x) == min(_all_repairs(initials, faults)), (initials, faults)


def test_long_conversations_are_repaired_in_blocks_as_in_one(spark):
    rng = random.Random(1)
    rows = [(None if conv == 2 else conv, turn, rng.choice(["system", "user", "assistant", None]), rng.choice([f"Turn {turn}.", f"cut {turn}", "Yes.", None]), "x", "y")
            for conv, size in enumerate([700, 5, 300]) for turn in range(size)]
    results = {r[0][0]: r for r in conversation_repair.summarize(conversation_repair.repair(_turns(spark, rows))).collect()}
    for conv in (0, 1, None):
        initials, faults, seen = "", "", set()
        for _, _, role, text, *_ in (r for r in rows if r[0] == conv):
            initials += (role or "-")[0]
            faults += "b" if text is None else "d" if (role, text) in seen else "." if text[-1] == "." else "t"
            seen.add((role, text))
        cost, letters = min(x for x in (conversation_repair.cheapest_edits(initials, faults, "", end) for end in ("", "a")) if x)
        assert (results[conv].cost, results[conv].audit) == (cost, letters)
        assert results[conv].duplicate == faults.count("d")


def test_the_digest_is_that_of_the_repaired_turns_and_absent_conversations_are_listed(spark):
    turns = _turns(spark, [(1, 3, "user", "Hi.", "", ""), (1, 1, "system", "Be kind.", "", ""), (1, 4, "user", "Hello!", "", ""), (1, 4, "user", "Hello!", "", "")])
    ids = spark.createDataFrame([(1,), (1,), (7,)], "conv_id long")
    one, seven = sorted(jobs.repaired_conversations(turns, ids).collect())
    text = "system:Be kind.\nuser:Hi.\nassistant:Hello!"
    assert one[1:] == (1, 0, 1, 0, 2, 3, "KKRD", hashlib.sha256(text.encode()).hexdigest())
    assert seven[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
