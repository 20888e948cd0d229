"""Conversations brought back into the order that chat models are trained on, at the least cost.

A conversation should hold an optional system turn and then pairs of a user's
and an assistant's turn. Each turn can be kept, deleted or given to the other
speaker, and empty turns can be inserted. A depth-first search with an explicit
stack finds the cheapest edits and, among equally cheap ones, those whose
letters come first: D for delete, I for insert, K for keep, R for a new role.
It cuts off a branch if the least that the remaining turns can cost leads above
the best solution, or if a better prefix has reached the same turn in the same
state before.

Long conversations are cut into blocks of turns that separate tasks search, once
for each state in which a block can begin and end. The cheapest chain of blocks
is the conversation's repair.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from loginrisk.runtime import run_dir, ship_package, write_table

DELETE, INSERT, RENAME, TRUNCATED = 2, 5, 1, 5
#: Turns of a block are 2 ** BLOCK_BITS at most.
BLOCK_BITS = 8
#: The initials of the roles that may follow each state; a state is the initial of the last turn.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}


def _speaker(state: str) -> str:
    return "a" if state == "u" else "u"


def _options(initial: str, fault: str, state: str) -> Iterator[tuple[str, int, str]]:
    """Letter, cost and next state of each edit that consumes a turn."""
    yield "D", DELETE, state
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        if initial in FOLLOWS[state]:
            yield "K", extra, initial
        yield "R", RENAME + extra, _speaker(state)


def _bounds(initials: str, faults: str, end: str) -> list[dict[str, float]]:
    """The least that the turns from each one on cost, by state, if the last state is ``end``."""
    bounds = []
    for row in range(len(initials), -1, -1):
        least = {state: 0 if state == end else math.inf for state in FOLLOWS} if row == len(initials) else {
            state: min(cost + bounds[-1][after] for _, cost, after in _options(initials[row], faults[row], state)) for state in FOLLOWS}
        for _ in range(2):  # no more than two inserted turns help
            least = {state: min(cost, INSERT + least[_speaker(state)]) for state, cost in least.items()}
        bounds.append(least)
    return bounds[::-1]


def cheapest_edits(initials: str, faults: str, begin: str = "", end: str = "a") -> tuple[int, str] | None:
    """Cost and letters of the best edits that lead from state ``begin`` to ``end``; None if there are none.

    ``initials`` has one letter per turn; ``faults`` has b (blank), d
    (duplicate), t (truncated) or a dot for each. Blank and duplicate turns
    must go.
    """
    bounds = _bounds(initials, faults, end)
    if math.isinf(bounds[0][begin]):
        return None
    best = (bounds[0][begin], "~")
    reached: dict[tuple[int, str], tuple[int, str]] = {}
    stack = [(0, begin, 0, "")]
    while stack:
        row, state, cost, letters = stack.pop()
        least = cost + bounds[row][state]
        if (least, letters) > (best[0], best[1][:len(letters)]) or reached.get((row, state), best) < (cost, letters):
            continue
        reached[row, state] = cost, letters
        if row == len(initials):
            if state == end:
                best = min(best, (cost, letters))
            edits = []
        else:
            edits = [(row + 1, after, cost + more, letters + letter)
                     for letter, more, after in _options(initials[row], faults[row], state)]
        edits.append((row, _speaker(state), cost + INSERT, letters + "I"))
        stack.extend(sorted(edits, key=lambda edit: edit[3], reverse=True))
    return best


def _apply(turns: list[dict], letters: str, state: str) -> list[dict]:
    """The turns after the edits."""
    rest, repaired = iter(turns), []
    for letter in letters:
        turn = {"role": "", "text": ""} if letter == "I" else next(rest)
        if letter == "D":
            continue
        role = turn["role"] if letter == "K" else ROLES[_speaker(state)]
        repaired.append({"role": role, "text": turn["text"]})
        state = role[0]
    return repaired


def _blocks(turns: DataFrame, id_col: str) -> DataFrame:
    """Blocks of consecutive turns of a ``conversation`` (the id in a struct, so that null ids match) with their faults."""
    spark, space = turns.sparkSession, F.lit(" ")
    rows = turns.select(F.struct(id_col).alias("conversation"), "turn", F.coalesce("role", space).alias("role"),
                        F.coalesce("text", space).alias("text"))
    ordered = write_table(
        rows.repartitionByRange("conversation", "turn").sortWithinPartitions("conversation", "turn", "role", "text")
        .withColumn("place", F.monotonically_increasing_id()).withColumn("digest", F.sha2("text", 256)),
        run_dir(spark, "ordered-turns"))
    same = ["conversation", "role", "digest"]
    repeated = write_table(ordered.groupBy(*same).agg(F.min("place").alias("first"), F.count("*").alias("copies"))
                           .filter("copies > 1").drop("copies"), run_dir(spark, "repeated-turns"))
    ending = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    fault = (F.when(ending == "", "b").when(F.col("place") > F.col("first"), "d")
             .when(~ending.isin(".", "!", "?"), "t").otherwise("."))
    initial = F.substring("role", 1, 1)
    turn = F.struct("place", F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
                    fault.alias("fault"), "role", "text")
    return write_table(
        ordered.join(repeated, same, "left").groupBy("conversation", F.shiftright("place", BLOCK_BITS).alias("block"))
        .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        .select("conversation", "block", F.array_join("turns.initial", "").alias("initials"), F.array_join("turns.fault", "").alias("faults"),
                F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")),
        run_dir(spark, "turn-blocks"))


def _mapped(df: DataFrame, schema: str, function: Callable[[dict], dict]) -> DataFrame:
    """``df`` with the columns of ``schema``, which ``function`` makes from each row."""
    kept = [c for c in df.columns if c not in T.StructType.fromDDL(schema).fieldNames()]
    full = T.StructType([df.schema[c] for c in kept] + T.StructType.fromDDL(schema).fields)
    target = to_arrow_schema(full)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [function(row) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) if f.name in kept else pa.array([m[f.name] for m in made], f.type) for f in target],
                schema=target)

    return df.mapInArrow(run, full)


def _whole(row: dict) -> dict:
    """The repair of a conversation that lies in one block."""
    found = [cheapest_edits(row["initials"], row["faults"], "", end) for end in COMPLETE]
    cost, letters = min(x for x in found if x)
    return {"begin": "", "cost": cost, "letters": letters}


def _routes(row: dict) -> dict:
    """The best edits of one block of a longer conversation for each first and last state."""
    found = [(begin, end, cheapest_edits(row["initials"], row["faults"], begin, end)) for begin in FOLLOWS for end in FOLLOWS]
    return {"routes": [{"begin": b, "end": e, "cost": x[0], "letters": x[1]} for b, e, x in found if x]}


def _chain(row: dict) -> dict:
    """The cheapest chain of a conversation's blocks, each with the state it begins in."""
    best = {"": (0, "", None)}
    for block in row["blocks"]:
        ahead: dict[str, tuple] = {}
        for route in block["routes"]:
            if route["begin"] in best:
                cost, letters, before = best[route["begin"]]
                option = (cost + route["cost"], letters + route["letters"], (before, block["block"], route))
                if route["end"] not in ahead or option[:2] < ahead[route["end"]][:2]:
                    ahead[route["end"]] = option
        best = ahead
    link, chain = min((best[end] for end in COMPLETE if end in best), key=lambda x: x[:2])[2], []
    while link:
        link, block, route = link
        chain.append({"block": block, "begin": route["begin"], "cost": route["cost"], "letters": route["letters"]})
    return {"chain": chain}


def repair(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Blocks of each conversation with the edits that repair it and its turns after them.

    ``turns`` has the id, ``turn``, ``role`` and ``text``. Turns stand by number
    (nulls first), equal ones by role and text; a null role or text counts as
    one space, and turns without an id form one conversation. Columns:
    ``conversation`` (a struct of the id), ``block`` (ascending within the
    conversation), ``initials`` and ``faults`` of its turns as in
    ``cheapest_edits``, ``cost``, ``letters`` (the edits) and ``repaired``, an
    array of structs with ``role`` and ``text``. No block is longer than 256 turns.
    """
    spark = turns.sparkSession
    ship_package(spark)
    blocks = _blocks(turns, id_col)
    rows, edits = blocks.drop("turns"), "begin string, cost bigint, letters string"
    long = write_table(rows.groupBy("conversation").count().filter("count > 1").select("conversation"), run_dir(spark, "long-conversations"))
    whole = _mapped(rows.join(long, "conversation", "left_anti"), edits, _whole)
    parts = _mapped(rows.join(long, "conversation", "left_semi"), f"routes array<struct<{edits}, end: string>>", _routes)
    chains = _mapped(parts.groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct("block", "routes"))).alias("blocks")),
                     f"chain array<struct<block: bigint, {edits}>>", _chain)
    keys = ["conversation", "block"]
    found = write_table(whole.select(*keys, "begin", "cost", "letters").union(
        chains.select("conversation", F.explode("chain").alias("x")).select("conversation", "x.*")), run_dir(spark, "turn-edits"))
    return _mapped(blocks.join(found, keys), "repaired array<struct<role: string, text: string>>",
                   lambda row: {"repaired": _apply(row["turns"], row["letters"], row["begin"])}).drop("turns", "begin")


def summarize(blocks: DataFrame) -> DataFrame:
    """One row per conversation of ``repair``: counts of faults, ``cost``, ``audit`` (all edits) and a digest of the result.

    ``illegal`` counts neighbouring turns of which the second may not follow the
    first. The digest is the SHA-256 of the repaired turns as ``role:text``,
    joined by newlines; it is computed block by block, in order.
    """
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    source = (blocks.select("conversation", "block", "initials", "faults", "cost", "letters", F.size("repaired").alias("size"), lines.alias("text"))
              .repartition("conversation").sortWithinPartitions("conversation", "block"))
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    schema = T.StructType([blocks.schema["conversation"], *(T.StructField(c, T.LongType()) for c in counts),
                           T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])
    target = to_arrow_schema(schema)

    def finished(total: dict) -> pa.RecordBatch:
        total |= {"audit": "".join(total["audit"]), "repaired_sha256": total["digest"].hexdigest()}
        return pa.RecordBatch.from_pylist([{name: total[name] for name in target.names}], schema=target)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for row in batch.to_pylist():
                if total is None or total["conversation"] != row["conversation"]:
                    if total:
                        yield finished(total)
                    total = dict.fromkeys(counts, 0) | {"conversation": row["conversation"], "audit": [], "last": "",
                                                        "digest": hashlib.sha256(), "turns": 0}
                for name, letter in zip(counts, "bdt"):
                    total[name] += row["faults"].count(letter)
                initials = total["last"] + row["initials"]
                total["illegal"] += sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
                total["last"] = initials[-1]
                total["cost"] += row["cost"]
                total["audit"].append(row["letters"])
                if row["size"]:
                    total["digest"].update((("\n" if total["turns"] else "") + row["text"]).encode())
                    total["turns"] += row["size"]
        if total:
            yield finished(total)

    return source.mapInArrow(run, schema)
