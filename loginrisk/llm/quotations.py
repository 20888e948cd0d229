"""Conversations rebuilt from messages that quote one another.

Replies carry what they answer as quoted lines, one ``>`` for each level. A
passage is a run of lines of one level. Its text, without marks, case and extra
white space, is hashed and looked up among the passages that earlier messages
wrote themselves; of several with the same words, the latest before the reply
counts. The nearest level with a match names the parent. Parents lead to the
message that began the conversation, and the quotes are left out of the result.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginrisk.llm.ranges import range_of, range_starts
from loginrisk.llm.texts import map_texts, strings
from loginrisk.runtime import run_dir, write_table

_MARKS = re.compile(r"(?:>[ \t]?)*")


def passages(text: str) -> list[tuple[int, str]]:
    """Runs of lines with one quote level, as (level, text); blank lines part them."""
    runs: list[tuple[int, list[str]]] = []
    fresh = True
    for line in text.split("\n"):
        marks = _MARKS.match(line)[0]
        level, words = marks.count(">"), line[len(marks):].rstrip("\r")
        if not words.strip():
            fresh = True
        elif fresh or runs[-1][0] != level:
            runs.append((level, [words]))
            fresh = False
        else:
            runs[-1][1].append(words)
    return [(level, "\n".join(lines)) for level, lines in runs]


def digest(passage: str) -> int:
    """A 64-bit hash of the passage's words in lower case."""
    return int.from_bytes(hashlib.blake2b(" ".join(passage.lower().split()).encode(), digest_size=8).digest(), "big", signed=True)


def _parsed(messages: DataFrame, id_col: str, text_col: str, keep: list[str]) -> DataFrame:
    """Each message's ``own`` text and the digest, level and length of all its passages."""
    kind = pa.list_(pa.struct([("level", pa.int32()), ("digest", pa.int64()), ("size", pa.int32())]))

    def run(batch: pa.RecordBatch) -> list:
        found = [passages(text) for text in strings(batch.column(text_col))]
        own = ["\n\n".join(p for level, p in x if level == 0) for x in found]
        marks = [[{"level": level, "digest": digest(p), "size": len(p)} for level, p in x] for x in found]
        return [*(batch.column(c) for c in keep), pa.array(own, pa.string()), pa.array(marks, kind)]

    kinds = dict(messages.dtypes)
    schema = ", ".join([*(f"{c} {kinds[c]}" for c in keep), "own string",
                        "passages array<struct<level: int, digest: bigint, size: int>>"])
    return map_texts(messages.select(*keep, text_col), text_col, schema, run)


def _parents(parsed: DataFrame, id_col: str) -> DataFrame:
    """The message that each reply quotes: ``id`` and ``parent``.

    Messages are cut into ranges of ids, and each range takes over the latest
    writer of a passage from the ranges before, so a passage that very many
    messages share is searched by many tasks.
    """
    spark = parsed.sparkSession
    place = range_of(F.col(id_col), range_starts(parsed, id_col))
    said = parsed.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), place.alias("range"), F.inline("passages"))
    writer = F.when(F.col("level") == 0, F.col("id"))
    before = Window.partitionBy("digest", "range").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    quoted = said.withColumn("near", F.max(writer).over(before)).filter("level > 0")
    last = said.groupBy("digest", "range").agg(F.max(writer).alias("last"))
    earlier = Window.partitionBy("digest").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    far = write_table(last.withColumn("far", F.max("last").over(earlier)).filter("far IS NOT NULL")
                      .select("digest", "range", "far"), run_dir(spark, "quoted-passages"))
    found = quoted.join(far, ["digest", "range"], "left").withColumn("parent", F.coalesce("near", "far"))
    return found.filter("parent IS NOT NULL").groupBy("id").agg(
        F.min_by("parent", F.struct("level", -F.col("size"), -F.col("parent"))).alias("parent"))


def _roots(ids: DataFrame, parents: DataFrame) -> DataFrame:
    """Follow parents to the first message: ``id``, ``parent``, ``root`` and ``depth``. Each round doubles the steps."""
    spark = ids.sparkSession
    state = write_table(ids.join(parents, "id", "left").select(
        "id", "parent", F.coalesce("parent", "id").alias("root"), F.col("parent").isNotNull().cast("int").alias("depth")),
        run_dir(spark, "threads"))
    while True:
        above = state.filter("depth > 0").select(F.col("id").alias("root"), F.col("root").alias("_root"), F.col("depth").alias("_depth"))
        if state.join(above, "root", "left_semi").isEmpty():
            return state
        state = write_table(state.join(above, "root", "left").select(
            "id", "parent", F.coalesce("_root", "root").alias("root"),
            (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth")), run_dir(spark, "threads"))


def link_quotations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text",
                    role_col: str = "role") -> DataFrame:
    """One row per message: the conversation, its place there and its text without quotes.

    ``id_col`` holds whole numbers that grow with time. Columns: the id,
    ``conversation_id`` (its first message), ``parent_id``, ``depth`` (replies
    since the first message), the role and ``text``. Ordering a conversation by
    depth and id puts every reply after what it answers. Messages whose quotes
    match nothing begin a conversation. Null texts are empty. Rows without an id
    keep their text and have no conversation. Repeated ids share their place.
    """
    spark = messages.sparkSession
    parsed = write_table(_parsed(messages, id_col, text_col, [id_col, role_col]), run_dir(spark, "messages"))
    ids = parsed.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id")).distinct()
    places = _roots(ids, _parents(parsed, id_col))
    return parsed.join(places, F.col(id_col) == F.col("id"), "left").select(
        id_col, F.col("root").alias("conversation_id"), F.col("parent").alias("parent_id"), "depth", role_col,
        F.col("own").alias("text"))
