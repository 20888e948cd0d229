"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has one bit for each bit of the shingles' hashes: one if it is
set in over half of them. Documents with equal fingerprints form a class, and
only classes are compared. Two fingerprints that differ in few bits agree in
whole blocks of bits, so each shard holds the fingerprints that share certain
blocks. A BK-tree over a shard keeps children by their distance to the parent;
a search follows only the edges that can lead within the radius.

The trees are built where a shard's searches are sent instead of being
broadcast, since all shards together grow with the corpus.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginrisk.llm.buckets import Forest, crowded, map_tiles, tiles
from loginrisk.llm.components import connected_components
from loginrisk.llm.tables import saved
from loginrisk.llm.texts import map_texts
from loginrisk.runtime import run_dir, write_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
_BLOCK = 2048


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, lower-cased in ASCII and split at ASCII white space."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    hashed = xxhash.xxh64_intdigest
    shingles = zip(*(tokens[i:] for i in range(words))) if len(tokens) >= words else [tokens]
    hashes = np.array([hashed(b" ".join(s), SEED) for s in shingles], ">u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        part = hashes[start:start + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: its id and ``bits bigint``, the fingerprint as a signed number."""
    def run(batch: pa.RecordBatch) -> list:
        texts = batch.column(1).cast(pa.binary()).to_pylist()
        found = np.array([fingerprint(t or b"", words) for t in texts], np.uint64)
        return [batch.column(0), pa.array(found.view(np.int64))]

    kind = dict(docs.dtypes)[id_col]
    return map_texts(docs.select(id_col, text_col), text_col, f"{id_col} {kind}, bits bigint", run)


class BKTree:
    """Numbers by Hamming distance. Each node: its number, its position and its children by distance."""

    def __init__(self):
        self.top: list | None = None

    def add(self, number: int, position: int) -> None:
        node = self.top
        if node is None:
            self.top = [number, position, {}]
            return
        while True:
            distance = (node[0] ^ number).bit_count()
            child = node[2].get(distance)
            if child is None:
                node[2][distance] = [number, position, {}]
                return
            node = child

    def near(self, number: int, radius: int) -> list[int]:
        """Positions of all numbers within ``radius`` bits."""
        found, waiting = [], [self.top] if self.top else []
        while waiting:
            value, position, children = waiting.pop()
            distance = (value ^ number).bit_count()
            if distance <= radius:
                found.append(position)
            for edge, child in children.items():
                if distance - radius <= edge <= distance + radius:
                    waiting.append(child)
        return found


def _shard_masks(max_bits: int) -> list[int]:
    """Masks of two of ``max_bits + 2`` blocks each; numbers within ``max_bits`` agree under one at least."""
    edges = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def near_fingerprints(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct ``bits`` within ``max_bits`` of one another, directly or by way of others."""
    signed = [m - (1 << 64) if m >> 63 else m for m in _shard_masks(max_bits)]
    shards = F.array(*[F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    members = classes.select(F.explode(shards).alias("bucket"), F.col("bits").alias("item"))

    def link(tile: pa.Table) -> pa.RecordBatch | None:
        numbers, own = tile.column("item").to_pylist(), tile.column("own").to_pylist()
        low, high = tile.column("low")[0].as_py(), tile.column("high")[0].as_py()
        tree, forest = BKTree(), Forest(len(numbers))
        bits = [x & 0xFFFFFFFFFFFFFFFF for x in numbers]
        for i, x in enumerate(bits):
            if low == high:
                for j in tree.near(x, max_bits):
                    forest.unite(i, j)
            if own[i] == low:
                tree.add(x, i)
        for i, x in enumerate(bits):
            if low != high and own[i] == high:
                for j in tree.near(x, max_bits):
                    forest.unite(i, j)
        if not forest.links:
            return None
        return pa.RecordBatch.from_arrays([pa.array([numbers[i] for i, _ in forest.links], pa.int64()),
                                           pa.array([numbers[j] for _, j in forest.links], pa.int64())], names=["a", "b"])

    return map_tiles(tiles(crowded(members, "simhash-shards", classes.count() * len(signed) // 2), _BLOCK), "a bigint, b bigint", link)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its id, ``bits`` and ``component_id``, the smallest id it is linked to by near fingerprints.

    Null, empty and blank texts have fingerprint zero and link like any other.
    Repeated rows share their component. A null id can't name a component.
    """
    spark = docs.sparkSession
    marked = write_table(fingerprints(docs, id_col, text_col, words), run_dir(spark, "simhash"))
    size = marked.count()
    classes = saved(marked.groupBy("bits").agg(F.min(id_col).alias("first_id")), "simhash-classes", size)
    groups = connected_components(near_fingerprints(classes.select("bits"), max_bits))
    joined = (classes.join(groups, F.col("bits") == F.col("node"), "left")
              .select("bits", "first_id", F.coalesce("component", "bits").alias("group")))
    lowest = joined.groupBy("group").agg(F.min("first_id").alias("component_id"))
    # Written first, so that the last join can split a class with very many copies.
    named = saved(joined.join(lowest, "group").select("bits", "component_id"), "simhash-groups", size)
    return marked.join(named, "bits").select(id_col, "bits", "component_id")
