"""Comparing the members of hash buckets in tasks of bounded size.

A bucket is cut into blocks of at most about ``block`` members, and each pair
of blocks meets in one tile. Busy buckets so become many tiles in many tasks;
every pair of members still meets exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginrisk.llm.tables import saved
from loginrisk.runtime import ship_package


def crowded(members: DataFrame, name: str, at_most: int) -> DataFrame:
    """Keep members (``bucket``, ``item``) of buckets with at least two, with the bucket's ``members`` count.

    ``at_most`` is a bound on the number of buckets.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    # Written first, so that the join below can split a busy bucket over tasks.
    return members.join(saved(sizes, name, at_most), "bucket")


def tiles(members: DataFrame, block: int) -> DataFrame:
    """Send each member to its bucket's tiles: adds ``low`` and ``high`` (the tile's blocks) and ``own`` (the member's)."""
    blocks = F.ceil(F.col("members") / block)
    own = F.pmod(F.xxhash64("item"), blocks).cast("int")
    placed = members.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))).alias("_other"))
    return placed.select(*members.columns, "own", F.least("own", "_other").alias("low"),
                         F.greatest("own", "_other").alias("high"))


def map_tiles(tiled: DataFrame, schema: str, function: Callable[[pa.Table], pa.RecordBatch | None]) -> DataFrame:
    """Apply ``function`` to the rows of each tile."""
    ship_package(tiled.sparkSession)
    keys = ["bucket", "low", "high"]
    dealt = tiled.repartition(*keys).sortWithinPartitions(*keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, []
        for batch in batches:
            tags = list(zip(*(batch.column(k).to_pylist() for k in keys)))
            start = 0
            for row in range(1, len(tags) + 1):
                if row == len(tags) or tags[row] != tags[start]:
                    if held and tags[start] != last:
                        yield function(pa.Table.from_batches(held))
                        held = []
                    last = tags[start]
                    held.append(batch.slice(start, row - start))
                    start = row
        if held:
            yield function(pa.Table.from_batches(held))

    return dealt.mapInArrow(lambda batches: (out for out in run(batches) if out is not None), schema)


class Forest:
    """Disjoint sets over positions; ``links`` are enough to join what was united."""

    def __init__(self, size: int):
        self.parent = list(range(size))
        self.links: list[tuple[int, int]] = []

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def unite(self, x: int, y: int) -> None:
        a, b = self.root(x), self.root(y)
        if a != b:
            self.parent[max(a, b)] = min(a, b)
            self.links.append((x, y))
