"""Groups of things that hang together through links, found over the whole cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import runtime


def _to_lowest(pairs: DataFrame) -> DataFrame:
    """Add to every (``node``, ``other``) the lowest of the node and all its others."""
    lowest = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("lowest"))
    # A stored side lets adaptive execution split the join at a node with very many links.
    return pairs.join(runtime.materialize(lowest), "node")


def groups_of(links: DataFrame) -> DataFrame:
    """One row per linked node: ``node`` and ``first``, the lowest node that links lead to.

    ``links`` has two columns of node names. In each turn every node hands its
    higher neighbours, then its lower ones, to the lowest node it knows. This
    keeps the groups and halves the distances, so turns grow with the
    logarithm of a group's length. Links with a null end are ignored.
    """
    a, b = (F.col(c) for c in links.columns)
    links = runtime.materialize(links.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct())
    before = None
    while True:
        both = links.union(links.select("other", "node"))
        handed = _to_lowest(both).filter("other > node").select(F.col("other").alias("node"), F.col("lowest").alias("other")).distinct()
        known = _to_lowest(handed)
        links = runtime.materialize(known.select("node", F.col("lowest").alias("other")).union(
            known.filter("other != lowest").select("other", "lowest")).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return links.union(links.select("other", "other").distinct()).toDF("node", "first")
        before = state
