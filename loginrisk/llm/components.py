"""Connected components of a graph that is spread over the cluster.

Links are rewired in turns: each node's larger neighbours are tied to the
smallest node around it, then its smaller ones. Every turn keeps the components
and flattens them, until each is a star around its smallest node; the number
of turns grows with the logarithm of the graph's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginrisk.llm.tables import saved
from loginrisk.runtime import run_dir, write_table


def _tie(pairs: DataFrame, at_most: int) -> DataFrame:
    """Tie every ``far`` around a ``near`` to the smallest node there."""
    lowest = pairs.groupBy("near").agg(F.least("near", F.min("far")).alias("lowest"))
    # Written first, so that the join can split a node with very many links.
    return pairs.join(saved(lowest, "lowest", at_most), "near")


def connected_components(links: DataFrame) -> DataFrame:
    """From ``links`` (``a``, ``b``), one row per linked node: ``node`` and ``component``, its smallest member.

    Repeated links, both directions and links to oneself are allowed; links
    with a null end are ignored.
    """
    spark = links.sparkSession
    links = write_table(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), run_dir(spark, "links"))
    size, state = 2 * links.count(), None  # no turn makes more links than twice the first ones
    while True:
        around = links.union(links.select("b", "a")).toDF("near", "far")
        larger = _tie(around, size).filter("far > near").select(F.col("far").alias("a"), F.col("lowest").alias("b"))
        smaller = _tie(larger.distinct().toDF("near", "far"), size)
        links = saved(smaller.select(F.col("near").alias("a"), F.col("lowest").alias("b"))
                      .union(smaller.filter("far != lowest").select("far", "lowest")).distinct(), "links", size)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
