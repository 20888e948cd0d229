"""Ranges of an ordered column, found once and looked up with native expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_starts(df: DataFrame, column: str) -> list:
    """The lowest value of each of about as many even ranges as there are shuffle partitions, ascending."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lowest = (df.filter(F.col(column).isNotNull()).select(column).repartitionByRange(parts, column)
              .withColumn("_part", F.spark_partition_id()).groupBy("_part").agg(F.min(column).alias("start")))
    return sorted(row["start"] for row in lowest.collect())


def range_of(column: Column, starts: list) -> Column:
    """The position in ``starts`` of the range that holds the value (binary search); 0 for nulls and lower values."""
    if not starts:
        return F.lit(0)
    steps = [1 << i for i in reversed(range(len(starts).bit_length()))]
    edges = F.lit(starts)
    found = F.aggregate(F.lit(steps), F.lit(0),
                        lambda at, step: F.when(F.get(edges, at + step - 1) <= column, at + step).otherwise(at))
    return F.greatest(found - 1, F.lit(0))
