"""Intermediate tables, written once in as many files as their size asks for."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loginrisk.runtime import run_dir, write_table

ROWS_PER_TASK = 200_000


def saved(df: DataFrame, name: str, at_most: int) -> DataFrame:
    """Write ``df``, which has ``at_most`` so many narrow rows, and return it read back.

    A small table that comes out of a wide shuffle would otherwise be written as
    hundreds of nearly empty files.
    """
    return write_table(df.coalesce(1 + at_most // ROWS_PER_TASK), run_dir(df.sparkSession, name))
