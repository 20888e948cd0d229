"""Shared inputs of the jobs, read from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import runtime
from ..operators import logs
from ..sources import tables


def sessions(spark: SparkSession, data_dir: str, with_os_version: bool = False, users: DataFrame | None = None) -> DataFrame:
    """Sessions built from the folder's raw log, computed once per job; only those of ``users`` (user_id) if given.

    Most jobs read the sessions in several branches (profiles, lists,
    flags); checkpointing them keeps the log parsing to one pass and cuts
    the lineage at the table every later stage starts from.
    """
    lines = tables.read_auth_log(spark, data_dir)
    if users is not None:
        lines = logs.lines_of_users(lines, users)
    built = logs.build_sessions(lines, with_os_version=with_os_version)
    return runtime.materialize(built)
