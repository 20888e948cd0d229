"""Pending login actions from a queue: deduplication and scoring as streams.

Redeliveries repeat an action id with a later arrival time. Each batch is
deduplicated on its own and written by batch id; the current table keeps
the earliest arrival of each action id across batches, so redeliveries
split over batches, in any order, still collapse to one row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import features as fx


def earliest(df: DataFrame) -> DataFrame:
    return fx.pending_actions(df)


class DedupSink:
    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        earliest(batch).write.mode("overwrite").parquet(f"{self.root}/actions/batch={batch_id}")


def current_actions(spark: SparkSession, root: str) -> DataFrame:
    return earliest(spark.read.parquet(f"{root}/actions").drop("batch"))


class ScoreSink:
    """Judges each batch of actions with ``judge``, which returns one row per action and detector.

    A batch that is repeated after a restart replaces its own verdicts.
    """

    def __init__(self, root: str, judge: Callable[[DataFrame], DataFrame]):
        self.root, self.judge = root, judge

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.judge(earliest(batch)).write.mode("overwrite").parquet(f"{self.root}/verdicts/batch={batch_id}")


def current_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """One verdict per action id: the one of its earliest arrival."""
    v = spark.read.parquet(f"{root}/verdicts")
    w = Window.partitionBy("detector", "action_id").orderBy("received_at", "batch")
    return v.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "batch")


def start(stream: DataFrame, sink, root: str, trigger_once: bool = True):
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/checkpoint")
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()
