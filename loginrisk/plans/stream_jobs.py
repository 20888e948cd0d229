"""Streaming jobs over the folder's tables, run until the available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import runtime
from ..operators import stored_models
from ..sources import tables
from ..streaming import actions as act_stream
from ..streaming import sessions as ses_stream
from ..streaming.models import ModelsByUser
from .stored_model_jobs import store


def _stream(spark: SparkSession, data_dir: str, name: str, schema, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """The table as a stream, whether it is a folder of part files or a single file.

    Batches are bounded by size, so many small files don't make many batches, each with jobs of its own.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
    path = spark._jvm.org.apache.hadoop.fs.Path(tables.table_path(data_dir, name))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return reader.parquet(tables.table_path(data_dir, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def build_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions built continuously from the log read as a stream; returns the final table."""
    root = runtime.run_dir(spark, "sessions_stream")
    q = ses_stream.start(_stream(spark, data_dir, "auth_log_lines", tables.AUTH_LOG_SCHEMA), root)
    q.awaitTermination()
    return ses_stream.current_sessions(spark, root)


def pending_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending actions ingested as a stream with redeliveries dropped."""
    root = runtime.run_dir(spark, "pending_stream")
    q = act_stream.start(_stream(spark, data_dir, "pending_logins", tables.PENDING_SCHEMA),
                         act_stream.DedupSink(root), root)
    q.awaitTermination()
    return act_stream.current_actions(spark, root)


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of arriving actions from the stored models of every detector."""
    root = runtime.run_dir(spark, "score_stream")
    models, parameters, points, settings = store(spark, data_dir)
    by_user = ModelsByUser(f"{root}/models", models, parameters, points)

    def judge(actions: DataFrame) -> DataFrame:
        actions = runtime.materialize(actions)
        models, parameters, points = by_user.of(actions)
        judged = stored_models.judge(stored_models.with_models(actions, models, settings), ["action_id"], parameters, points, settings)
        return judged.select("action_id", "received_at", "detector", "user_id", "store_id", "score", "prediction")

    q = act_stream.start(_stream(spark, data_dir, "pending_logins", tables.PENDING_SCHEMA),
                         act_stream.ScoreSink(root, judge), root)
    q.awaitTermination()
    return act_stream.current_verdicts(spark, root).drop("received_at")
