"""Streams equal their batch counterparts for any order and batch split."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from loginrisk.operators import features as fx
from loginrisk.sources import tables
from loginrisk.streaming import actions as act_stream

from .compare import _norm


def _split_files(df, folder, parts, seed):
    """Write ``df`` shuffled into ``parts`` files, in a random order."""
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    for p in range(parts):
        shuffled.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p:03d}")


def _stream_folder(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def rows(df):
    return sorted(_norm(tuple(r)) for r in df.collect())


def test_pending_dedup_stream_keeps_earliest(spark, sf001):
    pending = tables.read_pending(spark, sf001)
    src = tempfile.mkdtemp(prefix="stream-src-")
    _split_files(pending, src, 4, 5)
    root = tempfile.mkdtemp(prefix="stream-out-")
    act_stream.start(_stream_folder(spark, src, tables.PENDING_SCHEMA), act_stream.DedupSink(root), root).awaitTermination()
    got = act_stream.current_actions(spark, root)
    assert rows(got) == rows(fx.pending_actions(pending))
    assert got.count() == pending.select("action_id").distinct().count()
    assert os.path.isdir(os.path.join(root, "checkpoint"))
