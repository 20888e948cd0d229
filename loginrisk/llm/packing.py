"""Training sequences of fixed length, cut from the concatenated documents.

A first pass encodes each document once and writes its ids with its place
within the task's part of the corpus. Prefix sums over the parts' totals turn
places into offsets in one endless row of tokens, which fixed windows then cut.
A document that crosses a window's edge gives a piece on either side of it.
Only the last sequence can be short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginrisk.llm.texts import pieces, strings
from loginrisk.llm.tokenizers import TokenizerFile
from loginrisk.runtime import run_dir, ship_package

SEQUENCE_TOKENS = 2048


def _tokens(docs: DataFrame, tokenizer: TokenizerFile, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Each document's ids as little-endian 32-bit numbers, its part and the tokens before it in that part."""
    ship_package(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, before = tokenizer.load().ids, 0
        for batch in batches:
            for piece in pieces(batch, text_col):
                rows = [ids(text).astype("<u4", copy=False).tobytes() + end for text in strings(piece.column(text_col))]
                sizes = np.array([len(row) // 4 for row in rows], np.int64)
                ends = before + np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("part"), piece.column(id_col), pa.array(rows, pa.binary()), pa.array(sizes),
                     pa.array(ends - sizes)], names=["part", id_col, "ids", "doc_tokens", "place"])
                before = int(ends[-1])

    source = docs.select(F.spark_partition_id().alias("part"), id_col, text_col)
    kind = dict(docs.dtypes)[id_col]
    return source.mapInArrow(run, f"part int, {id_col} {kind}, ids binary, doc_tokens bigint, place bigint")


def pack(docs: DataFrame, tokenizer: TokenizerFile, length: int = SEQUENCE_TOKENS, end_id: int = 1,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which sequence.

    Columns: the id, ``start`` and ``length`` (tokens within the document),
    ``doc_tokens``, ``sequence_id``, ``offset`` (within the sequence) and
    ``ids binary`` (little-endian 32-bit). Every document ends with ``end_id``,
    so a null or empty text is one token. Repeated rows are packed each.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "token-ids")
    _tokens(docs, tokenizer, end_id, id_col, text_col).write.option("compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path)
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task of the first pass, so the running sum and the broadcast stay small.
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(bases), "part").withColumn("at", F.col("base") + F.col("place"))

    def piece(window):
        start = F.greatest(window * length - F.col("at"), F.lit(0))
        end = F.least((window + 1) * length - F.col("at"), F.col("doc_tokens"))
        ids = F.substring("ids", (4 * start + 1).cast("int"), (4 * (end - start)).cast("int"))
        return F.struct(start.alias("start"), (end - start).alias("length"), window.alias("sequence_id"),
                        (F.col("at") + start - window * length).alias("offset"), ids.alias("ids"))

    windows = F.sequence(F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("doc_tokens") - 1) / length))
    # The pieces are cut before the rows multiply, so a long document's ids aren't copied for each piece.
    cut = placed.select(id_col, "doc_tokens", F.transform(windows, piece).alias("pieces"))
    return cut.select(id_col, "doc_tokens", F.inline("pieces")).select(
        id_col, "start", "length", "doc_tokens", "sequence_id", "offset", "ids")
