"""Token counts kept in a table by digests of content and tokenizer.

A text's count depends only on its content and the tokenizer, so counts are
stored under both digests. A run encodes one copy of each content that the
table lacks, appends those counts and answers every document from the table.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginrisk.llm.texts import map_texts, strings
from loginrisk.llm.tokenizers import TokenizerFile
from loginrisk.runtime import run_dir, write_table

CACHE_SCHEMA = "content string, n_tokens bigint, tokenizer string"


def _exists(spark, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def count_tokens(docs: DataFrame, tokenizer: TokenizerFile, cache_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``cache_path`` is a folder of Parquet files that this function creates if
    it is missing and appends to otherwise. Null texts count as empty ones.
    Repeated rows give repeated results. Two runs at once may both append a
    content; readers take one row of each.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col), text.alias("_text")).withColumn("content", F.sha2("_text", 256))

    def stored() -> DataFrame:
        """The counts that the documents ask for."""
        return (spark.read.schema(CACHE_SCHEMA).parquet(cache_path).filter(F.col("tokenizer") == tokenizer.version)
                .join(keyed.select("content"), "content", "left_semi").groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))

    misses = keyed.select("content", "_text")
    if _exists(spark, cache_path):
        misses = misses.join(stored(), "content", "left_anti")
    misses = misses.groupBy("content").agg(F.first("_text").alias("_text"))

    def run(batch: pa.RecordBatch) -> list:
        ids = tokenizer.load().ids
        return [batch.column(0), pa.array([len(ids(x)) for x in strings(batch.column(1))], pa.int64())]

    (map_texts(misses, "_text", "content string, n_tokens bigint", run)
     .withColumn("tokenizer", F.lit(tokenizer.version)).write.mode("append").parquet(cache_path))
    narrow = keyed.select(id_col, F.octet_length("_text").cast("long").alias("n_bytes"), "content")
    # Written first, so that the join can split a content with very many copies.
    known = write_table(stored(), run_dir(spark, "known-counts"))
    return narrow.join(known, "content", "left").select(id_col, "n_bytes", "n_tokens")
