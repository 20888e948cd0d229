"""From raw documents to training sequences, in stages that each keep a table.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written and read again for the next one. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginrisk.llm import jobs, personal_data, simhash
from loginrisk.runtime import run_dir, write_table


#: Numbers the rows of a stage, since a ``doc_id`` can be null or repeated.
KEY = "_corpus_pipeline_row"


def _keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a ``KEY`` each; written, so that keys stay."""
    return write_table(docs.withColumn(KEY, F.monotonically_increasing_id()), run_dir(spark, "keyed-documents"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects, each judged by its own text; a null text counts as empty."""
    keyed = _keyed(spark, docs)
    scores = jobs.scored_documents(spark, keyed, sf_dir, KEY)
    toxic = write_table(scores.filter(F.col("score") >= jobs.TOXIC_SCORE).select(KEY), run_dir(spark, "toxic-documents"))
    return keyed.join(toxic, KEY, "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id, null ids last.

    Of repeated rows, one stays.
    """
    keyed = _keyed(spark, docs)
    groups = write_table(simhash.near_duplicates(keyed, KEY).select(KEY, "component_id"), run_dir(spark, "near-groups"))
    shared = write_table(groups.groupBy("component_id").count().filter("count > 1").select("component_id"),
                         run_dir(spark, "shared-groups"))
    members = write_table(groups.join(shared, "component_id").join(keyed.select(KEY, "doc_id"), KEY),
                          run_dir(spark, "group-members"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", KEY))[KEY]
    kept = members.groupBy("component_id").agg(first.alias(KEY))
    copies = write_table(members.join(kept, KEY, "left_anti").select(KEY), run_dir(spark, "near-copies"))
    return keyed.join(copies, KEY, "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; null texts stay null, and ``n_chars`` is kept true if it is there."""
    clean = personal_data.redact(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' tokens into training sequences; null and empty texts are one token each, the end of a document."""
    return jobs.packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = write_table(stage(spark, docs, sf_dir), run_dir(spark, name))
    return STAGES[-1][1](spark, docs, sf_dir)
