"""Jobs that prepare the text tables of a data folder; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginrisk.llm import (
    byte_bpe,
    conversation_repair,
    embedding_links,
    packing,
    periodic_runs,
    personal_data,
    quality_rules,
    simhash,
    sketches,
    token_counts,
    toxicity,
    web_archives,
)
from loginrisk.llm.tokenizers import read_tokenizer
from loginrisk.runtime import run_dir, shared_dir, write_table

TOKEN_LIMIT = 512
TOXIC_SCORE = 0.3


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str, vocabulary: str = "byte_bpe_multi_50k.tiktoken") -> DataFrame:
    """Encode every document and decode it again; digests of both prove the round trip."""
    tokenizer = read_tokenizer(vocabulary)
    encoded = byte_bpe.encode_texts(read(spark, data_dir, "documents"), tokenizer)
    return byte_bpe.decode_ids(encoded, tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary: str = "byte_bpe_50k.json",
                          cache_dir: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a model's window.

    Counts are kept in ``cache_dir``, by default one folder beside the cluster's checkpoints that all runs share.
    """
    counts = token_counts.count_tokens(read(spark, data_dir, "documents"), read_tokenizer(vocabulary),
                                       cache_dir or f"{shared_dir(spark).rstrip('/')}/loginrisk/token-counts")
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_sequences(spark: SparkSession, data_dir: str, vocabulary: str = "byte_bpe_50k.json") -> DataFrame:
    """Pieces of all documents in training sequences, each piece with a checksum of its ids."""
    return packed_pieces(read(spark, data_dir, "documents"), vocabulary).drop("ids")


def packed_pieces(docs: DataFrame, vocabulary: str = "byte_bpe_50k.json") -> DataFrame:
    """Pieces of ``docs`` in training sequences: their places, the token ids and a checksum of these."""
    pieces = packing.pack(docs, read_tokenizer(vocabulary))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "ids")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of the documents, whose labels are kept for measuring the model."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, by a model that learns from the labels outside the held-out quarter."""
    return scored_documents(spark, read(spark, data_dir, "documents"), data_dir).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "offending")


def scored_documents(spark: SparkSession, docs: DataFrame, data_dir: str, id_col: str = "doc_id") -> DataFrame:
    labels = read(spark, data_dir, "labels").filter(~held_out())
    return toxicity.score(docs, toxicity.train(docs, labels), id_col, threshold=TOXIC_SCORE)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's near-duplicate links and group; the group's first vector is kept."""
    linked = embedding_links.link_embeddings(read(spark, data_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and how like it is to a half-replaced text and to the next document."""
    text = F.coalesce("text", F.lit(""))
    docs = (read(spark, data_dir, "documents").select("doc_id", text.alias("text"))
            .withColumn("words", sketches.word_hashes(F.col("text")))
            .select("doc_id", "text", sketches.sketch(F.col("words")).alias("sketch")))
    size = F.char_length("text")
    replaced = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - replaced), F.substring("next.text", F.lit(1), replaced))
    return (sketches.with_next(docs, "doc_id", ["text", "sketch"])
            .select("doc_id", size.cast("long").alias("n_chars"), "sketch", edited.alias("edited"),
                    F.col("next.sketch").alias("next_sketch"))
            .withColumn("words", sketches.word_hashes(F.col("edited")))
            .withColumn("edited_sketch", sketches.sketch(F.col("words")))
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                    sketches.as_text(F.col("sketch")).alias("fingerprint"),
                    sketches.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
                    sketches.resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                    sketches.resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next")))


def _spans(column: str):
    return F.array_join(F.transform(column, lambda x: F.concat_ws(
        ":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data stands in every document, with counts of the finds by fixed forms."""
    found = personal_data.find(read(spark, data_dir, "documents"))
    counts = [personal_data.count_of("fixed", kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_spans("fixed"), 256).alias("base_sha256"),
                        _spans("spans").alias("spans"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back and tell what each record holds.

    A revisit's content is that of the page it refers to.
    """
    path = run_dir(spark, "web-archives")
    web_archives.write_archives(read(spark, data_dir, "pages"), path)
    pages = write_table(web_archives.read_archives(spark, path).select(
        F.col("page").cast("long").alias("page_id"), "kind", F.col("refers_to").cast("long").alias("refers_to"),
        F.octet_length("payload").cast("long").alias("bytes"), F.sha1("payload").alias("sha1")), run_dir(spark, "archived-pages"))
    # Only revisits look for their content, in a table written first, so the join can split a very common content.
    answers, revisits = pages.filter("kind = 'response'"), pages.filter("kind != 'response'")
    stored = write_table(answers.select(F.col("page_id").alias("refers_to"), "bytes", "sha1").dropDuplicates(["refers_to"]),
                         run_dir(spark, "archived-contents"))
    return answers.union(revisits.drop("bytes", "sha1").join(stored, "refers_to", "left").select(answers.columns)).select(
        "page_id", F.col("bytes").alias("payload_bytes"), F.col("sha1").alias("payload_digest"),
        F.col("kind").alias("record_type"), "refers_to")


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic passages of every document: how many, the longest one, and digests of all of them and of the collapsed text."""
    runs = periodic_runs.periodic_runs(docs)
    size = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    return runs.withColumn("longest", F.array_max(size)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size, symbols and repetitions, and whether it passes all quality rules."""
    figures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = quality_rules.judge(read(spark, data_dir, "documents"), figures)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", *figures, failed.alias("base_failed"), "kept")


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and result of each conversation's repair. ``conversations`` (conv_id) may hold some without turns."""
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    numbers = turns.groupBy(F.struct("conv_id").alias("conversation")).agg(gaps.alias("gaps"))
    repaired = conversation_repair.summarize(conversation_repair.repair(turns))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (conversations.select(F.struct("conv_id").alias("conversation")).distinct()
            .join(numbers, "conversation", "left").join(repaired, "conversation", "left")
            .select("conversation.conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
