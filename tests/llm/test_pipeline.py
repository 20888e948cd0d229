"""Stages of the corpus pipeline, over small rows made up for the tests."""

import zlib

from pyspark.sql import functions as F

import corpus_pipeline
from loginrisk.llm import jobs

SCHEMA = "doc_id long, text string"


def test_each_row_is_judged_by_its_own_text(spark, monkeypatch):
    monkeypatch.setattr(jobs, "scored_documents", lambda spark, docs, sf_dir, id_col="doc_id": docs.select(
        id_col, F.contains("text", F.lit("awful")).cast("double").alias("score")))
    docs = spark.createDataFrame([(1, "awful"), (1, "fine"), (None, "awful too"), (None, "good"), (2, "nice")], SCHEMA)
    kept = corpus_pipeline.drop_toxic(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.text for r in kept.collect()) == ["fine", "good", "nice"]


def test_one_of_each_group_of_copies_stays(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    docs = spark.createDataFrame([(5, a), (5, a), (None, a), (3, a), (7, b), (7, b), (None, c), (None, c), (7, d)], SCHEMA)
    kept = corpus_pipeline.drop_near_copies(spark, docs.repartition(3), "")
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(3, a), (7, b), (None, c), (7, d)}
    assert kept.count() == 4


def test_the_result_holds_the_token_ids(spark):
    rows = corpus_pipeline.pack_sequences(spark, spark.createDataFrame([(1, "one two three"), (2, None)], SCHEMA), "").collect()
    assert len(rows) == 2
    assert all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in rows)


def test_stages_keep_every_column_and_add_none(spark):
    # An invented number.
    docs = spark.createDataFrame([(1, "call +1 555 010 2222 now", 7, 1), (2, None, 8, 2)], "doc_id long, text string, row_key int, part int")
    clean = corpus_pipeline.redact_personal_data(spark, docs, "")
    assert sorted(map(tuple, clean.collect())) == [(1, "call <PHONE> now", 7, 1), (2, None, 8, 2)]
    assert clean.columns == corpus_pipeline.drop_near_copies(spark, docs, "").columns == docs.columns


def test_the_whole_pipeline_packs_what_is_left(spark, tmp_path):
    # Invented words stand for insults.
    rows = [(i, f"Text {i} tells of {'abcdefghij'[i % 10] * 3} and {'klmnopqrst'[i // 10 % 10] * 4}, then of {i * 7919} birds. "
             + ("You are a grumbleworm!" if i % 5 == 0 else "All is well."), i) for i in range(200)]
    rows += [(500, rows[1][1], 0), (501, None, 0)]
    spark.createDataFrame(rows, "doc_id long, text string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert kept == {i for i in range(200) if i % 5} | {501}
