"""Toxic documents and the sentences that make them so.

Labels exist for documents only, so a document is a bag of sentences: it is
toxic if one of them at least is. Sentence probabilities combine by noisy-or,
and their weights are learned through that rule from the documents' labels.
The evidence of a sentence is its words and their first letters.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginrisk.llm.texts import map_texts, strings

#: At most so many labelled documents, chosen by a hash of their ids, make a model.
TRAINING_DOCS = 20_000
#: Evidence must stand in this many documents, and this clearly more often in toxic ones (chi-squared).
MIN_DOCS, MIN_CHI2 = 3, 15.0
STEM_LETTERS = (4, 5, 6)
_WORD = re.compile(r"[^\W\d_]+")
_SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")


def _evidence(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in STEM_LETTERS if len(word) > n)]


def _words(text: str) -> set[str]:
    return set(_WORD.findall(text.lower()))


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` of known evidence, ``bias`` of a sentence that has some, ``leak`` of a document without any."""

    weights: dict[str, float]
    bias: float
    leak: float

    def scorer(self):
        """A function from a text to its probability and its sentences (start, end, probability)."""
        whole = {e for e in self.weights if not e.endswith("*")}
        stems = [(n, {e[:n] for e in self.weights if e.endswith("*") and len(e) == n + 1}) for n in STEM_LETTERS]

        def suspicious(words: set[str]) -> bool:
            return not whole.isdisjoint(words) or any(not known.isdisjoint([w[:n] for w in words]) for n, known in stems)

        def score(text: str) -> tuple[float, list[tuple[int, int, float]]]:
            clean, sentences = 1 - self.leak, []
            if suspicious(_words(text)):
                for match in _SENTENCE.finditer(text):
                    evidence = {e for word in _words(match[0]) for e in _evidence(word) if e in self.weights}
                    if evidence:
                        toxic = _logistic(self.bias + sum(self.weights[e] for e in evidence))
                        sentences.append((match.start(), match.end(), float(toxic)))
                        clean *= 1 - toxic
            return float(1 - clean), sentences

        return score


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_weights(labels: np.ndarray, bags: list[list[list[int]]], size: int, steps: int = 400,
                 penalty: float = 1e-4) -> tuple[np.ndarray, float, float]:
    """Weights, bias and leak that make the documents' labels likeliest under noisy-or (Adam, all rows each step)."""
    of_doc = np.array([d for d, bag in enumerate(bags) for _ in bag], int)
    sentences = [s for bag in bags for s in bag]
    of_sentence = np.array([i for i, s in enumerate(sentences) for _ in s], int)
    evidence = np.array([e for s in sentences for e in s], int)
    values = np.concatenate([np.zeros(size), [-2.0, -4.0]])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        toxic = _logistic(np.bincount(of_sentence, values[evidence], len(sentences)) + values[-2])
        leak = _logistic(values[-1])
        clean = np.exp(np.bincount(of_doc, np.log1p(-toxic), len(labels)) + np.log1p(-leak))
        pull = np.where(labels == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0)
        by_sentence = pull[of_doc] * toxic
        slope = np.concatenate([np.bincount(evidence, by_sentence[of_sentence], size),
                                [by_sentence.sum(), (pull * leak).sum()]]) / len(labels)
        slope[:size] += penalty * values[:size]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        values -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return values[:size], float(values[-2]), float(_logistic(values[-1]))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_docs: int = TRAINING_DOCS) -> ToxicityModel:
    """Fit a model to at most ``max_docs`` labelled documents.

    Rows without a label are ignored, and a document with several labels is
    toxic if one says so. Without toxic examples the model has no evidence and
    scores every document by the share of toxic ones, which is then zero.
    """
    chosen = (labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col)
              .agg(F.max(label_col).cast("int").alias("_toxic"))
              .orderBy(F.xxhash64(id_col), id_col).limit(max_docs))
    # At most max_docs rows of two numbers.
    sample = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select("_toxic", text_col)

    def count(batch: pa.RecordBatch) -> list:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for toxic, text in zip(batch.column(0).to_pylist(), strings(batch.column(1))):
            seen[int(toxic > 0)].update({e for word in _words(text) for e in _evidence(word)})
        names = list(seen[0].keys() | seen[1].keys())
        return [pa.array(names, pa.string()), *(pa.array([seen[k][n] for n in names], pa.int64()) for k in (1, 0))]

    totals = {row["_toxic"]: row["n"] for row in sample.groupBy("_toxic").agg(F.count("*").alias("n")).collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        return ToxicityModel({}, 0.0, float(bad > 0))
    a, b, n = F.col("bad").cast("double"), F.col("good").cast("double"), float(bad + good)
    chi2 = n * (a * (good - b) - b * (bad - a)) ** 2 / ((a + b) * F.greatest(n - a - b, F.lit(1.0)) * bad * good)
    ranked = (map_texts(sample, text_col, "evidence string, bad bigint, good bigint", count)
              .groupBy("evidence").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
              .filter((a + b >= MIN_DOCS) & (a * good > b * bad)).withColumn("chi2", chi2)
              .filter(F.col("chi2") >= MIN_CHI2).select("evidence", "chi2"))
    index = {row["evidence"]: i for i, row in enumerate(sorted(ranked.collect(), key=lambda row: (-row["chi2"], row["evidence"])))}

    def bag(batch: pa.RecordBatch) -> list:
        bags = [[sorted({index[e] for word in _words(s) for e in _evidence(word) if e in index})
                 for s in _SENTENCE.findall(text)] for text in strings(batch.column(1))]
        return [batch.column(0), pa.array([[s for s in b if s] for b in bags], pa.list_(pa.list_(pa.int32())))]

    rows = map_texts(sample, text_col, "_toxic int, bag array<array<int>>", bag).collect()
    rows.sort(key=lambda row: (row["_toxic"], row["bag"]))
    weights, bias, leak = _fit_weights(np.array([row["_toxic"] for row in rows]), [row["bag"] for row in rows], len(index))
    return ToxicityModel(dict(zip(index, weights.tolist())), bias, leak)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
          threshold: float = 0.3) -> DataFrame:
    """One row per document: its id, ``score`` (0 to 1) and ``offending``, its sentences that reach ``threshold``.

    Sentences are given as ``start``, ``end`` (code points, end exclusive) and
    ``score``. A null or empty text gets the score of one without evidence.
    """
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
    weights = docs.sparkSession.sparkContext.broadcast(model)  # words of at most TRAINING_DOCS documents

    def run(batch: pa.RecordBatch) -> list:
        score_text = weights.value.scorer()
        found = [score_text(text) for text in strings(batch.column(1))]
        bad = [[{"start": a, "end": b, "score": p} for a, b, p in s if p >= threshold] for _, s in found]
        return [batch.column(0), pa.array([p for p, _ in found], pa.float64()), pa.array(bad, spans)]

    kind = dict(docs.dtypes)[id_col]
    schema = f"{id_col} {kind}, score double, offending array<struct<start: int, end: int, score: double>>"
    return map_texts(docs.select(id_col, text_col), text_col, schema, run)
