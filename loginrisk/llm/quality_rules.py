"""Quality rules for web texts, run as a cascade that stops at a document's first failure.

A document stays if it passes every rule, so the order of the rules changes only
the cost. Every task tries all rules on its first documents, notes how long each
takes and what it rejects, and then puts those first that reject most for their
time, counting only what the rules before them let through. Later rules see only
the documents that are left.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loginrisk.llm.texts import pieces
from loginrisk.llm.words import repeated_stretches, split
from loginrisk.runtime import ship_package

#: Documents on which each task estimates the rules.
SAMPLE_DOCS = 200
#: Words in a passage whose repetition counts.
PASSAGE_WORDS = 8


class Texts:
    """Texts with their figures, each computed when a rule first asks for it."""

    def __init__(self, texts: pa.Array, known: dict[str, np.ndarray] | None = None):
        self.texts, self.known, self._words = texts, dict(known or {}), None

    def __len__(self) -> int:
        return len(self.texts)

    def __getitem__(self, figure: str) -> np.ndarray:
        if figure not in self.known:
            self.known[figure] = FIGURES[figure](self)
        return self.known[figure]

    @property
    def words(self):
        if self._words is None:
            self._words = split(self.texts)
        return self._words

    def count(self, pattern: str) -> np.ndarray:
        """Matches of a regular expression in each text."""
        found = pc.count_substring_regex(self.texts, pattern)
        return found.to_numpy(zero_copy_only=False).astype(np.int64)

    def only(self, rows: np.ndarray) -> Texts:
        return Texts(self.texts.filter(pa.array(rows)), {name: figure[rows] for name, figure in self.known.items()})


def _word_chars(texts: Texts) -> np.ndarray:
    sizes = np.concatenate([[0], np.cumsum(pc.utf8_length(texts.words.words).to_numpy(zero_copy_only=False))])
    return np.diff(sizes[texts.words.starts]).astype(np.int64)


def _lines(texts: Texts) -> tuple[np.ndarray, pa.Array]:
    """The lines that hold a word, each with the number of its text."""
    lists = pc.split_pattern(texts.texts, "\n")
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    lines = lists.flatten()
    full = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]")
    return text[full.to_numpy(zero_copy_only=False)], lines.filter(full)


def _repeated_lines(texts: Texts) -> np.ndarray:
    text, lines = _lines(texts)
    codes = lines.dictionary_encode()
    distinct = np.unique(text * max(len(codes.dictionary), 1) + codes.indices.to_numpy(zero_copy_only=False))
    once = np.bincount(distinct // max(len(codes.dictionary), 1), minlength=len(texts))
    return np.bincount(text, minlength=len(texts)) - once


def _repeated_words(texts: Texts) -> np.ndarray:
    words = texts.words
    again = repeated_stretches(words, PASSAGE_WORDS)[-1][:-1] >= 0
    change = np.zeros(len(again) + PASSAGE_WORDS, np.int64)
    change[:len(again)] += again
    change[PASSAGE_WORDS:] -= again
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change)[:len(again)] > 0)])
    return np.diff(covered[words.starts])


def _stutters(texts: Texts) -> np.ndarray:
    """How many words equal the word before them."""
    words = texts.words
    codes = words.codes.indices.to_numpy(zero_copy_only=False)
    again = np.flatnonzero((codes[1:] == codes[:-1]) & (words.text[1:] == words.text[:-1]))
    return np.bincount(words.text[again], minlength=len(texts))


def _words_that(texts: Texts, test: Callable[[pa.Array], pa.Array]) -> np.ndarray:
    """How many words pass ``test``, which is applied to each distinct word once."""
    codes = texts.words.codes
    passes = test(codes.dictionary).to_numpy(zero_copy_only=False)[codes.indices.to_numpy(zero_copy_only=False)]
    return np.bincount(texts.words.text[passes], minlength=len(texts))


FIGURES: dict[str, Callable[[Texts], np.ndarray]] = {
    "n_words": lambda t: t.words.counts,
    "word_chars": _word_chars,
    "n_symbols": lambda t: t.count("[#*$%&|<>]"),
    "n_dup_lines": _repeated_lines,
    "n_repeat_words": _repeated_words,
}

#: Each rule says which texts fail.
RULES: dict[str, Callable[[Texts], np.ndarray]] = {
    "too_short": lambda t: t["n_words"] < 20,
    "repeated_passages": lambda t: 100 * t["n_repeat_words"] > 30 * t["n_words"],
    "repeated_lines": lambda t: 2 * t["n_dup_lines"] > 1 + t.count("\n"),
    "stutter": lambda t: 10 * _stutters(t) > 3 * t["n_words"],
    "symbols": lambda t: 10 * t["n_symbols"] > t["n_words"],
    "word_length": lambda t: (t["word_chars"] < 2 * t["n_words"]) | (t["word_chars"] > 15 * t["n_words"]),
    "capitals": lambda t: 2 * _words_that(t, pc.utf8_is_upper) > t["n_words"],
    "few_letters": lambda t: 2 * _words_that(t, lambda words: pc.match_substring_regex(words, r"\p{L}")) < t["n_words"],
}


def cascade(seconds: dict[str, float], fails: dict[str, np.ndarray]) -> list[str]:
    """The rules by newly rejected sample documents per second, then by time alone."""
    order, rest = [], dict(fails)
    while rest:
        best = max(rest, key=lambda name: (rest[name].sum() / max(seconds[name], 1e-9), -seconds[name]))
        gone = rest.pop(best)
        rest = {name: rejected & ~gone for name, rejected in rest.items()}
        order.append(best)
    return order


def _estimate(sample: Texts, rules: dict[str, Callable[[Texts], np.ndarray]]) -> list[str]:
    seconds, fails = {}, {}
    for name, rule in rules.items():
        fresh = Texts(sample.texts, sample.known)  # no rule profits from another's figures
        began = time.thread_time()
        fails[name] = rule(fresh)
        seconds[name] = time.thread_time() - began
    return cascade(seconds, fails)


def _passes(texts: Texts, rules: list[Callable[[Texts], np.ndarray]]) -> np.ndarray:
    kept, left = np.ones(len(texts), bool), np.arange(len(texts))
    for rule in rules:
        if not len(left):
            break
        good = ~rule(texts)
        if not good.all():
            kept[left[~good]] = False
            texts, left = texts.only(good), left[good]
    return kept


def judge(docs: DataFrame, figures: list[str] = (), rules: dict[str, Callable[[Texts], np.ndarray]] = RULES,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the ``figures`` asked for and ``kept``, whether it passes all ``rules``.

    ``figures`` are names of ``FIGURES`` and are computed for every document;
    other figures only where a rule still needs them. Null texts count as
    empty, which is too short. Repeated rows give repeated results.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = None
        for batch in batches:
            for piece in pieces(batch, text_col):
                texts = Texts(pc.fill_null(piece.column(1), ""))
                wanted = [pa.array(texts[name]) for name in figures]
                if order is None and len(texts):
                    order = _estimate(texts.only(np.arange(len(texts)) < SAMPLE_DOCS), rules)
                kept = _passes(texts, [rules[name] for name in order or []])
                yield pa.RecordBatch.from_arrays([piece.column(0), *wanted, pa.array(kept)], names=[id_col, *figures, "kept"])

    kind = dict(docs.dtypes)[id_col]
    return docs.select(id_col, text_col).mapInArrow(
        run, ", ".join([f"{id_col} {kind}", *(f"{name} bigint" for name in figures), "kept boolean"]))
