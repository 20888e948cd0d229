"""Byte-level BPE encoding and decoding as a tree of halves.

A text is halved until its parts are short; these are encoded directly and
joined pairwise. Joining encodes a window around the seam anew. The window
grows on each side to a space that stands before a visible character: there a
match of the split pattern always begins, whatever stands around it, so tokens
outside the window can't change. Decoding halves the ids and concatenates.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loginrisk.llm.texts import map_texts, strings
from loginrisk.llm.tokenizers import Encoder, TokenizerFile

LEAF_CHARS = 2048
_CUT = re.compile(r" (?=\S)")


def _last_cut(text: str) -> int:
    """Where the last sure match boundary of ``text`` is; its start if there is none."""
    width = 64
    while True:
        found = [m.start() for m in _CUT.finditer(text, max(0, len(text) - width))]
        if found or width >= len(text):
            return found[-1] if found else 0
        width *= 2


def _first_cut(text: str) -> int:
    found = _CUT.search(text)
    return found.start() if found else len(text)


def _tokens_in(sizes: np.ndarray, n_bytes: int) -> int:
    """How many of the first tokens, of these ``sizes``, make up ``n_bytes``."""
    return int(np.searchsorted(np.cumsum(sizes[:n_bytes]), n_bytes)) + 1 if n_bytes else 0


def encode(text: str, encoder: Encoder, sizes: np.ndarray, leaf: int = LEAF_CHARS) -> np.ndarray:
    """Ids of ``text``, equal to encoding it in one go. ``sizes`` has each token's length in bytes."""
    if len(text) <= max(leaf, 1):
        return encoder.ids(text)
    middle = len(text) // 2
    first, second = text[:middle], text[middle:]
    left, right = encode(first, encoder, sizes, leaf), encode(second, encoder, sizes, leaf)
    start, end = _last_cut(first), _first_cut(second)
    kept = len(left) - _tokens_in(sizes[left[::-1]], len(first[start:].encode()))
    dropped = _tokens_in(sizes[right], len(second[:end].encode()))
    return np.concatenate([left[:kept], encoder.ids(first[start:] + second[:end]), right[dropped:]])


def decode(ids: list[int], vocabulary: list[bytes], leaf: int = 4 * LEAF_CHARS) -> bytes:
    if len(ids) <= leaf:
        return b"".join([vocabulary[i] for i in ids])
    middle = len(ids) // 2
    return decode(ids[:middle], vocabulary, leaf) + decode(ids[middle:], vocabulary, leaf)


def encode_texts(docs: DataFrame, tokenizer: TokenizerFile, id_col: str = "doc_id", text_col: str = "text",
                 leaf: int = LEAF_CHARS) -> DataFrame:
    """One row per document: its id and ``ids array<int>``.

    A null or empty text has no ids. Repeated rows give repeated results.
    """
    def run(batch: pa.RecordBatch) -> list:
        encoder = tokenizer.load()
        sizes = np.array([len(token) for token in encoder.vocabulary])
        rows = [encode(text, encoder, sizes, leaf) for text in strings(batch.column(1))]
        offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
        values = np.concatenate(rows).astype(np.int32) if rows else np.zeros(0, np.int32)
        return [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))]

    kind = dict(docs.dtypes)[id_col]
    return map_texts(docs.select(id_col, text_col), text_col, f"{id_col} {kind}, ids array<int>", run)


def decode_ids(encoded: DataFrame, tokenizer: TokenizerFile, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """One row per row of ``encoded``: its id, its ids and ``decoded binary``; null ids give no bytes."""
    from loginrisk.runtime import ship_package

    ship_package(encoded.sparkSession)

    def run(batches):
        vocabulary = tokenizer.load().vocabulary
        for batch in batches:
            for row in range(0, len(batch), 256):
                part = batch.slice(row, 256)
                decoded = [decode(ids or [], vocabulary) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())],
                                                 names=[id_col, ids_col, "decoded"])

    kind = dict(encoded.dtypes)[id_col]
    return encoded.select(id_col, ids_col).mapInArrow(run, f"{id_col} {kind}, {ids_col} array<int>, decoded binary")
