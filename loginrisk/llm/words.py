"""Words of whole Arrow batches, and which stretches of them repeat within a text.

Words are runs of characters other than ASCII white space. Stretches are named
by doubling: two stretches of twice a length are equal if both of their halves
have equal names. A stretch that stands only once in its text needs no name, so
ordinary prose costs little beyond its single words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass
class Words:
    """All words of some texts in one row; text ``i`` has those from ``starts[i]`` to ``starts[i + 1]``."""

    words: pa.Array
    starts: np.ndarray

    @cached_property
    def codes(self) -> pa.DictionaryArray:
        return self.words.dictionary_encode()

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    @cached_property
    def text(self) -> np.ndarray:
        """The number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)


def split(texts: pa.Array) -> Words:
    """The words of every text; null texts have none."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    words = parts.flatten()
    full = pc.not_equal(words, "")
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    counts = np.bincount(text[full.to_numpy(zero_copy_only=False)], minlength=len(texts))
    return Words(words.filter(full), np.concatenate([[0], np.cumsum(counts)]).astype(np.int64))


def _names(keys: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Equal numbers from 0 up for equal ``keys`` at the places ``at``; a different negative number everywhere else."""
    names = -1 - np.arange(size + 1, dtype=np.int32)
    _, name, count = np.unique(keys, return_inverse=True, return_counts=True)
    again = count[name] > 1
    names[at[again]] = name[again]
    return names


def repeated_stretches(words: Words, longest: int | None = None) -> list[np.ndarray]:
    """Names of all stretches of 1, 2, 4, ... words, by the word they begin with.

    Within one text, two stretches have the same name if and only if they are
    equal; names below zero stand once. The list ends with the longest length that repeats
    anywhere, or with ``longest`` words.
    """
    size, codes = len(words.words), words.codes
    keys = words.text * max(len(codes.dictionary), 1) + codes.indices.to_numpy(zero_copy_only=False)
    levels = [_names(keys, np.arange(size), size)]
    while longest is None or 1 << len(levels) <= longest:
        names, half = levels[-1], 1 << (len(levels) - 1)
        first = np.flatnonzero(names >= 0)
        first = first[first + half < size]
        first = first[names[first + half] >= 0]
        longer = _names(names[first].astype(np.int64) << 32 | names[first + half], first, size)
        if longest is None and not (longer >= 0).any():
            break
        levels.append(longer)
    return levels
