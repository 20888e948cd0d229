"""Passages that repeat with a period, such as looping model output or copied rows of a template.

A run is a longest stretch of words in which each word equals the one a period
later, at least two periods and ``MIN_WORDS`` words long. Short periods are
found by comparing the text with itself at each short lag. For longer ones,
every scale picks landmarks: the least of the stretches that begin within a
window, by an order that has nothing to do with the text. Inside a run the same
stretches stand a period later, so its landmarks repeat there too; each pair of
equal landmarks at a lag of the scale is extended as far as the text allows.
Stretches that are themselves short loops make no landmarks. Runs that consist
of nothing else bridge the place where two such loops meet, and are sought there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loginrisk.llm.texts import map_texts
from loginrisk.llm.words import Words, repeated_stretches, split

MIN_WORDS = 12
#: The shortest landmarks; periods below twice their length are found by direct comparison.
FIRST_SCALE = 16
_NONE = np.iinfo(np.int64).max


class _Runs:
    """Runs found so far as (start, end, period), each with its smallest period."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.found = np.empty((0, 3), np.int64)

    def add(self, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> None:
        """Keep what is long enough. A stretch that is known has a shorter period already."""
        long = end - start >= np.maximum(MIN_WORDS, 2 * period)
        fresh = np.stack([start, end, period], 1)[long].astype(np.int64)
        fresh = fresh[np.lexsort((fresh[:, 2], fresh[:, 1], fresh[:, 0]))]
        place = fresh[:, 0] << 32 | fresh[:, 1]
        first = np.concatenate([[True], place[1:] != place[:-1]])[:len(place)]
        known = np.isin(place, self.found[:, 0] << 32 | self.found[:, 1])
        self.found = np.concatenate([self.found, fresh[first & ~known]])

    def extend(self, at: np.ndarray, period: np.ndarray) -> None:
        """Add the stretches around the places ``at`` in which words a period apart are equal."""
        left, right = at.copy(), at.copy()
        for level in reversed(range(len(self.levels))):
            names, step = self.levels[level], 1 << level
            right += step * (names[right] == names[right + period])
            before = np.maximum(left - step, 0)
            left -= step * ((left >= step) & (names[before] == names[before + period]))
        self.add(left, right + period, period)

    def compare(self, period: int) -> None:
        """Add all runs of one short period."""
        names = self.levels[0]
        same = np.concatenate([[False], names[:-period] == names[period:], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        start, end = edges[::2], edges[1::2]
        self.add(start, end + period, np.full(len(start), period))


def _landmarks(names: np.ndarray, scale: int, loops: np.ndarray) -> np.ndarray:
    """Where the least stretch of each window of ``scale`` places begins, leaving out stretches within ``loops``."""
    size = len(names) - 1
    inside = np.zeros(size + 1, np.int64)
    np.add.at(inside, loops[:, 0], 1)
    np.add.at(inside, loops[:, 1] - scale + 1, -1)
    usable = (names[:size] >= 0) & (np.cumsum(inside)[:size] == 0)
    # An odd factor shuffles the names without making two of them equal.
    order = (names[:size].astype(np.int64) * 0x9E3779B1 & 0x7FFFFFFF) << 32 | np.arange(size)
    least = np.where(usable, order, _NONE)
    for step in (1 << i for i in range(scale.bit_length() - 1)):
        least = np.minimum(least[:-step], least[step:])
    least = least[np.concatenate([[True], least[1:] != least[:-1]])[:len(least)]]
    return np.unique(least[least != _NONE] & 0xFFFFFFFF)


def _landmark_pairs(names: np.ndarray, marks: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Equal landmarks between two and four scales apart: the first's place and the distance.

    Equal stretches that are no loops stand over a third of their length apart,
    so only the next few equal landmarks are within reach.
    """
    marks = marks[np.lexsort((marks, names[marks]))]
    places, distances, ahead = [marks[:0]], [marks[:0]], 1
    while ahead < len(marks):
        first, distance = marks[:-ahead], marks[ahead:] - marks[:-ahead]
        near = (names[first] == names[marks[ahead:]]) & (distance < 4 * scale)
        if not near.any():
            break
        far = near & (distance >= 2 * scale)
        places.append(first[far])
        distances.append(distance[far])
        ahead += 1
    return np.concatenate(places), np.concatenate(distances)


def _meeting_loops(names: np.ndarray, loops: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances between two and four scales at which one loop can go on in the next of the same period."""
    loops = loops[loops[:, 1] - loops[:, 0] >= 2 * scale]
    loops = loops[np.lexsort((loops[:, 0], loops[:, 2]))]
    places, distances = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for (start, end, period), (after, _, again) in zip(loops[:-1], loops[1:]):
        if period != again or after > end:
            continue
        shifts = [s for s in range(period, 2 * period) if np.array_equal(names[end - s:end - s + period], names[end:end + period])]
        for shift in shifts:
            lags = np.arange(shift, min(4 * scale, end - start + 1), period)
            lags = lags[lags >= 2 * scale]
            places.append(end - lags)
            distances.append(lags)
    return np.concatenate(places), np.concatenate(distances)


def find_runs(words: Words) -> np.ndarray:
    """All runs of all texts as rows (start, end, period), ordered by start and then by period.

    Places count over the words of all texts; no run goes beyond its text.
    """
    levels = repeated_stretches(words)
    runs = _Runs(levels)
    for period in range(1, min(2 * FIRST_SCALE, len(words.words))):
        runs.compare(period)
    for level in range(FIRST_SCALE.bit_length() - 1, len(levels)):
        scale = 1 << level
        loops = runs.found[(3 * runs.found[:, 2] <= scale) & (runs.found[:, 1] - runs.found[:, 0] >= scale)]
        marks = _landmarks(levels[level], scale, loops)
        seeds = _landmark_pairs(levels[level], marks, scale), _meeting_loops(levels[0], loops, scale)
        runs.extend(*(np.concatenate(x) for x in zip(*seeds)))
    return runs.found[np.lexsort((runs.found[:, 2], runs.found[:, 0]))]


def _collapse(words: Words, runs: np.ndarray) -> pa.Array:
    """The texts' words joined by single spaces, without those that repeat a run's first period."""
    size = len(words.words)
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.concatenate([[0], np.cumsum(np.cumsum(change[:size]) == 0)])
    lists = pa.LargeListArray.from_arrays(pa.array(kept[words.starts]), words.words.filter(pa.array(np.diff(kept) == 1)))
    return pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` is an array of structs with ``start``, ``length`` and ``period`` in
    words, ordered by start and then by period. ``collapsed`` is the text with
    each run cut to its first period and single spaces between words. Null and
    empty texts have no words, no runs and an empty ``collapsed``; repeated
    rows give repeated results.
    """
    def run(batch: pa.RecordBatch) -> list:
        words = split(batch.column(1))
        runs = find_runs(words)
        text = np.searchsorted(words.starts, runs[:, 0], side="right") - 1
        fields = [runs[:, 0] - words.starts[text], runs[:, 1] - runs[:, 0], runs[:, 2]]
        found = pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], ["start", "length", "period"])
        ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(batch)))]).astype(np.int32)
        return [batch.column(0), pa.array(words.counts), pa.ListArray.from_arrays(pa.array(ends), found), _collapse(words, runs)]

    kind = dict(docs.dtypes)[id_col]
    return map_texts(docs.select(id_col, text_col), text_col, f"{id_col} {kind}, n_words bigint, "
                     "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string", run)
