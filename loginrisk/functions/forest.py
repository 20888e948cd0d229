"""Isolation forest on one feature of one user (Liu, Ting and Zhou 2008).

Runs inside a Spark task on the distinct values of one (user, feature) with
their counts. Numeric models are returned as a step function: the sorted
cut points of all trees and the score on each interval, so scoring any new
value is an array lookup in the JVM. Categorical models (one-hot columns,
NULL = all zeros) are returned as a score per seen category plus one for
unseen values.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

EULER = 0.5772156649
_TOGETHER = 4000  # values of the groups whose trees grow together


def avg_path(m: np.ndarray | float) -> np.ndarray:
    """c(m): expected path length of an unsuccessful search among m points."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    out[m == 2] = 1.0
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER) - 2.0 * (m[big] - 1.0) / m[big]
    return out


def group_seed(seed: int, *parts: str) -> int:
    """A reproducible 64-bit seed for one group, independent of partitioning."""
    h = hashlib.md5(":".join([str(seed), *map(str, parts)]).encode()).hexdigest()
    return int(h[:16], 16)


def sampled_ranks(n: int, n_trees: int, max_samples: int, seed: int) -> np.ndarray:
    """The rows that each tree samples without replacement, as ranks below ``n``: one sorted line per tree."""
    if n <= max_samples:
        return np.tile(np.arange(n), (n_trees, 1))
    rng = np.random.default_rng(seed)
    return np.sort([rng.choice(n, max_samples, replace=False, shuffle=False) for _ in range(n_trees)], axis=1)


@lru_cache(maxsize=1 << 10)
def _paths_below(psi: int) -> np.ndarray:
    """``avg_path`` of 0 to ``psi`` rows."""
    return avg_path(np.arange(psi + 1))


def _grow_numeric_forest(rng, values: np.ndarray, ends: np.ndarray, n: int, ranks: np.ndarray, limit: int):
    """Grow all trees level by level; each line of ``ranks`` has the rows of one tree, sorted.

    Returns the internal cuts and the leaves of all trees in turn, as their
    upper bounds and path lengths. A leaf covers (lower, upper] on the number line.
    """
    n_trees, psi = ranks.shape
    samples, short = np.searchsorted(ends, ranks, side="right"), _paths_below(psi)
    t = np.arange(n_trees)
    # All trees' rows in one sorted line, so one search tells how many of a tree's rows lie below a cut.
    line, rows = (ranks + n * t[:, None]).ravel(), np.append(0, ends)
    lo = np.zeros(n_trees, dtype=int)
    hi = np.full(n_trees, psi)
    upper = np.full(n_trees, np.inf)
    depth = 0
    cuts, leaf_tree, leaf_upper, leaf_h = [], [], [], []
    while len(t):
        size = hi - lo
        first, last = samples[t, lo - (lo == psi)], samples[t, hi - 1]
        leaf = (size <= 1) | (first == last) if depth < limit else np.ones(len(t), bool)
        leaf_tree.append(t[leaf])
        leaf_upper.append(upper[leaf])
        leaf_h.append(depth + short[size[leaf]])
        go = ~leaf
        t, lo, hi, upper = t[go], lo[go], hi[go], upper[go]
        if not len(t):
            break
        cut = rng.uniform(values[first[go]], values[last[go]])
        mid = np.searchsorted(line, n * t + rows[np.searchsorted(values, cut, side="right")]) - psi * t
        cuts.append(cut)
        t = np.concatenate([t, t])
        lo, hi = np.concatenate([lo, mid]), np.concatenate([mid, hi])
        upper = np.concatenate([cut, upper])
        depth += 1
    cuts = np.concatenate(cuts) if cuts else np.array([], dtype=float)
    lt, lu, lh = np.concatenate(leaf_tree), np.concatenate(leaf_upper), np.concatenate(leaf_h)
    order = np.lexsort((lu, lt))
    return cuts, lu[order], lh[order]


def _scores(paths: np.ndarray, psi: int) -> np.ndarray:
    return -np.power(2.0, -paths / (_paths_below(psi)[psi] if psi > 1 else 1.0))


def _depth_limit(psi: int) -> int:
    return int(np.ceil(np.log2(max(psi, 2))))


def fit_numeric(values: np.ndarray, ends: np.ndarray, n: int, n_trees: int, max_samples: int,
                seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Fit a forest to ``n`` rows; return its cuts and the score of each interval between them.

    ``values`` ascend, and ``ends`` has the number of rows up to each value.
    Values that no tree samples can be left out.
    """
    ranks = sampled_ranks(n, n_trees, max_samples, seed)
    psi = ranks.shape[1]
    cuts, bounds, lengths = _grow_numeric_forest(np.random.default_rng([seed, 1]), values, ends, n, ranks, _depth_limit(psi))
    cuts = np.unique(cuts)
    # A tree's leaves end at cuts, the last one after all of them, so each covers a run of the intervals between the cuts.
    ends = np.searchsorted(cuts, bounds)
    covered = np.diff(ends, prepend=0)
    covered[np.nonzero(ends[:-1] == len(cuts))[0] + 1] += len(cuts) + 1
    covered[0] += 1
    paths = np.repeat(lengths, covered).reshape(n_trees, len(cuts) + 1)
    return cuts, _scores(np.mean(paths, axis=0), psi)


def _grow_together(values: np.ndarray, counts: np.ndarray, sizes: np.ndarray, n_trees: int, seeds: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Grow the trees of many groups level by level, as ``_grow_numeric_forest`` does when every tree has all rows.

    A group has a line for each tree with a place for each value. Returns the
    cut below each value (minus infinity below the first, NaN where there is
    none) and the path length of the leaf that begins there.
    """
    starts, rows = np.cumsum(sizes) - sizes, np.append(0, np.cumsum(counts))
    n = rows[starts + sizes] - rows[starts]
    limits, short = np.array([_depth_limit(int(x)) for x in n]), _paths_below(int(n.max()))
    # A tree has fewer cuts than values, so this is as much chance as a group can need.
    needed = n_trees * (sizes - 1)
    chance = np.concatenate([np.random.default_rng([seed, 1]).random(k) for seed, k in zip(seeds, needed)])
    drawn = np.cumsum(needed) - needed
    cuts, paths = np.full(n_trees * len(values), np.nan), np.zeros(n_trees * len(values))
    group = np.repeat(np.arange(len(sizes)), n_trees)
    # ``line`` plus a value's position is the value's place in its tree's line.
    line = (n_trees * starts - starts)[group] + np.tile(np.arange(n_trees), len(sizes)) * sizes[group]
    lo, hi = starts[group], (starts + sizes)[group]
    cuts[line + lo] = -np.inf
    depth = 0
    while len(lo):
        size = rows[hi] - rows[lo]
        leaf = (hi - lo <= 1) | (depth >= limits[group])
        paths[(line + lo)[leaf]] = depth + short[size[leaf]]
        group, line, lo, hi = (x[~leaf] for x in (group, line, lo, hi))
        nodes = np.bincount(group, minlength=len(sizes))
        before = np.cumsum(nodes) - nodes
        place = np.arange(len(lo)) - before[group]
        low = values[lo]
        cut = low + (values[hi - 1] - low) * chance[drawn[group] + place]
        drawn += nodes
        # The first value above the cut; the last one always is.
        mid, end = lo + 1, hi - 1
        while (open_ := mid < end).any():
            half = (mid + end) >> 1
            below = values[half] <= cut
            mid, end = np.where(open_ & below, half + 1, mid), np.where(open_ & ~below, half, end)
        cuts[line + mid] = cut
        # A group's left parts come before its right ones.
        left = 2 * before[group] + place
        right = left + nodes[group]
        group, line = np.repeat(np.arange(len(sizes)), 2 * nodes), _placed(left, line, right, line)
        lo, hi = _placed(left, lo, right, mid), _placed(left, mid, right, hi)
        depth += 1
    return cuts, paths


def _placed(left: np.ndarray, first: np.ndarray, right: np.ndarray, second: np.ndarray) -> np.ndarray:
    both = np.empty(2 * len(left), first.dtype)
    both[left], both[right] = first, second
    return both


def fit_numbers(values: np.ndarray, counts: np.ndarray, sizes: np.ndarray, n_trees: int, seeds: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``fit_numeric`` for many groups that lie one after the other and have no more rows than a tree samples."""
    ends = np.cumsum(sizes)
    blocks = (ends - 1) // _TOGETHER
    for block in np.unique(blocks):
        some = np.nonzero(blocks == block)[0]
        own = slice(ends[some[0]] - sizes[some[0]], ends[some[-1]])
        all_cuts, all_paths = _grow_together(values[own], counts[own], sizes[some], n_trees, [seeds[i] for i in some])
        at, row = 0, own.start
        for size in sizes[some].tolist():
            n, row = int(counts[row:row + size].sum()), row + size
            cuts, paths = all_cuts[at:at + n_trees * size], all_paths[at:at + n_trees * size]
            at += n_trees * size
            leaves = ~np.isnan(cuts)
            begins = cuts[leaves]
            order = np.argsort(begins)
            ascending = begins[order]
            new = ascending[1:] != ascending[:-1]
            # All trees' first leaves begin at interval 0, the others above their cuts.
            interval = np.empty(len(begins), int)
            interval[order] = np.append(0, np.cumsum(new))
            last = int(interval[order[-1]]) + 1
            covered = np.append(interval[1:], 0) - interval
            covered[covered <= 0] += last
            lengths = np.repeat(paths[leaves], covered).reshape(n_trees, last)
            yield ascending[1:][new], _scores(lengths.sum(axis=0) / n_trees, n)


def _categorical_paths(rng, samples: np.ndarray, limit: int) -> np.ndarray:
    """Path length of every category (index 0 = NULL/unseen) in every tree.

    ``samples`` is (trees, categories): sample counts per category. A node
    splits on a uniformly chosen category that is present in it but not alone.
    That category goes right and is alone there, so each tree has at most one
    node per level that splits further: the one with the categories still left.
    """
    left, size, depth = samples.astype(np.int64), samples.sum(axis=1), np.zeros(len(samples), int)
    short, paths, trees = _paths_below(int(size[0])), np.full(samples.shape, np.nan), np.arange(len(samples))
    for level in range(1, limit + 1):
        rows = left[trees]
        splittable = (rows > 0) & (rows < size[trees, None])
        splittable[:, 0] = False
        go = splittable.any(axis=1)
        trees, splittable = trees[go], splittable[go]
        if not len(trees):
            break
        chosen = np.argmax(np.where(splittable, rng.random(splittable.shape), -1.0), axis=1)
        taken = left[trees, chosen]
        paths[trees, chosen] = level + short[taken]
        left[trees, chosen] = 0
        size[trees] -= taken
        depth[trees] = level
    return np.where(np.isnan(paths), (depth + short[size])[:, None], paths)


def fit_categorical(columns: np.ndarray, ends: np.ndarray, n: int, n_trees: int, max_samples: int,
                    seed: int) -> np.ndarray:
    """Fit a forest to ``n`` rows of one-hot categories; return the score of each column.

    ``columns`` has each category's column from 1 up, and 0 for NULL; ``ends``
    the number of rows up to it. Column 0 also holds the score of unseen
    categories, which those that no tree samples share.
    """
    lines = n_trees if n > max_samples else 1  # one line stands for all trees if each has all rows
    drawn = np.searchsorted(ends, sampled_ranks(n, lines, max_samples, seed), side="right")
    sampled = np.sort(columns[drawn], axis=1)
    psi = sampled.shape[1]
    # Each tree numbers its own categories, so its tables stay as narrow as its sample.
    first = sampled > 0
    first[:, 1:] &= sampled[:, 1:] > sampled[:, :-1]
    own = np.cumsum(first, axis=1)
    width = int(own.max()) + 1
    counts = np.bincount((own + width * np.arange(lines)[:, None]).ravel(), minlength=lines * width).reshape(lines, width)
    paths = _categorical_paths(np.random.default_rng([seed, 1]), counts.repeat(n_trees // lines, axis=0), _depth_limit(psi))
    sampled, first, own = (x.repeat(n_trees // lines, axis=0) for x in (sampled, first, own))
    more = np.take_along_axis(paths, own, axis=1) - paths[:, :1]
    total = paths[:, 0].sum() + np.bincount(sampled[first], more[first], int(columns.max()) + 1)
    return _scores(total / n_trees, psi)
