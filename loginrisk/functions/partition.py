"""The best split of sorted numbers into a few contiguous clusters, with quality and outliers.

Works on the distinct values of one group and their counts, with prefix sums in
extended precision: time grows with the distinct values, not with the rows.
"""

from __future__ import annotations

import numpy as np

TIE = 1e-9


class Segments:
    """Sums over runs of sorted distinct values."""

    def __init__(self, values: np.ndarray, counts: np.ndarray):
        weights = counts.astype(np.longdouble)
        self.centred = values.astype(np.longdouble) - np.average(values, weights=counts)
        self.rows, self.sums, self.squares = (
            np.concatenate([[0], np.cumsum(weights * self.centred**power)]) for power in (0, 1, 2))

    def cost(self, start, end):
        """Squared deviations of the values from ``start`` up to ``end`` from their mean."""
        total = self.sums[end] - self.sums[start]
        return np.maximum(self.squares[end] - self.squares[start] - total * total / (self.rows[end] - self.rows[start]), 0)


def _best_tails(seg: Segments, size: int, clusters: int) -> list[np.ndarray]:
    """For 1 to ``clusters`` clusters, the least cost of the values from each position on.

    The best next cut never moves down as the start moves up, so each start is
    searched between the cuts of its neighbours, from the middle outwards.
    """
    tails = [np.append(seg.cost(np.arange(size), size), 0)]
    for left in range(1, clusters):
        tail = np.full(size + 1, np.inf, np.longdouble)
        todo = [(0, size - left - 1, 1, size - left)]
        while todo:
            low, high, first, last = todo.pop()
            if low > high:
                continue
            start = (low + high) // 2
            cuts = np.arange(max(first, start + 1), last + 1)
            costs = seg.cost(start, cuts) + tails[-1][cuts]
            best = int(np.argmin(costs))
            tail[start] = costs[best]
            todo += [(low, start - 1, first, cuts[best]), (start + 1, high, cuts[best], last)]
        tails.append(tail)
    return tails


def cluster_edges(values: np.ndarray, counts: np.ndarray, clusters: int) -> list[int]:
    """Positions where clusters begin and end; of equally good splits, that with the fewest low rows."""
    seg, size = Segments(values, counts), len(values)
    tails = _best_tails(seg, size, clusters)
    limit, spent, edges = tails[-1][0] * (1 + TIE), np.longdouble(0), [0]
    for left in range(clusters - 1, 0, -1):
        cuts = np.arange(edges[-1] + 1, size - left + 1)
        costs = spent + seg.cost(edges[-1], cuts) + tails[left - 1][cuts]
        edges.append(int(cuts[np.argmax(costs <= max(limit, costs.min()))]))
        spent += seg.cost(edges[-2], edges[-1])
    return [*edges, size]


def cluster_figures(values: np.ndarray, counts: np.ndarray, clusters: int) -> dict[str, np.ndarray]:
    """Center, size and outliers of each cluster, and the mean silhouette of all rows."""
    edges = np.array(cluster_edges(values, counts, clusters))
    seg = Segments(values, counts)
    x, middle = seg.centred, np.average(values, weights=counts)
    own = np.repeat(np.arange(clusters), np.diff(edges))
    sizes = np.diff(seg.rows[edges])
    centers = np.diff(seg.sums[edges]) / sizes
    low, high, at = edges[own], edges[own + 1], np.arange(len(values))
    apart = (x * (seg.rows[at] - seg.rows[low]) - (seg.sums[at] - seg.sums[low])
             + (seg.sums[high] - seg.sums[at]) - x * (seg.rows[high] - seg.rows[at]))
    inside = apart / np.maximum(sizes[own] - 1, 1)
    # Clusters are contiguous, so the nearest other one is next to a value's own.
    below = np.where(own > 0, x - centers[own - 1], np.inf)
    above = np.where(own < clusters - 1, centers[np.minimum(own + 1, clusters - 1)] - x, np.inf)
    outside = np.minimum(below, above)
    quality = np.where(sizes[own] > 1, (outside - inside) / np.maximum(inside, outside), 0)

    edge = np.searchsorted((centers[1:] + centers[:-1]) / 2, x)
    distance = np.abs(x - centers[edge])
    order = np.argsort(distance)
    ranks = np.cumsum(counts[order])
    place = 0.95 * (ranks[-1] - 1)
    near, far = (distance[order[np.searchsorted(ranks, p, side="right")]] for p in (np.floor(place), np.ceil(place)))
    outlier = distance > near + (far - near) * (place - np.floor(place)) + 1e-9
    return {"center": (centers + middle).astype(float), "size": sizes.astype(np.int64),
            "outliers": np.bincount(own, counts * outlier, clusters).astype(np.int64),
            "silhouette": np.full(clusters, float(np.average(quality, weights=counts)))}
