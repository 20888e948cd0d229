"""One-class SVM on one feature of one user (Schoelkopf et al. 2001).

The dual problem min a'Ka / 2, 0 <= a_i <= 1, sum(a) = nu * n is solved
over the distinct points of the feature, where a point seen c times has the
bound c. Kernel rows are computed on demand, so memory stays linear in the
number of distinct points. Points are described by inner products, which
covers scaled numbers and scaled one-hot categories alike.

Every point takes part at every size. Numbers start from the solution over
pairs of neighbours, found in the same way, so that only the few points at the
edges of the normal ranges still have to change. Categories with the same
count are interchangeable and share one variable.
"""

from __future__ import annotations

from itertools import pairwise
from math import factorial

import numpy as np

_CACHED_NUMBERS = 1 << 23  # of kernel rows kept by one solver
_DIRECT_PAIRS = 1 << 15  # of values and support vectors; with more, summing by cells is faster
_BLOCK = 1 << 19  # kernel values of the groups that are solved in step
_FEW = 3  # groups that are faster solved one by one
_LARGE = 512  # points from which a group is solved alone, without keeping its whole kernel
_EPS = 1e-12
_TERMS = 20  # of the series for a cell of half a kernel width; the rest is below rounding


class Points:
    """Inner products of a feature's distinct points in the scaled input space.

    Numeric: z values. Categorical: per point u = p / s^2, v = (1 - 2p) / s^2
    (0 and 0 for NULL) and the constant S = sum over categories of p^2 / s^2;
    then <a, a> = S + v_a and <a, b> = S - u_a - u_b.
    """

    def __init__(self, z=None, u=None, v=None, s_const: float = 0.0):
        self.z = None if z is None else np.asarray(z, dtype=float)
        self.u = None if u is None else np.asarray(u, dtype=float)
        self.v = None if v is None else np.asarray(v, dtype=float)
        self.s = float(s_const)

    def __len__(self):
        return len(self.z) if self.z is not None else len(self.u)

    def dot_row(self, i: int) -> np.ndarray:
        if self.z is not None:
            return self.z * self.z[i]
        row = self.s - self.u - self.u[i]
        row[i] = self.s + self.v[i]
        return row

    def norms(self) -> np.ndarray:
        return self.z * self.z if self.z is not None else self.s + self.v


def _of_products(g, norms, norm, kernel: str, gamma: float, degree: int, coef0: float):
    if kernel == "linear":
        return g
    if kernel == "poly":
        return (gamma * g + coef0) ** degree
    if kernel == "sigmoid":
        return np.tanh(gamma * g + coef0)
    return np.exp(-gamma * np.maximum(norms + norm - 2.0 * g, 0.0))


def kernel_row(pts: Points, i: int, kernel: str, gamma: float, degree: int, coef0: float) -> np.ndarray:
    norms = pts.norms()
    return _of_products(pts.dot_row(i), norms, norms[i], kernel, gamma, degree, coef0)


def _apart(pts: Points, kernel: str, gamma: float, degree: int, coef0: float) -> np.ndarray:
    """Kernel of each category with another one of the same count."""
    norms = pts.norms()
    return _of_products(pts.s - 2.0 * pts.u, norms, norms, kernel, gamma, degree, coef0)


def _gaussian_sums(z: np.ndarray, alpha: np.ndarray, gamma: float) -> np.ndarray:
    """Sum of alpha_i exp(-gamma (z_i - z)^2) at every z, in time linear in the points.

    The weights of each short cell are summed as a Hermite series, which is
    evaluated where the kernel has not yet vanished.
    """
    order = np.argsort(z, kind="stable")
    x, a, out = z[order] * np.sqrt(gamma), alpha[order], np.zeros(len(z))
    used = np.nonzero(a)[0]
    cells = np.floor(2.0 * x[used])
    edges = np.concatenate([[0], np.nonzero(np.diff(cells))[0] + 1, [len(used)]])
    for start, end in zip(edges[:-1], edges[1:]):
        if start == end:
            continue
        own = used[start:end]
        middle = (cells[start] + 0.5) / 2.0
        powers = np.vander(x[own] - middle, _TERMS, increasing=True)
        series = a[own] @ powers / [float(factorial(k)) for k in range(_TERMS)]
        low, high = np.searchsorted(x, [middle - 7.0, middle + 7.0])
        near = x[low:high] - middle
        out[low:high] += np.exp(-near * near) * np.polynomial.hermite.hermval(near, series)
    sums = np.empty(len(z))
    sums[order] = out
    return sums


def kernel_sums(pts: Points, alpha: np.ndarray, kernel: str, gamma: float, degree: int = 3,
                coef0: float = 0.0) -> np.ndarray:
    """Sum of alpha_i K(x_i, x) at every point."""
    if pts.z is not None and kernel == "rbf" and gamma > 0:
        return _gaussian_sums(pts.z, alpha, gamma)
    out = np.zeros(len(pts))
    if pts.z is not None:
        for i in np.nonzero(alpha)[0]:
            out += alpha[i] * kernel_row(pts, int(i), kernel, gamma, degree, coef0)
        return out
    (u, v), kind = np.unique(np.stack([pts.u, pts.v]), axis=1, return_inverse=True)
    kind = kind.ravel()
    kinds = Points(u=u, v=v, s_const=pts.s)
    norms, apart = kinds.norms(), _apart(kinds, kernel, gamma, degree, coef0)
    same = _of_products(norms, norms, norms, kernel, gamma, degree, coef0)
    sums = np.zeros(len(u))
    for i, weight in enumerate(np.bincount(kind, alpha, len(u))):
        if weight:
            sums += weight * _of_products(pts.s - u - u[i], norms, norms[i], kernel, gamma, degree, coef0)
    return sums[kind] + alpha * (same - apart)[kind]


def kernel_sums_at(z: np.ndarray, vectors: np.ndarray, alpha: np.ndarray, kernel: str, gamma: float, degree: int = 3,
                   coef0: float = 0.0) -> np.ndarray:
    """Sum of alpha_i K(vector_i, z) at every number z; with the Gaussian kernel, in time linear in both."""
    if len(z) * len(vectors) > _DIRECT_PAIRS:
        weights = np.concatenate([alpha, np.zeros(len(z))])
        return kernel_sums(Points(z=np.concatenate([vectors, z])), weights, kernel, gamma, degree, coef0)[len(vectors):]
    if kernel == "rbf":
        return np.exp(-gamma * (z[:, None] - vectors) ** 2) @ alpha
    return _of_products(z[:, None] * vectors, vectors * vectors, (z * z)[:, None], kernel, gamma, degree, coef0) @ alpha


def _start(pts: Points, c: np.ndarray, nu: float, *kernel) -> np.ndarray:
    """Feasible weights to begin with: for numbers, those of the solution over pairs of neighbours."""
    if pts.z is None or len(pts) <= 64:
        before = np.cumsum(c) - c
        return np.clip(nu * c.sum() - before, 0.0, c)
    order = np.argsort(pts.z, kind="stable")
    firsts = np.arange(0, len(order), 2)
    weight = np.add.reduceat(c[order], firsts)
    middle = np.add.reduceat((c * pts.z)[order], firsts) / weight
    share = solve(Points(z=middle), weight, nu, *kernel)[0] / weight
    alpha = np.empty(len(order))
    alpha[order] = np.repeat(share, 2)[:len(order)] * c[order]
    return alpha


def solve(pts: Points, bounds: np.ndarray, nu: float, kernel: str, gamma: float, degree: int = 3,
          coef0: float = 0.0, tol: float = 1e-4):
    """Return (alpha per point, rho) by SMO with second-order pairs, solved until ``tol`` is met."""
    c = bounds.astype(float)
    if pts.z is not None:
        return _solve(pts, c, np.ones(len(pts)), nu, kernel, gamma, degree, coef0, tol)
    (u, v, each), kind, alike = np.unique(np.stack([pts.u, pts.v, c]), axis=1, return_inverse=True, return_counts=True)
    kind = kind.ravel()
    alpha, rho = _solve(Points(u=u, v=v, s_const=pts.s), each * alike, alike, nu, kernel, gamma, degree, coef0, tol)
    return (alpha / alike)[kind], rho


def _exchange(row, diag: np.ndarray, c: np.ndarray, alpha: np.ndarray, grad: np.ndarray, tol: float) -> None:
    """Exchange weight between pairs of points until ``tol`` is met; ``grad`` has the kernel sums and changes with ``alpha``."""
    # Added to the gradient, these rule out points that can take no more weight, or give none.
    full = np.where(alpha < c - _EPS, 0.0, np.inf)
    empty = np.where(alpha > _EPS, 0.0, -np.inf)
    while True:
        i = int((grad + full).argmin())
        if full[i]:
            break
        excess = np.maximum(grad - grad[i] + empty, 0.0)
        if not excess.max() >= tol:
            break
        ri, curvature = row(i)
        # Of the points that violate the order with i, the one whose exchange gains most.
        j = int((excess * excess / curvature).argmax())
        rj = row(j)[0]
        curv = max(diag[i] + diag[j] - 2.0 * ri[j], 1e-12)
        step = min((grad[j] - grad[i]) / curv, c[i] - alpha[i], alpha[j])
        alpha[i] += step
        alpha[j] -= step
        for k in (i, j):
            full[k] = 0.0 if alpha[k] < c[k] - _EPS else np.inf
            empty[k] = 0.0 if alpha[k] > _EPS else -np.inf
        grad += step * (ri - rj)


def _solve(pts: Points, c: np.ndarray, alike: np.ndarray, nu: float, kernel: str, gamma: float, degree: int,
           coef0: float, tol: float):
    """Solve over points that each stand for ``alike`` categories with equal weights."""
    m = len(pts)
    alpha = _start(pts, c, nu, kernel, gamma, degree, coef0, tol)
    norms = pts.norms()
    diag = _of_products(norms, norms, norms, kernel, gamma, degree, coef0)
    if pts.z is None:
        apart = _apart(pts, kernel, gamma, degree, coef0)
        diag = (diag + (alike - 1) * apart) / alike
    rows: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def row(i):
        """Kernel of every point with point i, and the curvature of an exchange of weight between them."""
        r = rows.get(i)
        if r is None:
            k = kernel_row(pts, i, kernel, gamma, degree, coef0)
            if alike[i] > 1:
                k = k.copy()
                k[i] = diag[i]
            r = k, np.maximum(k[i] + diag - 2.0 * k, 1e-12)
            if 2 * len(rows) * m < _CACHED_NUMBERS:
                rows[i] = r
        return r

    if pts.z is not None:
        grad = kernel_sums(pts, alpha, kernel, gamma, degree, coef0)
    else:
        grad = np.zeros(m)
        for i in np.nonzero(alpha)[0]:
            grad += alpha[i] * row(i)[0]
    _exchange(row, diag, c, alpha, grad, tol)
    free = (alpha > _EPS) & (alpha < c - _EPS)
    if free.any():
        rho = float(grad[free].mean())
    else:
        at_up = alpha >= c - _EPS
        lb = grad[at_up].max() if at_up.any() else -np.inf
        ub = grad[~at_up].min() if (~at_up).any() else np.inf
        rho = float((ub + lb) / 2.0) if np.isfinite(ub) and np.isfinite(lb) else float(grad.mean())
    return alpha, rho


def decision(pts: Points, alpha: np.ndarray, rho: float, kernel: str, gamma: float, degree: int = 3,
             coef0: float = 0.0) -> np.ndarray:
    """Decision value sum(a_i K(x_i, x)) - rho at every training point."""
    return kernel_sums(pts, alpha, kernel, gamma, degree, coef0) - rho


def _gaussian_sums_in_step(z: np.ndarray, alpha: np.ndarray, gamma: np.ndarray) -> np.ndarray:
    """``_gaussian_sums`` of many small groups, a line of ascending numbers each.

    The solver's choice between equally good points hangs on the last bits, so these sums are made in the same way.
    """
    x, sums = z * np.sqrt(gamma)[:, None], np.zeros(z.shape)
    group, point = np.nonzero(alpha)
    used, a = x[group, point], alpha[group, point]
    cells = np.floor(2.0 * used)
    new = np.append(True, (group[1:] != group[:-1]) | (cells[1:] != cells[:-1]))
    starts = np.nonzero(new)[0]
    group, middle = group[starts], (cells[starts] + 0.5) / 2.0
    powers = np.vander(used - middle[np.cumsum(new) - 1], _TERMS, increasing=True)
    series = np.array([a[i:j] @ powers[i:j] for i, j in pairwise([*starts.tolist(), len(a)])]) / [float(factorial(k)) for k in range(_TERMS)]
    near = x[group] - middle[:, None]
    parts = np.exp(-near * near) * np.polynomial.hermite.hermval(near, series.T[:, :, None], tensor=False)
    parts[np.abs(near) > 7.0] = 0.0
    turn = np.arange(len(group)) - np.searchsorted(group, group)
    for cell in range(turn.max() + 1):
        sums[group[turn == cell]] += parts[turn == cell]
    return sums


def _in_step(k: np.ndarray, c: np.ndarray, alpha: np.ndarray, grad: np.ndarray, tol: float) -> tuple[np.ndarray, np.ndarray]:
    """``_solve`` from given kernels, bounds, first weights and their kernel sums; return the last ones, a line per group.

    Lines are filled up with points of bound 0, which never take weight.
    """
    diag = np.einsum("gii->gi", k).copy()
    full, empty = np.where(alpha < c - _EPS, 0.0, np.inf), np.where(alpha > _EPS, 0.0, -np.inf)
    weights, sums, at, going = np.empty_like(alpha), np.empty_like(grad), np.arange(len(c)), np.ones(len(c), bool)
    while len(at) > _FEW:
        # Lines are left out when a quarter of them is done.
        k, c, alpha, diag, grad, full, empty, at = (x[going] for x in (k, c, alpha, diag, grad, full, empty, at))
        rows, first = k.reshape(-1, k.shape[2]), np.arange(len(at)) * k.shape[1]
        flat_c, flat_alpha, flat_diag, flat_grad, flat_full, flat_empty = (x.reshape(-1) for x in (c, alpha, diag, grad, full, empty))
        while True:
            i = first + (grad + full).argmin(axis=1)
            excess = grad - flat_grad[i][:, None]
            excess += empty
            np.maximum(excess, 0.0, out=excess)
            going = (flat_full[i] == 0) & (excess.max(axis=1) >= tol)
            if 4 * np.count_nonzero(going) <= 3 * len(at):
                break
            ri, di, ai, ci = rows[i], flat_diag[i], flat_alpha[i], flat_c[i]
            excess *= excess
            excess /= np.maximum(di[:, None] + diag - 2.0 * ri, 1e-12)
            j = first + excess.argmax(axis=1)
            rj, aj, cj = rows[j], flat_alpha[j], flat_c[j]
            curvature = np.maximum(di + flat_diag[j] - 2.0 * rj.reshape(-1)[i], 1e-12)
            step = np.minimum(np.minimum((flat_grad[j] - flat_grad[i]) / curvature, ci - ai), aj)
            step[~going] = 0.0
            for p, weight, bound in ((i, ai + step, ci), (j, aj - step, cj)):
                flat_alpha[p] = weight
                flat_full[p] = np.where(weight < bound - _EPS, 0.0, np.inf)
                flat_empty[p] = np.where(weight > _EPS, 0.0, -np.inf)
            ri -= rj
            ri *= step[:, None]
            grad += ri
        weights[at[~going]], sums[at[~going]] = alpha[~going], grad[~going]
        if not going.any():
            return weights, sums
        if np.count_nonzero(going) <= _FEW:
            k, c, alpha, diag, grad, at = (x[going] for x in (k, c, alpha, diag, grad, at))
    for line, place in enumerate(at):
        curvatures = np.maximum(diag[line][:, None] + diag[line] - 2.0 * k[line], 1e-12)
        _exchange(list(zip(k[line], curvatures)).__getitem__, diag[line], c[line], alpha[line], grad[line], tol)
        weights[place], sums[place] = alpha[line], grad[line]
    return weights, sums


def _offsets(alpha: np.ndarray, c: np.ndarray, sums: np.ndarray, real: np.ndarray) -> np.ndarray:
    """The offset rho of each line's solution."""
    free = real & (alpha > _EPS) & (alpha < c - _EPS)
    up, size = real & (alpha >= c - _EPS), real.sum(axis=1)
    low, high = np.where(up, sums, -np.inf).max(axis=1), np.where(real & ~up, sums, np.inf).min(axis=1)
    bounded = np.where(np.isfinite(low) & np.isfinite(high), (low + high) / 2.0, np.where(real, sums, 0.0).sum(axis=1) / size)
    return np.where(free.any(axis=1), np.where(free, sums, 0.0).sum(axis=1) / np.maximum(free.sum(axis=1), 1), bounded)


def _starts_of(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _solve_blocks(pts: Points, s_const: np.ndarray, c: np.ndarray, alike: np.ndarray, sizes: np.ndarray, gamma: np.ndarray,
                  nu: float, kernel: str, degree: int, coef0: float, tol: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Solve groups of points that lie one after the other: weights and kernel sums of all points, and rho of each group."""
    starts, total = _starts_of(sizes), np.add.reduceat(c, _starts_of(sizes))
    group = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(c)) - starts[group]
    running = np.cumsum(c) - c
    alpha = np.clip(nu * total[group] - (running - running[starts][group]), 0.0, c)
    sums, rho = np.empty(len(c)), np.empty(len(sizes))
    long = (sizes > 64) & (sizes <= _LARGE)
    if pts.z is not None and long.any():
        # As in ``_start``, from the solution over pairs of neighbours.
        of_long = long[group]
        pairs = np.nonzero((place % 2 == 0)[of_long])[0]
        weight = np.add.reduceat(c[of_long], pairs)
        middle = np.add.reduceat((c * pts.z)[of_long], pairs) / weight
        share = _solve_blocks(Points(z=middle), s_const[long], weight, np.ones(len(weight)), (sizes[long] + 1) // 2, gamma[long],
                              nu, kernel, degree, coef0, tol)[0] / weight
        alpha[of_long] = share[np.cumsum((place % 2 == 0)[of_long]) - 1] * c[of_long]
    order = np.argsort(-sizes, kind="stable")
    while len(order):
        width = int(sizes[order[0]])
        if width > _LARGE:
            g, order = order[0], order[1:]
            own = slice(starts[g], starts[g] + width)
            one = Points(z=pts.z[own]) if pts.z is not None else Points(u=pts.u[own], v=pts.v[own], s_const=s_const[g])
            alpha[own], rho[g] = _solve(one, c[own], alike[own], nu, kernel, gamma[g], degree, coef0, tol)
            if pts.z is not None:
                sums[own] = kernel_sums(one, alpha[own], kernel, gamma[g], degree, coef0)
            else:
                each = np.repeat(np.arange(width), alike[own])
                # One category of each kind stands for all of them.
                every = Points(u=one.u[each], v=one.v[each], s_const=one.s)
                sums[own] = kernel_sums(every, (alpha[own] / alike[own])[each], kernel, gamma[g], degree, coef0)[_starts_of(alike[own])]
            continue
        some = order[:max(1, _BLOCK // (width * width))]
        some = some[2 * sizes[some] >= width]
        order = order[len(some):]
        real = np.arange(width) < sizes[some][:, None]
        at = np.where(real, starts[some][:, None] + np.arange(width), starts[some][:, None])
        by_group = gamma[some][:, None, None]
        if pts.z is not None:
            z = pts.z[at]
            products, norms = z[:, :, None] * z[:, None, :], z * z
            k = _of_products(products, norms[:, None, :], norms[:, :, None], kernel, by_group, degree, coef0)
        else:
            s, u = s_const[some][:, None], pts.u[at]
            norms = s + pts.v[at]
            products = s[:, :, None] - u[:, :, None] - u[:, None, :]
            k = _of_products(products, norms[:, None, :], norms[:, :, None], kernel, by_group, degree, coef0)
            own = _of_products(norms, norms, norms, kernel, by_group[:, :, 0], degree, coef0)
            apart = _of_products(s - 2.0 * u, norms, norms, kernel, by_group[:, :, 0], degree, coef0)
            k[:, np.arange(width), np.arange(width)] = (own + (alike[at] - 1) * apart) / alike[at]
        bounds = np.where(real, c[at], 0.0)
        begun = np.where(real, alpha[at], 0.0)
        if pts.z is not None and kernel == "rbf":
            first = _gaussian_sums_in_step(z, begun, gamma[some])
        else:
            first = np.zeros(begun.shape)
            for place in range(width):
                first += begun[:, place, None] * k[:, place]
        found, added = _in_step(k, bounds, begun, first, tol)
        rho[some] = _offsets(found, bounds, added, real)
        alpha[at[real]], sums[at[real]] = found[real], added[real]
    return alpha, sums, rho


def solve_many(pts: Points, s_const: np.ndarray, bounds: np.ndarray, sizes: np.ndarray, gamma: np.ndarray, nu: float, kernel: str,
               degree: int = 3, coef0: float = 0.0, tol: float = 1e-4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Solve many groups, whose points lie one after the other, numbers in ascending order.

    ``sizes``, ``gamma`` and, for categories, ``s_const`` have one value per
    group. Returns the weight and the decision value of every point, and each group's rho.
    """
    c, group = bounds.astype(float), np.repeat(np.arange(len(sizes)), sizes)
    if pts.z is not None:
        alpha, sums, rho = _solve_blocks(pts, s_const, c, np.ones(len(c), int), sizes, gamma, nu, kernel, degree, coef0, tol)
        return alpha, sums - rho[group], rho
    order = np.lexsort((c, pts.v, pts.u, group))
    keys = np.stack([group, pts.u, pts.v, c])[:, order]
    first = np.append(True, np.any(keys[:, 1:] != keys[:, :-1], axis=0))
    kind = np.empty(len(c), int)
    kind[order] = np.cumsum(first) - 1
    one, alike = order[first], np.bincount(kind)
    alpha, sums, rho = _solve_blocks(Points(u=pts.u[one], v=pts.v[one]), s_const, c[one] * alike, alike,
                                     np.bincount(group[one], minlength=len(sizes)), gamma, nu, kernel, degree, coef0, tol)
    return (alpha / alike)[kind], sums[kind] - rho[group], rho
