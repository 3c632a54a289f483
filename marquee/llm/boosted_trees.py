"""Gradient-boosted trees for a yes-or-no label, kept as flat arrays of nodes.

Features can be held monotonic: with +1 a score never falls as the feature grows, with -1 it never rises.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Trees:
    """All nodes of all trees; a leaf is its own left and right child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    start: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of a yes for each row; all trees step down together."""
        at = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            at = np.where(x[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return 1 / (1 + np.exp(-(self.start + self.value[at].sum(axis=1))))


def fit(x: np.ndarray, y: np.ndarray, monotonic: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
        least_rows: int = 20, penalty: float = 1.0) -> Trees:
    """Fit to rows x and labels y (0 or 1); without rows, or with one label only, every score is the same."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []
    roots: list[int] = []
    if len(y) and 0 < y.sum() < len(y):
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(cut, column) for cut, column in zip(cuts, x.T)], axis=1)
        margin = np.full(len(y), start)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-margin))
            roots.append(len(nodes))
            margin += _grow(nodes, binned, cuts, p - y, p * (1 - p), monotonic, depth, rate, least_rows, penalty)
    if not roots:
        roots, nodes = [0], [[0, 0.0, 0, 0, 0.0]]
    feature, threshold, left, right, value = map(np.array, zip(*nodes))
    return Trees(feature.astype(int), threshold, left.astype(int), right.astype(int), value, np.array(roots), depth, start)


def _grow(nodes, binned, cuts, gradient, hessian, monotonic, depth, rate, least_rows, penalty) -> np.ndarray:
    """Append one tree to the nodes; returns what it adds to each row's margin."""
    added = np.zeros(len(gradient))
    weight = lambda g, h: -g / (h + penalty)
    nodes.append([0, 0.0, len(nodes), len(nodes), 0.0])
    todo = [(len(nodes) - 1, np.arange(len(gradient)), 0, -np.inf, np.inf)]
    while todo:
        node, rows, level, low, high = todo.pop()
        g, h = gradient[rows], hessian[rows]
        own = float(np.clip(weight(g.sum(), h.sum()), low, high))
        best = (1e-6, None)
        for f, cut in enumerate(cuts if level < depth and len(rows) >= 2 * least_rows else ()):
            if not len(cut):
                continue
            bins = binned[rows, f]
            gl, hl, nl = (np.cumsum(np.bincount(bins, w, len(cut) + 1))[:-1] for w in (g, h, None))
            gr, hr = g.sum() - gl, h.sum() - hl
            wl, wr = np.clip(weight(gl, hl), low, high), np.clip(weight(gr, hr), low, high)
            gain = -(gl * wl + 0.5 * (hl + penalty) * wl**2) - (gr * wr + 0.5 * (hr + penalty) * wr**2) + (
                g.sum() * own + 0.5 * (h.sum() + penalty) * own**2)
            gain[(nl < least_rows) | (len(rows) - nl < least_rows) | ((wr - wl) * monotonic[f] < 0)] = 0
            k = int(np.argmax(gain))
            if gain[k] > best[0]:
                best = (gain[k], (f, k, wl[k], wr[k]))
        if best[1] is None:
            nodes[node][4] = own * rate
            added[rows] = own * rate
            continue
        f, k, wl, wr = best[1]
        left, right = len(nodes), len(nodes) + 1
        nodes.append([0, 0.0, left, left, 0.0])
        nodes.append([0, 0.0, right, right, 0.0])
        nodes[node] = [f, float(cuts[f][k]), left, right, 0.0]
        # what lies below a split on a monotonic feature stays on its side of the middle
        middle = (wl + wr) / 2
        bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}.get(
            int(monotonic[f]), ((low, high), (low, high)))
        goes_left = binned[rows, f] <= k
        todo.append((left, rows[goes_left], level + 1, *bounds[0]))
        todo.append((right, rows[~goes_left], level + 1, *bounds[1]))
    return added
