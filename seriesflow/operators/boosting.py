"""Gradient-boosted regression trees for per-series models.

Squared-error boosting with exact splits, between any two distinct values of a
feature: depth 6, learning rate 0.3, L2 penalty 1 on leaf weights, no subsampling,
a start value equal to the mean target, and a minimum hessian (row count)
of 1 per child.  A split is taken when it lowers the regularised loss.

Execution: one model per series.  ``groupBy(key).applyInPandas`` hands each
series' rows (daily bars, so bounded by the number of days) to a Python
worker, which fits with vectorised NumPy (one running sum per feature and
tree level).  Models are serialised into a compact binary column, so a model
table can be stored and joined back to rows for scoring.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

DEPTH = 6
LEARNING_RATE = 0.3
L2 = 1.0
N_TREES = 100
_NODES = 2 ** (DEPTH + 1) - 1


def _cuts(x: np.ndarray) -> np.ndarray:
    """Split thresholds for one feature: a row goes left when ``x < cut``."""
    return np.unique(x)[1:]


class Booster:
    """A fitted ensemble: per-tree arrays in heap order (children of i: 2i+1, 2i+2)."""

    def __init__(self, base: float, feature: np.ndarray, threshold: np.ndarray,
                 leaf: np.ndarray, value: np.ndarray):
        self.base = float(base)
        self.feature = feature        # (trees, nodes) int32, split feature
        self.threshold = threshold    # (trees, nodes) float64, go left when x < threshold
        self.leaf = leaf              # (trees, nodes) bool
        self.value = value            # (trees, nodes) float64, leaf output (already scaled)

    @property
    def trees(self) -> int:
        return self.feature.shape[0]

    def tree_outputs(self, X: np.ndarray) -> np.ndarray:
        """Per-row output of every tree, shape (trees, rows)."""
        X = np.asarray(X, dtype=float)
        out = np.empty((self.trees, len(X)))
        rows = np.arange(len(X))
        for t in range(self.trees):
            node = np.zeros(len(X), dtype=np.int64)
            for _ in range(DEPTH):
                f = self.feature[t, node]
                go_right = X[rows, np.maximum(f, 0)] >= self.threshold[t, node]
                nxt = 2 * node + 1 + go_right
                node = np.where(self.leaf[t, node], node, nxt)
            out[t] = self.value[t, node]
        return out

    def predict(self, X: np.ndarray) -> np.ndarray:
        return self.base + self.tree_outputs(X).sum(axis=0)

    def staged_predict(self, X: np.ndarray) -> np.ndarray:
        """Predictions after each round, shape (trees, rows)."""
        return self.base + np.cumsum(self.tree_outputs(X), axis=0)

    def to_bytes(self) -> bytes:
        t, n = self.feature.shape
        head = struct.pack("<4sIId", b"SFGB", t, n, self.base)
        body = b"".join(a.tobytes() for a in (
            self.feature.astype("<i4"), self.threshold.astype("<f8"),
            self.leaf.astype("u1"), self.value.astype("<f8")))
        return head + zlib.compress(body, 6)

    @classmethod
    def from_bytes(cls, blob: bytes) -> Booster:
        magic, t, n, base = struct.unpack_from("<4sIId", blob, 0)
        if magic != b"SFGB":
            raise ValueError("not a seriesflow booster")
        blob = zlib.decompress(blob[struct.calcsize("<4sIId"):])
        off = 0
        parts = []
        for dtype, width in (("<i4", 4), ("<f8", 8), ("u1", 1), ("<f8", 8)):
            size = t * n * width
            parts.append(np.frombuffer(blob, dtype=dtype, count=t * n, offset=off).reshape(t, n))
            off += size
        feature, threshold, leaf, value = parts
        return cls(base, feature.astype(np.int32), threshold.astype(float), leaf.astype(bool),
                   value.astype(float))


def fit(X: np.ndarray, y: np.ndarray, n_trees: int = N_TREES, depth: int = DEPTH,
        learning_rate: float = LEARNING_RATE, l2: float = L2) -> Booster:
    """Fit a squared-error booster on rows ``X`` (n, features) and targets ``y``."""
    X = np.asarray(X, dtype=float)
    y = np.asarray(y, dtype=float)
    n, m = X.shape
    base = float(np.mean(y)) if n else 0.0
    cuts = [_cuts(X[:, j]) for j in range(m)]
    bins = np.column_stack([np.searchsorted(cuts[j], X[:, j], side="right") for j in range(m)]) \
        if m else np.empty((n, 0), dtype=np.int64)
    by_value = np.argsort(bins, axis=0, kind="stable").T    # (features, rows)
    columns = np.arange(m)[:, None]

    nodes = 2 ** (depth + 1) - 1
    feature = np.full((n_trees, nodes), -1, dtype=np.int32)
    threshold = np.zeros((n_trees, nodes))
    leaf = np.ones((n_trees, nodes), dtype=bool)
    value = np.zeros((n_trees, nodes))
    pred = np.full(n, base)

    for t in range(n_trees):
        g = pred - y                      # gradient of 1/2 (pred - y)^2; hessian is 1
        node = np.zeros(n, dtype=np.int64)
        active = np.ones(n, dtype=bool)   # rows whose node may still split
        for level in range(depth):
            if not active.any() or not m:
                break
            first = 2 ** level - 1
            # Per feature, the active rows by node and then by value; nodes begin at the same places for all.
            rows = by_value[active[by_value]].reshape(m, -1)
            rows = np.take_along_axis(rows, np.argsort(node[rows], axis=1, kind="stable"), axis=1)
            local = node[rows[0]] - first
            sizes = np.bincount(local)
            ends = np.cumsum(sizes)
            sums = np.cumsum(g[rows], axis=1)
            starts = (ends - sizes)[local]
            before = np.where(starts > 0, sums[:, starts - 1], 0.0)
            total = sums[:, ends[local] - 1] - before
            gl, hl = sums - before, np.arange(1, len(local) + 1) - starts
            hr = sizes[local] - hl
            gain = gl * gl / (hl + l2) + (total - gl) ** 2 / (hr + l2) - total * total / (sizes[local] + l2)
            held = bins[rows, columns]
            cut_here = np.zeros(gain.shape, dtype=bool)
            cut_here[:, :-1] = held[:, 1:] != held[:, :-1]
            gain = np.where(cut_here & (hr > 0), gain, -np.inf)
            active = np.zeros(n, dtype=bool)
            for i in np.flatnonzero(sizes):
                span = slice(ends[i] - sizes[i], ends[i])
                f, place = divmod(int(np.argmax(gain[:, span])), int(sizes[i]))
                if gain[f, span][place] <= 1e-12:
                    continue
                cut = held[f, span][place]
                feature[t, first + i], threshold[t, first + i], leaf[t, first + i] = f, cuts[f][cut], False
                own = rows[0, span]
                node[own] = 2 * (first + i) + 1 + (bins[own, f] > cut)
                active[own] = True
        # leaf values for every node that ended as a leaf
        G = np.bincount(node, weights=g, minlength=nodes)
        H = np.bincount(node, minlength=nodes).astype(float)
        value[t] = np.where(H > 0, -G / (H + l2) * learning_rate, 0.0)
        pred = pred + value[t, node]
    return Booster(base, feature, threshold, leaf, value)
