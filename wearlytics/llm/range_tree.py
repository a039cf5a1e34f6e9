"""A multiway tree over vectors that finds the best scores inside a window.

A node deals its vectors to the nearest of some split points.  Each split point
remembers how near and how far the vectors of every subtree are from it.  For a
query, the scores wanted lie in a ring of distances around it; a subtree whose
range from any split point does not meet that ring is left out.  Leaves are
compared exactly.

Scores are inner products of integer vectors, so they are exact in floating
point up to 2**53.  Larger values are computed as Python integers, in one leaf.
"""

from __future__ import annotations

import numpy as np

LEAF = 1024
SPLIT_POINTS = 12
EXACT = 2.0 ** 53
LONG = np.iinfo(np.int64)


class RangeTree:
    """Vectors with an id and a label."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels = ids, labels
        self.norms = (vectors.astype(np.float64) ** 2).sum(axis=1)
        self.exact = self.norms.max(initial=0) < EXACT
        self.vectors = vectors.astype(np.float64 if self.exact else object)
        self.root = self._node(np.arange(len(ids)))

    def _distances(self, vectors: np.ndarray, norms: np.ndarray, points: np.ndarray) -> np.ndarray:
        products = (vectors @ self.vectors[points].T).astype(np.float64)
        return np.sqrt(np.maximum(norms[:, None] + self.norms[points] - 2 * products, 0))

    def _node(self, rows: np.ndarray) -> tuple:
        if len(rows) <= LEAF or not self.exact:
            return rows, None
        points = rows[::max(1, len(rows) // SPLIT_POINTS)][:SPLIT_POINTS]
        far = self._distances(self.vectors[rows], self.norms[rows], points)
        nearest = far.argmin(axis=1)
        parts = [np.flatnonzero(nearest == i) for i in range(len(points))]
        parts = [p for p in parts if len(p)]
        if len(parts) == 1:  # equal vectors, which no split can part
            return rows, None
        children = [(far[p].min(axis=0), far[p].max(axis=0), self.norms[rows[p]].min(), self.norms[rows[p]].max(), self._node(rows[p])) for p in parts]
        return points, children

    def best(self, vectors: np.ndarray, labels: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray, k: int,
             same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, id, score) of each query's ``k`` highest scores from ``low`` to ``high``.

        Only vectors with the query's label count, or only those with another
        one.  Equal scores go by the smaller id; a query's own id never counts.
        """
        search = _Search(self, vectors, labels, ids, low, high, k, same_label)
        search.visit(self.root, np.arange(len(vectors)))
        return search.query, search.found, search.score


class _Search:
    """One batch of queries on its way through a tree, with the best found so far."""

    def __init__(self, tree: RangeTree, vectors, labels, ids, low, high, k, same_label):
        self.tree, self.labels, self.ids, self.k, self.same_label = tree, labels, ids, k, same_label
        self.norms = (vectors.astype(np.float64) ** 2).sum(axis=1)
        exact = tree.exact and self.norms.max(initial=0) < EXACT
        self.vectors = vectors.astype(np.float64 if exact else object)
        self.low, self.high = low.astype(np.float64), high.astype(np.float64)  # ``low`` rises to the k-th best score
        self.query, self.found, self.score = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def visit(self, node: tuple, queries: np.ndarray) -> None:
        rows, children = node
        if children is None:
            self._compare(rows, queries)
            return
        far = self.tree._distances(self.vectors[queries], self.norms[queries], rows)
        for nearest, farthest, least, most, child in sorted(children, key=lambda c: float((far - c[1]).max(axis=1).mean())):
            closest = np.maximum(np.maximum(far - farthest, nearest - far).max(axis=1), 0)
            norms = self.norms[queries]
            slack = 0.5 + 1e-9 * (norms + most)
            highest = (norms + most - closest ** 2) / 2 + slack
            lowest = (norms + least - (far + farthest).min(axis=1) ** 2) / 2 - slack
            meets = (highest >= self.low[queries]) & (lowest <= self.high[queries])
            if meets.any():
                self.visit(child, queries[meets])

    def _compare(self, rows: np.ndarray, queries: np.ndarray) -> None:
        tree = self.tree
        vectors = tree.vectors[rows] if self.vectors.dtype == tree.vectors.dtype else tree.vectors[rows].astype(np.int64)
        scores = self.vectors[queries] @ vectors.T
        if scores.dtype == object:
            scores = np.clip(scores, LONG.min, LONG.max).astype(np.int64)
        wanted = (scores >= self.low[queries, None]) & (scores <= self.high[queries, None])
        q, r = np.nonzero(wanted)
        usable = ((self.labels[queries[q]] == tree.labels[rows[r]]) == self.same_label) & (self.ids[queries[q]] != tree.ids[rows[r]])
        q, r = q[usable], r[usable]
        if not len(q):
            return
        query = np.concatenate([self.query, queries[q]])
        found = np.concatenate([self.found, tree.ids[rows[r]]])
        score = np.concatenate([self.score, scores[q, r].astype(np.int64)])
        order = np.lexsort((found, -score, query))
        query, found, score = query[order], found[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        full = place == self.k - 1
        self.low[query[full]] = np.maximum(self.low[query[full]], score[full])
        kept = place < self.k
        self.query, self.found, self.score = query[kept], found[kept], score[kept]
