"""A KD-tree over one shard of vectors, with batched best-first search."""

import math

import numpy as np

INNER_PRODUCT = "inner_product"
EUCLIDEAN = "euclidean"
# Bounds and scores are summed in different orders, so widen bounds by this relative tolerance.
_ROUNDING_TOLERANCE = 1e-12


class BestMatches:
    """Tracks the top ``k`` candidates per query, ordered by descending score, then ascending id.

    Unfilled slots have a score of negative infinity.
    """

    def __init__(self, queries: int, k: int) -> None:
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.zeros((queries, k), np.int64)

    @property
    def kth(self) -> np.ndarray:
        """The kth best score per query, which is the threshold for entering the top k."""
        return self.scores[:, -1]

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidate ``ids`` into the top k. ``scores`` has a row per index in ``queries``."""
        k = self.scores.shape[1]
        thresholds = self.kth[queries]
        if len(ids) > k and (unfilled := np.isneginf(thresholds)).any():
            thresholds[unfilled] = np.partition(scores[unfilled], -k, axis=1)[:, -k]
        rows, columns = np.nonzero(scores >= thresholds[:, None])
        changed = np.unique(queries[rows])
        all_queries = np.concatenate([np.repeat(changed, k), queries[rows]])
        all_scores = np.concatenate(
            [self.scores[changed].ravel(), scores[rows, columns]]
        )
        all_ids = np.concatenate([self.ids[changed].ravel(), ids[columns]])
        order = np.lexsort((all_ids, -all_scores, all_queries))
        top_indices = order[
            np.searchsorted(all_queries[order], changed)[:, None] + np.arange(k)
        ]
        self.scores[changed], self.ids[changed] = (
            all_scores[top_indices],
            all_ids[top_indices],
        )


class KDTree:
    """A balanced KD-tree with a tight bounding box per node. Node n has children 2n+1 and 2n+2."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int) -> None:
        """Split at the median of the widest dimension until no leaf exceeds ``leaf_rows``."""
        self.ids, self.points = ids.copy(), points.copy()
        self.first_leaf = 2 ** max(0, math.ceil(math.log2(len(ids) / leaf_rows))) - 1
        self.spans = [(0, len(ids))]
        self.low, self.high = np.empty((2, 2 * self.first_leaf + 1, points.shape[1]))
        for node in range(len(self.low)):
            start, stop = self.spans[node]
            node_points = self.points[start:stop]
            self.low[node], self.high[node] = node_points.min(axis=0), node_points.max(
                axis=0
            )
            if node < self.first_leaf:
                mid = len(node_points) // 2
                order = np.argpartition(
                    node_points[:, np.argmax(self.high[node] - self.low[node])], mid
                )
                self.points[start:stop] = node_points[order]
                self.ids[start:stop] = self.ids[start:stop][order]
                self.spans += [(start, start + mid), (start + mid, stop)]

    def search(
        self, ids: np.ndarray, queries: np.ndarray, matches: BestMatches, metric: str
    ) -> int:
        """Update ``matches`` with this tree's points and return the number of scores computed.

        Each query has a priority queue of nodes, ordered by the upper bound on their scores. Each
        iteration pops the top node for every active query. A query stops once that bound is below
        its kth score, which may come from previously searched trees. Self-matches are excluded
        by id.
        """
        queues = np.full((len(queries), len(self.low)), -np.inf)
        active = np.arange(len(queries))
        queues[:, 0] = self._bounds(queries, np.zeros_like(active), metric)
        num_scored = 0
        while len(active):
            nodes = queues[active].argmax(axis=1)
            bounds = queues[active, nodes]
            can_improve = (bounds >= matches.kth[active]) & (bounds > -np.inf)
            active = active[can_improve]
            nodes = nodes[can_improve]
            queues[active, nodes] = -np.inf
            is_internal = nodes < self.first_leaf
            internal_queries = active[is_internal]
            for children in (2 * nodes[is_internal] + 1, 2 * nodes[is_internal] + 2):
                queues[internal_queries, children] = self._bounds(
                    queries[internal_queries], children, metric
                )
            for leaf in np.unique(nodes[~is_internal]):
                leaf_queries = active[nodes == leaf]
                leaf_slice = slice(*self.spans[leaf])
                scores = _scores(queries[leaf_queries], self.points[leaf_slice], metric)
                scores[ids[leaf_queries, None] == self.ids[leaf_slice]] = -np.inf
                matches.offer(leaf_queries, scores, self.ids[leaf_slice])
                num_scored += scores.size
        return num_scored

    def _bounds(
        self, queries: np.ndarray, nodes: np.ndarray, metric: str
    ) -> np.ndarray:
        """Return an upper bound on each query's score within its node's bounding box."""
        low, high = self.low[nodes], self.high[nodes]
        if metric == INNER_PRODUCT:
            terms = np.maximum(queries * low, queries * high)
        else:
            terms = -((np.clip(queries, low, high) - queries) ** 2)
        return terms.sum(axis=1) + _ROUNDING_TOLERANCE * np.abs(terms).sum(axis=1)


def _scores(queries: np.ndarray, points: np.ndarray, metric: str) -> np.ndarray:
    if metric == INNER_PRODUCT:
        return queries @ points.T
    return -sum(np.subtract.outer(q, p) ** 2 for q, p in zip(queries.T, points.T))
