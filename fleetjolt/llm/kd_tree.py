"""A KD-tree with tight bounding boxes and best-first search (Friedman, Bentley and Finkel, 1977)."""

import heapq
import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

Match = tuple[float, int]
"""A (negated score, vector id) pair, so that better matches sort first."""

NO_MATCH: Match = (math.inf, 0)


class Metric(NamedTuple):
    """A similarity function (higher is better) and a function that finds a bounding box's highest-scoring point.

    That point's score is the upper bound for the box. It is rounded in the same way as the scores inside the box, so
    floating-point error cannot put it below any of them.
    """

    score: Callable[[np.ndarray, np.ndarray], np.ndarray]
    best_point: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


METRICS = {
    "inner_product": Metric(
        lambda points, query: (points * query).sum(axis=1),
        lambda low, high, query: np.where(query > 0, high, low),
    ),
    "euclidean": Metric(
        lambda points, query: -((points - query) ** 2).sum(axis=1),
        lambda low, high, query: query.clip(low, high),
    ),
}


class KdTree(NamedTuple):
    """Array-backed KD-tree in which each node covers a contiguous slice of ``points`` and has a bounding box.

    A node is a tuple of (slice start, slice end, minimum id, left child index). The child index is 0 for a leaf, and
    the right child is stored immediately after the left.
    """

    ids: np.ndarray
    points: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    nodes: list[tuple[int, int, int, int]]

    @classmethod
    def of(cls, ids: np.ndarray, points: np.ndarray, leaf_rows: int) -> "KdTree":
        """Build a tree by splitting at the median of the widest dimension until no leaf exceeds ``leaf_rows`` points."""
        ids, points = ids.copy(), points.copy()
        spans = [(0, len(ids))]
        lows = []
        highs = []
        nodes = []
        for start, end in spans:
            lows.append(points[start:end].min(axis=0))
            highs.append(points[start:end].max(axis=0))
            is_leaf = end - start <= leaf_rows
            nodes.append(
                (start, end, int(ids[start:end].min()), 0 if is_leaf else len(spans))
            )
            if not is_leaf:
                split_dim = np.argmax(highs[-1] / 2 - lows[-1] / 2)
                order = start + np.lexsort(
                    (ids[start:end], points[start:end, split_dim])
                )
                ids[start:end], points[start:end] = ids[order], points[order]
                middle = (start + end) // 2
                spans += [(start, middle), (middle, end)]
        return cls(ids, points, np.array(lows), np.array(highs), nodes)

    def search(
        self,
        query: np.ndarray,
        k: int,
        metric: Metric,
        skip_id: int | None,
        kth_best: Match,
    ) -> list[Match]:
        """Return the top ``k`` matches that beat ``kth_best``, the k-th best match found outside this tree.

        Nodes are visited in order of their best possible match, stopping once none can improve on the k-th best.
        """
        top_k: list[Match] = []
        frontier = [((-math.inf, 0), 0)]
        while frontier and frontier[0][0] < kth_best:
            start, end, _, child = self.nodes[heapq.heappop(frontier)[1]]
            if child:
                best_points = metric.best_point(
                    self.lows[child : child + 2], self.highs[child : child + 2], query
                )
                for node, bound in enumerate(
                    metric.score(best_points, query).tolist(), child
                ):
                    heapq.heappush(frontier, ((-bound, self.nodes[node][2]), node))
                continue
            scores = metric.score(self.points[start:end], query)
            candidate_indices = (scores >= -kth_best[0]).nonzero()[0]
            if len(candidate_indices):
                matches = zip(
                    (-scores[candidate_indices]).tolist(),
                    self.ids[start + candidate_indices].tolist(),
                    strict=True,
                )
                top_k = sorted(
                    [
                        *top_k,
                        *(
                            match
                            for match in matches
                            if match < kth_best and match[1] != skip_id
                        ),
                    ]
                )[:k]
                kth_best = top_k[-1] if len(top_k) == k else kth_best
        return top_k
