"""Branch-and-bound maximum inner product search within one shard (Ram and Gray, 2012).

A query's score with any vector in a ball is at most its score with the centre, plus the radius
times the query's norm. A node is expanded only for the queries whose kth best score is at most that
upper bound. All queries traverse the tree together, so bounds and leaf scores are matrix products.
"""

import heapq
from itertools import count
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 256
SENTINEL_ROW = np.iinfo(np.int64).max

# Relative padding added to each radius, so that floating-point error never prunes a tie.
ROUNDING_TOLERANCE = 1e-9


class TopKResults:
    """The running top-k ``scores`` and ``rows`` of each query; ties go to the lower row index.

    Results are initialized with each query's minimum score and ``SENTINEL_ROW``. Rows in a query's
    half-open range in ``excluded_ranges`` are skipped, which prevents self-matches.
    """

    def __init__(
        self, min_scores: np.ndarray, k: int, excluded_ranges: np.ndarray
    ) -> None:
        self.scores = np.repeat(min_scores[:, None], k, axis=1)
        self.rows = np.full(self.scores.shape, SENTINEL_ROW)
        self.scored = 0
        self._own = excluded_ranges

    def offer(
        self, query_ids: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge a query-by-row matrix of candidate scores into the top-k results."""
        self.scored += scores.size
        kth_score = self.scores[query_ids, -1:]
        kth_row = self.rows[query_ids, -1:]
        query, row = np.nonzero(
            (scores > kth_score) | ((scores == kth_score) & (rows < kth_row))
        )
        score = scores[query, row]
        query = query_ids[query]
        row = rows[row]
        is_eligible = (row < self._own[0, query]) | (row >= self._own[1, query])

        updated_ids = np.unique(query[is_eligible])
        k = self.rows.shape[1]
        query = np.append(query[is_eligible], np.repeat(updated_ids, k))
        row = np.append(row[is_eligible], self.rows[updated_ids])
        score = np.append(score[is_eligible], self.scores[updated_ids])
        order = np.lexsort([row, -score, query])
        top_indices = order[
            np.searchsorted(query[order], updated_ids)[:, None] + np.arange(k)
        ]
        self.scores[updated_ids], self.rows[updated_ids] = (
            score[top_indices],
            row[top_indices],
        )


class BallNode(NamedTuple):
    """A tree node: its rows, their bounding sphere, and two children unless it is a leaf."""

    number: int
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple


class BallTree:
    """A ball tree over the vectors of one shard. Scoring uses the vectors' original dtype."""

    def __init__(self, vectors: np.ndarray, leaf_size: int = LEAF_SIZE) -> None:
        self._vectors = vectors
        self._leaf_size = leaf_size
        self._numbers = count()
        self._root = self._ball(np.arange(len(vectors)))

    def _ball(self, rows: np.ndarray) -> BallNode:
        """Build a subtree by splitting at the median along the axis between two distant points.

        A median split also divides identical vectors.
        """
        points = self._vectors[rows].astype(float)
        centre, children = points.mean(axis=0), ()
        distances = np.linalg.norm(points - centre, axis=1)
        if len(rows) > self._leaf_size:
            pivot_offsets = points - points[distances.argmax()]
            projections = (
                pivot_offsets
                @ pivot_offsets[np.linalg.norm(pivot_offsets, axis=1).argmax()]
            )
            children = tuple(
                map(
                    self._ball,
                    np.array_split(rows[projections.argsort(kind="stable")], 2),
                )
            )
        radius = distances.max() + ROUNDING_TOLERANCE * (
            distances.max() + np.linalg.norm(centre)
        )
        return BallNode(next(self._numbers), rows, centre, radius, children)

    def search(self, queries: np.ndarray, top_k: TopKResults) -> None:
        """Update ``top_k`` with every row that can still rank among a query's best results.

        Each query first descends greedily to one leaf, following the higher upper bound, to seed
        its kth score. Nodes are then expanded best-first, in order of their highest upper bound.
        """
        points = queries.astype(float)
        norms = np.linalg.norm(points, axis=1)
        first_leaf = np.empty(len(points), int)

        def compute_upper_bounds(node: BallNode, query_ids: np.ndarray) -> np.ndarray:
            return points[query_ids] @ node.centre + norms[query_ids] * node.radius

        def score_leaf(leaf: BallNode, query_ids: np.ndarray) -> None:
            top_k.offer(
                query_ids, leaf.rows, queries[query_ids] @ self._vectors[leaf.rows].T
            )

        def descend(node: BallNode, query_ids: np.ndarray) -> None:
            if not node.halves:
                first_leaf[query_ids] = node.number
                return score_leaf(node, query_ids)
            best_child = np.argmax(
                [compute_upper_bounds(child, query_ids) for child in node.halves],
                axis=0,
            )
            for child_index in np.unique(best_child):
                descend(node.halves[child_index], query_ids[best_child == child_index])

        all_query_ids = np.arange(len(queries))
        descend(self._root, all_query_ids)
        heap = [
            (
                0.0,
                self._root,
                all_query_ids,
                compute_upper_bounds(self._root, all_query_ids),
            )
        ]
        while heap:
            _, node, query_ids, upper_bounds = heapq.heappop(heap)
            query_ids = query_ids[upper_bounds >= top_k.scores[query_ids, -1]]
            if not len(query_ids):
                continue
            if not node.halves:
                score_leaf(node, query_ids[first_leaf[query_ids] != node.number])
            for child in node.halves:
                upper_bounds = compute_upper_bounds(child, query_ids)
                heapq.heappush(
                    heap, (-upper_bounds.max(), child, query_ids, upper_bounds)
                )
