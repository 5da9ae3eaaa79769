"""Exact maximum inner product search within a shard, using branch and bound on a ball tree (Ram and Gray, 2012)."""

import heapq
from itertools import count
from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
LEAF_SIZE = 256

_ROUNDING_TOLERANCE = 1e-9


class SearchHits(NamedTuple):
    """Vector ids and their scores, with either one row or one scalar per query."""

    ids: np.ndarray
    scores: np.ndarray


class Ball(NamedTuple):
    """A tree node with the sorted row indices of its vectors, all within ``radius`` of ``centre``.

    Leaf nodes have no children.
    """

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: tuple["Ball", ...]


class BallTree:
    """A ball tree over integer vectors with unique ids, supporting batched queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._points = self._vectors.astype(np.float64)
        self._root = self._ball(np.arange(len(ids)))
        self.scored_pairs = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, thresholds: SearchHits, k: int
    ) -> SearchHits:
        """Return the top ``k`` vectors for each query, ordered by descending score with ties broken by smaller id.

        Excludes the query's own id and any vector that does not outrank the query's entry in ``thresholds``, which is
        its k-th best hit from other shards. Unfilled slots are padded with ``NO_SCORE``.

        Scores within a node are at most ``dot(q, centre) + |q| * radius``. Nodes are visited best-first by this upper
        bound, and pruned for any query whose current k-th hit they cannot outrank.
        """
        points = queries.astype(np.float64)
        norms = np.linalg.norm(points, axis=1)
        top_k = _TopKBuffer(
            thresholds.scores, np.searchsorted(self._ids, thresholds.ids), k
        )
        tiebreaker = count()
        heap = [
            (
                0.0,
                next(tiebreaker),
                self._root,
                np.arange(len(queries)),
                np.full(len(queries), np.inf),
            )
        ]
        while heap:
            *_, node, active, bounds = heapq.heappop(heap)
            active = active[
                top_k.is_beaten(active, bounds[:, None], node.rows[:1])[:, 0]
            ]
            if not len(active):
                continue
            for child in node.children:
                padded_radius = child.radius + _ROUNDING_TOLERANCE * (
                    child.radius + np.linalg.norm(child.centre)
                )
                bounds = np.floor(
                    points[active] @ child.centre + norms[active] * padded_radius
                )
                heapq.heappush(
                    heap, (-bounds.mean(), next(tiebreaker), child, active, bounds)
                )
            if not node.children:
                scores = self._scores(queries[active], norms[active].max(), node)
                scores[query_ids[active, None] == self._ids[node.rows]] = NO_SCORE
                top_k.enter(active, scores, node.rows)
        return SearchHits(self._ids.take(top_k.rows, mode="clip"), top_k.scores)

    def _ball(self, rows: np.ndarray) -> Ball:
        """Build a subtree recursively, splitting rows at the median along the axis between two distant pivots."""
        points = self._points[rows]
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        children = ()
        if len(rows) > LEAF_SIZE:
            pivot_a = points[distances.argmax()]
            pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
            sorted_rows = rows[np.argsort(points @ (pivot_a - pivot_b), kind="stable")]
            children = tuple(
                self._ball(np.sort(half)) for half in np.array_split(sorted_rows, 2)
            )
        return Ball(rows, centre, float(distances.max()), children)

    def _scores(
        self, queries: np.ndarray, max_query_norm: float, leaf: Ball
    ) -> np.ndarray:
        """Compute exact inner products, using the much faster float64 path when it represents every sum exactly."""
        self.scored_pairs += len(queries) * len(leaf.rows)
        if max_query_norm * (np.linalg.norm(leaf.centre) + leaf.radius) < 2**52:
            return (queries.astype(np.float64) @ self._points[leaf.rows].T).astype(
                np.int64
            )
        return queries @ self._vectors[leaf.rows].T


class _TopKBuffer:
    """The running top ``k`` rows and scores per query, plus the k-th hit that new candidates must outrank."""

    def __init__(self, kth_scores: np.ndarray, kth_rows: np.ndarray, k: int):
        self._kth_scores = kth_scores.copy()
        self._kth_rows = kth_rows
        self.scores = np.full((len(kth_rows), k), NO_SCORE)
        self.rows = np.zeros((len(kth_rows), k), np.int64)

    def is_beaten(
        self, query_indices: np.ndarray, scores: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the entries in a query-by-row score matrix that outrank their query's k-th hit."""
        kth_scores = self._kth_scores[query_indices, None]
        return (scores > kth_scores) | (
            (scores == kth_scores) & (rows < self._kth_rows[query_indices, None])
        )

    def enter(
        self, query_indices: np.ndarray, scores: np.ndarray, rows: np.ndarray
    ) -> None:
        """Merge a query-by-row score matrix into the top ``k``. ``query_indices`` must be in ascending order."""
        hit_rows, hit_cols = np.nonzero(self.is_beaten(query_indices, scores, rows))
        updated_queries = query_indices[np.unique(hit_rows)]
        k = self.scores.shape[1]
        all_queries = np.concatenate(
            [np.repeat(updated_queries, k), query_indices[hit_rows]]
        )
        all_scores = np.concatenate(
            [self.scores[updated_queries].ravel(), scores[hit_rows, hit_cols]]
        )
        all_rows = np.concatenate([self.rows[updated_queries].ravel(), rows[hit_cols]])
        order = np.lexsort([all_rows, ~all_scores, all_queries])
        top_indices = order[
            np.searchsorted(all_queries[order], updated_queries)[:, None] + np.arange(k)
        ]
        self.scores[updated_queries], self.rows[updated_queries] = (
            all_scores[top_indices],
            all_rows[top_indices],
        )
        filled = updated_queries[self.scores[updated_queries, -1] != NO_SCORE]
        self._kth_scores[filled], self._kth_rows[filled] = (
            self.scores[filled, -1],
            self.rows[filled, -1],
        )
