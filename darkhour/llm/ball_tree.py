"""Maximum inner product search over sparse integer vectors using a ball tree (after Ram and Gray, KDD 2012).

For a ball with centre c and radius r, the inner product of any member with a query q is at most q.c + |q| r. The
vectors are sparse, so |q| is computed only over the dimensions that occur in the ball.

Rounding can't cause false negatives: centres are rounded to integers before the radius is computed, squares are
exact integers, and the only square root is rounded up. Floating point only affects how a node is split.
"""

from heapq import heappop, heappush
from itertools import count
from math import isqrt
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 48
_POWER_ITERATIONS = 2


class Vectors(NamedTuple):
    """Sparse vectors in a CSR-like layout: per-vector ids (``numbers``) and ``sizes``, plus concatenated components."""

    numbers: np.ndarray
    sizes: np.ndarray
    dimensions: np.ndarray
    values: np.ndarray

    def sums(self, per_component: np.ndarray) -> np.ndarray:
        """Sum the per-component values within each vector. All vectors must be non-empty."""
        return np.add.reduceat(per_component, self.sizes.cumsum() - self.sizes)

    def where(self, mask: np.ndarray) -> "Vectors":
        """Return the vectors selected by a boolean mask."""
        component_mask = mask.repeat(self.sizes)
        return Vectors(
            self.numbers[mask],
            self.sizes[mask],
            self.dimensions[component_mask],
            self.values[component_mask],
        )


class SearchResult(NamedTuple):
    """The top-k vector ids in rank order, their inner products, and the number of vectors scored."""

    numbers: np.ndarray
    products: np.ndarray
    n_scored: int


class BallTreeNode:
    """A node with a centroid and radius. Internal nodes have two ``children``; leaves store the vectors."""

    def __init__(self, vectors: Vectors, leaf_size: int = LEAF_SIZE):
        in_support = np.bincount(vectors.dimensions) > 0
        self.support = np.flatnonzero(in_support)
        local_dims = (in_support.cumsum() - 1)[vectors.dimensions]
        n_vectors = len(vectors.numbers)
        self.centre = np.rint(
            np.bincount(local_dims, vectors.values) / n_vectors
        ).astype(np.int64)
        sq_dists = (
            vectors.sums(
                vectors.values * (vectors.values - 2 * self.centre[local_dims])
            )
            + self.centre @ self.centre
        )
        self.squared_radius = int(sq_dists.max())
        if n_vectors > leaf_size:
            left_mask = _split(
                vectors._replace(dimensions=local_dims), self.centre, sq_dists.argmax()
            )
            self.children = [
                BallTreeNode(vectors.where(mask), leaf_size)
                for mask in (left_mask, ~left_mask)
            ]
        else:
            self.children, self.numbers = [], vectors.numbers
            self.table = np.zeros((len(self.support), n_vectors), np.int32)
            self.table[local_dims, np.arange(n_vectors).repeat(vectors.sizes)] = (
                vectors.values
            )

    def bound(
        self, dimensions: np.ndarray, weights: np.ndarray
    ) -> tuple[int, np.ndarray, np.ndarray]:
        """Return this node's inner product upper bound, and the query's indices and weights within the support."""
        indices = self.support.searchsorted(dimensions)
        in_support = self.support.take(indices, mode="clip") == dimensions
        indices = indices[in_support]
        weights = weights[in_support]
        squared_slack = int(weights @ weights) * self.squared_radius
        slack = isqrt(squared_slack - 1) + 1 if squared_slack else 0
        return int(weights @ self.centre[indices]) + slack, indices, weights

    def search(
        self, dimensions: np.ndarray, weights: np.ndarray, k: int, min_score: int = 1
    ) -> SearchResult:
        """Return the top k vectors with an inner product of at least ``min_score``, breaking ties by lowest id.

        Nodes are visited best-first. The search stops when every remaining upper bound is below the k-th score.
        """
        top_ids = top_scores = np.zeros(0, np.int64)
        frontier, tiebreaker, n_scored = [], count(), 0

        def push_node(
            node: BallTreeNode, dimensions: np.ndarray, weights: np.ndarray
        ) -> None:
            upper_bound, *local_query = node.bound(dimensions, weights)
            heappush(frontier, (-upper_bound, next(tiebreaker), node, *local_query))

        push_node(self, dimensions, weights)
        while frontier and -frontier[0][0] >= min_score:
            _, _, node, indices, weights = heappop(frontier)
            if node.children:
                for child in node.children:
                    push_node(child, node.support[indices], weights)
                continue
            scores = weights @ node.table[indices]
            n_scored += len(scores)
            if (mask := scores >= min_score).any():
                top_ids = np.append(top_ids, node.numbers[mask])
                top_scores = np.append(top_scores, scores[mask])
                order = np.lexsort((top_ids, -top_scores))[:k]
                top_ids = top_ids[order]
                top_scores = top_scores[order]
                if len(order) == k:
                    min_score = int(top_scores[-1])
        return SearchResult(top_ids, top_scores, n_scored)


def _split(vectors: Vectors, centre: np.ndarray, farthest_index: int) -> np.ndarray:
    """Return a mask splitting the vectors at the centre along the principal axis, with at least a quarter per side."""
    n_vectors = len(vectors.numbers)
    values = vectors.values.astype(float)
    projections = (np.arange(n_vectors) == farthest_index).astype(float)
    for _ in range(1 + _POWER_ITERATIONS):
        direction = (
            np.bincount(vectors.dimensions, values * projections.repeat(vectors.sizes))
            - projections.sum() * centre
        )
        direction /= np.abs(direction).max() or 1
        projections = (
            vectors.sums(values * direction[vectors.dimensions]) - centre @ direction
        )
    min_child_size = max(n_vectors // 4, 1)
    n_left = np.clip(
        np.count_nonzero(projections < 0), min_child_size, n_vectors - min_child_size
    )
    return projections.argsort(kind="stable").argsort() < n_left
