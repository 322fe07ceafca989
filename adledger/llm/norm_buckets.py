"""Top-k inner product search between one block of queries and one block of item vectors.

Implements Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix
Product" (2015). Vectors are bucketed by norm, and buckets are searched in descending norm order.
A query's score threshold, divided by its norm and the bucket's maximum norm, gives the minimum
cosine similarity for that bucket. Above 1, the bucket is skipped. Near 1, a match must be almost
parallel to the query, which allows coordinate-based pruning. Otherwise only norm-based pruning
applies. Inner products are computed for the remaining candidates.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

BUCKET_ROWS = 512
_MIN_BUCKET_ROWS = 32
_MIN_NORM_RATIO = 0.9

# Above this cosine threshold, pruning on the query's largest coordinates is worth its cost.
COORDINATE_COSINE = 0.9
_FOCUS_COORDINATES = 3

# Bounds are relaxed by this tolerance so that rounding errors never prune a match or a tie.
TOLERANCE = 1e-9


class Vectors(NamedTuple):
    """A batch of integer or double vectors, one per row, with their ids and norms."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    def take(self, indices: np.ndarray) -> "Vectors":
        """Return the vectors at the given row indices."""
        return Vectors(self.ids[indices], self.values[indices], self.norms[indices])

    def directions(self) -> np.ndarray:
        """Return the vectors normalized to unit length. Zero vectors stay zero."""
        return self.values / np.where(self.norms > 0, self.norms, 1)[:, None]


def search(
    queries: Vectors, items: Vectors, thresholds: np.ndarray, k: int, exclude_self: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query ids, item ids and scores of each query's top ``k`` that meet its threshold."""
    thresholds = thresholds.copy()
    top_k = np.empty(0, np.int64), items.ids[:0], np.empty(0, items.values.dtype)
    for bucket in _iter_buckets(items):
        mask = candidates(queries, bucket, thresholds)
        if exclude_self:
            mask &= queries.ids[:, None] != bucket.ids
        query_idx = np.flatnonzero(mask.any(1))
        item_idx = np.flatnonzero(mask.any(0))
        scores = _inner_products(queries.take(query_idx), bucket.take(item_idx))
        matches = np.nonzero(
            mask[query_idx][:, item_idx] & (scores >= thresholds[query_idx, None])
        )
        bucket_results = (
            query_idx[matches[0]],
            bucket.ids[item_idx[matches[1]]],
            scores[matches],
        )

        rows, ids, scores = map(np.concatenate, zip(top_k, bucket_results, strict=True))
        order = np.lexsort((ids, -scores, rows))
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        top_idx = order[ranks < k]
        kth_idx = order[ranks == k - 1]
        top_k = rows[top_idx], ids[top_idx], scores[top_idx]
        thresholds[rows[kth_idx]] = scores[kth_idx]
    return queries.ids[top_k[0]], top_k[1], top_k[2]


def candidates(queries: Vectors, bucket: Vectors, thresholds: np.ndarray) -> np.ndarray:
    """Return a mask of the query-item pairs whose inner product may meet the query's threshold."""
    thresholds = thresholds - TOLERANCE * np.abs(thresholds)
    max_scores = queries.norms * bucket.norms.max()
    mask = np.zeros((len(thresholds), len(bucket.ids)), bool)
    feasible = max_scores >= thresholds
    mask[feasible] = (
        np.outer(queries.norms[feasible], bucket.norms) >= thresholds[feasible, None]
    )
    cone_idx = np.flatnonzero(feasible & (thresholds > COORDINATE_COSINE * max_scores))
    mask[cone_idx] &= _within_cone(
        queries.take(cone_idx), bucket, thresholds[cone_idx] / max_scores[cone_idx]
    )
    return mask


def _within_cone(
    queries: Vectors, bucket: Vectors, min_cosines: np.ndarray
) -> np.ndarray:
    """Return a mask of the query-item pairs that pass coordinate-based pruning.

    The angles that two vectors make with an axis differ by at most the angle between them.
    """
    directions = queries.directions()
    coordinates = bucket.directions().T
    max_angle = np.arccos(min_cosines)
    mask = np.ones((len(min_cosines), len(bucket.ids)), bool)
    for axes in np.argsort(-np.abs(directions))[:, :_FOCUS_COORDINATES].T:
        angle = np.arccos(directions[np.arange(len(axes)), axes].clip(-1, 1))
        lower = np.cos(np.minimum(angle + max_angle, np.pi)) - TOLERANCE
        upper = np.cos(np.maximum(angle - max_angle, 0)) + TOLERANCE
        mask &= (coordinates[axes] >= lower[:, None]) & (
            coordinates[axes] <= upper[:, None]
        )
    return mask


def _iter_buckets(items: Vectors) -> Iterator[Vectors]:
    order = np.argsort(-items.norms, kind="stable")
    while len(order):
        norms = items.norms[order[:BUCKET_ROWS]]
        size = max(
            np.count_nonzero(norms >= _MIN_NORM_RATIO * norms[0]), _MIN_BUCKET_ROWS
        )
        yield items.take(order[:size])
        order = order[size:]


def _inner_products(queries: Vectors, items: Vectors) -> np.ndarray:
    """Compute all query-item inner products, using doubles where possible.

    Doubles are fastest, and are exact for integer inputs as long as no sum exceeds 2**53.
    """
    dtype = items.values.dtype
    if (
        dtype == np.float64
        or queries.norms.max(initial=0) * items.norms.max(initial=0) < 2**52
    ):
        return (queries.values.astype(float) @ items.values.astype(float).T).astype(
            dtype
        )
    exact_products = queries.values.astype(object) @ items.values.astype(object).T
    return exact_products.clip(1 - 2**63, 2**63 - 1).astype(dtype)
