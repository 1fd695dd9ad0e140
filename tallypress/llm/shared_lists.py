"""Exact top-k inner product search for a block of anchors, using one sorted candidate list per anchor cluster.

The method is MAXIMUS (Abuzaid and others, "To index or not to index", 2019). Anchors are clustered by
direction. If a cluster's members lie within an angle ``w`` of its centroid and a candidate ``c`` at an angle
``t`` from it, no member ``a`` can score more than ``|a| |c| cos(max(t - w, 0))``. Candidates are sorted by
that upper bound once per cluster. The members scan the list together, with one matrix product per chunk, and
each stops early once the bound shows that no remaining candidate can enter its top k.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

ANCHORS_PER_CLUSTER = 32
CLUSTERING_ROUNDS = 4

# Initial and maximum chunk size. Chunks double in size, since few later candidates enter the top k.
FIRST_STRETCH, LONGEST_STRETCH = 64, 4096

# Absolute scores stay below this, so a band limit beyond it is effectively unbounded.
SCORE_LIMIT = 1 << 62

# Safety margin added to angles, far larger than their rounding error.
_ANGLE_TOLERANCE = 1e-6


class Points(NamedTuple):
    """Rows with unique ids, integer-encoded labels and integer vectors."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def take(self, indices: np.ndarray) -> "Points":
        """Return the rows at the given indices."""
        return Points(*(values[indices] for values in self))


class ScoreBands(NamedTuple):
    """Search queries: an anchor's row index and the inclusive score range, ``low`` to ``high``, to search."""

    anchors: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SearchResults(NamedTuple):
    """Search matches: a band's row index, with a candidate's id and score."""

    bands: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


_EMPTY_RESULTS = SearchResults(*np.empty((3, 0), np.int64))


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vectors and norms. Zero vectors are left unchanged."""
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(norms > 0, norms, 1)[:, None], norms


def _angles(directions: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions @ centroid, -1, 1))


def spherical_kmeans(directions: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the member indices and centroid of each spherical k-means cluster. Oversized clusters are split."""
    centroids = directions[::ANCHORS_PER_CLUSTER]
    for _ in range(CLUSTERING_ROUNDS):
        assignments = (directions @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, directions)
        centroids, _ = _directions(sums)
    for cluster_id in np.unique(assignments):
        members = np.flatnonzero(assignments == cluster_id)
        for part in np.array_split(
            members, -(-len(members) // (4 * ANCHORS_PER_CLUSTER))
        ):
            yield part, centroids[cluster_id]


def _top_k_per_band(
    results: list[SearchResults], count: int
) -> tuple[SearchResults, np.ndarray]:
    """Return the top ``count`` results per band, by descending score then ascending id, and their zero-based ranks."""
    bands, ids, scores = map(np.concatenate, zip(*results, strict=True))
    order = np.lexsort((ids, -scores, bands))
    ranks = np.arange(len(order)) - np.searchsorted(bands[order], bands[order])
    top_indices = order[ranks < count]
    return (
        SearchResults(bands[top_indices], ids[top_indices], scores[top_indices]),
        ranks[ranks < count],
    )


class CandidateIndex:
    """A searchable set of candidates. ``scored`` counts the inner products computed so far."""

    def __init__(self, candidates: Points, count: int, same_label: bool) -> None:
        self._candidates = candidates
        self._count = count
        self._same_label = same_label
        self.scored = 0
        self._directions, self._lengths = _directions(candidates.vectors)

    def best(self, anchors: Points, bands: ScoreBands) -> SearchResults:
        """Return each band's top candidates, with the anchor's label if ``same_label`` and any other label if not."""
        directions, norms = _directions(anchors.vectors)
        max_score = norms.max(initial=0) * self._lengths.max(initial=0)
        if max_score >= SCORE_LIMIT:
            raise OverflowError("The vectors are too long for scores of 64 bits")
        # Matrix products are many times faster in float64, and exact while every partial sum is below 2 ** 53.
        dtype = np.float64 if max_score < 2**52 else np.int64

        results = [_EMPTY_RESULTS]
        for members, centroid in spherical_kmeans(directions):
            max_angle = _angles(directions[members], centroid).max() + _ANGLE_TOLERANCE
            bounds = self._lengths * (
                np.cos(np.maximum(_angles(self._directions, centroid) - max_angle, 0))
                + _ANGLE_TOLERANCE
            )
            scan_order = np.argsort(-bounds)
            band_indices = np.flatnonzero(np.isin(bands.anchors, members))
            cluster_bands = ScoreBands(
                np.searchsorted(members, bands.anchors[band_indices]),
                bands.low[band_indices],
                bands.high[band_indices],
            )
            top_k = self._walk(
                anchors.take(members),
                cluster_bands,
                scan_order,
                bounds[scan_order],
                dtype,
            )
            results.append(top_k._replace(bands=band_indices[top_k.bands]))
        return SearchResults(*map(np.concatenate, zip(*results, strict=True)))

    def _walk(
        self,
        members: Points,
        bands: ScoreBands,
        scan_order: np.ndarray,
        bounds: np.ndarray,
        dtype: type,
    ) -> SearchResults:
        # To enter a band's top k, a candidate must exceed its threshold, or tie with an id no greater than the cutoff.
        thresholds = bands.low.copy()
        cutoff_ids = np.full(len(bands.low), np.iinfo(np.int64).max)
        norms = np.linalg.norm(members.vectors, axis=1)[bands.anchors]
        top_k = _EMPTY_RESULTS
        start = 0
        chunk_size = FIRST_STRETCH
        while start < len(scan_order) and len(
            active_bands := np.flatnonzero(norms * bounds[start] >= thresholds)
        ):
            anchor_indices, inverse = np.unique(
                bands.anchors[active_bands], return_inverse=True
            )
            anchors = members.take(anchor_indices)
            chunk = self._candidates.take(scan_order[start : start + chunk_size])
            scores = (
                anchors.vectors.astype(dtype) @ chunk.vectors.astype(dtype).T
            ).astype(np.int64)
            is_excluded = (
                (anchors.labels[:, None] == chunk.labels) != self._same_label
            ) | (anchors.ids[:, None] == chunk.ids)
            scores[is_excluded] = -SCORE_LIMIT - 1
            self.scored += scores.size

            scores = scores[inverse]
            row, column = np.nonzero(
                (scores >= thresholds[active_bands, None])
                & (scores <= bands.high[active_bands, None])
            )
            matches = SearchResults(
                active_bands[row], chunk.ids[column], scores[row, column]
            )
            qualifies = (matches.scores > thresholds[matches.bands]) | (
                matches.ids <= cutoff_ids[matches.bands]
            )
            top_k, ranks = _top_k_per_band(
                [top_k, SearchResults(*(values[qualifies] for values in matches))],
                self._count,
            )
            is_kth = ranks == self._count - 1
            thresholds[top_k.bands[is_kth]], cutoff_ids[top_k.bands[is_kth]] = (
                top_k.scores[is_kth],
                top_k.ids[is_kth],
            )
            start = start + chunk_size
            chunk_size = min(2 * chunk_size, LONGEST_STRETCH)
        return top_k
