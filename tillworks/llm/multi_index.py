"""Inverted multi-index (Babenko and Lempitsky, CVPR 2012) over unit vectors.

Each vector is split into two subvectors with separate codebooks, and a pair of codewords identifies a cell. A vector
is assigned to its nearest cell and probes further cells in order of distance, as far as the target recall requires.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

_KMEANS_ITERATIONS = 12
_ROWS_PER_BATCH = 2048
_CALIBRATION_PAIRS = 4096

# Sample size for hub detection, and the minimum number of nearby sampled vectors required to form a hub.
_HUB_WITNESSES, _HUB_SUPPORT = 2048, 16
_ROUNDING_MARGIN = 1e-9


def normalize_vectors(vectors: np.ndarray, dimension: int) -> np.ndarray:
    """L2-normalize non-zero vectors of varying length, then zero-pad or truncate them to ``dimension``."""
    normalized = np.zeros((len(vectors), dimension))
    lengths = np.array([len(vector) for vector in vectors])
    for length in np.unique(lengths):
        matrix = rescale_rows(np.stack(vectors[lengths == length]))
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        normalized[lengths == length, :length] = matrix[:, :dimension]
    return normalized


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two to avoid overflow or underflow when squaring."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix.astype(np.float64), -exponents)


@dataclass(frozen=True)
class MultiIndex:
    """A two-codebook index that probes cells up to ``reach`` beyond a vector's nearest cell, in squared distance.

    ``hubs`` are the centroids of dense clusters. By the triangle inequality, all vectors within half the threshold
    angle of a hub match each other. Hubs are far enough apart that vectors assigned to different hubs never match.
    """

    threshold: float
    codebooks: tuple[np.ndarray, np.ndarray]
    hubs: np.ndarray
    reach: float = 0.0

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        codebook_size: int,
        threshold: float,
        recall: float,
        seed: int,
    ) -> "MultiIndex":
        """Train on shuffled unit vectors, calibrating ``reach`` to achieve ``recall`` for pairs at the threshold."""
        rng = np.random.default_rng(seed)
        hubs = _select_hubs(sample[:_HUB_WITNESSES], threshold)
        # Collapse each dense cluster to its hub so that it does not attract many codewords.
        train_vectors = np.vstack(
            [sample[_assign_hubs(sample, hubs, threshold) < 0], hubs]
        )
        first, second = (
            _kmeans(subvectors, codebook_size, rng)
            for subvectors in _split_subvectors(train_vectors)
        )
        index = cls(threshold, (first, second), hubs)
        return replace(
            index,
            reach=float(np.quantile(index._reaches_needed(train_vectors, rng), recall)),
        )

    @property
    def dimension(self) -> int:
        """Dimension of the vectors that the index accepts."""
        return self.hubs.shape[1]

    def hub_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of each vector's hub, or -1 if it has none."""
        return _assign_hubs(vectors, self.hubs, self.threshold)

    def visits(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return the cells to probe for each vector: those within ``reach``, nearest first.

        This is a vectorized multi-sequence algorithm. With both codebooks sorted by distance, the nearest unvisited
        cell in each grid row is a candidate, and each step selects the closest candidate.
        """
        row_dists, col_dists = self._distances(vectors)
        rows = np.argsort(row_dists, axis=1)
        columns = np.argsort(col_dists, axis=1)
        row_dists = np.sort(row_dists, axis=1)
        col_dists = np.pad(
            np.sort(col_dists, axis=1), ((0, 0), (0, 1)), constant_values=np.inf
        )
        max_dists = row_dists[:, 0] + col_dists[:, 0] + self.reach
        next_col = np.zeros(row_dists.shape, np.intp)
        active = np.arange(len(vectors))
        active_by_step = []
        cells = []
        while len(active):
            num_rows = len(cells) + 1
            candidate_dists = (
                row_dists[active, :num_rows]
                + col_dists[active[:, None], next_col[active, :num_rows]]
            )
            in_range = candidate_dists.min(axis=1) <= max_dists[active]
            active = active[in_range]
            row = candidate_dists.argmin(axis=1)[in_range]
            active_by_step.append(active)
            cells.append(
                rows[active, row] * columns.shape[1]
                + columns[active, next_col[active, row]]
            )
            next_col[active, row] += 1
        vec_idx = np.concatenate(active_by_step)
        return np.split(
            np.concatenate(cells)[np.argsort(vec_idx, kind="stable")],
            np.cumsum(np.bincount(vec_idx))[:-1],
        )

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [
            _distances(half, codebook)
            for half, codebook in zip(_split_subvectors(vectors), self.codebooks)
        ]

    def _reaches_needed(
        self, sample: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Return the minimum ``reach`` at which either vector of each synthetic pair probes the other's cell.

        Pairs are generated by rotating one sampled vector towards another by the threshold angle.
        """
        anchors, directions = (
            sample[rng.integers(len(sample), size=_CALIBRATION_PAIRS)] for _ in range(2)
        )
        directions += rng.normal(scale=1e-6, size=directions.shape)
        directions -= anchors * (directions * anchors).sum(axis=1, keepdims=True)
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        rotated = (
            self.threshold * anchors + math.sqrt(1 - self.threshold**2) * directions
        )

        pair_idx = np.arange(len(anchors))
        forward_reach = 0.0
        reverse_reach = 0.0
        for anchor_dists, rotated_dists in zip(
            self._distances(anchors), self._distances(rotated)
        ):
            forward_reach += anchor_dists[
                pair_idx, rotated_dists.argmin(axis=1)
            ] - anchor_dists.min(axis=1)
            reverse_reach += rotated_dists[
                pair_idx, anchor_dists.argmin(axis=1)
            ] - rotated_dists.min(axis=1)
        return np.minimum(forward_reach, reverse_reach)


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the codewords, omitting the point's squared norm as it does not affect ranking."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[
        rng.choice(len(points), min(num_clusters, len(points)), replace=False)
    ]
    batches = np.array_split(points, math.ceil(len(points) / _ROWS_PER_BATCH))
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.concatenate(
            [_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        counts = np.bincount(labels)
        sums = np.stack(
            [np.bincount(labels, coordinate) for coordinate in points.T], axis=1
        )
        centroids = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _half_angle_cosine(threshold: float) -> float:
    """Return the cosine of half the threshold angle, plus a rounding margin."""
    return math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN


def _select_hubs(sample: np.ndarray, threshold: float) -> np.ndarray:
    adjacency = sample @ sample.T >= _half_angle_cosine(threshold)
    support = adjacency.sum(axis=1)
    double_angle_cosine = 2 * threshold**2 - 1 - _ROUNDING_MARGIN
    hubs = sample[:0]
    for candidate in np.argsort(-support, kind="stable")[
        : np.count_nonzero(support >= _HUB_SUPPORT)
    ]:
        centroid = sample[adjacency[candidate]].mean(axis=0)
        centroid /= np.linalg.norm(centroid)
        if (hubs @ centroid < double_angle_cosine).all():
            hubs = np.vstack([hubs, centroid])
    return hubs


def _assign_hubs(vectors: np.ndarray, hubs: np.ndarray, threshold: float) -> np.ndarray:
    assignments = np.full(len(vectors), -1)
    vec_idx, hub_idx = np.nonzero(vectors @ hubs.T >= _half_angle_cosine(threshold))
    assignments[vec_idx] = hub_idx
    return assignments
