"""Exact top-k search for integer inner products within score windows.

Angles obey the triangle inequality. If a query lies at angle ``a`` from a reference direction and a
row at angle ``b``, the angle between the two is from ``|a - b|`` to ``a + b``. Each reference thus
bounds their cosine, and the norms turn that into bounds on the score. Nearby rows are bounded
together as one cell, and are scored only for the windows that overlap the cell's bounds.
"""

from dataclasses import dataclass

import numpy as np

# Margins that exceed the rounding error of a float32 angle and of a cosine, respectively.
ANGLE_TOLERANCE = 1e-4
COSINE_TOLERANCE = 1e-9
# Integer sums are exact in float64 while they stay below twice this limit.
FLOAT64_EXACT_LIMIT = 2.0**52

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max
WINDOWS_PER_MATMUL = 2048


def compute_reference_angles(references: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return each vector's angle to each reference direction; zero vectors get a right angle."""
    return np.arccos(np.clip(_normalise_vectors(vectors) @ references.T, -1, 1)).astype(
        np.float32
    )


def fit_reference_vectors(
    sample: np.ndarray, count: int, iterations: int = 8
) -> np.ndarray:
    """Fit at most ``count`` unit-length centroids to a sample using spherical k-means."""
    points = _normalise_vectors(sample[sample.any(axis=1)])
    if not len(points):
        return np.eye(1, sample.shape[1])
    centroids = [points[0]]
    similarity = points @ points[0]
    while len(centroids) < count and similarity.min() < 1 - COSINE_TOLERANCE:
        # Picking the median avoids both outliers and clusters that already have a centroid.
        centroids.append(points[np.argsort(similarity)[np.sum(similarity < 0.9) // 2]])
        similarity = np.maximum(similarity, points @ centroids[-1])
    centroids = np.array(centroids)
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (points @ centroids.T).argmax(axis=1), points)
        centroids = np.where(
            sums.any(axis=1, keepdims=True), _normalise_vectors(sums), centroids
        )
    return centroids


@dataclass(frozen=True)
class Points:
    """Labelled integer vectors, with their norms and their angles to the references."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    def __getitem__(self, rows: np.ndarray | slice) -> "Points":
        return Points(*(values[rows] for values in vars(self).values()))

    def scores(self, others: "Points") -> np.ndarray:
        """Compute exact inner products, using the much faster float64 when it is lossless."""
        dtype = (
            float
            if self.norms.max() * others.norms.max() < FLOAT64_EXACT_LIMIT
            else np.int64
        )
        return (self.vectors.astype(dtype) @ others.vectors.astype(dtype).T).astype(
            np.int64
        )

    def score_bounds(self, cell: "Points") -> tuple[np.ndarray, np.ndarray]:
        """For each point, whole numbers between which its scores with all of ``cell`` lie."""
        cell_min = cell.angles.min(axis=0)
        cell_max = cell.angles.max(axis=0)
        lower = np.maximum(cell_min - self.angles, self.angles - cell_max).max(axis=1)
        # The arc around the far side of the sphere may be shorter.
        upper = np.minimum(
            self.angles + cell_max, 2 * np.pi - self.angles - cell_min
        ).min(axis=1)
        widened = np.clip(
            [upper + ANGLE_TOLERANCE, lower - ANGLE_TOLERANCE], 0, np.pi
        ).astype(float)
        low, high = np.cos(widened) + [[-COSINE_TOLERANCE], [COSINE_TOLERANCE]]
        scales = np.outer([cell.norms.min(), cell.norms.max()], self.norms)
        return np.floor((low * scales).min(axis=0)), np.ceil(
            (high * scales).max(axis=0)
        )


@dataclass(frozen=True)
class ScoreWindows:
    """Inclusive score ranges (``lows`` to ``highs``); ``owners`` maps each to one of ``queries``.

    With ``same_label``, candidates are the rows with the query's label, excluding its own id.
    Otherwise they are the rows with any other label.
    """

    queries: Points
    owners: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    same_label: bool


class WindowTopKSearch:
    """Tracks the top ``count`` rows per window, ordered by descending score, then ascending id."""

    def __init__(self, windows: ScoreWindows, count: int):
        self.pairs_scored = 0
        self._windows = windows
        self._scores = np.full((len(windows.owners), count), LOWEST)
        self._ids = np.full((len(windows.owners), count), HIGHEST)

    def visit(self, cell: Points) -> None:
        """Update the top-k results with a cell of nearby rows."""
        windows = self._windows
        # Once a window is full, its k-th best score becomes the minimum for new candidates.
        min_scores = np.maximum(windows.lows, self._scores[:, -1])
        low, high = (
            bounds[windows.owners] for bounds in windows.queries.score_bounds(cell)
        )
        overlapping = (
            (min_scores <= high)
            & (low <= windows.highs)
            & (min_scores <= windows.highs)
        )
        active = np.flatnonzero(overlapping)
        for offset in range(0, len(active), WINDOWS_PER_MATMUL):
            batch = active[offset : offset + WINDOWS_PER_MATMUL]
            self._score(cell, batch, min_scores[batch])

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window index, id and score of every top-k row."""
        is_filled = self._scores > LOWEST
        return np.nonzero(is_filled)[0], self._ids[is_filled], self._scores[is_filled]

    def _score(self, cell: Points, active: np.ndarray, min_scores: np.ndarray) -> None:
        windows = self._windows
        query_indices, inverse = np.unique(windows.owners[active], return_inverse=True)
        queries = windows.queries[query_indices]
        scores = queries.scores(cell)
        self.pairs_scored += scores.size
        is_excluded = (queries.labels[:, None] == cell.labels) != windows.same_label
        if windows.same_label:
            is_excluded |= queries.ids[:, None] == cell.ids
        scores = np.where(is_excluded, LOWEST, scores)[inverse]
        hit, row = np.nonzero(
            (scores >= min_scores[:, None]) & (scores <= windows.highs[active, None])
        )
        self._keep(active[hit], cell.ids[row], scores[hit, row])

    def _keep(self, windows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        qualifies = (scores > self._scores[windows, -1]) | (
            ids < self._ids[windows, -1]
        )
        qualifies &= scores > LOWEST
        changed = np.unique(windows[qualifies])
        count = self._ids.shape[1]
        windows = np.concatenate([windows[qualifies], changed.repeat(count)])
        ids = np.concatenate([ids[qualifies], self._ids[changed].ravel()])
        scores = np.concatenate([scores[qualifies], self._scores[changed].ravel()])
        order = np.lexsort((ids, ~scores, windows))
        top_k = order[windows[order].searchsorted(changed)[:, None] + np.arange(count)]
        self._ids[changed], self._scores[changed] = ids[top_k], scores[top_k]


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
