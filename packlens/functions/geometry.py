"""Distance arithmetic on the blocks of points that a task holds."""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Tasks get this module with their closure, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def as_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty Arrow column of equally long arrays, as one row per point."""
    if isinstance(points, pa.ChunkedArray):
        points = points.combine_chunks()
    return points.flatten().to_numpy().reshape(len(points), -1)


def squared_distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The squared Euclidean distance from each of ``rows`` to each of ``columns``."""
    distances = (-2 * rows) @ columns.T
    distances += np.einsum("ij,ij->i", rows, rows)[:, None]
    distances += np.einsum("ij,ij->i", columns, columns)
    return np.maximum(distances, 0, out=distances)


def find_nearest_centroids(
    points: np.ndarray, centres: np.ndarray, tie_tolerance: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """The index of each point's nearest centre, the lowest among ties, and its squared distance."""
    distances = squared_distances(centres, points)
    nearest = (distances <= distances.min(axis=0) + tie_tolerance).argmax(axis=0)
    offsets = points - centres[nearest]
    return nearest, np.einsum("ij,ij->i", offsets, offsets)


def cluster_totals(
    points: np.ndarray,
    weights: np.ndarray,
    centres: np.ndarray,
    tie_tolerance: float = 0.0,
) -> np.ndarray:
    """A row per centre: its points' weight, weighted squared distances and weighted coordinates."""
    nearest, distances = find_nearest_centroids(points, centres, tie_tolerance)
    membership = np.zeros((len(centres), len(points)))
    membership[nearest, np.arange(len(points))] = weights
    return np.column_stack(
        [membership.sum(axis=1), membership @ distances, membership @ points]
    )


@dataclass(frozen=True)
class Cell:
    """A box of a k-d partition, halved along ``axis`` at ``cut`` unless it is a leaf."""

    number: int = 1
    axis: int = 0
    cut: float = 0.0
    halves: tuple["Cell", ...] = ()

    @classmethod
    def partition(cls, points: np.ndarray, leaf_size: int, number: int = 1) -> "Cell":
        """Halve space at the median of the widest axis until no leaf has over ``leaf_size``."""
        if len(points) <= leaf_size or number >= 1 << 62:
            return cls(number)
        axis = int(
            np.where(np.ptp(points, axis=0) > 0, points.var(axis=0), -1).argmax()
        )
        values = points[:, axis]
        median = np.median(values)
        below, above = values < median, values > median
        low = below if below.sum() > above.sum() else ~above
        if low.all():
            return cls(number)
        halves = (
            cls.partition(points[low], leaf_size, 2 * number),
            cls.partition(points[~low], leaf_size, 2 * number + 1),
        )
        return cls(number, axis, float(values[low].max()), halves)

    @classmethod
    def from_fields(cls, fields: Sequence) -> "Cell":
        """Rebuild a partition from what ``to_fields`` gave."""
        *own, halves = fields
        return cls(*own, tuple(map(cls.from_fields, halves)))

    def to_fields(self) -> list:
        """The partition as nested lists of numbers."""
        return [
            self.number,
            self.axis,
            self.cut,
            [half.to_fields() for half in self.halves],
        ]

    def homes(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf's number, with the indices of the points that lie in it."""
        pending = [(self, np.arange(len(points)))]
        while pending:
            cell, rows = pending.pop()
            if len(rows) and not cell.halves:
                yield cell.number, rows
            elif len(rows):
                high = points[rows, cell.axis] > cell.cut
                pending += zip(cell.halves, (rows[~high], rows[high]))

    def within(
        self, points: np.ndarray, reach: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf's number, with the points whose squared distance to it is below their reach."""
        pending = [(self, np.arange(len(points)), np.zeros_like(points))]
        while pending:
            cell, rows, gaps = pending.pop()
            near = gaps.sum(axis=1) < reach[rows]
            rows, gaps = rows[near], gaps[near]
            if len(rows) and not cell.halves:
                yield cell.number, rows
            elif len(rows):
                beyond = points[rows, cell.axis] - cell.cut
                for half, outside in zip(cell.halves, (beyond, -beyond)):
                    wider = gaps.copy()
                    wider[:, cell.axis] = np.where(
                        outside > 0, outside**2, gaps[:, cell.axis]
                    )
                    pending.append((half, rows, wider))


def find_nearest_neighbours(
    queries: np.ndarray,
    points: np.ndarray,
    k: int,
    reach: np.ndarray,
    leaf_size: int = 512,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query, its ``k`` nearest points at a squared distance below its reach.

    Returns the query index, point index and squared distance of every match.
    """
    partition = Cell.partition(points, leaf_size)
    members = dict(partition.homes(points))
    best = np.repeat(reach[:, None], k, axis=1)
    found = np.full(best.shape, -1)
    home = np.zeros(len(queries), dtype=np.int64)

    def search(leaf: int, rows: np.ndarray) -> None:
        inside = members.get(leaf, np.arange(0))
        distances = np.hstack(
            [best[rows], squared_distances(queries[rows], points[inside])]
        )
        indices = np.hstack(
            [found[rows], np.broadcast_to(inside, (len(rows), len(inside)))]
        )
        kept = np.argpartition(distances, k - 1, axis=1)[:, :k]
        best[rows] = np.take_along_axis(distances, kept, axis=1)
        found[rows] = np.take_along_axis(indices, kept, axis=1)

    for leaf, rows in partition.homes(queries):
        home[rows] = leaf
        search(leaf, rows)
    for leaf, rows in partition.within(queries, best.max(axis=1)):
        search(leaf, rows[home[rows] != leaf])
    query, slot = np.nonzero(found >= 0)
    point = found[query, slot]
    return query, point, ((queries[query] - points[point]) ** 2).sum(axis=1)
