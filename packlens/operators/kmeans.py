"""Euclidean k-means as an iterative aggregation that trains multiple models in each pass.

An elbow sweep needs 15 models and a stability check several dozen. Fitting them sequentially would
scan the points once per model and iteration. Here each task computes partial sums for all models
at once, and only those sums are shuffled. It also supports features the jobs need that MLlib's
estimator lacks: fixed initial centroids, a tie-breaking rule, and k = 1.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from packlens.config import SEED
from packlens.functions.geometry import (
    as_matrix,
    cluster_totals,
    find_nearest_centroids,
)
from packlens.operators.seeding import SeedingRun, extend_centres
from packlens.session import materialize

MAX_ITERATIONS = 1000
# A randomly initialised model converges when every centroid is within both tolerances of its
# cluster mean. The relative tolerance is a fraction of the RMS point-to-centroid distance.
TOLERANCE = 9e-4
RELATIVE_TOLERANCE = 0.01
# Differences below this are floating-point error caused by summation order.
ROUNDING_NOISE = 1e-13
# After this many iterations, only the trial with the lowest total cost continues.
TRIAL_PASSES = 5
# Step multiplier for a centroid that keeps its direction. Below 2, the cost still decreases.
RELAXATION_FACTOR = 1.9
POINTS_PER_TASK = 50_000

TOTALS_SCHEMA = StructType().add("slot", LongType()).add("total", DoubleType())

BlockMeasure = Callable[[np.ndarray, np.ndarray, Any], np.ndarray]


class ModelKey(NamedTuple):
    """Identifies a model by circle, number of clusters and restart index."""

    circle: str
    k: int
    restart: int = 0


@dataclass(frozen=True)
class Clustering:
    """Centroids, one per row, with each cluster's size and sum of squared distances."""

    centres: np.ndarray
    members: np.ndarray
    costs: np.ndarray

    def tolerance(self) -> float:
        """Return the convergence tolerance; 0 for a single centroid, which converges in one step."""
        if len(self.centres) == 1:
            return 0.0
        return min(
            TOLERANCE,
            RELATIVE_TOLERANCE * np.sqrt(self.costs.sum() / self.members.sum()),
        )

    def in_canonical_order(self) -> "Clustering":
        """Sort the clusters by ascending usage, so their order is independent of initialisation."""
        order = np.lexsort([*self.centres.T, self.centres.sum(axis=1)])
        return Clustering(self.centres[order], self.members[order], self.costs[order])


class PointSet:
    """The ``point`` arrays of each ``circle``, materialised once for reuse across iterations.

    Points are deduplicated and weighted by count, so a third of all rows at the origin becomes one row.
    """

    def __init__(self, rows: DataFrame) -> None:
        weighted = rows.groupBy("circle", "point").agg(
            F.count("*").cast("double").alias("weight")
        )
        distinct_points = materialize(weighted)
        self.sizes = dict(distinct_points.groupBy("circle").count().collect())
        self.points = distinct_points.coalesce(
            1 + sum(self.sizes.values()) // POINTS_PER_TASK
        )

    def fit_from(
        self,
        circle: str,
        initial_centroids: np.ndarray,
        tie_tolerance: float,
        max_iterations: int = MAX_ITERATIONS,
    ) -> Clustering:
        """Fit from the given centroids until assignments are stable; empty clusters do not move.

        Squared distances within ``tie_tolerance`` are ties, which go to the lowest cluster index.
        """
        model = ModelKey(circle, len(initial_centroids))
        aggregate_fn = partial(cluster_totals, tie_tolerance=tie_tolerance)
        return self._iterate(
            {model: initial_centroids}, max_iterations, aggregate_fn, exact=True
        )[model]

    def fit(
        self,
        models: Iterable[ModelKey],
        seed: int = SEED,
        tries: int = 4,
        max_iterations: int = MAX_ITERATIONS,
    ) -> dict[ModelKey, Clustering]:
        """Fit all models, each from the best of ``tries`` distance-weighted initialisations.

        No cluster is empty, and there are fewer than k only if there are fewer distinct points.
        Circles without points are skipped.
        """
        initial_centroids = self._best_starts(
            [m for m in models if m.circle in self.sizes], tries, seed
        )
        fitted: dict[ModelKey, Clustering] = {}
        while initial_centroids:
            fitted |= self._iterate(initial_centroids, max_iterations)
            # Reseed the centroids of empty clusters, which always lowers the cost.
            runs = {
                m: SeedingRun(m.circle, n)
                for n, m in enumerate(fitted)
                if 0 in fitted[m].members
            }
            non_empty = {
                m: fitted[m].centres[fitted[m].members > 0].tolist() for m in runs
            }
            reseeded = extend_centres(
                self.points, {runs[m]: (non_empty[m], m.k) for m in runs}, seed
            )
            initial_centroids = {model: reseeded[run] for model, run in runs.items()}
        return {
            model: clustering.in_canonical_order()
            for model, clustering in fitted.items()
        }

    def overlaps(
        self, pairs: Sequence[tuple[str, Clustering, Clustering]]
    ) -> list[np.ndarray]:
        """Return the contingency matrix for each pair of clusterings of a circle."""
        requests = [
            (circle, (first.centres, second.centres)) for circle, first, second in pairs
        ]

        def count_overlaps(
            points: np.ndarray, weights: np.ndarray, centroid_sets: tuple
        ) -> np.ndarray:
            rows, columns = (
                find_nearest_centroids(points, centroids)[0]
                for centroids in centroid_sets
            )
            height, width = map(len, centroid_sets)
            return np.bincount(rows * width + columns, weights, height * width)

        return self._sum_over_points(
            count_overlaps, requests, [tuple(map(len, pair)) for _, pair in requests]
        )

    def _best_starts(
        self, models: list[ModelKey], tries: int, seed: int
    ) -> dict[ModelKey, np.ndarray]:
        """Pick each model's best initialisation; models differing only in k share seeding runs."""
        trials = {
            model: [
                model._replace(restart=model.restart * tries + n) for n in range(tries)
            ]
            for model in models
        }
        runs = {
            trial: SeedingRun(trial.circle, trial.restart)
            for trial in chain(*trials.values())
        }
        max_k = max((model.k for model in models), default=0)
        seeded = extend_centres(
            self.points, {run: ([], max_k) for run in runs.values()}, seed
        )
        initial_centroids = {
            trial: seeded[run][: trial.k] for trial, run in runs.items()
        }
        if tries == 1:
            return initial_centroids
        results = self._iterate(initial_centroids, TRIAL_PASSES)
        return {
            model: min(
                (results[trial] for trial in model_trials),
                key=lambda result: result.costs.sum(),
            ).centres
            for model, model_trials in trials.items()
        }

    def _iterate(
        self,
        initial_centroids: Mapping[ModelKey, np.ndarray],
        max_iterations: int,
        aggregate_fn: BlockMeasure = cluster_totals,
        exact: bool = False,
    ) -> dict[ModelKey, Clustering]:
        """Update the centroids until every model converges or ``max_iterations`` is reached.

        With ``exact``, use no over-relaxation and converge only when the centroids stop moving.
        """
        active = dict(initial_centroids)
        fitted = {}
        previous_steps = dict.fromkeys(initial_centroids, 0.0)
        for _ in range(max_iterations):
            if not active:
                break
            requests = [
                (model.circle, centroids) for model, centroids in active.items()
            ]
            shapes = [
                (len(centroids), 2 + centroids.shape[1])
                for centroids in active.values()
            ]
            sums = self._sum_over_points(aggregate_fn, requests, shapes)
            for (model, centroids), totals in zip(list(active.items()), sums):
                fitted[model] = Clustering(
                    centroids, totals[:, 0].astype(np.int64), totals[:, 1]
                )
                active[model] = _compute_centroids(totals, centroids)
                steps = active[model] - centroids
                tolerance = 0.0 if exact else fitted[model].tolerance()
                if np.linalg.norm(steps, axis=1).max() <= tolerance + ROUNDING_NOISE:
                    del active[model]
                elif not exact:
                    same_direction = (steps * previous_steps[model]).sum(
                        axis=1, keepdims=True
                    ) > 0
                    active[model] += (RELAXATION_FACTOR - 1) * same_direction * steps
                    previous_steps[model] = steps
        return fitted

    def _sum_over_points(
        self,
        aggregate_fn: BlockMeasure,
        requests: list[tuple[str, Any]],
        shapes: list[tuple[int, ...]],
    ) -> list[np.ndarray]:
        """Sum the arrays ``aggregate_fn(points, weights, argument)`` over all blocks in one pass.

        ``requests`` has a (circle, argument) pair for each output array, and ``shapes`` its shape.
        """
        offsets = np.cumsum([0, *(np.prod(shape) for shape in shapes)])

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(offsets[-1])
            for batch in batches:
                for block_circle in batch["circle"].unique().to_pylist():
                    block = batch.filter(pc.equal(batch["circle"], block_circle))
                    points = as_matrix(block["point"])
                    weights = block["weight"].to_numpy()
                    for (circle, argument), start, end in zip(
                        requests, offsets, offsets[1:]
                    ):
                        if circle == block_circle:
                            totals[start:end] += aggregate_fn(
                                points, weights, argument
                            ).ravel()
            (slots,) = totals.nonzero()
            yield pa.record_batch({"slot": slots, "total": totals[slots]})

        sums = (
            self.points.mapInArrow(compute_partial_sums, TOTALS_SCHEMA)
            .groupBy("slot")
            .sum("total")
        )
        totals = np.zeros(offsets[-1])
        for slot, total in sums.collect():
            totals[slot] = total
        return [
            chunk.reshape(shape)
            for chunk, shape in zip(np.split(totals, offsets[1:]), shapes)
        ]


def _compute_centroids(totals: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    cluster_sizes = totals[:, :1]
    return np.divide(
        totals[:, 2:],
        cluster_sizes,
        out=centroids.astype(float),
        where=cluster_sizes > 0,
    )
