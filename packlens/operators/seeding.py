"""K-means initialisation by distance-weighted sampling over all points.

As in k-means++, a point's probability of being the next centre is proportional to its weight times
its squared distance to the nearest existing centre. Each point's sampling priority is that product
divided by an exponential random variate, and the highest priority is selected. The variates are
derived from hashes, so the result does not depend on row order.
"""

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from packlens.functions.measures import deterministic_uniform
from packlens.operators.ranking import top_n_per_group
from packlens.session import create_local_dataframe

# Candidates collected per seeding run in each pass. Affects only the number of passes.
LEADERS_PER_PASS = 128

# Relative tolerance: a squared distance below this fraction of the squared norm is rounding error.
RESOLUTION = 1e-13


class SeedingRun(NamedTuple):
    """Identifies one random initialisation of a circle's centres."""

    circle: str
    number: int


def squared_distance(point: Column | str, centre: Column) -> Column:
    """Return the squared Euclidean distance between two arrays."""
    return _array_sum(F.zip_with(point, centre, lambda x, c: (x - c) * (x - c)))


def extend_centres(
    points: DataFrame, runs: Mapping[SeedingRun, tuple[list, int]], seed: int
) -> dict[SeedingRun, np.ndarray]:
    """Add centres to each run until it reaches its target count or every point is a centre.

    ``runs`` maps each run to its existing centres and target count. ``points`` has the columns
    ``circle``, ``point`` and ``weight``. All runs share each pass over the data.
    """
    centres = {run: list(existing) for run, (existing, _) in runs.items()}
    pending = {
        run: count for run, (existing, count) in runs.items() if len(existing) < count
    }
    while pending:
        candidates = _top_candidate_points(
            points, {run: centres[run] for run in pending}, seed
        )
        for run, rows in candidates.items():
            _accept_candidates(rows, centres[run], pending[run])
        pending = {
            run: pending[run] for run in candidates if len(centres[run]) < pending[run]
        }
    return {run: np.array(run_centres) for run, run_centres in centres.items()}


def _top_candidate_points(
    points: DataFrame, centres: Mapping[SeedingRun, list], seed: int
) -> dict[SeedingRun, list[Row]]:
    runs = create_local_dataframe(
        points.sparkSession,
        [(*run, run_centres) for run, run_centres in centres.items()],
        "circle string, number int, centres array<array<double>>",
    )
    uniform = deterministic_uniform(
        ["number", F.col("point").cast("array<float>")], seed
    )
    sq_distances = F.transform(
        "centres", lambda centre: squared_distance("point", centre)
    )
    tolerance = RESOLUTION * _array_sum(F.transform("point", lambda x: x * x))
    candidates = (
        points.join(F.broadcast(runs), "circle")
        .withColumns(
            {
                "luck": F.col("weight") / (1e-300 - F.log(uniform)),
                "gap": F.array_min(sq_distances),
            }
        )
        .filter(F.isnull("gap") | (F.col("gap") > tolerance))
        .selectExpr(
            *SeedingRun._fields, "point", "luck", "luck * coalesce(gap, 1) AS pull"
        )
    )
    top_candidates = top_n_per_group(
        candidates, SeedingRun._fields, [F.desc("pull")], LEADERS_PER_PASS, "rank"
    )
    candidates_by_run = defaultdict(list)
    for row in sorted(top_candidates.collect(), key=lambda row: row.rank):
        candidates_by_run[SeedingRun(row.circle, row.number)].append(row)
    return candidates_by_run


def _accept_candidates(candidates: list[Row], centres: list, count: int) -> None:
    """Append candidates to ``centres`` while they are guaranteed to rank first in the circle.

    Adding a centre can only lower a point's priority (``pull``), so the best candidate is safe to
    accept as long as its priority is at least the last candidate's original priority.
    """
    if not centres:
        centres.append(candidates[0].point)
        return
    points, random_weights, priorities = (
        np.array([row[c] for row in candidates]) for c in ("point", "luck", "pull")
    )
    threshold = priorities[-1]
    tolerance = RESOLUTION * (points**2).sum(axis=1)
    while len(centres) < count and priorities.max() >= threshold:
        new_centre = points[priorities.argmax()]
        centres.append(new_centre.tolist())
        sq_distances = ((points - new_centre) ** 2).sum(axis=1)
        priorities = np.where(
            sq_distances > tolerance,
            np.minimum(priorities, random_weights * sq_distances),
            -1,
        )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
