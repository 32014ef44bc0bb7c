"""Means and covariances from a single aggregation, and the statistics derived from them.

These moments are sufficient statistics for correlation, ridge regression and PCA, so each needs
only one pass over the data and a square matrix sized by the number of columns.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariances; a constant column has exactly zero variance."""

    columns: list[str]
    count: int
    mean: np.ndarray
    covariance: np.ndarray

    def correlation(self, column_a: str, column_b: str) -> float | None:
        """Return the Pearson correlation of two columns, or None if either is constant."""
        a = self.columns.index(column_a)
        b = self.columns.index(column_b)
        if min(self.covariance[a, a], self.covariance[b, b]) <= 0:
            return None
        stddev_product = np.sqrt(self.covariance[a, a] * self.covariance[b, b])
        return float(np.clip(self.covariance[a, b] / stddev_product, -1, 1))

    def ridge(
        self, target: str, penalty: float
    ) -> tuple[dict[str, float], float | None]:
        """Regress ``target`` on the other columns; return the coefficients by term, and R squared.

        The fit minimises the mean squared error plus ``penalty`` times the sum of squared weights.
        The ``intercept`` term is not penalised.
        """
        y = self.columns.index(target)
        x = [index for index in range(len(self.columns)) if index != y]
        cov_xx = self.covariance[np.ix_(x, x)]
        cov_xy = self.covariance[x, y]
        weights = np.linalg.solve(cov_xx + penalty * np.eye(len(x)), cov_xy)
        coefficients = {
            self.columns[index]: float(weight) for index, weight in zip(x, weights)
        }
        coefficients["intercept"] = float(self.mean[y] - weights @ self.mean[x])
        explained_variance = 2 * weights @ cov_xy - weights @ cov_xx @ weights
        variance = self.covariance[y, y]
        return coefficients, (
            float(explained_variance / variance) if variance > 0 else None
        )

    def principal_components(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the components' sample variances, descending, and their unit eigenvectors as rows.

        Each eigenvector's sign is chosen so that its largest-magnitude loading is positive.
        """
        variances, eigenvectors = np.linalg.eigh(
            self.covariance * self.count / (self.count - 1)
        )
        components = eigenvectors.T[::-1]
        dominant_loadings = components[
            np.arange(len(components)), np.abs(components).argmax(axis=1)
        ]
        return (
            np.maximum(variances[::-1], 0),
            components * np.sign(dominant_loadings)[:, None],
        )


def compute_moments(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> dict[tuple, Moments]:
    """Compute the moments of non-null ``columns`` for a small number of groups, keyed by group.

    Each row of the covariance matrix is aggregated as a separate group, because a single wide
    aggregate would be too large for Spark's code generation.
    """
    column_stats = F.struct(
        F.count("*").alias("rows"),
        F.avg("value").alias("mean"),
        (F.min("value") < F.max("value")).alias("varies"),
        F.array(*(F.covar_pop("value", name) for name in columns)).alias("covariances"),
    )
    exploded = df.select("*", F.posexplode(F.array(*columns)).alias("index", "value"))
    rows_by_group = defaultdict(list)
    for *group, _, stats in sorted(
        exploded.groupBy(*group_cols, "index").agg(column_stats).collect()
    ):
        rows_by_group[tuple(group)].append(stats)
    return {
        group: _moments_from_rows(columns, rows)
        for group, rows in rows_by_group.items()
    }


def _moments_from_rows(columns: Sequence[str], stats_rows: list[Row]) -> Moments:
    has_variance = [row.varies for row in stats_rows]
    covariance = np.array([row.covariances for row in stats_rows]) * np.outer(
        has_variance, has_variance
    )
    return Moments(
        [*columns],
        stats_rows[0].rows,
        np.array([row.mean for row in stats_rows]),
        covariance,
    )
