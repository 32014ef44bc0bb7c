"""Pooling circles in common units, clipping outliers and scaling KPIs to the range 0 to 1."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.config import KPIS
from packlens.operators.selection import select_percentiles

# The lower and upper bound of each KPI; both are None for a KPI without values.
Bounds = Mapping[str, Sequence[float | None]]

CLIP_PERCENTILES = (1, 99)


def union_circles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Add a ``circle`` column to each circle's table and union them, keeping duplicates."""
    tagged = [
        table.select(F.lit(circle).alias("circle"), "*")
        for circle, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, tagged)


def compute_clipping_bounds(
    pooled: DataFrame,
    columns: Sequence[str] = KPIS,
    pcts: tuple[int, int] = CLIP_PERCENTILES,
) -> Bounds:
    """Compute each column's exact lower and upper percentiles over a materialised table."""
    return {
        name: stats.values
        for name, stats in select_percentiles(pooled, columns, pcts).items()
    }


def winsorize(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Clip each column in ``bounds`` to its lower and upper bound, preserving nulls."""

    def clip(value: Column, low: float | None, high: float | None) -> Column:
        return F.when(value < low, low).when(value > high, high).otherwise(value)

    return df.withColumns(
        {
            name: clip(F.col(name).cast("double"), *limits)
            for name, limits in bounds.items()
        }
    )


def minmax_scale(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Scale each column so its bounds map to 0 and 1, preserving nulls. Equal bounds yield 0."""

    def scale(value: Column, low: float | None, high: float | None) -> Column:
        if low == high:
            return F.when(value.isNotNull(), 0.0)
        return (value - low) / (high - low)

    return df.withColumns(
        {name: scale(F.col(name), *limits) for name, limits in bounds.items()}
    )


def clip_and_scale(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Clip each column in ``bounds`` and scale it to the range 0 to 1."""
    return minmax_scale(winsorize(df, bounds), bounds)
