"""Exact column percentiles, computed by selection instead of a full sort.

A quantile sketch gives a lower and an upper bound for each requested percentile, and these bounds
split a column into buckets. The bucket counts identify which bucket contains each target rank, and
only those buckets are sorted. Sketch accuracy therefore affects how much data is sorted (a few
ten-thousandths of the values per percentile), but never the result.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packlens.session import create_local_dataframe

SKETCH_ACCURACY = 10_000
BUCKET_KEYS = ["name", "cell"]


class Percentiles(NamedTuple):
    """A column's value count and its percentiles, which are all None if it has no values."""

    count: int
    values: list[float | None]


def select_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    pcts: Sequence[int],
    accuracy: int = SKETCH_ACCURACY,
) -> dict[str, Percentiles]:
    """Compute each column's interpolated percentiles at integer ``pcts``, ignoring nulls and NaN.

    ``df`` is scanned up to three times, so it must be deterministic.
    """
    bucketed = bucketize_values(df, columns, pcts, accuracy)
    min_max = F.min("value").alias("least"), F.max("value").alias("greatest")
    bucket_stats = sorted(
        bucketed.groupBy(*BUCKET_KEYS)
        .agg(F.count("*").alias("size"), *min_max)
        .collect()
    )

    counts, order_stats, unresolved = {}, {}, []
    for name in columns:
        buckets = [bucket for bucket in bucket_stats if bucket.name == name]
        *start_ranks, counts[name] = accumulate(
            (bucket.size for bucket in buckets), initial=0
        )
        for rank in {
            rank
            for pct in pcts
            for rank in _bounding_ranks(pct, counts[name])
            if buckets
        }:
            index = bisect_right(start_ranks, rank) - 1
            bucket, offset = buckets[index], rank - start_ranks[index]
            if offset in (0, bucket.size - 1) or bucket.least == bucket.greatest:
                order_stats[name, rank] = bucket.greatest if offset else bucket.least
            else:
                unresolved.append((name, bucket.cell, offset, rank))
    order_stats |= _select_order_statistics(bucketed, unresolved)

    def interpolate_percentile(name: str, pct: int) -> float | None:
        lower, upper = (
            order_stats.get((name, rank)) for rank in _bounding_ranks(pct, counts[name])
        )
        weight_pct = (counts[name] - 1) * pct % 100
        return lower if lower == upper else lower + (upper - lower) * weight_pct / 100

    return {
        name: Percentiles(count, [interpolate_percentile(name, pct) for pct in pcts])
        for name, count in counts.items()
    }


def bucketize_values(
    df: DataFrame,
    columns: Sequence[str],
    pcts: Sequence[int],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Unpivot to rows of column ``name``, ``value`` and bucket index ``cell`` (in value order)."""
    numeric = df.selectExpr(
        *(f"nanvl(double(`{name}`), NULL) AS `{name}`" for name in columns)
    )
    margin = 2 / accuracy
    quantiles = [
        min(max(pct / 100 + delta, 0.0), 1.0)
        for pct in pcts
        for delta in (-margin, margin)
    ]
    melted = numeric.unpivot([], None, "name", "value").groupBy("name")
    bounds_by_column = dict(
        melted.agg(F.percentile_approx("value", quantiles, accuracy)).collect()
    )

    def get_splits(name: str) -> list[float]:
        bounds = bounds_by_column.get(name) or []
        upper_splits = [math.nextafter(high, math.inf) for high in bounds[1::2]]
        return sorted({-math.inf, 0.0, math.inf, *bounds[::2], *upper_splits})

    bucket_cols = [f"_cell_{i}" for i in range(len(columns))]
    bucketizer = Bucketizer(
        inputCols=columns,
        outputCols=bucket_cols,
        splitsArray=list(map(get_splits, columns)),
    )
    stack_args = ", ".join(
        f"'{name}', int({bucket}), `{name}`"
        for name, bucket in zip(columns, bucket_cols)
    )
    stack_expr = f"stack({len(columns)}, {stack_args}) AS (name, cell, value)"
    return (
        bucketizer.transform(numeric).selectExpr(stack_expr).filter("value IS NOT NULL")
    )


def _bounding_ranks(pct: int, count: int) -> tuple[int, int]:
    position = (count - 1) * pct
    return position // 100, (position + 99) // 100


def _select_order_statistics(
    bucketed: DataFrame, targets: Sequence[tuple]
) -> dict[tuple[str, int], float]:
    """Sort the distinct values in the target buckets and return those at the target offsets."""
    if not targets:
        return {}
    schema = "name string, cell int, place bigint, rank bigint"
    target_offsets = F.broadcast(
        create_local_dataframe(bucketed.sparkSession, targets, schema)
    )
    order_stats = (
        bucketed.join(target_offsets, BUCKET_KEYS, "left_semi")
        .groupBy(*BUCKET_KEYS, "value")
        .count()
        .withColumn(
            "end",
            F.sum("count").over(Window.partitionBy(*BUCKET_KEYS).orderBy("value")),
        )
        .join(target_offsets, BUCKET_KEYS)
        .filter("place >= `end` - count AND place < `end`")
    )
    return {(row.name, row.rank): row.value for row in order_stats.collect()}
