"""Aggregation helpers and per-circle lookups shared by most jobs."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Return the sum of each column, aliased to its original name."""
    return [F.expr(f"sum(`{name}`) AS `{name}`") for name in columns]


def mean_columns(columns: Iterable[str]) -> list[Column]:
    """Return the mean of each column, aliased to its original name."""
    return [F.expr(f"avg(`{name}`) AS `{name}`") for name in columns]


def max_columns(columns: Iterable[str]) -> list[Column]:
    """Return the maximum of each column, aliased to its original name."""
    return [F.expr(f"max(`{name}`) AS `{name}`") for name in columns]


def fraction_where(condition: Column) -> Column:
    """Return the fraction of a group's rows that meet ``condition``, treating null as false."""
    return F.try_divide(F.count_if(condition), F.count("*"))


def round_to_cents(amount: Column) -> Column:
    """Round to cents (half away from zero), using a decimal type so that sums are exact."""
    return amount.cast(MONEY_TYPE)


def deterministic_uniform(keys: Iterable[Column | str], seed: int) -> Column:
    """Hash the keys and seed to a deterministic, uniformly distributed value in (0, 1]."""
    num_buckets = 1 << 52
    return (
        F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(num_buckets)) + 1
    ) / num_buckets


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def lookup_by_circle(values_by_circle: Mapping[str, Any]) -> Column:
    """Look up the value or expression for each row's circle, or null if it is not mapped."""
    case_expr = None
    for circle, value in values_by_circle.items():
        in_circle = F.col("circle") == circle
        case_expr = (
            F.when(in_circle, value)
            if case_expr is None
            else case_expr.when(in_circle, value)
        )
    return F.lit(None) if case_expr is None else case_expr
