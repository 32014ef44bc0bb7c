"""Exact interpolated percentiles, computed without collecting a column on a single node.

Percentile p of n sorted values is at zero-based position (n - 1) * p / 100. Spark's built-in
``percentile`` gives the same results, but holds all distinct values of a group in one task.

Rows are shuffled by value, so materialise floating-point sums first: if recomputed after an
executor failure, they can differ in the last digit and end up in a different partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.operators.joins import join_skewed
from packlens.operators.ranking import compute_value_ranks
from packlens.operators.selection import select_percentiles
from packlens.session import materialize, create_local_dataframe

SUMMARY_COLUMNS = ["min_value", "q1", "median", "mean", "q3", "max_value"]


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    variable_col: str = "kpi",
) -> DataFrame:
    """Unpivot ``columns`` to long format, with each column's name and its ``value`` as a double."""
    cast_exprs = [f"CAST(`{column}` AS DOUBLE) AS `{column}`" for column in columns]
    return df.selectExpr(*id_cols, *cast_exprs).unpivot(
        list(id_cols), list(columns), variable_col, "value"
    )


def percentile_of_ranks(pct: int) -> Column:
    """Aggregate ``compute_value_ranks`` output to percentile ``pct``, an integer from 0 to 100."""
    # Scale positions by 100 so that all comparisons are between integers.
    position = (F.col("value_count") - 1) * pct
    first_position = F.col("smaller") * 100
    lower = F.max(F.when(first_position <= position, F.col("value")))
    upper = F.max(F.when(first_position < position + 100, F.col("value")))
    return lower + (upper - lower) * F.max(position % 100) / 100


def mean_of_ranks() -> Column:
    """Aggregate ``compute_value_ranks`` output to the mean value."""
    return F.try_divide(F.sum(F.col("value") * F.col("copies")), F.sum("copies"))


def build_percentile_table(
    df: DataFrame, columns: Sequence[str], pcts: Sequence[int]
) -> DataFrame:
    """Return ``kpi_value`` and ``value_count`` for each column (``kpi``) and integer ``pct``."""
    rows = [
        (name, pct, value, percentiles.count)
        for name, percentiles in select_percentiles(df, columns, pcts).items()
        for pct, value in zip(pcts, percentiles.values)
    ]
    schema = "kpi string, pct int, kpi_value double, value_count bigint"
    return create_local_dataframe(df.sparkSession, rows, schema)


def summarise(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the count, min, max, quartiles and mean per group and column (``kpi``)."""
    keys = [*group_cols, "kpi"]
    return (
        compute_value_ranks(melt(df, group_cols, columns), keys)
        .groupBy(*keys, "value_count")
        .agg(
            F.min("value").alias("min_value"),
            percentile_of_ranks(25).alias("q1"),
            percentile_of_ranks(50).alias("median"),
            mean_of_ranks().alias("mean"),
            percentile_of_ranks(75).alias("q3"),
            F.max("value").alias("max_value"),
        )
    )


def to_centred_ranks(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str], decimals: int = 6
) -> DataFrame:
    """Replace each non-null column with its rank within the group, scaled to between -0.5 and 0.5.

    Ties get their average rank. Values are rounded first, so that floating-point sums that differ
    only by summation order still tie.
    """
    indexed = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    rounded = F.round("value", decimals)
    values = melt(indexed, [*group_cols, "_row"], columns).withColumn("value", rounded)
    keys = [*group_cols, "kpi"]
    ranks = compute_value_ranks(values, keys).selectExpr(
        *keys, "value", "(smaller + copies / 2) / value_count - 0.5D AS rank"
    )
    return (
        join_skewed(values, ranks, [*keys, "value"])
        .groupBy(*group_cols, "_row")
        .agg(
            *(
                F.expr(f"max(IF(kpi = '{name}', rank, NULL)) AS `{name}`")
                for name in columns
            )
        )
        .drop("_row")
    )
