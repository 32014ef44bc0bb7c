"""Ranks and running totals within groups of any size.

A window sorts each group in a single task, and here a group can be a whole circle. These operators
instead range-partition the rows, compute running totals within each partition, and add the totals
of the preceding partitions as an offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packlens.session import materialize

SortOrder = Sequence[Column | str]


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, **weights: Column
) -> DataFrame:
    """Add each weight's cumulative sum (``running_<name>``) and total (``all_<name>``) per group.

    Rows that tie in ``order_by`` share a partition, so aggregate them first or add a tie-breaker.
    """
    # Materialise so that both branches of the plan see the same partition IDs.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = ["_slice", *group_cols]
    group_window = Window.partitionBy(*group_cols)
    offset_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    offset_cols, result_cols = [], []
    for name, weight in weights.items():
        offset = f"_before_{name}"
        group_total = f"_all_{name}"
        offset_cols += [
            F.sum(f"_{name}").over(offset_window).alias(offset),
            F.sum(f"_{name}").over(group_window).alias(group_total),
        ]
        result_cols += [
            (F.sum(weight).over(running_window) + F.zeroifnull(offset)).alias(
                f"running_{name}"
            ),
            F.coalesce(group_total, F.sum(weight).over(total_window)).alias(
                f"all_{name}"
            ),
        ]

    num_partitions = F.count("*").over(group_window)
    # Only a partition's first and last groups can span partitions, so the broadcast table has at
    # most two rows per partition.
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*(F.sum(weight).alias(f"_{name}") for name, weight in weights.items()))
        .select(
            F.struct(*partition_keys).alias("_place"),
            num_partitions.alias("_spanned"),
            *offset_cols,
        )
        .filter("_spanned > 1")
    )
    joined = partitioned.join(
        F.broadcast(offsets), F.struct(*partition_keys) == F.col("_place"), "left"
    )
    return joined.select(*df.columns, *result_cols)


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_size``."""
    numbered = with_running_totals(df, group_cols, order_by, rows=F.lit(1))
    return numbered.withColumnsRenamed(
        {"running_rows": "position", "all_rows": "group_size"}
    )


def compute_value_ranks(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row of rank statistics per group and distinct ``value``.

    ``copies`` is the value's frequency, ``smaller`` the number of strictly smaller values and
    ``value_count`` the number of non-null values in the group. Null gets a row with zero
    ``copies``, so that all-null groups are not dropped.
    """
    counts = df.groupBy(*group_cols, "value").agg(F.count("value").alias("copies"))
    return with_running_totals(
        counts, group_cols, ["value"], values=F.col("copies")
    ).selectExpr(
        *counts.columns,
        "running_values - copies AS smaller",
        "all_values AS value_count",
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    For a small ``n``, Spark limits every partition to ``n`` rows per group before the shuffle, so
    a plain window is safe regardless of group size.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
    top_rows = with_row_number(df, group_cols, order_by).filter(F.col("position") <= n)
    return top_rows.select(*df.columns, F.col("position").cast("int").alias(rank_col))
