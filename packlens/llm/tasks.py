"""Helpers that distribute this package to executors and run Arrow functions in Spark tasks."""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from packlens.session import distribute_package

Batches = Iterator[pa.RecordBatch]

# Limits the work recomputed after a task failure, regardless of input size.
MAX_GROUPS_PER_TASK = 8


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string such as ``"doc_id long, score double"`` to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each partition's record batches, producing batches with ``schema``."""
    distribute_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str, n_groups: int
) -> DataFrame:
    """Apply ``func`` to the rows of each ``group``, producing a table with ``schema``.

    Groups are numbered from 0 to ``n_groups - 1``, and each must fit in a task's memory. They are
    assigned round-robin, because hash partitioning would give some tasks several times the
    average load.
    """
    distribute_package(df.sparkSession)
    n_tasks = max(get_shuffle_partitions(df), math.ceil(n_groups / MAX_GROUPS_PER_TASK))
    assigned_df = df.withColumn("task", (F.col("group") % n_tasks).cast("int"))
    grouped = assigned_df.repartitionById(n_tasks, "task").groupBy("task", "group")
    return grouped.applyInArrow(func, schema)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
