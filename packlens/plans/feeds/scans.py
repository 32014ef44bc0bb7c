"""Ad hoc reads of delimited files that are not part of a declared feed."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from packlens.functions.fields import FieldSelection
from packlens.sources.delimited import scan_validated, with_typed_fields


def delimited_file_fields(
    spark: SparkSession,
    source: str,
    *,
    separator: str = ",",
    min_fields: int = 1,
    first: int | None = None,
    positions: Sequence[int] | None = None,
    columns: str | None = None,
    keep_short: bool = False,
) -> DataFrame:
    """Read the headerless files matching the glob ``source``, dropping lines with too few fields.

    Returns each line's ``field_count`` and raw ``fields``: all of them, the ``first`` N, or those
    at ``positions``. A line is short if it lacks a selected field or has fewer than ``min_fields``;
    extra fields are allowed. With ``keep_short``, all lines are kept and ``is_valid`` is false for
    the short ones.

    If ``columns`` is a DDL schema such as ``key string, amount double``, the fields are cast to
    typed columns. It needs one column per selected field, or maps to the leading fields by default.
    """
    if first is not None and positions is not None:
        raise ValueError("keep either the first fields or listed positions")
    selection = FieldSelection(
        separator, min_fields, positions if first is None else first
    )
    if not columns:
        return scan_validated(spark, str(source), selection, keep_short)
    schema = StructType.fromDDL(columns)
    selection = replace(selection, keep=selection.keep or len(schema))
    if len(schema) != len(selection.positions):
        raise ValueError(
            f"{len(schema)} columns do not fit {len(selection.positions)} kept fields"
        )
    return with_typed_fields(
        scan_validated(spark, str(source), selection, keep_short), schema
    )
