"""Readers for headerless delimited text, including the basket and KPI files written by jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from packlens.config import VOICE_MEASURES
from packlens.functions.fields import FieldSelection
from packlens.sources.sinks import CSV_DIALECT

KPI_FILE_SCHEMA = """
    msisdn string, rchg_p string,
    {counters},
    data double,
    non_bonus_rchg_amt double, bonus_rchg_amt double,
    n_bonus_rchg_cnt bigint, bonus_rchg_cnt bigint,
    net_arpu double, aon int
"""


def scan_delimited(
    spark: SparkSession, pattern: str, separator: str = ","
) -> DataFrame:
    """Read files matching ``pattern``, returning each raw ``line`` and its split ``fields``."""
    return _split_lines(spark, pattern, FieldSelection(separator))


def scan_validated(
    spark: SparkSession,
    pattern: str,
    selection: FieldSelection,
    keep_short: bool = False,
) -> DataFrame:
    """Return the ``field_count`` and selected ``fields`` of each line that has enough fields.

    If ``keep_short`` is set, lines with too few fields are retained with ``is_valid`` set to false.
    Otherwise they are filtered out before splitting.
    """
    field_count = selection.count(F.col("line"))
    lines = _split_lines(spark, pattern, selection).select(
        field_count.alias("field_count"),
        selection.kept(F.col("fields")).alias("fields"),
        (field_count >= selection.needed).alias("is_valid"),
    )
    return lines if keep_short else lines.filter("is_valid").drop("is_valid")


def with_typed_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    """Replace ``fields`` with the typed columns in ``schema``; failed casts yield null."""
    typed_columns = [
        F.get("fields", position).try_cast(field.dataType).alias(field.name)
        for position, field in enumerate(schema)
    ]
    return lines.select(*typed_columns, *lines.drop("fields").columns)


def scan_baskets(spark: SparkSession, pattern: str) -> DataFrame:
    """Read basket files into one row per non-empty line, with its distinct ``items`` as strings."""
    lines = scan_delimited(spark, pattern).filter(F.col("line") != "")
    return lines.select(F.array_distinct(F.array_remove("fields", "")).alias("items"))


def scan_kpi_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one circle's headerless KPI files into 15 typed columns, failing on malformed lines."""
    return _scan_csv(spark, path, _build_kpi_schema(VOICE_MEASURES))


def scan_kpi_folders(
    spark: SparkSession, path: str, counters: Sequence[str] = VOICE_MEASURES
) -> DataFrame:
    """Read KPI files from all ``circle=<name>`` partitions of ``path``, with ``circle`` first."""
    df = _scan_csv(spark, path, f"{_build_kpi_schema(counters)}, circle string")
    return df.select("circle", *df.columns[:-1])


def _split_lines(
    spark: SparkSession, pattern: str, selection: FieldSelection
) -> DataFrame:
    line = F.col("value")
    return spark.read.text(pattern).select(
        line.alias("line"), selection.split(line).alias("fields")
    )


def _build_kpi_schema(counters: Sequence[str]) -> str:
    return KPI_FILE_SCHEMA.format(
        counters=", ".join(f"`{name}` double" for name in counters)
    )


def _scan_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(path)
