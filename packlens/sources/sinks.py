"""Text and CSV sinks. Each fails if the output path exists, so results are never overwritten."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys may contain spaces and quotes, which must round-trip unchanged.
CSV_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Quoted CSV files are not splittable on read, so cap their size on write.
ROWS_PER_FILE = 2_000_000


def write_delimited(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), header: bool = False
) -> None:
    """Write CSV part files, partitioned by the ``partition_by`` columns."""
    writer = df.write.options(
        **CSV_DIALECT, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.partitionBy(*partition_by).csv(path, header=header)


def write_basket_lines(baskets: DataFrame, path: str, with_key: bool = False) -> None:
    """Write each row's ``items`` as a comma-separated line, optionally prefixed with ``msisdn``."""
    key_columns = ["msisdn"] if with_key else []
    baskets.select(
        F.concat_ws(",", *key_columns, F.col("items").cast("array<string>"))
    ).write.text(path)


def write_csv_report(
    report: DataFrame, path: str, order_by: Sequence[Column | str]
) -> None:
    """Write a report of bounded size, such as a top-k, as one sorted CSV file with a header."""
    write_delimited(
        report.repartition(1).sortWithinPartitions(*order_by), path, header=True
    )


def write_per_segment(
    summary: DataFrame, path: str, order_by: Sequence[Column | str]
) -> None:
    """Write a small summary as one sorted CSV file per ``segment``, each with a header."""
    sorted_summary = summary.repartition("segment").sortWithinPartitions(
        "segment", *order_by
    )
    write_delimited(sorted_summary, path, partition_by=["segment"], header=True)
