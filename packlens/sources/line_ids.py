"""Line IDs for text files, ordered by file path and then by position within the file.

Each file is allocated an ID range from a running total over the paths. Within that range, each
block's lines are numbered from the block's byte offset. A block has more bytes than lines, so IDs
from adjacent blocks never overlap and the lines do not need to be shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.operators.joins import broadcast_if_small
from packlens.operators.ranking import with_running_totals
from packlens.session import materialize

FILE_POSITION_COLUMNS = ("file_path", "block_start")

# These ranges support files of up to 256 GB and a million batches of up to 8 TB each.
IDS_PER_FILE = 1 << 38
IDS_PER_BATCH = 1 << 43


def assign_line_ids(lines: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Add ``line_id`` to lines from the files matching ``patterns``, without opening the files."""
    if not patterns:
        return _with_file_offsets(lines).drop(*FILE_POSITION_COLUMNS)
    reader = lines.sparkSession.read.format("binaryFile").option(
        "recursiveFileLookup", True
    )
    paths = reader.load(list(patterns)).select("_metadata.file_path").distinct()
    return _shift_to_id_ranges(
        _with_file_offsets(lines), paths.withColumn("ids", F.lit(IDS_PER_FILE)), 0
    )


def assign_batch_line_ids(records: DataFrame, batch_id: int) -> DataFrame:
    """Assign a micro-batch's text lines IDs greater than those of all earlier batches.

    Records that landed with IDs are returned unchanged.
    """
    if not set(FILE_POSITION_COLUMNS) <= set(records.columns):
        return records
    offset_lines = _with_file_offsets(records)
    range_sizes = materialize(
        offset_lines.groupBy("file_path").agg((F.max("line_id") + 1).alias("ids"))
    )
    return _shift_to_id_ranges(offset_lines, range_sizes, batch_id * IDS_PER_BATCH)


def _with_file_offsets(lines: DataFrame) -> DataFrame:
    partition_row_index = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return lines.withColumn("line_id", F.col("block_start") + partition_row_index)


def _shift_to_id_ranges(
    offset_lines: DataFrame, range_sizes: DataFrame, first_id: int
) -> DataFrame:
    """Shift line IDs into a separate range per file, sized by ``ids`` in ``range_sizes``."""
    running_totals = with_running_totals(
        range_sizes, [], ["file_path"], ids=F.col("ids")
    )
    range_starts = materialize(
        running_totals.selectExpr("file_path", "running_ids - ids AS ids_before")
    )
    return (
        offset_lines.join(broadcast_if_small(range_starts), "file_path")
        .withColumn("line_id", first_id + F.col("ids_before") + F.col("line_id"))
        .drop("ids_before", *FILE_POSITION_COLUMNS)
    )
