"""Incremental, exactly-once ingestion of landed files, used by all load and streaming jobs.

Spark's file source tracks processed files in the job's checkpoint. Files are identified by path,
so they must be complete when they land, and may be purged once a run has finished processing
them. On restart, the last micro-batch is replayed with the same batch ID, which the target tables
use to detect the replay.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from packlens.sources import files

STREAM_FILE = "_stream.json"


def process_micro_batches(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    table_roots: Iterable[str],
    interval: str | None = None,
) -> None:
    """Write each micro-batch of ``stream_df`` to the tables in ``table_roots`` via ``write_batch``.

    Without an ``interval``, process the available files and return. With a trigger interval such
    as "5 minutes", poll for new files until the application is stopped. Progress is stored in
    ``<output_dir>/checkpoint``, which must be kept together with the tables.
    """
    spark = stream_df.sparkSession
    roots = list(table_roots)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for root in roots:
            _bind_table_to_stream(spark, root)
        write_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.start(checkpointLocation=f"{output_dir}/checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _bind_table_to_stream(spark: SparkSession, root: str) -> None:
    """Bind a table to the current streaming query, since another query would reuse batch IDs."""
    path = f"{root}/{STREAM_FILE}"
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not files.is_file(spark, path):
        files.publish_json(spark, path, query_id)
    elif files.read_json(spark, path) != query_id:
        raise RuntimeError(f"{root} was filled by a stream whose checkpoint is gone")
