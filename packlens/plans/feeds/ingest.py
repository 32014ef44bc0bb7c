"""Ingestion of raw feeds into typed tables, with a quarantine for malformed records.

Each ingest job maintains two plain Parquet tables in ``<output_dir>/<feed>``: ``records``,
partitioned by batch, circle and event month, and ``quarantine``. Loads are incremental: each run
reads and appends only the files that have landed since the previous run.

Other jobs read the typed tables when ``output_dir`` is the ``ingest_dir`` of a ``Prepared`` source.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.arrivals import process_micro_batches
from packlens.config import SUBSCRIBER_KEY_COLUMNS
from packlens.feeds import Feeds
from packlens.operators.cleaning import (
    validate_feed,
    clean_feed,
    flag_bonus,
    rejected,
    rescale_units,
    with_event_month,
)
from packlens.session import resolve_output_dir, run_concurrently
from packlens.sources.batches import BatchTable
from packlens.sources.files import pin_settings
from packlens.sources.landing import Source
from packlens.sources.layouts import DATA, DECREMENT, RECHARGE, VOICE, Feed
from packlens.sources.line_ids import FILE_POSITION_COLUMNS, assign_batch_line_ids
from packlens.sources.table import MONTH_PARTITION_COLUMNS


def recharge_ingest(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Load both circles' recharge lines into one typed table, quarantining invalid lines."""
    feeds = Feeds(spark, source)
    output_dir = resolve_output_dir(spark, output_dir, "ingest")
    pin_settings(spark, f"{output_dir}/{RECHARGE.name}", plain=feeds.plain)
    table = _ingest(feeds, RECHARGE, output_dir, partial(flag_bonus, plain=feeds.plain))
    return table.select(
        "line_id", *SUBSCRIBER_KEY_COLUMNS, "event_date", "denomination", "is_bonus"
    )


def voice_ingest(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Load both circles' positional voice and SMS records into one typed table."""
    feeds = Feeds(spark, source)
    output_dir = resolve_output_dir(spark, output_dir, "ingest")
    pin_settings(spark, f"{output_dir}/{VOICE.name}", counters=feeds.counters)
    table = _ingest(feeds, VOICE, output_dir)
    return table.select(
        *SUBSCRIBER_KEY_COLUMNS, "event_date", "file_date", *feeds.counters
    )


def data_ingest(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Load both circles' data usage into one table, normalizing dates and converting to MB."""

    def with_data_mb(df: DataFrame) -> DataFrame:
        return rescale_units(df.withColumn("data_mb", F.col("data")), "data_mb")

    table = _ingest(Feeds(spark, source), DATA, output_dir, with_data_mb)
    return table.select(*SUBSCRIBER_KEY_COLUMNS, "event_date", "file_date", "data_mb")


def decrement_ingest(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Load prepaid balance deductions into a typed table."""
    table = _ingest(Feeds(spark, source), DECREMENT, output_dir)
    return table.select(*SUBSCRIBER_KEY_COLUMNS, "event_date", "file_date", "decrement")


def monthly_arpu_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the pipe-delimited revenue feed into typed rows of gross and net revenue and tenure.

    Returns one row per valid line. Keys are neither deduplicated nor normalized.
    """
    arpu_df = Feeds(spark, source).monthly_arpu()
    return arpu_df.select(
        "line_id", "file_date", "msisdn", "gross_arpu", "net_arpu", "aon"
    )


def _ingest(
    feeds: Feeds,
    feed: Feed,
    output_dir: str | None,
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    def parse_valid_records(raw_df: DataFrame) -> DataFrame:
        return with_event_month(enrich(clean_feed(raw_df, feeds.as_sent(feed))))

    def get_rejected_records(raw_df: DataFrame) -> DataFrame:
        return rejected(validate_feed(raw_df, feeds.as_sent(feed)))

    spark = feeds.spark
    feed_dir = f"{resolve_output_dir(spark, output_dir, 'ingest')}/{feed.name}"
    stream_df = Feeds(spark, feeds.source, streaming=True).raw(feed)
    template_df = stream_df.drop(*FILE_POSITION_COLUMNS)
    records_table = BatchTable(
        spark,
        f"{feed_dir}/records",
        parse_valid_records(template_df).schema,
        MONTH_PARTITION_COLUMNS,
    )
    quarantine_table = BatchTable(
        spark, f"{feed_dir}/quarantine", get_rejected_records(template_df).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        raw_df = assign_batch_line_ids(batch_df, batch_id)
        run_concurrently(
            spark,
            partial(records_table.append, parse_valid_records(raw_df), batch_id),
            partial(quarantine_table.append, get_rejected_records(raw_df), batch_id),
        )

    process_micro_batches(
        stream_df, write_batch, feed_dir, [records_table.root, quarantine_table.root]
    )
    if records_table.last_batch() < 0:
        # No data has ever arrived. A batch read reveals whether the path pattern is wrong.
        feeds.raw(feed)
    return records_table.read()
