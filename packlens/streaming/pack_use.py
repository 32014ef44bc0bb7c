"""Stream-stream join of pack purchases with data usage over the following days."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packlens.arrivals import process_micro_batches
from packlens.config import SUBSCRIBER_KEY_COLUMNS
from packlens.feeds import Feeds
from packlens.operators.cleaning import with_event_month, drop_sentinel_keys
from packlens.operators.kpis import SUBSCRIBER_DAY_KEYS, SUBSCRIBER_MONTH_KEYS, totals
from packlens.session import materialize, resolve_output_dir
from packlens.sources.files import pin_settings
from packlens.sources.landing import Source
from packlens.sources.table import MONTH_PARTITION_COLUMNS
from packlens.streaming.state import (
    DAY_PARTITION_COLUMNS,
    IncrementalAggregate,
    filter_to_batch_date_range,
    cluster_by_day,
    filter_to_batch_subscribers,
)

LEDGER_SCHEMA = """
    circle string, msisdn string, event_date date, denomination bigint, records bigint,
    data_mb double
"""
MATCHES_SCHEMA = LEDGER_SCHEMA.replace(
    "event_date", "event_month string, purchase_date"
)
USAGE_COLUMNS = ["records", "data_mb"]


def stream_pack_data_use(
    spark: SparkSession,
    source: Source,
    *,
    days_after: int = 2,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join each pack purchase to the data usage on that day and the next ``days_after`` days.

    Either side may arrive arbitrarily late, so both are kept as join state in a ledger table. It
    has one row per subscriber, day and purchased pack, plus a row with a null denomination for the
    day's data usage. Each micro-batch looks up state for its subscribers and the surrounding dates,
    and appends only new matches.
    """
    feeds = Feeds(spark, source, streaming=True)
    output_root = resolve_output_dir(spark, output_dir, "stream_pack_data_use")
    pin_settings(spark, output_root, days_after=days_after, plain=feeds.plain)
    ledger = IncrementalAggregate(
        spark,
        f"{output_root}/ledger",
        LEDGER_SCHEMA,
        DAY_PARTITION_COLUMNS,
        _aggregate_daily_entries,
    )
    matches = IncrementalAggregate(
        spark,
        f"{output_root}/matches",
        MATCHES_SCHEMA,
        MONTH_PARTITION_COLUMNS,
        _aggregate_usage_per_purchase,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(_aggregate_daily_entries(batch))
        existing = filter_to_batch_subscribers(
            filter_to_batch_date_range(ledger.parts(), incoming, days_after), incoming
        )
        # Write the matches first, because they depend on the ledger state before this batch.
        matches.add(_find_new_matches(existing, incoming, days_after), batch_id)
        ledger.add(incoming, batch_id)

    data_usage = feeds.data_mb().withColumn("records", F.lit(1))
    events = drop_sentinel_keys(
        feeds.packs().unionByName(data_usage, allowMissingColumns=True)
    )
    stream = events.select(*SUBSCRIBER_DAY_KEYS, "denomination", *USAGE_COLUMNS)
    process_micro_batches(
        stream, process_batch, output_root, [matches.root, ledger.root], interval
    )
    return matches.current().drop("event_month")


def _aggregate_daily_entries(events: DataFrame) -> DataFrame:
    return cluster_by_day(
        totals(events, [*SUBSCRIBER_DAY_KEYS, "denomination"], USAGE_COLUMNS)
    )


def _aggregate_usage_per_purchase(matches: DataFrame) -> DataFrame:
    return totals(
        matches,
        [*SUBSCRIBER_MONTH_KEYS, "purchase_date", "denomination"],
        USAGE_COLUMNS,
    )


def _find_new_matches(
    existing: DataFrame, incoming: DataFrame, days_after: int
) -> DataFrame:
    """Match existing purchases to incoming usage only, and new purchases to all usage in range.

    The range join is implemented as a window, since each subscriber has few entries per day.
    """
    entries = existing.withColumn("is_new", F.lit(False)).unionByName(
        incoming.withColumn("is_new", F.lit(True))
    )
    subscriber_window = Window.partitionBy(*SUBSCRIBER_KEY_COLUMNS).orderBy(
        F.unix_date("event_date")
    )
    usage_window = subscriber_window.rangeBetween(0, days_after)
    is_new = F.col("is_new")
    usage_deltas = {
        name: F.when(is_new, F.sum(name).over(usage_window)).otherwise(
            F.sum(F.when(is_new, F.col(name))).over(usage_window)
        )
        for name in USAGE_COLUMNS
    }
    dedup_window = Window.partitionBy(*SUBSCRIBER_DAY_KEYS, "denomination").orderBy(
        "is_new"
    )
    return (
        entries.withColumns({**usage_deltas, "copy": F.row_number().over(dedup_window)})
        .filter("copy = 1")
        .dropna(subset=["denomination", "records"])
        .transform(with_event_month)
        .withColumnRenamed("event_date", "purchase_date")
    )
