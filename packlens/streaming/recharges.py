"""Streaming jobs that incrementally update tables from recharge files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.arrivals import process_micro_batches
from packlens.config import RECHARGE_MEASURES
from packlens.feeds import Feeds
from packlens.functions.labels import parse_combo_packs
from packlens.functions.measures import sum_columns
from packlens.operators.baskets import to_combo_keys
from packlens.operators.cleaning import (
    STATUS_VALID,
    flag_bonus,
    rejected,
    with_event_month,
)
from packlens.operators.kpis import (
    SUBSCRIBER_MONTH_KEYS,
    aggregate_recharge_kpis,
    totals,
)
from packlens.session import materialize, resolve_output_dir
from packlens.sources.batches import BatchTable
from packlens.sources.files import pin_settings
from packlens.sources.landing import Source
from packlens.sources.layouts import RECHARGE
from packlens.sources.table import MONTH_PARTITION_COLUMNS
from packlens.streaming.state import (
    DAY_PARTITION_COLUMNS,
    IncrementalAggregate,
    filter_to_batch_date_range,
    cluster_by_day,
    filter_to_batch_subscribers,
)

SALES_SCHEMA = """
    circle string, event_month string, event_date date, denomination bigint, is_bonus boolean,
    recharges bigint, amount bigint
"""
RECHARGE_STATE_SCHEMA = """
    circle string, msisdn string, event_month string, rchg_p string,
    non_bonus_rchg_amt double, bonus_rchg_amt double, n_bonus_rchg_cnt bigint, bonus_rchg_cnt bigint
"""


def stream_daily_pack_sales(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally aggregate daily sales per denomination and quarantine invalid lines.

    Recharges are counted by event date, regardless of arrival time. Writes the ``sales`` and
    ``quarantine`` tables to ``output_dir``.
    """
    feeds = Feeds(spark, source, streaming=True)
    lines = feeds.checked(RECHARGE)
    is_valid = F.col("status") == STATUS_VALID
    output_root = resolve_output_dir(spark, output_dir, "stream_daily_pack_sales")
    pin_settings(spark, output_root, plain=feeds.plain)
    sales = IncrementalAggregate(
        spark,
        f"{output_root}/sales",
        SALES_SCHEMA,
        MONTH_PARTITION_COLUMNS,
        _aggregate_daily_sales,
    )
    quarantine = BatchTable(spark, f"{output_root}/quarantine", rejected(lines).schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        validated = materialize(batch)
        quarantine.append(rejected(validated), batch_id)
        valid_recharges = with_event_month(
            flag_bonus(validated.filter(is_valid), feeds.plain)
        )
        sales_rows = valid_recharges.selectExpr(
            "*", "1 AS recharges", "denomination AS amount"
        )
        sales.add(_aggregate_daily_sales(sales_rows), batch_id)

    # Keep the raw text only for invalid lines, so the batch shared by both tables stays narrow.
    invalid_record = F.when(~is_valid, F.col("record")).alias("record")
    stream = lines.select(
        "circle", "event_date", "denomination", "status", invalid_record
    )
    process_micro_batches(
        stream, process_batch, output_root, [sales.root, quarantine.root], interval
    )
    return sales.current().drop("event_month")


def stream_recharge_dedup(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append valid recharge lines to a table, dropping duplicates however late they arrive.

    Duplicate lines have identical fields, so each batch is compared only with the stored rows for
    its dates and subscribers.
    """
    lines = (
        Feeds(spark, source, streaming=True)
        .checked(RECHARGE)
        .filter(F.col("status") == STATUS_VALID)
        .select("circle", "record.line", "msisdn", "event_date", "denomination")
    )
    output_root = resolve_output_dir(spark, output_dir, "stream_recharge_dedup")
    table = BatchTable(
        spark, f"{output_root}/recharges", lines.schema, DAY_PARTITION_COLUMNS
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(batch.distinct())
        existing = filter_to_batch_subscribers(
            filter_to_batch_date_range(table.read(), incoming), incoming
        )
        table.append(
            cluster_by_day(incoming.join(existing, ["circle", "line"], "left_anti")),
            batch_id,
        )

    process_micro_batches(lines, process_batch, output_root, [table.root], interval)
    return table.read()


def stream_recharge_state(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each subscriber's month-to-date combo and recharge measures.

    A subscriber with only plain (non-bonus) recharges in a month has no combo for that month.
    """
    feeds = Feeds(spark, source, streaming=True)
    recharges = with_event_month(feeds.recharges())
    output_root = resolve_output_dir(spark, output_dir, "stream_recharge_state")
    pin_settings(spark, output_root, plain=feeds.plain)
    state = IncrementalAggregate(
        spark,
        f"{output_root}/state",
        RECHARGE_STATE_SCHEMA,
        MONTH_PARTITION_COLUMNS,
        _merge_states,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        state.add(
            to_combo_keys(aggregate_recharge_kpis(batch, SUBSCRIBER_MONTH_KEYS)),
            batch_id,
        )

    stream = recharges.select(*SUBSCRIBER_MONTH_KEYS, "denomination", "is_bonus")
    process_micro_batches(stream, process_batch, output_root, [state.root], interval)
    return state.current()


def _aggregate_daily_sales(sales: DataFrame) -> DataFrame:
    group_keys = [*MONTH_PARTITION_COLUMNS, "event_date", "denomination", "is_bonus"]
    return totals(sales, group_keys, ["recharges", "amount"])


def _merge_states(states: DataFrame) -> DataFrame:
    """Sum measures per subscriber and month, and rebuild the combo key from all distinct packs."""
    packs = F.sort_array(
        F.array_distinct(F.flatten(F.collect_set(parse_combo_packs())))
    ).alias("items")
    return to_combo_keys(
        states.groupBy(*SUBSCRIBER_MONTH_KEYS).agg(
            packs, *sum_columns(RECHARGE_MEASURES)
        )
    )
