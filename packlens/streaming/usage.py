"""Streaming jobs that incrementally update tables from voice and data usage files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.arrivals import process_micro_batches
from packlens.config import (
    NOVEMBER_STUDY,
    SUBSCRIBER_KEY_COLUMNS,
    VOICE_MEASURES,
    WEEK_ANCHOR,
    Study,
)
from packlens.feeds import Feeds
from packlens.functions.measures import max_columns, sum_columns
from packlens.functions.periods import calendar_month, week_number
from packlens.operators.cleaning import with_event_month, drop_sentinel_keys
from packlens.operators.kpis import SUBSCRIBER_DAY_KEYS, SUBSCRIBER_MONTH_KEYS
from packlens.operators.spells import (
    build_daily_spells,
    merge_spells,
    filter_mergeable_spells,
)
from packlens.plans.inputs import load_cohort_combos
from packlens.session import materialize, resolve_output_dir
from packlens.sources.files import pin_settings
from packlens.sources.landing import Source
from packlens.sources.table import MONTH_PARTITION_COLUMNS, StoredTable
from packlens.streaming.state import IncrementalAggregate, filter_to_batch_subscribers

MONTHLY_VOICE_SCHEMA = """
    circle string, msisdn string, event_month string, records bigint,
    local_og double, std_og double, onnet_og double, isd_og double, total_og double, sms double,
    last_date date
"""
COHORT_SCHEMA = "circle string, msisdn string, rchg_p string"
WEEKLY_DATA_SCHEMA = """
    circle string, event_month string, rchg_p string, week_start date,
    records bigint, data_mb double, max_record_mb double
"""
SPELLS_SCHEMA = """
    circle string, msisdn string, first_date date, last_date date, records bigint, total_og double,
    last_month string, bucket int
"""
SPELL_PARTITION_COLUMNS = ["last_month", "bucket"]


def stream_monthly_voice(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each subscriber's month-to-date voice and SMS totals.

    Late records count towards their event month. ``last_date`` is the month's latest event date.
    """
    output_root = resolve_output_dir(spark, output_dir, "stream_monthly_voice")
    table = IncrementalAggregate(
        spark,
        f"{output_root}/totals",
        MONTHLY_VOICE_SCHEMA,
        MONTH_PARTITION_COLUMNS,
        _aggregate_monthly_voice,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(_aggregate_monthly_voice(batch), batch_id)

    stream = with_event_month(Feeds(spark, source, streaming=True).voice()).selectExpr(
        *SUBSCRIBER_MONTH_KEYS,
        "1 AS records",
        *VOICE_MEASURES,
        "event_date AS last_date",
    )
    process_micro_batches(stream, process_batch, output_root, [table.root], interval)
    return table.current()


def stream_cohort_weekly_data(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = NOVEMBER_STUDY,
    anchor: date = WEEK_ANCHOR,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally aggregate weekly data usage for each combo in the cohort.

    The cohort is persisted on the first run and reused across restarts. Each batch is
    pre-aggregated by subscriber and week before the cohort join, which reduces a hot key such as a
    gateway to a few rows. Only the cohort members present in the batch are joined.
    """
    output_root = resolve_output_dir(spark, output_dir, "stream_cohort_weekly_data")
    static_feeds = Feeds(spark, source)
    pin_settings(
        spark, output_root, study=study, anchor=anchor, plain=static_feeds.plain
    )
    cohort = StoredTable(spark, f"{output_root}/cohort", COHORT_SCHEMA)
    if not cohort.marks:
        cohort.replace(
            None, load_cohort_combos(static_feeds, study), {"selected": True}
        )
    table = IncrementalAggregate(
        spark,
        f"{output_root}/totals",
        WEEKLY_DATA_SCHEMA,
        MONTH_PARTITION_COLUMNS,
        _aggregate_weekly_data,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(_aggregate_weekly_data(batch, per="msisdn"))
        cohort_usage = incoming.join(
            filter_to_batch_subscribers(cohort.read(), incoming), SUBSCRIBER_KEY_COLUMNS
        )
        table.add(_aggregate_weekly_data(cohort_usage), batch_id)

    week_start = F.date_add(F.lit(anchor), 7 * week_number(anchor))
    records = (
        Feeds(spark, source, streaming=True)
        .data_mb()
        .withColumn("week_start", week_start)
    )
    stream = records.selectExpr(
        *SUBSCRIBER_KEY_COLUMNS,
        "week_start",
        "1 AS records",
        "data_mb",
        "data_mb AS max_record_mb",
    )
    process_micro_batches(stream, process_batch, output_root, [table.root], interval)
    return table.current().drop("event_month")


def stream_activity_spells(
    spark: SparkSession,
    source: Source,
    *,
    max_gap_days: int = 7,
    buckets: int = 16,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sessionise each subscriber's voice activity into spells, split at gaps over ``max_gap_days``.

    A late record may extend a stored spell or merge two. The ``spells`` table holds only the
    current version of each spell, partitioned by end month and subscriber hash bucket. A batch
    rewrites only the partitions in which it changes a spell.
    """
    output_root = resolve_output_dir(spark, output_dir, "stream_activity_spells")
    pin_settings(spark, output_root, max_gap_days=max_gap_days, buckets=buckets)
    table = StoredTable(
        spark, f"{output_root}/spells", SPELLS_SCHEMA, SPELL_PARTITION_COLUMNS
    )

    def merge_and_bucket(spells: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64(*SUBSCRIBER_KEY_COLUMNS), F.lit(buckets)).cast("int")
        return materialize(
            merge_spells(spells, max_gap_days).withColumn("bucket", bucket)
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= table.marks.get("batch", -1):
            return
        incoming = merge_and_bucket(build_daily_spells(batch))
        pruning_aggs = F.date_sub(F.min("first_date"), max_gap_days), F.collect_set(
            "bucket"
        )
        min_end_date, batch_buckets = incoming.agg(*pruning_aggs).first()
        partition_filter = (F.col("last_month") >= str(min_end_date)[:7]) & F.col(
            "bucket"
        ).isin(batch_buckets)
        candidates = filter_to_batch_subscribers(
            table.read().filter(partition_filter), incoming
        )
        mergeable = materialize(
            filter_mergeable_spells(candidates, incoming, max_gap_days)
        )
        merged = merge_and_bucket(mergeable.unionByName(incoming))
        affected_partitions = table.partitions_of(mergeable.unionByName(merged))
        unchanged = table.read(affected_partitions).join(
            mergeable, [*SUBSCRIBER_KEY_COLUMNS, "first_date"], "left_anti"
        )
        updated = unchanged.unionByName(merged).hint(
            "rebalance", *SPELL_PARTITION_COLUMNS
        )
        table.replace(affected_partitions, updated, {"batch": batch_id})

    voice = drop_sentinel_keys(Feeds(spark, source, streaming=True).voice())
    stream = voice.select(*SUBSCRIBER_DAY_KEYS, "total_og")
    process_micro_batches(stream, process_batch, output_root, [table.root], interval)
    return table.read().drop(*SPELL_PARTITION_COLUMNS)


def _aggregate_monthly_voice(parts: DataFrame) -> DataFrame:
    measures = *sum_columns(["records", *VOICE_MEASURES]), *max_columns(["last_date"])
    return parts.groupBy(*SUBSCRIBER_MONTH_KEYS).agg(*measures)


def _aggregate_weekly_data(parts: DataFrame, per: str = "rchg_p") -> DataFrame:
    measures = *sum_columns(["records", "data_mb"]), *max_columns(["max_record_mb"])
    weekly_totals = parts.groupBy("circle", per, "week_start").agg(*measures)
    return weekly_totals.withColumn("event_month", calendar_month("week_start"))
