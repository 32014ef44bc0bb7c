"""Per-subscriber aggregates of each feed, and the KPI tables built by joining them.

Every feed is aggregated to one row per key before it is joined. A hot key, such as a gateway number
with a third of all records, thus costs one partial row per task, and all joins share one partitioning.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.config import (
    KPIS,
    NOVEMBER_STUDY,
    RECHARGE_MEASURES,
    SUBSCRIBER_KEY_COLUMNS,
    USAGE_MEASURES_MB,
    VOICE_MEASURES,
    Study,
)
from packlens.functions.labels import collect_pack_set
from packlens.functions.measures import sum_columns
from packlens.operators.baskets import to_combo_keys
from packlens.operators.cleaning import with_event_month
from packlens.operators.cohort import filter_study_month, join_subscriber_attributes

SUBSCRIBER_DAY_KEYS = [*SUBSCRIBER_KEY_COLUMNS, "event_date"]
SUBSCRIBER_MONTH_KEYS = [*SUBSCRIBER_KEY_COLUMNS, "event_month"]


def totals(
    records: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum each measure per key."""
    return records.groupBy(*keys).agg(*sum_columns(measures))


def stack(*feeds: DataFrame) -> DataFrame:
    """Union feeds with different measures by name, filling missing numeric values with 0."""
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), feeds
    ).fillna(0)


def aggregate_monthly_voice(
    voice: DataFrame,
    study: Study = NOVEMBER_STUDY,
    voice_measures: Sequence[str] = VOICE_MEASURES,
) -> DataFrame:
    """Sum each subscriber's voice and SMS usage for the study month."""
    return totals(
        filter_study_month(voice, study), SUBSCRIBER_KEY_COLUMNS, voice_measures
    )


def aggregate_monthly_data(data: DataFrame, study: Study = NOVEMBER_STUDY) -> DataFrame:
    """Sum each subscriber's data volume for the study month."""
    return totals(filter_study_month(data, study), SUBSCRIBER_KEY_COLUMNS, ["data"])


def aggregate_monthly_decrement(
    decrements: DataFrame, study: Study = NOVEMBER_STUDY
) -> DataFrame:
    """Sum each subscriber's balance decrements for the study month, net of refunds."""
    return totals(
        filter_study_month(decrements, study), SUBSCRIBER_KEY_COLUMNS, ["decrement"]
    )


def with_recharge_measures(recharges: DataFrame) -> DataFrame:
    """Add bonus and non-bonus amount and count columns to each recharge."""
    bonus_flag = F.col("is_bonus").cast("bigint")
    non_bonus_flag = 1 - bonus_flag
    denomination = F.col("denomination")
    return recharges.withColumns(
        {
            "non_bonus_rchg_amt": (non_bonus_flag * denomination).cast("double"),
            "bonus_rchg_amt": (bonus_flag * denomination).cast("double"),
            "n_bonus_rchg_cnt": non_bonus_flag,
            "bonus_rchg_cnt": bonus_flag,
        }
    )


def aggregate_recharge_kpis(
    recharges: DataFrame, keys: Sequence[str] = SUBSCRIBER_KEY_COLUMNS
) -> DataFrame:
    """Aggregate the distinct packs (``items``) and four recharge measures per key in one pass."""
    return (
        with_recharge_measures(recharges)
        .groupBy(*keys)
        .agg(
            collect_pack_set(F.col("is_bonus")).alias("items"),
            *sum_columns(RECHARGE_MEASURES),
        )
    )


def aggregate_buyer_kpis(
    recharges: DataFrame, keys: Sequence[str] = SUBSCRIBER_KEY_COLUMNS
) -> DataFrame:
    """Return the pack combo and recharge measures for keys with at least one bonus recharge."""
    return to_combo_keys(
        aggregate_recharge_kpis(recharges, keys).filter("bonus_rchg_cnt > 0")
    )


def join_voice(subscribers: DataFrame, voice_totals: DataFrame) -> DataFrame:
    """Left join the voice and SMS totals, defaulting to 0 for unmatched subscribers."""
    return subscribers.join(voice_totals, SUBSCRIBER_KEY_COLUMNS, "left").fillna(
        0.0, voice_totals.columns
    )


def join_data(
    subscribers: DataFrame, data_totals: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the data volume. Unmatched subscribers are dropped, or get 0 in a left join."""
    return subscribers.join(data_totals, SUBSCRIBER_KEY_COLUMNS, how).fillna(
        0.0, ["data"]
    )


def join_decrement(subscribers: DataFrame, decrement_totals: DataFrame) -> DataFrame:
    """Inner join the balance decrements, dropping unmatched subscribers."""
    return subscribers.join(decrement_totals, SUBSCRIBER_KEY_COLUMNS)


def build_kpi_table(
    recharges: DataFrame,
    voice: DataFrame,
    data: DataFrame,
    master: DataFrame,
    study: Study = NOVEMBER_STUDY,
    voice_measures: Sequence[str] = VOICE_MEASURES,
) -> DataFrame:
    """Build one KPI row per tenured master row of each pack buyer with a data usage record."""
    buyers = aggregate_buyer_kpis(filter_study_month(recharges, study))
    buyers_with_data = join_data(buyers, aggregate_monthly_data(data, study))
    usage = join_voice(
        buyers_with_data, aggregate_monthly_voice(voice, study, voice_measures)
    )
    non_voice_kpis = [name for name in KPIS if name not in VOICE_MEASURES]
    enriched = join_subscriber_attributes(master, usage, study.min_aon)
    return enriched.select(
        *SUBSCRIBER_KEY_COLUMNS, "rchg_p", *voice_measures, *non_voice_kpis
    )


def aggregate_monthly_usage(voice: DataFrame, data_mb: DataFrame) -> DataFrame:
    """Aggregate usage, record counts and the latest file date per subscriber and calendar month."""
    return sum_monthly_usage(to_usage_partials(voice, data_mb))


def to_usage_partials(voice: DataFrame, data_mb: DataFrame) -> DataFrame:
    """Convert each record to a partial aggregate for ``aggregate_monthly_usage``."""
    records = stack(
        voice.withColumn("voice_count", F.lit(1)),
        data_mb.withColumn("data_count", F.lit(1)),
    )
    return with_event_month(records).withColumnRenamed("file_date", "last_file_date")


def sum_monthly_usage(parts: DataFrame, *further_keys: Column) -> DataFrame:
    """Merge partial aggregates of ``aggregate_monthly_usage``."""
    return parts.groupBy(*SUBSCRIBER_MONTH_KEYS, *further_keys).agg(
        *sum_columns([*USAGE_MEASURES_MB, "voice_count", "data_count"]),
        F.max("last_file_date").alias("last_file_date"),
    )


def get_monthly_revenue(revenue_records: DataFrame) -> DataFrame:
    """Return ``net_arpu`` per subscriber and calendar month, from records delivered the next month.

    Deduplicates by keeping the latest ``file_date``, breaking ties by the highest ``line_id``.
    """
    latest_arpu = F.max(F.struct("file_date", "line_id", "net_arpu"))["net_arpu"]
    monthly_records = with_event_month(
        revenue_records.withColumn("event_date", F.add_months("file_date", -1))
    )
    return monthly_records.groupBy(*SUBSCRIBER_MONTH_KEYS).agg(
        latest_arpu.alias("net_arpu")
    )


def build_monthly_kpi_table(
    recharges: DataFrame, voice: DataFrame, data_mb: DataFrame
) -> DataFrame:
    """Build combo, usage and recharge KPIs per pack buyer and month, with or without data usage."""
    buyers = aggregate_buyer_kpis(with_event_month(recharges), SUBSCRIBER_MONTH_KEYS)
    return (
        buyers.join(
            aggregate_monthly_usage(voice, data_mb), SUBSCRIBER_MONTH_KEYS, "left"
        )
        .fillna(0)
        .select(
            "circle",
            "event_month",
            "msisdn",
            "rchg_p",
            *USAGE_MEASURES_MB,
            (F.col("data_count") > 0).alias("has_data"),
            *RECHARGE_MEASURES,
        )
    )
