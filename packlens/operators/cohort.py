"""Study cohort selection: tenured subscribers, pack buyers and their intersection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.config import MIN_AON, SUBSCRIBER_KEY_COLUMNS, Study
from packlens.operators.cleaning import filter_month, filter_tenure
from packlens.operators.joins import join_skewed


def filter_study_month(records: DataFrame, study: Study) -> DataFrame:
    """Keep the records dated in the study's month."""
    return filter_month(records, study.month, study.year)


def get_bonus_buyers(bonus_recharges: DataFrame) -> DataFrame:
    """Return the distinct subscribers with a bonus recharge."""
    return bonus_recharges.select(*SUBSCRIBER_KEY_COLUMNS).distinct()


def get_max_tenure(master: DataFrame) -> DataFrame:
    """Return each subscriber's maximum ``aon`` across their master rows."""
    return master.groupBy(*SUBSCRIBER_KEY_COLUMNS).agg(F.max("aon").alias("aon"))


def get_tenured_subscribers(master: DataFrame, min_aon: int = MIN_AON) -> DataFrame:
    """Return the distinct subscribers with at least ``min_aon`` days of tenure in any master row."""
    return filter_tenure(master, min_aon).select(*SUBSCRIBER_KEY_COLUMNS).distinct()


def keep_tenured(
    summary: DataFrame, master: DataFrame, min_aon: int = MIN_AON
) -> DataFrame:
    """Filter a per-subscriber aggregate to tenured subscribers.

    The tenured keys are distinct, so an inner join keeps the same rows as a semi join. Catalyst
    pushes a semi join below the aggregation if it estimates the master to be small, but may still
    not broadcast it. Every record is then shuffled, and one task sorts all records of a hot key
    such as a gateway number.
    """
    tenured_df = summary.join(
        get_tenured_subscribers(master, min_aon), SUBSCRIBER_KEY_COLUMNS
    )
    return tenured_df.select(*summary.columns)


def cohort(master: DataFrame, buyers: DataFrame, min_aon: int = MIN_AON) -> DataFrame:
    """Return the distinct pack ``buyers`` who meet the minimum tenure."""
    return keep_tenured(get_bonus_buyers(buyers), master, min_aon)


def restrict_to_cohort(records: DataFrame, members: DataFrame) -> DataFrame:
    """Filter unaggregated feed records to cohort ``members`` with a skew-tolerant semi join."""
    return join_skewed(
        records,
        members.select(*SUBSCRIBER_KEY_COLUMNS),
        SUBSCRIBER_KEY_COLUMNS,
        "left_semi",
    )


def join_subscriber_attributes(
    master: DataFrame, buyers: DataFrame, min_aon: int = MIN_AON
) -> DataFrame:
    """Join ``net_arpu`` and ``aon`` from tenured master rows to the distinct ``buyers``.

    The other ``buyers`` columns come last. A subscriber gets one row per tenured master row.
    """
    attributes = filter_tenure(master, min_aon).select(
        *SUBSCRIBER_KEY_COLUMNS, "net_arpu", "aon"
    )
    return join_skewed(attributes, buyers, SUBSCRIBER_KEY_COLUMNS)
