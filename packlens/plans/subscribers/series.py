"""Daily and weekly time series per subscriber."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packlens.config import (
    NOVEMBER_STUDY,
    RECHARGE_MEASURES,
    SUBSCRIBER_KEY_COLUMNS,
    USAGE_MEASURES_MB,
    VOICE_MEASURES,
    WEEK_ANCHOR,
    Study,
)
from packlens.feeds import Feeds
from packlens.functions.measures import round_to_cents
from packlens.functions.periods import months_spanned
from packlens.operators.cleaning import with_event_month, drop_sentinel_keys
from packlens.operators.kpis import (
    SUBSCRIBER_DAY_KEYS,
    stack,
    totals,
    with_recharge_measures,
)
from packlens.operators.weekly import week_range, aggregate_weekly_kpis
from packlens.plans.inputs import members_of
from packlens.session import materialize, resolve_output_dir
from packlens.sources.landing import Source
from packlens.sources.layouts import DECREMENT
from packlens.sources.sinks import write_delimited
from packlens.sources.table import MONTH_PARTITION_COLUMNS, overwrite_table


def weekly_kpi_export(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = NOVEMBER_STUDY,
    anchor: date = WEEK_ANCHOR,
    output_dir: str | None = None,
) -> DataFrame:
    """Export each member's seven weekly sums around ``anchor`` for voice, SMS, data and decrements.

    The output is headerless and partitioned by circle and KPI. Each row holds the key followed by
    the seven sums.
    """
    series = materialize(build_weekly_series(Feeds(spark, source), study, anchor))
    output_path = resolve_output_dir(spark, output_dir, "weekly_kpi_export")
    write_delimited(series, output_path, partition_by=["circle", "kpi"])
    return series


def build_weekly_series(
    feeds: Feeds, study: Study = NOVEMBER_STUDY, anchor: date = WEEK_ANCHOR
) -> DataFrame:
    """Return weekly sums of all eight measures for the cohort's members."""
    period_feeds = feeds.during(*months_spanned(*week_range(anchor)))
    members = members_of(feeds, study)
    return (
        aggregate_weekly_kpis(period_feeds.voice(), members, VOICE_MEASURES, anchor)
        .unionByName(
            aggregate_weekly_kpis(period_feeds.data(), members, ["data"], anchor)
        )
        .unionByName(
            aggregate_weekly_kpis(
                period_feeds.decrements(), members, ["decrement"], anchor
            )
        )
    )


def daily_subscriber_facts(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Write a fact table with one row per subscriber and day, partitioned by circle and month.

    The four event feeds are unioned and aggregated in a single shuffle instead of being joined.
    """
    feeds = Feeds(spark, source)
    events = stack(
        feeds.voice(),
        feeds.data_mb(),
        feeds.decrements(),
        with_recharge_measures(feeds.recharges()),
    )
    facts = totals(
        events,
        SUBSCRIBER_DAY_KEYS,
        [*USAGE_MEASURES_MB, "decrement", *RECHARGE_MEASURES],
    )
    output_path = resolve_output_dir(spark, output_dir, "daily_subscriber_facts")
    return overwrite_table(
        with_event_month(facts), output_path, MONTH_PARTITION_COLUMNS
    ).drop("event_month")


def daily_balance_movement(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily talk-time top-ups, balance decrements and the running net per subscriber.

    Pack purchases do not credit the balance. Records are aggregated by day first, so the window
    has at most one row per subscriber and day.
    """
    feeds = Feeds(spark, source, DECREMENT.layouts)
    top_ups = feeds.recharges().filter(~F.col("is_bonus"))
    movements = stack(
        top_ups.select(
            *SUBSCRIBER_DAY_KEYS,
            round_to_cents(F.col("denomination")).alias("credited"),
        ),
        feeds.decrements().select(
            *SUBSCRIBER_DAY_KEYS, round_to_cents(F.col("decrement")).alias("debited")
        ),
    )
    credited = F.col("credited")
    debited = F.col("debited")
    running_window = Window.partitionBy(*SUBSCRIBER_KEY_COLUMNS).orderBy("event_date")
    return totals(
        drop_sentinel_keys(movements), SUBSCRIBER_DAY_KEYS, ["credited", "debited"]
    ).select(
        "msisdn",
        "event_date",
        round_to_cents(credited).alias("credited"),
        round_to_cents(debited).alias("debited"),
        round_to_cents(F.sum(credited - debited).over(running_window)).alias(
            "running_net"
        ),
    )
