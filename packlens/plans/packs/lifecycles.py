"""Survival analysis of pack buyers and change point detection for pack sales."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packlens.config import MIN_AON, SUBSCRIBER_KEY_COLUMNS
from packlens.feeds import Feeds
from packlens.functions.periods import months_spanned
from packlens.operators.cleaning import drop_sentinel_keys
from packlens.operators.cohort import keep_tenured
from packlens.operators.joins import broadcast_if_small
from packlens.operators.kpis import SUBSCRIBER_DAY_KEYS, stack
from packlens.session import materialize
from packlens.sources.landing import Source

PACK_KEYS = ["circle", "denomination"]
PURCHASE_KEYS = [*SUBSCRIBER_DAY_KEYS, "denomination"]

OBSERVATION_START = date(2014, 10, 1)
OBSERVATION_END = date(2014, 12, 31)
SCORE_TIE_TOLERANCE = 1e-6


def pack_buyer_survival(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = OBSERVATION_START,
    last_day: date = OBSERVATION_END,
    silent_days: int = 30,
    min_aon: int = MIN_AON,
) -> DataFrame:
    """Estimate Kaplan-Meier survival curves for each pack's tenured buyers.

    A subscriber has churned if they have no recharge, voice or data event in the last
    ``silent_days`` of the period. Duration runs from the first purchase of the pack to the last
    event for churned buyers; all others are right-censored at ``last_day`` minus ``silent_days``.
    Returns one row per circle, pack and observed duration (``day_no``), with the number of buyers
    ``at_risk`` and the estimated probability of staying longer (``survival``).
    """
    feeds = Feeds(spark, source).during(*months_spanned(first_day, last_day))
    event_date = F.col("event_date")
    cutoff = F.lit(last_day - timedelta(silent_days))
    pack = F.when(F.col("is_bonus") & (event_date <= cutoff), F.col("denomination"))
    # A single shuffle yields one row per subscriber and pack, plus one for their other events.
    activity_ranges = (
        stack(feeds.recharges(), feeds.voice(), feeds.data())
        .filter(event_date.between(first_day, last_day))
        .groupBy(*SUBSCRIBER_KEY_COLUMNS, pack.alias("denomination"))
        .agg(F.min(event_date).alias("first"), F.max(event_date).alias("last"))
    )
    last_seen = F.col("last_seen")
    exit_count = F.col("leavers") + F.col("censored")
    duration_window = Window.partitionBy(*PACK_KEYS).orderBy("day_no")
    return (
        keep_tenured(activity_ranges, feeds.master(), min_aon)
        .withColumn(
            "last_seen", F.max("last").over(Window.partitionBy(*SUBSCRIBER_KEY_COLUMNS))
        )
        .dropna(subset="denomination")
        .groupBy(
            *PACK_KEYS, F.datediff(F.least(last_seen, cutoff), "first").alias("day_no")
        )
        .agg(
            F.count_if(last_seen <= cutoff).alias("leavers"),
            F.count_if(last_seen > cutoff).alias("censored"),
        )
        .withColumn(
            "at_risk", F.sum(exit_count).over(duration_window.orderBy(F.desc("day_no")))
        )
        .withColumn(
            "survival",
            F.product(1 - F.col("leavers") / F.col("at_risk")).over(duration_window),
        )
        .select(*PACK_KEYS, "day_no", "at_risk", "leavers", "censored", "survival")
    )


def pack_sales_shifts(spark: SparkSession, source: Source) -> DataFrame:
    """Find the strongest change point in each pack's share of purchases, such as a launch.

    Purchases are deduplicated by subscriber, date and pack. Every date in a circle except the first
    is a candidate split, and ``score`` is the G-test statistic comparing the pack's share before
    that date with its share from that date on. ``shift_date`` is the earliest top-scoring date.
    """
    purchases = drop_sentinel_keys(Feeds(spark, source).packs()).select(*PURCHASE_KEYS)
    daily_sales = materialize(
        purchases.distinct().groupBy(*PACK_KEYS, "event_date").count()
    )

    def build_split_counts(prefix: str, *partition_columns: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_columns)
        count_before = F.sum("count").over(window.orderBy("event_date")) - F.col(
            "count"
        )
        return {
            f"{prefix}_before": count_before,
            f"{prefix}_after": F.sum("count").over(window) - count_before,
        }

    daily_totals = daily_sales.groupBy("circle", "event_date").agg(
        F.sum("count").alias("count")
    )
    daily_totals = materialize(
        daily_totals.withColumns(build_split_counts("all", "circle")).drop("count")
    )
    shares = [
        F.expr(f"own_{period} / all_{period} AS share_{period}")
        for period in ("before", "after")
    ]
    change_point = F.struct(F.col("event_date").alias("shift_date"), "score", *shares)
    return (
        daily_sales.groupBy(*PACK_KEYS)
        .agg(F.sum("count").alias("purchases"))
        .join(broadcast_if_small(daily_totals), "circle")
        .join(daily_sales, [*PACK_KEYS, "event_date"], "left")
        .fillna(0, "count")
        .withColumns(build_split_counts("own", *PACK_KEYS))
        .filter("all_before > 0")
        .withColumn("score", _likelihood_ratio())
        .withColumn("best", F.max("score").over(Window.partitionBy(*PACK_KEYS)))
        .filter(F.col("score") >= F.col("best") - SCORE_TIE_TOLERANCE)
        .groupBy(*PACK_KEYS, "purchases")
        .agg(F.min(change_point).alias("shift"))
        .select(*PACK_KEYS, "purchases", "shift.*")
    )


def _likelihood_ratio() -> Column:
    """Return the G statistic for the 2x2 contingency table: pack vs. others, before vs. after."""
    pack_total = F.col("purchases")
    grand_total = F.col("all_before") + F.col("all_after")
    terms = []
    for period in ("before", "after"):
        pack_count = F.col(f"own_{period}")
        period_total = F.col(f"all_{period}")
        for observed, row_total in (pack_count, pack_total), (
            period_total - pack_count,
            grand_total - pack_total,
        ):
            expected = row_total * (period_total / grand_total)
            terms.append(
                F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
                    0.0
                )
            )
    return 2 * sum(terms)
