"""Sessionising activity into spells: runs of active days with no long gap between them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packlens.config import SUBSCRIBER_KEY_COLUMNS
from packlens.functions.measures import sum_columns
from packlens.functions.periods import calendar_month


def build_daily_spells(voice: DataFrame) -> DataFrame:
    """Aggregate voice records into a single-day spell per subscriber and date."""
    return (
        voice.groupBy(*SUBSCRIBER_KEY_COLUMNS, F.col("event_date").alias("first_date"))
        .agg(F.count("*").alias("records"), *sum_columns(["total_og"]))
        .withColumn("last_date", F.col("first_date"))
    )


def merge_spells(spells: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge spells that overlap or are at most ``max_gap_days`` apart, and add ``last_month``.

    A subscriber has at most a few spells per day, so the date range bounds the window size.
    """
    subscriber_window = Window.partitionBy(*SUBSCRIBER_KEY_COLUMNS).orderBy(
        "first_date"
    )
    previous_end = F.max("last_date").over(
        subscriber_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.withColumn(
            "is_new", F.datediff("first_date", previous_end) > max_gap_days
        )
        .withColumn("spell", F.count_if("is_new").over(subscriber_window))
        .groupBy(*SUBSCRIBER_KEY_COLUMNS, "spell")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            *sum_columns(["records", "total_og"]),
        )
        .withColumn("last_month", calendar_month("last_date"))
        .drop("spell")
    )


def filter_mergeable_spells(
    spells: DataFrame, other_spells: DataFrame, max_gap_days: int
) -> DataFrame:
    """Return the ``spells`` that ``merge_spells`` would merge with any of ``other_spells``."""
    padded_ranges = other_spells.select(
        *(F.col(name).alias(f"other_{name}") for name in SUBSCRIBER_KEY_COLUMNS),
        F.date_sub("first_date", max_gap_days).alias("earliest"),
        F.date_add("last_date", max_gap_days).alias("latest"),
    )
    same_subscriber = [
        F.col(name) == F.col(f"other_{name}") for name in SUBSCRIBER_KEY_COLUMNS
    ]
    overlaps = F.expr("first_date <= latest AND last_date >= earliest")
    return spells.join(padded_ranges, [*same_subscriber, overlaps], "left_semi")
