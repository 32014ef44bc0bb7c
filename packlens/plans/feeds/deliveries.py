"""Impact of late-arriving and duplicate records on monthly totals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packlens.feeds import Feeds, union_feeds
from packlens.operators.cleaning import STATUS_VALID, with_event_month
from packlens.operators.kpis import SUBSCRIBER_DAY_KEYS
from packlens.plans.feeds.audits import CONTROL_TOTAL_COLUMNS
from packlens.sources.landing import Source
from packlens.sources.layouts import EVENT_FEEDS, Feed

FEED_MONTH_KEYS = ["feed", "circle", "event_month"]


def delivery_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Report data completeness by days since month end, to help decide when to close a month.

    Returns one row per feed, circle, month and ``days_after`` month end on which valid records
    arrived. Deliveries within the month count as day 0. ``complete_share`` is cumulative.
    """
    feeds = Feeds(spark, source)
    columns = ["circle", "event_date", "file_date"]
    days_after = F.greatest(F.datediff("file_date", F.last_day("event_date")), F.lit(0))
    month_window = Window.partitionBy(*FEED_MONTH_KEYS)
    running_total = F.sum("records").over(month_window.orderBy("days_after"))
    return (
        union_feeds(EVENT_FEEDS, lambda feed: feeds.valid(feed).select(*columns))
        .transform(with_event_month)
        .groupBy(*FEED_MONTH_KEYS, days_after.alias("days_after"))
        .agg(F.count("*").alias("records"))
        .withColumn(
            "complete_share", running_total / F.sum("records").over(month_window)
        )
    )


def repeated_record_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Report how much exact duplicate records contribute to each month's totals.

    Other jobs do not deduplicate. Records without a time of day can be identical by chance, so
    ``repeated_share`` is an upper bound on what redelivery adds to a feed's control total.
    """
    feeds = Feeds(spark, source)

    def fingerprint_records(feed: Feed) -> DataFrame:
        valid_df = feeds.checked(feed).filter(F.col("status") == STATUS_VALID)
        has_raw_line = "line" in valid_df.schema["record"].dataType.names
        fields = ("line",) if has_raw_line else feed.split_columns
        hash_inputs = [F.coalesce(f"record.{name}", F.lit("")) for name in fields]
        return valid_df.select(
            *SUBSCRIBER_DAY_KEYS,
            F.col(CONTROL_TOTAL_COLUMNS[feed.name]).cast("double").alias("figure"),
            F.xxhash64(*hash_inputs).alias("fingerprint"),
        )

    records = union_feeds(EVENT_FEEDS, fingerprint_records)
    row_count = F.col("count")
    control_value = F.col("figure")
    return (
        with_event_month(records.groupBy(*records.columns).count())
        .groupBy(*FEED_MONTH_KEYS)
        .agg(
            F.sum(row_count).alias("records"),
            F.sum(row_count - 1).alias("repeats"),
            F.sum(row_count * control_value).alias("total"),
            F.sum((row_count - 1) * control_value).alias("repeated_total"),
        )
        .withColumn("repeated_share", F.try_divide("repeated_total", "total"))
    )
