"""Month-over-month net revenue bridge."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packlens.config import SUBSCRIBER_KEY_COLUMNS
from packlens.feeds import Feeds
from packlens.operators.baskets import baskets
from packlens.operators.cleaning import with_event_month
from packlens.operators.kpis import SUBSCRIBER_MONTH_KEYS, get_monthly_revenue
from packlens.sources.landing import Source


def net_revenue_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Break down the month-over-month change in net revenue by subscriber movement.

    Consecutive months are compared only if the circle has revenue data for both. Each subscriber
    with a revenue record in either gets one ``movement``: "arrived" or "left" if one month is
    missing, otherwise "no_packs", "started", "stopped", "same", "widened", "narrowed" or "switched"
    based on their packs. A month's ``revenue_change`` values sum to the circle's total change.
    """
    feeds = Feeds(spark, source)
    monthly_baskets = baskets(with_event_month(feeds.packs()), SUBSCRIBER_MONTH_KEYS)
    subscriber_months = get_monthly_revenue(feeds.revenue_lines()).join(
        monthly_baskets, SUBSCRIBER_MONTH_KEYS, "left"
    )
    # Emit each row twice: as "after" for its own month and as "before" for the next month.
    exploded_df = subscriber_months.select(
        *SUBSCRIBER_KEY_COLUMNS,
        F.explode(F.array(F.lit(0), F.lit(1))).alias("age"),
        F.struct("net_arpu", "items").alias("figures"),
        F.col("event_month").cast("date").alias("reported"),
    ).withColumn("event_date", F.add_months("reported", F.col("age")))

    def get_lagged_values(lag_months: int) -> Column:
        return F.max(F.when(F.col("age") == lag_months, F.col("figures")))

    month_window = Window.partitionBy("circle", "event_month")
    movement = F.col("movement")
    has_period_data = [
        F.bool_or(movement != excluded).over(month_window)
        for excluded in ("arrived", "left")
    ]
    return (
        with_event_month(exploded_df)
        .groupBy(*SUBSCRIBER_MONTH_KEYS)
        .agg(get_lagged_values(1).alias("before"), get_lagged_values(0).alias("after"))
        .groupBy("circle", "event_month", _classify_movement().alias("movement"))
        .agg(
            F.count("*").alias("subscribers"),
            F.zeroifnull(F.sum("before.net_arpu")).alias("revenue_before"),
            F.zeroifnull(F.sum("after.net_arpu")).alias("revenue_after"),
        )
        .withColumn("revenue_change", F.col("revenue_after") - F.col("revenue_before"))
        .withColumn("is_compared", has_period_data[0] & has_period_data[1])
        .filter("is_compared")
        .drop("is_compared")
    )


def _classify_movement() -> Column:
    """Return the first movement category that matches the ``before`` and ``after`` structs."""
    packs_before = F.col("before.items")
    packs_after = F.col("after.items")
    has_added_packs = F.size(F.array_except(packs_after, packs_before)) > 0
    has_dropped_packs = F.size(F.array_except(packs_before, packs_after)) > 0
    return (
        F.when(F.isnull("before"), "arrived")
        .when(F.isnull("after"), "left")
        .when(packs_before.isNull() & packs_after.isNull(), "no_packs")
        .when(packs_before.isNull(), "started")
        .when(packs_after.isNull(), "stopped")
        .when(has_added_packs & has_dropped_packs, "switched")
        .when(has_added_packs, "widened")
        .when(has_dropped_packs, "narrowed")
        .otherwise("same")
    )
