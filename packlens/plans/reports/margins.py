"""Net revenue and margin by product."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packlens.feeds import Feeds
from packlens.operators.cleaning import with_event_month
from packlens.operators.kpis import SUBSCRIBER_MONTH_KEYS, get_monthly_revenue
from packlens.sources.landing import Source


def pack_margin_statement(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each subscriber's monthly net revenue to products in proportion to spend.

    ``product`` is a pack, "plain" for all talk time, or "none" for revenue from subscribers with no
    purchases, so product totals reconcile with the circle total. ``sales`` covers the
    ``subscribers`` with a revenue value, and ``unmatched_sales`` covers the rest. ``loss`` is the
    absolute sum of the negative allocations, and ``margin`` is net revenue divided by sales.
    """
    feeds = Feeds(spark, source)
    product = F.when(F.col("is_bonus"), F.col("denomination").cast("string")).otherwise(
        "plain"
    )
    spend = F.col("paid")
    allocated_revenue = F.col("part")
    has_revenue = F.isnotnull("net_arpu")
    product_spend_df = (
        with_event_month(feeds.recharges().filter("denomination > 0"))
        .groupBy(*SUBSCRIBER_MONTH_KEYS, product.alias("product"))
        .agg(F.sum("denomination").alias("paid"))
        .withColumn(
            "share",
            spend / F.sum(spend).over(Window.partitionBy(*SUBSCRIBER_MONTH_KEYS)),
        )
    )
    return (
        product_spend_df.join(
            get_monthly_revenue(feeds.revenue_lines()), SUBSCRIBER_MONTH_KEYS, "full"
        )
        .fillna({"product": "none", "paid": 0, "share": 1.0})
        .withColumn("part", F.zeroifnull("net_arpu") * F.col("share"))
        .groupBy("circle", "event_month", "product")
        .agg(
            F.count_if(has_revenue).alias("subscribers"),
            F.sum(F.when(has_revenue, spend).otherwise(0)).alias("sales"),
            F.sum(F.when(has_revenue, 0).otherwise(spend)).alias("unmatched_sales"),
            F.sum(allocated_revenue).alias("net_revenue"),
            F.sum(
                F.when(allocated_revenue < 0, -allocated_revenue).otherwise(0.0)
            ).alias("loss"),
        )
        .withColumn("margin", F.try_divide("net_revenue", "sales"))
    )
