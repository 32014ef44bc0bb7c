"""Pack range selection using greedy maximum coverage of buyers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packlens.config import NOVEMBER_STUDY, STUDY_MONTH, SUBSCRIBER_KEY_COLUMNS, Study
from packlens.feeds import Feeds
from packlens.functions.periods import shift_month
from packlens.operators.coverage import greedy_max_coverage
from packlens.operators.joins import broadcast_if_small
from packlens.operators.kpis import get_monthly_revenue
from packlens.plans.inputs import baskets_of
from packlens.session import materialize, create_local_dataframe
from packlens.sources.landing import Source

PACK_KEYS = ["circle", "denomination"]


def pack_range_selection(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = NOVEMBER_STUDY,
    revenue_month: str = STUDY_MONTH,
) -> DataFrame:
    """Rank each circle's packs by incremental buyer coverage to show how far its range can shrink.

    A cohort member is covered once any pack in their basket is selected. Each iteration
    (``pick_no``) selects the pack with the most uncovered buyers, until no pack adds coverage.
    Returns one row per pack with a positive price: its ``buyers``, the ``new_buyers`` it covers
    first, their net revenue in ``revenue_month``, and the cumulative share of the cohort covered.
    Unselected packs have a null ``pick_no`` and ``reach_share``.
    """
    feeds = Feeds(spark, source)
    is_revenue_month = F.col("event_month") == shift_month(revenue_month, 0)
    baskets = materialize(
        baskets_of(feeds, study)
        .join(
            get_monthly_revenue(feeds.revenue_lines()).filter(is_revenue_month),
            SUBSCRIBER_KEY_COLUMNS,
            "left",
        )
        .groupBy("circle", F.filter("items", lambda pack: pack > 0).alias("items"))
        .agg(F.count("*").alias("members"), F.sum("net_arpu").alias("revenue"))
    )
    selections = greedy_max_coverage(baskets).items()
    selection_rows = [
        (circle, pack, rank)
        for circle, packs in selections
        for rank, pack in enumerate(packs, 1)
    ]
    selection_df = create_local_dataframe(
        spark, selection_rows, "circle string, denomination bigint, pick_no int"
    )
    cohort_sizes = baskets.groupBy("circle").agg(F.sum("members").alias("cohort"))

    is_first_selected = F.col("pick_no") == F.min("pick_no").over(
        Window.partitionBy("circle", "items")
    )
    cumulative_buyers = F.sum("new_buyers").over(
        Window.partitionBy("circle").orderBy("pick_no")
    )
    return (
        baskets.withColumn("denomination", F.explode("items"))
        .join(broadcast_if_small(selection_df), PACK_KEYS, "left")
        .withColumn("is_first", is_first_selected)
        .groupBy(*PACK_KEYS)
        .agg(
            F.sum("members").alias("buyers"),
            F.max("pick_no").alias("pick_no"),
            F.expr("zeroifnull(sum(members) FILTER (WHERE is_first)) AS new_buyers"),
            F.expr("zeroifnull(sum(revenue) FILTER (WHERE is_first)) AS new_revenue"),
        )
        .join(F.broadcast(cohort_sizes), "circle")
        .withColumn(
            "reach_share",
            F.when(F.isnotnull("pick_no"), cumulative_buyers / F.col("cohort")),
        )
        .drop("cohort")
    )
