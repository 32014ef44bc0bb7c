"""Audits of the price lists that all other jobs use to classify recharges as packs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.config import (
    KL_DISPUTED_DENOMINATIONS,
    NOVEMBER_STUDY,
    SUBSCRIBER_KEY_COLUMNS,
    Study,
)
from packlens.feeds import Feeds
from packlens.functions.labels import label, collect_pack_set
from packlens.operators.cohort import keep_tenured
from packlens.plans.inputs import load_study_purchases
from packlens.session import materialize
from packlens.sources.landing import Source


def denomination_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report each denomination's classification, sales and date range for price list maintenance.

    Unlisted denominations are classified as packs, so a new talk-time price appears as a pack with
    a recent ``first_date`` and a large ``recharge_share``.
    """
    sales = materialize(
        Feeds(spark, source)
        .recharges()
        .groupBy("circle", "denomination", "is_bonus")
        .agg(
            F.count("*").alias("recharges"),
            F.count_distinct("msisdn").alias("buyers"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
    )
    circle_totals = sales.groupBy("circle").agg(
        F.sum("recharges").alias("all_recharges")
    )
    return sales.join(F.broadcast(circle_totals), "circle").select(
        "circle",
        "denomination",
        "is_bonus",
        (
            (F.col("circle") == "KL")
            & F.col("denomination").isin(*KL_DISPUTED_DENOMINATIONS)
        ).alias("is_disputed"),
        "recharges",
        "buyers",
        (F.col("recharges") / F.col("all_recharges")).alias("recharge_share"),
        "first_date",
        "last_date",
    )


def price_list_sensitivity(
    spark: SparkSession, source: Source, *, study: Study = NOVEMBER_STUDY
) -> DataFrame:
    """Find subscribers whose combo or cohort membership depends on which KL price list is used.

    Returns one row per tenured buyer of a disputed denomination, with their combo under each list.
    Those who bought no other pack have no ``kpi_combo`` and drop out of the cohort.
    """
    feeds = Feeds(spark, source, ["KL"])
    is_disputed = F.col("denomination").isin(*KL_DISPUTED_DENOMINATIONS)
    affected_buyers = (
        load_study_purchases(feeds.for_mining(), study)
        .groupBy(*SUBSCRIBER_KEY_COLUMNS)
        .agg(
            label(collect_pack_set()).alias("mining_combo"),
            label(collect_pack_set(~is_disputed)).alias("kpi_combo"),
            F.bool_and(is_disputed).alias("leaves_cohort"),
            F.count_if(is_disputed).alias("disputed_count"),
            F.sum(F.when(is_disputed, F.col("denomination"))).alias("disputed_amount"),
        )
        .filter("disputed_count > 0")
    )
    return keep_tenured(affected_buyers, feeds.master(), study.min_aon).drop("circle")
