"""Exports of each cohort member's purchases, classified using the mining price lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.config import NOVEMBER_STUDY, SUBSCRIBER_KEY_COLUMNS, Study
from packlens.feeds import Feeds
from packlens.functions.labels import label
from packlens.operators.baskets import (
    number_repeat_purchases,
    build_numbered_baskets,
    count_purchases,
    build_recharge_lists,
)
from packlens.operators.cohort import restrict_to_cohort, get_tenured_subscribers
from packlens.plans.inputs import baskets_of, purchase_counts_of, load_study_purchases
from packlens.session import materialize, resolve_output_dir
from packlens.sources.landing import Source
from packlens.sources.sinks import write_basket_lines


def basket_export(
    spark: SparkSession,
    source: Source,
    *,
    circle: str = "KL",
    study: Study = NOVEMBER_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each cohort member's distinct packs as one basket line, without the subscriber key.

    Packs are sorted in ascending order, and identical baskets are not deduplicated. The returned
    DataFrame includes the key.
    """
    baskets = materialize(
        baskets_of(Feeds(spark, source, [circle]).for_mining(), study)
    )
    write_basket_lines(baskets, resolve_output_dir(spark, output_dir, "basket_export"))
    return baskets.select(
        "msisdn",
        label("items", ",").alias("basket"),
        F.size("items").alias("pack_count"),
    )


def keyed_recharge_lists(
    spark: SparkSession,
    source: Source,
    *,
    circle: str = "KL",
    study: Study = NOVEMBER_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one line per cohort member with their key and all pack purchases, including repeats.

    The returned DataFrame has the same list in ``denominations`` and its length in ``purchases``.
    """
    recharge_lists = materialize(
        build_recharge_lists(purchase_counts_of(Feeds(spark, source, [circle]), study))
    )
    write_basket_lines(
        recharge_lists,
        resolve_output_dir(spark, output_dir, "keyed_recharge_lists"),
        with_key=True,
    )
    return recharge_lists.select(
        "msisdn",
        F.col("items").alias("denominations"),
        F.size("items").cast("bigint").alias("purchases"),
    )


def numbered_repeat_purchases(
    spark: SparkSession,
    source: Source,
    *,
    circle: str = "KL",
    study: Study = NOVEMBER_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Number each cohort member's purchases of a pack so that repeats become distinct items.

    Returns every purchase with its item, and writes each member's items as one basket line.
    """
    feeds = Feeds(spark, source, [circle])
    study_purchases = load_study_purchases(feeds.for_mining(), study)
    cohort_purchases = materialize(
        restrict_to_cohort(
            study_purchases.select(
                "line_id", *SUBSCRIBER_KEY_COLUMNS, "event_date", "denomination"
            ),
            get_tenured_subscribers(feeds.master(), study.min_aon),
        )
    )
    job_dir = resolve_output_dir(spark, output_dir, "numbered_repeat_purchases")
    write_basket_lines(
        build_numbered_baskets(count_purchases(cohort_purchases)), job_dir
    )
    return number_repeat_purchases(cohort_purchases).drop("circle")
