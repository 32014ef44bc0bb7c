"""Frequent itemset mining on subscribers' monthly pack baskets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.config import (
    CIRCLES,
    MIN_AON,
    MIN_SUPPORT,
    NOVEMBER_STUDY,
    STUDY_MONTH,
    USAGE_MEASURES,
    Study,
)
from packlens.feeds import Feeds
from packlens.functions.labels import natural_sort, label, parse_combo_packs
from packlens.functions.measures import sum_columns
from packlens.functions.periods import month_number, shift_month
from packlens.operators.baskets import baskets
from packlens.operators.cleaning import filter_months, with_event_month
from packlens.operators.cohort import keep_tenured
from packlens.operators.combos import compute_combo_sizes
from packlens.operators.kpis import SUBSCRIBER_MONTH_KEYS
from packlens.operators.patterns import (
    format_patterns,
    mine_frequent_itemsets,
    mine_repeat_itemsets,
    join_contained_itemsets,
    mark_closed_and_maximal,
    track_patterns,
)
from packlens.plans.inputs import baskets_of, load_pooled_rows, purchase_counts_of
from packlens.session import resolve_output_dir
from packlens.sources.delimited import scan_baskets
from packlens.sources.landing import Source
from packlens.sources.sinks import write_basket_lines


def pack_patterns(
    spark: SparkSession,
    source: Source,
    *,
    circle: str = "KL",
    study: Study = NOVEMBER_STUDY,
    min_support: float = MIN_SUPPORT,
    mining_partitions: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a circle's basket files from raw recharges and mine them for frequent itemsets.

    Returns one row per itemset that meets ``min_support``, with its label in ``pattern`` and its
    exact basket count in ``freq``. ``mining_partitions`` sets the mining parallelism and defaults
    to the number of input partitions.
    """
    job_dir = resolve_output_dir(spark, output_dir, "pack_patterns")
    write_basket_lines(
        baskets_of(Feeds(spark, source, [circle]).for_mining(), study), job_dir
    )
    return basket_file_patterns(
        spark, job_dir, min_support=min_support, mining_partitions=mining_partitions
    )


def basket_file_patterns(
    spark: SparkSession,
    source: str,
    *,
    min_support: float = MIN_SUPPORT,
    mining_partitions: int | None = None,
    separator: str = "_",
) -> DataFrame:
    """Mine frequent itemsets from the basket files matching the glob ``source``.

    Items are arbitrary strings. Use a different label ``separator`` for files written by
    ``numbered_repeat_purchases``, since their items already contain an underscore.
    """
    itemsets = mine_frequent_itemsets(
        scan_baskets(spark, source), [], min_support, mining_partitions
    )
    return format_patterns(
        itemsets.withColumn("items", natural_sort()), separator=separator
    )


def repeat_pack_patterns(
    spark: SparkSession,
    source: Source,
    *,
    circle: str = "KL",
    study: Study = NOVEMBER_STUDY,
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Mine frequent itemsets, treating repeat purchases of a pack as distinct numbered items.

    The pattern ``14_1,14_2,149_1`` means at least two purchases of pack 14 and one of pack 149.
    """
    purchase_counts = purchase_counts_of(Feeds(spark, source, [circle]), study)
    return format_patterns(
        mine_repeat_itemsets(purchase_counts, min_support), separator=","
    )


def closed_pack_patterns(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = NOVEMBER_STUDY,
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Flag each circle's closed and maximal frequent itemsets; the others are redundant.

    An itemset is closed if no proper superset has the same support, and maximal if no proper
    superset is frequent.
    """
    itemsets = mine_frequent_itemsets(
        baskets_of(Feeds(spark, source), study), ["circle"], min_support
    )
    return format_patterns(mark_closed_and_maximal(itemsets, ["circle"]), ["circle"])


def pattern_circle_contrast(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = NOVEMBER_STUDY,
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Compare support across circles for every itemset that is frequent in either.

    Counts are exact even below ``min_support``, and packs are matched by denomination.
    ``frequent_in`` is the circle name or "both".
    """
    member_baskets = baskets_of(Feeds(spark, source), study)
    support_by_circle = track_patterns(
        member_baskets, [], "circle", CIRCLES, min_support
    )
    circle = F.col("circle")
    pivot_aggs = [
        F.max(F.when(circle == name, F.col(metric))).alias(f"{name.lower()}_{metric}")
        for metric in ("freq", "support")
        for name in CIRCLES
    ]
    frequent_circle = F.max(F.when(F.col("is_frequent"), circle))
    return support_by_circle.groupBy(label("items").alias("pattern")).agg(
        *pivot_aggs,
        F.when(F.bool_and("is_frequent"), "both")
        .otherwise(frequent_circle)
        .alias("frequent_in"),
    )


def pattern_monthly_trend(
    spark: SparkSession,
    source: Source,
    *,
    month: str = STUDY_MONTH,
    min_aon: int = MIN_AON,
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Track frequent itemsets over the three months centered on ``month``.

    An itemset that is frequent in any month gets a row for all three, with exact counts even below
    ``min_support``, so that emerging and declining itemsets are visible.
    """
    months = [shift_month(month, offset) for offset in (-1, 0, 1)]
    feeds = Feeds(spark, source).during(*map(month_number, months))
    purchases = with_event_month(filter_months(feeds.packs(), months[0], months[-1]))
    monthly_baskets = keep_tenured(
        baskets(purchases, SUBSCRIBER_MONTH_KEYS), feeds.master(), min_aon
    )
    return track_patterns(
        monthly_baskets, ["circle"], "event_month", months, min_support
    ).select(
        "circle",
        label("items").alias("pattern"),
        "event_month",
        "baskets",
        "freq",
        "support",
        "is_frequent",
    )


def pattern_usage_profile(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = NOVEMBER_STUDY,
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Compute mean usage and net revenue of subscribers whose basket contains each frequent itemset.

    KPI rows are pre-aggregated by combo, so itemsets are joined to combos rather than subscribers.
    """
    feeds = Feeds(spark, source)
    itemsets = mine_frequent_itemsets(baskets_of(feeds, study), ["circle"], min_support)
    subsets = itemsets.selectExpr("circle", "items AS subset", "freq")
    measures = [*USAGE_MEASURES, "bonus_rchg_amt"]
    combo_totals = compute_combo_sizes(
        load_pooled_rows(feeds, study),
        *sum_columns([*measures, "net_arpu"]),
        F.count("net_arpu").alias("with_revenue"),
        F.count_if(F.col("net_arpu") > 0).alias("positive"),
    )
    itemset_totals = (
        join_contained_itemsets(
            combo_totals.withColumn("items", parse_combo_packs()), subsets, ["circle"]
        )
        .groupBy("circle", "subset")
        .agg(*sum_columns(["size", *measures, "net_arpu", "with_revenue", "positive"]))
    )
    return subsets.join(itemset_totals, ["circle", "subset"], "left").select(
        "circle",
        label("subset").alias("pattern"),
        "freq",
        F.zeroifnull("size").alias("kpi_rows"),
        *(F.try_divide(name, "size").alias(name) for name in measures),
        F.try_divide("net_arpu", "with_revenue").alias("net_arpu"),
        F.try_divide("positive", "size").alias("positive_share"),
    )
