"""Approximate aggregations using mergeable sketches, whose size does not grow with the input."""

import math
from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packlens.config import KPIS, NOVEMBER_STUDY, SUBSCRIBER_KEY_COLUMNS, Study
from packlens.feeds import Feeds, union_feeds
from packlens.functions.labels import ALL
from packlens.functions.periods import calendar_month
from packlens.operators.cleaning import drop_sentinel_keys
from packlens.operators.kpis import SUBSCRIBER_DAY_KEYS, stack, totals
from packlens.plans.inputs import load_pooled_rows
from packlens.session import materialize, resolve_output_dir, create_local_dataframe
from packlens.sources.landing import Source
from packlens.sources.layouts import EVENT_FEEDS
from packlens.sources.table import overwrite_table

# Maximum rank error of an estimated KPI percentile, as a fraction of the value count.
KPI_RANK_ERROR = 0.00025
# The rank error of a daily quantile is at most the subscriber count divided by this value.
DAILY_ACCURACY = 1_000
# HyperLogLog sketches with 2^14 buckets take 16 KB and have a standard error of 0.8%.
HLL_BITS = 14
# Counters per potential heavy hitter; keeps the count error below 6% of the threshold.
CANDIDATES_PER_HEAVY_HITTER = 50
MERGE_TASKS = 512


def approx_kpi_percentiles(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = NOVEMBER_STUDY,
    pcts: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate each KPI's clipping bounds and quartiles without sorting, within 0.1% rank error."""
    pooled_df = materialize(load_pooled_rows(Feeds(spark, source), study).select(*KPIS))
    counts = pooled_df.agg(*map(F.count, KPIS)).first()
    # approxQuantile merges sketches by tree aggregation; a global aggregate would use one task.
    estimates = pooled_df.approxQuantile(
        KPIS, [pct / 100 for pct in pcts], KPI_RANK_ERROR
    )
    rows = [
        (kpi, pct, count, estimate)
        for kpi, count, quantiles in zip(KPIS, counts, estimates)
        for pct, estimate in zip_longest(pcts, quantiles)
    ]
    return create_local_dataframe(
        spark, rows, "kpi string, pct int, value_count bigint, estimate double"
    )


def approx_daily_usage_quantiles(
    spark: SparkSession, source: Source, *, pcts: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of subscriber data usage per circle and day.

    Percentiles are computed over each subscriber's daily total in MB, within 0.1% rank error.
    The sentinel key is excluded because it represents many subscribers.
    """
    daily_usage = totals(
        drop_sentinel_keys(Feeds(spark, source).data_mb()),
        SUBSCRIBER_DAY_KEYS,
        ["data_mb"],
    )
    estimates = F.percentile_approx(
        "data_mb", [pct / 100 for pct in pcts], DAILY_ACCURACY
    )
    exploded_estimates = F.inline(F.arrays_zip(F.lit(list(pcts)), "estimates"))
    return (
        daily_usage.groupBy("circle", "event_date")
        .agg(F.count("*").alias("subscribers"), estimates.alias("estimates"))
        .select("*", exploded_estimates.alias("pct", "estimate_mb"))
        .select("circle", "event_date", "pct", "subscribers", "estimate_mb")
    )


def approx_pack_reach(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate each pack's distinct buyers per month, with totals over packs and months.

    Persists one HLL sketch per circle, pack and month, and derives all totals from that table.
    """
    sketches = (
        drop_sentinel_keys(Feeds(spark, source).packs())
        .groupBy("circle", "denomination", calendar_month().alias("event_month"))
        .agg(
            F.count("*").alias("recharges"),
            F.hll_sketch_agg("msisdn", HLL_BITS).alias("sketch"),
        )
    )
    table_dir = resolve_output_dir(spark, output_dir, "approx_pack_reach")
    return roll_up_reach_sketches(overwrite_table(sketches, table_dir))


def roll_up_reach_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up the sketches written by ``approx_pack_reach`` across packs, months and both."""
    pack_col = "denomination"
    month_col = "event_month"
    grouping_sets = [
        ["circle", pack_col, month_col],
        ["circle", pack_col],
        ["circle", month_col],
        ["circle"],
    ]
    return (
        sketches.groupingSets(grouping_sets, "circle", pack_col, month_col)
        .agg(
            F.sum("recharges").alias("recharges"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
        .select(
            "circle",
            F.coalesce(F.col(pack_col).cast("string"), F.lit(ALL)).alias("pack"),
            F.coalesce(month_col, F.lit(ALL)).alias("period"),
            "recharges",
            F.hll_sketch_estimate("sketch").alias("buyers"),
        )
    )


def approx_rolling_active_subscribers(
    spark: SparkSession, source: Source, *, spans: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct active subscribers for each day over trailing windows of ``spans`` days.

    Builds one HLL sketch per circle and day, then unions the daily sketches within each window.
    """
    feeds = Feeds(spark, source)
    daily_sketches = (
        drop_sentinel_keys(stack(feeds.recharges(), feeds.voice(), feeds.data()))
        .groupBy("circle", "event_date")
        .agg(F.hll_sketch_agg("msisdn", HLL_BITS).alias("sketch"))
    )
    date_window = Window.partitionBy("circle").orderBy(F.unix_date("event_date"))

    def estimate_active_count(span: int) -> Column:
        merged_sketch = F.hll_union_agg("sketch").over(
            date_window.rangeBetween(1 - span, 0)
        )
        return F.hll_sketch_estimate(merged_sketch).alias(f"active_{span}d")

    return daily_sketches.select(
        "circle", "event_date", *map(estimate_active_count, spans)
    )


def approx_heavy_keys(
    spark: SparkSession, source: Source, *, min_share: float = 0.005
) -> DataFrame:
    """Find heavy hitters (e.g. gateways, the sentinel key) with ``min_share`` of a feed's records.

    The threshold is lowered by 10% so that sketch error cannot cause false negatives. Per-partition
    sketches are merged in two stages so that no single task has to read them all.
    """
    feeds = Feeds(spark, source)
    threshold = 0.9 * min_share
    max_items_tracked = math.ceil(CANDIDATES_PER_HEAVY_HITTER / min_share)
    combine_expr = f"approx_top_k_combine(sketch, {max_items_tracked})"
    return (
        union_feeds(
            EVENT_FEEDS, lambda feed: feeds.valid(feed).select(*SUBSCRIBER_KEY_COLUMNS)
        )
        .groupBy("feed", "circle", F.spark_partition_id() % MERGE_TASKS)
        .agg(
            F.count("*").alias("records"),
            F.expr(f"approx_top_k_accumulate(msisdn, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy("feed", "circle")
        .agg(
            F.sum("records").alias("feed_records"),
            F.expr(
                f"approx_top_k_estimate({combine_expr}, {math.ceil(2 / threshold)})"
            ).alias("leaders"),
        )
        .select("*", F.inline("leaders"))
        .filter(F.col("count") >= threshold * F.col("feed_records"))
        .selectExpr(
            "feed", "circle", "item AS msisdn", "feed_records", "count AS records"
        )
    )
