"""Usage and net revenue uplift from pack adoption."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.config import MIN_AON, STUDY_MONTH, SUBSCRIBER_KEY_COLUMNS, USAGE_MEASURES
from packlens.feeds import Feeds
from packlens.functions.labels import collect_pack_set
from packlens.functions.periods import month_start, shift_month
from packlens.operators.cohort import get_tenured_subscribers
from packlens.operators.kpis import get_monthly_revenue, stack
from packlens.operators.quantiles import melt
from packlens.operators.uplift import compute_matched_uplift, with_quantile_bins
from packlens.plans.inputs import load_two_month_events
from packlens.session import materialize
from packlens.sources.landing import Source

BINNED_COLUMNS = ["total_og", "data"]


def pack_usage_uplift(
    spark: SparkSession,
    source: Source,
    *,
    month: str = STUDY_MONTH,
    min_aon: int = MIN_AON,
    bands: int = 4,
) -> DataFrame:
    """Estimate the effect of pack adoption on each usage measure and on net revenue.

    Adopters are tenured subscribers who bought the pack in ``month`` but not in the previous month;
    controls bought it in neither. The groups are compared within strata based on the previous
    month: whether any pack was bought, and per-circle quantile bins (``bands``) of minutes and data.
    Returns one row per circle, adopted pack and ``measure``, with each group's mean month-over-month
    change and their difference (``uplift``). Data is in MB. Net revenue rows include only
    subscribers with a revenue value in both months.

    Subscribers self-select into packs, so the estimate is observational.
    """
    feeds = Feeds(spark, source)
    baseline_columns = [f"earlier_{name}" for name in BINNED_COLUMNS]
    subscribers = materialize(
        get_tenured_subscribers(feeds.master(), min_aon)
        .join(_compute_usage_changes(feeds, month), SUBSCRIBER_KEY_COLUMNS, "left")
        .fillna(0.0)
        .join(_compute_revenue_changes(feeds, month), SUBSCRIBER_KEY_COLUMNS, "left")
    )
    had_pack = F.zeroifnull(F.array_size("packs_before")) > 0
    stratum = F.struct(had_pack.alias("had_pack"), *baseline_columns)
    stratified_df = with_quantile_bins(subscribers, baseline_columns, bands).withColumn(
        "stratum", stratum
    )
    id_columns = ["circle", "stratum", "packs_before", "packs_after"]
    changes = melt(stratified_df, id_columns, [*USAGE_MEASURES, "net_arpu"], "measure")
    return compute_matched_uplift(changes.withColumnRenamed("value", "change"))


def _compute_usage_changes(feeds: Feeds, month: str) -> DataFrame:
    """Return each active subscriber's packs in both months, baseline usage and usage change."""
    is_current_month = F.col("event_date") >= month_start(month)
    recharges, voice, data = load_two_month_events(feeds, month)

    def sum_if(measure: str, condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col(measure))))

    def compute_change(measure: str) -> Column:
        return (
            sum_if(measure, is_current_month) - sum_if(measure, ~is_current_month)
        ).alias(measure)

    usage_events = stack(voice, data.withColumnRenamed("data_mb", "data"))
    baseline_aggs = [
        sum_if(name, ~is_current_month).alias(f"earlier_{name}")
        for name in BINNED_COLUMNS
    ]
    usage = usage_events.groupBy(*SUBSCRIBER_KEY_COLUMNS).agg(
        *baseline_aggs, *map(compute_change, USAGE_MEASURES)
    )
    pack_aggs = collect_pack_set(~is_current_month).alias(
        "packs_before"
    ), collect_pack_set(is_current_month).alias("packs_after")
    purchases = (
        recharges.filter("is_bonus").groupBy(*SUBSCRIBER_KEY_COLUMNS).agg(*pack_aggs)
    )
    return usage.join(purchases, SUBSCRIBER_KEY_COLUMNS, "full")


def _compute_revenue_changes(feeds: Feeds, month: str) -> DataFrame:
    """Return each subscriber's month-over-month change in net revenue."""

    def get_net_arpu(event_month: str) -> Column:
        return F.max(F.when(F.col("event_month") == event_month, F.col("net_arpu")))

    change = get_net_arpu(shift_month(month, 0)) - get_net_arpu(shift_month(month, -1))
    return (
        get_monthly_revenue(feeds.revenue_lines())
        .groupBy(*SUBSCRIBER_KEY_COLUMNS)
        .agg(change.alias("net_arpu"))
    )
