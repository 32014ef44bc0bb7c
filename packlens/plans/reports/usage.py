"""Usage trends before and after pack purchases."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packlens.config import (
    MIN_AON,
    NOVEMBER_STUDY,
    POST_SNAPSHOT,
    PRE_SNAPSHOT,
    STUDY_MONTH,
    SUBSCRIBER_KEY_COLUMNS,
    USAGE_MEASURES_MB,
    VOICE_MEASURES,
    WEEK_ANCHOR,
    Study,
)
from packlens.feeds import Feeds
from packlens.functions.labels import NO_PACKS
from packlens.functions.measures import sum_columns
from packlens.functions.parsing import to_number
from packlens.functions.periods import month_start, months_spanned
from packlens.operators.cleaning import deduplicate_lines, filter_profile_snapshots
from packlens.operators.cohort import keep_tenured
from packlens.operators.combos import COMBO_KEYS
from packlens.operators.kpis import SUBSCRIBER_DAY_KEYS, stack, totals
from packlens.operators.weekly import (
    assign_week_buckets,
    week_range,
    compute_weekly_means,
)
from packlens.plans.inputs import load_cohort_combos, load_month_purchases
from packlens.session import materialize
from packlens.sources.landing import Source
from packlens.sources.layouts import PROFILE, PROFILE_MEASURES


def weekly_usage_by_combo(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = NOVEMBER_STUDY,
    anchor: date = WEEK_ANCHOR,
) -> DataFrame:
    """Compute each combo's mean usage per member for the seven weeks around ``anchor``.

    Every combo has a row for each of the seven weeks. The denominator is the combo's total
    ``members``, not the week's ``active_members``.
    """
    feeds = Feeds(spark, source)
    cohort_df = load_cohort_combos(feeds, study)
    usage_df = assign_week_buckets(
        _load_usage_between(feeds, *week_range(anchor)), anchor
    )
    weekly_usage_df = (
        totals(usage_df, [*SUBSCRIBER_KEY_COLUMNS, "week_no"], USAGE_MEASURES_MB)
        .join(cohort_df, SUBSCRIBER_KEY_COLUMNS)
        .groupBy(*COMBO_KEYS, "week_no")
        .agg(F.count("*").alias("active_members"), *sum_columns(USAGE_MEASURES_MB))
    )
    member_counts_df = cohort_df.groupBy(*COMBO_KEYS).agg(F.count("*").alias("members"))
    return compute_weekly_means(
        member_counts_df, weekly_usage_df, "members", USAGE_MEASURES_MB
    )


def usage_around_first_pack(
    spark: SparkSession,
    source: Source,
    *,
    month: str = STUDY_MONTH,
    min_aon: int = MIN_AON,
) -> DataFrame:
    """Compute mean weekly usage per buyer, relative to their first purchase of a pack in ``month``.

    Usage is pre-aggregated by day, so each purchase joins to at most eleven weeks of daily rows.
    """
    feeds = Feeds(spark, source)
    pack_keys = ["circle", "denomination"]
    first_purchases_df = (
        load_month_purchases(feeds, month)
        .groupBy(*SUBSCRIBER_KEY_COLUMNS, "denomination")
        .agg(F.min("event_date").alias("anchor"))
    )
    anchors_df = materialize(keep_tenured(first_purchases_df, feeds.master(), min_aon))
    (start_date, _), (_, end_date) = week_range(month_start(month)), week_range(
        month_start(month, 1)
    )
    usage_df = _load_usage_between(feeds, start_date, end_date)
    daily_df = totals(usage_df, SUBSCRIBER_DAY_KEYS, USAGE_MEASURES_MB).join(
        anchors_df, SUBSCRIBER_KEY_COLUMNS
    )
    weekly_usage_df = totals(
        assign_week_buckets(daily_df, F.col("anchor")),
        [*pack_keys, "week_no"],
        USAGE_MEASURES_MB,
    )
    buyer_counts_df = anchors_df.groupBy(*pack_keys).agg(F.count("*").alias("buyers"))
    return compute_weekly_means(
        buyer_counts_df, weekly_usage_df, "buyers", USAGE_MEASURES_MB
    )


def voice_by_latest_pack(
    spark: SparkSession,
    source: Source,
    *,
    min_aon: int = MIN_AON,
    validity_days: int = 30,
) -> DataFrame:
    """Attribute all voice and SMS usage to the latest pack purchased within ``validity_days``.

    Implements an as-of join by unioning usage and purchases, aggregating to one row per subscriber
    and day, and forward-filling the last purchase. Same-day ties go to the highest denomination.
    """
    feeds = Feeds(spark, source)
    purchases_df = feeds.packs().select(*SUBSCRIBER_DAY_KEYS, "denomination")
    daily_df = (
        feeds.voice()
        .unionByName(purchases_df, allowMissingColumns=True)
        .groupBy(*SUBSCRIBER_DAY_KEYS)
        .agg(
            F.count_if(F.isnull("denomination")).alias("records"),
            F.max("denomination").alias("bought"),
            *sum_columns(VOICE_MEASURES),
        )
    )
    running_window = Window.partitionBy(*SUBSCRIBER_KEY_COLUMNS).orderBy("event_date")
    last_purchase_date = F.max(F.when(F.isnotnull("bought"), F.col("event_date"))).over(
        running_window
    )
    latest_pack = F.last("bought", ignorenulls=True).over(running_window).cast("string")
    active_pack = F.when(
        F.datediff("event_date", last_purchase_date) < validity_days, latest_pack
    ).otherwise(NO_PACKS)
    return (
        keep_tenured(daily_df, feeds.master(), min_aon)
        .withColumn("pack", active_pack)
        .filter("records > 0")
        .transform(
            totals, [*SUBSCRIBER_KEY_COLUMNS, "pack"], ["records", *VOICE_MEASURES]
        )
        .groupBy("circle", "pack")
        .agg(
            *sum_columns(["records"]),
            F.count("*").alias("subscribers"),
            *sum_columns(VOICE_MEASURES),
        )
    )


def profile_change_by_combo(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = NOVEMBER_STUDY,
    pre: date = PRE_SNAPSHOT,
    post: date = POST_SNAPSHOT,
) -> DataFrame:
    """Compare each combo's profile measures between two snapshots, for subscribers present in both.

    A subscriber is included for a measure only if their last record in each snapshot has a numeric
    value for it. Unlike in usage counters, blanks are not treated as 0.
    """
    feeds = Feeds(spark, source, PROFILE.layouts)
    snapshots_df = filter_profile_snapshots(feeds.profiles(), pre, post)
    deduplicated_df = deduplicate_lines(
        snapshots_df, [*SUBSCRIBER_KEY_COLUMNS, "snapshot"], PROFILE_MEASURES
    )

    def get_snapshot_value(snapshot: str, measure: str) -> Column:
        value = F.when(F.col("snapshot") == snapshot, to_number(F.col(measure)))
        return F.max(value).alias(snapshot)

    measure_structs = [
        F.struct(
            F.lit(name).alias("measure"),
            get_snapshot_value("pre", name),
            get_snapshot_value("post", name),
        )
        for name in PROFILE_MEASURES
    ]
    return (
        deduplicated_df.groupBy(*SUBSCRIBER_KEY_COLUMNS)
        .agg(F.array(*measure_structs).alias("pairs"))
        .join(load_cohort_combos(feeds, study), SUBSCRIBER_KEY_COLUMNS)
        .select("rchg_p", F.inline("pairs"))
        .dropna()
        .groupBy("rchg_p", "measure")
        .agg(
            F.count("*").alias("subscribers"),
            F.avg("pre").alias("mean_pre"),
            F.avg("post").alias("mean_post"),
            F.count_if(F.col("post") > F.col("pre")).alias("risen"),
            F.count_if(F.col("post") < F.col("pre")).alias("fallen"),
        )
    )


def _load_usage_between(feeds: Feeds, start_date: date, end_date: date) -> DataFrame:
    period_feeds = feeds.during(*months_spanned(start_date, end_date))
    return stack(period_feeds.voice(), period_feeds.data_mb()).filter(
        F.col("event_date").between(start_date, end_date)
    )
