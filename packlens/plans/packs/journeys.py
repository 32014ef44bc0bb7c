"""Purchase sequences, repurchase gaps, retention and combo transitions for tenured subscribers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packlens.config import MIN_AON, MIN_SUPPORT, STUDY_MONTH, SUBSCRIBER_KEY_COLUMNS
from packlens.feeds import Feeds
from packlens.functions.labels import label
from packlens.functions.periods import calendar_month, month_name, month_number
from packlens.operators.cohort import keep_tenured, get_tenured_subscribers
from packlens.operators.sequences import mine_frequent_sequences
from packlens.operators.transitions import count_combo_transitions, project_combos
from packlens.sources.landing import Source

PACK_KEYS = ["circle", "denomination"]
BUYER_KEYS = [*SUBSCRIBER_KEY_COLUMNS, "denomination"]


def pack_sequence_patterns(
    spark: SparkSession,
    source: Source,
    *,
    min_aon: int = MIN_AON,
    min_support: float = MIN_SUPPORT,
    max_length: int = 4,
) -> DataFrame:
    """Mine frequent pack purchase sequences, such as ``14>25>14``.

    A history matches a sequence if the packs were bought on strictly increasing dates, with other
    purchases allowed in between. Same-day purchases are unordered, and each history counts once in
    ``freq``.
    """
    purchases = _get_purchase_days(Feeds(spark, source), min_aon)
    sequences = mine_frequent_sequences(purchases, max_length, min_support).filter(
        "size(items) > 1"
    )
    return sequences.select(
        "circle",
        label("items", ">").alias("pattern"),
        F.size("items").alias("pack_count"),
        "freq",
    )


def pack_repurchase_gaps(
    spark: SparkSession, source: Source, *, min_aon: int = MIN_AON
) -> DataFrame:
    """Summarize the days between a subscriber's consecutive purchases of the same pack.

    Gaps are whole days, so the histogram behind the exact percentiles is bounded by the date range.
    """
    purchases = _get_purchase_days(Feeds(spark, source), min_aon)
    buyer_window = Window.partitionBy(*BUYER_KEYS).orderBy("event_date")
    return (
        purchases.select(
            *PACK_KEYS,
            F.row_number().over(buyer_window).alias("purchase_no"),
            F.datediff("event_date", F.lag("event_date").over(buyer_window)).alias(
                "gap"
            ),
        )
        .groupBy(*PACK_KEYS)
        .agg(
            F.count_if(F.col("purchase_no") == 1).alias("buyers"),
            F.count_if(F.col("purchase_no") == 2).alias("repeat_buyers"),
            F.count("gap").alias("gaps"),
            F.avg("gap").alias("mean_gap"),
            F.percentile("gap", 0.5).alias("median_gap"),
            F.percentile("gap", 0.9).alias("p90_gap"),
        )
    )


def pack_buyer_retention(
    spark: SparkSession, source: Source, *, min_aon: int = MIN_AON
) -> DataFrame:
    """Compute monthly cohort retention for each pack, by month of first purchase.

    ``starters`` is the size of the ``first_month`` cohort. Members count as ``buyers`` in any later
    month in which they buy the pack, even if they skipped the months in between.
    """
    feeds = Feeds(spark, source)
    purchase_months = F.collect_set(F.trunc("event_date", "month")).alias("months")
    histories = keep_tenured(
        feeds.packs().groupBy(*BUYER_KEYS).agg(purchase_months), feeds.master(), min_aon
    )
    # Every member buys in the cohort's first month, so the maximum buyer count is the cohort size.
    cohort_size = F.max("buyers").over(Window.partitionBy(*PACK_KEYS, "first_month"))
    return (
        histories.withColumn("first", F.array_min("months"))
        .withColumn("month", F.explode("months"))
        .groupBy(
            *PACK_KEYS,
            calendar_month("first").alias("first_month"),
            F.round(F.months_between("month", "first"))
            .cast("int")
            .alias("months_later"),
        )
        .agg(F.count("*").alias("buyers"))
        .select(
            *PACK_KEYS,
            "first_month",
            "months_later",
            cohort_size.alias("starters"),
            "buyers",
            (F.col("buyers") / cohort_size).alias("retention"),
        )
    )


def combo_migration(
    spark: SparkSession,
    source: Source,
    *,
    month: str = STUDY_MONTH,
    min_aon: int = MIN_AON,
) -> DataFrame:
    """Count tenured subscribers' combo transitions from the previous month to ``month``.

    A month without packs maps to the combo "none", so every tenured subscriber counts once.
    ``share`` is the fraction of subscribers in ``from_combo`` who made the transition.
    """
    feeds = Feeds(spark, source).during(month_number(month, -1), month_number(month))
    return count_combo_transitions(
        feeds.packs(), get_tenured_subscribers(feeds.master(), min_aon), month
    )


def combo_share_projection(
    spark: SparkSession,
    source: Source,
    *,
    month: str = STUDY_MONTH,
    min_aon: int = MIN_AON,
    horizons: Sequence[int] = (3, 12),
) -> DataFrame:
    """Project subscribers per combo, assuming the transition rates into ``month`` stay constant.

    Each value in ``horizons`` adds a column of expected subscribers that sums to the circle's
    tenured subscriber count. Rare combos are not filtered out.
    """
    transitions = combo_migration(spark, source, month=month, min_aon=min_aon)
    start_column = f"{month_name(month)}_subscribers"
    return project_combos(transitions, horizons).withColumnsRenamed(
        {"state": "rchg_p", "start": start_column}
    )


def _get_purchase_days(feeds: Feeds, min_aon: int) -> DataFrame:
    """Return the distinct purchase dates for each tenured subscriber and pack."""
    purchase_days = feeds.packs().select(*BUYER_KEYS, "event_date").distinct()
    return keep_tenured(purchase_days, feeds.master(), min_aon)
