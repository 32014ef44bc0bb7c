"""Lapse prediction for pack buyers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.config import (
    MIN_AON,
    RECHARGE_MEASURES,
    STUDY_MONTH,
    SUBSCRIBER_KEY_COLUMNS,
)
from packlens.feeds import Feeds
from packlens.functions.measures import sum_columns
from packlens.functions.periods import shift_month
from packlens.operators.cleaning import filter_tenure, with_event_month
from packlens.operators.cohort import get_bonus_buyers, get_max_tenure
from packlens.operators.kpis import SUBSCRIBER_MONTH_KEYS, stack, with_recharge_measures
from packlens.operators.scoring import Scorecard, compute_auc
from packlens.plans.inputs import load_month_purchases, load_two_month_events
from packlens.session import materialize, resolve_output_dir
from packlens.sources.landing import Source
from packlens.sources.sinks import write_csv_report

MONTHLY_SUM_COLUMNS = [*RECHARGE_MEASURES, "total_og", "sms", "data_mb"]
LAPSE_FEATURES = [*MONTHLY_SUM_COLUMNS, "idle_days", "silent_days", "aon"]


def pack_lapse_scores(
    spark: SparkSession,
    source: Source,
    *,
    month: str = STUDY_MONTH,
    min_aon: int = MIN_AON,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict which of the month's pack buyers will buy no pack in the next month.

    Trains a logistic regression model on the previous month's buyers, saves it, and scores the
    buyers in ``month``. The next month's data is used only for the ``lapsed`` label and a report
    comparing the model's AUC with a baseline that ranks by fewest packs bought. Both are valid only
    once that month's data has landed.
    """
    feeds = Feeds(spark, source)
    previous_month, month, next_month = (
        shift_month(month, offset) for offset in (-1, 0, 1)
    )
    features = {
        f"log_{name}": F.log1p(F.greatest(name, F.lit(0))) for name in LAPSE_FEATURES
    }
    buyers = materialize(
        _build_monthly_features(feeds, month, min_aon).withColumns(features)
    )
    previous_buyers, current_buyers = (
        buyers.filter(F.col("event_month") == period)
        for period in (previous_month, month)
    )

    job_dir = resolve_output_dir(spark, output_dir, "pack_lapse_scores")
    model_path = f"{job_dir}/model.json"
    training_df = materialize(_with_lapse_label(previous_buyers, current_buyers))
    Scorecard.fit(training_df, list(features), "lapsed").save(spark, model_path)
    scored_df = materialize(
        _with_lapse_label(
            current_buyers, load_month_purchases(feeds, next_month)
        ).select(
            *SUBSCRIBER_KEY_COLUMNS,
            Scorecard.load(spark, model_path).probability().alias("score"),
            "lapsed",
            "bonus_rchg_cnt",
        )
    )
    rankings = {"model": F.col("score"), "fewest_packs": -F.col("bonus_rchg_cnt")}
    write_csv_report(
        compute_auc(scored_df, "lapsed", rankings), f"{job_dir}/quality", ["ranking"]
    )
    return scored_df.drop("bonus_rchg_cnt")


def _build_monthly_features(feeds: Feeds, month: str, min_aon: int) -> DataFrame:
    """Build features for tenured pack buyers, separately for ``month`` and the previous month.

    ``idle_days`` counts days from the last pack purchase to month end. ``silent_days`` counts from
    the last event of any type, which distinguishes churned subscribers from those pausing purchases.
    """
    recharges, voice, data = load_two_month_events(feeds, month)
    days_to_month_end = F.datediff(F.last_day("event_date"), "event_date")
    idle_days = F.min(F.when(F.col("is_bonus"), days_to_month_end)).alias("idle_days")
    return (
        with_event_month(stack(with_recharge_measures(recharges), voice, data))
        .groupBy(*SUBSCRIBER_MONTH_KEYS)
        .agg(
            *sum_columns(MONTHLY_SUM_COLUMNS),
            idle_days,
            F.min(days_to_month_end).alias("silent_days"),
        )
        .filter("bonus_rchg_cnt > 0")
        .join(
            filter_tenure(get_max_tenure(feeds.master()), min_aon),
            SUBSCRIBER_KEY_COLUMNS,
        )
        .select(*SUBSCRIBER_MONTH_KEYS, *LAPSE_FEATURES)
        .fillna(0)
    )


def _with_lapse_label(buyers: DataFrame, next_purchases: DataFrame) -> DataFrame:
    retained_buyers = get_bonus_buyers(next_purchases).withColumn(
        "lapsed", F.lit(False)
    )
    return buyers.join(retained_buyers, SUBSCRIBER_KEY_COLUMNS, "left").fillna(
        {"lapsed": True}
    )
