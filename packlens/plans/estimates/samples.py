"""Sampling by a seeded hash of the subscriber key, so that retried tasks select the same rows."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.config import (
    MIN_SUPPORT,
    NOVEMBER_STUDY,
    SEED,
    SUBSCRIBER_KEY_COLUMNS,
    Study,
)
from packlens.feeds import Feeds
from packlens.functions.labels import label
from packlens.functions.measures import (
    deterministic_uniform,
    max_columns,
    lookup_by_circle,
)
from packlens.operators.combos import COMBO_KEYS
from packlens.operators.patterns import mine_frequent_itemsets
from packlens.operators.ranking import with_row_number
from packlens.plans.inputs import baskets_of, load_kpi_rows
from packlens.session import materialize, resolve_output_dir
from packlens.sources.landing import Source
from packlens.sources.sinks import write_delimited

# Expected number of sampled baskets containing an itemset at minimum support. At this size, a 25%
# relative error is about seven standard deviations from the mean.
SAMPLES_AT_MIN_SUPPORT = 1000


def sampled_pack_patterns(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = NOVEMBER_STUDY,
    min_support: float = MIN_SUPPORT,
    seed: int = SEED,
) -> DataFrame:
    """Estimate frequent pack itemsets per circle from a sample, within 25% relative support error.

    The sample size depends only on ``min_support``; circles with fewer baskets are mined in full.
    """
    return estimate_patterns(baskets_of(Feeds(spark, source), study), min_support, seed)


def estimate_patterns(baskets: DataFrame, min_support: float, seed: int) -> DataFrame:
    """Mine frequent itemsets from a uniform sample of each circle's ``baskets``."""
    baskets = materialize(baskets)
    population = lookup_by_circle(
        dict(baskets.groupBy("circle").count().collect())
    ).cast("bigint")
    target_size = math.ceil(SAMPLES_AT_MIN_SUPPORT / min_support)
    sample = baskets.filter(
        deterministic_uniform(SUBSCRIBER_KEY_COLUMNS, seed) * population <= target_size
    )
    return mine_frequent_itemsets(sample, ["circle"], min_support).select(
        "circle",
        label("items").alias("pattern"),
        population.alias("baskets"),
        F.col("baskets").alias("sample_size"),
        (F.col("freq") / F.col("baskets")).alias("support"),
    )


def stratified_kpi_sample(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = NOVEMBER_STUDY,
    one_in: int = 10,
    seed: int = SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Export a weighted sample of ``1 / one_in`` of each combo's subscribers, rounded up.

    Every combo is represented, however rare, and its weights sum to its subscriber count. The
    sample is deterministic for a given ``seed``.
    """
    measures = ["total_og", "data", "bonus_rchg_amt"]
    kpi_df = load_kpi_rows(Feeds(spark, source), study)
    subscribers = kpi_df.groupBy(*COMBO_KEYS, "msisdn").agg(*max_columns(measures))
    ranked_df = with_row_number(
        subscribers,
        COMBO_KEYS,
        [deterministic_uniform(SUBSCRIBER_KEY_COLUMNS, seed), "msisdn"],
    )
    sample_size = F.ceil(F.col("group_size") / one_in)
    sample = materialize(
        ranked_df.filter(F.col("position") <= sample_size).select(
            *COMBO_KEYS,
            F.col("position").cast("int").alias("draw_no"),
            F.col("group_size").alias("stratum_size"),
            (F.col("group_size") / sample_size).alias("weight"),
            "msisdn",
            *measures,
        )
    )
    write_delimited(
        sample,
        resolve_output_dir(spark, output_dir, "stratified_kpi_sample"),
        header=True,
    )
    return sample
