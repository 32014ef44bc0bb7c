"""Pack recommendations based on purchase history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.config import (
    NOVEMBER_STUDY,
    OFFER_COUNT,
    STUDY_MONTH,
    SUBSCRIBER_KEY_COLUMNS,
    Study,
)
from packlens.feeds import Feeds
from packlens.functions.labels import collect_pack_set
from packlens.functions.periods import is_in_month, month_start
from packlens.operators.cohort import keep_tenured
from packlens.operators.offers import (
    get_best_seller_candidates,
    assign_offers,
    rank_packs_by_buyers,
    get_affinity_candidates,
)
from packlens.operators.patterns import count_distinct_baskets
from packlens.session import materialize, resolve_output_dir
from packlens.sources.landing import Source
from packlens.sources.sinks import write_csv_report
from packlens.sources.table import overwrite_table


def pack_recommendations(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = NOVEMBER_STUDY,
    month: str = STUDY_MONTH,
    offers: int = OFFER_COUNT,
    output_dir: str | None = None,
) -> DataFrame:
    """Recommend packs that each cohort member has not bought but similar buyers have.

    The model uses purchases through the end of ``month``. Writes the recommendations and a report
    comparing their next-month hit count with a best-seller baseline.
    """
    histories = materialize(
        _build_purchase_histories(Feeds(spark, source), study, month)
    )
    basket_counts = materialize(count_distinct_baskets(histories, ["circle"]))
    pack_ranking = rank_packs_by_buyers(basket_counts)
    job_dir = resolve_output_dir(spark, output_dir, "pack_recommendations")
    recommendations = overwrite_table(
        assign_offers(
            histories,
            get_affinity_candidates(basket_counts, pack_ranking, offers),
            "score",
            offers,
        ),
        f"{job_dir}/recommendations",
        ["circle"],
    )

    best_sellers = get_best_seller_candidates(basket_counts, pack_ranking, offers)
    baseline = assign_offers(histories, best_sellers, "score", offers)
    hit_counts = (
        recommendations.withColumn("method", F.lit("model"))
        .unionByName(baseline.withColumn("method", F.lit("best_sellers")))
        .join(histories, SUBSCRIBER_KEY_COLUMNS)
        .groupBy("method")
        .agg(
            F.count("*").alias("offers"),
            F.count_if(F.array_contains("bought_next", F.col("denomination"))).alias(
                "hits"
            ),
        )
    )
    write_csv_report(hit_counts, f"{job_dir}/quality", ["method"])
    return recommendations


def _build_purchase_histories(feeds: Feeds, study: Study, month: str) -> DataFrame:
    """Aggregate each cohort member's purchase history in a single pass.

    ``items`` holds the paid packs bought through ``month``; ``bought_next`` holds next month's packs.
    """
    event_date = F.col("event_date")
    next_month_start = month_start(month, 1)
    buyers = (
        feeds.packs()
        .groupBy(*SUBSCRIBER_KEY_COLUMNS)
        .agg(
            F.bool_or(is_in_month(study.month, study.year)).alias("in_study"),
            collect_pack_set(
                (F.col("denomination") > 0) & (event_date < next_month_start)
            ).alias("items"),
            collect_pack_set(
                is_in_month(next_month_start.month, next_month_start.year)
            ).alias("bought_next"),
        )
        .filter("in_study AND size(items) > 0")
    )
    return keep_tenured(buyers, feeds.master(), study.min_aon)
