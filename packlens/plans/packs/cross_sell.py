"""Cross-sell analysis: association rules, rule-based offers and pack affinity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.config import (
    MIN_CONFIDENCE,
    MIN_SUPPORT,
    NOVEMBER_STUDY,
    OFFER_COUNT,
    Study,
)
from packlens.feeds import Feeds
from packlens.functions.labels import label
from packlens.operators.affinity import compute_pair_affinities
from packlens.operators.offers import assign_offers
from packlens.operators.patterns import (
    derive_association_rules,
    count_distinct_baskets,
    mine_frequent_itemsets,
    join_contained_itemsets,
)
from packlens.plans.inputs import baskets_of
from packlens.session import materialize
from packlens.sources.landing import Source


def pack_association_rules(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = NOVEMBER_STUDY,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Derive association rules between packs for each circle.

    ``confidence`` is the share of the ``antecedent``'s buyers who also bought the ``consequent``,
    and ``lift`` is the confidence divided by the consequent's support.
    """
    itemsets = mine_frequent_itemsets(
        baskets_of(Feeds(spark, source), study), ["circle"], min_support
    )
    rules = derive_association_rules(itemsets, ["circle"], min_confidence)
    return rules.withColumn("antecedent", label("antecedent"))


def rule_based_offers(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = NOVEMBER_STUDY,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    offers: int = OFFER_COUNT,
) -> DataFrame:
    """Assign offers to each cohort member from the highest-confidence matching association rules.

    Rules are evaluated once per distinct basket, regardless of how many members share it.
    """
    member_baskets = materialize(baskets_of(Feeds(spark, source), study))
    itemsets = mine_frequent_itemsets(member_baskets, ["circle"], min_support)
    rules = derive_association_rules(itemsets, ["circle"], min_confidence).selectExpr(
        "circle", "antecedent AS subset", "consequent AS denomination", "confidence"
    )
    candidates = (
        join_contained_itemsets(
            count_distinct_baskets(member_baskets, ["circle"]), rules, ["circle"]
        )
        .filter(~F.array_contains("items", F.col("denomination")))
        .groupBy("circle", "items", "denomination")
        .agg(F.max("confidence").alias("confidence"))
    )
    return assign_offers(member_baskets, candidates, "confidence", offers)


def pack_pair_affinity(
    spark: SparkSession, source: Source, *, study: Study = NOVEMBER_STUDY
) -> DataFrame:
    """Compute the affinity of each co-purchased pack pair to identify complements and substitutes.

    No minimum support is applied. A ``lift`` above 1 means the packs co-occur more often than
    expected by chance, and ``jaccard`` is the share of buyers of either pack who bought both.
    """
    member_baskets = baskets_of(Feeds(spark, source), study)
    return compute_pair_affinities(
        materialize(count_distinct_baskets(member_baskets, ["circle"])), ["circle"]
    )
