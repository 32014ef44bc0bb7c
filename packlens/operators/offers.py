"""Pack recommendations, computed once per distinct basket and then joined back to subscribers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.config import SUBSCRIBER_KEY_COLUMNS
from packlens.operators.affinity import count_pack_buyers, count_pack_pairs
from packlens.operators.joins import broadcast_if_small, join_skewed
from packlens.operators.ranking import top_n_per_group, with_row_number
from packlens.session import materialize

BASKET_KEYS = ["circle", "items"]

# Smoothing term added to a pack's buyer count, so a few purchases cannot give a strong association.
DAMPING = 5


def assign_offers(
    subscribers: DataFrame, candidates: DataFrame, score_col: str, top_n: int
) -> DataFrame:
    """Assign each subscriber the ``top_n`` ``candidates`` for their basket, with an ``offer_rank``.

    Candidates have a ``denomination`` and are ranked by ``score_col``; ties go to the cheaper pack.
    """
    top_offers = top_n_per_group(
        candidates,
        BASKET_KEYS,
        [F.desc(score_col), "denomination"],
        top_n,
        "offer_rank",
    )
    offers = F.collect_list(F.struct("offer_rank", "denomination", score_col)).alias(
        "offers"
    )
    matched = join_skewed(
        subscribers, top_offers.groupBy(*BASKET_KEYS).agg(offers), BASKET_KEYS
    )
    return matched.select(*SUBSCRIBER_KEY_COLUMNS, F.inline("offers"))


def rank_packs_by_buyers(basket_counts: DataFrame) -> DataFrame:
    """Compute ``buyers``, ``share`` and ``position`` per ``pack`` from ``count_distinct_baskets``."""
    packs = count_pack_buyers(basket_counts, ["circle"]).withColumn(
        "share", F.expr("buyers / baskets")
    )
    ranked = with_row_number(packs, ["circle"], [F.desc("buyers"), "pack"])
    return broadcast_if_small(materialize(ranked))


def get_best_seller_candidates(
    basket_counts: DataFrame, ranking: DataFrame, top_n: int
) -> DataFrame:
    """Return at least the ``top_n`` best sellers not already in each distinct basket.

    The ``score`` is the pack's share of all baskets. A basket of n packs excludes at most n best
    sellers, so only the first n + ``top_n`` positions from ``rank_packs_by_buyers`` are joined.
    """
    positions = F.sequence(F.lit(1).cast("bigint"), F.size("items") + top_n)
    return (
        basket_counts.withColumn("position", F.explode(positions))
        .join(ranking, ["circle", "position"])
        .withColumnsRenamed({"pack": "denomination", "share": "score"})
        .transform(_exclude_purchased)
    )


def get_affinity_candidates(
    basket_counts: DataFrame, ranking: DataFrame, top_n: int
) -> DataFrame:
    """Return at least the ``top_n`` highest-affinity packs for each distinct basket.

    The ``score`` sums, over the basket's packs, the smoothed share of each pack's buyers who also
    bought the candidate. Best sellers with no association to the basket are the fallback, scored
    as their share of all baskets minus 1 so that they rank last, in sales order.
    """
    associated = (
        basket_counts.withColumn("pack", F.explode("items"))
        .join(_compute_association_scores(basket_counts, ranking), ["circle", "pack"])
        .transform(_exclude_purchased)
    )
    best_sellers = get_best_seller_candidates(basket_counts, ranking, top_n)
    return (
        associated.unionByName(
            best_sellers.withColumnRenamed("score", "share"), allowMissingColumns=True
        )
        .groupBy(*BASKET_KEYS, "denomination")
        .agg(F.coalesce(F.sum("score"), F.max("share") - 1).alias("score"))
    )


def _compute_association_scores(
    basket_counts: DataFrame, ranking: DataFrame
) -> DataFrame:
    """Compute the association ``score`` from each ``pack`` to every co-purchased ``denomination``."""
    directed_pairs = F.expr(
        "stack(2, pack_a, pack_b, pack_b, pack_a) AS (pack, denomination)"
    )
    score = F.col("buyers_both") / (F.col("buyers") + DAMPING)
    associations = (
        count_pack_pairs(basket_counts, ["circle"])
        .select("circle", "buyers_both", directed_pairs)
        .join(ranking, ["circle", "pack"])
        .select("circle", "pack", "denomination", score.alias("score"))
    )
    return broadcast_if_small(materialize(associations))


def _exclude_purchased(candidates: DataFrame) -> DataFrame:
    unpurchased = candidates.filter(~F.array_contains("items", F.col("denomination")))
    return unpurchased.select(*BASKET_KEYS, "denomination", "score")
