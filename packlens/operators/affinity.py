"""Buyer counts and affinity metrics for packs, from distinct baskets weighted by ``holders``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.operators.joins import broadcast_if_small
from packlens.session import materialize

# A basket's pairs are generated in square tiles with this many items per side.
PAIR_TILE_SIZE = 64


def count_pack_buyers(basket_counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count ``buyers`` per ``pack`` and ``baskets`` per group from ``count_distinct_baskets``."""
    group_totals = basket_counts.groupBy(*group_cols).agg(
        F.sum("holders").alias("baskets")
    )
    return (
        basket_counts.withColumn("pack", F.explode("items"))
        .groupBy(*group_cols, "pack")
        .agg(F.sum("holders").alias("buyers"))
        .join(group_totals, list(group_cols))
    )


def count_pack_pairs(
    basket_counts: DataFrame, group_cols: Sequence[str], tile: int = PAIR_TILE_SIZE
) -> DataFrame:
    """Count ``buyers_both`` for each co-occurring pack pair in ``count_distinct_baskets`` output.

    Only products are paired, never subscribers or purchases, and each pair becomes an output row.
    The pairs of a large basket are split into tiles, which are rebalanced across tasks.
    """

    def explode_tile_starts(start: Column) -> Column:
        return F.explode(F.sequence(start, F.size("items"), F.lit(tile)))

    tiles = (
        basket_counts.filter("size(items) > 1")
        .withColumn("row", explode_tile_starts(F.lit(1)))
        .withColumn("column", explode_tile_starts(F.col("row")))
        .select(
            *group_cols,
            "holders",
            F.slice("items", F.col("row"), tile).alias("lower"),
            F.slice("items", F.col("column"), tile).alias("upper"),
        )
        .hint("rebalance")
    )
    return (
        tiles.withColumn("pack_a", F.explode("lower"))
        .withColumn("pack_b", F.explode("upper"))
        .filter("pack_a < pack_b")
        .groupBy(*group_cols, "pack_a", "pack_b")
        .agg(F.sum("holders").alias("buyers_both"))
    )


def compute_pair_affinities(
    basket_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute buyers, ``lift`` and ``jaccard`` per pack pair from ``count_distinct_baskets``."""
    buyer_counts = broadcast_if_small(
        materialize(count_pack_buyers(basket_counts, group_cols))
    )
    counts_a = buyer_counts.selectExpr(
        *group_cols, "pack AS pack_a", "buyers AS buyers_a", "baskets"
    )
    counts_b = buyer_counts.selectExpr(
        *group_cols, "pack AS pack_b", "buyers AS buyers_b"
    )
    buyers_a = F.col("buyers_a")
    buyers_b = F.col("buyers_b")
    buyers_both = F.col("buyers_both")
    return (
        count_pack_pairs(basket_counts, group_cols)
        .join(counts_a, [*group_cols, "pack_a"])
        .join(counts_b, [*group_cols, "pack_b"])
        .select(
            *group_cols,
            "pack_a",
            "pack_b",
            buyers_a,
            buyers_b,
            buyers_both,
            (buyers_both / buyers_a * F.col("baskets") / buyers_b).alias("lift"),
            (buyers_both / (buyers_a + buyers_b - buyers_both)).alias("jaccard"),
        )
    )
