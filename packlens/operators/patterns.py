"""Frequent itemset mining over packs, with association rules, closed itemsets and exact counts.

A patterns DataFrame has the group columns, the sorted ``items``, their ``freq`` and the number of
``baskets`` in the group.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import partial, reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from packlens.config import MIN_CONFIDENCE, MIN_SUPPORT, SUBSCRIBER_KEY_COLUMNS
from packlens.functions.labels import natural_sort, label
from packlens.operators.baskets import build_numbered_baskets
from packlens.operators.joins import broadcast_if_small
from packlens.session import materialize, run_concurrently


def min_support_count(num_baskets: int, min_support: float) -> int:
    """Return the minimum count out of ``num_baskets`` that meets ``min_support``.

    Uses exact fractions, because floating-point error can push a whole-number threshold up by one.
    """
    if not 0 < min_support <= 1:
        raise ValueError(
            f"min_support must be above 0 and at most 1, not {min_support}"
        )
    return math.ceil(Fraction(str(min_support)) * num_baskets)


def mine_frequent_itemsets(
    baskets: DataFrame,
    group_cols: Sequence[str] = (),
    min_support: float = MIN_SUPPORT,
    num_partitions: int | None = None,
) -> DataFrame:
    """Mine the itemsets that meet ``min_support`` within each group, using FP-growth.

    Each group is mined separately, so use low-cardinality columns such as circle or month. If a
    single basket is enough to meet the support threshold, every subset of every basket is frequent.
    """
    baskets = materialize(baskets.select(*group_cols, "items"))

    def mine_group(group: Row) -> DataFrame:
        num_baskets = group["count"]
        # Subtract half a basket so that FPGrowth rounds up to exactly the intended threshold.
        fp_growth = FPGrowth(
            minSupport=(min_support_count(num_baskets, min_support) - 0.5) / num_baskets
        )
        if num_partitions:
            fp_growth.setNumPartitions(num_partitions)
        group_baskets = reduce(
            DataFrame.where,
            (F.col(name) == group[name] for name in group_cols),
            baskets,
        )
        return fp_growth.fit(group_baskets).freqItemsets.select(
            *(F.lit(group[name]).alias(name) for name in group_cols),
            F.sort_array("items").alias("items"),
            "freq",
            F.lit(num_baskets).cast("bigint").alias("baskets"),
        )

    group_sizes = baskets.groupBy(*group_cols).count().filter("count > 0").collect()
    if not group_sizes:
        return baskets.selectExpr(
            "*", "bigint(NULL) AS freq", "bigint(NULL) AS baskets"
        )
    itemsets = run_concurrently(
        baskets.sparkSession, *(partial(mine_group, group) for group in group_sizes)
    )
    return materialize(reduce(DataFrame.unionByName, itemsets))


def mine_repeat_itemsets(
    counts: DataFrame, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Mine frequent itemsets of numbered purchases from one circle's ``count_purchases`` output.

    The item 14_9 can be frequent only if enough subscribers bought pack 14 at least nine times.
    Purchase counts are capped at the highest frequent repeat, which loses no patterns and prevents
    a retailer with a million purchases from expanding into a basket of a million items.
    """
    counts = materialize(counts)
    min_buyers = min_support_count(
        counts.select(*SUBSCRIBER_KEY_COLUMNS).distinct().count(), min_support
    )
    cumulative_window = Window.partitionBy("denomination").orderBy(F.desc("purchases"))
    purchase_caps = materialize(
        counts.groupBy("denomination", "purchases")
        .count()
        .withColumn("buyers", F.sum("count").over(cumulative_window))
        .filter(F.col("buyers") >= min_buyers)
        .groupBy("denomination")
        .agg(F.max("purchases").alias("depth"))
    )
    # Keep the first purchase of an infrequent pack, so its buyers still count towards the basket total.
    capped_counts = counts.join(
        broadcast_if_small(purchase_caps), "denomination", "left"
    ).withColumn("purchases", F.least("purchases", F.coalesce("depth", F.lit(1))))
    itemsets = mine_frequent_itemsets(
        build_numbered_baskets(capped_counts), min_support=min_support
    )
    return itemsets.withColumn("items", natural_sort())


def derive_association_rules(
    patterns: DataFrame,
    group_cols: Sequence[str],
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Derive rules with one pack as the ``consequent`` and the rest as the ``antecedent``."""
    antecedents = patterns.selectExpr(
        *group_cols, "items AS antecedent", "freq AS antecedent_freq"
    )
    consequents = patterns.filter("size(items) = 1").selectExpr(
        *group_cols, "items[0] AS consequent", "freq AS consequent_freq"
    )
    confidence = F.col("freq") / F.col("antecedent_freq")
    return (
        patterns.withColumn("consequent", F.explode("items"))
        .withColumn("antecedent", F.array_remove("items", F.col("consequent")))
        .join(antecedents, [*group_cols, "antecedent"])
        .join(consequents, [*group_cols, "consequent"])
        .filter(confidence >= min_confidence)
        .select(
            *group_cols,
            "antecedent",
            "consequent",
            "freq",
            (F.col("freq") / F.col("baskets")).alias("support"),
            confidence.alias("confidence"),
            (confidence * F.col("baskets") / F.col("consequent_freq")).alias("lift"),
        )
    )


def mark_closed_and_maximal(
    patterns: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``is_closed`` and ``is_maximal`` flags, based on each itemset's immediate supersets."""
    supersets = (
        patterns.withColumn("pack", F.explode("items"))
        .groupBy(*group_cols, F.array_remove("items", F.col("pack")).alias("items"))
        .agg(F.max("freq").alias("superset_freq"))
    )
    return patterns.join(supersets, [*group_cols, "items"], "left").select(
        *patterns.columns,
        (F.zeroifnull("superset_freq") < F.col("freq")).alias("is_closed"),
        F.isnull("superset_freq").alias("is_maximal"),
    )


def count_distinct_baskets(baskets: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct basket, with its count in ``holders``."""
    return baskets.groupBy(*group_cols, "items").agg(F.count("*").alias("holders"))


def join_contained_itemsets(
    baskets: DataFrame, itemsets: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join each basket to the ``itemsets`` rows whose ``subset`` is contained in its ``items``.

    A basket can contain an itemset only if it has the itemset's most expensive pack, so this is an
    equi-join on that pack followed by a containment filter. Pass distinct baskets to keep it small.
    """
    keyed_itemsets = materialize(itemsets.withColumn("_pack", F.array_max("subset")))
    return (
        baskets.withColumn("_pack", F.explode("items"))
        .join(broadcast_if_small(keyed_itemsets), [*join_keys, "_pack"])
        .filter(F.size(F.array_except("subset", "items")) == 0)
        .drop("_pack")
    )


def track_patterns(
    baskets: DataFrame,
    group_cols: Sequence[str],
    dimension_col: str,
    dimension_values: Sequence[str],
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Count itemsets frequent for any value of ``dimension_col`` across all ``dimension_values``.

    Returns one row per group, itemset (``items``) and value, with ``baskets``, ``support``,
    ``is_frequent`` and the exact ``freq``, even where the itemset is infrequent or absent.
    """
    keys = [*group_cols, dimension_col]
    baskets = materialize(baskets.select(*keys, "items"))
    frequent_itemsets = mine_frequent_itemsets(baskets, keys, min_support)
    tracked_itemsets = frequent_itemsets.selectExpr(
        *group_cols, "items AS subset"
    ).distinct()
    counts = (
        join_contained_itemsets(
            count_distinct_baskets(baskets, keys), tracked_itemsets, group_cols
        )
        .groupBy(*keys, F.col("subset").alias("items"))
        .agg(F.sum("holders").alias("freq"))
    )
    flags = frequent_itemsets.selectExpr(*keys, "items", "true AS is_frequent")
    return (
        tracked_itemsets.withColumnRenamed("subset", "items")
        .withColumn(dimension_col, F.explode(F.lit(list(dimension_values))))
        .join(baskets.groupBy(*keys).agg(F.count("*").alias("baskets")), keys, "left")
        .join(counts, [*keys, "items"], "left")
        .join(flags, [*keys, "items"], "left")
        .fillna({"baskets": 0, "freq": 0, "is_frequent": False})
        .withColumn("support", F.try_divide("freq", "baskets"))
    )


def format_patterns(
    patterns: DataFrame, group_cols: Sequence[str] = (), separator: str = "_"
) -> DataFrame:
    """Format each itemset as a ``pattern`` label with its ``set_size``."""
    passthrough_cols = [
        name
        for name in patterns.columns
        if name not in {*group_cols, "items", "baskets"}
    ]
    return patterns.select(
        *group_cols,
        label("items", separator).alias("pattern"),
        F.size("items").alias("set_size"),
        *passthrough_cols,
    )
