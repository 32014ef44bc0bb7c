"""Sequential pattern mining over pack purchases, using PrefixSpan-style prefix projection.

Each row holds a frequent prefix and a suffix: the packs bought after it, with their purchase dates.
Each iteration extends the prefixes by one pack, keeps those that meet the minimum support, and
trims each suffix to the days after the new pack. Rows are partitioned by both prefix and suffix,
which avoids skew from a best-selling pack's many histories or a shop's many sequences.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.config import MIN_SUPPORT, SUBSCRIBER_KEY_COLUMNS
from packlens.functions.measures import lookup_by_circle
from packlens.operators.joins import broadcast_if_small
from packlens.operators.patterns import min_support_count
from packlens.session import materialize

SEQUENCE_KEYS = ["circle", "items"]


def mine_frequent_sequences(
    purchases: DataFrame, max_length: int, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Find each circle's frequent sequences of packs bought on strictly increasing dates.

    ``purchases`` must be unique by subscriber, ``denomination`` and ``event_date``. In the result,
    ``items`` lists the packs in order and ``freq`` counts the subscribers with that sequence.
    """
    pack_dates = materialize(
        purchases.groupBy(*SUBSCRIBER_KEY_COLUMNS, F.col("denomination").alias("pack"))
        .agg(F.sort_array(F.collect_list("event_date")).alias("days"))
        .withColumn("items", F.array("pack"))
    )
    sizes = pack_dates.groupBy("circle").agg(F.count_distinct("msisdn")).collect()
    min_count = lookup_by_circle(
        {circle: min_support_count(size, min_support) for circle, size in sizes}
    )

    def filter_frequent(candidates: DataFrame) -> DataFrame:
        counts = candidates.groupBy(*SEQUENCE_KEYS).agg(F.sum("holders").alias("freq"))
        return materialize(counts.filter(F.col("freq") >= min_count))

    # An infrequent pack cannot be part of a frequent sequence, so prune it from every history.
    frequent = [filter_frequent(pack_dates.withColumn("holders", F.lit(1)))]
    candidates = (
        pack_dates.join(broadcast_if_small(frequent[0]), SEQUENCE_KEYS, "left_semi")
        .groupBy(*SUBSCRIBER_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list(F.struct("pack", "days"))).alias("rest"))
        .selectExpr("circle", "array() AS items", "rest", "1 AS holders")
        .transform(_extend_sequences)
    )
    for _ in range(1, max_length):
        remainders = materialize(
            candidates.join(
                broadcast_if_small(frequent[-1]), SEQUENCE_KEYS, "left_semi"
            )
            .groupBy(*SEQUENCE_KEYS, _suffix_after(F.col("day")).alias("rest"))
            .agg(F.sum("holders").alias("holders"))
        )
        candidates = _extend_sequences(remainders)
        frequent.append(filter_frequent(candidates))
    return reduce(DataFrame.unionByName, frequent)


def _extend_sequences(remainders: DataFrame) -> DataFrame:
    """Extend each prefix by each pack in its suffix (``rest``), with that pack's first ``day``."""
    return remainders.select("*", F.inline("rest")).selectExpr(
        "circle",
        "concat(items, array(pack)) AS items",
        "days[0] AS day",
        "rest",
        "holders",
    )


def _suffix_after(cutoff: Column) -> Column:
    def trim_days(item: Column) -> Column:
        return item.withField("days", F.filter(item.days, lambda day: day > cutoff))

    return F.transform(
        F.filter("rest", lambda item: F.element_at(item.days, -1) > cutoff), trim_days
    )
