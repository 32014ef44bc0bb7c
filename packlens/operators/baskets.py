"""Per-subscriber purchase aggregations: baskets, purchase lists and numbered repeat purchases."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.config import SUBSCRIBER_KEY_COLUMNS
from packlens.functions.labels import label, collect_pack_set
from packlens.operators.ranking import with_row_number


def baskets(
    bonus_recharges: DataFrame, keys: Sequence[str] = SUBSCRIBER_KEY_COLUMNS
) -> DataFrame:
    """Collect the distinct packs per key into ``items``, in ascending order."""
    return bonus_recharges.groupBy(*keys).agg(collect_pack_set().alias("items"))


def to_combo_keys(subscriber_baskets: DataFrame) -> DataFrame:
    """Replace each basket's ``items`` with its combo label, ``rchg_p``."""
    return subscriber_baskets.withColumn("rchg_p", label("items")).drop("items")


def count_purchases(bonus_recharges: DataFrame) -> DataFrame:
    """Count ``purchases`` per subscriber and denomination."""
    return bonus_recharges.groupBy(*SUBSCRIBER_KEY_COLUMNS, "denomination").agg(
        F.count("*").alias("purchases")
    )


def build_recharge_lists(purchase_counts: DataFrame) -> DataFrame:
    """Collect each subscriber's purchases into ``items``, in ascending order with duplicates.

    The output of ``count_purchases`` is expanded into lists only after the last shuffle.
    """
    return _expand_counts(
        purchase_counts,
        lambda pack: F.array_repeat(
            pack["denomination"], pack["purchases"].cast("int")
        ),
    )


def build_numbered_baskets(purchase_counts: DataFrame) -> DataFrame:
    """Build numbered ``items`` per subscriber: three purchases of 14 become 14_1, 14_2 and 14_3."""

    def build_item_labels(pack: Column) -> Column:
        numbers = F.sequence(F.lit(1), pack["purchases"])
        return F.transform(
            numbers, lambda number: _item_label(pack["denomination"], number)
        )

    return _expand_counts(purchase_counts, build_item_labels)


def number_repeat_purchases(bonus_recharges: DataFrame) -> DataFrame:
    """Number each subscriber's purchases of a pack by date and line, and label them in ``item``."""
    numbered = with_row_number(
        bonus_recharges,
        [*SUBSCRIBER_KEY_COLUMNS, "denomination"],
        ["event_date", "line_id"],
    )
    return numbered.select(
        *bonus_recharges.columns,
        F.col("position").cast("int").alias("purchase_no"),
        _item_label(F.col("denomination"), F.col("position")).alias("item"),
    )


def _item_label(denomination: Column, number: Column) -> Column:
    return F.concat_ws("_", denomination.cast("string"), number.cast("string"))


def _expand_counts(
    purchase_counts: DataFrame, expand_pack: Callable[[Column], Column]
) -> DataFrame:
    packs = F.sort_array(F.collect_list(F.struct("denomination", "purchases")))
    return purchase_counts.groupBy(*SUBSCRIBER_KEY_COLUMNS).agg(
        F.flatten(F.transform(packs, expand_pack)).alias("items")
    )
