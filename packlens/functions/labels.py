"""Sets of packs and their labels: the set {149, 14, 25} is labelled ``14_25_149``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_PACKS = "none"
ALL = "all"


def collect_pack_set(condition: Column | None = None) -> Column:
    """Collect the distinct denominations that meet ``condition``, in ascending order.

    The set size is bounded by the number of denominations, regardless of purchase volume.
    """
    pack = F.col("denomination")
    return F.sort_array(
        F.collect_set(pack if condition is None else F.when(condition, pack))
    )


def label(items: Column | str, separator: str = "_") -> Column:
    """Join an array of denominations into a label, or return null if it is empty."""
    items = F.col(items) if isinstance(items, str) else items
    return F.when(
        F.size(items) > 0, F.array_join(items.cast("array<string>"), separator)
    )


def parse_combo_packs(combo_col: str = "rchg_p") -> Column:
    """Parse a column of labels into arrays of denominations."""
    return F.split(combo_col, "_").cast("array<bigint>")


def natural_sort(items_col: str = "items") -> Column:
    """Sort an array of labels numerically, so that 9 precedes 14 and 14_2 precedes 14_10."""

    def with_sort_key(item: Column) -> Column:
        return F.struct(
            F.split(item, "_").try_cast("array<bigint>"), item.alias("item")
        )

    return F.sort_array(F.transform(items_col, with_sort_key))["item"]
