"""Uplift from pack adoption, estimated by stratified difference-in-differences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.operators.joins import join_skewed
from packlens.operators.quantiles import melt
from packlens.operators.ranking import compute_value_ranks

STRATUM_KEYS = ["circle", "stratum", "measure"]


def with_quantile_bins(
    df: DataFrame, columns: Sequence[str], num_bins: int, decimals: int = 6
) -> DataFrame:
    """Replace ``columns`` of a materialised table with their 0-based quantile bins per circle.

    The bin is ``num_bins`` times the fraction of smaller values, rounded down. Values are rounded
    first, so that floating-point sums that differ only by summation order fall in the same bin.
    """
    values = melt(df, ["circle"], columns).withColumn(
        "value", F.round("value", decimals)
    )
    bin_col = F.expr(f"{num_bins} * smaller DIV value_count").alias("band")
    bin_edges = (
        compute_value_ranks(values, ["circle", "kpi"])
        .groupBy(bin_col, "circle", "kpi")
        .min("value")
    )
    bin_exprs = dict.fromkeys(columns, F.lit(0))
    for bin_index, circle, name, lower_bound in sorted(bin_edges.collect()):
        meets_bound = (F.col("circle") == circle) & (
            F.round(name, decimals) >= lower_bound
        )
        bin_exprs[name] = F.when(meets_bound, bin_index).otherwise(bin_exprs[name])
    return df.withColumns(bin_exprs)


def compute_matched_uplift(changes: DataFrame) -> DataFrame:
    """Compare each pack's adopters with controls in the same stratum who never bought it.

    ``changes`` has a row per subscriber and ``measure`` with the ``circle``, the ``stratum``, the
    measure's ``change`` between two months, and the arrays ``packs_before`` and ``packs_after``.
    Adopters bought the pack in the second month only. Each stratum is weighted by its adopter
    count; adopters without a control in their stratum count in ``adopters`` but are not matched.
    Null changes are excluded from all counts and sums.

    Control totals are the stratum totals minus the pack's buyer totals, which avoids joining
    subscribers to each other or to packs they didn't buy. ``changes`` is scanned twice.
    """
    stratum_totals = changes.groupBy(*STRATUM_KEYS).agg(
        *_count_and_sum("all", F.lit(True))
    )
    is_adopter = ~F.array_contains("packs_before", F.col("denomination"))
    buyer_totals = (
        changes.withColumn(
            "denomination", F.explode(F.array_union("packs_before", "packs_after"))
        )
        .groupBy(*STRATUM_KEYS, "denomination")
        .agg(
            *_count_and_sum("buyer", F.lit(True)),
            *_count_and_sum("adopter", is_adopter),
            F.bool_or(is_adopter).alias("is_adopted"),
        )
        .filter("is_adopted")
    )
    stratum_stats = join_skewed(buyer_totals, stratum_totals, STRATUM_KEYS).selectExpr(
        "*",
        "all_count - buyer_count AS control_count",
        "try_divide(all_sum - buyer_sum, control_count) AS control_mean",
    )

    def sum_matched(expression: str) -> Column:
        return F.expr(
            f"sum({expression}) FILTER (WHERE adopter_count > 0 AND control_count > 0)"
        )

    matched_count = sum_matched("adopter_count")
    return (
        stratum_stats.groupBy("circle", "denomination", "measure")
        .agg(
            F.sum("adopter_count").alias("adopters"),
            F.zeroifnull(matched_count).alias("matched_adopters"),
            F.zeroifnull(sum_matched("control_count")).alias("controls"),
            (sum_matched("adopter_sum") / matched_count).alias("adopter_change"),
            (sum_matched("adopter_count * control_mean") / matched_count).alias(
                "control_change"
            ),
        )
        .withColumn("uplift", F.col("adopter_change") - F.col("control_change"))
    )


def _count_and_sum(prefix: str, condition: Column) -> list[Column]:
    change = F.when(condition, F.col("change"))
    return [
        F.count(change).alias(f"{prefix}_count"),
        F.sum(change).alias(f"{prefix}_sum"),
    ]
