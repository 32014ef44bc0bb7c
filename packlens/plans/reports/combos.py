"""Usage and net revenue reports for the top pack combinations and for individual packs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.config import CIRCLES, KPIS, NOVEMBER_STUDY, TOP_COMBOS, Study
from packlens.feeds import Feeds
from packlens.functions.labels import parse_combo_packs
from packlens.functions.measures import mean_columns, sum_columns
from packlens.operators.combos import (
    COMBO_KEYS,
    compute_combo_sizes,
    keep_top_combos,
    build_top_combo_report,
    sort_report,
    size_order,
)
from packlens.operators.quantiles import summarise
from packlens.operators.ranking import with_row_number
from packlens.plans.inputs import (
    load_kpi_rows,
    load_pooled_from_files,
    load_pooled_rows,
)
from packlens.session import materialize, resolve_output_dir
from packlens.sources.landing import Source
from packlens.sources.sinks import write_csv_report

# Cast sums to decimal before subtracting them to avoid floating-point residuals.
EXACT_SUM_TYPE = "decimal(38,12)"


def combo_report(
    spark: SparkSession,
    source: Source,
    *,
    circle: str = "KL",
    study: Study = NOVEMBER_STUDY,
    top: int = TOP_COMBOS,
    output_dir: str | None = None,
) -> DataFrame:
    """Report mean usage, recharges and net revenue for a circle's most common combos.

    Reads the KPI files of a ``Prepared`` source, or generates them first. Writes the report as a
    single CSV file with a header, sorted by combo size in descending order.
    """
    pooled_df = load_pooled_from_files(Feeds(spark, source, [circle]), study)
    report_df = materialize(build_top_combo_report(pooled_df, top).drop("circle"))
    write_csv_report(
        report_df, resolve_output_dir(spark, output_dir, "combo_report"), size_order()
    )
    return sort_report(report_df)


def combo_circle_comparison(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = NOVEMBER_STUDY,
    top: int = TOP_COMBOS,
) -> DataFrame:
    """Compare the top combos of either circle across both circles, pivoted by circle.

    Each circle has columns for the combo's rank, size, and mean minutes, data in MB and net
    revenue. If a combo is absent from a circle, its size is 0 and the other columns are null.
    """
    measures = ["total_og", "data", "net_arpu"]
    combo_stats_df = compute_combo_sizes(
        load_pooled_rows(Feeds(spark, source), study), *mean_columns(measures)
    )
    ranked_df = with_row_number(combo_stats_df, ["circle"], size_order())
    pivot_exprs = [
        F.max(F.when(F.col("circle") == circle, F.col(metric))).alias(
            f"{circle.lower()}_{metric}"
        )
        for circle in CIRCLES
        for metric in ["rank", "size", *measures]
    ]
    return (
        ranked_df.withColumn("rank", F.col("position").cast("int"))
        .groupBy("rchg_p")
        .agg(*pivot_exprs, F.min("rank").alias("best_rank"))
        .filter(F.col("best_rank") <= top)
        .drop("best_rank")
        .fillna(0, [f"{circle.lower()}_size" for circle in CIRCLES])
    )


def top_combo_subscribers(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = NOVEMBER_STUDY,
    top: int = TOP_COMBOS,
) -> DataFrame:
    """Return the KPI rows for each circle's top combos, which the combo report aggregates."""
    return keep_top_combos(materialize(load_kpi_rows(Feeds(spark, source), study)), top)


def combo_kpi_summary(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = NOVEMBER_STUDY,
    top: int = TOP_COMBOS,
) -> DataFrame:
    """Summarise the distribution of each KPI per top combo, since heavy users skew the means.

    Returns one row per circle, combo and KPI with the exact min, max, quartiles and mean. Data
    usage is in MB.
    """
    pooled_df = materialize(load_pooled_rows(Feeds(spark, source), study))
    return summarise(keep_top_combos(pooled_df, top), COMBO_KEYS, KPIS)


def pack_buyer_contrast(
    spark: SparkSession, source: Source, *, study: Study = NOVEMBER_STUDY
) -> DataFrame:
    """Compare the mean of every KPI between each pack's buyers and the circle's other KPI rows.

    Non-buyer aggregates are the circle totals minus the buyer totals, which avoids a cross join
    between KPI rows and packs.
    """
    kpi_structs = [
        F.struct(
            F.lit(kpi).alias("kpi"),
            F.count(kpi).alias("values"),
            F.zeroifnull(F.sum(kpi)).cast(EXACT_SUM_TYPE).alias("total"),
        )
        for kpi in KPIS
    ]
    combo_stats_df = materialize(
        compute_combo_sizes(
            load_pooled_rows(Feeds(spark, source), study),
            F.array(*kpi_structs).alias("kpis"),
        )
    )
    circle_totals_df = (
        combo_stats_df.select("circle", F.inline("kpis"))
        .groupBy("circle", "kpi")
        .agg(F.sum("values").alias("all_values"), F.sum("total").alias("all_total"))
    )
    non_buyer_count = F.col("all_values") - F.col("values")
    non_buyer_total = F.col("all_total") - F.col("total")
    return (
        combo_stats_df.withColumn("denomination", F.explode(parse_combo_packs()))
        .select("circle", "denomination", F.inline("kpis"))
        .groupBy("circle", "denomination", "kpi")
        .agg(*sum_columns(["values", "total"]))
        .join(F.broadcast(circle_totals_df), ["circle", "kpi"])
        .select(
            "circle",
            "denomination",
            "kpi",
            F.col("values").alias("buyer_count"),
            non_buyer_count.alias("other_count"),
            F.try_divide(F.col("total").cast("double"), "values").alias("buyer_mean"),
            F.try_divide(non_buyer_total.cast("double"), non_buyer_count).alias(
                "other_mean"
            ),
        )
    )
