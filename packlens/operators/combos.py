"""KPI aggregations by pack combination."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.config import TOP_COMBOS, VOICE_MEASURES
from packlens.functions.measures import mean_columns, fraction_where
from packlens.operators.joins import broadcast_if_small
from packlens.operators.ranking import top_n_per_group
from packlens.session import materialize

COMBO_KEYS = ["circle", "rchg_p"]


def size_order() -> list[Column]:
    """Return the combo sort order: size descending, with ties broken by label ascending."""
    return [F.desc("size"), F.asc("rchg_p")]


def compute_combo_sizes(kpis: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute the row count (``size``) and any extra ``aggregates`` per circle and combo."""
    return kpis.groupBy(*COMBO_KEYS).agg(F.count("*").alias("size"), *aggregates)


def get_top_combos(combo_sizes: DataFrame, n: int = TOP_COMBOS) -> DataFrame:
    """Return the ``n`` largest combos per circle, with their ``size_rank``."""
    return top_n_per_group(combo_sizes, ["circle"], size_order(), n, "size_rank")


def keep_top_combos(kpis: DataFrame, n: int = TOP_COMBOS) -> DataFrame:
    """Keep the KPI rows whose combo is among the ``n`` largest in its circle."""
    top_combos = materialize(get_top_combos(compute_combo_sizes(kpis), n))
    return kpis.join(broadcast_if_small(top_combos), COMBO_KEYS, "left_semi").select(
        *kpis.columns
    )


def combo_means() -> list[Column]:
    """Return the combo report's mean usage and recharge aggregates. Expects ``data`` in MB."""
    return [
        *mean_columns(VOICE_MEASURES),
        F.avg("data").alias("data_in_mb"),
        *mean_columns(["non_bonus_rchg_amt", "bonus_rchg_amt", "bonus_rchg_cnt"]),
    ]


def combo_arpu_by_sign() -> list[Column]:
    """Return separate means for positive and non-positive (including zero) ``net_arpu``."""
    net_arpu = F.col("net_arpu")
    return [
        F.avg(F.when(net_arpu > 0, net_arpu)).alias("net_arpu_pos_subs"),
        F.avg(F.when(net_arpu <= 0, net_arpu)).alias("net_arpu_neg_subs"),
    ]


def combo_positive_share() -> Column:
    """Return the fraction of rows with positive net revenue."""
    return fraction_where(F.col("net_arpu") > 0)


def build_top_combo_report(pooled_kpis: DataFrame, n: int = TOP_COMBOS) -> DataFrame:
    """Report size, mean usage, recharges and net revenue for each circle's ``n`` largest combos."""
    report = compute_combo_sizes(
        pooled_kpis,
        *combo_means(),
        *combo_arpu_by_sign(),
        combo_positive_share().alias("ratio_pos_net_arpu_subs"),
        *mean_columns(["net_arpu", "aon"]),
    )
    return get_top_combos(report, n)


def sort_report(report: DataFrame) -> DataFrame:
    """Sort a combo report with the largest combo first."""
    return report.orderBy(*size_order())
