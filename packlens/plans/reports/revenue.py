"""Net revenue and profitability reports."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packlens.config import KPIS, NOVEMBER_STUDY, SUBSCRIBER_KEY_COLUMNS, Study
from packlens.feeds import Feeds
from packlens.functions.labels import ALL, parse_combo_packs
from packlens.functions.measures import round_to_cents, sum_columns
from packlens.operators.cleaning import deduplicate_lines
from packlens.operators.combos import compute_combo_sizes
from packlens.operators.moments import compute_moments
from packlens.operators.quantiles import to_centred_ranks
from packlens.operators.ranking import with_running_totals
from packlens.operators.scaling import compute_clipping_bounds, winsorize
from packlens.plans.inputs import load_cohort_combos, load_kpi_rows, load_pooled_rows
from packlens.session import materialize, run_concurrently, create_local_dataframe
from packlens.sources.landing import Source
from packlens.sources.layouts import ARPU

DAYS_PER_YEAR = 365


def loss_making_combos(
    spark: SparkSession, source: Source, *, study: Study = NOVEMBER_STUDY
) -> DataFrame:
    """Rank combos by the total loss on their unprofitable rows, with the cumulative loss share.

    Revenue is rounded to cents. ``loss`` sums only the negative rows, while ``net_total`` sums all
    rows and shows whether the combo's other buyers offset the loss.
    """
    net_arpu = round_to_cents(F.col("net_arpu"))
    combo_losses_df = compute_combo_sizes(
        load_kpi_rows(Feeds(spark, source), study),
        F.count_if(net_arpu < 0).alias("losing_rows"),
        round_to_cents(-F.sum(F.when(net_arpu < 0, net_arpu))).alias("loss"),
        round_to_cents(F.sum(net_arpu)).alias("net_total"),
    ).filter("losing_rows > 0")
    ranked_df = with_running_totals(
        combo_losses_df,
        ["circle"],
        [F.desc("loss"), "rchg_p"],
        combos=F.lit(1),
        loss=F.col("loss"),
    )
    return ranked_df.select(
        *combo_losses_df.columns,
        F.col("running_combos").cast("int").alias("loss_rank"),
        (F.col("running_loss").cast("double") / F.col("all_loss")).alias(
            "cumulative_share"
        ),
    )


def arpu_decile_profile(
    spark: SparkSession, source: Source, *, study: Study = NOVEMBER_STUDY
) -> DataFrame:
    """Profile usage and spend by net revenue decile in each circle, with 1 the least profitable.

    Ties on net revenue fall in the same decile, so a decile can be oversized or missing.
    """
    measures = [
        "total_og",
        "isd_og",
        "sms",
        "data",
        "non_bonus_rchg_amt",
        "bonus_rchg_amt",
    ]
    totals_by_arpu_df = (
        load_pooled_rows(Feeds(spark, source), study)
        .dropna(subset="net_arpu")
        .groupBy("circle", "net_arpu")
        .agg(F.count("*").alias("copies"), *sum_columns(measures))
    )
    row_count = F.sum("copies")
    return (
        with_running_totals(
            totals_by_arpu_df, ["circle"], ["net_arpu"], rows=F.col("copies")
        )
        .groupBy(
            "circle",
            F.expr("int(1 + 10 * (running_rows - copies) DIV all_rows) AS decile"),
        )
        .agg(
            row_count.alias("size"),
            F.min("net_arpu").alias("min_net_arpu"),
            F.max("net_arpu").alias("max_net_arpu"),
            F.sum(F.col("net_arpu") * F.col("copies")).alias("total_net_arpu"),
            *((F.sum(measure) / row_count).alias(measure) for measure in measures),
        )
    )


def tenure_basket_cube(
    spark: SparkSession, source: Source, *, study: Study = NOVEMBER_STUDY
) -> DataFrame:
    """Aggregate net revenue and pack spend by circle, tenure and basket size, with subtotals.

    A distinct count in a cube would shuffle every subscriber eight times. Tenure is the only
    dimension that can differ between a subscriber's rows, so subtotals across tenure instead count
    each subscriber once, at their minimum tenure.
    """
    dimensions = ["circle", "tenure_years", "basket_size"]
    min_tenure = F.min("tenure_years").over(Window.partitionBy(*SUBSCRIBER_KEY_COLUMNS))
    subscribers_df = (
        load_kpi_rows(Feeds(spark, source), study)
        .groupBy(
            *SUBSCRIBER_KEY_COLUMNS,
            F.floor(F.col("aon") / DAYS_PER_YEAR).alias("tenure_years"),
            F.size(parse_combo_packs()).alias("basket_size"),
        )
        .agg(
            F.count("*").alias("copies"),
            F.count("net_arpu").alias("with_revenue"),
            F.count_if(F.col("net_arpu") > 0).alias("positive"),
            *sum_columns(["net_arpu", "bonus_rchg_amt", "non_bonus_rchg_amt"]),
        )
        .withColumn("is_least", F.col("tenure_years") == min_tenure)
    )
    is_tenure_rolled_up = F.grouping("tenure_years") == 1
    bonus_spend = F.sum("bonus_rchg_amt")
    cube_df = subscribers_df.cube(*dimensions).agg(
        F.sum("copies").alias("size"),
        F.when(is_tenure_rolled_up, F.count_if("is_least"))
        .otherwise(F.count("*"))
        .alias("subscribers"),
        F.try_divide(F.sum("net_arpu"), F.sum("with_revenue")).alias("mean_net_arpu"),
        (F.sum("positive") / F.sum("copies")).alias("positive_share"),
        F.try_divide(bonus_spend, bonus_spend + F.sum("non_bonus_rchg_amt")).alias(
            "bonus_spend_share"
        ),
    )
    return cube_df.withColumns(
        {
            name: F.coalesce(F.col(name).cast("string"), F.lit(ALL))
            for name in dimensions
        }
    )


def kpi_correlations(
    spark: SparkSession, source: Source, *, study: Study = NOVEMBER_STUDY
) -> DataFrame:
    """Compute pairwise KPI correlations per circle, excluding rows with null net revenue.

    Pearson correlation uses winsorized values so that outliers such as gateways do not dominate.
    Spearman correlation uses the exact ranks of the unclipped values.
    """
    pooled_df = materialize(
        load_pooled_rows(Feeds(spark, source), study).select("circle", *KPIS)
    )
    with_revenue_df = pooled_df.dropna(subset="net_arpu")
    value_moments, rank_moments = run_concurrently(
        spark,
        lambda: compute_moments(
            winsorize(with_revenue_df, compute_clipping_bounds(pooled_df)),
            ["circle"],
            KPIS,
        ),
        lambda: compute_moments(
            to_centred_ranks(with_revenue_df, ["circle"], KPIS), ["circle"], KPIS
        ),
    )
    rows = [
        (
            *group_key,
            a,
            b,
            moments.count,
            moments.correlation(a, b),
            rank_moments[group_key].correlation(a, b),
        )
        for group_key, moments in value_moments.items()
        for a, b in combinations(sorted(KPIS), 2)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "circle string, kpi_a string, kpi_b string, row_count bigint, "
        "pearson double, spearman double",
    )


def combo_arpu_trend(
    spark: SparkSession, source: Source, *, study: Study = NOVEMBER_STUDY
) -> DataFrame:
    """Aggregate gross and net revenue by combo and revenue file date.

    Subscribers keep their study-month combo for all dates. Revenue records are deduplicated by
    subscriber and file date, keeping the last record.
    """
    feeds = Feeds(spark, source, ARPU.layouts)
    return (
        deduplicate_lines(
            feeds.monthly_arpu(),
            [*SUBSCRIBER_KEY_COLUMNS, "file_date"],
            ["gross_arpu", "net_arpu"],
        )
        .join(load_cohort_combos(feeds, study), SUBSCRIBER_KEY_COLUMNS)
        .groupBy("rchg_p", "file_date")
        .agg(
            F.count("*").alias("subscribers"),
            F.avg("gross_arpu").alias("mean_gross_arpu"),
            F.avg("net_arpu").alias("mean_net_arpu"),
            F.try_divide(F.sum("net_arpu"), F.sum("gross_arpu")).alias("net_to_gross"),
            F.count_if(F.col("net_arpu") <= 0).alias("non_positive"),
        )
    )
