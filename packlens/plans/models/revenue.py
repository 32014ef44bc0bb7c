"""Net revenue driver analysis and loss risk scoring."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.config import (
    KPIS,
    NOVEMBER_STUDY,
    RECHARGE_MEASURES,
    SEED,
    SUBSCRIBER_KEY_COLUMNS,
    USAGE_MEASURES,
    Study,
)
from packlens.feeds import Feeds
from packlens.functions.measures import deterministic_uniform, max_columns
from packlens.operators.moments import compute_moments
from packlens.operators.ranking import with_row_number
from packlens.operators.scaling import clip_and_scale
from packlens.operators.scoring import Scorecard, compute_auc
from packlens.plans.inputs import load_pooled_rows, load_pooled_with_bounds
from packlens.session import (
    materialize,
    resolve_output_dir,
    run_concurrently,
    create_local_dataframe,
)
from packlens.sources.landing import Source
from packlens.sources.sinks import write_csv_report


def net_arpu_drivers(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = NOVEMBER_STUDY,
    penalty: float = 0.001,
) -> DataFrame:
    """Fit a ridge regression of scaled net revenue on the scaled KPIs for each circle.

    Returns one row per circle and ``term`` (a KPI or "intercept"). The small L2 ``penalty``
    stabilizes the coefficients, since ``total_og`` is nearly the sum of other measures.
    """
    scaled_df = clip_and_scale(
        *load_pooled_with_bounds(Feeds(spark, source), study, KPIS)
    )
    rows = []
    for (circle,), moments in compute_moments(
        scaled_df.dropna(subset="net_arpu"), ["circle"], KPIS
    ).items():
        coefficients, r_squared = moments.ridge("net_arpu", penalty)
        rows += [
            (circle, *term, moments.count, r_squared) for term in coefficients.items()
        ]
    return create_local_dataframe(
        spark,
        rows,
        "circle string, term string, coefficient double, row_count bigint, r_squared double",
    )


def loss_risk_scores(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = NOVEMBER_STUDY,
    folds: int = 5,
    seed: int = SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict which pack buyers have non-positive net revenue, using only usage and recharges.

    Each ``risk`` is an out-of-fold logistic regression prediction. Features are square-root
    transformed because usage is long-tailed. Writes a report comparing the out-of-fold AUC with a
    baseline that ranks by lowest spend.
    """
    measures = [*USAGE_MEASURES, *RECHARGE_MEASURES]
    features = {
        **{
            f"root_{name}": F.sqrt(F.greatest(name, F.lit(0)))
            for name in [*measures, "spend"]
        },
        "in_kl": (F.col("circle") == "KL").cast("double"),
    }
    subscribers = (
        load_pooled_rows(Feeds(spark, source), study)
        .dropna(subset="net_arpu")
        .groupBy(*SUBSCRIBER_KEY_COLUMNS)
        .agg(*max_columns(measures), F.bool_or(F.col("net_arpu") <= 0).alias("is_loss"))
        .withColumn("spend", F.col("bonus_rchg_amt") + F.col("non_bonus_rchg_amt"))
    )
    # Assign folds round-robin, in opposite order per class, to balance fold sizes and class ratios.
    numbered_df = with_row_number(
        subscribers,
        ["is_loss"],
        [deterministic_uniform(SUBSCRIBER_KEY_COLUMNS, seed), *SUBSCRIBER_KEY_COLUMNS],
    )
    signed_index = F.when(F.col("is_loss"), F.col("position") - 1).otherwise(
        -F.col("position")
    )
    training_df = materialize(
        numbered_df.withColumns(
            {"fold": (F.pmod(signed_index, folds) + 1).cast("int"), **features}
        )
    )
    fold = F.col("fold")
    fit_tasks = [
        partial(
            Scorecard.fit,
            training_df.filter(fold != holdout_fold),
            list(features),
            "is_loss",
        )
        for holdout_fold in range(1, folds + 1)
    ]
    fold_predictions = F.array(
        *(scorecard.probability() for scorecard in run_concurrently(spark, *fit_tasks))
    )
    scored_df = training_df.withColumn("risk", F.element_at(fold_predictions, fold))
    rankings = {"model": F.col("risk"), "lowest_spend": -F.col("spend")}
    job_dir = resolve_output_dir(spark, output_dir, "loss_risk_scores")
    write_csv_report(
        compute_auc(scored_df, "is_loss", rankings), f"{job_dir}/quality", ["ranking"]
    )
    return scored_df.select(*SUBSCRIBER_KEY_COLUMNS, "is_loss", "fold", "risk")
