"""Clipped and scaled KPI features for both circles, used for segmentation and lookalike search."""

from pyspark.sql import DataFrame, SparkSession

from packlens.config import (
    CIRCLES,
    KPIS,
    NOVEMBER_STUDY,
    SUBSCRIBER_KEY_COLUMNS,
    USAGE_MEASURES,
    Study,
)
from packlens.feeds import Feeds
from packlens.functions.measures import max_columns
from packlens.operators.moments import compute_moments
from packlens.operators.neighbours import nearest_neighbours
from packlens.operators.quantiles import build_percentile_table
from packlens.operators.scaling import clip_and_scale, winsorize
from packlens.operators.segments import build_segment_features
from packlens.plans.inputs import load_pooled_rows, load_pooled_with_bounds
from packlens.session import materialize, resolve_output_dir, create_local_dataframe
from packlens.sources import files
from packlens.sources.landing import Source
from packlens.sources.table import overwrite_table


def kpi_percentiles(
    spark: SparkSession, source: Source, *, study: Study = NOVEMBER_STUDY
) -> DataFrame:
    """Compute the exact percentiles 0 to 100 of all 13 KPIs across both circles.

    Percentiles 1 and 99 are the clipping bounds. Nulls are ignored, and data usage is in MB.
    """
    pooled_df = materialize(load_pooled_rows(Feeds(spark, source), study).select(*KPIS))
    return build_percentile_table(pooled_df, KPIS, range(101))


def clipped_kpis(
    spark: SparkSession, source: Source, *, study: Study = NOVEMBER_STUDY
) -> DataFrame:
    """Union both circles' KPI rows and winsorize each KPI at its 1st and 99th percentiles.

    This stops gateways and other outliers from dominating means and distances. Nulls are preserved.
    """
    return winsorize(*load_pooled_with_bounds(Feeds(spark, source), study, KPIS))


def scaled_kpis(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = NOVEMBER_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Clip and min-max scale all KPIs to [0, 1], saving the bounds for reuse on other months.

    Writes the ``features`` table and ``bounds.json`` to ``output_dir``.
    """
    pooled_df, bounds = load_pooled_with_bounds(Feeds(spark, source), study, KPIS)
    output_path = resolve_output_dir(spark, output_dir, "scaled_kpis")
    files.publish_json(spark, f"{output_path}/bounds.json", bounds)
    return overwrite_table(
        clip_and_scale(pooled_df, bounds), f"{output_path}/features", ["circle"]
    )


def usage_principal_components(
    spark: SparkSession, source: Source, *, study: Study = NOVEMBER_STUDY
) -> DataFrame:
    """Run principal component analysis (PCA) on each circle's scaled usage features.

    Returns one row per circle, component and usage measure with the ``loading`` and the component's
    explained variance and explained variance ratio.
    """
    scaled_df = clip_and_scale(
        *load_pooled_with_bounds(Feeds(spark, source), study, USAGE_MEASURES)
    )
    rows = []
    for (circle,), moments in compute_moments(
        scaled_df, ["circle"], USAGE_MEASURES
    ).items():
        if moments.count < 2:
            continue
        variances, eigenvectors = moments.principal_components()
        for component, (variance, eigenvector) in enumerate(
            zip(variances, eigenvectors), start=1
        ):
            variance_share = variance / variances.sum() if variances.any() else None
            for measure, loading in zip(USAGE_MEASURES, eigenvector):
                rows.append(
                    (circle, component, measure, loading, variance, variance_share)
                )
    return create_local_dataframe(
        spark,
        rows,
        "circle string, component int, measure string, "
        "loading double, variance double, variance_share double",
    )


def usage_lookalikes(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = NOVEMBER_STUDY,
    neighbours: int = 5,
) -> DataFrame:
    """Find each subscriber's exact nearest neighbours by scaled usage within the same circle.

    Neighbours serve as a peer group for offers and comparisons. Returns one row per subscriber and
    neighbour, ranked by ascending Euclidean ``distance``.
    """
    pooled_df, bounds = load_pooled_with_bounds(
        Feeds(spark, source), study, USAGE_MEASURES
    )
    subscribers_df = pooled_df.groupBy(*SUBSCRIBER_KEY_COLUMNS).agg(
        *max_columns(USAGE_MEASURES)
    )
    return nearest_neighbours(
        build_segment_features(subscribers_df, bounds, CIRCLES), neighbours
    )
