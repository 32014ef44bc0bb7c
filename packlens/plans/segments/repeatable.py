"""Segmentation and reports using fixed-init k-means, which keeps segment IDs stable across runs.

Segment 1 is initialised at zero usage, and segments 2 to 8 at high usage of one measure each.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packlens.config import (
    NOVEMBER_STUDY,
    STUDY_MONTH,
    SUBSCRIBER_KEY_COLUMNS,
    USAGE_MEASURES,
    Study,
    validate_circles,
)
from packlens.feeds import Feeds
from packlens.functions.labels import parse_combo_packs
from packlens.functions.periods import month_number, shift_month
from packlens.operators.cohort import keep_tenured
from packlens.operators.kmeans import Clustering
from packlens.operators.kpis import build_monthly_kpi_table
from packlens.operators.segments import (
    FIXED_INIT_TIE_TOLERANCE,
    SegmentModel,
    assign_segments,
    fit_kmeans_from_axes,
    count_segment_levels,
    with_silhouette,
)
from packlens.plans.inputs import load_pooled_with_bounds
from packlens.session import resolve_output_dir, create_local_dataframe
from packlens.sources.landing import Source


def repeatable_segments(
    spark: SparkSession,
    source: Source,
    *,
    circle: str = "MP",
    study: Study = NOVEMBER_STUDY,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a circle's eight fixed-init segments and save the centroids and bounds to model.json.

    Returns one row per segment, including empty segments, with its size (``members``), scaled
    centroid and within-cluster sum of squares (``wss``).
    """
    _, clustering, model = _fit(spark, source, circle, study)
    model.save(
        spark,
        f"{resolve_output_dir(spark, output_dir, 'repeatable_segments')}/model.json",
    )
    segment_stats = zip(clustering.members, clustering.centres, clustering.costs)
    rows = [
        (segment, member_count, *centroid, cost)
        for segment, (member_count, centroid, cost) in enumerate(segment_stats, start=1)
    ]
    centroid_schema = ", ".join(f"{measure} double" for measure in USAGE_MEASURES)
    return create_local_dataframe(
        spark, rows, f"segment int, members bigint, {centroid_schema}, wss double"
    )


def segment_combo_levels(
    spark: SparkSession,
    source: Source,
    *,
    circle: str = "MP",
    study: Study = NOVEMBER_STUDY,
) -> DataFrame:
    """Return the most frequent combos in each fixed-init segment.

    This is the categorical part of the segment summary: row counts by combo and by circle. With
    more than seven levels, the last rank aggregates all remaining levels.
    """
    pooled_df, _, model = _fit(spark, source, circle, study)
    return count_segment_levels(assign_segments(pooled_df, model))


def segment_pack_affinity(
    spark: SparkSession,
    source: Source,
    *,
    circle: str = "MP",
    study: Study = NOVEMBER_STUDY,
) -> DataFrame:
    """Compute each pack's lift per fixed-init segment, relative to the whole circle.

    ``share`` is the fraction of the segment's rows whose basket contains the pack, and ``lift`` is
    that share divided by the circle-wide share. A high lift means the pack suits the segment.
    """
    pooled_df, clustering, model = _fit(spark, source, circle, study)
    segment_sizes = clustering.members.tolist()
    member_count = F.element_at(F.lit(segment_sizes), F.col("segment")).cast("bigint")
    overall_share = F.sum("buyers").over(Window.partitionBy("denomination")) / sum(
        segment_sizes
    )
    return (
        assign_segments(pooled_df, model)
        .select("segment", F.explode(parse_combo_packs()).alias("denomination"))
        .groupBy("segment", "denomination", member_count.alias("members"))
        .agg(F.count("*").alias("buyers"))
        .withColumn("share", F.col("buyers") / F.col("members"))
        .withColumn("lift", F.col("share") / overall_share)
    )


def segment_silhouette(
    spark: SparkSession,
    source: Source,
    *,
    circle: str = "MP",
    study: Study = NOVEMBER_STUDY,
) -> DataFrame:
    """Compute each fixed-init segment's mean and minimum silhouette score over all its members.

    A score near 1 means that a member is much closer to its own segment than to the next nearest.
    A negative score means that the other segment is a better fit.
    """
    pooled_df, clustering, model = _fit(spark, source, circle, study)
    return (
        with_silhouette(assign_segments(pooled_df, model), clustering)
        .groupBy("segment")
        .agg(
            F.count("*").alias("members"),
            F.avg("silhouette").alias("mean_silhouette"),
            F.min("silhouette").alias("min_silhouette"),
        )
    )


def segment_migration(
    spark: SparkSession,
    source: Source,
    *,
    circle: str = "MP",
    study: Study = NOVEMBER_STUDY,
    month: str = STUDY_MONTH,
    model_dir: str | None = None,
) -> DataFrame:
    """Score ``month`` and the following month with a saved model and count segment transitions.

    ``model_dir`` is the output directory of ``repeatable_segments`` or ``segment_assignments``. If
    omitted, the fixed-init model for ``study`` is fitted and saved first. Segment 0 represents a
    month with no pack purchase.
    """
    if model_dir is None:
        model_dir = resolve_output_dir(spark, None, "repeatable_segments")
        repeatable_segments(
            spark, source, circle=circle, study=study, output_dir=model_dir
        )
    model = SegmentModel.load(spark, f"{model_dir}/model.json")
    if circle not in model.centres:
        raise ValueError(f"the model in {model_dir} has no segments of {circle}")

    month_by_column = {
        "from_segment": shift_month(month, 0),
        "to_segment": shift_month(month, 1),
    }
    feeds = Feeds(spark, source, [circle]).during(
        *map(month_number, month_by_column.values())
    )
    monthly_kpis_df = (
        build_monthly_kpi_table(feeds.recharges(), feeds.voice(), feeds.data_mb())
        .filter(F.col("event_month").isin(*month_by_column.values()))
        .withColumnRenamed("data_mb", "data")
    )
    segment_exprs = [
        F.zeroifnull(
            F.max(F.when(F.col("event_month") == event_month, F.col("segment")))
        ).alias(name)
        for name, event_month in month_by_column.items()
    ]
    return (
        assign_segments(
            keep_tenured(monthly_kpis_df, feeds.master(), study.min_aon), model
        )
        .groupBy(*SUBSCRIBER_KEY_COLUMNS)
        .agg(*segment_exprs)
        .groupBy(*month_by_column)
        .agg(F.count("*").alias("subscribers"))
    )


def _fit(
    spark: SparkSession, source: Source, circle: str, study: Study
) -> tuple[DataFrame, Clustering, SegmentModel]:
    validate_circles([circle])
    pooled_df, bounds = load_pooled_with_bounds(
        Feeds(spark, source), study, USAGE_MEASURES
    )
    clustering = fit_kmeans_from_axes(pooled_df, bounds, circle)
    model = SegmentModel(
        bounds, {circle: clustering.centres.tolist()}, FIXED_INIT_TIE_TOLERANCE
    )
    return pooled_df, clustering, model
