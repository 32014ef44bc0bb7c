"""Usage segmentation with seeded k-means: selection of k, segment assignment and profiling.

Clipping and scaling bounds are always computed across both circles, so segments are comparable.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.config import (
    CIRCLES,
    KPIS,
    NOVEMBER_STUDY,
    SEED,
    SEGMENT_COUNT,
    SUBSCRIBER_KEY_COLUMNS,
    USAGE_MEASURES,
    Study,
    validate_circles,
)
from packlens.feeds import Feeds
from packlens.operators.quantiles import SUMMARY_COLUMNS
from packlens.operators.scaling import compute_clipping_bounds
from packlens.operators.segment_count import compare_segment_counts
from packlens.operators.segments import (
    assign_segments,
    fit_kmeans_elbow,
    fit_kmeans_segments,
    build_segment_features,
    count_segment_levels,
    summarise_segments,
)
from packlens.plans.inputs import load_pooled_from_files, load_pooled_with_bounds
from packlens.session import materialize, resolve_output_dir, create_local_dataframe
from packlens.sources.landing import Source
from packlens.sources.sinks import write_per_segment
from packlens.sources.table import overwrite_table


def segment_elbow(
    spark: SparkSession,
    source: Source,
    *,
    circle: str = "MP",
    study: Study = NOVEMBER_STUDY,
    max_k: int = 15,
    seed: int = SEED,
) -> DataFrame:
    """Compute a circle's k-means cost (``wss``) and centroids for k from 1 to ``max_k``.

    The cost is the within-cluster sum of squares of the scaled usage features. The elbow of the
    cost curve indicates a good k. Reads the KPI files of a ``Prepared`` source, or generates them
    first.
    """
    validate_circles([circle])
    kpis_df = load_pooled_from_files(Feeds(spark, source), study)
    pooled_df = materialize(kpis_df.select("circle", *USAGE_MEASURES))
    bounds = compute_clipping_bounds(pooled_df, USAGE_MEASURES)
    rows = [
        (
            k,
            clustering.members.sum(),
            clustering.costs.sum(),
            clustering.centres.tolist(),
        )
        for k, clustering in fit_kmeans_elbow(
            pooled_df, bounds, circle, range(1, max_k + 1), seed
        ).items()
    ]
    return create_local_dataframe(
        spark,
        rows,
        "k int, point_count bigint, wss double, centres array<array<double>>",
    )


def segment_profiles(
    spark: SparkSession,
    source: Source,
    *,
    circle: str = "MP",
    study: Study = NOVEMBER_STUDY,
    k: int = SEGMENT_COUNT,
    seed: int = SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster a circle into ``k`` usage segments and summarise each segment's unscaled KPIs.

    Reads the KPI files of a ``Prepared`` source, or generates them first. Writes one summary file
    per segment, containing a header, one row per KPI, and then the segment's top combos.
    """
    circles = validate_circles([circle])
    pooled_df = materialize(
        load_pooled_from_files(Feeds(spark, source), study).drop("msisdn")
    )
    model = fit_kmeans_segments(
        pooled_df, compute_clipping_bounds(pooled_df, USAGE_MEASURES), circles, k, seed
    )
    labelled_df = materialize(
        assign_segments(pooled_df, model).select("segment", "rchg_p", *KPIS)
    )
    centroid_rows = [
        (segment, measure, coordinate)
        for segment, centroid in enumerate(model.centres.get(circle, []), start=1)
        for measure, coordinate in zip(USAGE_MEASURES, centroid)
    ]
    centroids_df = create_local_dataframe(
        spark, centroid_rows, "segment int, kpi string, centre double"
    )
    profiles_df = materialize(
        summarise_segments(labelled_df)
        .join(centroids_df, ["segment", "kpi"], "left")
        .select("segment", "kpi", "members", "centre", *SUMMARY_COLUMNS)
    )
    top_combos_df = count_segment_levels(labelled_df, ["rchg_p"]).withColumnRenamed(
        "attribute", "kpi"
    )
    write_per_segment(
        profiles_df.unionByName(top_combos_df, allowMissingColumns=True),
        resolve_output_dir(spark, output_dir, "segment_profiles"),
        order_by=["level_rank", F.array_position(F.lit(KPIS), F.col("kpi"))],
    )
    return profiles_df


def segment_assignments(
    spark: SparkSession,
    source: Source,
    *,
    circles: Iterable[str] = CIRCLES,
    study: Study = NOVEMBER_STUDY,
    k: int = SEGMENT_COUNT,
    seed: int = SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit ``k`` usage segments per circle, and save the model and the labelled KPI rows.

    Writes ``model.json`` (centroids and scaling bounds) and the ``rows`` table (unscaled KPIs and
    each row's nearest ``segment``) to ``output_dir``.
    """
    circles = validate_circles(circles)
    pooled_df, bounds = load_pooled_with_bounds(
        Feeds(spark, source), study, USAGE_MEASURES
    )
    model = fit_kmeans_segments(pooled_df, bounds, circles, k, seed)
    output_path = resolve_output_dir(spark, output_dir, "segment_assignments")
    model.save(spark, f"{output_path}/model.json")
    labelled_df = overwrite_table(
        assign_segments(pooled_df, model).drop("distances"),
        f"{output_path}/rows",
        ["circle"],
    )
    return labelled_df.select(
        *SUBSCRIBER_KEY_COLUMNS,
        "rchg_p",
        "net_arpu",
        "segment",
        "centre",
        "sq_distance",
    )


def segment_count_choice(
    spark: SparkSession,
    source: Source,
    *,
    study: Study = NOVEMBER_STUDY,
    max_k: int = 15,
    restarts: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Recommend a number of segments per circle using the elbow method and cluster stability.

    Returns evaluation metrics per circle and k. ``is_recommended`` flags one row per circle: the
    sharpest elbow among the values of k whose cluster assignments are stable across restarts.
    """
    pooled_df, bounds = load_pooled_with_bounds(
        Feeds(spark, source), study, USAGE_MEASURES
    )
    return compare_segment_counts(
        build_segment_features(pooled_df, bounds, CIRCLES), max_k, restarts, seed
    )
