"""Usage segmentation: feature preparation, model fitting and persistence, and segment profiles."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from packlens.config import KPIS, SEED, SEGMENT_COUNT, USAGE_MEASURES
from packlens.functions.measures import lookup_by_circle
from packlens.operators.kmeans import Clustering, ModelKey, PointSet
from packlens.operators.quantiles import summarise
from packlens.operators.ranking import top_n_per_group
from packlens.operators.scaling import Bounds, clip_and_scale
from packlens.operators.seeding import squared_distance
from packlens.sources import files

# With fixed initial centres, many points are equidistant from two of them. Squared distances within
# this tolerance count as ties, so that rounding error never determines the segment.
FIXED_INIT_TIE_TOLERANCE = 1e-9
MAX_LEVELS = 7
OTHER_LEVELS = "(Other)"


@dataclass(frozen=True)
class SegmentModel:
    """The scaling bounds and per-circle centres needed to assign segments for any month."""

    bounds: Bounds
    centres: Mapping[str, list[list[float]]]
    tie_tolerance: float = 0.0

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file."""
        files.publish_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        """Load a model written by ``save``."""
        return cls(**files.read_json(spark, path))


def build_segment_features(
    df: DataFrame, bounds: Bounds, circles: Sequence[str]
) -> DataFrame:
    """Filter to ``circles`` and add the seven scaled usage measures as the array ``point``."""
    filtered = df.filter(F.col("circle").isin(*circles))
    features = filtered.selectExpr(
        "*", *(f"{name} AS scaled_{name}" for name in USAGE_MEASURES)
    )
    feature_bounds = {f"scaled_{name}": bounds[name] for name in USAGE_MEASURES}
    return clip_and_scale(features, feature_bounds).select(
        *df.columns, F.array(*feature_bounds).alias("point")
    )


def fit_kmeans_segments(
    pooled: DataFrame,
    bounds: Bounds,
    circles: Sequence[str],
    k: int = SEGMENT_COUNT,
    seed: int = SEED,
) -> SegmentModel:
    """Fit ``k`` usage segments in each circle, numbered from light to heavy usage."""
    points = PointSet(build_segment_features(pooled, bounds, circles))
    fitted = points.fit([ModelKey(circle, k) for circle in circles], seed)
    centres = {
        key.circle: clustering.centres.tolist() for key, clustering in fitted.items()
    }
    return SegmentModel(bounds, centres)


def fit_kmeans_elbow(
    pooled: DataFrame,
    bounds: Bounds,
    circle: str,
    k_values: Sequence[int],
    seed: int = SEED,
) -> dict[int, Clustering]:
    """Fit k-means to one circle's usage for each k in ``k_values``."""
    points = PointSet(build_segment_features(pooled, bounds, [circle]))
    fitted = points.fit([ModelKey(circle, k) for k in k_values], seed)
    return {key.k: clustering for key, clustering in fitted.items()}


def fit_kmeans_from_axes(pooled: DataFrame, bounds: Bounds, circle: str) -> Clustering:
    """Fit k-means deterministically, initialised at the origin and each measure's unit vector."""
    dimensions = len(USAGE_MEASURES)
    initial_centres = np.vstack([np.zeros(dimensions), np.eye(dimensions)])
    points = PointSet(build_segment_features(pooled, bounds, [circle]))
    return points.fit_from(circle, initial_centres, FIXED_INIT_TIE_TOLERANCE)


def assign_segments(df: DataFrame, model: SegmentModel) -> DataFrame:
    """Assign each unscaled row in the model's circles to its nearest ``segment`` (1-based).

    Also adds that segment's ``centre``, the ``sq_distance`` to it, and the squared ``distances``
    to all centres. Ties are broken by the lowest segment number.
    """
    centres = lookup_by_circle(
        {circle: F.lit(coords) for circle, coords in model.centres.items()}
    )
    is_nearest = F.transform(
        "distances", lambda distance: distance <= F.col("near_enough")
    )
    segment = F.col("segment")
    return (
        build_segment_features(df, model.bounds, list(model.centres))
        .withColumn("centres", centres.cast("array<array<double>>"))
        .withColumn(
            "distances", F.transform("centres", lambda c: squared_distance("point", c))
        )
        .withColumn("near_enough", F.array_min("distances") + model.tie_tolerance)
        .withColumn("segment", F.array_position(is_nearest, True).cast("int"))
        .select(
            *df.columns,
            "segment",
            F.element_at("centres", segment).alias("centre"),
            F.element_at("distances", segment).alias("sq_distance"),
            "distances",
        )
    )


def summarise_segments(labelled: DataFrame, columns: Sequence[str] = KPIS) -> DataFrame:
    """Compute each KPI's min, max, quartiles and mean per segment, plus its ``members`` count."""
    sizes = labelled.groupBy("segment").agg(F.count("*").alias("members"))
    return summarise(labelled, ["segment"], columns).join(sizes, "segment")


def count_segment_levels(
    labelled: DataFrame,
    attributes: Sequence[str] = ("rchg_p", "circle"),
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Count ``members`` for the most frequent levels of each categorical attribute per segment.

    With more than ``max_levels`` levels, the last rank and all below it are grouped as "(Other)".
    """
    group_cols = ["segment", "attribute"]
    counts = (
        labelled.unpivot("segment", list(attributes), "attribute", "level")
        .groupBy(*group_cols, "level")
        .agg(F.count("*").alias("members"))
    )
    totals = counts.groupBy(*group_cols).agg(
        F.count("*").alias("levels"), F.sum("members").alias("everyone")
    )
    top_levels = top_n_per_group(
        counts, group_cols, [F.desc("members"), "level"], max_levels, "level_rank"
    )
    remaining_members = F.col("everyone") - F.sum("members").over(
        Window.partitionBy(*group_cols)
    )
    is_other = (F.col("levels") > max_levels) & (F.col("level_rank") == max_levels)
    return top_levels.join(totals, group_cols).select(
        *group_cols,
        "level_rank",
        F.when(is_other, OTHER_LEVELS).otherwise(F.col("level")).alias("level"),
        (F.col("members") + F.when(is_other, remaining_members).otherwise(0)).alias(
            "members"
        ),
    )


def with_silhouette(labelled: DataFrame, clustering: Clustering) -> DataFrame:
    """Add each row's exact ``silhouette`` under squared Euclidean distance.

    A point's mean squared distance to a segment's members equals its squared distance to their
    mean plus the within-segment variance, so no pairwise distances are needed.
    """
    sizes = clustering.members.tolist()
    costs = clustering.costs.tolist()
    variances = [cost / size if size else None for cost, size in zip(costs, sizes)]
    segment = F.col("segment")
    size = F.element_at(F.lit(sizes), segment)
    mean_distances = F.zip_with(
        "distances", F.lit(variances), lambda dist, var: dist + var
    )
    intra_dist = F.col("own")
    inter_dist = F.col("other")
    return (
        labelled.withColumn("to_segments", mean_distances)
        .withColumn(
            "own", F.try_divide(F.element_at("to_segments", segment) * size, size - 1)
        )
        .withColumn(
            "other", F.array_min(F.filter("to_segments", lambda _, i: i + 1 != segment))
        )
        .select(
            *labelled.columns,
            F.zeroifnull(
                F.try_divide(
                    inter_dist - intra_dist, F.greatest(intra_dist, inter_dist)
                )
            ).alias("silhouette"),
        )
    )
