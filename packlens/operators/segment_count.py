"""Choosing the number of segments using the elbow method and cluster stability across restarts."""

from collections import defaultdict
from itertools import combinations, product

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packlens.config import CIRCLES
from packlens.operators.kmeans import ModelKey, PointSet
from packlens.session import create_local_dataframe

# Minimum mean adjusted Rand index between restarts for a clustering to count as stable.
STABILITY_THRESHOLD = 0.8


def compare_segment_counts(
    features: DataFrame, max_k: int, restarts: int, seed: int
) -> DataFrame:
    """Fit k-means ``restarts`` times per circle for k from 1 to ``max_k``, and evaluate each k.

    ``wss`` is the best restart's within-cluster sum of squares, ``explained_share`` its relative
    reduction from k = 1, and ``smallest_share`` the fraction of points in its smallest segment.
    ``stability`` is the mean adjusted Rand index between restarts, over all points. ``knee`` is how
    far the log cost lies below the straight line between the curve's endpoints, with both axes
    normalised; it peaks where adding a segment no longer removes much of the remaining cost.
    """
    if restarts < 2:
        raise ValueError("stability needs at least two restarts")
    points = PointSet(features)
    model_keys = product(CIRCLES, range(1, max_k + 1), range(restarts))
    runs = defaultdict(list)
    for model_key, clustering in points.fit(
        map(ModelKey._make, model_keys), seed, tries=1
    ).items():
        if len(clustering.centres) == model_key.k:
            runs[model_key.circle, model_key.k].append(clustering)

    pairs = [
        (key, pair)
        for key, clusterings in runs.items()
        for pair in combinations(clusterings, 2)
    ]
    contingency_tables = points.overlaps(
        [(circle, *pair) for (circle, _), pair in pairs]
    )
    ari_scores = defaultdict(list)
    for (key, _), contingency in zip(pairs, contingency_tables):
        ari_scores[key].append(adjusted_rand_index(contingency))

    rows = []
    for key, scores in ari_scores.items():
        best = min(runs[key], key=lambda clustering: clustering.costs.sum())
        smallest_share = best.members.min() / best.members.sum()
        rows.append((*key, best.costs.sum(), smallest_share, np.mean(scores)))
    schema = "circle string, k int, wss double, smallest_share double, stability double"
    return _recommend_k(create_local_dataframe(features.sparkSession, rows, schema))


def adjusted_rand_index(contingency: np.ndarray) -> float:
    """Compute the ARI from two clusterings' contingency table: 1 if equal, about 0 if unrelated."""

    def count_pairs(counts: np.ndarray) -> float:
        return float((counts * (counts - 1)).sum() / 2)

    row_pairs = count_pairs(contingency.sum(axis=1))
    col_pairs = count_pairs(contingency.sum(axis=0))
    expected_index = row_pairs * col_pairs / max(count_pairs(contingency.sum()), 1)
    denominator = (row_pairs + col_pairs) / 2 - expected_index
    return (
        (count_pairs(contingency) - expected_index) / denominator
        if denominator > 0
        else 1.0
    )


def _recommend_k(cost_curves: DataFrame) -> DataFrame:
    circle_window = Window.partitionBy("circle")
    unexplained_share = F.try_divide("wss", F.max("wss").over(circle_window))
    # The lower bound keeps the logarithm finite when every point is its own segment.
    log_reduction = -F.log(F.greatest(1 - F.col("explained_share"), F.lit(1e-3)))
    scaled_reduction = F.try_divide(
        log_reduction, F.max(log_reduction).over(circle_window)
    )
    scaled_k = F.try_divide(F.col("k") - 1, F.max("k").over(circle_window) - 1)
    is_candidate = (F.col("knee") > 0) & (F.col("stability") >= STABILITY_THRESHOLD)
    rank_window = circle_window.orderBy(is_candidate.desc(), F.desc("knee"), "k")
    return (
        cost_curves.withColumn("explained_share", 1 - unexplained_share)
        .withColumn("knee", F.zeroifnull(scaled_reduction - scaled_k))
        .withColumn("is_recommended", F.row_number().over(rank_window) == 1)
    )
