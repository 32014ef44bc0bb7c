"""Logistic regression scoring models and ranking metrics."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.operators.quantiles import melt
from packlens.operators.ranking import with_running_totals
from packlens.sources import files

REGULARISATION = 1e-3
# Clip features to these quantiles so that one outlier, such as a gateway, cannot dominate the fit.
CLIP_QUANTILES = [0.005, 0.995]
CLIP_RELATIVE_ERROR = 1e-4


@dataclass(frozen=True)
class Scorecard:
    """A fitted logistic model in readable form, with each feature's weight and clipping limits."""

    intercept: float
    weights: Mapping[str, float]
    limits: Mapping[str, Sequence[float]]

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], label_col: str
    ) -> "Scorecard":
        """Fit to the boolean ``label_col``, or fit only an intercept if either class is missing."""
        is_positive = F.col(label_col)
        positives, negatives = examples.agg(
            F.count_if(is_positive), F.count_if(~is_positive)
        ).first()
        if not positives or not negatives:
            return cls(math.log((positives + 1) / (negatives + 1)), {}, {})
        quantiles = examples.approxQuantile(
            [*features], CLIP_QUANTILES, CLIP_RELATIVE_ERROR
        )
        limits = dict(zip(features, quantiles))
        training = examples.select(
            array_to_vector(F.array(*_clip_expressions(limits).values())).alias(
                "features"
            ),
            is_positive.cast("double").alias("label"),
        )
        # With few features, IRLS needs far fewer passes than gradient-based solvers.
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=REGULARISATION, tol=1e-4
        )
        model = estimator.fit(training)
        weights = dict(zip(features, model.coefficients.toArray().tolist()))
        return cls(model.intercept, weights, limits)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorecard":
        """Load a scorecard written by ``save``."""
        return cls(**files.read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scorecard as a single JSON file."""
        files.publish_json(spark, path, asdict(self))

    def probability(self) -> Column:
        """Return the predicted probability of the positive class from a row's feature columns."""
        terms = (
            value * self.weights[name]
            for name, value in _clip_expressions(self.limits).items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def compute_auc(
    scored: DataFrame, label_col: str, rankings: Mapping[str, Column]
) -> DataFrame:
    """Compute the exact ROC AUC (``auc``) of each named ``ranking``, giving ties half credit.

    Rows are aggregated by distinct score first, so a frequent score reduces to a single row.
    """
    scores = scored.select(
        label_col, *(score.alias(name) for name, score in rankings.items())
    )
    is_positive = F.col(label_col)
    score_counts = (
        melt(scores, [label_col], list(rankings), "ranking")
        .groupBy("ranking", "value")
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
        )
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    share_below = F.try_divide(
        F.col("running_negatives") - negatives / 2, "all_negatives"
    )
    return (
        with_running_totals(score_counts, ["ranking"], ["value"], negatives=negatives)
        .groupBy("ranking")
        .agg(
            F.sum(positives + negatives).alias("row_count"),
            F.sum(positives).alias("positives"),
            F.try_divide(F.sum(positives * share_below), F.sum(positives)).alias("auc"),
        )
    )


def _clip_expressions(limits: Mapping[str, Sequence[float]]) -> dict[str, Column]:
    return {
        name: F.expr(f"least(greatest(`{name}`, {low!r}D), {high!r}D)")
        for name, (low, high) in limits.items()
    }
