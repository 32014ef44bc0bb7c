"""Text quality classifier: pooled random-indexing word vectors fed to a small neural network."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.llm.texts import map_texts
from packlens.llm.training import optimise_adam, sample_labelled_documents
from packlens.llm.word_vectors import (
    MAX_WORDS,
    WordVectors,
    learn_word_vectors,
    tokenize_texts,
)

WORDS_PER_STEP = 4096
CALIBRATION_EVERY = 5
WEIGHT_DECAY = 3e-3


def pool_texts(texts: pa.Array, vectors: WordVectors) -> np.ndarray:
    """Return each text's mean word vector, mean product of adjacent vectors, and log length.

    The element-wise product captures patterns the mean cannot, such as consecutive repeated words.
    """
    words = tokenize_texts(texts)
    embeddings, row_indices = vectors.for_words(words)
    sums = np.zeros((len(texts), 2, vectors.width))
    for text_sums, (start, end) in zip(sums, pairwise(words.bounds.tolist())):
        for offset in range(start, end, WORDS_PER_STEP):
            chunk = embeddings.take(
                row_indices[offset : min(end, offset + WORDS_PER_STEP + 1)], axis=0
            )
            text_sums[0] += chunk[:WORDS_PER_STEP].sum(axis=0)
            text_sums[1] += np.einsum("ij,ij->j", chunk[:-1], chunk[1:])
    means = sums.reshape(len(texts), -1) / np.maximum(words.counts, 1)[:, None]
    return np.column_stack([means, np.log1p(words.counts)]).astype(np.float32)


@dataclass(frozen=True)
class Network:
    """An MLP over standardised features, with one ReLU hidden layer and a single output."""

    centre: np.ndarray
    spread: np.ndarray
    layers: Sequence[np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, hidden: int, seed: int
    ) -> "Network":
        """Minimise cross-entropy on random mini-batches; with no labels, the model predicts 0.5."""
        rng = np.random.default_rng(seed)
        n_features = features.shape[1]
        hidden_weights = rng.normal(0, n_features**-0.5, (n_features, hidden))
        layers = [hidden_weights, np.zeros(hidden), np.zeros(hidden), np.zeros(1)]
        if not len(labels):
            return cls(np.zeros(n_features), np.ones(n_features), layers)
        network = cls(features.mean(axis=0), features.std(axis=0) + 1e-4, layers)

        def compute_gradients() -> list[np.ndarray]:
            batch = rng.integers(len(labels), size=256)
            scaled, activations, logits = network.forward(features[batch])
            logit_grads = (_sigmoid(logits) - labels[batch]) / len(batch)
            hidden_grads = np.outer(logit_grads, layers[2]) * (activations > 0)
            return [
                scaled.T @ hidden_grads + WEIGHT_DECAY * layers[0],
                hidden_grads.sum(axis=0),
                activations.T @ logit_grads + WEIGHT_DECAY * layers[2],
                logit_grads.sum(keepdims=True),
            ]

        optimise_adam(layers, compute_gradients, steps=800, rate=0.01)
        return network

    def forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the standardised features, hidden activations and uncalibrated logits."""
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        scaled = (features - self.centre) / self.spread
        activations = np.maximum(scaled @ hidden_weights + hidden_bias, 0)
        return scaled, activations, activations @ output_weights + output_bias

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "Network":
        """Return the network with the temperature that minimises cross-entropy on held-out data.

        Labels are Laplace-smoothed; otherwise perfect predictions would push the temperature to 0.
        """
        if not len(labels):
            return self
        targets = (labels * len(labels) + 1) / (len(labels) + 2)
        temperatures = np.geomspace(0.1, 10, 201)
        logits = self.forward(features)[2] / temperatures[:, None]
        losses = (np.logaddexp(0, logits) - targets * logits).sum(axis=1)
        return replace(self, temperature=float(temperatures[losses.argmin()]))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.forward(features)[2] / self.temperature)


@dataclass(frozen=True)
class QualityClassifier:
    """Word vectors and the network that scores their pooled features."""

    vectors: WordVectors
    network: Network

    def scores(self, texts: pa.Array) -> np.ndarray:
        features = pool_texts(texts, self.vectors)
        has_words = features[:, -1] > 0
        return (self.network.probabilities(features) * has_words).round(6)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_words: int = MAX_WORDS,
    width: int = 64,
    hidden: int = 32,
    seed: int = 0,
) -> QualityClassifier:
    """Learn word vectors from all texts and train a classifier on at most ``max_examples`` labels.

    ``labels`` has ``doc_id`` and ``quality`` columns; labels other than 0 or 1, or with no matching
    document, are skipped. Every fifth example is held out for temperature calibration.
    ``max_words`` and ``width`` limit the size of the word vector table; see ``learn_word_vectors``.
    """
    vectors = learn_word_vectors(documents, max_words=max_words, width=width)
    vectors_bc = documents.sparkSession.sparkContext.broadcast(vectors)
    valid_labels_df = labels.filter(F.col("quality").isin(0, 1)).selectExpr(
        "doc_id", "quality AS label"
    )

    def extract_features(texts: pa.Array) -> list[list[np.ndarray]]:
        return [list(pool_texts(texts, vectors_bc.value))]

    sample_df = sample_labelled_documents(documents, valid_labels_df, max_examples)
    sort_keys = ["place", "doc_id", "label"]
    examples = map_texts(
        sample_df, extract_features, "features array<float>", keep=sort_keys
    ).toArrow()
    examples = examples.sort_by([(column, "ascending") for column in sort_keys])
    features = examples["features"].combine_chunks().flatten().to_numpy()
    features = features.reshape(len(examples), 2 * vectors.width + 1)
    targets = examples["label"].to_numpy().astype(float)
    holdout_mask = np.arange(1, len(targets) + 1) % CALIBRATION_EVERY == 0
    network = Network.fit(features[~holdout_mask], targets[~holdout_mask], hidden, seed)
    return QualityClassifier(
        vectors, network.calibrated(features[holdout_mask], targets[holdout_mask])
    )


def score_quality(
    documents: DataFrame, model: QualityClassifier, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and each row's predicted probability of label 1 as ``score``.

    Scores depend only on the text, so duplicate rows get identical scores. Text that is null or has
    no words scores 0. A model trained without labels scores all other text 0.5. Texts are never
    truncated, a ``keep`` column named ``score`` is overwritten, and empty input returns no rows.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        documents, lambda texts: [model_bc.value.scores(texts)], "score double", keep
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
