"""A linear-chain conditional random field (CRF) over words with sparse features.

Features are stored per word type: ``features`` has one row per type, and row ``k`` of ``context``
holds the type at the k-th position of each word's context window. Label 0 is the outside ("O")
label, and every sequence is implicitly padded with it at both ends.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from packlens.llm.texts import expand_ranges
from packlens.llm.training import minimise_lbfgs

IMPOSSIBLE_SCORE = -1e9


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    width: int

    def transposed(self) -> "SparseMatrix":
        return SparseMatrix(
            self.columns, self.rows, self.values, self.width, self.height
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.height)


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: ``weights`` by context position, label and feature, and label ``transitions``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: SparseMatrix,
        context: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        penalty: float = 0.01,
    ) -> "ChainModel":
        """Maximise the L2-regularised log-likelihood of ``labels`` for sequences of the given lengths."""
        n_labels = labels.max(initial=0) + 1
        shape = (len(context), n_labels, features.width)
        sequence_ids, steps = expand_ranges(np.ones_like(lengths), lengths)
        padded_labels = np.zeros((lengths.max(initial=0) + 2, len(lengths)), int)
        padded_labels[steps, sequence_ids] = labels
        one_hot_labels = np.eye(n_labels)[labels]
        observed_counts = np.zeros((n_labels, n_labels))
        np.add.at(observed_counts, (padded_labels[:-1], padded_labels[1:]), 1)

        def unpack(params: np.ndarray) -> "ChainModel":
            return cls(
                params[n_labels**2 :].reshape(shape),
                params[: n_labels**2].reshape(n_labels, n_labels),
            )

        # Regularise transitions more strongly, so most words can be decoded without their neighbours.
        penalties = np.repeat([30 * penalty, penalty], [n_labels**2, np.prod(shape)])

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = unpack(params)
            scores = model.emissions(features, context)
            log_z, marginals, expected_counts = _forward_backward(
                _pad_emissions(scores, lengths), model.transitions
            )
            true_score = (scores * one_hot_labels).sum() + (
                model.transitions * observed_counts
            ).sum()
            errors = (marginals[steps, sequence_ids] - one_hot_labels).T.copy()
            type_errors = (
                np.bincount(type_ids, e, features.height)
                for type_ids in context
                for e in errors
            )
            gradient = np.append(
                expected_counts - observed_counts,
                list(map(features.transposed().times, type_errors)),
            )
            l2_gradient = penalties * params
            return (
                log_z - true_score + (l2_gradient * params).sum() / 2,
                gradient + l2_gradient,
            )

        return unpack(minimise_lbfgs(objective, np.zeros(len(penalties))))

    def emissions(self, features: SparseMatrix, context: np.ndarray) -> np.ndarray:
        """Compute the emission score for each word and label."""
        products = [
            [features.times(weights) for weights in position_weights]
            for position_weights in self.weights
        ]
        type_scores = np.array(products, np.float32).transpose(0, 2, 1).copy()
        return sum(
            scores.take(type_ids, axis=0)
            for scores, type_ids in zip(type_scores, context)
        )

    def decode(self, emissions: np.ndarray, sequence_ids: np.ndarray) -> np.ndarray:
        """Return the most likely labels for all words, given each word's sequence id.

        If label 0 outscores the others at a word by more than any transitions could offset, the
        best path must use it. Such words split the sequences into short segments, which are decoded
        in batches of similar length.
        """
        transitions = self.transitions
        max_gain = (transitions - transitions[:, :1]).max(axis=0) + (
            transitions - transitions[:1]
        ).max(axis=1)
        needs_decoding = np.zeros(len(emissions), bool)
        for label in range(1, len(transitions)):
            needs_decoding |= emissions[:, label] + max_gain[label] > emissions[:, 0]
        positions = np.flatnonzero(needs_decoding)
        is_segment_start = (np.diff(positions, prepend=-2) > 1) | (
            np.diff(sequence_ids[positions], prepend=-1) != 0
        )
        lengths = np.diff(np.flatnonzero(is_segment_start), append=len(positions))
        buckets = np.log2(lengths).astype(int)
        labels = np.zeros(len(emissions), int)
        for bucket in np.unique(buckets):
            indices = positions[np.repeat(buckets == bucket, lengths)]
            labels[indices] = viterbi(
                emissions[indices], lengths[buckets == bucket], transitions
            )
        return labels


def viterbi(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring label paths, vectorised over a batch of sequences."""
    scores = _pad_emissions(emissions, lengths)
    best_scores = scores[0]
    backpointers = np.zeros(scores.shape, np.int16)
    for step in range(1, len(scores)):
        candidates = best_scores[:, None, :] + transitions.T
        backpointers[step], best_scores = (
            candidates.argmax(axis=2),
            candidates.max(axis=2) + scores[step],
        )
    path = np.zeros(scores.shape[:2], int)
    batch_indices = np.arange(len(lengths))
    for step in range(len(scores) - 1, 0, -1):
        path[step - 1] = backpointers[step, batch_indices, path[step]]
    sequence_ids, steps = expand_ranges(np.ones_like(lengths), lengths)
    return path[steps, sequence_ids]


def _pad_emissions(emissions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Pad emissions to a (step, sequence, label) array, allowing only label 0 in the padding."""
    scores = np.full(
        (lengths.max(initial=0) + 2, len(lengths), emissions.shape[1]), IMPOSSIBLE_SCORE
    )
    scores[..., 0] = 0
    sequence_ids, steps = expand_ranges(np.ones_like(lengths), lengths)
    scores[steps, sequence_ids] = emissions
    return scores


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partition function, per-step label marginals and expected transition counts."""
    max_scores = scores.max(axis=2, keepdims=True)
    log_z = max_scores.sum()
    node_potentials = np.exp(scores - max_scores)
    edge_potentials = np.exp(transitions)
    forward = node_potentials.copy()
    backward = np.ones_like(node_potentials)
    for step in range(1, len(node_potentials)):
        forward[step] *= forward[step - 1] @ edge_potentials
        scale = forward[step].sum(axis=1, keepdims=True)
        forward[step] /= scale
        node_potentials[step] /= scale
        log_z += np.log(scale).sum()
    pairwise_sums = np.zeros_like(edge_potentials)
    for step in range(len(node_potentials) - 1, 0, -1):
        message = node_potentials[step] * backward[step]
        backward[step - 1] = message @ edge_potentials.T
        pairwise_sums += forward[step - 1].T @ message
    return log_z, forward * backward, pairwise_sums * edge_potentials
