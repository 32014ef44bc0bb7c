"""Language identification by kernel ridge regression on a string kernel.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two
texts share, normalised so that a text's kernel with itself is 1. The Nystroem approximation uses
only the kernel values against a small set of landmark texts, which reduces the normal equations
to a small matrix summed over the training texts.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.llm.texts import code_points, map_characters, map_texts
from packlens.llm.training import sample_labelled_documents, sum_over_texts

UNDETERMINED = "und"

TEXTS_PER_MATMUL = 32

# Scales regression outputs to softmax logits: a margin of 0.25 gives odds of 20 to 1.
LOGIT_SCALE = 12.0


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of length 1 to ``longest`` into ``2 ** bits`` feature columns."""

    longest: int = 4
    bits: int = 16

    def presence(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield a binary n-gram presence matrix for each batch of texts.

        Texts are lowercased, and each run of separators is collapsed to a single space.
        """
        for start in range(0, len(texts), TEXTS_PER_MATMUL):
            padded = [
                f" {text} "
                for text in texts[start : start + TEXTS_PER_MATMUL].to_pylist()
            ]
            letters = map_characters(code_points("".join(padded)), _lower_letter)
            starts = np.cumsum([0, *map(len, padded[:-1])])
            keep_mask = (letters != ord(" ")) | (np.roll(letters, 1) != ord(" "))
            keep_mask[starts] = True
            letters = letters[keep_mask]
            sizes = np.add.reduceat(keep_mask, starts)
            row_offsets = np.repeat(np.arange(len(padded)) << self.bits, sizes)
            matrix = np.zeros(len(padded) << self.bits, np.float32)
            hashes = np.zeros(len(letters) + 1, np.uint32)
            for offset in range(min(self.longest, len(letters))):
                hashes = (
                    hashes[:-1] ^ (hashes[:-1] >> 15) ^ letters[offset:]
                ) * np.uint32(0x9E3779B1)
                flat_indices = row_offsets[offset:] + (hashes >> (32 - self.bits))
                matrix[
                    flat_indices[row_offsets[offset:] == row_offsets[: len(hashes)]]
                ] = 1
            yield matrix.reshape(len(padded), -1)


@dataclass(frozen=True)
class LanguageModel:
    """A one-vs-rest regression model with one weight per n-gram and language.

    The kernel is a product of presence matrices, so the landmarks are multiplied by their
    coefficients once, at training time, rather than for every text.
    """

    spectrum: NgramHasher
    languages: Sequence[str]
    weights: np.ndarray

    def outputs(self, texts: pa.Array) -> np.ndarray:
        """Return each text's regression outputs: near 1 for its language, near 0 for the others."""
        augmented_weights = np.column_stack(
            [self.weights, np.ones(len(self.weights), np.float32)]
        )
        sums = np.vstack(
            [matrix @ augmented_weights for matrix in self.spectrum.presence(texts)]
        )
        return sums[:, :-1].astype(np.float64) / np.sqrt(sums[:, -1:])

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language and its confidence score for each text."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        outputs = self.outputs(texts)
        odds = np.exp(LOGIT_SCALE * (outputs - outputs.max(axis=1, keepdims=True)))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.array(self.languages)[outputs.argmax(axis=1)]
        return np.where(has_letter, predictions, UNDETERMINED), (
            has_letter / odds.sum(axis=1)
        ).round(4)


def fit_language_model(
    documents: DataFrame,
    *,
    max_examples: int = 8000,
    landmarks: int = 384,
    ridge: float = 0.05,
    spectrum: NgramHasher = NgramHasher(),
) -> LanguageModel:
    """Train a model to predict ``lang`` from the texts of at most ``max_examples`` documents.

    Examples and landmarks are sampled evenly across languages. Rows with a null id, a null
    language or no letters are ignored; if no rows remain, the model has no languages.
    """
    labels = documents.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample = sample_labelled_documents(documents, labels, max_examples, balanced=True)
    sample = sample.filter(F.col("text").rlike(r"\p{L}"))
    languages = sorted(row.label for row in sample.select("label").distinct().collect())
    if not languages:
        return LanguageModel(
            spectrum, [], np.zeros((1 << spectrum.bits, 0), np.float32)
        )
    if len(languages) > landmarks:
        raise ValueError(
            f"{len(languages)} languages need more than {landmarks} landmarks"
        )

    basis = _Landmarks.of(
        sample.orderBy("place", "doc_id", "label").limit(landmarks), spectrum
    )
    broadcast_basis = documents.sparkSession.sparkContext.broadcast(basis)
    n_landmarks = len(basis.presence)

    def accumulate_equations(equations: np.ndarray, block: pa.RecordBatch) -> None:
        kernels = np.vstack(
            list(broadcast_basis.value.kernels(spectrum.presence(block["text"])))
        )
        targets = np.array(block["label"].to_pylist())[:, None] == np.array(languages)
        equations += kernels.T @ np.hstack([kernels, targets])

    equations = sum_over_texts(
        sample, accumulate_equations, (n_landmarks, n_landmarks + len(languages))
    )
    normalised = basis.presence / np.sqrt(
        basis.presence.sum(axis=1, keepdims=True), dtype=np.float32
    )
    # Add diagonal jitter, since duplicate landmarks would otherwise make the system singular.
    penalty = ridge * (normalised @ normalised.T + 1e-3 * np.eye(n_landmarks))
    coefficients = np.linalg.solve(
        equations[:, :n_landmarks] + penalty, equations[:, n_landmarks:]
    )
    weights = np.zeros((1 << spectrum.bits, len(languages)), np.float32)
    weights[basis.columns] = normalised.T @ coefficients.astype(np.float32)
    return LanguageModel(spectrum, languages, weights)


def identify_languages(
    documents: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns plus ``lang_pred`` and a ``score`` from 0 to 1 for each row.

    Predictions depend only on the text, so duplicate rows get identical results. Texts that are
    null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties are broken alphabetically, and texts are never truncated. Output columns replace ``keep``
    columns of the same name. An empty input returns no rows.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double"
    return map_texts(
        documents, lambda texts: broadcast_model.value.predict(texts), schema, keep
    )


@dataclass(frozen=True)
class _Landmarks:
    """The ``presence`` matrix of the landmark texts, restricted to its non-zero ``columns``."""

    columns: np.ndarray
    presence: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame, spectrum: NgramHasher) -> "_Landmarks":
        def pack_presence(block: pa.Array) -> list[list[bytes]]:
            matrices = spectrum.presence(block)
            return [
                [
                    np.packbits(row > 0).tobytes()
                    for matrix in matrices
                    for row in matrix
                ]
            ]

        packed = sorted(
            row.bits for row in map_texts(texts, pack_presence, "bits binary").collect()
        )
        presence = np.unpackbits(
            np.array([np.frombuffer(row, np.uint8) for row in packed]), axis=1
        )
        columns = np.flatnonzero(presence.any(axis=0))
        return cls(columns, presence.take(columns, axis=1))

    def kernels(self, matrices: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the text-by-landmark kernel matrix for each presence matrix."""
        landmark_matrix = self.presence.astype(np.float32)
        landmark_sizes = landmark_matrix.sum(axis=1, dtype=np.float64)
        for matrix in matrices:
            overlap_counts = matrix.take(self.columns, axis=1) @ landmark_matrix.T
            yield overlap_counts / np.sqrt(np.outer(matrix.sum(axis=1), landmark_sizes))


def _lower_letter(character: str) -> int:
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )
