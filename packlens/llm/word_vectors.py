"""Word embeddings by random indexing, stored only for words that occur in multiple documents.

Every word has a fixed sparse random index vector, and its embedding is the sum of the index
vectors of its context words. Words with similar contexts therefore get similar embeddings, from a
single unsupervised, additive pass over the corpus.

Most distinct words occur in only one document. That document contains their entire context, so
their vectors are computed on the fly instead of being stored. The embedding table has one row per
word that occurs in multiple documents, no two words share a row, and out-of-vocabulary words still
get a vector.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.llm.tasks import arrow_schema, map_batches
from packlens.llm.texts import Words, iter_text_blocks, sanitised_text
from packlens.session import materialize

# Non-zero entries of an index vector. Each position is derived from 8 bits of the word's hash.
INDEX_VECTOR_VALUES = (1, -1, 1, -1)

# At a width of 64, this many words take 32 MB in the model and twice that in a training task.
MAX_WORDS = 1 << 18
ROWS_PER_BLOCK = 2048

BLOCK_SCHEMA = "strip long, cells binary"


def tokenize_texts(texts: pa.Array) -> Words:
    """Split texts into runs of alphanumeric or other non-whitespace characters, preserving case."""
    return Words(texts, _character_class)


@dataclass(frozen=True)
class WordVectors:
    """Embedding table, keyed by hash, of all words in at least ``min_texts`` documents.

    Every word co-occurs with the most frequent words, so that shared component is removed: each
    context sum is L2-normalised, centred by subtracting the mean (``centre``), and normalised
    again. ``reach`` is the context window radius.
    """

    hashes: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    reach: int
    min_texts: int

    def __len__(self) -> int:
        return len(self.hashes)

    @property
    def width(self) -> int:
        return len(self.centre)

    def for_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return an embedding matrix and each word's row index in it.

        Out-of-vocabulary (OOV) words are embedded from their context in their own document.
        """
        hashes = words.hashes()
        word_ids, unique_hashes = pd.factorize(hashes)
        vocab_rows = self._rows.get_indexer(unique_hashes)
        is_oov = vocab_rows[word_ids] < 0
        rows = np.full(len(words), -1)
        rows[is_oov], oov_keys = pd.factorize(
            (words.owners * len(unique_hashes) + word_ids)[is_oov]
        )
        sums = np.zeros((len(oov_keys), self.width), np.int32)
        _accumulate_context(sums, rows, hashes, words.owners, self.reach)
        rows[~is_oov] = (len(oov_keys) - 1 + np.cumsum(vocab_rows >= 0))[
            word_ids[~is_oov]
        ]
        oov_vectors = _centre_and_normalise(
            _normalise_rows(sums.astype(np.float32)), self.centre
        )
        return (
            np.concatenate([oov_vectors, self.vectors[vocab_rows[vocab_rows >= 0]]]),
            rows,
        )

    @cached_property
    def _rows(self) -> pd.Index:
        return pd.Index(self.hashes)


def learn_word_vectors(
    documents: DataFrame, *, max_words: int = MAX_WORDS, width: int = 64, reach: int = 2
) -> WordVectors:
    """Train ``width``-dimensional embeddings with a context window of ``reach`` words per side.

    The table is broadcast, so its size is capped at ``max_words``. If more words than that occur
    in multiple documents, those with the highest document frequency are kept, and the result's
    ``min_texts`` records the cutoff. The remaining words get a separate vector in each document.
    """
    if width > 256:
        raise ValueError("width must be 256 at the most")
    texts = documents.select(sanitised_text())
    hashes, min_texts = _build_vocabulary(texts, max_words)
    vectors = np.zeros((len(hashes), width), np.float16)
    blocks = np.split(vectors, range(ROWS_PER_BLOCK, len(hashes), ROWS_PER_BLOCK))
    for block_id, payload in _compute_context_vectors(
        texts, hashes, width, reach
    ).collect():
        blocks[block_id].flat = np.frombuffer(payload, np.float16)
    centre = (
        vectors.sum(axis=0, dtype=float) / max(vectors.any(axis=1).sum(), 1)
    ).astype("f4")
    for block in blocks:
        block[:] = _centre_and_normalise(block, centre)
    return WordVectors(hashes, vectors, centre, reach, min_texts)


def _build_vocabulary(texts: DataFrame, max_words: int) -> tuple[np.ndarray, int]:
    """Return the vocabulary's sorted word hashes and its minimum document frequency."""

    def count_doc_freqs(batches):
        for block in iter_text_blocks(batches):
            words = tokenize_texts(block["text"])
            word_ids, hashes = pd.factorize(words.hashes().view(np.int64))
            doc_word_ids = pd.unique(word_ids * len(block) + words.owners) // len(block)
            yield pa.record_batch({"word": hashes, "texts": np.bincount(doc_word_ids)})

    counts = map_batches(texts, count_doc_freqs, "word long, texts long").groupBy(
        "word"
    )
    doc_freqs = materialize(
        counts.agg(F.sum("texts").alias("texts")).where("texts > 1")
    )
    # Safe to collect: there are fewer than sqrt(2 * corpus word count) distinct frequencies.
    min_texts, remaining_slots = 2, max_words
    for doc_freq, num_words in sorted(
        doc_freqs.groupBy("texts").count().collect(), reverse=True
    ):
        if (remaining_slots := remaining_slots - num_words) < 0:
            min_texts = doc_freq + 1
            break
    vocabulary = (
        doc_freqs.where(F.col("texts") >= min_texts).select("word").toArrow()["word"]
    )
    return np.sort(vocabulary.to_numpy().view(np.uint64)), min_texts


def _compute_context_vectors(
    texts: DataFrame, hashes: np.ndarray, width: int, reach: int
) -> DataFrame:
    """Compute each word's L2-normalised context sum over the corpus, as float16 row blocks."""
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(hashes)
    schema = arrow_schema(BLOCK_SCHEMA)

    def compute_partial_sums(batches):
        vocab_index = pd.Index(broadcast_vocab.value)
        sums = np.zeros((len(broadcast_vocab.value), width), np.int32)
        for text_block in iter_text_blocks(batches):
            words = tokenize_texts(text_block["text"])
            word_hashes = words.hashes()
            _accumulate_context(
                sums,
                vocab_index.get_indexer(word_hashes),
                word_hashes,
                words.owners,
                reach,
            )
        for block_id, start in enumerate(range(0, len(sums), ROWS_PER_BLOCK)):
            if (block := sums[start : start + ROWS_PER_BLOCK]).any():
                yield pa.record_batch([[block_id], [_encode_sums(block)]], schema)

    def merge_partial_sums(batches):
        sums_by_block = defaultdict(int)
        for batch in batches:
            for block_id, payload in zip(batch["strip"].to_pylist(), batch["cells"]):
                sums_by_block[block_id] += _decode_sums(payload.as_py()).reshape(
                    -1, width
                )
        for block_id, sums in sums_by_block.items():
            yield pa.record_batch(
                [[block_id], [_normalise_rows(sums).astype("f2").tobytes()]], schema
            )

    partial_sums = map_batches(texts, compute_partial_sums, BLOCK_SCHEMA).repartition(
        "strip"
    )
    return map_batches(partial_sums, merge_partial_sums, BLOCK_SCHEMA)


def _accumulate_context(
    sums: np.ndarray,
    rows: np.ndarray,
    hashes: np.ndarray,
    doc_ids: np.ndarray,
    reach: int,
) -> None:
    """Add each word's context index vectors to its row of ``sums``, skipping row index -1."""
    width = sums.shape[1]
    targets = np.flatnonzero(rows >= 0)
    hash_buckets = [
        (hashes >> 8 * i & 0xFF) * width >> 8 for i in range(len(INDEX_VECTOR_VALUES))
    ]
    doc_ids = np.pad(doc_ids, reach, constant_values=-1)
    row_starts = rows[targets] * width
    for offset in (*range(-reach, 0), *range(1, reach + 1)):
        same_doc = (
            doc_ids[targets + reach + offset] == doc_ids[targets + reach]
        ).astype(sums.dtype)
        for sign, buckets in zip(INDEX_VECTOR_VALUES, hash_buckets):
            columns = buckets.view(np.int64).take(targets + offset, mode="clip")
            np.add.at(sums.ravel(), row_starts + columns, sign * same_doc)


def _encode_sums(sums: np.ndarray) -> bytes:
    """Zigzag-encode, byte-shuffle and compress sums. Most are small, so their high bytes become 0."""
    zigzag = (sums << 1 ^ sums >> 31).ravel().view(np.uint8)
    return zstandard.compress(
        b"".join(zigzag[byte::4].tobytes() for byte in range(4)), 1
    )


def _decode_sums(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        4, -1
    )
    zigzag = np.stack(byte_planes, axis=1).view(np.uint32).astype(np.int64)
    return zigzag >> 1 ^ -(zigzag & 1)


def _centre_and_normalise(unit_vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return _normalise_rows(
        unit_vectors - unit_vectors.any(axis=1, keepdims=True) * centre
    )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)


def _character_class(character: str) -> int:
    return 0 if character.isspace() else 1 if character.isalnum() else 2
