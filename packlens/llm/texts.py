"""Executor-side text processing: size-bounded blocks and arrays of bytes, characters and words."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from packlens.llm.tasks import map_batches

# A task's working memory is a small multiple of this size, or of its longest text.
BLOCK_BYTES = 1 << 20

ASCII_SPACE = " \t\n\v\f\r"

CharacterRule = Callable[[str], int]
# Each character in this class is treated as a separate word.
SINGLE_CHAR_CLASS = 255


def sanitised_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitised ``text`` from rows with a non-null id."""
    return documents.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), sanitised_text()
    )


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split consecutive items into slices whose size exceeds ``limit`` by at most one item."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of whole rows with about ``BLOCK_BYTES`` of ``text`` each."""
    for batch in batches:
        for rows in slices_by_size(
            pc.binary_length(batch["text"]).to_numpy(), BLOCK_BYTES
        ):
            yield batch[rows]


def map_texts(
    documents: DataFrame,
    func: Callable[[pa.Array], Sequence],
    ddl: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per input row: the ``keep`` columns, then columns computed from its text.

    ``func`` takes a block of texts and returns one sequence of values per column in ``ddl``. A
    computed column replaces a ``keep`` column with the same name.
    """
    computed_schema = StructType.fromDDL(ddl)
    arrow_types = to_arrow_schema(computed_schema).types
    passthrough_df = documents.drop(
        *(set(documents.columns) - set(keep)), *computed_schema.names
    )
    escaped_names = (name.replace("`", "``") for name in passthrough_df.columns)
    passthrough_cols = [
        F.col(f"`{name}`").alias(f"_{i}") for i, name in enumerate(escaped_names)
    ]
    schema = StructType(passthrough_df.schema.fields + computed_schema.fields)
    names = schema.names

    def process_partition(batches):
        for block in iter_text_blocks(batches):
            typed_columns = zip(func(block["text"]), arrow_types, strict=True)
            arrays = [
                pa.array(column, arrow_type) for column, arrow_type in typed_columns
            ]
            yield pa.record_batch([*block.columns[1:], *arrays], names=names)

    return map_batches(
        documents.select(sanitised_text(), *passthrough_cols), process_partition, schema
    )


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their start offsets plus the end offset."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        bytes((texts.buffers()[2] or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def map_characters(codes: np.ndarray, rule: CharacterRule) -> np.ndarray:
    """Apply ``rule`` to code points, calling it once for each distinct character."""
    distinct_codes = np.flatnonzero(np.bincount(codes))
    lookup = np.zeros(distinct_codes.max(initial=0) + 1, np.uint32)
    lookup[distinct_codes] = [rule(chr(code)) for code in distinct_codes]
    return lookup.take(codes)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit integers."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(counts) + counts)[range_ids],
    )


def is_not_space(character: str) -> bool:
    """Classify a character so that words are split only on ASCII whitespace."""
    return character not in ASCII_SPACE


class Words:
    """The words of a block of texts, in order.

    A word is a maximal run of characters to which ``rule`` assigns the same nonzero class.
    The words of text ``i`` have indices ``bounds[i]`` to ``bounds[i + 1]``, end exclusive.
    """

    def __init__(self, texts: pa.Array, rule: CharacterRule = is_not_space):
        self._data, self._text_starts = text_bytes(texts)
        classes = _classify_bytes(self._data, rule)
        is_boundary = np.ones(len(classes) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[self._text_starts] = True
        single_chars = np.flatnonzero(classes == SINGLE_CHAR_CLASS)
        is_boundary[single_chars] = (
            np.frombuffer(self._data, np.uint8)[single_chars] & 0xC0 != 0x80
        )
        self._cuts = np.flatnonzero(is_boundary)
        self._runs = np.flatnonzero(classes.take(self._cuts[:-1]) != 0)
        self.bounds = np.searchsorted(
            self._runs, np.searchsorted(self._cuts, self._text_starts)
        )
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._runs)

    @cached_property
    def strings(self) -> pa.Array:
        """All words as an Arrow string array."""
        buffers = pa.py_buffer(self._cuts), pa.py_buffer(self._data)
        return pa.LargeStringArray.from_buffers(len(self._cuts) - 1, *buffers).take(
            self._runs
        )

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def numbered(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        encoded = self.strings.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)

    def hashes(self, ignore_case: bool = False) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across blocks."""
        distinct, indices = self.numbered()
        distinct = pc.utf8_lower(distinct) if ignore_case else distinct
        encoded = distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh64_intdigest, encoded), np.uint64, len(encoded)).take(
            indices
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer ``values`` for each text."""
        return np.diff(np.concatenate([[0], np.cumsum(values)])[self.bounds])

    def character_span(self, first: int, last: int) -> tuple[int, int]:
        """Return the half-open code point span of words ``first`` to ``last`` in their text."""
        char_offsets = self._characters_before
        text_start = char_offsets[self._text_starts[self.owners[first]]]
        start = self._cuts[self._runs[first]]
        end = self._cuts[self._runs[last] + 1]
        return int(char_offsets[start] - text_start), int(
            char_offsets[end] - text_start
        )

    @cached_property
    def _characters_before(self) -> np.ndarray:
        is_char_start = np.frombuffer(b" " + self._data, np.uint8) & 0xC0 != 0x80
        return np.cumsum(is_char_start, dtype=np.int32)


def _classify_bytes(data: bytes, rule: CharacterRule) -> np.ndarray:
    """Return the character class of each byte, decoding only non-ASCII characters."""
    ascii_classes = bytes(rule(chr(byte)) for byte in range(128)).ljust(256)
    classes = np.frombuffer(bytearray(data.translate(ascii_classes)), np.uint8)
    raw = np.frombuffer(data, np.uint8)
    non_ascii = np.flatnonzero(raw >= 0x80)
    codes = code_points(raw[non_ascii].tobytes().decode())
    byte_lengths = 2 + (codes > 0x7FF) + (codes > 0xFFFF)
    classes[non_ascii] = np.repeat(map_characters(codes, rule), byte_lengths)
    return classes
