"""A compact binary format for tokenised corpora, which a trainer can read with only numpy.

Token ids are replaced by their corpus frequency rank and encoded with ``variable_bytes``, so the
256 most frequent tokens take one data byte each. An output folder contains:

- ``_ranks.json``, written last: the rank-to-id mapping and the document, token and byte counts.
- ``part-*``: blocks of whole documents, in ascending order of ``doc_id``.

A block consists of a ``HEADER``, one ``ENTRY_DTYPE`` record per document, the control bytes, the
data bytes, a CRC-32 of all of these and a line feed. Numbers are little-endian. Blocks are written
by Spark's text writer, which copies bytes unchanged and appends the line feed. The files therefore
use the normal commit protocol, which works on any file system and tolerates task retries, but
their names end in ``.txt``.
"""

import math
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from packlens.llm.byte_tokens import fastest_encoder
from packlens.llm.tasks import arrow_schema, map_batches, get_shuffle_partitions
from packlens.llm.texts import iter_text_blocks, sanitised_text
from packlens.llm.variable_bytes import control_length, decode_numbers, encode_numbers
from packlens.session import materialize
from packlens.sources import files

RANKS_FILE = "_ranks.json"
MAGIC = b"TOKVB\x00\x00\x01"
# Magic bytes, global token offset, and the block's document, token and data byte counts.
HEADER = struct.Struct("<8sQQQQ")
ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("has_id", "?")])
CHECKSUM = struct.Struct("<I")

DOCUMENTS_PER_TASK = 50_000

DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


@dataclass(frozen=True)
class Block:
    """The token ``ids`` of consecutive documents, at token offset ``start`` in the corpus."""

    start: int
    entries: np.ndarray
    ids: np.ndarray

    def encode(self, id_to_rank: np.ndarray) -> bytes:
        """Serialise the block to its on-disk format, without the trailing line feed."""
        control, data = encode_numbers(id_to_rank[self.ids])
        header = HEADER.pack(
            MAGIC, self.start, len(self.entries), len(self.ids), len(data)
        )
        content = b"".join([header, self.entries.tobytes(), control, data])
        return content + CHECKSUM.pack(zlib.crc32(content))


def decode_blocks(content: bytes, rank_to_id: np.ndarray) -> Iterator[Block]:
    """Decode the blocks of one file, raising ``ValueError`` if any is corrupt or truncated."""
    buf = memoryview(content).cast("B")
    while buf:
        if len(buf) < HEADER.size or buf[: len(MAGIC)] != MAGIC:
            raise ValueError("not a block of token ids")
        _, start, n_docs, n_tokens, data_bytes = HEADER.unpack_from(buf)
        sizes = (
            HEADER.size,
            n_docs * ENTRY_DTYPE.itemsize,
            control_length(n_tokens),
            data_bytes,
        )
        entry_pos, control_pos, data_pos, end = accumulate(sizes)
        if buf[end : end + CHECKSUM.size] != CHECKSUM.pack(zlib.crc32(buf[:end])):
            raise ValueError(f"the block at token {start} is damaged")
        ranks = decode_numbers(buf[control_pos:data_pos], buf[data_pos:end], n_tokens)
        yield Block(
            start,
            np.frombuffer(buf[entry_pos:control_pos], ENTRY_DTYPE),
            rank_to_id[ranks],
        )
        buf = buf[end + CHECKSUM.size + 1 :]


def write_token_files(
    documents: DataFrame,
    tokenizer_path: str | Path,
    folder: str,
    *,
    end_id: int = 0,
    block_bytes: int = 8 << 20,
    blocks_per_file: int = 8,
) -> None:
    """Tokenise all documents, append ``end_id`` to each, and write them to a new ``folder``.

    A block holds about ``block_bytes`` of text, or one very long document. Frequency ties are
    broken by ascending token id. A null or empty text is encoded as just ``end_id``. Every row is
    written: null ``doc_id`` values sort first, and rows with the same ``doc_id`` are ordered by
    text hash. Other columns are ignored, and empty input produces a folder with no blocks.
    """
    spark = documents.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    id_dtype = np.min_scalar_type(vocab_size - 1)
    # Range partition boundaries are sampled, so materialize the blocks before computing counts.
    blocks = materialize(
        _tokenise_to_blocks(documents, definition, id_dtype.type(end_id), block_bytes)
    )
    rank_to_id = np.argsort(
        -_count_token_frequencies(blocks, id_dtype, vocab_size), kind="stable"
    )
    task_totals = sorted(
        blocks.groupBy("task").sum("n_documents", "n_tokens").collect()
    )
    token_offsets = list(
        accumulate((n_tokens for _, _, n_tokens in task_totals), initial=0)
    )
    task_offsets = {
        task: start for (task, _, _), start in zip(task_totals, token_offsets)
    }
    lookups_bc = spark.sparkContext.broadcast(
        (rank_to_id.argsort().astype("<u4"), task_offsets)
    )

    def encode(batches):
        id_to_rank, offsets = lookups_bc.value
        for row in _rows(batches):
            entries = np.frombuffer(row["entries"], ENTRY_DTYPE)
            ids = _decompress_ids(row, id_dtype)
            block = Block(offsets[row["task"]] + row["start"], entries, ids)
            yield pa.record_batch({"content": [block.encode(id_to_rank)]})

    encoded = map_batches(blocks, encode, "content binary").select(
        F.col("content").cast("string")
    )
    encoded.write.option("maxRecordsPerFile", blocks_per_file).text(
        folder, "none", lineSep="\n"
    )
    metadata = {
        "n_documents": sum(count for _, count, _ in task_totals),
        "n_tokens": token_offsets[-1],
        "n_bytes": _total_bytes(_read_part_files(spark, folder)),
        "end_id": end_id,
        "id_of_rank": rank_to_id.tolist(),
    }
    files.publish_json(spark, f"{folder}/{RANKS_FILE}", metadata)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus. ``ids`` holds the original token ids,
    including the end id, as little-endian unsigned 32-bit integers. Block checksums cannot detect
    missing or extra blocks or files, so a change in total file size raises ``ValueError``.
    """
    metadata = files.read_json(spark, f"{folder}/{RANKS_FILE}")
    parts = _read_part_files(spark, folder)
    if (n_bytes := _total_bytes(parts)) != metadata["n_bytes"]:
        raise ValueError(
            f"{folder} holds {n_bytes} bytes, but {metadata['n_bytes']} were written"
        )
    rank_to_id_bc = spark.sparkContext.broadcast(
        np.array(metadata["id_of_rank"], "<u4")
    )
    schema = arrow_schema(DOCUMENTS_SCHEMA)

    def decode(batches):
        for row in _rows(batches):
            for block in decode_blocks(row["content"], rank_to_id_bc.value):
                counts = block.entries["n_tokens"].astype(np.int64)
                starts = counts.cumsum() - counts
                doc_ids = pa.array(
                    block.entries["doc_id"].copy(), mask=~block.entries["has_id"]
                )
                ids = [
                    doc_tokens.tobytes()
                    for doc_tokens in np.split(block.ids, starts[1:])
                ]
                yield pa.record_batch(
                    [doc_ids, block.start + starts, counts, ids], schema
                )

    return map_batches(parts.select("content"), decode, DOCUMENTS_SCHEMA)


def _read_part_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    )


def _total_bytes(parts: DataFrame) -> int:
    """Return the total file size from the listing, without opening any files."""
    return parts.agg(F.zeroifnull(F.sum("length"))).first()[0]


def _tokenise_to_blocks(
    documents: DataFrame, definition: str, end_id: np.integer, block_bytes: int
) -> DataFrame:
    """Return blocks of compressed ids with ``end_id``'s dtype, ordered by ``task``, ``start``."""
    definition_bc = documents.sparkSession.sparkContext.broadcast(definition)
    ddl = "task long, start long, n_documents long, n_tokens long, entries binary, ids binary"
    schema = arrow_schema(ddl)

    def tokenise(batches):
        task, start = TaskContext.get().partitionId(), 0
        for block in _coalesce_batches(iter_text_blocks(batches), block_bytes):
            encoded = fastest_encoder(definition_bc.value).encode(block["text"])
            with_end_ids = [
                part for doc_tokens in encoded for part in (doc_tokens, end_id[None])
            ]
            ids = np.concatenate(with_end_ids, dtype=end_id.dtype)
            entries = np.empty(len(block), ENTRY_DTYPE)
            entries["doc_id"] = block["doc_id"].fill_null(0)
            entries["n_tokens"] = [len(doc_tokens) + 1 for doc_tokens in encoded]
            entries["has_id"] = block["doc_id"].is_valid()
            values = (
                task,
                start,
                len(block),
                len(ids),
                entries.tobytes(),
                zstandard.compress(ids),
            )
            yield pa.record_batch([[value] for value in values], schema)
            start += len(ids)

    n_tasks = max(
        get_shuffle_partitions(documents),
        math.ceil(documents.count() / DOCUMENTS_PER_TASK),
    )
    texts_df = documents.select(F.col("doc_id").cast("long"), sanitised_text())
    sort_keys = F.col("doc_id"), F.xxhash64("text")
    sorted_df = texts_df.repartitionByRange(n_tasks, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return map_batches(sorted_df, tokenise, ddl)


def _count_token_frequencies(
    blocks: DataFrame, id_dtype: np.dtype, vocab_size: int
) -> np.ndarray:
    """Count the occurrences of each token id in the vocabulary."""

    def count_partition(batches):
        counts = np.zeros(vocab_size, np.int64)
        for row in _rows(batches):
            counts += np.bincount(_decompress_ids(row, id_dtype), minlength=vocab_size)
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen_ids, "count": counts[seen_ids]})

    partial_counts = map_batches(
        blocks.select("ids"), count_partition, "id long, count long"
    )
    ids, counts = partial_counts.groupBy("id").sum("count").toArrow().columns
    frequencies = np.zeros(vocab_size, np.int64)
    frequencies[ids.to_numpy()] = counts.to_numpy()
    return frequencies


def _decompress_ids(block: dict, id_dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(block["ids"]), id_dtype)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``size`` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= size:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Convert rows to dicts one at a time, as they are too large to convert in bulk."""
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
