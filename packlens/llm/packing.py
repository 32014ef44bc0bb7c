"""Pack tokenised documents into fixed-length training sequences with balanced compute cost."""

import math
from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.llm.tasks import arrow_schema, map_groups
from packlens.llm.texts import sanitised_text
from packlens.llm.tokens import worker_encoder

ID_TYPE = np.dtype("<u4")

SEQUENCES_SCHEMA = """
    sequence_id long, n_tokens long, cost double, ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>
"""


def attention_cost(length: int, model_width: int) -> float:
    """Estimate the compute cost of a piece that attends only to itself.

    The unit is the dense-layer cost of one token. A transformer layer of width ``w`` takes
    ``24 w^2`` operations per token and ``4 w`` per token pair.
    """
    return length + length * length / (6 * model_width)


def assign_pieces(
    doc_lengths: Sequence[int], capacity: int, model_width: int
) -> list[list[tuple[int, int, int]]]:
    """Bin-pack documents into the fewest sequences, each a list of (doc index, start, length).

    Pieces are assigned longest first to the lowest-cost sequence with enough space. A document is
    split only if it exceeds the capacity or fits in no sequence; it then fills the sequence with
    the most free space.
    """
    pending_pieces = [
        (-min(capacity, doc_length - start), doc_idx, start)
        for doc_idx, doc_length in enumerate(doc_lengths)
        for start in range(0, doc_length, capacity)
    ]
    heapify(pending_pieces)
    sequences = [[] for _ in range(math.ceil(sum(doc_lengths) / capacity))]
    cost_heap = [(0.0, seq_idx, 0) for seq_idx in range(len(sequences))]
    deferred_heap = []
    while pending_pieces:
        negative_length, doc_idx, start = heappop(pending_pieces)
        length = -negative_length
        while deferred_heap and deferred_heap[0][0] + length <= capacity:
            n_tokens, cost, seq_idx = heappop(deferred_heap)
            heappush(cost_heap, (cost, seq_idx, n_tokens))
        while cost_heap and cost_heap[0][2] + length > capacity:
            cost, seq_idx, n_tokens = heappop(cost_heap)
            heappush(deferred_heap, (n_tokens, cost, seq_idx))
        if cost_heap:
            cost, seq_idx, n_tokens = heappop(cost_heap)
        else:
            n_tokens, cost, seq_idx = heappop(deferred_heap)
            free_space = capacity - n_tokens
            heappush(pending_pieces, (free_space - length, doc_idx, start + free_space))
            length = free_space
        sequences[seq_idx].append((doc_idx, start, length))
        heappush(
            cost_heap,
            (cost + attention_cost(length, model_width), seq_idx, n_tokens + length),
        )
    return sequences


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | Path,
    *,
    capacity: int = 4096,
    eos_id: int = 2,
    pad_id: int = 0,
    model_width: int = 2048,
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenise all documents, append ``eos_id`` to each and pack them into sequences.

    Returns one row per sequence: ``sequence_id``, ``n_tokens`` excluding padding, the estimated
    ``cost``, the token ``ids`` as little-endian uint32, and its ``pieces``. Each piece is
    ``length`` tokens from ``start`` in a document of ``doc_tokens`` tokens, placed at ``offset``.
    Sequences are padded to ``capacity`` with ``pad_id``, unless their length is a power of two.

    Documents are hash-partitioned into pools of about ``pool_bytes`` of text, which mixes sources
    and makes the result independent of input order and partitioning. Each pool is packed with less
    than one sequence of padding; ties in length are broken by ``doc_id``. Null or empty text
    encodes to just ``eos_id``. Every row is packed, including duplicates and rows with a null id.
    Long texts are split into as many pieces as needed. Other columns are ignored, and empty input
    returns no sequences.
    """
    spark = documents.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    schema = arrow_schema(SEQUENCES_SCHEMA)
    # Add a fixed per-row overhead, since even rows with very short text use memory.
    estimated_bytes = F.sum(F.zeroifnull(F.octet_length("text")) + 100)
    num_pools = max(
        1, math.ceil((documents.agg(estimated_bytes).first()[0] or 0) / pool_bytes)
    )

    def pack_pool(pool):
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        doc_ids = pool["doc_id"].to_pylist()
        pool_id = pool["group"][0].as_py()
        encoded = worker_encoder(tokenizer_bc.value).encode(
            pool["text"].combine_chunks()
        )
        tokens = [np.append(ids, ID_TYPE.type(eos_id)) for ids in encoded]
        sequences = []
        for assignments in assign_pieces(list(map(len, tokens)), capacity, model_width):
            ids, pieces, n_tokens = np.full(capacity, pad_id, ID_TYPE), [], 0
            for doc_idx, start, length in assignments:
                ids[n_tokens : n_tokens + length] = tokens[doc_idx][
                    start : start + length
                ]
                pieces.append(
                    (doc_ids[doc_idx], start, length, len(tokens[doc_idx]), n_tokens)
                )
                n_tokens += length
            sequences.append(
                {
                    "sequence_id": len(sequences) * num_pools + pool_id,
                    "n_tokens": n_tokens,
                    "cost": sum(
                        attention_cost(length, model_width)
                        for *_, length in assignments
                    ),
                    "ids": ids[
                        : n_tokens if n_tokens.bit_count() == 1 else capacity
                    ].tobytes(),
                    "pieces": pieces,
                }
            )
        return pa.Table.from_pylist(sequences, schema)

    pooled_df = documents.select(
        F.col("doc_id").cast("long"),
        sanitised_text(),
        F.pmod(
            F.xxhash64(documents["doc_id"], documents["text"]), F.lit(num_pools)
        ).alias("group"),
    )
    return map_groups(pooled_df, pack_pool, SEQUENCES_SCHEMA, num_pools)


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its ``sequence_id`` and slice of ``ids``."""
    byte_offset, byte_length = (
        F.col(name).cast("int") * ID_TYPE.itemsize for name in ("offset", "length")
    )
    pieces_df = sequences.select("sequence_id", "ids", F.inline("pieces"))
    return pieces_df.withColumn("ids", F.substr("ids", byte_offset + 1, byte_length))
