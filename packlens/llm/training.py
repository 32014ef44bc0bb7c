"""Training utilities for learned operators: bounded sampling, distributed sums and optimisers."""

from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.llm.tasks import map_batches
from packlens.llm.texts import select_texts_with_id, iter_text_blocks
from packlens.operators.joins import broadcast_if_small
from packlens.session import materialize

CELLS_PER_CHUNK = 1024


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, limit: int, *, balanced: bool = False
) -> DataFrame:
    """Sample at most ``limit`` labelled documents: ``doc_id``, ``label``, ``place`` and ``text``.

    ``labels`` holds ``doc_id`` and ``label``; rows with a null in either are dropped. Sampling
    uses a hash of the id, so it is independent of partitioning, and the rows with the smallest
    ``place`` form a valid subsample. A ``balanced`` sample draws equally from each label until
    that label is exhausted. If an id has several texts, the lexicographic maximum is used.
    """
    valid = labels.select("doc_id", "label").dropna()
    if balanced:
        valid = valid.join(
            broadcast_if_small(materialize(valid.groupBy("label").count())), "label"
        )
    else:
        valid = valid.withColumn("count", F.lit(valid.count()))
    uniform_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
    sampled = (
        valid.select("doc_id", "label", (uniform_hash * F.col("count")).alias("place"))
        .filter(F.col("place") < limit)
        .orderBy("place", "doc_id", "label")
        .limit(limit)
    )
    texts = select_texts_with_id(documents).join(F.broadcast(sampled), "doc_id")
    return materialize(
        texts.groupBy("doc_id", "label", "place").agg(F.max("text").alias("text"))
    )


def sum_over_texts(
    df: DataFrame,
    add_block: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: Sequence[int],
) -> np.ndarray:
    """Sum a matrix of fixed ``shape`` over ``df``; ``add_block`` accumulates one block in place.

    Per-partition sums are split into chunks and reduced by chunk across the cluster, so the
    driver collects only one matrix regardless of the number of partitions.
    """
    ddl = "strip long, cells binary"

    def to_batch(chunks: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        records = [
            {"strip": pos, "cells": cells.tobytes()}
            for pos, cells in chunks
            if cells.any()
        ]
        schema = pa.schema({"strip": pa.int64(), "cells": pa.binary()})
        return pa.RecordBatch.from_pylist(records, schema)

    def sum_partition(batches):
        total = np.zeros(shape)
        for block in iter_text_blocks(batches):
            add_block(total, block)
        starts = range(0, total.size, CELLS_PER_CHUNK)
        yield to_batch(
            (pos, total.ravel()[pos : pos + CELLS_PER_CHUNK]) for pos in starts
        )

    def sum_chunks(batches):
        chunk_sums = defaultdict(float)
        for batch in batches:
            for row in batch.to_pylist():
                chunk_sums[row["strip"]] += np.frombuffer(row["cells"])
        yield to_batch(chunk_sums.items())

    partial_sums = map_batches(df, sum_partition, ddl).repartition("strip")
    matrix = np.zeros(shape)
    for pos, cells in map_batches(partial_sums, sum_chunks, ddl).collect():
        matrix.ravel()[pos : pos + CELLS_PER_CHUNK] = np.frombuffer(cells)
    return matrix


def optimise_adam(
    parameters: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``parameters`` in place with Adam, decaying the learning ``rate`` linearly to 0."""
    first_moments = [np.zeros_like(param) for param in parameters]
    second_moments = [np.zeros_like(param) for param in parameters]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            parameters, grad_fn(), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    steps: int = 80,
) -> np.ndarray:
    """Minimise a convex function with L-BFGS; ``objective`` returns its value and gradient."""
    x, (loss, grad), history = x0, objective(x0), deque(maxlen=15)
    scale = 1 / (1 + np.sqrt(_dot(grad, grad)))
    for _ in range(steps):
        direction, alphas = -grad, []
        for x_delta, grad_delta, curvature in reversed(history):
            alphas.append(_dot(x_delta, direction) / curvature)
            direction -= alphas[-1] * grad_delta
        direction *= scale
        for (x_delta, grad_delta, curvature), alpha in zip(history, reversed(alphas)):
            direction += (alpha - _dot(grad_delta, direction) / curvature) * x_delta
        while (expected_decrease := -_dot(grad, direction)) > 1e-5 * (1 + abs(loss)):
            new_loss, new_grad = objective(x + direction)
            if new_loss <= loss - 1e-4 * expected_decrease:
                break
            direction /= 2
        else:
            return x
        grad_delta = new_grad - grad
        history.append((direction, grad_delta, _dot(direction, grad_delta)))
        scale = _dot(direction, grad_delta) / _dot(grad_delta, grad_delta)
        x, loss, grad = x + direction, new_loss, new_grad
    return x


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a single-threaded dot product, avoiding thread wake-up costs on a busy machine."""
    return np.einsum("i,i", a, b)
