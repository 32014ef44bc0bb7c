"""Exact substring deduplication using a distributed merge sort of the corpus's suffixes.

Tasks sort their suffixes into runs, then partition and front-code them for the shuffle. Each group
of runs is merged with a loser tree, whose longest common prefix (LCP) lengths identify the repeats.
See ``suffixes`` for which suffixes are needed, and ``suffix_runs`` for the encoding and the merge.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.llm.suffix_runs import encode_run, merge_runs, sort_run
from packlens.llm.suffixes import (
    ANCHOR_BYTES,
    find_redundant_suffixes,
    resolve_repeated_suffixes,
    mark_repeated_windows,
    redistribute_skewed_suffixes,
    iter_text_chunks,
)
from packlens.llm.tasks import (
    Batches,
    arrow_schema,
    map_batches,
    map_groups,
    get_shuffle_partitions,
)
from packlens.llm.texts import BLOCK_BYTES, splitmix64
from packlens.session import materialize

RUNS_SCHEMA = "group long, run binary"
RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

# Sample one in this many distinct suffixes to detect hot keys. Does not affect the results.
CENSUS_STEP = 251
MAX_HOT_KEYS = 1_000_000


def remove_repeated_passages(
    documents: DataFrame,
    *,
    window: int = 100,
    suffixes_per_merge: int = 160_000,
    max_fan_out: int = 512,
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs earlier in the corpus.

    Occurrences are ordered by document id, then start offset. Texts are compared as UTF-8 bytes,
    windows never cross documents, and all are matched against the original input. Returns
    ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (end exclusive) and the ``kept`` bytes,
    which may begin or end inside a multi-byte character.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Rows with a
    null id are dropped. For duplicate ids, the text with the largest compressed size is used.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.

    ``suffixes_per_merge`` bounds a task's memory, and ``max_fan_out`` bounds the number of
    partitions per run; a larger corpus is merged in several levels. Neither changes the result.
    """
    if not ANCHOR_BYTES < window <= 4096:
        raise ValueError(f"window must be from {ANCHOR_BYTES + 1} to 4096 bytes")
    text = (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )
    valid_docs = documents.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), text
    )
    n_suffixes, hot_keys = _estimate_shuffle_stats(
        valid_docs, window, suffixes_per_merge
    )
    exchange = _Exchange.over(
        max(get_shuffle_partitions(valid_docs), n_suffixes / suffixes_per_merge),
        max_fan_out,
    )
    hot_keys_broadcast = documents.sparkSession.sparkContext.broadcast(hot_keys)

    def sort_and_partition(batches):
        suffix_arrays = (
            chunk.suffixes()
            for chunk in iter_text_chunks(_decompress_batches(batches), window)
        )
        for suffixes in _coalesce_arrays(suffix_arrays, suffixes_per_merge):
            is_hot_key = np.isin(suffixes["route"], hot_keys_broadcast.value)
            rebalanced = chain(
                [suffixes[~is_hot_key]],
                redistribute_skewed_suffixes(*sort_run(suffixes[is_hot_key])),
            )
            for run in _coalesce_arrays(rebalanced, suffixes_per_merge):
                yield exchange.deal(
                    *sort_run(run), origin=int(_position_shuffle_keys(run[:1])[0])
                )

    def merge_and_partition(runs):
        merged = merge_runs(runs["run"].to_pylist(), window)
        return pa.table(exchange.deal(*merged, origin=runs["group"][0].as_py()))

    def merge_and_find_spans(runs):
        return _find_repeated_spans(*merge_runs(runs["run"].to_pylist(), window))

    # Reuse one shuffle of the texts for both suffix sorting and span removal.
    compressed = map_batches(
        valid_docs, _compress_batches, valid_docs.schema
    ).repartition("doc_id")
    largest_text = F.max(F.struct(F.octet_length("text"), "text"))["text"]
    texts = compressed.groupBy("doc_id").agg(largest_text.alias("text"))
    # Sort the input so that a retried task emits identical runs.
    runs = map_batches(
        texts.sortWithinPartitions("doc_id"), sort_and_partition, RUNS_SCHEMA
    )
    for _ in range(exchange.levels - 1):
        runs = map_groups(runs, merge_and_partition, RUNS_SCHEMA, exchange.groups)
    spans = map_groups(
        runs, merge_and_find_spans, "doc_id long, span long", exchange.groups
    )
    spans_by_doc = (
        spans.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.array_agg("span").alias("spans"))
    )
    return _remove_spans(texts.join(spans_by_doc, "doc_id", "left"))


@dataclass(frozen=True)
class _Exchange:
    """Multi-level shuffle that groups suffixes by ``route``, consuming one key digit per level."""

    fan_out: int
    levels: int

    @classmethod
    def over(cls, min_groups: float, max_fan_out: int) -> "_Exchange":
        levels = max(1, math.ceil(math.log(min_groups, max_fan_out)))
        return cls(math.ceil(min_groups ** (1 / levels)), levels)

    @property
    def groups(self) -> int:
        return self.fan_out**self.levels

    def deal(
        self, suffixes: np.ndarray, lcps: np.ndarray, origin: int
    ) -> pa.RecordBatch:
        """Partition sorted suffixes into one encoded run per group downstream of ``origin``.

        A suffix whose windows are all repeats within this run needs no further comparison and is
        marked ``settled``. Its bytes are dropped and it can be sent to any group, which prevents
        copies of a text from causing skew.
        """
        n_groups = self.groups
        window_counts = suffixes["farthest"] - suffixes["nearest"] + 1
        is_resolved = (
            np.count_nonzero(mark_repeated_windows(suffixes, lcps), axis=1)
            == window_counts
        )
        shuffle_keys = (
            np.where(
                is_resolved, _position_shuffle_keys(suffixes, origin), suffixes["route"]
            )
            % n_groups
        )
        suffixes["settled"] = is_resolved
        suffixes["route"], digits = np.divmod(shuffle_keys, self.fan_out)
        order = np.lexsort((~is_resolved, digits))
        order = order[~np.isin(order, find_redundant_suffixes(suffixes))]
        unique_digits, starts = np.unique(digits[order], return_index=True)
        target_groups = [
            (origin * self.fan_out + digit) % n_groups
            for digit in unique_digits.tolist()
        ]
        runs = [
            encode_run(suffixes.take(indices))
            for indices in np.split(order, starts[1:])
        ]
        return pa.record_batch({"group": target_groups, "run": runs})


def _estimate_shuffle_stats(
    documents: DataFrame, window: int, skew_threshold: int
) -> tuple[int, np.ndarray]:
    """Estimate the number of shuffled suffixes and the hot keys that exceed ``skew_threshold``.

    Identical suffixes count once per key, since all but one are resolved when they share a run.
    """

    def sample_suffixes(batches):
        for chunk in iter_text_chunks(batches, window):
            signatures = chunk.signatures()
            is_sampled = signatures % CENSUS_STEP == 0
            pairs = np.column_stack([chunk.routes, signatures])[is_sampled].view(
                np.int64
            )
            yield pa.record_batch([[len(signatures)], [pairs.tolist()]], schema)

    schema_ddl = "suffixes long, counted array<array<long>>"
    schema = arrow_schema(schema_ddl)
    samples = materialize(map_batches(documents, sample_suffixes, schema_ddl))
    n_suffixes = samples.agg(F.zeroifnull(F.sum("suffixes"))).first()[0]
    hot_keys = (
        samples.select(F.explode("counted").alias("pair"))
        .groupBy(F.get("pair", 0).alias("route"))
        .agg((F.count_distinct(F.get("pair", 1)) * CENSUS_STEP).alias("load"))
        .filter(F.col("load") > max(skew_threshold, n_suffixes / MAX_HOT_KEYS))
        .toArrow()
    )
    n_redistributed = hot_keys["load"].to_numpy().sum() * (window - ANCHOR_BYTES)
    return n_suffixes + n_redistributed, hot_keys["route"].to_numpy().astype(np.uint64)


def _compress_batches(batches: Batches) -> Batches:
    return _transcode_batches(batches, zstandard.ZstdCompressor().compress)


def _decompress_batches(batches: Batches) -> Batches:
    return _transcode_batches(batches, zstandard.ZstdDecompressor().decompress)


def _transcode_batches(
    batches: Batches, transcode: Callable[[bytes], bytes]
) -> Batches:
    """Transcode the ``text`` column, splitting batches to bound their size if the text expands."""
    for batch in batches:
        texts, n_bytes = [], 0
        for end, text in enumerate(batch["text"], 1):
            texts.append(transcode(text.as_py()))
            n_bytes += len(texts[-1])
            if n_bytes >= BLOCK_BYTES or end == len(batch):
                yield batch[end - len(texts) : end].set_column(
                    1, "text", pa.array(texts)
                )
                texts, n_bytes = [], 0


def _coalesce_arrays(
    arrays: Iterable[np.ndarray], min_size: int
) -> Iterator[np.ndarray]:
    """Concatenate arrays into batches of at least ``min_size`` records; the last may be smaller."""
    buffer, count = [], 0
    for array in arrays:
        buffer.append(array)
        count += len(array)
        if count >= min_size:
            batch = np.concatenate(buffer)
            buffer = []
            count = 0
            yield batch
    if count:
        yield np.concatenate(buffer)


def _position_shuffle_keys(suffixes: np.ndarray, salt: int = 0) -> np.ndarray:
    """Compute shuffle keys from each suffix's document id and offset, ignoring its content."""
    return splitmix64(
        splitmix64(suffixes["doc_id"]) + suffixes["start"].astype(np.uint64) + salt
    )


def _find_repeated_spans(suffixes: np.ndarray, lcps: np.ndarray) -> pa.Table:
    """Return the byte ranges covered by repeated windows, packed as ``start << 32 | end``."""
    repeats = resolve_repeated_suffixes(suffixes, mark_repeated_windows(suffixes, lcps))
    anchors = repeats["start"].astype(np.int64)
    window = repeats["ahead"].shape[1]
    starts = anchors - repeats["farthest"]
    ends = anchors - repeats["nearest"] + window
    return pa.table({"doc_id": repeats["doc_id"].copy(), "span": starts << 32 | ends})


def _remove_spans(docs_with_spans: DataFrame) -> DataFrame:
    schema = arrow_schema(RESULT_SCHEMA)

    def remove_from_document(
        doc_id: int, text: bytes, spans: np.ndarray | None
    ) -> dict:
        removed_spans, kept_chunks, cursor = [], [], 0
        for span in [] if spans is None else np.sort(spans).tolist():
            start, end = divmod(span, 1 << 32)
            if removed_spans and start <= cursor:
                start = removed_spans.pop()[0]
            else:
                kept_chunks.append(text[cursor:start])
            cursor = max(cursor, end)
            removed_spans.append((start, cursor))
        kept_text = b"".join([*kept_chunks, text[cursor:]])
        return {
            "doc_id": doc_id,
            "n_bytes": len(text),
            "removed": removed_spans,
            "kept": kept_text,
        }

    def remove_from_batches(batches):
        for batch in _decompress_batches(batches):
            columns = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            yield pa.RecordBatch.from_pylist(
                list(map(remove_from_document, *columns)), schema
            )

    return map_batches(
        docs_with_spans.select("doc_id", "text", "spans"),
        remove_from_batches,
        RESULT_SCHEMA,
    )
