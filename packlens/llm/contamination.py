"""Benchmark decontamination: detect exact and near-duplicate test items in training texts.

Uses seed-and-extend matching, where seeds are word patterns that are rare among the items. Only
passages around an item's candidate seed hits are aligned with it, at word level and ignoring case.
The index is broadcast in shards of bounded size, so the texts are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.llm.alignment import MATCH, Alignment, align
from packlens.llm.benchmark_index import (
    MIN_ITEM_WORDS,
    BenchmarkIndex,
    MatchThreshold,
    index_benchmark,
)
from packlens.llm.seeds import ITEM_GAP, TEXT_GAP, SeedTable, pad_sequences, split_words
from packlens.llm.tasks import arrow_schema, map_batches
from packlens.llm.texts import select_texts_with_id, iter_text_blocks, sanitised_text
from packlens.operators.joins import join_skewed
from packlens.session import materialize, create_local_dataframe

MATCHES_SCHEMA = """
    doc_id long, item_id long, score long, similarity double, start long, end long,
    item_first long, item_last long
"""


def find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame | BenchmarkIndex
) -> DataFrame:
    """Find the benchmark items (``item_id``, ``text``) that appear in each document.

    Returns ``doc_id``, ``item_id``, the best alignment's ``score``, its ``similarity`` (the score
    divided by the item's maximum possible score), its ``start`` and ``end`` code point offsets in
    the document, and its first and last word positions in the item. Ties go to the earliest match.
    A passage shared by many items is reported under its representative item (``holder_id``);
    ``summarise_item_leakage`` lists the others.

    Documents are searched independently, so a leak is detected however many of them contain it.
    Texts are never truncated, and null or empty texts match nothing. Documents with a null id are
    dropped, and rows with duplicate ids are each searched. Other columns are ignored. The result
    is empty if either input is empty. The texts are scanned once per shard.
    """
    index = (
        benchmark
        if isinstance(benchmark, BenchmarkIndex)
        else index_benchmark(benchmark)
    )
    texts = select_texts_with_id(documents)
    shard_matches = [_search_shard(texts, index, shard_id) for shard_id in index.shards]
    return reduce(
        DataFrame.union,
        shard_matches
        or [create_local_dataframe(documents.sparkSession, [], MATCHES_SCHEMA)],
    )


def flag_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each row's ``contaminated`` flag, number of matched items and best match.

    The best match has the highest similarity, with ties broken by the smallest ``item_id``.
    Uncontaminated rows have similarity 0 and a null item id and offsets.
    """
    match = F.struct("item_id", "similarity", "start", "end")
    sort_key = F.struct(-F.col("similarity"), "item_id", "start", "end")
    per_document = matches.groupBy("doc_id").agg(
        F.size(F.collect_set(F.struct("item_id"))).alias("n_items"),
        F.min_by(match, sort_key).alias("best"),
    )
    return (
        documents.select("doc_id")
        .join(per_document, "doc_id", "left")
        .select(
            "doc_id",
            F.isnotnull("best").alias("contaminated"),
            F.zeroifnull("n_items").cast("long").alias("n_items"),
            F.zeroifnull("best.similarity").alias("similarity"),
            "best.item_id",
            "best.start",
            "best.end",
        )
    )


def summarise_item_leakage(
    benchmark: DataFrame, index: BenchmarkIndex, matches: DataFrame
) -> DataFrame:
    """Return a ``searchable`` flag and leakage counts for each benchmark row.

    ``n_documents`` counts direct matches of the item. If it shares a passage indexed under another
    item, ``holder_id`` identifies that item and ``n_passage_documents`` counts that item's matches
    that overlap the passage. If there are several such items, the one with the highest count is used.
    """
    join_key = F.struct(F.col("item_id").alias("id")).alias("key")
    span_counts = materialize(
        matches.groupBy(join_key, "item_first", "item_last").count()
    )
    direct_counts = span_counts.groupBy("key").agg(F.sum("count").alias("n_documents"))
    overlap = F.least("last", "item_last") - F.greatest("first", "item_first") + 1
    overlapping_count = F.when(overlap >= index.threshold.least, F.col("count"))
    indirect_counts = (
        index.members.withColumn("key", F.struct(F.col("holder_id").alias("id")))
        .join(span_counts, "key", "left")
        .groupBy("item", "holder_id")
        .agg(F.zeroifnull(F.sum(overlapping_count)).alias("count"))
        .groupBy("item")
        .agg(F.max(F.struct("count", "holder_id")).alias("most"))
    )
    item_stats = (
        index.items.select("item", "n_words", join_key)
        .join(direct_counts, "key", "left")
        .join(indirect_counts, "item", "left")
    )
    hashed_items = benchmark.select(
        F.col("item_id").cast("long"), F.xxhash64(sanitised_text()).alias("item")
    )
    return join_skewed(hashed_items, item_stats, ["item"]).select(
        "item_id",
        "n_words",
        (F.col("n_words") >= MIN_ITEM_WORDS).alias("searchable"),
        F.zeroifnull("n_documents").alias("n_documents"),
        "most.holder_id",
        F.zeroifnull("most.count").alias("n_passage_documents"),
    )


def _search_shard(texts: DataFrame, index: BenchmarkIndex, shard_id: int) -> DataFrame:
    entries = index.entries.filter(F.col("shard") == shard_id).toArrow()
    broadcast_shard = texts.sparkSession.sparkContext.broadcast(
        _Shard.of(entries, index.threshold)
    )
    schema = arrow_schema(MATCHES_SCHEMA)

    def search_batches(batches):
        for block in iter_text_blocks(batches):
            records = [
                dict(zip(schema.names, match))
                for match in broadcast_shard.value.matches_in(block)
            ]
            yield pa.RecordBatch.from_pylist(records, schema)

    return map_batches(texts, search_batches, MATCHES_SCHEMA)


@dataclass(frozen=True)
class _Shard:
    """A shard of items and their seeds. ``stock`` is a boilerplate mask aligned with ``table.words``."""

    table: SeedTable
    item_ids: list[int | None]
    sizes: np.ndarray
    per_word: np.ndarray
    stock: np.ndarray
    threshold: MatchThreshold

    @classmethod
    def of(cls, entries: pa.Table, threshold: MatchThreshold) -> "_Shard":
        list_columns = entries.select(["words", "slots", "stock"]).columns
        words, slots, boilerplate = (column.combine_chunks() for column in list_columns)
        sizes = words.value_lengths().to_numpy()
        per_word = entries["per_word"].to_numpy()
        table = SeedTable.of(words, slots, threshold.chain_scores(sizes, per_word))
        is_boilerplate, _ = pad_sequences(
            np.asarray(boilerplate.flatten()), sizes, False
        )
        return cls(
            table,
            entries["item_id"].to_pylist(),
            sizes,
            per_word,
            is_boilerplate,
            threshold,
        )

    def matches_in(self, block: pa.RecordBatch) -> Iterator[tuple]:
        words = split_words(block["text"])
        padded_hashes, starts = pad_sequences(
            words.hashes(ignore_case=True), words.counts, TEXT_GAP
        )
        items, positions = self.table.promising_places(padded_hashes)
        rows = starts.searchsorted(positions, "right") - 1
        group_bounds = np.flatnonzero(
            np.diff(items * len(block) + rows, prepend=-1, append=-1)
        )
        for first, end in pairwise(group_bounds):
            item, row = items[first], rows[first]
            text = padded_hashes[starts[row] : starts[row] + words.counts[row]]
            if best := self._best_around(
                item, text, positions[first:end] - starts[row]
            ):
                word_offset = words.bounds[row]
                ids = (block["doc_id"][row].as_py(), self.item_ids[item])
                span = words.character_span(
                    word_offset + best.first, word_offset + best.last
                )
                similarity = best.score / (MATCH * self.sizes[item])
                yield *ids, best.score, similarity, *span, best.item_first, best.item_last

    def _best_around(
        self, item: int, text: np.ndarray, positions: np.ndarray
    ) -> Alignment | None:
        """Return the best match in windows covering any alignment through the seed positions."""
        radius = (MATCH + 1) * self.sizes[item]
        best = None
        for cluster in np.split(
            positions, np.flatnonzero(np.diff(positions) > 2 * radius) + 1
        ):
            start = max(0, cluster[0] - radius)
            best_score = best.score if best else 0
            if match := self._copy_in(
                item, text[start : cluster[-1] + radius], best_score + 1
            ):
                best = match._replace(
                    first=start + match.first, last=start + match.last
                )
        return best

    def _copy_in(
        self, item: int, passage: np.ndarray, min_score: int
    ) -> Alignment | None:
        """Return the best alignment if it meets both ``min_score`` and the match threshold."""
        item_slice = slice(
            self.table.starts[item], self.table.starts[item] + self.sizes[item]
        )
        words = self.table.words[item_slice]
        is_boilerplate = self.stock[item_slice]
        per_word = self.per_word[item]
        copy_score = self.threshold.copy_score(len(words), per_word)
        excerpt_score = MATCH * self.threshold.excerpt * per_word
        match = align(words, passage, max(min(copy_score, excerpt_score), min_score))
        if not match or match.score >= copy_score or not is_boilerplate.any():
            return match
        masked_words = np.where(is_boilerplate, ITEM_GAP, words)
        if align(
            masked_words,
            passage[match.first : match.last + 1],
            MATCH * self.threshold.own * per_word,
        ):
            return match
        return align(masked_words, passage, max(excerpt_score, min_score))
