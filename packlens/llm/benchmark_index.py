"""Benchmark indexing: select the word n-grams of each item to use as alignment seeds.

A rare n-gram is a seed for every item that contains it. Text shared by many items is of two kinds.
Boilerplate, such as a standard question prefix, does not indicate contamination and gets no seeds.
A longer passage, such as a reading comprehension text with many questions, does. It is indexed
once, under its shortest item (the holder), and the other items are listed as members.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.llm.alignment import MATCH
from packlens.llm.seeds import (
    GAP,
    LONG,
    SEED_SHAPES,
    SHORT,
    item_grams,
    count_word_equivalents,
    split_words,
)
from packlens.llm.tasks import arrow_schema, map_batches
from packlens.llm.texts import map_texts, slices_by_size, sanitised_text
from packlens.operators.joins import broadcast_if_small, join_skewed
from packlens.operators.ranking import with_running_totals
from packlens.session import materialize

# Shorter items would match too many texts by chance.
MIN_ITEM_WORDS = 3
WORDS_PER_STEP = 1 << 17

SEEDED_ITEMS_SCHEMA = """
    item long, item_id long, words array<long>, per_word double, stock array<boolean>,
    slots array<int>, shared array<struct<gram: long, slot: int>>
"""


@dataclass(frozen=True)
class MatchThreshold:
    """The minimum alignment score, in words, for a passage to count as a copy.

    The threshold is a fraction ``share`` of the item's words, with a minimum of ``least`` words;
    shorter items must match in full. An ``excerpt`` of a long item also counts if at least ``own``
    of its words are not boilerplate. In character-level alignment, ``per_word`` characters count as
    one word.
    """

    share: float = 0.5
    least: int = 8
    excerpt: int = 13
    own: int = 4

    def copy_score(self, size: int, per_word: float) -> float:
        """Return the minimum score for a passage to count as a copy, regardless of boilerplate."""
        return MATCH * min(max(self.share * size, self.least * per_word), size)

    def chain_scores(self, sizes: np.ndarray, per_word: np.ndarray) -> np.ndarray:
        """Return the score the few dozen words around a seed need to trigger a full alignment."""
        return MATCH * np.minimum(
            0.75 * min(self.least, self.excerpt, 8) * per_word, sizes
        )


@dataclass(frozen=True)
class RarityThreshold:
    """Maximum ``items`` containing a rare n-gram, and minimum length of a shared passage."""

    items: int = 4
    passage_words: int = 20


@dataclass(frozen=True)
class BenchmarkIndex:
    """A benchmark's seed index, reusable across searches.

    - ``items``: each distinct text as ``item``, with its smallest ``item_id`` and its ``n_words``.
    - ``entries``: the searchable items with their seeds, in numbered ``shards``.
    - ``members``: each ``item`` that shares the words ``first`` to ``last`` of item ``holder_id``.
    """

    items: DataFrame
    entries: DataFrame
    members: DataFrame
    shards: list[int]
    threshold: MatchThreshold


def index_benchmark(
    benchmark: DataFrame,
    *,
    rarity: RarityThreshold = RarityThreshold(),
    threshold: MatchThreshold = MatchThreshold(),
    shard_words: int = 2_000_000,
) -> BenchmarkIndex:
    """Build a seed index from benchmark items (``item_id``, ``text``); other columns are ignored.

    Items are deduplicated by text. Null texts and texts with fewer than ``MIN_ITEM_WORDS`` words
    are not searchable. Every other item keeps at least its rarest n-grams as its own seeds, so
    a verbatim copy is always found.

    A shard exceeds ``shard_words`` by at most one item, and uses about 40 bytes per word.
    """
    distinct = benchmark.groupBy(sanitised_text()).agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    keyed = distinct.withColumn("item", F.xxhash64("text"))
    id_cols = ["item", "item_id"]
    items = materialize(
        map_texts(keyed, _hash_words, "words array<long>, n_words double", id_cols)
    )
    searchable = items.filter(F.col("n_words") >= MIN_ITEM_WORDS)
    with_counts = searchable.join(
        _find_common_patterns(searchable, rarity), "item", "left"
    )
    seeded = materialize(_with_seeds(with_counts, rarity, threshold))

    shared = seeded.select(
        F.size("words").alias("size"), "item_id", "item", F.inline("shared")
    )
    shortest_item = F.min(F.struct("size", "item_id", "item", "slot")).alias("holder")
    holders = shared.groupBy("gram").agg(shortest_item)
    holder_slots = holders.groupBy("holder.item").agg(
        F.collect_list("holder.slot").alias("held")
    )
    padded_sizes = seeded.select("item", (F.size("words") + GAP).alias("room"))
    running_sizes = with_running_totals(padded_sizes, [], ["item"], room=F.col("room"))
    shard_expr = f"(running_room - room) DIV {shard_words} AS shard"
    sharded = materialize(
        seeded.join(holder_slots, "item", "left")
        .join(running_sizes.selectExpr("item", shard_expr), "item")
        .withColumn("slots", F.concat("slots", F.coalesce("held", F.array())))
        .drop("shared", "held")
    )
    shards = sorted(
        shard_id for (shard_id,) in sharded.select("shard").distinct().collect()
    )

    offset = F.expr(f"holder.slot DIV {len(SEED_SHAPES)}")
    members = (
        join_skewed(
            shared.filter(F.col("slot") % len(SEED_SHAPES) == LONG), holders, ["gram"]
        )
        .filter("item <> holder.item")
        .groupBy("item", F.col("holder.item_id").alias("holder_id"))
        .agg(
            F.min(offset).alias("first"),
            (F.max(offset) + SEED_SHAPES[LONG][-1]).alias("last"),
        )
    )
    return BenchmarkIndex(items.drop("words"), sharded, members, shards, threshold)


def _hash_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = split_words(texts)
    hashes = words.hashes(ignore_case=True).view(np.int64)
    return pa.ListArray.from_arrays(words.bounds, hashes), count_word_equivalents(words)


def _iter_item_chunks(batches):
    for batch in batches:
        for rows in slices_by_size(
            batch["words"].value_lengths().to_numpy(), WORDS_PER_STEP
        ):
            chunk = batch[rows]
            yield chunk, [
                hashes.values.to_numpy().view(np.uint64) for hashes in chunk["words"]
            ]


def _find_common_patterns(items: DataFrame, rarity: RarityThreshold) -> DataFrame:
    """Collect the ``slot`` and document frequency of each item's frequent n-grams as ``common``."""

    def explode_grams(batches):
        for chunk, words in _iter_item_chunks(batches):
            slots, grams = zip(*map(item_grams, words))
            item_keys = chunk["item"].to_numpy().repeat(list(map(len, slots)))
            yield pa.record_batch(
                [item_keys, np.concatenate(slots), np.concatenate(grams)], names
            )

    def explode_distinct_grams(batches):
        for _, words in _iter_item_chunks(batches):
            distinct = [np.unique(item_grams(hashes)[1]) for hashes in words]
            yield pa.record_batch({"gram": np.concatenate(distinct)})

    names = ["item", "slot", "gram"]
    counts = (
        map_batches(items, explode_distinct_grams, "gram long").groupBy("gram").count()
    )
    frequent = broadcast_if_small(
        materialize(counts.filter(F.col("count") > rarity.items))
    )
    patterns = map_batches(items, explode_grams, "item long, slot long, gram long")
    common = patterns.join(frequent, "gram")
    return common.groupBy("item").agg(
        F.collect_list(F.array("slot", "count")).alias("common")
    )


def _with_seeds(
    items: DataFrame, rarity: RarityThreshold, threshold: MatchThreshold
) -> DataFrame:
    """Add each item's seed ``slots``, boilerplate mask (``stock``) and ``shared`` n-grams."""
    schema = arrow_schema(SEEDED_ITEMS_SCHEMA)

    def select_seeds(row: dict, words: np.ndarray) -> dict:
        per_word, (slots, grams) = len(words) / row["n_words"], item_grams(words)
        counts = np.ones((len(words), len(SEED_SHAPES)), int)
        np.put(counts, *np.array(row["common"] or [], int).reshape(-1, 2).T)
        is_common = counts > rarity.items
        is_shared = _coverage_mask(is_common[:, LONG], len(SEED_SHAPES[LONG]))
        run_ids = np.cumsum(~is_shared)
        is_long = (
            np.bincount(run_ids, is_shared)[run_ids] >= rarity.passage_words * per_word
        )
        # If common n-grams alone reach the item's copy threshold, they all need a holder.
        common_score = (
            MATCH * _coverage_mask(is_common[:, SHORT], len(SEED_SHAPES[SHORT])).sum()
        )
        needs_holder = is_shared & is_long | (
            common_score >= threshold.copy_score(len(words), per_word)
        )

        grams, first_indices = np.unique(grams, return_index=True)
        slots = slots[first_indices]
        offsets, shapes = np.divmod(slots, len(SEED_SHAPES))
        is_item_seed = counts[offsets, shapes] <= max(
            rarity.items, counts[offsets, shapes].min()
        )
        is_needed = (shapes != LONG) | is_common[offsets, SHORT]
        is_shared_seed = ~is_item_seed & needs_holder[offsets]
        return row | {
            "words": words.view(np.int64),
            "per_word": per_word,
            "stock": is_shared & ~is_long,
            "slots": slots[is_item_seed & is_needed].astype(np.int32),
            "shared": list(
                zip(grams[is_shared_seed].tolist(), slots[is_shared_seed].tolist())
            ),
        }

    def select_batch_seeds(batches):
        for chunk, words in _iter_item_chunks(batches):
            rows = chunk.drop_columns("words").to_pylist()
            yield pa.RecordBatch.from_pylist(
                list(map(select_seeds, rows, words)), schema
            )

    return map_batches(items, select_batch_seeds, SEEDED_ITEMS_SCHEMA)


def _coverage_mask(is_start: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the words covered by a span of ``length`` from any start position."""
    return np.convolve(is_start, np.ones(length))[: len(is_start)] > 0
