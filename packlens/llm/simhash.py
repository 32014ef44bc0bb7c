"""Near-duplicate detection with SimHash fingerprints, exact for a given Hamming distance.

If the 64 bits are split into ``radius + k`` bands, two fingerprints within the radius match in at
least ``k`` of them. One hash table is built per combination of ``k`` bands, and only fingerprints
in the same bucket of a table are compared, using the bit-sliced search in ``bit_planes``.
"""

import math
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from packlens.llm.bit_planes import find_pairs_within_radius
from packlens.llm.components import connected_components, union_sets
from packlens.llm.tasks import map_groups, get_shuffle_partitions
from packlens.llm.texts import Words, expand_ranges, map_texts
from packlens.operators.joins import broadcast_if_small, join_skewed
from packlens.session import materialize

HASH_SEED = 42
ROWS_PER_GROUP = 100_000
# Broadcasting this many ids, with no other columns, takes about 64 MB.
MAX_BROADCAST_IDS = 2_000_000

# Bands are added while the expected bucket size for random fingerprints exceeds this.
CHANCE_BUCKET_SIZE = 1024
MAX_MATCHING_BANDS = 3

BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` for each row.

    Texts are split on ASCII whitespace and A-Z is lowercased. Each shingle of ``shingle_words``
    words is joined by spaces and hashed with XXH64; a bit is 1 if it is set in over half of the
    hashes. A shorter text is one shingle. A null text, or one without words, has fingerprint 0.
    """
    return map_texts(
        documents, lambda texts: [_simhash(texts, shingle_words)], "fingerprint long"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 3,
    tile_size: int = 8192,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate group (``component_id``).

    Groups are the connected components formed by linking fingerprints within Hamming distance
    ``radius``. A group's id is its smallest ``doc_id``. Texts without words have equal fingerprints
    and so share a group, as do duplicate rows. Rows with a null id are grouped like any others;
    ``component_id`` is null only if every id in the group is null. Texts are never truncated,
    other columns are ignored, and empty input returns no rows.

    Fingerprints are deduplicated before comparison. A bucket with more than ``tile_size`` distinct
    fingerprints is split into tiles across tasks, which does not change the result.
    """
    fingerprints = materialize(compute_fingerprints(documents, shingle_words))
    unique_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        _find_spanning_edges(unique_fingerprints, radius, tile_size)
    )
    members = unique_fingerprints.join(
        components.toDF("fingerprint", "leader"), "fingerprint"
    )
    component_ids = members.groupBy("leader").agg(F.min("first_id").alias("first_id"))
    labelled_nodes = join_skewed(components, component_ids, ["leader"]).select(
        "node", "first_id"
    )
    min_doc_id = F.min("first_id").alias("component_id")
    groups = (
        unique_fingerprints.union(labelled_nodes).groupBy("fingerprint").agg(min_doc_id)
    )
    return join_skewed(fingerprints, groups, ["fingerprint"])


def deduplicate_by_group(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the document with the smallest id in each group, with all of its columns.

    Rows with a null id are dropped. If a kept id has several rows, one whose text sorts last is kept.
    ``groups`` must have a row for every row of ``documents``. Texts are shuffled only if they share
    an id, or if more than ``MAX_BROADCAST_IDS`` ids are dropped or duplicated.
    """
    is_first = F.bool_or(F.col("doc_id") == F.col("component_id")).alias("is_first")
    id_stats = (
        groups.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(is_first, F.count("*").alias("n"))
    )
    ids_to_dedupe = materialize(id_stats.filter("NOT is_first OR n > 1"))
    valid_docs = documents.select("doc_id", F.struct("*").alias("row")).dropna(
        subset="doc_id"
    )
    excluded_ids = broadcast_if_small(ids_to_dedupe.select("doc_id"), MAX_BROADCAST_IDS)
    unique_docs = valid_docs.join(excluded_ids, "doc_id", "left_anti").select("row.*")
    duplicate_ids = ids_to_dedupe.filter("is_first").select("doc_id")
    if duplicate_ids.isEmpty():
        return unique_docs
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("row.text"))
    )
    duplicates = valid_docs.join(
        broadcast_if_small(duplicate_ids, MAX_BROADCAST_IDS), "doc_id", "left_semi"
    )
    return unique_docs.union(
        duplicates.withColumn("copy", row_number).filter("copy = 1").select("row.*")
    )


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words(texts)
    all_words = pa.LargeListArray.from_arrays([0, len(words)], words.strings)
    joined = pc.binary_join(all_words, pa.scalar(" ", pa.large_string()))[0].as_buffer()
    offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(words.strings).to_numpy() + 1)]
    )
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices, first_words = expand_ranges(words.bounds[:-1], shingle_counts)
    ends = (
        offsets[np.minimum(first_words + shingle_words, words.bounds[text_indices + 1])]
        - 1
    )
    lowercased = joined.to_pybytes().lower()
    shingles = (
        lowercased[start:end]
        for start, end in zip(offsets[first_words].data, ends.data)
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(text_indices)
    )
    bit_counts = [
        np.bincount(256 * text_indices + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
    ).view("<i8")


def _build_table_masks(radius: int, count: int) -> list[int]:
    """Return one signed 64-bit mask per hash table, selecting the bits that form its bucket key."""
    for n_matching in range(1, MAX_MATCHING_BANDS + 1):
        bounds = [
            64 * band // (radius + n_matching)
            for band in range(radius + n_matching + 1)
        ]
        if count >> bounds[n_matching] <= CHANCE_BUCKET_SIZE:
            break
    band_masks = [(1 << end) - (1 << start) for start, end in pairwise(bounds)]
    masks = [sum(subset) for subset in combinations(band_masks, n_matching)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_spanning_edges(
    unique_fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return sparse edges (``one``, ``other``) with the connectivity of all pairs within ``radius``."""
    count = unique_fingerprints.count()
    masks = _build_table_masks(radius, count)
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    entries = unique_fingerprints.select(
        "fingerprint", F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    slice_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_size).alias("slices")
    )
    skewed_buckets = broadcast_if_small(materialize(slice_counts.filter("slices > 1")))

    # Create one tile per pair of slices in a bucket, including each slice paired with itself.
    n_slices = F.coalesce("slices", F.lit(1))
    row_slice = F.col("own")
    other_slice = F.col("other")
    tiled = (
        entries.join(skewed_buckets, "bucket", "left")
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), n_slices))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_slices - 1)))
        .select(
            F.xxhash64(
                "bucket",
                F.least(row_slice, other_slice),
                F.greatest(row_slice, other_slice),
            ).alias("tile"),
            F.signum(row_slice - other_slice).cast("byte").alias("side"),
            "fingerprint",
        )
    )
    n_slice_copies = skewed_buckets.agg(F.sum(F.col("slices") ** 2)).first()[0] or 0
    min_groups = math.ceil(
        (count * len(masks) + n_slice_copies * tile_size) / ROWS_PER_GROUP
    )
    n_groups = max(min_groups, get_shuffle_partitions(tiled))
    grouped_tiles = tiled.withColumn("group", F.pmod("tile", F.lit(n_groups)))
    edge_schema = "one long, other long"
    return map_groups(
        grouped_tiles,
        lambda tiles: _find_tile_edges(tiles, radius),
        edge_schema,
        n_groups,
    )


def _find_tile_edges(tiles: pa.Table, radius: int) -> pa.Table:
    """Find spanning edges by comparing side 0 of each tile with itself, and side -1 with side 1."""
    tiles = tiles.sort_by([("tile", "ascending"), ("side", "ascending")])
    fingerprints = tiles["fingerprint"].to_numpy()
    sides = tiles["side"].to_numpy()
    keys = 3 * np.unique(tiles["tile"].to_numpy(), return_inverse=True)[1] + sides
    probe_keys = np.where(sides < 0, keys + 2, keys)
    starts = np.where(
        sides < 0, keys.searchsorted(probe_keys), np.arange(len(keys)) + 1
    )
    ends = np.where(sides > 0, 0, keys.searchsorted(probe_keys, "right"))

    nodes, indices = np.unique(fingerprints, return_inverse=True)
    parents = np.arange(len(nodes))
    for left, right in find_pairs_within_radius(
        fingerprints.view(np.uint64), starts, ends, radius
    ):
        union_sets(parents, indices[left], indices[right])
    non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
    return pa.table({"one": nodes[parents[non_roots]], "other": nodes[non_roots]})
