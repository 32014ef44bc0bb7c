"""Tests for SimHash grouping, bit-sliced search and connected components against brute force."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from packlens.llm import simhash
from packlens.llm.bit_planes import find_pairs_within_radius
from packlens.llm.components import connected_components
from packlens.llm.queries import near_duplicate_report
from packlens.llm.simhash import deduplicate_by_group, find_near_duplicate_groups
from packlens.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_random_text,
    read_sample_rows,
    with_conflicting_columns,
)


def fingerprint(text, shingle_words=3):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    shingles = [b" ".join(words[start : start + shingle_words]) for start in starts]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_ids(fingerprints, radius=3):
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    ids = np.arange(len(values))
    while not np.array_equal(
        ids, ids := np.where(adjacency, ids, len(ids)).min(axis=1)
    ):
        pass
    return ids.tolist()


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_bit_sliced_search_finds_exactly_the_pairs_within_hamming_radius(radius):
    rng = np.random.default_rng(radius)
    flip_masks = (
        np.packbits(rng.random((500, 64)) < 0.04, axis=1).view(np.uint64).ravel()
    )
    values = (
        rng.integers(0, 2**64, 3, np.uint64)[rng.integers(3, size=500)] ^ flip_masks
    )
    starts, ends = rng.integers(0, 501, (2, 500))
    actual = [
        pair
        for batch in find_pairs_within_radius(values, starts, ends, radius)
        for pair in zip(*batch)
    ]
    pairs_in_radius = zip(
        *np.nonzero(np.bitwise_count(values[:, None] ^ values) <= radius)
    )
    assert actual and sorted(actual) == [
        (i, j) for i, j in pairs_in_radius if starts[i] <= j < ends[i]
    ]


def test_connected_components_handles_path_and_star_graphs_with_small_partitions(spark):
    edges = (
        [(n, n + 1) for n in range(400)]
        + [(-1, -n) for n in range(2, 400)]
        + [(900, 901)] * 2
    )
    rows = connected_components(
        create_local_dataframe(spark, edges, "one long, other long"), 40
    ).collect()
    roots = {root for _, root in rows}
    components = sorted(
        sorted(node for node, node_root in rows if node_root == root) for root in roots
    )
    assert components == [list(range(-399, 0)), list(range(401)), [900, 901]]


def test_report_matches_brute_force(spark, sample_dir):
    expected = [fingerprint(row["text"]) for row in read_sample_rows(sample_dir)]
    rows = sorted(near_duplicate_report(spark, sample_dir).collect())
    assert [row.fingerprint for row in rows] == [f"{value:016x}" for value in expected]
    assert [row.component_id for row in rows] == reference_component_ids(expected)


@pytest.mark.parametrize(
    "shingle_words, radius, chance_size", [(3, 3, 1024), (2, 4, -1)]
)
def test_groups_match_reference_with_skewed_buckets_and_edge_case_texts(
    spark, monkeypatch, shingle_words, radius, chance_size
):
    monkeypatch.setattr(simhash, "CHANCE_BUCKET_SIZE", chance_size)
    rng = random.Random(8)
    words = generate_random_text(1, 150).split()
    texts = [
        " ".join(w if rng.random() > 0.01 else str(n) for w in words)
        for n in range(500)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_random_text(2, 200_000),
        generate_random_text(2, 200_000).upper(),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    groups_df = find_near_duplicate_groups(
        docs_df, shingle_words=shingle_words, radius=radius, tile_size=25
    )
    rows = sorted(groups_df.collect())
    expected = [fingerprint(t, shingle_words) for t in texts]
    assert [row.fingerprint % 2**64 for row in rows] == expected
    assert [row.component_id for row in rows] == reference_component_ids(
        expected, radius
    )
    assert 10 < len({row.component_id for row in rows}) < len(set(expected)) - 50


def test_deduplication_keeps_one_row_per_group(spark):
    texts = ["a b", "A  B", "c", "c", "d", "a b", None, ""]
    ids = [7, 3, 5, 5, None, None, 9, 8]
    docs_df = with_conflicting_columns(documents(spark, texts, ids))
    groups_df = find_near_duplicate_groups(docs_df)
    assert [
        row.component_id
        for row in groups_df.orderBy("doc_id", "component_id").collect()
    ] == [
        *(None, 3),
        *(3, 5, 5, 3, 8, 8),
    ]
    deduplicated_df = deduplicate_by_group(docs_df, groups_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (3, "A  B"),
        (5, "c"),
        (8, ""),
    ]


def test_deduplication_does_not_shuffle_text(sliced_spark):
    docs_df = documents(
        sliced_spark, [generate_random_text(n % 7, 9) for n in range(10)]
    )
    deduplicated_df = deduplicate_by_group(docs_df, find_near_duplicate_groups(docs_df))
    assert (
        "Exchange hashpartitioning" not in get_executed_plan(deduplicated_df)
        and deduplicated_df.count() == 7
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
