"""Tests for manifest construction against reference Merkle trees and for tamper detection."""

from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from packlens.llm.manifest import (
    DEFAULT_LEAF_FIELDS,
    audit_documents,
    build_manifest,
    extend_manifest,
    proof_digest,
)
from packlens.llm.witnesses import IncrementalMerkleTree
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
)


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row):
    values = (row[name] for name in DEFAULT_LEAF_FIELDS)
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def build_reference_merkle_tree(nodes, arity):
    """Return the root and each leaf's witness: the left and right siblings at every level."""
    positions, witnesses = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for pos, witness in zip(positions, witnesses):
            group_start = pos - pos % arity
            witness.append(
                (
                    "".join(nodes[group_start:pos]),
                    "".join(nodes[pos + 1 : group_start + arity]),
                )
            )
        nodes = [
            digest(nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [pos // arity for pos in positions]
    return nodes[0], witnesses


def build_reference_manifest(rows, arity=8):
    """Return the expected ``(doc_id, lang, leaf, subroot, root, witness)`` for each row."""
    entries_by_lang = defaultdict(list)
    for row in rows:
        entry = row["doc_id"] is not None, row["doc_id"], compute_leaf_hash(row)
        entries_by_lang[row["lang"]].append(entry)
    langs = sorted(
        entries_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    subtrees = [
        build_reference_merkle_tree(
            [leaf for *_, leaf in sorted(entries_by_lang[lang])], arity
        )
        for lang in langs
    ]
    root, subroot_witnesses = build_reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (doc_id, lang, leaf, subroot, root, witness + subroot_witness)
        for lang, (subroot, witnesses), subroot_witness in zip(
            langs, subtrees, subroot_witnesses
        )
        for (_, doc_id, leaf), witness in zip(sorted(entries_by_lang[lang]), witnesses)
    ]


def assert_manifest_matches_reference(manifest_df, docs_df, arity=8):
    actual = [
        (*row[:5], list(map(tuple, row.witness))) for row in manifest_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        build_reference_manifest(docs_df.collect(), arity), key=repr
    )


@settings(deadline=None, max_examples=200)
@given(st.integers(1, 130), st.integers(2, 8))
def test_incremental_tree_matches_reference(n_leaves, arity):
    nodes = [digest(str(i)) for i in range(n_leaves)]
    tree = IncrementalMerkleTree(arity, nodes)
    root = tree.seal()
    witnesses = [
        [tuple(step.values()) for step in witness] for witness in tree.witnesses
    ]
    assert (root, witnesses) == build_reference_merkle_tree(nodes, arity)


def test_manifest_matches_reference_across_block_boundaries_and_tiers(sliced_spark):
    sizes = {
        None: 5,
        "": 1,
        "de": 4,
        "en": 17,
        "Z": 16,
        "é": 2,
        "\U0001f600": 3,
        "￮": 70,
    }
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    ids = [(37 * n) % 127 - 60 for n in range(len(langs))]
    docs_df = documents(
        sliced_spark, [generate_random_text(n, 3) for n in ids], ids, langs
    )
    assert_manifest_matches_reference(
        build_manifest(docs_df.repartition(5), arity=2, block_height=2),
        docs_df,
        arity=2,
    )


def test_edge_case_and_duplicate_rows_each_get_a_leaf(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_random_text(1, 200_000),
        "same",
        "same",
        "other",
        "no id",
        "no id either",
    ]
    docs_df = documents(
        spark, texts, [*range(11), 3, 3, 3, None, None], ["en", None] * 8
    )
    conflicting_df = with_conflicting_columns(docs_df).selectExpr(
        "*", "1 AS tree", "2 AS digest", "3 AS leaf"
    )
    assert_manifest_matches_reference(build_manifest(conflicting_df), docs_df)


def test_single_leaf_is_root_and_empty_input_has_no_root(spark):
    docs_df = documents(spark, ["only"])
    manifest_df = build_manifest(docs_df).withColumn(
        "proof", proof_digest(F.col("witness"))
    )
    leaf = compute_leaf_hash(docs_df.first())
    assert manifest_df.collect() == [(0, None, leaf, leaf, leaf, [], digest([]))]
    empty_df = documents(spark, [])
    assert audit_documents(empty_df, build_manifest(empty_df)).isEmpty()


def test_audit_distinguishes_changed_missing_and_unlisted_rows(spark, tmp_path):
    ids = [*range(30), 7, None]
    texts = [generate_random_text(n, 5) for n in range(32)]
    build_manifest(documents(spark, texts, ids)).write.parquet(f"{tmp_path}/manifest")
    manifest_df = spark.read.parquet(f"{tmp_path}/manifest")
    # Simulate tampering: edit three texts, delete one row and insert another.
    texts[2], texts[7], texts[31] = "", texts[7] + " ", texts[31].upper()
    tampered_df = with_conflicting_columns(
        documents(spark, [*texts[1:], "new"], [*ids[1:], 99])
    )
    rows = audit_documents(tampered_df, manifest_df).collect()
    failures = {
        (row.doc_id, row.status, row.folded_root is None)
        for row in rows
        if not row.verified
    }
    changed = {(doc_id, "changed", False) for doc_id in (2, 7, None)}
    assert failures == changed | {(0, "missing", True), (99, "unlisted", True)}
    assert [row.status for row in rows if row.verified] == ["intact"] * 28


def test_forged_leaf_fails_proof_verification(spark):
    docs_df = documents(spark, ["a", "b"])
    forged_df = documents(spark, ["a", "forged"])
    leaves = [compute_leaf_hash(df.collect()[1]) for df in (docs_df, forged_df)]
    audit_df = audit_documents(
        forged_df, build_manifest(docs_df).replace(*leaves, subset="leaf")
    )
    assert sorted(audit_df.select("doc_id", "verified").collect()) == [
        (0, True),
        (1, False),
    ]


def test_extended_manifest_matches_full_rebuild(spark):
    existing_df = documents(
        spark, EDGE_CASE_TEXTS, range(0, 20, 2), ["en"] * 9 + [None]
    )
    new_df = documents(
        spark, [None, "among", "new", ""], [0, 5, 99, None], ["en", "en", "de", None]
    )
    extended_df = extend_manifest(
        build_manifest(existing_df), with_conflicting_columns(new_df)
    )
    assert_manifest_matches_reference(extended_df, existing_df.union(new_df))


def test_extend_manifest_rejects_forged_leaf(spark):
    docs_df = documents(spark, ["a", "b"])
    empty_df = documents(spark, [])
    manifest_df = build_manifest(docs_df)
    assert_manifest_matches_reference(extend_manifest(manifest_df, empty_df), docs_df)
    forged_df = manifest_df.replace(
        compute_leaf_hash(docs_df.first()), digest("forged"), subset="leaf"
    )
    with pytest.raises(Exception, match="document 0 is damaged"):
        extend_manifest(forged_df, empty_df)


def test_rejects_arity_below_two(spark):
    with pytest.raises(ValueError, match="arity"):
        build_manifest(documents(spark, ["a"]), arity=1)
