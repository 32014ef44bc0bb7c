"""Merkle manifests: one root hash per dataset and an inclusion proof (witness) for each row.

Publishing the root commits to the dataset. Anyone with a row and its witness can then prove that
the row was included, and a later copy of the table can be audited row by row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.llm.witnesses import compute_root_from_witness, build_merkle_forest
from packlens.operators.joins import broadcast_if_small
from packlens.operators.ranking import with_row_number
from packlens.session import materialize

DEFAULT_LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: Sequence[str] = DEFAULT_LEAF_FIELDS) -> Column:
    """Return the SHA-256 of a row's concatenated fields.

    Each field is encoded as ``<UTF-8 byte length>:<text>``, or as ``-`` if it is null.
    """
    values = [F.col(name).cast("string") for name in fields]
    length_prefixed = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return F.sha2(
        F.concat(*(F.coalesce(value, F.lit("-")) for value in length_prefixed)), 256
    )


def build_manifest(
    documents: DataFrame,
    *,
    fields: Sequence[str] = DEFAULT_LEAF_FIELDS,
    subset_by: str = "lang",
    arity: int = 8,
    block_height: int = 4,
) -> DataFrame:
    """Return ``doc_id``, ``subset``, ``leaf``, ``subroot``, ``root`` and ``witness`` for each row.

    The leaves for each ``subset_by`` value, sorted by ``doc_id``, form a subtree rooted at
    ``subroot``. The subroots, sorted by that value, form the top-level tree. Both sorts are
    ascending with nulls first. Rows with the same id are ordered by leaf hash, and duplicate rows
    each get a leaf. Null and empty fields hash differently, and texts are never truncated. Only
    ``fields`` are hashed, regardless of other column names. An empty input gives an empty manifest.

    Each task processes ``arity ** block_height`` leaves at a time; batching does not affect the result.
    """
    return _build_manifest_from_leaves(
        _build_leaves(documents, fields, subset_by), arity, block_height
    )


def extend_manifest(
    manifest: DataFrame,
    new_documents: DataFrame,
    *,
    fields: Sequence[str] = DEFAULT_LEAF_FIELDS,
    subset_by: str = "lang",
    arity: int = 8,
    block_height: int = 4,
) -> DataFrame:
    """Add ``new_documents`` to a manifest, equivalent to ``build_manifest`` on the combined rows.

    Stored leaves are reused, so the original documents are not needed. ``fields`` and ``subset_by``
    must match those used to build the manifest. New rows may have any id and subset, and a row
    already in the manifest gets an additional leaf. Either input may be empty. Fails if a stored
    leaf does not verify against its root, because the new root would commit to the corrupt entry.
    """
    is_valid = compute_root_from_witness(F.col("leaf"), F.col("witness")) == F.col(
        "root"
    )
    corruption_error = F.raise_error(
        F.format_string("the entry of document %s is damaged", "doc_id")
    )
    existing_leaves = manifest.select(
        "subset", "doc_id", F.when(is_valid, F.col("leaf")).otherwise(corruption_error)
    )
    return _build_manifest_from_leaves(
        _build_leaves(new_documents, fields, subset_by).union(existing_leaves),
        arity,
        block_height,
    )


def proof_digest(witness: Column) -> Column:
    """Return the SHA-256 of a witness's sibling hashes, ordered by level and then left to right."""
    siblings = F.transform(witness, lambda step: F.concat(step.before, step.after))
    return F.sha2(F.array_join(siblings, ""), 256)


def audit_documents(
    documents: DataFrame,
    manifest: DataFrame,
    fields: Sequence[str] = DEFAULT_LEAF_FIELDS,
) -> DataFrame:
    """Check a table against a stored manifest, adding ``status``, ``folded_root`` and ``verified``.

    Each entry's root is recomputed from its witness and the row's current leaf hash, and the entry
    is verified if this matches the stored root. The status is "intact" if the table has a row with
    the entry's leaf hash. Otherwise it is "changed" if a row absent from the manifest has the same
    id (the smallest leaf hash is used if there are several), or "missing", with a null
    ``folded_root``, if there is no such row. Id comparison is null-safe.

    Each id with rows not accounted for above adds one "unlisted" row. Extra duplicates of a row in
    the manifest are not reported.
    """
    current_leaves = materialize(
        documents.select("doc_id", leaf_digest(fields).alias("leaf"))
    )
    manifest_leaves = manifest.selectExpr(
        "doc_id", "leaf", "true AS is_listed", "false AS is_present"
    )
    differences = materialize(
        manifest_leaves.union(current_leaves.selectExpr("*", "false", "true"))
        .groupBy(F.struct("doc_id").alias("id"), "leaf")
        .agg(
            F.bool_or("is_listed").alias("is_listed"),
            F.bool_or("is_present").alias("is_present"),
        )
        .filter("is_listed <> is_present")
    )
    missing_leaves = differences.filter("is_listed").select("id", "leaf")
    unexpected_leaves = (
        differences.filter("is_present").groupBy("id").agg(F.min("leaf").alias("found"))
    )
    status = F.when(F.isnull("found"), "missing").otherwise("changed").alias("status")
    mismatches = materialize(
        missing_leaves.join(unexpected_leaves, "id", "left").select(
            "leaf", "found", status
        )
    )

    leaf_to_verify = F.when(F.isnull("status"), F.col("leaf")).otherwise(F.col("found"))
    audited = manifest.join(broadcast_if_small(mismatches), "leaf", "left").select(
        *manifest.columns,
        F.coalesce("status", F.lit("intact")).alias("status"),
        compute_root_from_witness(leaf_to_verify, F.col("witness")).alias(
            "folded_root"
        ),
    )
    unlisted = unexpected_leaves.join(missing_leaves, "id", "left_anti").selectExpr(
        "id.*", "'unlisted' AS status"
    )
    is_verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    return audited.unionByName(unlisted, allowMissingColumns=True).withColumn(
        "verified", is_verified
    )


def _build_leaves(
    documents: DataFrame, fields: Sequence[str], subset_by: str
) -> DataFrame:
    leaf = leaf_digest(fields).alias("digest")
    return documents.select(F.col(subset_by).alias("tree"), "doc_id", leaf)


def _build_manifest_from_leaves(
    leaves: DataFrame, arity: int, block_height: int
) -> DataFrame:
    entry = F.struct("doc_id", F.col("tree").alias("subset"))
    numbered_leaves = with_row_number(
        materialize(leaves), ["tree"], ["doc_id", "digest"]
    )
    forest = build_merkle_forest(
        numbered_leaves.withColumn("entry", entry), arity, block_height
    )
    return forest.selectExpr("entry.*", "digest AS leaf", "subroot", "root", "witness")
