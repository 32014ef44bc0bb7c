"""Merkle trees with inclusion proofs that are built incrementally as nodes are appended.

A tree is built level by level until one node remains: each group of ``arity`` consecutive nodes
(the last group may be smaller, even a single node) is replaced by the SHA-256 of its concatenated
hex digests. A node's ``witness`` is its inclusion proof. It has one step per level, holding the
sibling digests ``before`` and ``after`` the node.

Each task processes one aligned block of nodes at a time. The block roots are then processed the
same way in the next tier, and their witnesses are appended to those of their descendants. No task
holds more than one block of a tree, regardless of the tree's size.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.llm.tasks import arrow_schema, map_batches
from packlens.operators.ranking import with_row_number
from packlens.session import materialize

WITNESS_SCHEMA = "array<struct<before: string, after: string>>"

WitnessStep = dict[str, str]


@dataclass(frozen=True)
class _Subtree:
    """A completed subtree and the witness step shared by all of its leaf ``nodes``."""

    digest: str
    nodes: range
    step: WitnessStep


class IncrementalMerkleTree:
    """An append-only Merkle tree that hashes each sibling group once, when it is full.

    The incomplete sibling group of each level is buffered. Adding a subtree to a group gives its
    leaves a witness step with the preceding siblings, and appends its digest to their steps.
    """

    def __init__(self, arity: int, digests: Iterable[str] = ()):
        self.witnesses: list[list[WitnessStep]] = []
        self._arity = arity
        self._runs: list[list[_Subtree]] = []
        for digest in digests:
            self.append(digest)

    def append(self, digest: str) -> None:
        """Append a leaf node."""
        self.witnesses.append([])
        self._join(0, digest, range(len(self.witnesses) - 1, len(self.witnesses)))

    def seal(self, min_height: int = 0) -> str:
        """Hash the incomplete sibling groups, finalise all witnesses and return the root.

        All blocks of a multi-block tree must reach the same ``min_height``, even with one node.
        """
        level = 0
        while (
            level < max(min_height, len(self._runs) - 1) or len(self._runs[level]) > 1
        ):
            if self._runs[level]:
                self._close(level)
            level += 1
        for witness in self.witnesses:
            witness.pop()
        return self._runs[level][0].digest

    def _join(self, level: int, digest: str, nodes: range) -> None:
        if level == len(self._runs):
            self._runs.append([])
        siblings = self._runs[level]
        step = {"before": "".join(sibling.digest for sibling in siblings), "after": ""}
        for sibling in siblings:
            sibling.step["after"] += digest
        for node in nodes:
            self.witnesses[node].append(step)
        siblings.append(_Subtree(digest, nodes, step))
        if len(siblings) == self._arity:
            self._close(level)

    def _close(self, level: int) -> None:
        siblings, self._runs[level] = self._runs[level], []
        digest = sha256(
            "".join(subtree.digest for subtree in siblings).encode()
        ).hexdigest()
        self._join(
            level + 1, digest, range(siblings[0].nodes.start, siblings[-1].nodes.stop)
        )


def compute_root_from_witness(digest: Column, witness: Column) -> Column:
    """Recompute the Merkle root from a node's ``digest`` and its ``witness``."""
    return F.aggregate(
        witness,
        digest,
        lambda acc, step: F.sha2(F.concat(step.before, acc, step.after), 256),
    )


def build_merkle_forest(nodes: DataFrame, arity: int, block_height: int) -> DataFrame:
    """Build one Merkle tree per ``tree``, plus a top-level tree of their roots in ``tree`` order.

    ``nodes`` has the columns ``tree``, ``group_size``, ``position`` (1 to ``group_size``),
    ``digest`` and an arbitrary ``entry`` payload. Returns each node's ``entry``, ``digest``,
    ``subroot`` (its own tree's root), the global ``root``, and the ``witness`` for the path from
    the node through the subroot to the root.
    """
    if arity < 2 or block_height < 1:
        raise ValueError("a block needs an arity of 2 and a height of 1 at the least")
    return _Tiers(arity, block_height).witnessed(nodes)


@dataclass(frozen=True)
class _Tiers:
    """Builds Merkle trees in tiers of ``height`` levels."""

    arity: int
    height: int

    @property
    def capacity(self) -> int:
        return self.arity**self.height

    def witnessed(self, nodes: DataFrame) -> DataFrame:
        block_id = F.expr(f"(position - 1) DIV {self.capacity}").alias("block")
        members = F.sort_array(F.collect_list(F.struct("position", "digest", "entry")))
        blocks = materialize(
            nodes.groupBy(F.struct("tree", block_id).alias("place"), "group_size").agg(
                members.alias("members")
            )
        )
        max_group_size, num_blocks = blocks.agg(
            F.max("group_size"), F.count("*")
        ).first()
        roots = self._roots(blocks)
        if (max_group_size or 0) > self.capacity:
            size_expr = f"(group_size - 1) DIV {self.capacity} + 1 AS group_size"
            next_tier = (
                "entry.tree",
                "entry.block + 1 AS position",
                size_expr,
                "digest",
                "entry",
            )
            root_witnesses = self.witnessed(roots.selectExpr(*next_tier))
        elif num_blocks > 1:
            next_tier = with_row_number(roots.drop("group_size"), [], ["entry"])
            root_witnesses = self.witnessed(next_tier.withColumn("tree", F.lit(0)))
            root_witnesses = root_witnesses.withColumn("subroot", F.col("digest"))
        else:
            root_exprs = (
                f"CAST(array() AS {WITNESS_SCHEMA}) AS witness",
                "digest AS subroot",
                "digest AS root",
            )
            root_witnesses = roots.selectExpr("entry", *root_exprs)
        root_witnesses = root_witnesses.selectExpr(
            "entry AS place", "witness", "subroot", "root"
        )
        return self._members(blocks.join(root_witnesses, "place"))

    def _sealed(
        self, members: pa.StructArray, group_size: int
    ) -> tuple[IncrementalMerkleTree, str]:
        tree = IncrementalMerkleTree(self.arity, members.field("digest").to_pylist())
        return tree, tree.seal(self.height if group_size > self.capacity else 0)

    def _roots(self, blocks: DataFrame) -> DataFrame:
        """Return each block's key as ``entry`` and its root hash as ``digest``."""

        def compute_roots(batches):
            for batch in batches:
                rows = zip(batch["members"], batch["group_size"].to_pylist())
                roots = pa.array(
                    [self._sealed(members.values, size)[1] for members, size in rows]
                )
                yield pa.record_batch(
                    [batch["place"], batch["group_size"], roots], column_names
                )

        schema = blocks.selectExpr(
            "place AS entry", "group_size", "'' AS digest"
        ).schema
        column_names = schema.names
        return map_batches(blocks, compute_roots, schema)

    def _members(self, blocks: DataFrame) -> DataFrame:
        """Explode blocks into nodes, appending the block root's witness to each node's witness."""
        entry_type = (
            blocks.schema["members"]
            .dataType.elementType["entry"]
            .dataType.simpleString()
        )
        schema_ddl = f"entry {entry_type}, digest string, subroot string, root string, witness {WITNESS_SCHEMA}"
        schema = arrow_schema(schema_ddl)

        def explode_members(batches):
            for batch in batches:
                for members, block in zip(
                    batch["members"], batch.drop_columns("members").to_pylist()
                ):
                    tree, _ = self._sealed(members.values, block["group_size"])
                    node_columns = [
                        members.values.field(name) for name in ("entry", "digest")
                    ]
                    root_columns = [
                        pa.repeat(block[name], len(members))
                        for name in ("subroot", "root")
                    ]
                    witnesses = [
                        witness + block["witness"] for witness in tree.witnesses
                    ]
                    yield pa.record_batch(
                        [*node_columns, *root_columns, witnesses], schema
                    )

        return map_batches(blocks, explode_members, schema_ddl)
