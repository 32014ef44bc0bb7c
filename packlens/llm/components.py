"""Connected components of arbitrarily large graphs, using iterative graph contraction."""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.llm.tasks import map_groups
from packlens.llm.texts import splitmix64
from packlens.session import materialize


def union_sets(parents: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union each ``src``/``dst`` pair in place; every index then points to its set's minimum."""
    while len(src):
        src, dst = parents[src], parents[dst]
        src, dst = src[src != dst], dst[src != dst]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents[:] = grandparents


def connected_components(edges: DataFrame, edges_per_task: int = 250_000) -> DataFrame:
    """Map each ``node`` in ``edges`` (``one``, ``other``) to its component root (``leader``).

    Each iteration hash-partitions the edges and finds the components within each partition. Each
    node is then relabelled with its lowest-ranked root, using a new pseudorandom ranking each time,
    and the edges are updated. The graph thus shrinks by a steady factor regardless of its shape,
    and no task processes more than about ``edges_per_task`` edges, however large a component is.
    """
    edges = materialize(edges.select("one", "other"))
    root_mappings = []
    for iteration in count():
        n_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        roots = materialize(_find_component_roots(edges, n_partitions, iteration))
        root_mappings.append(roots)
        if n_partitions == 1:
            break
        for endpoint in ("one", "other"):
            joined = edges.join(roots.withColumnRenamed("node", endpoint), endpoint)
            edges = joined.withColumn(endpoint, F.col("leader")).drop("leader")
        endpoints = F.least("one", "other").alias("one"), F.greatest(
            "one", "other"
        ).alias("other")
        edges = materialize(edges.filter("one != other").select(*endpoints).distinct())

    result = root_mappings.pop()
    for roots in reversed(root_mappings):
        resolved = roots.join(result.toDF("leader", "last"), "leader", "left")
        result = materialize(
            resolved.select("node", F.coalesce("last", "leader").alias("leader"))
        )
    return result


def _find_component_roots(
    edges: DataFrame, n_partitions: int, iteration: int
) -> DataFrame:
    def find_roots(partition):
        endpoints = np.concatenate(
            [partition["one"].to_numpy(), partition["other"].to_numpy()]
        )
        hashes = splitmix64(splitmix64(endpoints) + iteration).view(np.int64)
        ranks, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        parents = np.arange(len(ranks))
        union_sets(parents, *np.split(inverse, 2))
        return pa.table(
            {"node": nodes, "leader": nodes[parents], "rank": ranks[parents]}
        )

    partitioned = edges.withColumn(
        "group", F.pmod(F.xxhash64("one", "other"), F.lit(n_partitions))
    )
    candidates = map_groups(
        partitioned, find_roots, "node long, leader long, rank long", n_partitions
    )
    return candidates.groupBy("node").agg(F.min_by("leader", "rank").alias("leader"))
