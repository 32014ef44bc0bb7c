"""Exact k-nearest-neighbour search without an all-pairs comparison.

1. Subscribers with identical usage are collapsed into one point, so duplicates cannot skew a task.
2. Each circle starts as one cell. Tasks split each oversized cell with its own k-d tree, level by
   level, until all are within the size limit. Every point first searches its own cell.
3. The distance to its farthest local match bounds the search radius. The point is then routed only
   to the other cells within that radius, so no neighbour is missed.
"""

import json
import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.functions.geometry import Cell, as_matrix, find_nearest_neighbours
from packlens.functions.measures import deterministic_uniform
from packlens.operators.joins import broadcast_if_small, join_skewed
from packlens.operators.ranking import top_n_per_group
from packlens.session import materialize

MAX_CELL_SIZE = 4_096
# Maximum number of child cells per split, and the number of points sampled for each child.
SPLITS_PER_LEVEL = 512
POINTS_PER_SPLIT = 64
ROUTED_ROWS_PER_TASK = 100_000

POINT_KEYS = ["circle", "point"]
CELL_KEYS = ["circle", "cell"]
# Child cell IDs have the form "<parent ID>/<child number>".
ROOT_CELL = ""


def nearest_neighbours(
    subscribers: DataFrame, k: int, max_cell_size: int = MAX_CELL_SIZE
) -> DataFrame:
    """Find the ``k`` nearest neighbours in the same circle for distinct subscribers with a ``point``.

    Returns one row per subscriber and ``neighbour_rank``, with the ``neighbour`` and its ``distance``.
    """
    subscribers = materialize(subscribers.select("circle", "msisdn", "point"))
    # Keeping k + 1 subscribers per point gives everyone k neighbours; any more would only be ties.
    distinct_points = materialize(
        top_n_per_group(subscribers, POINT_KEYS, ["msisdn"], k + 1, "seat")
        .groupBy(*POINT_KEYS)
        .agg(F.collect_list("msisdn").alias("residents"))
    )
    indexed, levels = _assign_cells(distinct_points, max_cell_size)
    local_matches = materialize(
        _search_cells(indexed.withColumn("reach", F.lit(math.inf)), indexed, k + 1)
    )
    sq_radius = F.try_element_at("matches", F.lit(k + 1))["sq_distance"]
    queries = local_matches.select(
        *POINT_KEYS,
        F.col("cell").alias("home"),
        F.coalesce(sq_radius, F.lit(math.inf)).alias("reach"),
    ).withColumn("cell", F.lit(ROOT_CELL))
    remote_matches = _search_cells(
        reduce(_route_to_child_cells, levels, queries).filter("cell != home"),
        indexed,
        k + 1,
    )

    nearest = F.slice(F.sort_array(F.flatten(F.collect_list("matches"))), 1, k + 1)
    point_matches = (
        local_matches.unionByName(remote_matches)
        .groupBy(*POINT_KEYS)
        .agg(nearest.alias("matches"))
    )
    non_self_matches = F.filter(
        "matches", lambda match: match["neighbour"] != F.col("msisdn")
    )
    return (
        join_skewed(subscribers, point_matches, POINT_KEYS)
        .select(
            "circle",
            "msisdn",
            F.posexplode(F.slice(non_self_matches, 1, k)).alias("seat", "match"),
        )
        .select(
            "circle",
            "msisdn",
            (F.col("seat") + 1).alias("neighbour_rank"),
            "match.neighbour",
            F.sqrt("match.sq_distance").alias("distance"),
        )
    )


def _assign_cells(
    points: DataFrame, max_cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign each point to a ``cell`` of at most ``max_cell_size``; also return the splits by level."""

    def split_cell(sample: pa.Table) -> pa.Table:
        leaf_size = len(sample) // sample["parts"][0].as_py()
        tree = Cell.partition(as_matrix(sample["point"]), max(leaf_size, 1))
        cell = sample.slice(0, 1).select([*CELL_KEYS, "slices"])
        return cell.append_column("partition", pa.array([json.dumps(tree.to_fields())]))

    indexed = points.withColumn("cell", F.lit(ROOT_CELL))
    levels = []
    count = F.col("count")
    # Target half-full child cells, so that sampling error rarely forces another level of splits.
    num_children = F.least(F.ceil(2 * count / max_cell_size), F.lit(SPLITS_PER_LEVEL))
    while True:
        oversized_cells = materialize(
            indexed.groupBy(*CELL_KEYS).count().filter(count > max_cell_size)
        )
        if oversized_cells.isEmpty():
            return indexed, levels
        splits = (
            indexed.join(broadcast_if_small(oversized_cells), CELL_KEYS)
            .withColumns(
                {"parts": num_children, "slices": F.ceil(count / ROUTED_ROWS_PER_TASK)}
            )
            .filter(
                deterministic_uniform(["point"], len(levels)) * count
                <= F.col("parts") * POINTS_PER_SPLIT
            )
            .select(*CELL_KEYS, "slices", "parts", "point")
            .groupBy(*CELL_KEYS)
            .applyInArrow(
                split_cell,
                "circle string, cell string, slices bigint, partition string",
            )
        )
        levels.append(materialize(splits))
        indexed = materialize(_route_to_child_cells(indexed, levels[-1]))


def _route_to_child_cells(rows: DataFrame, partitions: DataFrame) -> DataFrame:
    """Route each row of a split ``cell`` to its child cell, or to all within ``reach`` if present."""

    def route_block(block: pa.Table, split: pa.Table) -> pa.Table:
        block = block.drop_columns("slice")
        if not len(block) or not len(split):
            return block
        tree = Cell.from_fields(json.loads(split["partition"][0].as_py()))
        if "reach" in block.schema.names:
            indices_by_child = dict(
                tree.within(as_matrix(block["point"]), block["reach"].to_numpy())
            )
        else:
            indices_by_child = dict(tree.homes(as_matrix(block["point"])))
        if not indices_by_child:
            return block.slice(0, 0)
        child_ids = [f"{split['cell'][0]}/{child}" for child in indices_by_child]
        cells = pa.array(
            np.repeat(
                child_ids, [len(indices) for indices in indices_by_child.values()]
            )
        )
        routed = block.take(np.concatenate(list(indices_by_child.values())))
        return routed.set_column(block.schema.get_field_index("cell"), "cell", cells)

    num_salts = F.coalesce("slices", F.lit(1))
    salted = rows.join(
        broadcast_if_small(partitions.drop("partition")), CELL_KEYS, "left"
    ).select(*rows.columns, F.pmod(F.xxhash64("point"), num_salts).alias("slice"))
    replicated_splits = partitions.selectExpr(
        "circle AS circle",
        "cell AS cell",
        "partition",
        "explode(sequence(0, slices - 1)) AS slice",
    )
    cogrouped = salted.groupBy(*CELL_KEYS, "slice").cogroup(
        replicated_splits.groupBy(*CELL_KEYS, "slice")
    )
    return cogrouped.applyInArrow(route_block, rows.schema)


def _search_cells(
    queries: DataFrame, indexed: DataFrame, num_matches: int
) -> DataFrame:
    """Find each query's ``matches`` within its search radius in its ``cell``, nearest first."""

    def search_cell(cell_queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(cell_queries) or not len(candidates):
            return pa.table({})
        sq_radii = cell_queries["reach"].to_numpy()
        query_indices, point_indices, sq_distances = find_nearest_neighbours(
            as_matrix(cell_queries["point"]),
            as_matrix(candidates["point"]),
            num_matches,
            sq_radii,
        )
        offsets = pa.array(
            np.searchsorted(query_indices, np.arange(len(cell_queries) + 1)), pa.int32()
        )
        msisdns = (
            candidates["residents"]
            .combine_chunks()
            .take(point_indices)
            .cast(pa.list_(pa.string()))
        )
        return (
            cell_queries.drop_columns("reach")
            .append_column(
                "sq_distances", pa.ListArray.from_arrays(offsets, sq_distances)
            )
            .append_column("residents", pa.ListArray.from_arrays(offsets, msisdns))
        )

    def to_subscriber_matches(sq_distance: Column, msisdns: Column) -> Column:
        return F.transform(
            msisdns,
            lambda msisdn: F.struct(
                sq_distance.alias("sq_distance"), msisdn.alias("neighbour")
            ),
        )

    # Both sides may share lineage, so re-alias the query columns to avoid ambiguous references.
    results = (
        queries.selectExpr(
            "circle AS circle", "cell AS cell", "point AS point", "reach"
        )
        .groupBy("circle", "cell")
        .cogroup(indexed.groupBy("circle", "cell"))
        .applyInArrow(
            search_cell,
            "circle string, cell string, point array<double>, "
            "sq_distances array<double>, residents array<array<string>>",
        )
    )
    matches = F.sort_array(
        F.flatten(F.zip_with("sq_distances", "residents", to_subscriber_matches))
    )
    return results.select(
        *POINT_KEYS, "cell", F.slice(matches, 1, num_matches).alias("matches")
    )
