"""Hard negative mining for contrastive training: other-label rows scoring just below a positive.

Vectors are quantised to integers, so scores and ties are reproducible across machines. All rows are
indexed once by their angles to a few reference vectors. Anchors are then broadcast in batches to
avoid shuffling the index; only each task's top-k rows per anchor are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.llm.angles import (
    HIGHEST,
    LOWEST,
    Points,
    ScoreWindows,
    WindowTopKSearch,
    compute_reference_angles,
    fit_reference_vectors,
)
from packlens.llm.tasks import arrow_schema, map_batches
from packlens.operators.ranking import top_n_per_group, with_row_number
from packlens.session import materialize, resolve_output_dir, create_local_dataframe

TRIPLETS_SCHEMA = """
    anchor_id long, positive_id long, rank int, negative_id long,
    positive_score long, negative_score long
"""
INDEX_SCHEMA = """
    vec_id long, label long, is_anchor boolean, vector array<int>,
    norm double, angles array<float>, nearest int
"""

# Larger norms could overflow a 64-bit inner product.
MAX_NORM = 2**31 - 1
ROWS_PER_TASK = 250_000
COMPONENTS_PER_PASS = 4 << 20


@dataclass(frozen=True)
class AngularIndex:
    """Quantised ``rows``, sorted by nearest reference vector and then by the angle to it."""

    rows: DataFrame
    width: int
    cell_rows: int

    def search(
        self, windows: ScoreWindows, count: int, **extra_columns: np.ndarray
    ) -> DataFrame:
        """Return the top ``count`` rows per ``window``: ``vec_id``, ``score`` and 1-based ``rank``.

        Each array in ``extra_columns`` holds one integer per window and becomes an output column.
        """
        windows_bc = self.rows.sparkSession.sparkContext.broadcast(
            (windows, extra_columns)
        )
        column_names = ["window", "vec_id", "score", *extra_columns]
        cell_rows = self.cell_rows

        def search_partition(batches):
            windows, extra_columns = windows_bc.value
            search = WindowTopKSearch(windows, count)
            for batch in batches:
                for cell in split_into_cells(batch, cell_rows):
                    search.visit(cell)
            hits = search.found()
            yield pa.record_batch(
                [*hits, *(column[hits[0]] for column in extra_columns.values())],
                column_names,
            )

        candidates_df = map_batches(
            self.rows,
            search_partition,
            ", ".join(f"{name} long" for name in column_names),
        )
        return top_n_per_group(
            candidates_df, ["window"], [F.desc("score"), "vec_id"], count, "rank"
        )


def build_angular_index(
    embeddings: DataFrame,
    is_anchor: Column,
    *,
    scale: float = 256,
    references: int = 32,
    sample_rows: int = 4096,
    cell_rows: int = 256,
) -> AngularIndex:
    """Index ``vec_id``, the integer ``label`` and ``embedding``, quantised by scaling and flooring.

    ``is_anchor`` selects the rows to mine negatives for. A row is dropped if its id, label or
    vector is null, if a component is null or non-finite, or if its quantised norm exceeds
    ``MAX_NORM``. Shorter vectors, including empty ones, are zero-padded. Other columns are
    ignored.

    The ``references`` are fitted on at most ``sample_rows`` rows, and each cell of ``cell_rows``
    rows shares its pruning bounds. These three settings affect how many rows are scored, but
    never the results.
    """
    non_null_df = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        F.col("embedding").cast("array<double>"),
    ).dropna()
    row_count, max_dim = non_null_df.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    dim = max_dim or 1
    schema = arrow_schema(INDEX_SCHEMA)
    sample = (
        non_null_df.orderBy(F.xxhash64("vec_id"))
        .limit(sample_rows)
        .toArrow()["embedding"]
    )
    reference_vectors = fit_reference_vectors(
        _quantise(sample.combine_chunks(), dim, scale)[1], references
    )

    def build_index_batches(batches):
        for batch in batches:
            valid_mask, vectors = _quantise(batch["embedding"], dim, scale)
            angles = compute_reference_angles(reference_vectors, vectors)
            index_columns = (
                _to_list_array(vectors),
                np.linalg.norm(vectors, axis=1),
                _to_list_array(angles),
            )
            passthrough_columns = batch.filter(valid_mask).columns[:-1]
            yield pa.record_batch(
                [*passthrough_columns, *index_columns, angles.argmin(axis=1)], schema
            )

    # Include the id so that duplicate vectors are spread across partitions, avoiding skew.
    sort_keys = "nearest", F.array_min("angles"), "vec_id"
    parallelism = embeddings.sparkSession.sparkContext.defaultParallelism
    num_partitions = 1 + max(
        row_count // ROWS_PER_TASK, min(parallelism - 1, row_count // cell_rows)
    )
    index_df = map_batches(
        non_null_df, build_index_batches, INDEX_SCHEMA
    ).repartitionByRange(num_partitions, *sort_keys)
    return AngularIndex(
        materialize(index_df.sortWithinPartitions(*sort_keys)), dim, cell_rows
    )


def mine_hard_negatives(
    index: AngularIndex,
    *,
    positives: int = 5,
    negatives: int = 5,
    min_percent: int = 80,
    max_percent: int = 100,
    anchors_per_pass: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run an exact search for the hardest ``negatives`` per anchor and each of its ``positives``.

    Rows are ranked by score (inner product with the anchor) descending, then by id ascending.
    Positives are the top rows with the anchor's label and a different id. Negatives are the top
    rows with a different label that score between ``min_percent`` and ``max_percent`` of the
    positive's score, so a positive scoring below zero has none. Returns one row per triplet with
    the three ids, both scores and the negative's 1-based ``rank``. Duplicate rows count separately,
    including as anchors, and an index without anchors returns no rows.

    Each pass over the index broadcasts ``anchors_per_pass`` anchors (by default, 16 MB of vector
    components) and writes its triplets to ``output_dir``.
    """
    spark = index.rows.sparkSession
    output_path = resolve_output_dir(spark, output_dir, "hard_negatives")
    batch_size = anchors_per_pass or max(1, COMPONENTS_PER_PASS // max(index.width, 64))
    anchors_df = materialize(
        with_row_number(index.rows.filter("is_anchor"), [], ["vec_id"])
    )
    batch_starts = range(0, anchors_df.count(), batch_size)
    for pass_id, start in enumerate(batch_starts):
        anchor_batch = anchors_df.filter(
            F.col("position").between(start + 1, start + batch_size)
        ).toArrow()
        queries = batch_to_points(pa.concat_batches(anchor_batch.to_batches()))
        query_indices = np.arange(len(anchor_batch))
        full_range = np.full(len(anchor_batch), LOWEST), np.full(
            len(anchor_batch), HIGHEST
        )
        pairs = index.search(
            ScoreWindows(queries, query_indices, *full_range, True), positives
        ).toArrow()

        query_indices, ids, scores = (
            pairs[name].to_numpy() for name in ("window", "vec_id", "score")
        )
        score_bounds = -_scale_by_percent(-scores, min_percent), _scale_by_percent(
            scores, max_percent
        )
        pair_columns = {
            "anchor_id": queries.ids[query_indices],
            "positive_id": ids,
            "positive_score": scores,
        }
        triplets_df = index.search(
            ScoreWindows(queries, query_indices, *score_bounds, False),
            negatives,
            **pair_columns,
        )
        triplets_df = triplets_df.withColumnsRenamed(
            {"vec_id": "negative_id", "score": "negative_score"}
        )
        triplets_df.drop("window").write.parquet(f"{output_path}/pass={pass_id}")
    if not batch_starts:
        return create_local_dataframe(spark, [], TRIPLETS_SCHEMA)
    return spark.read.schema(TRIPLETS_SCHEMA).parquet(output_path).drop("pass")


def batch_to_points(batch: pa.RecordBatch) -> Points:
    """Convert a batch of index rows to NumPy-backed ``Points``."""
    ids, labels, norms = (
        batch[name].to_numpy() for name in ("vec_id", "label", "norm")
    )
    vectors, angles = (
        batch[name].flatten().to_numpy().reshape(len(batch), -1)
        for name in ("vector", "angles")
    )
    return Points(ids, labels, vectors, norms, angles)


def split_into_cells(batch: pa.RecordBatch, cell_rows: int) -> Iterator[Points]:
    """Split a batch into cells of up to ``cell_rows`` rows sharing a nearest reference vector."""
    points = batch_to_points(batch)
    boundaries = np.flatnonzero(
        np.diff(batch["nearest"].to_numpy(), prepend=-1, append=-1)
    )
    for group_start, group_end in pairwise(boundaries.tolist()):
        for start in range(group_start, group_end, cell_rows):
            yield points[start : min(start + cell_rows, group_end)]


def _quantise(
    embeddings: pa.ListArray, dim: int, scale: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask and the valid vectors as a quantised integer matrix."""
    matrix = np.zeros((len(embeddings), dim))
    is_present = np.arange(dim) < embeddings.value_lengths().to_numpy()[:, None]
    matrix[is_present] = embeddings.flatten().to_numpy(zero_copy_only=False)
    with np.errstate(over="ignore"):
        matrix = np.floor(matrix * scale)
        # Null components were converted to NaN, so they fail this check like any non-finite value.
        valid_mask = np.linalg.norm(matrix, axis=1) <= MAX_NORM
    return valid_mask, matrix[valid_mask].astype(np.int32)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _scale_by_percent(scores: np.ndarray, percent: int) -> np.ndarray:
    """Scale and floor scores using arbitrary-precision integers, then clip to the score range."""
    return np.clip(scores.astype(object) * percent // 100, -HIGHEST, HIGHEST).astype(
        np.int64
    )
