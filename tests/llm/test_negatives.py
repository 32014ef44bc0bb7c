"""Tests that hard negative mining matches brute force and that angular bounds prune most pairs."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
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
from packlens.llm.negatives import (
    build_angular_index,
    split_into_cells,
    mine_hard_negatives,
    batch_to_points,
)
from packlens.session import create_local_dataframe
from tests.llm.support import read_sample_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_triples(rows, anchor_stride):
    """Compute triples by brute force, using arbitrary-precision integers.

    Anchors are the rows whose ID is a multiple of ``anchor_stride``.
    """
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and abs(x) < 1e9 for x in vector)
    ]
    triples = []
    for anchor_id, anchor_vector, anchor_label in (
        row for row in valid_rows if row[0] % anchor_stride == 0
    ):
        scored = [
            (sum(a * b for a, b in zip(anchor_vector, vector)), i, label)
            for i, vector, label in valid_rows
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        positives = [
            (score, i)
            for score, i, label in scored
            if label == anchor_label and i != anchor_id
        ]
        negatives = [(score, i) for score, i, label in scored if label != anchor_label]
        for pos_score, pos_id in positives[:5]:
            hard_negatives = [
                (score, i)
                for score, i in negatives
                if 80 * pos_score <= 100 * score <= 100 * pos_score
            ]
            triples += [
                (anchor_id, pos_id, rank, i, pos_score, s)
                for rank, (s, i) in enumerate(hard_negatives[:5], 1)
            ]
    return sorted(triples)


def build_index(spark, rows, anchor_stride, **options):
    conflicting_columns = [
        f"'other' AS {name}" for name in ("vector", "is_anchor", "position", "score")
    ]
    embeddings_df = create_local_dataframe(spark, rows, EMBEDDINGS_SCHEMA).selectExpr(
        "*", *conflicting_columns
    )
    return build_angular_index(
        embeddings_df, F.col("vec_id") % anchor_stride == 0, **options
    )


def generate_clustered_embeddings(count, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(20, 24))
    vectors = centroids[rng.integers(20, size=count)] + rng.normal(0, 0.15, (count, 24))
    return list(
        zip(range(count), vectors.tolist(), rng.integers(4, size=count).tolist())
    )


def make_points(vectors, references):
    ids = np.arange(len(vectors))
    norms = np.linalg.norm(vectors, axis=1)
    return Points(
        ids, ids, vectors, norms, compute_reference_angles(references, vectors)
    )


@settings(deadline=None, max_examples=500)
@given(
    arrays(np.int32, (7, 3), elements=st.integers(-2, 2)),
    arrays(np.int32, (7, 1), elements=st.sampled_from([1, 3, 10**4, 5 * 10**8 + 1])),
    st.integers(1, 4),
)
def test_bounds_hold_for_parallel_opposite_zero_and_huge_vectors(
    directions, scales, cell_rows
):
    vectors = directions * scales + (scales > 3) * directions[::-1]
    points = make_points(vectors, fit_reference_vectors(vectors, 3))
    exact_scores = vectors.astype(object) @ vectors[:cell_rows].T.astype(object)
    lower, upper = points.score_bounds(points[:cell_rows])
    assert (points.scores(points[:cell_rows]) == exact_scores).all()
    assert (lower[:, None] <= exact_scores).all() and (
        exact_scores <= upper[:, None]
    ).all()


def test_sample_triples_match_brute_force(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_sample_rows(sample_dir, "embeddings")]
    expected = reference_triples(rows, 10)
    assert len(expected) > 1000
    assert (
        sorted(mine_hard_negatives(build_index(spark, rows, 10)).collect()) == expected
    )


@pytest.mark.parametrize(
    "references, cell_rows, per_pass", [(32, 16, None), (1, 1, 13)]
)
def test_triples_are_independent_of_tuning_parameters(
    sliced_spark, references, cell_rows, per_pass
):
    rows = generate_clustered_embeddings(1200)
    # Give a third of the rows the same vector to exercise tie-breaking.
    rows = [
        (i, rows[0][1] if i % 3 == 0 else vector, label) for i, vector, label in rows
    ]
    index = build_index(
        sliced_spark, rows, 50, references=references, cell_rows=cell_rows
    )
    triples_df = mine_hard_negatives(index, anchors_per_pass=per_pass)
    assert sorted(triples_df.collect()) == reference_triples(rows, 50)


def test_search_prunes_most_pairs_of_clustered_vectors(spark):
    index = build_index(spark, generate_clustered_embeddings(6000), 50)
    batch = pa.concat_batches(index.rows.toArrow().to_batches())
    queries = batch_to_points(batch.filter(batch["is_anchor"]))
    upper_bounds = (queries.norms**2).astype(np.int64)
    narrow = ScoreWindows(
        queries,
        np.arange(len(upper_bounds)),
        upper_bounds * 4 // 5,
        upper_bounds,
        False,
    )
    wide = ScoreWindows(
        queries,
        narrow.owners,
        upper_bounds * 0 + LOWEST,
        upper_bounds * 0 + HIGHEST,
        True,
    )
    for windows, max_fraction in (narrow, 0.12), (wide, 0.5):
        search = WindowTopKSearch(windows, 5)
        for cell in split_into_cells(batch, index.cell_rows):
            search.visit(cell)
        assert 0 < search.pairs_scored < max_fraction * len(upper_bounds) * len(batch)


def test_skips_invalid_rows_and_scores_edge_cases(spark):
    rng = np.random.default_rng(3)
    rows = [(n, (rng.integers(-2, 3, 3) / 256).tolist(), n % 3) for n in range(-20, 60)]
    invalid_vectors = [None, [None, 1.0], [math.nan], [-math.inf], [1e300]]
    rows += [(100 + 2 * n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (None, [1.0], 0),
        (120, [1.0], None),
        (122, [], 1),
        (124, [0.01], 2),
        *rows[:6],
    ]
    rows += [
        (130, [0.01] * 5, 7),
        *((140 + n, [4e6 - n, 4e6, -0.001], n % 2) for n in range(6)),
    ]
    expected = reference_triples(rows, 2)
    assert {0, 2**60} <= {min(triple[4], 2**60) for triple in expected}
    assert (
        sorted(mine_hard_negatives(build_index(spark, rows, 2)).collect()) == expected
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 1), (1, [1.0], 2), (2, None, 1)]])
def test_returns_no_triples_without_rows_or_positives(spark, rows):
    triples_df = mine_hard_negatives(build_index(spark, rows, 2))
    assert triples_df.isEmpty() and triples_df.dtypes[2] == ("rank", "int")
