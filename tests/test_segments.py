"""Tests for clustering, segment reports and lookalikes against brute-force NumPy references."""

import csv
import json

import numpy as np
import pandas as pd
import pytest

from packlens import plans
from packlens.config import CIRCLES, KPIS, USAGE_MEASURES
from packlens.operators import seeding
from packlens.operators.kmeans import ModelKey, PointSet
from packlens.operators.neighbours import nearest_neighbours
from packlens.operators.scaling import compute_clipping_bounds
from packlens.operators.segment_count import adjusted_rand_index, compare_segment_counts
from packlens.operators.segments import (
    SegmentModel,
    assign_segments,
    fit_kmeans_segments,
)
from packlens.plans.statements import get_sql_path
from packlens.session import create_local_dataframe
from tests.support import (
    pairwise_squared_distances,
    assert_same_rows,
    query_to_pandas,
    read_output_lines,
    load_scaled_usage,
)


def make_points_df(spark, points, circle="MP"):
    rows = [(circle, str(index), list(point)) for index, point in enumerate(points)]
    return create_local_dataframe(
        spark, rows, "circle string, msisdn string, point array<double>"
    )


def assign_nearest_centres(points, centres):
    distances = pairwise_squared_distances(points, centres)
    return (distances <= distances.min(axis=1, keepdims=True) + 1e-9).argmax(axis=1)


def assert_converged(points, centres):
    labels = assign_nearest_centres(points, centres)
    assert set(labels) == set(range(len(centres)))
    for segment, centre in enumerate(centres):
        assert np.linalg.norm(points[labels == segment].mean(axis=0) - centre) < 1e-3


@pytest.fixture(scope="module")
def mp(odd_dir):
    """Return the MP circle's pooled rows, their scaled feature vectors and the scaling function."""
    pooled_pdf, points, scale = load_scaled_usage(odd_dir)
    return (
        pooled_pdf[pooled_pdf.circle == "MP"],
        points[pooled_pdf.circle == "MP"],
        scale,
    )


@pytest.fixture(scope="module")
def fixed_start(mp):
    """Run Lloyd's algorithm from the origin and unit vectors; return final centres and labels."""
    _, points, _ = mp
    centres = np.vstack([np.zeros(7), np.eye(7)])
    labels = None
    while not np.array_equal(labels, labels := assign_nearest_centres(points, centres)):
        for segment in set(labels):
            centres[segment] = points[labels == segment].mean(axis=0)
    return centres, labels


@pytest.fixture(scope="module")
def planted():
    """Generate points in four well-separated Gaussian clusters."""
    rng = np.random.default_rng(5)
    return np.repeat(np.eye(4), 1500, axis=0) + rng.normal(0, 0.05, (6000, 4))


def test_kmeans_computes_cost_and_caps_k_at_distinct_points(spark):
    point_set = PointSet(make_points_df(spark, [(0, 1), (1, 1), (10, 1), (11, 1)] * 2))
    fit_k1, fit_k2, fit_k9 = point_set.fit(
        ModelKey("MP", k) for k in (1, 2, 9)
    ).values()
    assert (fit_k1.costs.sum(), fit_k2.costs.sum()) == pytest.approx((202, 2))
    assert fit_k9.members.tolist() == [2, 2, 2, 2]


def test_single_centre_equals_mean(spark, planted):
    points = planted[:2049] / 100
    (fit,) = PointSet(make_points_df(spark, points)).fit([ModelKey("MP", 1)]).values()
    assert fit.centres[0] == pytest.approx(points.mean(axis=0), abs=1e-14)


def test_fit_is_independent_of_row_order_and_partitioning(spark, sliced_spark, planted):
    model_key = ModelKey("MP", 6)
    first = PointSet(make_points_df(spark, planted)).fit([model_key])[model_key]
    second = PointSet(make_points_df(sliced_spark, planted[::-1])).fit([model_key])[
        model_key
    ]
    assert first.centres == pytest.approx(second.centres)
    assert_converged(planted, first.centres)


def test_separates_clusters_despite_repeated_extreme_outlier(spark, planted):
    usage = np.vstack([np.pad(planted + 1, [(0, 0), (0, 3)]), np.full((3000, 7), 1e7)])
    pooled_df = spark.createDataFrame(
        pd.DataFrame(usage, columns=USAGE_MEASURES).assign(circle="MP")
    )
    model = fit_kmeans_segments(
        pooled_df, compute_clipping_bounds(pooled_df, USAGE_MEASURES), ["MP"], k=5
    )
    sizes = assign_segments(pooled_df, model).groupBy("segment").count().collect()
    assert sorted(sizes) == [(1, 1500), (2, 1500), (3, 1500), (4, 1500), (5, 3000)]


def test_finds_cluster_of_20_among_200_000_points(spark):
    coords_sql = (
        "rand(1) / 50 + IF(id < 20, 0.5, id % 2), rand(2) / 50 + IF(id < 20, 3, 0)"
    )
    points_df = spark.range(200_020).selectExpr(
        "'MP' AS circle", f"array({coords_sql}) AS point"
    )
    point_set = PointSet(points_df)
    (fit,) = point_set.fit([ModelKey("MP", 3)]).values()
    assert point_set.sizes == {"MP": 200_020}
    assert sorted(fit.members) == [20, 100_000, 100_000]


def test_seeding_is_independent_of_candidates_per_pass(spark, planted, monkeypatch):
    points = PointSet(make_points_df(spark, planted)).points
    seeding_run = seeding.SeedingRun("MP", 0)
    batched_centres = seeding.extend_centres(points, {seeding_run: ([], 7)}, seed=3)
    monkeypatch.setattr(seeding, "LEADERS_PER_PASS", 1)
    sequential_centres = seeding.extend_centres(points, {seeding_run: ([], 7)}, seed=3)
    assert (
        batched_centres[seeding_run].tolist()
        == sequential_centres[seeding_run].tolist()
    )


def test_empty_cluster_is_reseeded(spark, planted, monkeypatch):
    initial_centres = np.vstack([np.eye(4)[:3], np.full(4, 9.0)])
    monkeypatch.setattr(
        PointSet, "_best_starts", lambda *_: {ModelKey("MP", 4): initial_centres}
    )
    (fit,) = PointSet(make_points_df(spark, planted)).fit([ModelKey("MP", 4)]).values()
    assert fit.members.tolist() == [1500] * 4


def test_recommends_true_cluster_count(spark, planted):
    curve_df = compare_segment_counts(
        make_points_df(spark, planted), max_k=9, restarts=3, seed=1
    )
    (best,) = curve_df.where("is_recommended").collect()
    assert (best.k, best.stability, best.smallest_share) == pytest.approx((4, 1, 0.25))


def test_adjusted_rand_index_is_invariant_to_label_permutation():
    assert adjusted_rand_index(np.array([[0.0, 5], [7, 0]])) == 1
    assert adjusted_rand_index(np.array([[2.0, 0, 0], [0, 1, 1]])) == pytest.approx(
        4 / 7
    )


def test_each_circle_gets_one_recommendation(spark, odd_dir):
    curve_pdf = plans.segment_count_choice(spark, odd_dir).toPandas()
    assert sorted(curve_pdf[curve_pdf.is_recommended].circle) == list(CIRCLES)
    assert len(curve_pdf) == 30 and curve_pdf.explained_share.between(0, 1).all()


def test_elbow_costs_match_converged_centres(spark, odd_dir, mp):
    _, points, _ = mp
    rows = sorted(plans.segment_elbow(spark, odd_dir).collect())
    assert [(row.k, len(row.centres)) for row in rows] == [(k, k) for k in range(1, 16)]
    for row in rows:
        assert row.point_count == len(points)
        assert row.wss == pytest.approx(
            pairwise_squared_distances(points, row.centres).min(axis=1).sum()
        )
        assert_converged(points, row.centres)


def test_segment_profiles_match_member_statistics(spark, odd_dir, mp, tmp_path):
    pooled_pdf, points, _ = mp
    profiles_pdf = plans.segment_profiles(
        spark, odd_dir, k=5, output_dir=tmp_path / "out"
    ).toPandas()
    centres = profiles_pdf.pivot(index="segment", columns="kpi", values="centre")
    assert centres.drop(columns=USAGE_MEASURES).isna().all(axis=None)
    assert_converged(points, centres[USAGE_MEASURES].to_numpy())
    segments = assign_nearest_centres(points, centres[USAGE_MEASURES]) + 1
    assert len(profiles_pdf) == 5 * len(KPIS)
    for row in profiles_pdf.itertuples():
        values = pooled_pdf[segments == row.segment][row.kpi]
        assert (row.members, row.mean) == pytest.approx((len(values), values.mean()))
        quantiles = [row.min_value, row.q1, row.median, row.q3, row.max_value]
        assert quantiles == pytest.approx(
            values.quantile([0, 0.25, 0.5, 0.75, 1]).tolist()
        )
    for segment in range(1, 6):
        summary = list(
            csv.DictReader(read_output_lines(tmp_path / "out" / f"segment={segment}"))
        )
        assert [line["kpi"] for line in summary[: len(KPIS)]] == KPIS
        combos = summary[len(KPIS) :]
        assert (
            sum(int(line["members"]) for line in combos) == (segments == segment).sum()
        )


def test_assigns_points_to_nearest_saved_centre(spark, odd_dir, tmp_path):
    assignments_df = plans.segment_assignments(spark, odd_dir, output_dir=tmp_path)
    model = SegmentModel.load(spark, f"{tmp_path}/model.json")
    pooled_pdf, points, _ = load_scaled_usage(odd_dir)
    expected = []
    for circle in CIRCLES:
        circle_points = points[pooled_pdf.circle == circle]
        centres = model.centres[circle]
        assert len(centres) == 8
        assert_converged(circle_points, centres)
        keys = pooled_pdf[pooled_pdf.circle == circle].msisdn
        for key, label, point in zip(
            keys, assign_nearest_centres(circle_points, centres).tolist(), circle_points
        ):
            distance = ((point - centres[label]) ** 2).sum()
            expected.append((circle, key, label + 1, centres[label], distance))
    assert_same_rows(assignments_df.drop("rchg_p", "net_arpu").collect(), expected)


def test_repeatable_segment_model_scores_later_months(
    spark, odd_dir, mp, fixed_start, tmp_path
):
    (_, points, scale), (centres, labels) = mp, fixed_start
    expected = []
    for index, centre in enumerate(centres):
        members = points[labels == index]
        expected.append(
            (index + 1, len(members), *centre, ((members - centre) ** 2).sum())
        )
    segments_df = plans.repeatable_segments(spark, odd_dir, output_dir=tmp_path)
    assert_same_rows(segments_df.collect(), expected)

    kpis_pdf = query_to_pandas(
        odd_dir, get_sql_path(plans.monthly_kpi_backfill).read_text()
    )
    kpis_pdf = kpis_pdf.query(
        "circle == 'MP' and event_month in ('2014-11', '2014-12')"
    )
    kpis_pdf = kpis_pdf.assign(
        segment=assign_nearest_centres(
            scale(kpis_pdf.assign(data=kpis_pdf.data_mb)), centres
        )
        + 1
    )
    transitions = kpis_pdf.pivot(
        index="msisdn", columns="event_month", values="segment"
    ).fillna(0)
    expected = (
        transitions.astype(int).value_counts().reset_index().itertuples(index=False)
    )
    migration_df = plans.segment_migration(spark, odd_dir, model_dir=tmp_path)
    assert_same_rows(migration_df.collect(), expected)


def test_caps_levels_at_seven_by_grouping_rest_as_other(
    spark, odd_dir, mp, fixed_start
):
    expected = []
    for segment, members in mp[0].groupby(fixed_start[1] + 1):
        for attribute in ("rchg_p", "circle"):
            counts = sorted(
                members[attribute].value_counts().items(), key=lambda c: (-c[1], c[0])
            )
            if len(counts) > 7:
                counts[6:] = [("(Other)", sum(count for _, count in counts[6:]))]
            expected += [
                (segment, attribute, rank, *count)
                for rank, count in enumerate(counts, 1)
            ]
    assert any("(Other)" in row for row in expected)
    assert_same_rows(plans.segment_combo_levels(spark, odd_dir).collect(), expected)


def test_pack_affinity_is_lift_over_overall_share(spark, odd_dir, mp, fixed_start):
    has_pack = mp[0].rchg_p.str.get_dummies("_")
    expected = [
        (
            segment,
            int(pack),
            len(rows),
            int(rows[pack].sum()),
            share,
            share / has_pack[pack].mean(),
        )
        for segment, rows in has_pack.groupby(fixed_start[1] + 1)
        for pack, share in rows.mean().items()
        if share
    ]
    assert_same_rows(plans.segment_pack_affinity(spark, odd_dir).collect(), expected)


def test_silhouette_scores_match_pairwise_reference(spark, odd_dir, mp, fixed_start):
    labels = fixed_start[1]
    scores = []
    for label, distances in zip(labels, pairwise_squared_distances(mp[1], mp[1])):
        peer_count = (labels == label).sum() - 1
        intra_dist = distances[labels == label].sum() / max(peer_count, 1)
        inter_dist = min(
            distances[labels == other].mean() for other in set(labels) - {label}
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if peer_count
            else 0.0
        )
    expected = (
        pd.Series(scores).groupby(labels + 1).agg(["count", "mean", "min"]).itertuples()
    )
    assert_same_rows(plans.segment_silhouette(spark, odd_dir).collect(), expected)


def test_scaling_bounds_are_stored(spark, odd_dir, tmp_path):
    plans.scaled_kpis(spark, odd_dir, output_dir=tmp_path)
    stored_bounds = json.loads((tmp_path / "bounds.json").read_text())
    expected = query_to_pandas(odd_dir, "FROM bounds").itertuples(index=False)
    assert_same_rows(
        [(kpi, *bounds) for kpi, bounds in stored_bounds.items()], expected
    )


def test_principal_components_are_sign_normalised_eigenvectors(spark, odd_dir):
    pooled_pdf, points, _ = load_scaled_usage(odd_dir)
    components_pdf = plans.usage_principal_components(spark, odd_dir).toPandas()
    assert len(components_pdf) == 2 * 7 * 7
    for (circle, component), rows in components_pdf.groupby(["circle", "component"]):
        covariance = np.cov(points[pooled_pdf.circle == circle].T)
        variance = np.linalg.eigvalsh(covariance)[-component]
        vector = rows.set_index("measure").loading[USAGE_MEASURES].to_numpy()
        assert covariance @ vector == pytest.approx(variance * vector, abs=1e-10)
        assert (
            np.linalg.norm(vector) == pytest.approx(1) and vector.max() > -vector.min()
        )
        assert rows.variance.tolist() == pytest.approx([variance] * 7)
        assert rows.variance_share.tolist() == pytest.approx(
            [variance / covariance.trace()] * 7
        )


def assert_exact_neighbours(actual, keys, points, k):
    index_by_key = {key: position for position, key in enumerate(keys)}
    distances = np.sqrt(pairwise_squared_distances(points, points))
    np.fill_diagonal(distances, np.inf)
    query_idx = actual.msisdn.map(index_by_key)
    neighbour_idx = actual.neighbour.map(index_by_key)
    assert len(actual) == len(keys) * min(k, len(keys) - 1)
    assert not actual.duplicated(["msisdn", "neighbour"]).any()
    assert not actual.duplicated(["msisdn", "neighbour_rank"]).any()
    assert np.allclose(actual.distance, distances[query_idx, neighbour_idx])
    assert np.allclose(
        actual.distance, np.sort(distances)[query_idx, actual.neighbour_rank - 1]
    )


def test_neighbours_are_exact_across_cells_and_duplicate_points(sliced_spark):
    rng = np.random.default_rng(2)
    samples = rng.exponential(size=(1400, 4)) * (rng.random((1400, 4)) < 0.7)
    mp_points = np.vstack(
        [samples, np.zeros((700, 4)), samples[:50], samples[:50].round(1)]
    )
    kl_points = np.eye(4)[:3]
    points_df = make_points_df(sliced_spark, mp_points).union(
        make_points_df(sliced_spark, kl_points, "KL")
    )
    for cell_size in (4, 2000):
        actual = nearest_neighbours(points_df, 5, cell_size).toPandas()
        for circle, circle_points in (("MP", mp_points), ("KL", kl_points)):
            keys = [str(index) for index in range(len(circle_points))]
            assert_exact_neighbours(
                actual[actual.circle == circle], keys, circle_points, 5
            )


def test_lookalikes_are_exact_nearest_neighbours(spark, odd_dir):
    actual = plans.usage_lookalikes(spark, odd_dir).toPandas()
    pooled_pdf, _, scale = load_scaled_usage(odd_dir)
    for circle, rows in pooled_pdf.drop_duplicates(["circle", "msisdn"]).groupby(
        "circle"
    ):
        assert_exact_neighbours(
            actual[actual.circle == circle], rows.msisdn, scale(rows), 5
        )
