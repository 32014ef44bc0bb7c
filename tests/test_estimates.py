"""Sketch and sample estimates stay within their documented error bounds."""

import csv
from datetime import timedelta

import numpy as np
import pytest

from packlens import ParquetLanding, plans
from packlens.plans.estimates import samples
from packlens.sources.layouts import RECHARGE
from tests.support import (
    assert_same_rows,
    query_to_pandas,
    read_output_lines,
    write_tables,
)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_near_percentile(estimate, values, pct, rank_error_pct):
    tolerance = rank_error_pct + 200 / len(values)
    low, high = np.percentile(
        values, [max(pct - tolerance, 0), min(pct + tolerance, 100)]
    )
    assert low - 1e-9 <= estimate <= high + 1e-9


def assert_near_count(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_kpi_percentiles(spark, folder):
    pooled_pdf = query_to_pandas(folder, "FROM pooled")
    rows = plans.approx_kpi_percentiles(spark, folder).collect()
    assert len({(row.kpi, row.pct) for row in rows}) == len(rows) == 65
    for row in rows:
        values = pooled_pdf[row.kpi].dropna()
        assert row.value_count == len(values)
        assert_near_percentile(row.estimate, values, row.pct, 0.1)


def test_daily_usage_quantiles(spark, folder):
    usage_pdf = query_to_pandas(folder, "FROM data_use WHERE msisdn <> '0000000000'")
    totals = usage_pdf.groupby(
        ["circle", usage_pdf.event_date.dt.date, "msisdn"]
    ).data_mb.sum()
    rows = plans.approx_daily_usage_quantiles(spark, folder).collect()
    assert len(rows) == 3 * totals.groupby(["circle", "event_date"]).ngroups
    for row in rows:
        values = totals[row.circle, row.event_date]
        assert row.subscribers == len(values)
        assert_near_percentile(row.estimate_mb, values, row.pct, 0.5)


def test_pack_reach(spark, folder):
    exact_pdf = query_to_pandas(
        folder,
        """SELECT circle, coalesce(denomination::VARCHAR, 'all'), coalesce(event_month, 'all'),
                  count(*), count(DISTINCT msisdn)
           FROM recharges WHERE is_bonus AND msisdn <> '0000000000'
           GROUP BY circle, CUBE (denomination, event_month)""",
    )
    rows = sorted(plans.approx_pack_reach(spark, folder).collect())
    for row, expected in zip(
        rows, sorted(exact_pdf.itertuples(index=False)), strict=True
    ):
        assert row[:4] == expected[:4]
        assert_near_count(row.buyers, expected[4])


def test_rolling_active_subscribers(spark, folder):
    active_pdf = query_to_pandas(
        folder,
        """SELECT DISTINCT circle, event_date, msisdn FROM checked_events
           WHERE status = 'ok' AND feed <> 'decrement' AND msisdn <> '0000000000'""",
    )
    rows = plans.approx_rolling_active_subscribers(spark, folder).collect()
    assert len(rows) == active_pdf.groupby(["circle", "event_date"]).ngroups
    by_circle = dict(iter(active_pdf.groupby("circle")))
    for circle, day, *estimates in rows:
        for window_days, estimate in zip((1, 7, 30), estimates):
            in_window = by_circle[circle].event_date.between(
                str(day - timedelta(window_days - 1)), str(day)
            )
            assert_near_count(estimate, by_circle[circle].msisdn[in_window].nunique())


def test_heavy_keys(spark, folder):
    events_pdf = query_to_pandas(
        folder, "SELECT feed, circle, msisdn FROM checked_events WHERE status = 'ok'"
    )
    counts = events_pdf.value_counts()
    feed_totals = counts.groupby(["feed", "circle"]).transform("sum")
    rows = {row[:3]: row for row in plans.approx_heavy_keys(spark, folder).collect()}
    assert set(counts.index[counts >= 0.005 * feed_totals]) <= set(rows)
    for key, row in rows.items():
        assert (
            row.feed_records == feed_totals[key]
            and counts[key] >= 0.004 * feed_totals[key]
        )
        assert abs(row.records - counts[key]) <= 0.001 * feed_totals[key]


class HighCardinalityLanding:
    """Source of one million synthetic recharges over ten days, with high-cardinality keys.

    Three hot keys account for a third, exactly 0.5% and just under 0.4% of the records.
    """

    def __init__(self, empty_dir):
        self.empty = ParquetLanding(empty_dir)

    def read(self, spark, feed):
        if feed is not RECHARGE:
            return self.empty.read(spark, feed)
        key_expr = """CASE WHEN id % 200 = 0 THEN 2 WHEN id % 250 = 1 AND id > 1 THEN 3
                      WHEN id % 3 = 0 THEN 1 ELSE 10 + id END"""
        return spark.range(1_000_000, numPartitions=8).selectExpr(
            "'KL' AS circle",
            f"format_string('%010d,2014-11-%d,14', {key_expr}, id DIV 100000 + 1) line",
        )


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark, empty_dir):
    source = HighCardinalityLanding(empty_dir)
    rows = plans.approx_heavy_keys(spark, source).collect()
    heavy_hitters = {int(row.msisdn): row.records for row in rows}
    assert heavy_hitters == pytest.approx({1: 330_334, 2: 5_000}, abs=1_000)
    buyers = 1_000_000 - 330_334 - 5_000 - 3_999 + 3
    for row in plans.approx_pack_reach(spark, source).collect():
        assert_near_count(row.buyers, buyers)
    last_day = max(plans.approx_rolling_active_subscribers(spark, source).collect())
    for estimate, fraction in zip(last_day[2:], (0.1, 0.7, 1), strict=True):
        assert_near_count(estimate, fraction * buyers)


def test_small_cohorts_are_mined_without_sampling(spark, odd_dir):
    exact_pdf = query_to_pandas(
        odd_dir,
        """SELECT circle, pattern, baskets, baskets AS sample_size, freq / baskets
           FROM frequent_sets JOIN cohort_sizes USING (circle)""",
    )
    actual = plans.sampled_pack_patterns(spark, odd_dir).collect()
    assert_same_rows(actual, exact_pdf.itertuples(index=False))


def test_sampled_support_is_within_25_percent_for_large_cohorts(spark):
    true_support = {1: 0.0125, 2: 0.0074, 3: 0.3}
    baskets_df = spark.range(400_000).selectExpr(
        "'KL' AS circle",
        "string(id) AS msisdn",
        "array(CASE WHEN id < 5000 THEN 1 WHEN id < 7960 THEN 2 WHEN id < 127960 THEN 3 "
        "ELSE id END) AS items",
    )
    rows = samples.estimate_patterns(baskets_df, 0.01, seed=1).collect()
    assert sorted(row.pattern for row in rows) == ["1", "3"]
    for row in rows:
        assert (row.baskets, row.sample_size) == (
            400_000,
            pytest.approx(100_000, rel=0.02),
        )
        assert row.support == pytest.approx(true_support[int(row.pattern)], rel=0.25)


def test_stratified_sample_keeps_every_combo(spark, folder, tmp_path):
    sample_pdf = plans.stratified_kpi_sample(
        spark, folder, output_dir=tmp_path / "out"
    ).toPandas()
    subscribers_pdf = query_to_pandas(folder, "FROM kpi_rows").drop_duplicates(
        ["circle", "msisdn"]
    )
    expected = [
        (*stratum, draw, size, size / -(-size // 10))
        for stratum, size in subscribers_pdf.value_counts(["circle", "rchg_p"]).items()
        for draw in range(1, -(-size // 10) + 1)
    ]
    assert_same_rows(sample_pdf.iloc[:, :5].itertuples(index=False), expected)
    matched_pdf = sample_pdf.merge(
        subscribers_pdf, on=["circle", "rchg_p", "msisdn"], validate="1:1"
    )
    assert len(matched_pdf) == len(sample_pdf)
    for measure in ("total_og", "data", "bonus_rchg_amt"):
        assert np.allclose(matched_pdf[f"{measure}_x"], matched_pdf[f"{measure}_y"])
    written_keys = [
        row["msisdn"] for row in csv.DictReader(read_output_lines(tmp_path / "out"))
    ]
    assert set(written_keys) - {"msisdn"} == set(sample_pdf.msisdn)


def test_sample_depends_only_on_seed(
    spark, sliced_spark, odd_dir, odd_tables, tmp_path
):
    def get_sampled_keys(session, source, seed):
        sample_df = plans.stratified_kpi_sample(session, source, seed=seed)
        return set(sample_df.select("circle", "msisdn").collect())

    reversed_dir = write_tables(
        tmp_path, {name: rows[::-1] for name, rows in odd_tables.items()}
    )
    baseline = get_sampled_keys(spark, odd_dir, 1)
    assert baseline == get_sampled_keys(sliced_spark, reversed_dir, 1)
    assert baseline != get_sampled_keys(spark, odd_dir, 2)
