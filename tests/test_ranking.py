"""Test running totals, ranks, percentiles and scaling with groups that span many partitions."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from packlens.operators.moments import compute_moments
from packlens.operators.quantiles import (
    to_centred_ranks,
    build_percentile_table,
    summarise,
)
from packlens.operators.ranking import top_n_per_group, with_running_totals
from packlens.operators.scaling import (
    clip_and_scale,
    compute_clipping_bounds,
    winsorize,
)
from packlens.operators.selection import bucketize_values, select_percentiles
from packlens.session import materialize, create_local_dataframe
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def skewed():
    """Return skewed data with most rows in one group and about half sharing the same value."""
    rng = np.random.default_rng(1)
    return pd.DataFrame(
        {
            "id": np.arange(3000),
            "group": rng.choice(
                ["a", "hot", "y", "z"], 3000, p=[0.001, 0.8, 0.05, 0.149]
            ),
            "x": np.where(rng.random(3000) < 0.5, 0, rng.normal(size=3000).round(2)),
        }
    )


def test_running_totals_accumulate_across_partitions(sliced_spark, skewed):
    df = sliced_spark.createDataFrame(skewed)
    totals_df = with_running_totals(df, ["group"], [F.desc("x"), "id"], ids=F.col("id"))
    expected = skewed.sort_values(["x", "id"], ascending=[False, True])
    grouped_ids = expected.groupby("group")["id"]
    expected = expected.assign(
        running=grouped_ids.cumsum(), overall=grouped_ids.transform("sum")
    )
    assert_same_rows(totals_df.collect(), expected.itertuples(index=False))


@pytest.mark.parametrize("n", [5, 1500])
def test_top_n_per_group(sliced_spark, skewed, n):
    top_df = top_n_per_group(
        sliced_spark.createDataFrame(skewed), ["group"], ["x", "id"], n, "rank"
    )
    expected = skewed.sort_values(["x", "id"]).groupby("group").head(n)
    expected = expected.assign(rank=expected.groupby("group").cumcount() + 1)
    assert_same_rows(top_df.collect(), expected.itertuples(index=False))


def test_every_percentile_is_exact(sliced_spark, skewed):
    result_df = build_percentile_table(
        sliced_spark.createDataFrame(skewed), ["x", "id"], range(101)
    )
    expected = [
        (name, pct, float(np.percentile(skewed[name], pct)), 3000)
        for name in ("x", "id")
        for pct in range(101)
    ]
    assert_same_rows(result_df.collect(), expected)


def test_tied_values_get_average_rank(sliced_spark, skewed):
    ranks_df = to_centred_ranks(
        sliced_spark.createDataFrame(skewed), ["group"], ["id", "x"]
    )
    groups = skewed.groupby("group")[["id", "x"]]
    expected = skewed[["group"]].join(
        (groups.rank() - 0.5) / groups.transform("count") - 0.5
    )
    assert_same_rows(ranks_df.collect(), expected.itertuples(index=False))


def make_single_column_df(spark, values):
    return create_local_dataframe(spark, [(value,) for value in values], "x double")


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.integers(-3, 3) | st.integers(-(10**8), 10**8), min_size=1, max_size=12)
)
def test_small_sample_percentiles_match_numpy(spark, values):
    rows = sorted(
        build_percentile_table(
            make_single_column_df(spark, [*values, None]), ["x"], range(101)
        ).collect()
    )
    expected = np.percentile(values, range(101))
    assert [row.kpi_value for row in rows] == pytest.approx(expected, abs=1e-6)


def test_clipping_and_scaling(spark):
    df = make_single_column_df(spark, [1, 2, 3, 4, 100])
    bounds = compute_clipping_bounds(df, ["x"])
    clipped = [row.x for row in winsorize(df, bounds).collect()]
    assert clipped == pytest.approx([1.04, 2, 3, 4, 96.16])
    scaled = [row.x for row in clip_and_scale(df, bounds).collect()]
    assert scaled == pytest.approx([0, 0.010093, 0.020606, 0.031119, 1], abs=1e-6)


def test_clipping_bounds_are_exact_for_large_input(spark):
    rng, num_rows = np.random.default_rng(8), 200_007
    pandas_df = pd.DataFrame(
        {
            "spread": rng.lognormal(size=num_rows),
            "tied": rng.integers(0, 3, num_rows),
            "mostly_zero": np.where(
                rng.random(num_rows) < 0.988, 0, rng.random(num_rows)
            ),
        }
    )
    df = spark.createDataFrame(pa.Table.from_pandas(pandas_df))
    bounds = compute_clipping_bounds(materialize(df), list(pandas_df))
    for name in pandas_df:
        assert bounds[name] == pytest.approx(
            np.percentile(pandas_df[name], [1, 99]), rel=1e-12
        )


def test_buckets_containing_percentiles_are_small(spark):
    df = spark.range(1_000_000, numPartitions=7).selectExpr("id * 7919 % 1000000 AS x")
    buckets = bucketize_values(df, ["x"], [1, 50, 99]).groupBy("cell")
    bucket_stats = buckets.agg(F.min("value"), F.max("value"), F.count("*")).collect()
    for value in (9_999, 10_000, 499_999, 500_000, 989_999, 990_000):
        assert [
            size < 700 for _, low, high, size in bucket_stats if low <= value <= high
        ] == [True]


@pytest.mark.parametrize("accuracy", [1, 30])
def test_percentiles_are_exact_with_low_sketch_accuracy(sliced_spark, skewed, accuracy):
    pcts = [0, 1, 37, 50, 99, 100]
    actual = select_percentiles(
        sliced_spark.createDataFrame(skewed), ["x", "id"], pcts, accuracy
    )
    for name, (count, values) in actual.items():
        assert count == 3000 and values == pytest.approx(
            np.percentile(skewed[name], pcts)
        )


def test_percentiles_ignore_nan_and_include_infinities(spark):
    df = make_single_column_df(spark, [np.nan, -np.inf, -0.0, 0.0, 3.0, np.inf, None])
    actual = select_percentiles(df, ["x"], [0, 25, 50, 75, 100])
    assert actual == {"x": (5, [-np.inf, 0, 0, 3, np.inf])}


@pytest.mark.parametrize(
    "values, scaled", [([5, 5, None], [0, 0, None]), ([None], [None])]
)
def test_scaling_maps_constant_column_to_zero_and_preserves_nulls(
    spark, values, scaled
):
    df = make_single_column_df(spark, values)
    assert [
        row.x
        for row in clip_and_scale(df, compute_clipping_bounds(df, ["x"])).collect()
    ] == scaled


def test_correlation_is_numerically_stable_and_none_for_constant_column(
    sliced_spark, skewed
):
    df = sliced_spark.createDataFrame(skewed.assign(far=skewed.x + 9e8, constant=0.1))
    moments = compute_moments(df, ["group"], ["x", "far", "constant"])["hot",]
    assert moments.correlation("x", "far") == pytest.approx(1)
    assert moments.correlation("x", "constant") is None


def test_summary_includes_all_null_group(spark):
    rows = [("a", value) for value in (1, 2, 3, 4, 100, None)] + [("b", None)]
    summary_df = summarise(
        create_local_dataframe(spark, rows, "g string, x double"), ["g"], ["x"]
    )
    assert sorted(summary_df.collect()) == [
        ("a", "x", 5, 1, 2, 3, 22, 4, 100),
        ("b", "x", 0, None, None, None, None, None, None),
    ]
