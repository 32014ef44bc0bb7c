"""Test that physical plans scale to large and skewed feeds."""

import re

import pytest
from pyspark.sql import functions as F

from packlens import Feeds, Study
from packlens.operators.cohort import keep_tenured
from packlens.operators.combos import compute_combo_sizes, get_top_combos
from packlens.operators.joins import broadcast_if_small, join_skewed
from packlens.operators.ranking import with_row_number
from packlens.plans.inputs import (
    baskets_of,
    load_kpi_rows,
    members_of,
    purchase_counts_of,
)
from packlens.plans.packs.lifecycles import pack_buyer_survival
from packlens.plans.subscribers.series import build_weekly_series
from packlens.plans.subscribers.upkeep import build_subscriber_kpi_rows
from packlens.session import materialize
from tests.support import assert_same_rows


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_downstream_operators(df, name):
    """Return the downstream operators of each plan node that mentions ``name``."""
    ancestors, paths = {}, []
    for line in get_executed_plan(df).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = {level: op for level, op in ancestors.items() if level < depth}
        if name in line:
            paths.append(list(ancestors.values()))
        ancestors[depth] = line
    return paths


def get_first_keyed_operators(df):
    """Return the first keyed operator type (Aggregate, Exchange or Join) after each event scan."""
    tables = "recharge_lines", "voice_records", "data_records"
    scan_paths = [
        path for table in tables for path in get_downstream_operators(df, table)
    ]
    return [re.findall("Aggregate|Exchange|Join", str(path))[-1] for path in scan_paths]


@pytest.fixture
def feeds(sliced_spark, sample_dir):
    sliced_spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return Feeds(sliced_spark, sample_dir)


@pytest.fixture
def broadcasting_spark(spark):
    """Return a session in which the subscriber master is below the auto-broadcast threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def test_kpi_rows_scan_each_feed_once_and_stay_in_the_jvm(feeds):
    plan = get_executed_plan(load_kpi_rows(feeds))
    assert plan.count("FileScan parquet") == 4
    assert plan.count("Exchange hashpartitioning(circle") == 3
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition|Broadcast", plan
    )


def test_feeds_are_partially_aggregated_before_shuffle(feeds):
    lines = get_executed_plan(load_kpi_rows(feeds)).splitlines()
    for line, child in zip(lines, lines[1:]):
        if "Exchange hashpartitioning(circle" in line:
            assert "partial_sum" in child


def test_survival_aggregates_each_feed_before_any_join_or_shuffle(
    broadcasting_spark, odd_dir
):
    assert (
        get_first_keyed_operators(pack_buyer_survival(broadcasting_spark, odd_dir))
        == ["Aggregate"] * 3
    )


@pytest.mark.parametrize("summary", [members_of, baskets_of, purchase_counts_of])
def test_purchases_are_aggregated_before_master_join(
    broadcasting_spark, odd_dir, summary
):
    assert get_first_keyed_operators(summary(Feeds(broadcasting_spark, odd_dir))) == [
        "Aggregate"
    ]


def test_keep_tenured_does_not_fan_out_on_duplicate_master_keys(spark):
    # Synthetic subscribers.
    tenures = [("KL", "a", 120), ("KL", "a", 120), ("KL", "a", 500), ("KL", "a", 3)]
    tenures += [("KL", "b", 119), ("KL", "c", None), ("KL", None, 500)]
    master_df = spark.createDataFrame(tenures, "circle string, msisdn string, aon int")
    expected = [(14, "KL", "a"), (14, "KL", "a"), (None, "KL", "a")]
    excluded = [(14, "MP", "a"), (14, "KL", "b"), (14, "KL", "c"), (14, "KL", None)]
    df = spark.createDataFrame(
        expected + excluded, "pack int, circle string, msisdn string"
    )
    assert_same_rows(keep_tenured(df, master_df).collect(), expected)


def test_each_field_is_parsed_once(feeds):
    plan = get_executed_plan(
        feeds.packs().filter("month(event_date) = 11 AND msisdn <> '0'")
    )
    assert (plan.count("split("), plan.count("RLIKE")) == (1, 2)


def test_scan_prunes_unused_columns_and_pushes_down_file_date(feeds):
    scan = get_executed_plan(
        feeds.voice().filter("file_date = '2014-11-02'")
    ).partition("FileScan")[2]
    assert "f13:string" in scan and "f7:string" not in scan
    assert "EqualTo(file_date" in scan.partition("PushedFilters")[2]


def test_weekly_sums_are_not_shuffled_after_explode(feeds):
    explode_paths = get_downstream_operators(
        build_weekly_series(feeds), "Generate inline(series"
    )
    assert len(explode_paths) == 3
    assert not any("Exchange" in op for path in explode_paths for op in path)


def test_restatement_aggregates_only_affected_keys_and_allows_skew_splitting(feeds):
    affected_keys_df = materialize(feeds.master().select("circle", "msisdn").distinct())
    kpi_df = build_subscriber_kpi_rows(affected_keys_df, feeds, Study())
    join_paths = get_downstream_operators(kpi_df, "LeftSemi")
    assert sum(any("partial_sum" in op for op in path) for path in join_paths) == 3
    # AQE splits a hot key only if the join is followed by a separate shuffle.
    assert all(
        any("Exchange" in op for op in path)
        for path in join_paths
        if "sum" in str(path)
    )


def test_month_filter_is_pushed_down_to_scan(feeds):
    pushed_filters = get_executed_plan(feeds.during(11).voice()).partition(
        "PushedFilters"
    )[2]
    assert "StringStartsWith(event_date,11-)" in pushed_filters


def test_top_combos_apply_group_limit_before_shuffle(feeds):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(get_top_combos(compute_combo_sizes(load_kpi_rows(feeds)))),
    )


def test_join_skewed_splits_hot_key_when_joining_an_aggregate(sliced_spark):
    sliced_spark.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    sliced_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    ids_df = sliced_spark.range(200_000, numPartitions=8)
    skewed_df = ids_df.selectExpr("id", "IF(id % 9 > 0, 0, id) AS key")
    joined_df = join_skewed(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    sizes = (
        materialize(joined_df)
        .groupBy(F.spark_partition_id())
        .agg(F.count("*"))
        .collect()
    )
    assert sum(size for _, size in sizes) == 200_000
    assert max(size for _, size in sizes) < 40_000


def test_row_number_distributes_large_group_across_partitions(sliced_spark):
    ranked_df = with_row_number(
        sliced_spark.range(80_000).withColumn("g", F.lit(1)), ["g"], ["id"]
    )
    assert ranked_df.filter("position <> id + 1 OR group_size <> 80000").isEmpty()
    sizes = materialize(ranked_df).groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in sizes) < 40_000


def test_broadcast_if_small_respects_row_limit(sliced_spark):
    df = sliced_spark.range(100)
    assert "Broadcast" in get_executed_plan(df.join(broadcast_if_small(df, 100), "id"))
    assert "Broadcast" not in get_executed_plan(
        df.join(broadcast_if_small(df, 99), "id")
    )
