"""Test reports against hand-calculated results for five MP and two KL synthetic subscribers.

In November, MP subscribers 1 to 4 have the baskets {14, 25}, {14, 25}, {14} and {49}, and
subscriber 5 buys only talk time. Both KL subscribers have the basket {14} and no data usage records.
"""

from datetime import date
from decimal import Decimal
from math import log

import pytest

from packlens import TextLanding, plans
from tests.support import assert_same_rows


def make_mp_voice_line(subscriber_key, event_date, total_og):
    """Build an MP voice feed line with the given total outgoing usage.

    SMS, on-network, long-distance, international and local usage are set to 1 to 5, respectively.
    """
    return (
        f"{subscriber_key},{event_date},1,2,3{',x' * 8},{total_og}{',x' * 5},4,x,x,x,5"
    )


FILES = {
    "MP_recharge_20150101": """
        8000000001,WEB,2014-10-20 10:00,14
        +9998000000001,WEB,2014-11-01,14.5
        8000000001,SHOP,2014-11-11,14
        8000000001,SHOP,2014-11-11,25
        8000000001,SHOP,2014-11-12,47
        8000000002,WEB,2014-11-02,14
        8000000002,WEB,2014-11-03,25
        8000000002,WEB,2014-12-02,14
        8000000003,WEB,2014-11-01,14
        8000000004,WEB,2014-10-05,14
        8000000004,WEB,2014-11-06,49
        8000000005,WEB,2014-11-07,10
        8000000005,2014-11-07,14
    """,
    "MP_master_20141201": """
        8000000001,100,400
        8000000002,-20,800
        8000000003,40,500
        8000000004,40,130
        8000000005,5,900
    """,
    "MP_voice_20150101": f"""
        {make_mp_voice_line("8000000001", "11-11-14", 10)}
        {make_mp_voice_line("8000000003", "11-30-14", 20)}
        {make_mp_voice_line("8000000003", "12-01-14", 40)}
        {make_mp_voice_line("8000000003", "11-15-14", "N/A")}
    """,
    "MP_data_20150101": """
        8000000001,3G,2014-11-02 09:00,1500
        8000000001,3G,2014-11-20,500
        8000000002,2G,2014-11-04,
        8000000003,3G,2014-11-05,250
        8000000004,3G,2014-11-06,4000
        8000000004,3G,20141107,9
    """,
    "MP_decrement_20150101": """
        8000000001,2014-11-12 08:00,10.255
        8000000001,2014-11-13,-2
        8000000005,2014-11-08,12
        8000000005,2014-11-31,1
    """,
    "MP_profile_20141106": """
        a|b|8000000001|10|1|c|d|e|7
        a|b|8000000002|30||c|d|e|7
    """,
    "MP_profile_20141206": """
        a|b|08000000001|99|9|c|d|e|9
        a|b|8000000001|16|2|c|d|e|7
        a|b|8000000002|20|5|c|d|e|x
    """,
    "MP_revenue_20141205": """
        8000000001,1,400
        8000000001,50,400
        8000000002,-78,800
        8000000009,6,100
        8000000003,junk,500
    """,
    "KL_recharge_20150101": "9000000001,2014-11-01,14\n9000000002,2014-11-01,14",
    "KL_master_20141201": "9000000001,1,400\n9000000002,1,400",
    "KL_arpu_20141105": "9000000001|100|60|370\n9000000002|50|0|370\n09000000002|7|7|7",
    "KL_arpu_20141205": "9000000001|1|1|400\n9000000001|80|-20|400",
}


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("text")
    for name, text in FILES.items():
        (landing_dir / name).write_text(
            "\n".join(line.strip() for line in text.strip().splitlines())
        )
    return TextLanding(f"{landing_dir}/{{circle}}_{{feed}}_*")


def collect_mp_rows(df, *columns):
    return df.filter("circle = 'MP'").drop("circle").select(*columns or "*").collect()


def test_subscriber_kpis_use_mp_field_positions_and_price_list(spark, landing):
    assert sorted(collect_mp_rows(plans.subscriber_kpis(spark, landing))) == [
        ("8000000001", "14_25", 5, 3, 2, 4, 10, 1, 2000, 47, 53, 1, 3, 100, 400),
        ("8000000002", "14_25", 0, 0, 0, 0, 0, 0, 0, 0, 39, 0, 2, -20, 800),
        ("8000000003", "14", 5, 3, 2, 4, 20, 1, 250, 0, 14, 0, 1, 40, 500),
        ("8000000004", "49", 0, 0, 0, 0, 0, 0, 4000, 0, 49, 0, 1, 40, 130),
    ]


def test_decrements_are_net_of_refunds(spark, landing):
    (row,) = plans.usage_decrement_kpis(spark, landing).collect()
    assert row == ("8000000001", "14_25", 5, 3, 2, 4, 10, 1, 2000, pytest.approx(8.255))
    assert sorted(plans.daily_balance_movement(spark, landing).collect()) == [
        ("8000000001", date(2014, 11, 12), 47, Decimal("10.26"), Decimal("36.74")),
        ("8000000001", date(2014, 11, 13), 0, -2, Decimal("38.74")),
        ("8000000005", date(2014, 11, 7), 10, 0, 10),
        ("8000000005", date(2014, 11, 8), 0, 12, -2),
    ]


def test_association_rules_are_generated_in_both_directions(spark, landing):
    expected = [("14", 25, 2, 0.5, 2 / 3, 4 / 3), ("25", 14, 2, 0.5, 1.0, 4 / 3)]
    assert_same_rows(
        collect_mp_rows(plans.pack_association_rules(spark, landing)), expected
    )


def test_itemset_is_not_closed_when_superset_has_equal_support(spark, landing):
    assert sorted(collect_mp_rows(plans.closed_pack_patterns(spark, landing))) == [
        ("14", 1, 3, True, False),
        ("14_25", 2, 2, True, True),
        ("25", 1, 2, False, False),
        ("49", 1, 1, True, True),
    ]


def test_arpu_profile_assigns_ties_to_same_decile_and_reports_data_in_mb(
    spark, landing
):
    assert sorted(collect_mp_rows(plans.arpu_decile_profile(spark, landing))) == [
        (1, 1, -20, -20, -20, 0, 0, 0, 0, 0, 39),
        (3, 2, 40, 40, 80, 10, 2, 0.5, 2.125, 0, 31.5),
        (8, 1, 100, 100, 100, 10, 4, 1, 2, 47, 53),
    ]


def test_tenure_basket_cube_includes_all_subtotals(spark, landing):
    expected_per_circle = [
        ("0", "1", 1, 1, 40.0, 1.0, 1.0),
        ("1", "1", 1, 1, 40.0, 1.0, 1.0),
        ("1", "2", 1, 1, 100.0, 1.0, 0.53),
        ("2", "2", 1, 1, -20.0, 0.0, 1.0),
        ("0", "all", 1, 1, 40.0, 1.0, 1.0),
        ("1", "all", 2, 2, 70.0, 1.0, 67 / 114),
        ("2", "all", 1, 1, -20.0, 0.0, 1.0),
        ("all", "1", 2, 2, 40.0, 1.0, 1.0),
        ("all", "2", 2, 2, 40.0, 0.5, 92 / 139),
        ("all", "all", 4, 4, 40.0, 0.75, 155 / 202),
    ]
    expected = [
        (circle, *row) for circle in ("MP", "all") for row in expected_per_circle
    ]
    assert_same_rows(plans.tenure_basket_cube(spark, landing).collect(), expected)


def test_combo_migration_counts_one_transition_per_tenured_subscriber(spark, landing):
    expected = [
        ("14", "14_25", 1, 0.5),
        ("14", "49", 1, 0.5),
        ("none", "14", 1, 1 / 3),
        ("none", "14_25", 1, 1 / 3),
        ("none", "none", 1, 1 / 3),
    ]
    assert_same_rows(collect_mp_rows(plans.combo_migration(spark, landing)), expected)


def test_pack_14_cohorts_retain_half_of_buyers_after_one_month(spark, landing):
    assert sorted(collect_mp_rows(plans.pack_buyer_retention(spark, landing))) == [
        (14, "2014-10", 0, 2, 2, 1),
        (14, "2014-10", 1, 2, 1, 0.5),
        (14, "2014-11", 0, 2, 2, 1),
        (14, "2014-11", 1, 2, 1, 0.5),
        (25, "2014-11", 0, 2, 2, 1),
        (49, "2014-11", 0, 1, 1, 1),
    ]


def test_repurchase_stats_summarize_gaps_of_10_12_and_30_days(spark, landing):
    no_repurchases = (0, 0, None, None, None)
    expected = [
        (14, 4, 2, 3, 52 / 3, 12.0, 26.4),
        (25, 2, *no_repurchases),
        (49, 1, *no_repurchases),
    ]
    assert_same_rows(
        collect_mp_rows(plans.pack_repurchase_gaps(spark, landing)), expected
    )


def test_pack_attribution_window_includes_day_29_and_excludes_day_30(spark, landing):
    actual = collect_mp_rows(
        plans.voice_by_latest_pack(spark, landing), "pack", "records", "total_og"
    )
    assert sorted(actual) == [("14", 1, 20), ("25", 1, 10), ("none", 1, 40)]


def test_profile_change_compares_only_numeric_values_from_latest_records(
    spark, landing
):
    assert sorted(plans.profile_change_by_combo(spark, landing).collect()) == [
        ("14_25", "field_3", 2, 20, 18, 1, 1),
        ("14_25", "field_4", 1, 1, 2, 1, 0),
        ("14_25", "field_8", 1, 7, 7, 0, 0),
    ]


def test_arpu_trend_does_not_normalize_subscriber_keys(spark, landing):
    assert sorted(plans.combo_arpu_trend(spark, landing).collect()) == [
        ("14", date(2014, 11, 5), 2, 75, 30, 0.4, 1),
        ("14", date(2014, 12, 5), 1, 80, -20, -0.25, 1),
    ]


def test_revenue_is_allocated_in_proportion_to_spend(spark, landing):
    # Subscriber 1 has revenue of 50 on a spend of 100; subscriber 2 has -78 on a spend of 39.
    margin_df = plans.pack_margin_statement(spark, landing).filter(
        "event_month = '2014-11'"
    )
    expected = [
        ("14", 2, 42, 14, -14.0, 28.0, -1 / 3),
        ("25", 2, 50, 0, -37.5, 50.0, -0.75),
        ("49", 0, 0, 49, 0.0, 0.0, None),
        ("plain", 1, 47, 10, 23.5, 0.0, 0.5),
        ("none", 1, 0, 0, 6.0, 0.0, None),
    ]
    assert_same_rows(collect_mp_rows(margin_df.drop("event_month")), expected)


def test_survival_censors_only_subscribers_active_after_december_1(spark, landing):
    assert sorted(collect_mp_rows(plans.pack_buyer_survival(spark, landing))) == [
        (14, 29, 4, 0, 1, 1),
        (14, 30, 3, 1, 0, pytest.approx(2 / 3)),
        (14, 31, 2, 1, 0, pytest.approx(1 / 3)),
        (14, 32, 1, 1, 0, 0),
        (25, 9, 2, 1, 0, 0.5),
        (25, 28, 1, 0, 1, 0.5),
        (49, 0, 1, 1, 0, 0),
    ]


def test_detects_pack_14_sales_share_change_point_on_november_3(spark, landing):
    # Pack 14 accounts for all 5 purchases before November 3 and 2 of the remaining 5.
    # KL has only one day of sales, so it has no change point.
    expected_score = 2 * (5 * log(5 / 3.5) + 2 * log(2 / 3.5) + 3 * log(3 / 1.5))
    actual = (
        plans.pack_sales_shifts(spark, landing).filter("denomination = 14").collect()
    )
    assert_same_rows(
        actual, [("MP", 14, 7, date(2014, 11, 3), expected_score, 1.0, 0.4)]
    )


def test_study_joins_frequent_itemsets_with_top_combos(spark, landing):
    assert sorted(plans.study_pack_sets(spark, landing).collect()) == [
        ("KL", "14", 2, None, None, None, None, None),
        ("MP", "14", 3, 1, 20, 0.25, 1, 40),
        ("MP", "14_25", 2, 2, (10 + 0) / 2, (2 + 0) / 2, (3 + 2) / 2, (100 - 20) / 2),
        ("MP", "25", 2, None, None, None, None, None),
        ("MP", "49", 1, 1, 0, 4, 1, 40),
    ]


def test_revenue_bridge_compares_months_only_when_both_have_data(spark, landing):
    assert sorted(plans.net_revenue_bridge(spark, landing).collect()) == [
        ("KL", "2014-11", "left", 2, 0 + 7, 0, -7),
        ("KL", "2014-11", "started", 1, 60, -20, -80),
    ]


def test_range_selection_skips_packs_with_no_incremental_reach(spark, landing):
    assert sorted(collect_mp_rows(plans.pack_range_selection(spark, landing))) == [
        (14, 3, 1, 3, 50 - 78, 0.75),
        (25, 2, None, 0, 0, None),
        (49, 1, 2, 1, 0, 1),
    ]


@pytest.mark.parametrize(
    "job, loaded, line, reason",
    [
        (plans.recharge_ingest, 14, "8000000005,2014-11-07,14", "short"),
        (
            plans.voice_ingest,
            3,
            make_mp_voice_line("8000000003", "11-15-14", "N/A"),
            "bad_number",
        ),
        (plans.data_ingest, 5, "8000000004,3G,20141107,9", "bad_date"),
        (plans.decrement_ingest, 3, "8000000005,2014-11-31,1", "bad_date"),
    ],
)
def test_ingest_quarantines_one_malformed_line_per_feed(
    spark, landing, tmp_path, job, loaded, line, reason
):
    assert job(spark, landing, output_dir=tmp_path).count() == loaded
    quarantine_df = spark.read.parquet(str(next(tmp_path.glob("*/quarantine"))))
    assert quarantine_df.select("circle", "line", "reason").collect() == [
        ("MP", line, reason)
    ]
