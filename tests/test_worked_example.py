"""End-to-end tests on raw text for seven synthetic subscribers, with hand-computed results."""

import pytest

from packlens import Feeds, Prepared, Study, TextLanding, plans
from packlens.operators.kpis import join_data, aggregate_monthly_data
from packlens.plans.inputs import members_of
from tests.support import read_output_lines

FILES = {
    "KL_recharge": """
        919000000001,2014-11-01 08:00:00,14.0
        9000000001,2014-11-09 09:00:00,14.9
        09000000001,2014-11-15 10:00:00,149
        9000000001,2014-11-20 11:00:00,50
        9000000002,2014-11-03 08:00:00,149
        9000000002,2013-11-04 08:00:00,14
        9000000002,2014-10-31 23:59:59,25
        9000000003,2014-11-05 08:00:00,25
        9000000004,2014-11-06 08:00:00,14
        9000000005,2014-11-07 08:00:00,110
        9000000006,2014-11-08 08:00:00,25
        9000000007,2014-11-08 08:00:00,0.5,extra
        12345,2014-11-09 08:00:00,14
        9000000001,2014-11-10
    """,
    "KL_master": """
        9000000001,80.5,400
        9000000002,0,120
        9000000003,-15.25,900
        9000000004,50,119
        9000000005,70,500
        9000000007,-4,300
    """,
    "KL_voice": """
        919000000001,11-01-14,3,2,x,4,12,x,x,,x,x,x,10
        9000000001,11-29-14,,1,x,0,7,x,x,1,x,x,x,5
        9000000001,10-31-14,9,9,x,9,9,x,x,9,x,x,x,9
        9000000001,11-02-14,9,9,x,9,9,x,x,9,x,x,x
        9000000003,10-11-14,1,0,x,0,2,x,x,0,x,x,x,2
        9000000003,10-10-14,1,0,x,0,4,x,x,0,x,x,x,4
    """,
    "KL_data": """
        9000000001,20141102,100.5
        919000000001,20141130,20
        9000000002,20141115,0
        9000000003,20141201,75
        9000000007,20141103,8
    """,
    "MP_decrement": "",
}


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("text")
    for name, text in FILES.items():
        lines = [line.strip() for line in text.strip().splitlines()]
        (landing_dir / f"{name}_20141202.txt").write_text("\n".join(lines))
    (landing_dir / "KL_recharge_20141202.bak").write_text("9000000001,2014-11-01,77")
    return TextLanding(f"{landing_dir}/{{circle}}_{{feed}}_*.txt")


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def collect_msisdn_last_digits(df):
    return sorted(int(row.msisdn[-1]) for row in df.collect())


def test_cohort_requires_pack_master_record_and_120_day_tenure(spark, landing):
    assert collect_msisdn_last_digits(plans.cohort_members(spark, landing)) == [
        1,
        2,
        3,
        7,
    ]


@pytest.mark.parametrize(
    "study, members",
    [
        (Study(year=2013), [2]),
        (Study(month=10), [2]),
        (Study(min_aon=119), [1, 2, 3, 4, 7]),
    ],
)
def test_month_year_and_tenure_are_configurable(spark, landing, study, members):
    assert (
        collect_msisdn_last_digits(plans.cohort_members(spark, landing, study=study))
        == members
    )


def test_basket_export_uses_mining_list_and_supports_standalone_mining(
    spark, landing, out
):
    plans.basket_export(spark, landing, output_dir=out)
    assert sorted(read_output_lines(out)) == ["0", "110", "14,149", "14,149", "25"]
    patterns_df = plans.basket_file_patterns(spark, f"{out}/part-*", min_support=0.4)
    assert sorted(patterns_df.collect()) == [
        ("14", 1, 2),
        ("149", 1, 2),
        ("14_149", 2, 2),
    ]


def test_recharge_lists_include_msisdn_and_repeat_purchases(spark, landing, out):
    plans.keyed_recharge_lists(spark, landing, output_dir=out)
    assert sorted(read_output_lines(out))[:2] == [
        "9000000001,14,14,149",
        "9000000002,14,149",
    ]


def test_repeat_purchases_are_numbered_including_zero_denomination(spark, landing, out):
    plans.numbered_repeat_purchases(spark, landing, output_dir=out)
    assert sorted(read_output_lines(out)) == [
        "0_1",
        "110_1",
        "14_1,149_1",
        "14_1,14_2,149_1",
        "25_1",
    ]
    patterns_df = plans.basket_file_patterns(
        spark, str(out), min_support=0.4, separator=","
    )
    assert sorted(row.pattern for row in patterns_df.collect()) == [
        "149_1",
        "14_1",
        "14_1,149_1",
    ]


def test_combo_report_reads_exported_kpi_files(spark, landing, tmp_path):
    plans.subscriber_kpis(spark, landing, circles=["KL"], output_dir=tmp_path / "kpis")
    assert sorted(read_output_lines(tmp_path / "kpis" / "circle=KL")) == [
        "9000000001,14_149,15.0,3.0,4.0,1.0,19.0,3.0,120.5,50.0,177.0,1,3,80.5,400",
        "9000000002,14_149,0.0,0.0,0.0,0.0,0.0,0.0,0.0,0.0,163.0,0,2,0.0,120",
        "9000000007,0,0.0,0.0,0.0,0.0,0.0,0.0,8.0,0.0,0.0,0,1,-4.0,300",
    ]
    source = Prepared("not read", kpi_dir=tmp_path / "kpis")
    report_df = plans.combo_report(spark, source, output_dir=tmp_path / "report")
    assert len(list((tmp_path / "report").glob("part-*"))) == 1
    assert read_output_lines(tmp_path / "report") == [
        ",".join(report_df.columns),
        "14_149,2,7.5,1.5,2.0,0.5,9.5,1.5,60.25,25.0,170.0,2.5,80.5,0.0,0.5,40.25,260.0,1",
        "0,1,0.0,0.0,0.0,0.0,0.0,0.0,8.0,0.0,0.0,1.0,,-4.0,0.0,-4.0,300.0,2",
    ]
    with pytest.raises(FileNotFoundError, match="no KPI files of MP"):
        plans.clipped_kpis(spark, source)


def test_left_join_keeps_members_without_data_records(spark, landing):
    feeds = Feeds(spark, landing)
    joined_df = join_data(
        members_of(feeds), aggregate_monthly_data(feeds.data()), how="left"
    )
    assert {row.msisdn[-1]: row.data for row in joined_df.collect()} == {
        "1": 120.5,
        "2": 0,
        "3": 0,
        "7": 8,
    }


def test_weekly_series_run_from_11_october_to_28_november(spark, landing, out):
    plans.weekly_kpi_export(spark, landing, output_dir=out)
    assert sorted(read_output_lines(out / "circle=KL" / "kpi=local_og")) == [
        "9000000001,0.0,0.0,9.0,10.0,0.0,0.0,0.0",
        "9000000003,2.0,0.0,0.0,0.0,0.0,0.0,0.0",
    ]


def test_half_unit_amount_counts_as_zero_recharge(spark, landing):
    counts_df = plans.zero_recharge_subscribers(spark, landing)
    assert sorted(counts_df.collect()) == [("KL", 1, 1, 8), ("MP", 0, 0, 0)]


def test_control_totals_drop_short_lines_and_accept_extra_fields(spark, landing):
    assert sorted(plans.feed_control_totals(spark, landing).collect()) == [
        ("data", "KL", "2014-12", 5, 5, 4, 203.5),
        ("recharge", "KL", "2014-12", 14, 13, 8, 603),
        ("voice", "KL", "2014-12", 6, 5, 2, 34),
    ]
