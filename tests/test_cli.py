"""The CLI forwards its options to the jobs."""

import json
from datetime import date

import pytest

from packlens import Prepared, Study, TextLanding, plans
from packlens.cli import JOBS, build_parser, main
from tests.support import assert_same_rows


def test_every_job_has_a_subcommand():
    usage = build_parser().format_help()
    assert all(name in usage for name in JOBS)


def test_options_are_parsed_to_parameter_types():
    parse = build_parser().parse_args
    assert parse(["weekly_kpi_export", "in", "--anchor", "2014-12-01"]).anchor == date(
        2014, 12, 1
    )
    assert parse(["approx_kpi_percentiles", "in", "--pcts", "5", "95"]).pcts == [5, 95]
    assert parse(["pack_patterns", "in", "--min-support", "0.5"]).min_support == 0.5


def test_job_uses_study_options(spark, odd_dir, tmp_path):
    options = [
        "--circles",
        "MP",
        "--study-month",
        "10",
        "--output-dir",
        f"{tmp_path}/kpis",
    ]
    main(["subscriber_kpis", odd_dir, *options, "--result", f"{tmp_path}/result"])
    assert [path.name for path in (tmp_path / "kpis").glob("circle=*")] == ["circle=MP"]
    expected_df = plans.subscriber_kpis(
        spark, odd_dir, circles=["MP"], study=Study(month=10)
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result").collect(), expected_df.collect()
    )


def test_job_supports_custom_file_patterns_and_denominations(spark, tmp_path):
    # Synthetic subscriber. With the default denominations, 50 would be plain and 14 a pack.
    lines = {
        "recharge": "0555000001,2014-11-01,14\n0555000001,2014-11-02,50",
        "voice": "0555000001,11-01-14" + ",2" * 12,
        "data": "0555000001,20141101,7",
        "master": "0555000001,30,400",
    }
    patterns = {
        feed: {"KL": f"{tmp_path}/{index}-*"} for index, feed in enumerate(lines)
    }
    for index, text in enumerate(lines.values()):
        (tmp_path / f"{index}-export.dat").write_text(text)
    expected = [("KL", "0555000001", "50", 2, 2, 2, 2, 2, 2, 7, 14, 50, 1, 1, 30, 400)]

    source = Prepared(TextLanding(patterns), plain={"KL": [10, 14]})
    assert plans.subscriber_kpis(spark, source).collect() == expected
    assert plans.pack_patterns(spark, source, mining_partitions=3).collect() == [
        ("50", 1, 1)
    ]

    (tmp_path / "files.json").write_text(json.dumps(patterns))
    options = ["--plain", "KL=10,14", "--result", f"{tmp_path}/result"]
    main(["subscriber_kpis", f"{tmp_path}/files.json", *options])
    assert spark.read.parquet(f"{tmp_path}/result").collect() == expected


def test_rejects_invalid_month_before_writing(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "monthly_study_run",
                "in",
                "--study-month",
                "13",
                "--output-dir",
                str(tmp_path),
            ]
        )
    assert "unknown month" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())
