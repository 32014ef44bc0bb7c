"""Jobs support custom file layouts per run. All phone numbers and records are synthetic."""

import json
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from packlens import Prepared, TextLanding, plans, streaming
from packlens.cli import main
from packlens.functions.parsing import date_form, may_be_in_month, parse_date
from packlens.session import create_local_dataframe
from packlens.sources.layouts import KL_COUNTERS
from tests.support import assert_matches_sql, read_output_lines, write_tables

LAYOUTS = {
    "recharge": {
        "KL": {
            "separator": ";",
            "date_form": "dd/MM/yyyy",
            "positions": {"denomination": 0, "msisdn": 3},
            "min_fields": 5,
        },
        "MP": {"separator": "||"},
    },
    "voice": {
        "KL": {"separator": "\t", "positions": {"roaming": 4, "sms": 2}},
        "MP": {
            "date_form": "yyMMdd",
            "positions": {"msisdn": 3, "sms": 0, "total_og": 2},
        },
    },
    "data": {"KL": {"date_form": "yyyy-MM-dd"}},
    "master": {
        "KL": {"separator": " ", "positions": {"aon": 0, "net_arpu": 2, "msisdn": 1}}
    },
}
FILES = {
    "KL_recharge": [
        "14;3/11/2014 10:00;x;+910555000001;",
        "50;30/11/2014;x;0555000001;;longer",
        "25;11/03/2014;x;0555000001;in March",
        "25;03/11/2014;x;0555000001",
        "25;2014-11-03;x;0555000001;",
    ],
    "MP_recharge": [
        "0555000002||WEB,1||2014-11-09||49",
        "0555000002,WEB,2014-11-09,29",
    ],
    "KL_voice": ["0555000001\t11-05-14\t2\tjunk\t7"] * 2
    + ["0555000001\t11-05-14\t9\t\tjunk"],
    "MP_voice": [",141105,6,0555000002", "3,141106,1,0555000002,longer", "3,141106,1"],
    "KL_data": ["0555000001,2014-11-07,5", "0555000001,20141107,9"],
    "MP_data": ["0555000002,3G,2014-11-07,800"],
    "KL_master": ["400 0555000001 30"],
    "MP_master": ["0555000002,-4,200"],
}
# Expected rows, with the roaming, sms and total_og counters.
KPI_ROWS = [
    ("KL", "0555000001", "14", 14, 4, 0, 5, 50, 14, 1, 1, 30, 400),
    ("MP", "0555000002", "49", 0, 3, 7, 800, 0, 49, 0, 1, -4, 200),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("own_layouts")
    for name, lines in FILES.items():
        (landing_dir / name).write_text("\n".join(lines))
    return Prepared(TextLanding(f"{landing_dir}/{{circle}}_{{feed}}*"), layouts=LAYOUTS)


def test_kpis_and_reports_use_configured_counters(spark, source, tmp_path):
    kpis_df = plans.subscriber_kpis(spark, source, output_dir=tmp_path / "kpis")
    assert kpis_df.columns[3:7] == ["roaming", "sms", "total_og", "data"]
    assert sorted(kpis_df.collect()) == KPI_ROWS
    assert read_output_lines(tmp_path / "kpis" / "circle=KL") == [
        "0555000001,14,14.0,4.0,0.0,5.0,50.0,14.0,1,1,30.0,400"
    ]
    for report_source in source, Prepared("not read", kpi_dir=tmp_path / "kpis"):
        report_df = plans.combo_report(spark, report_source).select(
            "local_og", "sms", "data_in_mb"
        )
        assert report_df.collect() == [(0, 4, 5)]


def test_cli_loads_layouts_from_file(spark, source, tmp_path):
    (tmp_path / "layouts.json").write_text(json.dumps(LAYOUTS))
    options = [
        "--layouts",
        f"{tmp_path}/layouts.json",
        "--result",
        f"{tmp_path}/result",
    ]
    main(["subscriber_kpis", source.source.pattern, "--circles", "KL", *options])
    row_without_total = KPI_ROWS[0][:5] + KPI_ROWS[0][6:]
    assert spark.read.parquet(f"{tmp_path}/result").collect() == [row_without_total]


def test_audit_ingest_and_streaming_jobs_use_custom_layouts(spark, source, tmp_path):
    flags = plans.recharge_line_flags(spark, source).orderBy("line_id").collect()
    assert [row.field_count for row in flags] == [5, 6, 5, 4, 5, 4, 1]
    assert [row.status for row in flags] == [
        "ok",
        "ok",
        "ok",
        "short",
        "bad_date",
        "ok",
        "short",
    ]

    ingested_df = plans.voice_ingest(spark, source, output_dir=tmp_path)
    assert ingested_df.groupBy().sum("roaming", "sms", "total_og").collect() == [
        (14, 7, 7)
    ]
    kpis_df = plans.subscriber_kpis(spark, replace(source, ingest_dir=tmp_path))
    assert sorted(kpis_df.collect()) == KPI_ROWS
    with pytest.raises(ValueError, match="other settings"):
        plans.voice_ingest(spark, source.source, output_dir=tmp_path)

    totals_df = streaming.stream_monthly_voice(spark, source).select(
        "circle", "sms", "total_og"
    )
    assert sorted(totals_df.collect()) == [("KL", 4, 0), ("MP", 3, 7)]


def test_reordered_fields_with_matching_layout_give_same_result(
    spark, odd_dir, odd_tables, tmp_path
):
    def reverse_fields(row):
        return row | {
            f"f{25 - i}": row[f"f{i}"] for i in range(2, 24) if row["circle"] == "KL"
        }

    voice_rows = list(map(reverse_fields, odd_tables["voice_records"]))
    positions = {name: 25 - position for name, position in KL_COUNTERS.items()}
    source = Prepared(
        write_tables(tmp_path, {**odd_tables, "voice_records": voice_rows}),
        layouts={"voice": {"KL": {"positions": positions}}},
    )
    assert_matches_sql(
        plans.subscriber_kpis(spark, source), plans.subscriber_kpis, odd_dir
    )


@pytest.mark.parametrize(
    "pattern, valid, invalid",
    [
        (
            "dd/MM/yyyy",
            ["09/02/2016", "9/2/2016 10:00"],
            ["30/02/2016", "09/02/0000", "9/2/16"],
        ),
        (
            "MM.dd.yy",
            ["02.09.16", "2.9.16 x\n"],
            ["02-09-16", "02.09.2016", " 02.09.16"],
        ),
        ("ddMMyyyy", ["09022016"], ["9022016", "20160209", "", None]),
    ],
)
def test_custom_date_formats_accept_only_valid_dates(spark, pattern, valid, invalid):
    df = create_local_dataframe(
        spark, [(text,) for text in valid + invalid], "text string"
    )
    date_format = date_form(pattern)
    text_col = F.col("text")
    actual = df.select(
        parse_date(text_col, date_format), may_be_in_month(text_col, date_format, 2)
    ).collect()
    assert actual[: len(valid)] == [(date(2016, 2, 9), True)] * len(valid)
    assert [day for day, _ in actual[len(valid) :]] == [None] * len(invalid)


@pytest.mark.parametrize(
    "layouts, complaint",
    [
        ({"calls": {}}, "unknown feeds"),
        ({"decrement": {"KL": {}}}, "unknown circles"),
        ({"data": {"KL": {"delimiter": ";"}}}, "unknown layout settings"),
        ({"data": {"KL": {"positions": {"volume": 3}}}}, "unknown fields"),
        ({"data": {"KL": {"positions": {"data": -1}}}}, "whole numbers"),
        ({"data": {"KL": {"date_form": "dd-dd-yy"}}}, "unknown date form"),
        ({"master": {"KL": {"date_form": "yyyyMMdd"}}}, "has no date"),
        ({"voice": {"KL": {"positions": {"net_arpu": 3}}}}, "cannot name"),
        ({"voice": {"KL": {"positions": {"a b": 3}}}}, "cannot name"),
    ],
)
def test_rejects_invalid_layouts_before_reading(layouts, complaint):
    with pytest.raises(ValueError, match=complaint):
        Prepared("not read", layouts=layouts)
