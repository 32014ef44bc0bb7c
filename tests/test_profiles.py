"""Test field profiles against hand-computed results. Phone numbers and records are synthetic."""

from packlens import Prepared, TextLanding, plans


def test_profiles_every_field_of_file_with_unknown_schema(spark, tmp_path):
    lines = [
        "13/11/2014 10:00|+9990555000001|1.5||01/02/2014|20141101|née",
        "1/11/2014| 0555000002 |-3||03/04/2014|20141131|7",
        "31/11/2014|555|NaN||05/06/2014|20141102",
        "",
    ]
    (tmp_path / "export").write_text("\n".join(lines) + "\n", encoding="utf-8")
    profile_df = plans.delimited_file_profile(spark, f"{tmp_path}/ex*", separator="|")
    assert sorted(profile_df.collect()) == [
        (0, 0, 1, 3, 0, 0, None, None, 16, 2, "dd/MM/yyyy", "date"),
        (1, 0, 0, 3, 2, 2, 555, 555000002, 14, 0, "", "phone"),
        (2, 0, 0, 3, 2, 0, -3, 1.5, 3, 0, "", "number"),
        (3, 0, 3, 0, 0, 0, None, None, 0, 0, "", "blank"),
        (4, 0, 0, 3, 0, 0, None, None, 10, 3, "dd/MM/yyyy,MM/dd/yyyy", "date"),
        (5, 0, 0, 3, 3, 0, 20141101, 20141131, 8, 2, "yyyyMMdd", "date"),
        (6, 0, 0, 2, 1, 0, 7, 7, 3, 0, "", "text"),
    ]


def test_detects_schema_drift_per_delivery(spark, tmp_path):
    lines = {
        10: "0555000001,2014-11-09,14",
        11: "0555000001,14,2014-11-10",
        12: "0555000001,11/11/2014,14",
        14: "14;13/11/2014;0555000001",
    }
    for day, line in lines.items():
        (tmp_path / f"KL_recharge_201411{day}").write_text(line)
    landing = TextLanding(f"{tmp_path}/{{circle}}_{{feed}}_*", allow_missing=True)

    def get_mismatched_fields(source):
        rows = plans.feed_field_profile(spark, source, per_delivery=True).filter(
            "NOT fits"
        )
        return sorted(
            (row.file_date.day, row.field, row.kind) for row in rows.collect()
        )

    assert get_mismatched_fields(landing) == [
        (11, "denomination", "date"),
        (11, "event_date", "number"),
        (12, "event_date", "date"),
        (14, "denomination", "lacking"),
        (14, "event_date", "lacking"),
        (14, "msisdn", "text"),
    ]
    positions = {"denomination": 0, "msisdn": 2}
    custom_layout = {
        "separator": ";",
        "date_form": "dd/MM/yyyy",
        "positions": positions,
    }
    custom_source = Prepared(landing, layouts={"recharge": {"KL": custom_layout}})
    assert {day for day, _, _ in get_mismatched_fields(custom_source)} == {10, 11, 12}
