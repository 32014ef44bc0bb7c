"""Test reconciliation of loaded tables with the landing zone. Records and errors are synthetic."""

import pytest

from packlens import Prepared, TextLanding, plans

ONE = "0555000001,2014-11-01,14"
OTHER = "0555000002,2014-11-01,25"
BAD = "0555000003,never,5"
# Delivery day -> (lines at load time, lines after the load, expected reconciliation result).
DELIVERIES = {
    10: ([ONE, OTHER, BAD], [BAD, OTHER, f"{ONE},unread"], (3, 2, 1, "matched")),
    11: ([ONE, OTHER], [ONE, OTHER.replace(",25", ",26")], (2, 2, 0, "changed")),
    12: ([ONE, ONE], [OTHER, OTHER], (2, 2, 0, "changed")),
    13: ([BAD], [BAD.replace("never", "later")], (1, 0, 1, "changed")),
    14: ([ONE, BAD], [ONE, OTHER], (2, 1, 1, "changed")),
    15: ([ONE], [ONE, ONE], (2, 1, 0, "grown")),
    16: ([ONE, BAD], [ONE], (1, 1, 1, "shrunk")),
    17: ([ONE, BAD], [], (0, 1, 1, "purged")),
    18: ([], [ONE], (1, 0, 0, "pending")),
}


def write_landing_file(landing_dir, day, lines):
    (landing_dir / f"KL_recharge_201411{day}").write_text("\n".join(lines))
    return TextLanding(f"{landing_dir}/{{circle}}_{{feed}}_*")


def run_reconciliation(spark, source, **options):
    result_df = plans.load_reconciliation(
        spark, source, feed_names=["recharge"], **options
    )
    return {row.file_date.day: row[3:] for row in result_df.collect()}


def test_classifies_file_changes_after_load(spark, tmp_path):
    out_dir = tmp_path / "out"
    for day, (original_lines, _, _) in DELIVERIES.items():
        landing = write_landing_file(tmp_path, day, original_lines)
    assert {
        row[-1]
        for row in run_reconciliation(spark, landing, output_dir=out_dir).values()
    } == {"matched"}

    for day, (_, updated_lines, _) in DELIVERIES.items():
        write_landing_file(tmp_path, day, updated_lines)
    paths_before = sorted(out_dir.rglob("*"))
    actual = run_reconciliation(spark, Prepared(landing, ingest_dir=str(out_dir)))
    assert actual == {day: expected for day, (_, _, expected) in DELIVERIES.items()}
    assert sorted(out_dir.rglob("*")) == paths_before


def test_table_loaded_with_different_layout_is_reported_as_changed(spark, tmp_path):
    landing = write_landing_file(tmp_path, 10, [f"{ONE},50"])
    out_dir = f"{tmp_path}/out"
    custom_layouts = {"recharge": {"KL": {"positions": {"denomination": 3}}}}
    source = Prepared(landing, ingest_dir=out_dir, layouts=custom_layouts)
    assert run_reconciliation(spark, source) == {10: (1, 0, 0, "pending")}
    plans.recharge_ingest(spark, landing, output_dir=out_dir)
    assert run_reconciliation(spark, source) == {10: (1, 1, 0, "changed")}


def test_rejects_feed_without_ingest_job(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot reconcile"):
        plans.load_reconciliation(spark, tmp_path, feed_names=["master"])
