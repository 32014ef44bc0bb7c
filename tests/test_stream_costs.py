"""Micro-batch write volume scales with batch size, not table size. All records are synthetic."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from packlens import TextLanding, streaming
from packlens.streaming import state
from tests.support import assert_matches_sql, filter_tables, write_tables

LINES = {
    "recharge": ",2014-11-03,14",
    "voice": ",11-03-14" + ",1" * 12,
    "data": ",20141104,5",
}
JOBS_WITH_TOTALS = [
    streaming.stream_daily_pack_sales,
    streaming.stream_monthly_voice,
    streaming.stream_pack_data_use,
    streaming.stream_recharge_state,
]


def count_rows_written(directory):
    return sum(
        pq.read_metadata(path).num_rows for path in directory.rglob("part-*.parquet")
    )


def count_rows_written_for_one_record(spark, base_dir, job):
    """Load 100,000 subscribers, then count the rows written for one more record per feed."""
    landing = TextLanding(f"{base_dir}/{{circle}}_{{feed}}_*")
    out = base_dir / "out"
    for feed, line_suffix in LINES.items():
        lines = (f"0555{key:06d}{line_suffix}" for key in range(100_000))
        (base_dir / f"KL_{feed}_1").write_text("\n".join(lines))
    job(spark, landing, output_dir=out)
    initial_count = count_rows_written(out)

    for feed, line_suffix in LINES.items():
        (base_dir / f"KL_{feed}_2").write_text(
            "0555000007" + line_suffix.replace("03", "04")
        )
    assert job(spark, landing, output_dir=out).count() in (100_000, 100_001)
    assert initial_count >= 100_000
    return count_rows_written(out) - initial_count


@pytest.mark.parametrize(
    "job", [*JOBS_WITH_TOTALS[1:], streaming.stream_recharge_dedup]
)
def test_single_record_update_to_large_table_writes_few_rows(spark, tmp_path, job):
    assert 1 <= count_rows_written_for_one_record(spark, tmp_path, job) <= 4


def test_single_record_update_rewrites_one_spell_bucket(spark, tmp_path):
    row_count = count_rows_written_for_one_record(
        spark, tmp_path, streaming.stream_activity_spells
    )
    assert row_count == pytest.approx(100_000 / 16, rel=0.05)


@pytest.mark.parametrize("job", JOBS_WITH_TOTALS)
def test_state_snapshots_do_not_change_results(
    spark, odd_tables, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(state, "BATCHES_PER_SNAPSHOT", 2)
    days = {date(2014, 10, 29) + timedelta(offset) for offset in range(11)}
    tables = filter_tables(odd_tables, lambda row: row.get("file_date") in days)
    for batch in range(5):
        source = write_tables(
            tmp_path / "in", {n: rows[batch::5] for n, rows in tables.items()}
        )
        result_df = job(spark, source, output_dir=tmp_path / "out")
    assert_matches_sql(result_df, job, source)
    scanned_dirs = {"/".join(path.split("/")[-5:-3]) for path in result_df.inputFiles()}
    assert scanned_dirs == {"snapshots/batch=000000003", "changes/batch=000000004"}
