"""Stateful jobs can be rerun, interrupted and resumed without losing or duplicating rows.

All phone numbers and records are synthetic.
"""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from packlens import (
    ParquetLanding,
    Prepared,
    StoredTable,
    Study,
    TextLanding,
    plans,
    streaming,
)
from packlens.sources import files
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    fail_on_call,
    query_to_pandas,
    filter_tables,
    write_tables,
)


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def in_november(row):
    return row.get("file_date", date(2014, 11, 1)).month == 11


def fail_before_commit(monkeypatch, suffix):
    """Inject a failure just before a job publishes the commit file whose path ends in `suffix`."""
    fail_on_call(
        monkeypatch, files, "publish_json", lambda _, path, __: path.endswith(suffix)
    )


@pytest.mark.parametrize(
    "job",
    [
        plans.recharge_ingest,
        plans.voice_ingest,
        plans.data_ingest,
        plans.monthly_usage_upsert,
        plans.master_arpu_upsert,
    ],
)
def test_out_of_order_load_recovers_from_failure(
    spark, odd_tables, tmp_path, monkeypatch, job
):
    source = write_tables(tmp_path / "in", filter_tables(odd_tables, in_november))
    out = tmp_path / "out"
    assert_matches_sql(job(spark, source, output_dir=out), job, source)

    write_tables(source, filter_tables(odd_tables, lambda row: not in_november(row)))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        # Ingests fail between their two table writes; upserts fail before the first merge commits.
        fail_on_call(
            patch, files, "publish_draft", lambda _, __, path: "quarantine" not in path
        )
        job(spark, source, output_dir=out)
    job(spark, source, output_dir=out)

    mtimes_before = get_file_mtimes(out)
    assert_matches_sql(job(spark, source, output_dir=out), job, source)
    assert get_file_mtimes(out) == mtimes_before


def test_jobs_read_ingested_tables_without_parsing(
    spark, odd_dir, odd_tables, tmp_path
):
    for ingest in (plans.recharge_ingest, plans.voice_ingest, plans.data_ingest):
        ingest(spark, odd_dir, output_dir=tmp_path / "typed")
    raw_tables = {
        name: odd_tables[name] for name in ("subscriber_master", "decrement_records")
    }
    source = Prepared(
        write_tables(tmp_path / "in", raw_tables), ingest_dir=tmp_path / "typed"
    )
    for job in (plans.subscriber_kpis, plans.basket_export, plans.weekly_kpi_export):
        assert_matches_sql(job(spark, source), job, odd_dir)


def test_reports_reuse_stored_kpis_only_if_settings_match(spark, odd_dir, tmp_path):
    plans.subscriber_kpis(spark, odd_dir, output_dir=tmp_path / "kpis")
    source = Prepared("not read", kpi_dir=tmp_path / "kpis")
    for job in (plans.loss_making_combos, plans.clipped_kpis):
        assert_matches_sql(job(spark, source), job, odd_dir)
    assert plans.segment_elbow(spark, source, max_k=2).count() == 2
    with pytest.raises(ValueError, match="other settings"):
        plans.combo_report(spark, source, study=Study(month=10))
    with pytest.raises(ValueError, match="other settings"):
        plans.combo_report(spark, replace(source, plain={"KL": [10]}))


def test_ingests_delivery_split_across_two_files(spark, odd_tables, tmp_path):
    lines = odd_tables["recharge_lines"]
    for chunk in (lines[:500], lines[500:]):
        source = write_tables(tmp_path / "in", {"recharge_lines": chunk})
        ingested_df = plans.recharge_ingest(spark, source, output_dir=tmp_path / "out")
    assert_matches_sql(ingested_df, plans.recharge_ingest, source)
    assert_quarantined(spark, source, f"{tmp_path}/out/recharge/quarantine")


def assert_quarantined(spark, source, quarantine_path):
    """Assert that the table holds exactly the invalid raw recharge lines and their reasons."""
    invalid_pdf = query_to_pandas(source, "FROM checked_recharges WHERE status <> 'ok'")
    expected = invalid_pdf[["line_id", "line", "status"]]
    quarantine_df = spark.read.parquet(quarantine_path).select(
        "line_id", "line", "reason"
    )
    assert_same_rows(quarantine_df.collect(), expected.itertuples(index=False))


def test_backfill_rerun_overwrites_only_requested_month(spark, odd_dir, tmp_path):
    def run_backfill(**options):
        df = plans.monthly_kpi_backfill(spark, odd_dir, output_dir=tmp_path, **options)
        return dict(df.groupBy("event_month").count().collect()), set(df.inputFiles())

    counts, paths = run_backfill()
    new_counts, new_paths = run_backfill(months=["2014-11"], min_aon=1500)
    assert 0 < new_counts.pop("2014-11") < counts.pop("2014-11")
    assert new_counts == counts
    assert all("event_month=2014-11" in path for path in paths ^ new_paths)


def test_restatement_matches_full_recompute_and_is_idempotent(spark, odd_dir, tmp_path):
    plans.late_data_restatement(spark, odd_dir, output_dir=tmp_path)
    restated_df = StoredTable.open(spark, f"{tmp_path}/restated").read()
    assert_matches_sql(restated_df, plans.subscriber_kpis, odd_dir)
    mtimes_before = get_file_mtimes(tmp_path)
    rerun_df = plans.late_data_restatement(spark, odd_dir, output_dir=tmp_path)
    assert_matches_sql(rerun_df, plans.late_data_restatement, odd_dir)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_resumed_study_recomputes_only_uncommitted_outputs(
    spark, odd_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_commit(patch, "MP/kpis/finished.json")
        plans.monthly_study_run(spark, odd_dir, output_dir=tmp_path)
    next((tmp_path / "MP" / "kpis" / "attempt-1").glob("part-*")).write_text(
        "half a li"
    )
    mtimes_after_failure = get_file_mtimes(tmp_path)

    resumed_df = plans.monthly_study_run(spark, odd_dir, output_dir=tmp_path)
    assert_matches_sql(resumed_df, plans.monthly_study_run, odd_dir)
    mtimes_after_resume = get_file_mtimes(tmp_path)
    assert mtimes_after_failure.items() <= mtimes_after_resume.items()
    assert [path.parent.name for path in tmp_path.glob("*/*/attempt-2")] == ["kpis"]

    rerun_df = plans.monthly_study_run(spark, odd_dir, output_dir=tmp_path)
    assert rerun_df.collect() == resumed_df.collect()
    with pytest.raises(ValueError, match="other settings"):
        plans.monthly_study_run(
            spark, odd_dir, study=Study(month=10), output_dir=tmp_path
        )
    assert get_file_mtimes(tmp_path) == mtimes_after_resume


def test_study_rejects_unknown_circle_before_writing(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="unknown circle"):
        plans.monthly_study_run(
            spark, odd_dir, circles=["KL", "XX"], output_dir=tmp_path
        )
    assert not get_file_mtimes(tmp_path)


@pytest.mark.parametrize("name", streaming.__all__)
def test_streams_handle_late_data_and_batch_replay(
    spark, odd_tables, tmp_path, monkeypatch, name
):
    """Run three batches that each span all dates; the second is written but not checkpointed."""
    job = getattr(streaming, name)
    out = tmp_path / "out"
    static_tables = {"subscriber_master"} | (
        {"recharge_lines"} if "cohort" in name else set()
    )
    batches = [
        {
            table: rows[index::3]
            for table, rows in odd_tables.items()
            if table not in static_tables
        }
        for index in range(3)
    ]
    source = write_tables(tmp_path / "in", {**odd_tables, **batches[0]})
    job(spark, source, output_dir=out)

    original_publish = files.publish_draft

    def publish_then_fail(*args):
        original_publish(*args)
        raise InterruptedError("stopped by the test")

    write_tables(source, batches[1])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(files, "publish_draft", publish_then_fail)
        job(spark, source, output_dir=out)

    write_tables(source, batches[2])
    assert_matches_sql(job(spark, source, output_dir=out), job, source)
    if job is streaming.stream_daily_pack_sales:
        assert_quarantined(spark, source, f"{out}/quarantine")
    if job is streaming.stream_activity_spells:
        published_dirs = StoredTable.open(spark, f"{out}/spells").folders()
        assert_matches_sql(spark.read.parquet(*published_dirs), job, source)


def test_late_record_merges_two_spells_across_months(spark, tmp_path):
    for day in ("10-27-14", "11-10-14", "11-03-14"):
        record = {
            "circle": "KL",
            "raw_msisdn": "0555000001",
            "event_date": day,
            "f6": "2",
        }
        write_tables(tmp_path, {"voice_records": [record]})
    landing = ParquetLanding(str(tmp_path), files_per_batch=1)
    spells_df = streaming.stream_activity_spells(spark, landing)
    assert spells_df.collect() == [
        ("KL", "0555000001", date(2014, 10, 27), date(2014, 11, 10), 3, 6)
    ]


def test_stream_joins_across_month_boundary_regardless_of_file_age(spark, tmp_path):
    landing = TextLanding(f"{tmp_path}/{{circle}}_{{feed}}_*")

    def ingest_file(name, line):
        (tmp_path / name).write_text(line)
        if name.endswith("2"):
            os.utime(tmp_path / name, (0, time.time() - 90 * 86_400))
        matches_df = streaming.stream_pack_data_use(
            spark, landing, output_dir=tmp_path / "out"
        )
        return sorted(matches_df.select("denomination", "records", "data_mb").collect())

    assert ingest_file("KL_data_1", "0555000001,20141102,5") == []
    assert ingest_file("KL_recharge_1", "0555000001,2014-10-31,14") == [(14, 1, 5)]
    assert ingest_file("KL_data_2", "0555000001,20141101,2") == [(14, 2, 7)]
    assert ingest_file("KL_recharge_2", "0555000001,2014-10-15,25") == [(14, 2, 7)]


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    record = {
        "circle": "KL",
        "raw_msisdn": "0555000001",
        "event_date": "11-03-14",
        "f2": "2",
    }
    source = write_tables(tmp_path / "in", {"voice_records": [record]})
    out = tmp_path / "out"
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streaming.stream_monthly_voice,
            spark,
            source,
            output_dir=out,
            interval="1 second",
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_tables(source, {"voice_records": [record]})
            query.processAllAvailable()
        finally:
            query.stop()
        assert future.result().select("records", "sms").collect() == [(2, 4)]


def test_stream_rejects_table_written_under_another_checkpoint(
    spark, odd_dir, tmp_path
):
    streaming.stream_recharge_dedup(spark, odd_dir, output_dir=tmp_path / "first")
    shutil.copytree(tmp_path / "first" / "recharges", tmp_path / "second" / "recharges")
    with pytest.raises(StreamingQueryException, match="checkpoint is gone"):
        streaming.stream_recharge_dedup(spark, odd_dir, output_dir=tmp_path / "second")
