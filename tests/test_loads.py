"""Incremental loads track progress per file. All phone numbers and records are synthetic."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from packlens import StoredTable, TextLanding, plans
from packlens.sources import files, layouts
from tests.support import fail_on_call, write_tables

# For each job: its feed, a circle that sends it, and a valid line without the key.
LOADS = {
    plans.recharge_ingest: (layouts.RECHARGE, "KL", ",2014-11-01,14"),
    plans.voice_ingest: (layouts.VOICE, "KL", ",11-01-14" + ",1" * 12),
    plans.data_ingest: (layouts.DATA, "KL", ",20141101,5"),
    plans.decrement_ingest: (layouts.DECREMENT, "MP", ",2014-11-01,2.5"),
    plans.monthly_usage_upsert: (layouts.DATA, "KL", ",20141101,5"),
    plans.master_arpu_upsert: (layouts.ARPU, "KL", "|9|8|400"),
}


def make_text_landing(landing_dir):
    return TextLanding(f"{landing_dir}/{{circle}}_{{feed}}_*", allow_missing=True)


def write_landing_file(landing_dir, job, keys, as_text):
    """Write a landing file dated 2 November with one record per key, and return the source."""
    feed, circle, line_suffix = LOADS[job]
    lines = [f"0555{key:06d}{line_suffix}" for key in keys]
    if as_text:
        (landing_dir / f"{circle}_{feed.name}_20141102_{keys[0]}.txt").write_text(
            "\n".join(lines)
        )
        return make_text_landing(landing_dir)
    metadata = {"circle": circle, "file_date": date(2014, 11, 2)}
    rows = [
        dict(zip(feed.split_columns, line.split(",")), **metadata, line=line)
        for line in lines
    ]
    return write_tables(landing_dir, {feed.table: rows})


@pytest.fixture
def zone(tmp_path):
    (tmp_path / "landing zone").mkdir()
    return tmp_path / "landing zone"


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.mark.parametrize("as_text", [False, True])
@pytest.mark.parametrize("job", LOADS)
def test_loads_new_same_day_files_and_skips_processed_files(
    spark, zone, out, job, as_text
):
    assert (
        job(
            spark, write_landing_file(zone, job, range(5), as_text), output_dir=out
        ).count()
        == 5
    )

    for path in [path for path in zone.rglob("*") if path.is_file()]:
        path.unlink()
    assert (
        job(
            spark, write_landing_file(zone, job, range(5, 8), as_text), output_dir=out
        ).count()
        == 8
    )

    # Corrupt the processed files so that rereading one would fail or quarantine its records.
    for path in [path for path in zone.rglob("*") if path.is_file()]:
        path.write_bytes(b"?" * path.stat().st_size)
    source = write_landing_file(zone, job, range(8, 15), as_text)
    assert job(spark, source, output_dir=out).count() == 15

    output_paths = sorted(out.rglob("*"))
    assert job(spark, source, output_dir=out).select("msisdn").distinct().count() == 15
    assert sorted(out.rglob("*")) == output_paths
    assert all(
        spark.read.parquet(str(path)).isEmpty() for path in out.glob("*/quarantine")
    )
    # Source file paths are recorded only in Spark's checkpoint.
    referencing_files = [
        p for p in output_paths if p.is_file() and b"landing%20zone" in p.read_bytes()
    ]
    assert referencing_files and all(
        "checkpoint" in path.parts for path in referencing_files
    )


def test_upsert_adds_second_same_day_file_to_totals(spark, zone, out):
    for _ in range(2):
        source = write_landing_file(
            zone, plans.monthly_usage_upsert, [1], as_text=False
        )
        usage_df = plans.monthly_usage_upsert(spark, source, output_dir=out)
    assert usage_df.select("data_count", "data_mb").collect() == [(2, 10)]


def test_restart_resumes_after_last_committed_month(spark, zone, out, monkeypatch):
    for file_date in ("20141102", "20141202"):
        (zone / f"KL_data_{file_date}").write_text("0555000001,20141101,5")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        fail_on_call(
            patch, files, "publish_json", lambda _, path, __: path.endswith("02.json")
        )
        plans.monthly_usage_upsert(spark, make_text_landing(zone), output_dir=out)
    assert StoredTable.open(spark, str(out)).read().first().data_mb == 5
    resumed_df = plans.monthly_usage_upsert(
        spark, make_text_landing(zone), output_dir=out
    )
    assert resumed_df.first().data_mb == 10


def test_files_are_tracked_by_path_and_loaded_once(spark, zone, out):
    job = plans.data_ingest
    job(spark, write_landing_file(zone, job, range(2), as_text=True), output_dir=out)
    write_landing_file(zone, job, range(4), as_text=True)
    job(
        spark, write_landing_file(zone, job, range(7, 10), as_text=True), output_dir=out
    )
    ingested_df = spark.read.parquet(f"{out}/data/records")
    assert sorted(ingested_df.groupBy("batch").count().collect()) == [(0, 2), (1, 3)]


def test_never_matched_pattern_raises_but_purged_landing_zone_does_not(
    spark, zone, out
):
    job = plans.data_ingest
    strict_source = TextLanding(make_text_landing(zone).pattern)
    with pytest.raises(FileNotFoundError):
        job(spark, strict_source, output_dir=out)
    job(spark, write_landing_file(zone, job, range(2), as_text=True), output_dir=out)
    next(zone.iterdir()).unlink()
    assert job(spark, strict_source, output_dir=out).count() == 2


def test_line_ids_are_unique_across_loads(spark, zone, out):
    job = plans.recharge_ingest
    for keys in (range(5, 8), range(5)):
        ingested_df = job(
            spark, write_landing_file(zone, job, keys, as_text=True), output_dir=out
        )
    assert ingested_df.select("line_id").distinct().count() == 8
    assert [int(row.msisdn[-1]) for row in sorted(ingested_df.collect())] == [
        5,
        6,
        7,
        0,
        1,
        2,
        3,
        4,
    ]


@pytest.mark.parametrize("junk_lines", [(0, 900), (900, 0), (400, 400)])
def test_upsert_keeps_latest_record_regardless_of_file_size(
    sliced_spark, zone, junk_lines
):
    sliced_spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    for file_number, junk_count in enumerate(junk_lines, 1):
        lines = ["key|9|7|400", *["junk"] * junk_count, f"key|9|{3 - file_number}|400"]
        (zone / f"KL_arpu_20141205_{file_number}").write_text("\n".join(lines))
    assert (
        plans.master_arpu_upsert(sliced_spark, make_text_landing(zone)).first().net_arpu
        == 1
    )
    sorted_rows = sorted(
        plans.monthly_arpu_extract(sliced_spark, make_text_landing(zone)).collect()
    )
    assert [row.net_arpu for row in sorted_rows] == [7, 2, 7, 1]
