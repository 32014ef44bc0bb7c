"""Tests for text scans, exports, landing zones and stored tables."""

import csv
import os
from dataclasses import replace
from datetime import UTC, date, datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from packlens import Feeds, StoredTable, TextLanding, plans, streaming
from packlens.session import ensure_shared_dir, create_local_dataframe
from packlens.sources import delimited, files, layouts
from packlens.sources.batches import BatchTable
from packlens.sources.sinks import write_delimited
from tests.support import (
    FEEDS,
    assert_matches_sql,
    assert_same_rows,
    fail_on_call,
    read_output_lines,
)

SCHEMA = "month string, key string, amount bigint"


@pytest.fixture
def text_files(tmp_path):
    (tmp_path / "feed_1.txt").write_text('a|1.5|x\n"b|2|\nshort|3\n\n')
    (tmp_path / "feed_2.txt").write_text("c|junk|z|more\n")
    (tmp_path / "other.txt").write_text("d|4|w\n")
    return f"{tmp_path}/feed_*"


def test_scan_reads_matching_files_and_ignores_quotes(spark, text_files):
    rows = delimited.scan_delimited(spark, text_files, "|").collect()
    assert sorted(row.fields for row in rows) == [
        [""],
        ['"b', "2", ""],
        ["a", "1.5", "x"],
        ["c", "junk", "z", "more"],
        ["short", "3"],
    ]


def test_empty_separator_does_not_split_lines(spark, text_files):
    rows = delimited.scan_delimited(spark, text_files, "").collect()
    assert len(rows) == 5 and all(row.fields == [row.line] for row in rows)


def test_feed_rejects_invalid_lines_and_parses_valid_lines(spark, text_files):
    feed = replace(
        layouts.ARPU,
        fields={"note": layouts.TEXT, "amount": layouts.NUMBER},
        layouts={"KL": layouts.Layout({"note": 2, "amount": 1})},
    )
    feeds = Feeds(spark, TextLanding({feed.name: {"KL": text_files}}))
    assert sorted(feeds.rejected(feed).select("line", "reason").collect()) == [
        ("", "short"),
        ("c|junk|z|more", "bad_number"),
        ("short|3", "short"),
    ]
    assert sorted(feeds.valid(feed).select("amount", "note").collect()) == [
        (1.5, "x"),
        (2.0, ""),
    ]


def test_rejects_glob_for_unknown_feed():
    with pytest.raises(ValueError, match="unknown feeds"):
        TextLanding({"decrement": {"KL": "/in/*"}})


def test_scan_baskets_reads_variable_length_lines(spark, tmp_path):
    large_basket = [str(item) for item in range(5000)]
    (tmp_path / "baskets").write_text("149,14,14\n\n25,\n" + ",".join(large_basket))
    baskets = delimited.scan_baskets(spark, str(tmp_path)).collect()
    assert sorted(row["items"] for row in baskets) == [
        large_basket,
        ["149", "14"],
        ["25"],
    ]


@pytest.mark.parametrize(
    "path, day",
    [
        ("2014-10/usage_20141106_87_623959569.dat", date(2014, 11, 6)),
        ("day=2014-11-06/part-0", date(2014, 11, 6)),
        (
            "2014-11/part-00000-20150101-2016-4abc-8abc-201701011abc.txt",
            date(2014, 11, 1),
        ),
        ("undated/part-0", date(2020, 5, 4)),
    ],
)
def test_file_date_is_parsed_from_path_with_mtime_fallback(spark, tmp_path, path, day):
    file = tmp_path / "arpu" / "KL" / path
    file.parent.mkdir(parents=True)
    file.write_text("key|1|2|3")
    os.utime(file, (0, datetime(2020, 5, 4, 12, tzinfo=UTC).timestamp()))
    landing = TextLanding(f"{tmp_path}/{{feed}}/{{circle}}/*/*")
    assert plans.monthly_arpu_extract(spark, landing).first().file_date == day


def test_raises_when_feed_has_no_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        plans.monthly_arpu_extract(
            spark, TextLanding(f"{tmp_path}/{{feed}}_{{circle}}*")
        )


@pytest.fixture(scope="module")
def odd_text(tmp_path_factory, odd_tables):
    """Write the dirty feeds to a landing zone with one text file per delivery."""
    landing_dir = tmp_path_factory.mktemp("text")
    for feed in FEEDS:
        for row in odd_tables[feed.table]:
            line = row.get("line") or ",".join(
                row.get(name) or "" for name in feed.split_columns
            )
            circle = row.get("circle") or next(iter(feed.layouts))
            with (landing_dir / f"{circle}_{feed.name}_{row.get('file_date')}").open(
                "a"
            ) as file:
                print(line, file=file)
    return TextLanding(f"{landing_dir}/{{circle}}_{{feed}}_*")


@pytest.mark.parametrize(
    "job",
    [
        plans.late_data_restatement,
        plans.master_arpu_upsert,
        plans.profile_change_by_combo,
        plans.usage_decrement_kpis,
    ],
)
def test_text_and_parquet_inputs_give_same_results(spark, odd_dir, odd_text, job):
    assert_matches_sql(job(spark, odd_text), job, odd_dir)


def test_reads_partitioned_landing_tables(spark, odd_dir, tmp_path):
    voice_df = spark.read.parquet(f"{odd_dir}/voice_records.parquet")
    voice_df.write.partitionBy("circle", "file_date").parquet(
        f"{tmp_path}/voice_records.parquet"
    )
    for job in (plans.voice_ingest, streaming.stream_monthly_voice):
        assert_matches_sql(job(spark, tmp_path), job, odd_dir)


def test_exports_never_overwrite(spark, tmp_path):
    (tmp_path / "precious").write_text("kept")
    with pytest.raises(AnalysisException, match="already exists"):
        write_delimited(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious").read_text() == "kept"


def test_profile_export_matches_returned_rows(spark, odd_dir, tmp_path):
    rows = plans.profile_snapshot_extract(
        spark, odd_dir, output_dir=tmp_path / "out"
    ).collect()
    for snapshot in ("pre", "post"):
        exported_rows = csv.reader(
            read_output_lines(tmp_path / "out" / f"snapshot={snapshot}")
        )
        assert_same_rows(
            exported_rows, [row[2:] for row in rows if row.snapshot == snapshot]
        )


def test_decrement_export_contains_all_ten_columns(spark, odd_dir, tmp_path):
    rows = plans.usage_decrement_kpis(
        spark, odd_dir, output_dir=tmp_path / "out"
    ).collect()
    exported_rows = csv.reader(read_output_lines(tmp_path / "out"))
    assert_same_rows(
        [(*line[:2], *map(float, line[2:])) for line in exported_rows], rows
    )


def test_shared_dir_uses_configured_checkpoint_dir(spark):
    configured_dir = spark.conf.get("spark.checkpoint.dir", None) or ensure_shared_dir(
        spark
    )
    assert configured_dir.rstrip("/") in ensure_shared_dir(spark)
    assert configured_dir.removeprefix("file:") in spark.sparkContext.getCheckpointDir()


def test_cluster_never_falls_back_to_local_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture
def table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "a table"), SCHEMA, ["month"])
    initial_df = create_local_dataframe(
        spark, [("10", "007", 1), ("11", "007", 2)], SCHEMA
    )
    table.replace(None, initial_df, {"batch": 1})
    return table


def reopen_table(table):
    return StoredTable.open(table.spark, table.root)


def add_up(rows):
    return rows.groupBy("month", "key").agg(F.sum("amount").alias("amount"))


def test_merge_rewrites_only_affected_partitions(spark, table):
    october_files = table.read(["month=10"]).inputFiles()
    updates_df = create_local_dataframe(
        spark, [("11", "007", 5), ("12", "8", 1)], SCHEMA
    )
    table.merge(updates_df, add_up, {"batch": 2})
    table = reopen_table(table)
    assert sorted(table.read().collect()) == [
        ("10", "007", 1),
        ("11", "007", 7),
        ("12", "8", 1),
    ]
    assert table.read(["month=10"]).inputFiles() == october_files
    assert table.marks == {"batch": 2}


def test_interrupted_merge_leaves_table_unchanged(spark, table, monkeypatch):
    fail_on_call(monkeypatch, files, "publish_json", lambda *_: True)
    with pytest.raises(InterruptedError):
        table.merge(
            create_local_dataframe(spark, [("11", "007", 5)], SCHEMA),
            add_up,
            {"batch": 2},
        )
    table = reopen_table(table)
    assert sorted(table.read().collect()) == [("10", "007", 1), ("11", "007", 2)]
    assert table.marks == {"batch": 1}
    assert len(table.superseded_folders()) == 1


def test_replace_where_with_empty_input_clears_partition(spark, table):
    table.replace_where(
        F.col("month") == "11", create_local_dataframe(spark, [], SCHEMA)
    )
    assert reopen_table(table).read().collect() == [("10", "007", 1)]


def test_replace_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="month=10"):
        table.replace(
            ["month=11"], create_local_dataframe(spark, [("10", "8", 1)], SCHEMA)
        )
    assert reopen_table(table).read().count() == 2


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path, monkeypatch):
    table = BatchTable(spark, str(tmp_path), SCHEMA, ["month"])
    assert table.read().isEmpty() and table.last_batch() == -1
    for batch_id, rows in (0, [("11", "a", 1)]), (0, [("11", "a", 1)]), (9, []):
        table.append(create_local_dataframe(spark, rows, SCHEMA), batch_id)
    last_batch_df = create_local_dataframe(spark, [("12", "b", 2)], SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_on_call(patch, files, "publish_draft", lambda *_: True)
        table.append(last_batch_df, 10)
    assert spark.read.parquet(table.root).select("key").collect() == [("a",)]
    table.append(last_batch_df, 10)
    assert sorted(table.read().collect()) == [("11", "a", 1), ("12", "b", 2)]
    assert table.last_batch() == 10 and table.read([9, 10]).count() == 1


def test_rejects_existing_table_with_different_schema(spark, table):
    with pytest.raises(ValueError, match="another table"):
        StoredTable(spark, table.root, "month string, other int", ["month"])


def test_rejects_commit_from_stale_writer(spark, table):
    updates_df = create_local_dataframe(spark, [("12", "8", 1)], SCHEMA)
    reopen_table(table).merge(updates_df, add_up)
    with pytest.raises(FileExistsError):
        table.merge(updates_df, add_up)
    assert reopen_table(table).read().count() == 3
