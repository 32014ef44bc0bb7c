"""Corpus pipeline tests on inputs with injected data quality issues. All PII is synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from packlens.llm.language import fit_language_model
from packlens.llm.queries import default_tokenizer
from packlens.session import create_local_dataframe
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_random_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_random_text(500, 25)
LONG_TEXT = generate_random_text(26, 100_000)
# Null, empty and very long texts, a duplicate row, and a row with a null ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, LONG_TEXT),
    (4, "kalo mi"),
    (4, "kalo mi"),
    (None, "nesu zo"),
]


def write_tables(spark, data_dir, docs_df):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_local_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def run_stage(spark, stage, rows, data_dir=None):
    """Run a stage, assert it preserves the schema, and return sorted ``(doc_id, text)`` pairs."""
    docs_df = create_local_dataframe(
        spark, rows, "doc_id long, text string"
    ).selectExpr("*", "'aa' AS lang")
    docs_df = with_conflicting_columns(docs_df)
    result_df = stage(spark, docs_df, data_dir)
    assert result_df.dtypes == docs_df.dtypes
    return sorted(
        (row[:2] for row in result_df.collect()), key=lambda row: row[0] or np.inf
    )


def test_language_stage_drops_only_texts_without_letters(spark):
    assert (
        run_stage(spark, corpus_pipeline.keep_known_languages, EDGE_CASE_ROWS)
        == EDGE_CASE_ROWS[2:]
    )


def test_dedup_stage_deduplicates_empty_texts_and_identical_rows(spark):
    deduplicated_rows = run_stage(
        spark, corpus_pipeline.drop_near_duplicates, EDGE_CASE_ROWS
    )
    assert deduplicated_rows == [(1, None), (3, LONG_TEXT), (4, "kalo mi")]


def test_decontamination_stage_keeps_empty_texts_and_fully_scans_long_texts(
    spark, tmp_path
):
    data_dir = write_tables(spark, tmp_path, documents(spark, []))
    rows = [
        *EDGE_CASE_ROWS,
        (5, f"{LONG_TEXT} {BENCHMARK_ITEM}"),
        (6, BENCHMARK_ITEM),
        (6, "clean, but under the same id"),
    ]
    assert (
        run_stage(spark, corpus_pipeline.drop_contaminated, rows, data_dir)
        == EDGE_CASE_ROWS[:-1]
    )


def test_redaction_stage_preserves_rows_and_n_chars_type(spark):
    rows = [(-1, f"{LONG_TEXT} ann@example.com"), *EDGE_CASE_ROWS]
    redact = corpus_pipeline.redact_personal_data
    assert run_stage(spark, redact, rows) == [
        (-1, f"{LONG_TEXT} [EMAIL]"),
        *EDGE_CASE_ROWS,
    ]
    rows = [(1, "ann@example.com", 15), (2, "clean", None)]
    docs_df = create_local_dataframe(
        spark, rows, "doc_id int, text string, n_chars smallint"
    )
    result_df = redact(spark, docs_df, None)
    assert result_df.dtypes == docs_df.dtypes and result_df.collect() == [
        (1, "[EMAIL]", 7),
        rows[1],
    ]


def test_packing_stage_packs_every_row(spark):
    docs_df = create_local_dataframe(spark, EDGE_CASE_ROWS, "doc_id long, text string")
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, None).selectExpr(
        "inline(pieces)"
    )
    token_counts = dict(pieces_df.groupBy("doc_id").sum("length").collect())
    assert (
        token_counts[1] == token_counts[2] == 1
        and token_counts[3] > 100_000
        and token_counts[None] > 1
    )
    assert pieces_df.filter("doc_id = 4 AND start = 0").count() == 2


def test_unlabelled_corpus_requires_fitted_model(spark, tmp_path):
    texts = [generate_random_text(n, 30) for n in range(4)]
    unlabelled_df = documents(spark, texts)
    with pytest.raises(ValueError, match="fitted language model"):
        corpus_pipeline.keep_known_languages(spark, unlabelled_df, None)
    data_dir = write_tables(spark, tmp_path, unlabelled_df.select("doc_id", "text"))
    with pytest.raises(ValueError, match="fitted language model"):
        corpus_pipeline.run(spark, data_dir)

    model = fit_language_model(documents(spark, texts, langs=["aa"] * 4))
    pieces_df = corpus_pipeline.run(spark, data_dir, language_model=model).selectExpr(
        "inline(pieces)"
    )
    assert sorted(row.doc_id for row in pieces_df.collect()) == [0, 1, 2, 3]


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    injected_texts = {
        20: None,
        21: "12345 !!!",
        22: generate_random_text(0, 2000) + " kalo",
        23: generate_random_text(1, 2000).upper().replace("É", "é"),
        24: f"{generate_random_text(24, 50)} {BENCHMARK_ITEM}",
        25: generate_random_text(25, 50) + " ann@example.com",
        26: generate_random_text(26, 100_000),
    }
    texts = {n: generate_random_text(n, 2000) for n in range(20)} | injected_texts
    ids = [*texts, 3, None]
    langs = ["aa"] * 19 + [None] * 10
    docs_df = documents(
        spark, [*texts.values(), texts[3], generate_random_text(99, 9)], ids, langs
    )
    docs_df = with_conflicting_columns(docs_df)
    packed_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, docs_df), f"{tmp_path}/out"
    )

    stage_dirs = [f"{tmp_path}/out/{name}" for name, _ in corpus_pipeline.STAGES]
    stage_dfs = [spark.read.parquet(stage_dir) for stage_dir in stage_dirs[:-1]]
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs)
    dropped_ids = [
        set(texts) - {row.doc_id for row in stage_df.collect()}
        for stage_df in stage_dfs
    ]
    assert dropped_ids == [
        {20, 21},
        {20, 21, 22, 23},
        {20, 21, 22, 23, 24},
        {20, 21, 22, 23, 24},
    ]
    retained_docs = collect_by_id(stage_dfs[-1])
    texts[25] = generate_random_text(25, 50) + " [EMAIL]"
    for doc_id, row in retained_docs.items():
        assert row[1:6] == (texts[doc_id], "aa", "web", len(texts[doc_id]), "other")

    tokenizer = Tokenizer.from_file(str(default_tokenizer()))
    expected = [
        token
        for doc_id in retained_docs
        for token in [*tokenizer.encode(texts[doc_id]).ids, 2]
    ]
    ids = [np.frombuffer(row.ids, "<u4")[: row.n_tokens] for row in packed_df.collect()]
    assert np.sort(np.concatenate(ids)).tolist() == sorted(expected)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_or_fully_filtered_corpus_returns_no_sequences(spark, tmp_path, texts):
    packed_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents(spark, texts))
    )
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
