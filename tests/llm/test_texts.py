"""Tests for the shared word splitting, text mapping, sampling and aggregation helpers."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from packlens.llm.tasks import MAX_GROUPS_PER_TASK, map_groups
from packlens.llm.texts import Words, map_texts, slices_by_size
from packlens.llm.training import sample_labelled_documents, sum_over_texts
from tests.llm.support import documents, with_conflicting_columns


@settings(deadline=None)
@given(st.lists(st.text("a é😀\n\0 ", max_size=12), min_size=2, max_size=6))
def test_words_and_spans_match_regex_reference(texts):
    words = Words(pa.array(texts)[1:])
    expected = [list(re.finditer(r"[^\x20\x09-\x0D]+", text)) for text in texts[1:]]
    assert words.counts.tolist() == list(map(len, expected))
    matches = [match for text_matches in expected for match in text_matches]
    assert words.strings.to_pylist() == [match[0] for match in matches]
    assert [words.character_span(i, i) for i in range(len(words))] == [
        m.span() for m in matches
    ]


def test_slices_cover_every_item_exactly_once():
    slices = slices_by_size(np.array([0, 3, 3, 50, 1, 0, 9]), 10)
    assert [(s.start, s.stop) for s in slices] == [(0, 3), (3, 6), (6, 7)]


def test_passthrough_columns_are_preserved_unless_replaced_by_output(spark):
    docs_df = with_conflicting_columns(documents(spark, [None, "ab"]))
    passthrough_cols = ["text", "score", "odd.name"]
    mapped_df = map_texts(
        docs_df,
        lambda texts: [list(map(len, texts.to_pylist()))],
        "score long",
        passthrough_cols,
    )
    assert mapped_df.columns == ["text", "odd.name", "score"]
    assert mapped_df.collect() == [(None, "other", 0), ("ab", "other", 2)]


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    invalid_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert map_texts(invalid_df, lambda texts: [texts], "read string").collect() == [
        (1, "a�b")
    ]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs_df = documents(
        spark, ["text"] * 1000, langs=["rare"] * 20 + ["common"] * 970 + [None] * 10
    )

    def collect_sample(df):
        labels_df = df.selectExpr("doc_id", "lang AS label")
        return sorted(
            sample_labelled_documents(df, labels_df, 100, balanced=True).collect()
        )

    sampled_rows = collect_sample(docs_df)
    assert [row.label for row in sampled_rows] == ["rare"] * 20 + ["common"] * 80
    assert collect_sample(docs_df.repartition(5)) == sampled_rows


def test_matrices_are_summed_across_partitions(spark):
    def add_batch(total, batch):
        np.add.at(total.ravel(), batch["doc_id"].to_numpy() * 7 % total.size, 1)

    total = sum_over_texts(
        documents(spark, [""] * 6000).repartition(5), add_batch, (30, 100)
    )
    assert (total == 2).all()


def test_partition_count_scales_with_group_count(spark):
    df = spark.range(4000).selectExpr("id AS group")
    mapped_df = map_groups(
        df, lambda group: group.select(["group"]), "group long", 4000
    )
    assert mapped_df.rdd.getNumPartitions() == 4000 // MAX_GROUPS_PER_TASK
