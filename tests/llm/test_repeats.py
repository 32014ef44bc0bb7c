"""Tests for repeated passage removal against a brute-force sliding-window reference."""

import random
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from packlens.llm.queries import repeated_passage_report
from packlens.llm.repeats import remove_repeated_passages
from packlens.llm.suffix_runs import encode_run, merge_front_coded, merge_runs, sort_run
from packlens.llm.suffixes import (
    find_redundant_suffixes,
    redistribute_skewed_suffixes,
    iter_text_chunks,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    read_sample_rows,
    with_conflicting_columns,
)


def reference_repeats(texts, window):
    seen, expected = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            duplicate_mask[start : start + window] |= (
                data[start : start + window] in seen
            )
            seen.add(data[start : start + window])
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        retained_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        expected[doc_id] = (
            len(data),
            list(zip(boundaries[::2], boundaries[1::2])),
            retained_bytes,
        )
    return expected


def assert_repeats_match_reference(spark, texts, window=100, **options):
    docs_df = with_conflicting_columns(
        documents(spark, list(texts.values()), ids=list(texts))
    )
    rows = remove_repeated_passages(docs_df, window=window, **options).collect()
    assert {row.doc_id: row[1:] for row in rows} == reference_repeats(texts, window)


def make_corpus_chunk(texts):
    (chunk,) = iter_text_chunks(
        [pa.record_batch({"doc_id": range(len(texts)), "text": texts})], 100
    )
    return chunk


def common_prefix_lengths(strings):
    return [len(commonprefix(pair)) for pair in zip([b"", *strings], strings)]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=5).map(str.encode), max_size=6), min_size=1
    )
)
def test_loser_tree_merge_returns_sorted_strings_and_lcp_lengths(runs):
    runs = list(map(sorted, runs))
    front_coded_runs = [
        iter([(n, s[n:]) for n, s in zip(common_prefix_lengths(run), run)])
        for run in runs
    ]
    run_ids, lcp_lengths, strings = merge_front_coded(front_coded_runs)
    assert strings.tolist() == sorted(sum(runs, []))
    assert lcp_lengths.tolist() == common_prefix_lengths(strings)
    assert [strings[run_ids == run_id].tolist() for run_id in range(len(runs))] == runs


def test_run_encoding_round_trips():
    texts = [
        generate_random_text(seed % 3, 90).encode() + bytes(seed * 40)
        for seed in range(6)
    ]
    run, lcp_lengths = sort_run(make_corpus_chunk(texts).suffixes())
    merged, merged_lcp_lengths = merge_runs([encode_run(run)], 100)
    assert (
        merged.tobytes() == run.tobytes()
        and merged_lcp_lengths.tolist() == lcp_lengths.tolist()
    )


def test_redistribution_removes_skew_from_common_phrase():
    chunk = make_corpus_chunk(
        [
            f"{generate_random_text(n, 20)} {generate_random_text(-1, 16)} {generate_random_text(-n, 20)}"
            for n in range(2, 202)
        ]
    )
    redistributed = np.concatenate(
        list(redistribute_skewed_suffixes(*sort_run(chunk.suffixes())))
    )
    assert np.unique_counts(chunk.routes).counts.max() > 150
    assert (
        np.unique_counts(redistributed["route"][~redistributed["settled"]]).counts.max()
        == 1
    )


def test_duplicates_are_resolved_before_redistribution():
    text = generate_random_text(1, 100)
    chunk = make_corpus_chunk([text] * 100)
    redistributed = np.concatenate(
        list(redistribute_skewed_suffixes(*sort_run(chunk.suffixes())))
    )
    assert len(set(chunk.signatures())) == len(chunk.anchors) // 100
    assert (
        len(redistributed) == len(chunk.anchors) * 99 // 100 + len(text.encode()) - 99
    )


def test_repeated_character_keeps_two_resolved_suffixes_per_window():
    suffixes = make_corpus_chunk(["a" * 5099]).suffixes()
    suffixes["settled"][1:] = True
    assert (len(suffixes), len(suffixes) - len(find_redundant_suffixes(suffixes))) == (
        5000,
        101,
    )


def test_sample_deduplication_matches_reference(spark, sample_dir):
    assert_repeats_match_reference(
        spark,
        {row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir)[:300]},
    )


@pytest.mark.parametrize("window", [17, 30, 100])
def test_multilevel_merge_handles_periodic_texts_and_common_phrases(
    spark, monkeypatch, window
):
    monkeypatch.setattr("packlens.llm.repeats.CENSUS_STEP", 1)
    rng = random.Random(window)
    fragments = [generate_random_text(n, n) for n in range(1, 30)] + [
        "a" * 130,
        "ab" * 70,
        "\0" * 110,
        "é",
        "è",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(150)]
    texts += [
        generate_random_text(n, 9)
        + generate_random_text(-1, 15)
        + generate_random_text(-n, 9)
        for n in range(100, 300)
    ]
    texts += [generate_random_text(7, 60)] * 100 + EDGE_CASE_TEXTS
    ids = rng.sample(range(-(10**12), 10**12), len(texts))
    assert_repeats_match_reference(
        spark, dict(zip(ids, texts)), window, suffixes_per_merge=150, max_fan_out=6
    )


def test_match_requires_full_window_within_one_document(spark):
    passage = generate_random_text(1, 60).replace("é", "e")
    texts = [passage[:150], passage[150:], passage[100:200]]
    texts += [f"<{passage[:99]}>", f"({passage[:100]})"]
    rows = sorted(remove_repeated_passages(documents(spark, texts)).collect())
    assert [row.removed for row in rows] == [[], [], [], [], [(1, 101)]]


def test_long_text_is_deduplicated_without_truncation(spark):
    text = generate_random_text(3, 45_000)
    assert_repeats_match_reference(
        spark, {1: text + text[130_900:131_300], 2: text[-300:] + "z" * 150_000}
    )


def test_deduplicates_by_doc_id_and_drops_null_ids(spark):
    text = generate_random_text(1, 40)
    docs_df = documents(spark, [text, text, None, text], ids=[5, 5, 5, None])
    assert remove_repeated_passages(docs_df).collect() == [
        (5, len(text.encode()), [], text.encode())
    ]
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_report_counts_and_hashes_match_reference(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir)}
    assert sorted(repeated_passage_report(spark, sample_dir).collect()) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, spans, retained_bytes) in reference_repeats(
            texts, 100
        ).items()
    ]
