"""Decontamination tests using injected benchmark items and a reference Smith-Waterman alignment."""

import random
import re
from pydoc_data.topics import topics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from packlens.llm.alignment import align, banded_scores, score_upper_bound
from packlens.llm.benchmark_index import index_benchmark
from packlens.llm.contamination import (
    find_benchmark_matches,
    flag_contaminated,
    summarise_item_leakage,
)
from packlens.llm.queries import benchmark_item_leaks, contamination_report
from packlens.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    generate_random_text,
    read_sample_rows,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"
SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal = scores[i, j] + (2 if item[i] == passage[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


def run_contamination_check(spark, texts, items, ids=None):
    docs_df = with_conflicting_columns(documents(spark, texts, ids))
    benchmark_df = create_local_dataframe(spark, items, ITEMS_SCHEMA).selectExpr(
        "*", "1 AS doc_id", "2 AS item"
    )
    return flag_contaminated(docs_df, find_benchmark_matches(docs_df, benchmark_df))


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES)
def test_alignment_matches_reference(item, passage):
    alignment = align(np.array(item), np.array(passage), 1)
    assert (alignment.score if alignment else 0) == reference_alignment_score(
        item, passage
    )
    if alignment:
        assert (
            reference_alignment_score(
                item, passage[alignment.first : alignment.last + 1]
            )
            == alignment.score
        )
        assert (
            reference_alignment_score(
                item, passage[alignment.first + 1 : alignment.last + 1]
            )
            < alignment.score
        )


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, st.lists(st.integers(0, 8), max_size=20), st.integers(1, 12))
def test_upper_bound_never_prunes_passages_that_reach_min_score(
    item, passage, min_score
):
    best_score = reference_alignment_score(item, passage)
    sequences = (np.array(item), np.array(passage))
    assert score_upper_bound(*sequences) >= best_score
    assert (align(*sequences, min_score) is not None) == (best_score >= min_score)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=7), SEQUENCES)
def test_full_width_band_matches_reference_score(item, passage):
    padded = np.pad(np.array(passage, int), len(item), constant_values=-1)
    assert banded_scores(np.array([item]), padded[None]) == [
        reference_alignment_score(item, passage)
    ]


def test_upper_bound_is_low_when_item_words_are_far_apart():
    assert score_upper_bound(np.arange(0, 200, 4), np.arange(200)) == 2


def test_edited_copy_scores_match_brute_force_alignment(sliced_spark):
    rng = random.Random(4)
    items = [generate_random_text(100 + n, 16 + 4 * n).split() for n in range(6)]

    def apply_random_edits(words, rate):
        edits = (
            [word] if rng.random() > rate else rng.choice([[], ["x"], [word, "y"]])
            for word in words
        )
        return sum(edits, [])

    texts = [
        [
            *generate_random_text(n, 30).split(),
            *apply_random_edits(items[n % 6], n % 4 / 10),
            "end",
        ]
        for n in range(24)
    ]
    texts += [
        generate_random_text(n, 80).split() + items[n % 6][:6] for n in range(30, 40)
    ]
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := reference_alignment_score(item, text)) >= min(len(item), 26)
    ]
    docs_df = documents(sliced_spark, [" ".join(text) for text in texts])
    benchmark_df = create_local_dataframe(
        sliced_spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA
    )
    assert len(expected) >= 22
    assert (
        sorted(
            row[:3] for row in find_benchmark_matches(docs_df, benchmark_df).collect()
        )
        == expected
    )


def test_detects_copy_at_end_of_long_text_ignoring_case_and_punctuation(spark):
    item = generate_random_text(7, 20)
    copy = item.upper().replace(" ", "” — ")
    text = f"😀 {generate_random_text(1, 300_000)} {copy}."
    (row,) = run_contamination_check(spark, [text], [(3, item)]).collect()
    assert row[1:5] == (True, 1, 1.0, 3) and text[row.start : row.end] == copy


def test_detects_frequent_item_but_ignores_shared_boilerplate(sliced_spark):
    phrase = "which one of the following claims about the passage above is most likely to be true"
    items = [(n, f"{phrase} {generate_random_text(1000 + n, 30)}") for n in range(20)]
    texts = [
        f"{generate_random_text(n, 20)} {items[0][1] if n % 3 == 0 else phrase}"
        for n in range(600)
    ]
    contaminated_rows = (
        run_contamination_check(sliced_spark, texts, items)
        .filter("contaminated")
        .collect()
    )
    expected = [(n, 1, 0) for n in range(0, 600, 3)]
    assert (
        sorted((row.doc_id, row.n_items, row.item_id) for row in contaminated_rows)
        == expected
    )


def test_detects_duplicated_and_widely_quoted_leaks(sliced_spark):
    items = [generate_random_text(2000 + n, 60).split() for n in range(5)]
    edited = " ".join(
        "x" if pos % 4 == 3 else word for pos, word in enumerate(items[0])
    )
    duplicated, near_duplicated, quoted, widely_quoted = (
        " ".join(item[20:40]) for item in items[1:]
    )
    texts_by_item = {
        0: [f"{generate_random_text(n, 40)} {edited}" for n in range(300)],
        1: [f"{generate_random_text(300, 80)} {duplicated}"] * 300,
        2: [
            f"{generate_random_text(301, 80)} {near_duplicated} page {n}"
            for n in range(300)
        ],
        3: [f"{generate_random_text(n, 80)} {quoted}" for n in range(310, 330)],
        4: [f"{generate_random_text(n, 80)} {widely_quoted}" for n in range(400, 700)],
    }
    texts = [text for group in texts_by_item.values() for text in group]
    rows_by_id = collect_by_id(
        run_contamination_check(sliced_spark, texts, enumerate(map(" ".join, items)))
    )
    expected = [item_id for item_id, group in texts_by_item.items() for _ in group]
    assert [rows_by_id[doc_id].item_id for doc_id in range(len(texts))] == expected


@pytest.mark.parametrize(
    "kept",
    [
        pytest.param(range(20, 33), id="shortest excerpt"),
        pytest.param([pos for pos in range(32) if pos % 4 != 3], id="paraphrase"),
        pytest.param(
            [pos for pos in range(60) if pos == 0 or pos % 3],
            id="paraphrase with one seed",
        ),
    ],
)
def test_detects_partial_leak_in_300_distinct_documents(sliced_spark, kept):
    item = generate_random_text(3000, 60).split()
    # Build a synthetic leak by replacing every word whose position is not in `kept`.
    leak = [word if pos in kept else "x" for pos, word in enumerate(item)]
    texts = [
        " ".join([generate_random_text(n, 900, "bdfghjpqw"), *leak]) for n in range(300)
    ]
    benchmark_df = create_local_dataframe(
        sliced_spark, [(7, " ".join(item))], ITEMS_SCHEMA
    )
    matches = find_benchmark_matches(
        documents(sliced_spark, texts), benchmark_df
    ).collect()
    score = reference_alignment_score(item, leak)
    assert sorted(row[:3] for row in matches) == [
        (doc_id, 7, score) for doc_id in range(300)
    ]


def test_shared_passage_is_indexed_once_and_detected(sliced_spark):
    passages = {
        5: generate_random_text(1, 40),
        50: generate_random_text(2, 40),
        6: generate_random_text(3, 15),
    }
    items = [
        (
            100 * count + n,
            f"{passage} q{n} {generate_random_text(100 * count + n, 5 + min(n, 4))}",
        )
        for count, passage in passages.items()
        for n in range(count)
    ]
    texts = [
        f"{generate_random_text(n, 50)} {passage} end"
        for n, passage in passages.items()
    ]
    texts += [" ".join(passages[50].split()[10:23]), items[30][1]]
    docs_df = documents(sliced_spark, texts)
    benchmark_df = create_local_dataframe(sliced_spark, items, ITEMS_SCHEMA)
    index = index_benchmark(benchmark_df)
    matches_df = find_benchmark_matches(docs_df, index)
    best_matches = sorted(
        flag_contaminated(docs_df, matches_df).select("doc_id", "item_id").collect()
    )
    assert best_matches == list(enumerate([500, 5000, 600, 5000, 5025]))

    seed_counts = dict(index.entries.selectExpr("item_id", "size(slots)").collect())
    assert (
        seed_counts[5000] > 140
        and max(seed_counts[5000 + n] for n in range(1, 50)) < 40
    )
    leaks = {
        row.item_id: row[3:]
        for row in summarise_item_leakage(benchmark_df, index, matches_df).collect()
    }
    assert [leaks[n] for n in (5000, 5025, 5049, 504)] == [
        (3, None, 0),
        (1, 5000, 3),
        (0, 5000, 3),
        (0, 500, 1),
    ]


def test_aligns_unsegmented_scripts_by_character_and_reports_short_items(spark):
    # Synthetic questions in Chinese, Japanese and Thai, plus three that are too short to search.
    questions = [
        "下列哪一种动物在寒冷的冬天需要冬眠很长时间？",
        "次の文章の筆者が最も言いたいことは何ですか。",
    ]
    questions += ["เมืองหลวงของประเทศไทยคืออะไร", "你好吗？", "Two words", None]
    texts = [f"前文{question}後文" for question in questions[:4]]
    texts += [
        "问：下列哪一类动物在寒冷的冬天需要冬眠很长时间",
        "下列哪一种动物会飞",
        "言いたいことは何ですか",
    ]
    benchmark_df = create_local_dataframe(spark, enumerate(questions), ITEMS_SCHEMA)
    index = index_benchmark(benchmark_df)
    matches_df = find_benchmark_matches(documents(spark, texts), index)
    matches = sorted(matches_df.collect())
    assert [row[:2] for row in matches] == [(0, 0), (1, 1), (2, 2), (4, 0)]
    assert texts[0][matches[0].start : matches[0].end] == questions[0][:-1]
    leaks = sorted(summarise_item_leakage(benchmark_df, index, matches_df).collect())
    assert [row[2:4] for row in leaks] == [
        (True, 2),
        (True, 1),
        (True, 1),
        *[(False, 0)] * 3,
    ]


def test_detects_small_vocabulary_items_regardless_of_shard_count(spark):
    rng = random.Random(2)
    items = [" ".join(rng.choices("abcd", k=60)) for _ in range(300)]
    benchmark_df = create_local_dataframe(spark, enumerate(items), ITEMS_SCHEMA)
    docs_df = documents(
        spark,
        [f"{generate_random_text(n, 20)} {item}" for n, item in enumerate(items[:20])],
    )
    unsharded_index, sharded_index = (
        index_benchmark(benchmark_df, shard_words=n_words) for n_words in (10**6, 10**4)
    )
    matches_df = find_benchmark_matches(docs_df, sharded_index)
    matches = sorted(matches_df.collect())
    assert len(sharded_index.shards) == 3 and "Exchange" not in get_executed_plan(
        matches_df
    )
    assert matches == sorted(find_benchmark_matches(docs_df, unsharded_index).collect())
    assert [row[:2] for row in matches if row.similarity == 1] == [
        (n, n) for n in range(20)
    ]


def make_random_editor(rate):
    def edit(pos, word, rng):
        return [word] if rng.random() > rate else rng.choice([[], ["xx"], [word, "yy"]])

    return edit


EDITS = {
    "a fifth edited": make_random_editor(0.2),
    "half edited": make_random_editor(0.5),
    "every third replaced": lambda pos, word, _: ["xx" if pos % 3 == 2 else word],
    "every third dropped": lambda pos, word, _: [word] * (pos % 3 < 2),
    "every third inserted": lambda pos, word, _: [word, "yy"][: 1 + pos % 2],
    "every second replaced": lambda pos, word, _: ["xx" if pos % 2 else word],
}


def test_recall_on_edited_english_is_close_to_direct_alignment(spark):
    rng = random.Random(7)
    pydoc_text = " ".join(sorted(topics.values())).lower()
    paragraphs = (
        re.findall("[a-z0-9]+", text)
        for text in dict.fromkeys(pydoc_text.split("\n\n"))
    )
    items = [words[:60] for words in paragraphs if len(words) >= 15]
    copies = [
        (
            name,
            item,
            [
                new_word
                for pos, word in enumerate(item)
                for new_word in edit(pos, word, rng)
            ],
        )
        for name, edit in EDITS.items()
        for item in rng.sample(items, 150)
    ]
    texts = [
        " ".join([generate_random_text(n, 30), *words, "zz"])
        for n, (*_, words) in enumerate(copies)
    ]
    benchmark_df = create_local_dataframe(
        spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA
    )
    matched_pairs = {
        row[:2]
        for row in find_benchmark_matches(
            documents(spark, texts), benchmark_df
        ).collect()
    }
    hits_by_edit = {name: [] for name in EDITS}
    for doc_id, (name, item, words) in enumerate(copies):
        if align(np.array(item), np.array(words), min(max(len(item), 16), 26)):
            hits_by_edit[name].append((doc_id, items.index(item)) in matched_pairs)
    assert all(
        len(hits) > 20 and np.mean(hits) >= 0.95 for hits in hits_by_edit.values()
    )


def test_handles_edge_case_items_and_documents(spark):
    item = generate_random_text(7, 20)
    items = [
        (9, item),
        (4, item),
        (5, item + "!"),
        (1, None),
        (2, "Two words"),
        (None, "a b c d"),
    ]
    texts = [*EDGE_CASE_TEXTS, item, item, item, "a b c", "A b c d"]
    ids = [*range(10), 20, 20, None, 21, 22]
    rows = run_contamination_check(spark, texts, items, ids).collect()
    hits = sorted(
        (row.doc_id, row.n_items, row.item_id) for row in rows if row.contaminated
    )
    assert len(rows) == len(texts) and hits == [(20, 2, 4), (20, 2, 4), (22, 1, None)]


def test_empty_inputs_return_no_matches(spark):
    assert run_contamination_check(spark, ["a b c"], []).collect() == [
        (0, False, 0, 0, None, None, None)
    ]
    assert run_contamination_check(spark, [], [(1, "a b c")]).isEmpty()


def test_sample_report_matches_ngram_overlap_reference(spark, sample_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(item["text"])
            for item in read_sample_rows(sample_dir, "benchmark")
        )
    )
    rows_by_id = collect_by_id(contamination_report(spark, sample_dir))
    expected = {
        row["doc_id"]
        for row in read_sample_rows(sample_dir)
        if extract_ngrams(row["text"]) & benchmark_ngrams
    }
    assert (
        expected
        and {doc_id for doc_id, row in rows_by_id.items() if row.contaminated}
        == expected
    )
    leaks = benchmark_item_leaks(spark, sample_dir).collect()
    assert sum(row.n_documents for row in leaks) == sum(
        row.n_items for row in rows_by_id.values()
    )
