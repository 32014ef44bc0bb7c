"""Licence detection tests using a reference name search and edited notices."""

import math
import random
import re
from collections import Counter
from functools import cache

import pytest

from packlens.llm.licence_templates import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenceTemplate,
)
from packlens.llm.licences import count_licence_words, scan_licences
from packlens.llm.queries import licence_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    generate_random_text,
    read_sample_rows,
    with_conflicting_columns,
)

LABELS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def reference_licence_stats(text):
    words = re.findall(r"[a-z0-9\x80-\U0010FFFF]+", text.encode().lower().decode())
    matches = [
        (pos, label)
        for phrase, label in LABELS.items()
        for pos, word in enumerate(words)
        if phrase.startswith(word)
        and words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def reference_template_matches(texts):
    """Yield each text's labels and best score by trying every template at every position."""
    tokenized_texts = [
        re.findall(r"[a-z0-9\x80-\U0010FFFF]+", text.lower()) for text in texts
    ]
    doc_frequencies = Counter(word for words in tokenized_texts for word in set(words))

    def idf(word):
        return 1 + math.log((1 + len(texts)) / (1 + doc_frequencies[word]))

    @cache
    def weighted_lcs(template_words, window):
        if not template_words or not window:
            return 0
        match_score = (
            idf(window[0]) + weighted_lcs(template_words[1:], window[1:])
            if template_words[0] == window[0]
            else 0
        )
        return max(
            match_score,
            weighted_lcs(template_words[1:], window),
            weighted_lcs(template_words, window[1:]),
        )

    def find_positions(phrase, words):
        return [
            pos for pos in range(len(words)) if words[pos : pos + len(phrase)] == phrase
        ]

    def score_windows(template, words):
        for start in (
            pos - template.anchor for pos in find_positions(template.phrases[0], words)
        ):
            end = start + len(template.words) + template.slack
            window = words[max(0, start - template.slack) : end]
            is_excluded = any(
                find_positions(phrase, window) for phrase in template.exclusions
            )
            if (
                all(find_positions(phrase, window) for phrase in template.phrases)
                and not is_excluded
            ):
                yield weighted_lcs((*template.words,), (*window,)) / sum(
                    map(idf, template.words)
                )

    for words in tokenized_texts:
        matches = [
            (s, t.label)
            for t in (*NAME_TEMPLATES, *NOTICE_TEMPLATES)
            for s in score_windows(t, words)
            if s >= 0.5
        ]
        yield ",".join(sorted({label for _, label in matches})), max(
            matches, default=[0]
        )[0]


def test_labels_and_scores_match_sliding_window_reference(spark):
    rng = random.Random(9)

    def apply_random_edit(word):
        return rng.choice([*[word] * 20, "", "other", f"{word} more", f"not {word}"])

    sampled_notices = (
        " ".join(t.text for t in rng.sample(NOTICE_TEMPLATES, 1 + n % 2))
        for n in range(300)
    )
    long_notices = [
        template.text for template in NOTICE_TEMPLATES if len(template.words) > 7
    ] * 20
    texts = [
        " ".join(map(apply_random_edit, text.split()))
        for text in (*sampled_notices, *long_notices)
    ]
    rows = sorted(scan_licences(documents(spark, texts)).collect())
    labels, scores = zip(*reference_template_matches(texts))
    assert sum(0 < score < 0.999 for score in scores) > 40
    assert [row.labels for row in rows] == list(labels)
    assert [row.score for row in rows] == pytest.approx(scores, abs=1e-6)


def test_more_specific_notice_takes_precedence(spark):
    cc_notice = (
        "This work is licensed under a Creative Commons {} 4.0 International License."
    )
    expected = {
        cc_notice.format("Attribution"): "cc-by",
        cc_notice.format("Attribution-NoDerivatives"): "cc-by-nd",
        cc_notice.format("Attribution-NonCommercial"): "cc-by-nc",
        cc_notice.format("Attribution-NonCommercial-NoDerivatives"): "cc-by-nc-nd",
        cc_notice.format("Attribution-Non-Commercial-Share Alike"): "cc-by-nc-sa",
        cc_notice.format("Attribution").replace("is licensed", "is not licensed"): "",
        "CC BY-NC-ND 4.0": "cc-by,cc-by-nc-nd",
        "either CC BY-NC, CC BY-NC-SA": "cc-by,cc-by-nc,cc-by-nc-sa",
        "// SPDX-License-Identifier: GPL-2.0-only": "gpl-2.0",
        "SPDX-License-Identifier: (LGPL-2.1-or-later OR BSD-3-Clause)": "bsd,lgpl",
        "Permission is hereby granted by the authors, free of charge, to any natural or legal "
        "person obtaining a full copy of this software and its associated documentation": "mit",
    }
    rows = sorted(scan_licences(documents(spark, list(expected))).collect())
    assert [row.labels for row in rows] == list(expected.values())
    assert rows[-1].score > 0.9


def test_persisted_word_counts_avoid_extra_scan(spark, sample_dir, tmp_path):
    first_run_rows = sorted(
        licence_report(spark, sample_dir, counts_dir=tmp_path / "counts").collect()
    )
    rerun_df = licence_report(spark, sample_dir, counts_dir=tmp_path / "counts")
    assert (
        get_executed_plan(rerun_df).count("FileScan") == 1
        and sorted(rerun_df.collect()) == first_run_rows
    )

    counts_df = spark.read.parquet(f"{tmp_path}/counts")
    assert counts_df.where("word = ''").first().documents == len(first_run_rows)
    unreadable_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(raise_error('read')) AS text"
    )
    assert "labels" in scan_licences(unreadable_df, word_counts=counts_df).columns
    with pytest.raises(ValueError, match="other templates"):
        scan_licences(
            unreadable_df,
            word_counts=count_licence_words(documents(spark, []), NAME_TEMPLATES),
        )


def test_detects_licence_names_as_consecutive_words(spark, sample_dir):
    rng = random.Random(6)
    fragments = ["GNU General ", "public ", "License", "licensé ", "MIT-", "cc_", "BY"]
    fragments += ["Apache\n", " ", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(600)]
    texts += [
        *EDGE_CASE_TEXTS,
        "MİT license",
        "MIT license. " * 30_000,
        generate_random_text(1, 200_000) + " cc by",
    ]
    texts += [row["text"] for row in read_sample_rows(sample_dir)]
    scan_df = scan_licences(with_conflicting_columns(documents(spark, texts)))
    rows_by_id = collect_by_id(scan_df)
    assert [rows_by_id[doc_id][1:6] for doc_id in range(len(texts))] == [
        reference_licence_stats(t or "") for t in texts
    ]
    for row in rows_by_id.values():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0.5 <= row.score <= 1 if row.labels else row.score == 0
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", get_executed_plan(scan_df)
    )


def test_every_notice_is_recognised(spark):
    rows_by_id = collect_by_id(
        scan_licences(
            documents(
                spark,
                [f"{generate_random_text(1, 9)} {n.text}" for n in NOTICE_TEMPLATES],
            )
        )
    )
    for doc_id, notice in enumerate(NOTICE_TEMPLATES):
        assert (
            notice.label in rows_by_id[doc_id].labels.split(",")
            and rows_by_id[doc_id].score == 1
        )


def test_notice_matching_tolerates_edits_only_outside_key_phrases(spark):
    notice = next(
        template.text for template in NOTICE_TEMPLATES if template.label == "bsd"
    )
    texts = [
        notice.replace("following", "listed").replace("Redistribution and use", "Use"),
        notice.replace("conditions are met", "three conditions hold"),
        notice.replace("are permitted", "are not permitted"),
        " ".join(reversed(notice.split())),
        "source and binary forms are permitted",
    ]
    rows = sorted(scan_licences(documents(spark, texts)).collect())
    assert [row.labels for row in rows] == ["bsd", "bsd", "", "", ""]
    assert 0.5 < rows[0].score < 1


def test_handles_duplicate_rows_and_empty_input(spark):
    docs_df = documents(spark, ["cc by", "cc by", "mit license"], ids=[1, 1, None])
    assert set(scan_licences(docs_df).collect()) == {
        (1, 2, 1, 0, 0, "cc-by", "cc-by", 1),
        (None, 2, 1, 0, 0, "mit", "mit", 1),
    }
    assert scan_licences(documents(spark, [])).isEmpty()


def test_rejects_template_missing_its_key_phrases():
    with pytest.raises(ValueError, match="key phrases"):
        LicenceTemplate("own", "free for all", ("not for sale",))
