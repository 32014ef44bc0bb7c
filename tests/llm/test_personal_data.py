"""Tests for PII detection: patterns and decoding against brute force, and tagging of unseen text.

All names, addresses, numbers and credentials are synthetic test data.
"""

import random
import re
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from packlens.llm.crf import ChainModel, SparseMatrix
from packlens.llm.personal_data import (
    Span,
    evaluate_tagger,
    find_personal_data,
    fit_tagger,
    redact,
)
from packlens.llm.personal_examples import EXAMPLES_SCHEMA, generate_synthetic_examples
from packlens.llm.personal_patterns import find_pattern_spans
from packlens.llm.queries import personal_data_report
from packlens.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_random_text,
    read_sample_rows,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(generate_synthetic_examples(spark))


def reference_pii_matches(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(digits[::-2]) + sum(
                2 * d - 9 * (d > 4) for d in digits[-2::-2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def redacted(spark, tagger, texts):
    rows_by_id = collect_by_id(
        find_personal_data(with_conflicting_columns(documents(spark, texts)), tagger)
    )
    return [rows_by_id[doc_id].redacted for doc_id in range(len(texts))]


def test_guarded_patterns_match_reference_patterns():
    rng, seen_kinds = random.Random(5), set()
    fragments = [
        *"a_@..-+ (é7",
        "a@b.c",
        "1.2",
        "255.",
        "256",
        "0",
        "4111",
        "4111 1111 1111 1111",
        "٣",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(12)))
        expected = list(reference_pii_matches(text))
        assert list(find_pattern_spans(text)) == expected
        seen_kinds.update(kind for kind, *_ in expected)
    assert seen_kinds == set(REFERENCE_PATTERNS)


def test_decode_returns_highest_scoring_path():
    rng = np.random.default_rng(0)
    model = ChainModel(None, rng.normal(size=(3, 3)))
    lengths = rng.integers(1, 7, 60)
    chain_ids = np.repeat(range(60), lengths)
    emissions = rng.normal([2, 0, 0], 3, (len(chain_ids), 3))
    decoded = model.decode(emissions, chain_ids)
    for chain_id, length in enumerate(lengths):
        scores = {
            path: emissions[chain_ids == chain_id][range(length), path].sum()
            + sum(
                model.transitions[transition] for transition in pairwise([0, *path, 0])
            )
            for path in product(range(3), repeat=length)
        }
        assert tuple(decoded[chain_ids == chain_id]) == max(scores, key=scores.get)


def test_training_learns_label_transitions():
    token_types = np.array([[1, 0, 0, 3, 2, 0, 0, 3] * 20])
    labels = np.array([1, 1, 1, 0, 2, 2, 2, 0] * 20)
    identity = SparseMatrix(np.arange(4), np.arange(4), np.ones(4), 4, 4)
    model = ChainModel.fit(identity, token_types, labels, np.full(40, 4))
    decoded = model.decode(
        model.emissions(identity, token_types), np.repeat(range(40), 4)
    )
    assert decoded.tolist() == labels.tolist()


def test_tagger_detects_pii_missed_by_patterns(spark, tagger):
    expected = {
        "Ask Mrs. Okafor, or call (212) 555-0147.": "Ask Mrs. [NAME], or call [PHONE].",
        "😀 at 221 Baker Street since 1999": "😀 at [ADDRESS] since 1999",
        "My SSN is 000-12-3456 now": "My SSN is [NATIONAL_ID] now",
        'set token = "0b96a8c8d79c4a5085c919698889f59b" ok': 'set token = "[SECRET]" ok',
        "IBAN XX15123456780123456789 of Herr Müller": "IBAN [BANK_ACCOUNT] of Herr [NAME]",
        "ann@example.com, 192.0.2.1, 4111 1111 1111 1111": "[EMAIL], [IP], [CARD]",
    }
    assert redacted(spark, tagger, list(expected)) == list(expected.values())


def test_tagger_generalizes_to_unseen_synthetic_examples(spark, tagger):
    unseen = (
        generate_synthetic_examples(spark, per_entry=20, seed=1)
        .toArrow()
        .combine_chunks()
    )
    predicted_kinds = [
        [span.kind for span in spans] for spans in tagger.spans(unseen["text"].chunk(0))
    ]
    expected_kinds = [
        [span["kind"] for span in spans] for spans in unseen["spans"].to_pylist()
    ]
    assert (
        np.mean(
            [
                predicted == expected
                for predicted, expected in zip(predicted_kinds, expected_kinds)
            ]
        )
        > 0.98
    )


def test_evaluation_counts_fully_covered_and_overlapping_spans(spark, tagger):
    examples = [
        ("a@example.com or b@example.com", [("email", 0, 13)]),
        ("see c@example.com!", [("email", 0, 17), ("name", 17, 18)]),
        ("192.0.2.1", None),
    ]
    assert sorted(
        evaluate_tagger(
            create_local_dataframe(spark, examples, EXAMPLES_SCHEMA), tagger
        ).collect()
    ) == [
        ("email", 2, 3, 2 / 3, 0.5),
        ("ip", 0, 1, 0, None),
        ("name", 1, 0, None, 0),
    ]


def test_non_pii_and_edge_case_texts_are_not_redacted(spark, tagger):
    texts = [
        *EDGE_CASE_TEXTS,
        "Fixed in commit 9fceb02d0ae598e95dc970b74767f19372d61af8 on 2020-01-05, version 2.1.3",
        "The Street was empty. Name three rivers of New York.",
        "The name of the file is bound to a name. The search ends there.",
        "seconds = clock.split(total) and rows = [0, 31, 28, 31] or x == 4",
        "4511 75 53984 981082 9238 3327 47 287616 205038",
        "Not an account: XX00123456780123456789",
        "Not a card: 4111111111111112, not an address: 300.1.2.3",
        "1" * 500_000 + " " + "a" * 500_000 + " @",
    ]
    assert redacted(spark, tagger, texts) == [text or "" for text in texts]


def test_ordinary_word_sequences_produce_no_false_positives(tagger):
    words = "word word, word. Word Word, Word. A WORD WORD!! Word### | 2.0.".split()
    texts = [
        " ".join(sequence)
        for count in (1, 2, 3, 4)
        for sequence in product(words, repeat=count)
    ]
    texts += [f"{word} " * 300 for word in words]
    assert [
        text for text, spans in zip(texts, tagger.spans(pa.array(texts))) if spans
    ] == []


def test_detects_pii_at_end_of_long_text_in_each_duplicate_row(spark, tagger):
    text = generate_random_text(1, 300_000) + " Mr. Lindqvist"
    rows = find_personal_data(
        documents(spark, [text] * 2, ids=[None] * 2), tagger
    ).collect()
    assert [row.spans for row in rows] == [
        [("name", len(text) - 9, len(text), True)]
    ] * 2
    assert find_personal_data(documents(spark, []), tagger).isEmpty()


def test_redact_merges_overlapping_spans():
    spans = [Span("ip", 2, 4), Span("phone", 1, 3), Span("card", 4, 5)]
    assert redact("abcdef", spans) == "a[PHONE][CARD]f"


@pytest.mark.parametrize(
    "examples", [[], [(None, None), ("a b", [None, (None, 0, 1)])]]
)
def test_untrained_tagger_redacts_only_pattern_matches(spark, examples):
    untrained_tagger = fit_tagger(
        create_local_dataframe(spark, examples, EXAMPLES_SCHEMA)
    )
    assert redacted(spark, untrained_tagger, ["Mr. Ek, ek@example.com"]) == [
        "Mr. Ek, [EMAIL]"
    ]


def test_report_includes_reference_matches_without_false_positives_in_prose(
    spark, sample_dir
):
    rows_by_id = collect_by_id(personal_data_report(spark, sample_dir))
    for document in read_sample_rows(sample_dir):
        row, expected = rows_by_id[document["doc_id"]], list(
            reference_pii_matches(document["text"])
        )
        serialized_spans = [":".join(map(str, span)) for span in expected]
        assert row[1:5] == tuple(
            sum(s[0] == kind for s in expected) for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9]|AKIA", document["text"])
        assert "secret" in row.spans or 'token = "' not in document["text"]
