"""Tests for quality metrics against a Python reference, and for policies and rule ablations."""

import random
import re
from collections import Counter

import pytest

from packlens.llm.quality_rules import (
    BASE_POLICY,
    RULE_BITS,
    RULES,
    Policy,
    apply_policy,
    build_quality_metrics,
    compute_rule_ablations,
)
from packlens.llm.queries import quality_rule_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_random_text,
    read_sample_rows,
    with_conflicting_columns,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Synthetic texts, keyed by the rules they fail.
TEXTS_BY_FAILED_RULE = {
    "": generate_random_text(1, 20),
    "too_short": generate_random_text(1, 19),
    "repeated_passages": f"{generate_random_text(1, 8)} {generate_random_text(2, 37)} {generate_random_text(1, 8)}",
    "many_symbols": generate_random_text(1, 40).replace(" ", "## "),
    "repeated_lines": generate_random_text(1, 40) + "\nmenu" * 5,
    "odd_word_length": " ".join(f"{n}" + "x" * 20 for n in range(30)),
    "few_letters": " ".join(map(str, range(100, 140))),
    "shouting": generate_random_text(1, 40).upper(),
    "too_short,shouting": "STOP NOW",
}


def reference_quality_metrics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    return build_quality_metrics(documents(spark, list(TEXTS_BY_FAILED_RULE.values())))


def test_metrics_match_reference(spark, sample_dir):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(["a ", "é# ", "a\n", "\r\n"], k=n)) for n in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_random_text(1, 200_000) + " " + generate_random_text(1, 9),
        *["a " * 8] * 2,
    ]
    texts += [row["text"] for row in read_sample_rows(sample_dir)]
    rows_by_id = collect_by_id(
        build_quality_metrics(with_conflicting_columns(documents(spark, texts)))
    )
    assert [rows_by_id[i][1:6] for i in range(len(texts))] == [
        reference_quality_metrics(t or "") for t in texts
    ]


def test_policies_apply_only_their_own_rules_to_shared_metrics(ledger):
    standard_rows = sorted(apply_policy(ledger).collect())
    base_rows = sorted(apply_policy(ledger, BASE_POLICY).collect())
    assert [row.failed_rules for row in standard_rows] == list(TEXTS_BY_FAILED_RULE)
    assert [row.doc_id for row in standard_rows if row.kept] == [0]
    assert [row.doc_id for row in base_rows if not row.kept] == [1, 2, 8]
    assert (standard_rows[0].policy, base_rows[0].policy) == ("v2", "v1")


def test_ablations_match_policy_with_rule_removed(ledger):
    ablations = {
        row.rule: row
        for row in compute_rule_ablations(ledger).filter("policy = 'v2'").collect()
    }
    for rule in RULES:
        ablated_df = apply_policy(
            ledger, Policy("trial", [name for name in RULES if name != rule])
        )
        assert (
            ablations[rule].kept + ablations[rule].regained
            == ablated_df.filter("kept").count()
            == 2
        )
    assert ablations["too_short"][2:] == (2, 1, 1, 19, 0)
    (shouting_row,) = (
        compute_rule_ablations(ledger.filter("doc_id = 8"))
        .filter("rule = 'shouting'")
        .collect()
    )
    assert (shouting_row.regained, shouting_row.also_failed) == (
        0,
        RULE_BITS["too_short"],
    )


def test_standard_policy_drops_junk_without_rejecting_more_good_documents_than_base(
    spark, sample_dir
):
    rows_by_id = collect_by_id(quality_rule_verdicts(spark, sample_dir))
    labels = read_sample_rows(sample_dir, "labels")
    good, junk = (
        [rows_by_id[row["doc_id"]] for row in labels if row["quality"] == q]
        for q in (1, 0)
    )
    assert all(row.kept != row.base_failed for row in good)
    assert sum(row.kept for row in junk) <= 0.05 * len(junk)


def test_metrics_keep_null_and_duplicate_rows_and_handle_empty_input(spark, tmp_path):
    metrics_df = build_quality_metrics(
        documents(spark, [None] * 2, ids=[None] * 2), str(tmp_path / "ledger")
    )
    assert metrics_df.collect() == [(None, *[0] * 8, RULE_BITS["too_short"])] * 2
    assert spark.read.parquet(str(tmp_path / "ledger")).count() == 2
    assert compute_rule_ablations(build_quality_metrics(documents(spark, []))).isEmpty()


def test_policy_rejects_unknown_rule():
    with pytest.raises(ValueError, match="unknown rules"):
        Policy("v3", ["too_long"])
