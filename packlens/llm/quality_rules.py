"""Heuristic quality rules, backed by a table of per-document metrics and failure bitmasks.

The texts are scanned once. Policies and rule ablations then read only the metrics table, which
stores a few numbers per document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.llm.texts import ASCII_SPACE, Words, map_texts
from packlens.session import resolve_output_dir

SYMBOLS = "#*$%&|<>"

# Three doubling steps extend single words to the 8-grams used to measure repetition.
WINDOW_STEPS = (1, 2, 4)

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letter_words",
    "n_capital_words",
)

# Maps each rule name to its SQL failure condition. A rule's position determines its bit in the
# persisted ``failures`` bitmask, so new rules must be appended at the end.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "few_letters": "100 * n_letter_words < 60 * n_words",
    "shouting": "100 * n_capital_words > 50 * n_words",
}

RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a text must pass."""

    version: str
    rules: Sequence[str]

    def __post_init__(self):
        if unknown := set(self.rules) - set(RULES):
            raise ValueError(f"unknown rules: {sorted(unknown)}")

    def violations(self) -> Column:
        """Return the ``failures`` bitmask restricted to this policy's rules."""
        return F.col("failures").bitwiseAND(
            sum(RULE_BITS[name] for name in set(self.rules))
        )


BASE_POLICY = Policy("v1", ("too_short", "repeated_passages"))
STANDARD_POLICY = Policy("v2", tuple(RULES))


def build_quality_metrics(
    documents: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Compute per-document metrics, write them as Parquet to a new directory and return them.

    The output has one row per input row, including duplicates: ``doc_id``, the metrics, and a
    ``failures`` bitmask with one bit set per failed rule. Words are split on ASCII whitespace.

    - ``word_chars``: code points in words; ``n_symbols``: those among ``#*$%&|<>``.
    - ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words in 8-grams that occur more than once in the text.
    - ``n_letter_words``: words containing a letter; ``n_capital_words``: all-uppercase words.

    All metrics are 0 for null or empty text, which fails only ``too_short``. Texts are never
    truncated, other columns are ignored, and empty input returns an empty table.
    """
    counts_df = map_texts(
        documents, _measure_texts, ", ".join(f"{name} long" for name in MEASUREMENTS)
    )
    failures = sum(
        F.expr(condition).cast("long") * RULE_BITS[name]
        for name, condition in RULES.items()
    )
    metrics_df = counts_df.withColumn("failures", failures)
    output_path = resolve_output_dir(
        documents.sparkSession, output_dir, "quality_ledger"
    )
    metrics_df.write.parquet(output_path)
    return documents.sparkSession.read.schema(metrics_df.schema).parquet(output_path)


def apply_policy(metrics: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the ``kept`` flag, comma-separated ``failed_rules`` and ``policy`` version columns."""
    violations = policy.violations()
    failed_rules = [
        F.when(violations.bitwiseAND(bit) != 0, name) for name, bit in RULE_BITS.items()
    ]
    return metrics.withColumns(
        {
            "kept": violations == 0,
            "failed_rules": F.concat_ws(",", *failed_rules),
            "policy": F.lit(policy.version),
        }
    )


def compute_rule_ablations(
    metrics: DataFrame, policies: Sequence[Policy] = (BASE_POLICY, STANDARD_POLICY)
) -> DataFrame:
    """Compute the effect of removing each ``rule`` from each ``policy``.

    ``failing`` counts documents that fail the rule, and ``kept`` those that pass the whole policy.
    ``regained`` counts those that fail only this rule of the policy, and ``regained_words`` their
    words. ``also_failed`` is a bitmask of the other rules that every failing document also fails,
    which make this rule redundant.
    """
    failure_counts_df = metrics.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    ablation_cases = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(name).alias("rule"),
            F.lit(RULE_BITS[name]).cast("long").alias("bit"),
            policy.violations().alias("violations"),
        )
        for policy in policies
        for name in policy.rules
    ]
    return (
        failure_counts_df.select(
            "documents", "words", F.inline(F.array(*ablation_cases))
        )
        .groupBy("policy", "rule")
        .agg(
            F.expr("sum(if(violations & bit != 0, documents, 0)) AS failing"),
            F.expr("sum(if(violations = 0, documents, 0)) AS kept"),
            F.expr("sum(if(violations = bit, documents, 0)) AS regained"),
            F.expr("sum(if(violations = bit, words, 0)) AS regained_words"),
            F.expr(
                "bit_and(violations ^ bit) FILTER (WHERE violations & bit != 0) AS also_failed"
            ),
        )
    )


def _measure_texts(texts: pa.Array) -> list[np.ndarray]:
    words = Words(texts)
    vocabulary, word_ids = words.numbered()

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return words.totals(vocab_values.to_numpy(zero_copy_only=False)[word_ids])

    symbols = Words(texts, lambda char: char in SYMBOLS)
    n_lines, n_distinct_lines = _count_lines(texts)
    metrics = {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(vocabulary)),
        "n_symbols": symbols.totals(pc.binary_length(symbols.strings).to_numpy()),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": words.totals(_repeated_window_mask(word_ids, words.owners)),
        "n_lines": n_lines,
        "n_letter_words": sum_per_text(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_capital_words": sum_per_text(pc.utf8_is_upper(vocabulary)),
    }
    return [metrics[name] for name in MEASUREMENTS]


def _count_lines(texts: pa.Array) -> np.ndarray:
    """Count the total and distinct non-blank lines in each text."""
    lines_by_text = (text.split("\n") for text in texts.to_pylist())
    non_blank_lines = (
        [line for line in lines if line.strip(ASCII_SPACE)] for lines in lines_by_text
    )
    return np.array([(len(lines), len(set(lines))) for lines in non_blank_lines]).T


def _repeated_window_mask(word_ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words in any 8-gram that occurs more than once in its text.

    Uses prefix doubling: identical n-grams within a text share an id, and unique ones get -1. Each
    doubled n-gram is keyed by the ids of its halves, so few candidates survive the first steps.
    """
    n_words = len(word_ids)

    def encode_repeats(positions: np.ndarray, keys: np.ndarray) -> np.ndarray:
        codes = pa.array(keys).dictionary_encode().indices.to_numpy()
        ngram_ids = np.full(n_words, -1)
        ngram_ids[positions] = np.where(np.bincount(codes)[codes] > 1, codes, -1)
        return ngram_ids

    ngram_ids = encode_repeats(np.arange(n_words), text_indices * n_words + word_ids)
    for step in WINDOW_STEPS:
        both_repeat = (ngram_ids[:-step] >= 0) & (ngram_ids[step:] >= 0)
        positions = np.flatnonzero(
            both_repeat & (text_indices[:-step] == text_indices[step:])
        )
        ngram_ids = encode_repeats(
            positions, ngram_ids[positions] * n_words + ngram_ids[positions + step]
        )
    repeat_mask = ngram_ids >= 0
    for step in WINDOW_STEPS:
        repeat_mask[step:] = repeat_mask[step:] | repeat_mask[:-step]
    return repeat_mask
