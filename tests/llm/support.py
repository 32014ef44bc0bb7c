"""Helpers for small document tables. All texts, including the malformed ones, are synthetic."""

import random

import pyarrow.parquet as pq

from packlens.session import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two words",
    "12345 --- !!!",
    "nul\0inside and no-break spaces\x1c\x85here",
    "ÉCOLE İstanbul Kelvin ΣΊΣΥΦΟΣ Straße é",
    "😀 日本語の文 😀 العربية",
    "x" * 5000,
]

# Column names that the operators use internally, plus names that need quoting.
CONFLICTING_COLUMN_NAMES = """
    score lang_pred fingerprint component_id spans redacted row copy pool label place words
    failures kept item_id similarity start part count _0 odd.name
""".split()


def documents(spark, texts, ids=None, langs=None):
    """Create a documents DataFrame from ``texts``, numbered from 0 unless ``ids`` is given."""
    ids, langs = ids or range(len(texts)), langs or [None] * len(texts)
    rows = [
        (doc_id, text, lang, "web", len(text or ""))
        for doc_id, text, lang in zip(ids, texts, langs)
    ]
    return create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'other' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_random_text(
    seed, num_words, syllables=("ka", "lo", "mi", "ne", "su", "tra", "vé", "zo")
):
    """Generate random words; texts from different seeds share no long word sequences."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def read_sample_rows(data_dir, table="documents"):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_by_id(df):
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
