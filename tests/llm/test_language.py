"""Language identification tests using exact kernel ridge regression and held-out documents."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from packlens.llm.language import NgramHasher, fit_language_model, identify_languages
from packlens.llm.queries import document_languages, held_out, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_random_text,
    read_sample_rows,
    with_conflicting_columns,
)

SYLLABLES = {
    "aa": ("ka", "lo", "mi"),
    "bb": ("shé", "ur", "ka"),
    "cc": ("да", "нет", "мы"),
}
LANGS = [*SYLLABLES] * 12
TEXTS = [
    generate_random_text(seed, 2 + seed, SYLLABLES[lang])
    for seed, lang in enumerate(LANGS)
]


@pytest.fixture(scope="module")
def model(spark):
    langs = [*LANGS, "aa", "aa", "aa", None]
    docs_df = documents(spark, [*TEXTS, TEXTS[0], None, "12", "zz"], langs=langs)
    return fit_language_model(with_conflicting_columns(docs_df), landmarks=20)


def compute_kernel_matrix(texts, other_texts):
    def extract_ngrams(text):
        normalised = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
        return {
            normalised[pos : pos + n]
            for n in (1, 2, 3)
            for pos in range(len(normalised) - n + 1)
        }

    other_ngrams = list(map(extract_ngrams, other_texts))
    rows = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in other_ngrams]
        for a in map(extract_ngrams, texts)
    ]
    return np.array(rows)


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    fitted_model = fit_language_model(
        documents(spark, TEXTS, langs=LANGS), spectrum=NgramHasher(3, 20)
    )
    unseen_texts = ["KALO, mimi... shéur!", "дамы 12 нет", "ka"]
    targets = np.array(LANGS)[:, None] == np.array(fitted_model.languages)
    dual_coef = np.linalg.solve(
        compute_kernel_matrix(TEXTS, TEXTS) + 0.05 * np.eye(len(TEXTS)), targets
    )
    assert fitted_model.outputs(pa.array(unseen_texts)) == pytest.approx(
        compute_kernel_matrix(unseen_texts, TEXTS) @ dual_coef, abs=0.01
    )


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    predictions = collect_by_id(document_languages(spark, sample_dir))
    held_out_rows = [
        row
        for row in read_sample_rows(sample_dir)
        if predictions[row["doc_id"]].held_out
    ]
    assert 200 < len(held_out_rows) < 300
    assert (
        np.mean(
            [
                predictions[row["doc_id"]].lang_pred == row["lang"]
                for row in held_out_rows
            ]
        )
        > 0.98
    )


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_by_id(
        identify_languages(
            with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)), model
        )
    )
    assert [i for i, row in sorted(predictions.items()) if row[1:] == ("und", 0)] == [
        0,
        1,
        2,
        5,
    ]
    assert all(0 <= row.score <= 1 for row in predictions.values())
    assert predictions[8].score < 0.5


def test_long_text_is_not_truncated_and_duplicates_get_same_prediction(spark, model):
    text = "1 " * 1_000_000 + generate_random_text(99, 30, SYLLABLES["cc"])
    docs_df = documents(spark, [text] * 2, ids=[None] * 2)
    first, second = identify_languages(docs_df, model).collect()
    assert first == second and first.lang_pred == "cc" and first.score > 0.9


def test_model_without_training_labels_predicts_undetermined(spark, model):
    empty_model = fit_language_model(documents(spark, []))
    assert identify_languages(documents(spark, ["kalo"]), empty_model).collect() == [
        (0, "und", 0)
    ]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_language_ties_are_broken_alphabetically(spark):
    docs_df = documents(spark, ["same"] * 2, langs=["yy", "xx"])
    assert identify_languages(docs_df, fit_language_model(docs_df)).first()[1:] == (
        "xx",
        0.5,
    )


def test_held_out_labels_do_not_affect_predictions(spark, sample_dir, tmp_path):
    masked_lang = F.when(held_out(), "zz").otherwise(F.col("lang"))
    relabelled_df = read_table(spark, sample_dir, "documents").withColumn(
        "lang", masked_lang
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        collect_by_id(document_languages(spark, data_dir))
        for data_dir in (sample_dir, tmp_path)
    )
    assert after == before
