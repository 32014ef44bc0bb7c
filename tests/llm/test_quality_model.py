"""Tests for the quality model's word vectors, calibration and accuracy on held-out labels."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from packlens.llm import quality_model
from packlens.llm.quality_model import (
    Network,
    fit_quality_model,
    pool_texts,
    score_quality,
)
from packlens.llm.queries import held_out, quality_scores, read_table
from packlens.llm.word_vectors import learn_word_vectors
from packlens.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_random_text,
    read_sample_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def reference_features(texts, min_doc_freq, dim=64):
    """Compute the word vector table and each text's pooled features using plain loops."""
    tokenized = [re.findall(r"[^\W_]+|(?:[^\w\s]|_)+", text) for text in texts]

    def normalize(vector):
        return vector / (np.linalg.norm(vector) or 1)

    def embed_context(word, corpus):
        total = np.zeros(dim)
        for words in corpus:
            for i in (i for i, token in enumerate(words) if token == word):
                for context_word in words[max(0, i - 2) : i] + words[i + 1 : i + 3]:
                    hash_bytes = xxh64_intdigest(context_word.encode()).to_bytes(
                        8, "little"
                    )
                    for hash_byte, sign in zip(hash_bytes, (1, -1, 1, -1)):
                        total[hash_byte * dim // 256] += sign
        return normalize(total)

    def embed_word(word, words):
        vector = (
            embeddings[word] if word in embeddings else embed_context(word, [words])
        )
        return normalize(vector - centroid) if vector.any() else vector

    doc_freqs = Counter(word for words in tokenized for word in set(words))
    embeddings = {
        word: embed_context(word, tokenized)
        for word, count in doc_freqs.items()
        if count >= min_doc_freq
    }
    centroid = np.mean(
        [vector for vector in embeddings.values() if vector.any()], axis=0
    )
    features = []
    for words in tokenized:
        vectors = np.array([embed_word(word, words) for word in words]).reshape(-1, dim)
        sums = np.concatenate(
            [vectors.sum(axis=0), (vectors[1:] * vectors[:-1]).sum(axis=0)]
        )
        features.append([*sums / max(len(words), 1), np.log1p(len(words))])
    return embeddings, np.array(features)


@pytest.mark.parametrize("max_words", [10_000, 100])
def test_vectors_pooling_and_scores_match_reference(spark, max_words):
    texts = [
        generate_random_text(n, 1 + 2 * n) + " !!," * (n % 2) for n in range(40)
    ] + ["", "alone", "a a a"]
    labels_df = create_local_dataframe(
        spark, [(n, n % 2) for n in range(40)], LABELS_SCHEMA
    )
    docs_df = documents(spark, texts).repartition(3)
    model = fit_quality_model(docs_df, labels_df, max_words=max_words)
    embeddings, features = reference_features(texts, model.vectors.min_texts)
    assert len(model.vectors) == len(embeddings) <= max_words
    if model.vectors.min_texts > 2:
        assert (
            len(reference_features(texts, model.vectors.min_texts - 1)[0]) > max_words
        )
    assert pool_texts(pa.array(texts), model.vectors) == pytest.approx(
        features, abs=1e-3
    )

    network, (w1, b1, w2, b2) = model.network, model.network.layers
    for row in score_quality(docs_df, model).collect():
        scaled = (features[row.doc_id] - network.centre) / network.spread
        hidden = [max(0, scaled @ weights + bias) for weights, bias in zip(w1.T, b1)]
        odds = np.exp((hidden @ w2 + b2[0]) / network.temperature)
        assert row.score == pytest.approx(
            bool(texts[row.doc_id]) * odds / (1 + odds), abs=0.01
        )


def test_words_with_same_context_get_same_vector(spark):
    texts = [
        "the old cat sleeps here",
        "the old dog sleeps here",
        "buy cheap pills now",
        None,
    ]
    docs_df = documents(spark, texts * 5)
    vectors = learn_word_vectors(docs_df)
    cat, dog, pills = pool_texts(pa.array(["cat", "dog", "pills"]), vectors)[
        :, : vectors.width
    ]
    assert cat.any() and np.array_equal(cat, dog) and abs(cat @ pills) < 0.5
    assert np.array_equal(
        vectors.vectors, learn_word_vectors(docs_df.repartition(3)).vectors
    )


def test_chunked_pooling_matches_single_pass(spark, monkeypatch):
    texts = pa.array([generate_random_text(seed, 7 * seed) for seed in range(5)])
    vectors = learn_word_vectors(documents(spark, texts.to_pylist()), width=4)
    expected = pool_texts(texts, vectors)
    monkeypatch.setattr(quality_model, "WORDS_PER_STEP", 3)
    assert pool_texts(texts, vectors) == pytest.approx(expected, abs=1e-6)


def test_network_learns_nonlinear_boundary_and_calibrates_temperature():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(6000, 2))
    labels = (features.prod(axis=1) > 0).astype(float)
    network = Network.fit(features[:3000], labels[:3000], hidden=16, seed=0)
    assert (
        np.mean((network.probabilities(features[3000:]) > 0.5) == labels[3000:]) > 0.95
    )
    noisy_labels = rng.random(3000) < 1 / (
        1 + np.exp(-network.forward(features[3000:])[2] / 4)
    )
    assert network.calibrated(
        features[3000:], noisy_labels
    ).temperature == pytest.approx(4, rel=0.15)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows_by_id = collect_by_id(quality_scores(spark, sample_dir))
    pairs = [
        (rows_by_id[row["doc_id"]], row["quality"])
        for row in read_sample_rows(sample_dir, "labels")
    ]
    held_out_pairs = [(row, quality) for row, quality in pairs if row.held_out]
    assert len(rows_by_id) == 1000 and len(held_out_pairs) > 80
    assert np.mean([row.predicted == quality for row, quality in held_out_pairs]) > 0.96
    assert abs(np.mean([row.score - quality for row, quality in held_out_pairs])) < 0.04

    flipped_quality = F.when(held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = read_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_by_id(quality_scores(spark, tmp_path)) == rows_by_id


def test_edge_case_rows_and_labels_produce_valid_scores(spark):
    good = [generate_random_text(n, 40) for n in range(30)]
    junk = [f"w{n} !!! " * 20 for n in range(30)]
    texts = [*good, *junk, *EDGE_CASE_TEXTS, generate_random_text(99, 300_000), junk[0]]
    docs_df = with_conflicting_columns(documents(spark, texts))
    labels = [(n, int(n < 30)) for n in range(60)] * 2 + [
        (None, 1),
        (3, None),
        (4, 7),
        (999, 0),
    ]
    model = fit_quality_model(
        docs_df, create_local_dataframe(spark, labels, LABELS_SCHEMA)
    )
    rows_by_id = collect_by_id(score_quality(docs_df, model))
    assert [rows_by_id[doc_id].score for doc_id in (60, 61, 62)] == [0, 0, 0]
    assert all(0 <= row.score <= 1 for row in rows_by_id.values())
    assert (
        rows_by_id[0].score
        > 0.7
        > rows_by_id[30].score
        == rows_by_id[len(texts) - 1].score
    )


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit_quality_model(
        documents(spark, []), create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert score_quality(documents(spark, ["text"], ids=[None]), model).collect() == [
        (None, 0.5)
    ]
    assert score_quality(documents(spark, []), model).isEmpty()
