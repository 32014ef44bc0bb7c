"""Queries that run each corpus operator on a directory of Parquet tables and return flat columns.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality) and ``benchmark``
(item_id, text). Texts and token ids are reported as digests, which suits audits and comparisons
between runs; the operators themselves return the full values.
"""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.llm.benchmark_index import index_benchmark
from packlens.llm.contamination import (
    find_benchmark_matches,
    flag_contaminated,
    summarise_item_leakage,
)
from packlens.llm.language import fit_language_model, identify_languages
from packlens.llm.licence_templates import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenceTemplate,
)
from packlens.llm.licences import count_licence_words, scan_licences
from packlens.llm.manifest import build_manifest
from packlens.llm.packing import pack_documents, explode_sequence_pieces
from packlens.llm.personal_data import find_personal_data, fit_tagger
from packlens.llm.personal_examples import generate_synthetic_examples
from packlens.llm.personal_patterns import PATTERNS
from packlens.llm.quality_model import fit_quality_model, score_quality
from packlens.llm.quality_rules import (
    BASE_POLICY,
    apply_policy,
    build_quality_metrics,
    compute_rule_ablations,
)
from packlens.llm.repeats import remove_repeated_passages
from packlens.llm.simhash import find_near_duplicate_groups
from packlens.llm.token_files import read_token_files, write_token_files
from packlens.session import resolve_output_dir
from packlens.sources import files

GOOD_QUALITY_SCORE = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer(name: str = "word_bpe_49k") -> Path:
    """Return the path of a tokenizer in ``TOKENIZER_DIR``, by default the one used for packing."""
    return Path(os.environ["TOKENIZER_DIR"], f"{name}.json")


def held_out() -> Column:
    """Flag the 25% holdout split, whose labels are excluded from model training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_language_model(documents.filter(~held_out()))
    return identify_languages(documents, model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document by deduplicating passages of at least 100 bytes."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences and report the location of each piece."""
    sequences = pack_documents(
        read_table(spark, data_dir, "documents"), default_tokenizer()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return explode_sequence_pieces(sequences).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality metrics against the base rules and the standard policy."""
    return apply_policy(
        build_quality_metrics(read_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (BASE_POLICY.violations() != 0).alias("base_failed"),
        "kept",
        "failures",
        "failed_rules",
        "policy",
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per policy and rule, how many documents and words are rejected by that rule alone."""
    return compute_rule_ablations(
        build_quality_metrics(read_table(spark, data_dir, "documents"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training split."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = (F.col("score") >= GOOD_QUALITY_SCORE).cast("int").alias("predicted")
    return score_quality(documents, model).select(
        "doc_id", held_out(), "score", predicted
    )


def personal_data_report(
    spark: SparkSession, data_dir: str, examples: DataFrame | None = None
) -> DataFrame:
    """List each document's PII spans and count those matched by fixed patterns.

    The tagger is trained on the labelled sentences in ``examples``, or on synthetic ones by default.
    """
    tagger = fit_tagger(
        generate_synthetic_examples(spark) if examples is None else examples
    )
    pattern_spans = F.filter("spans", lambda span: ~span.tagged)

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return find_personal_data(read_table(spark, data_dir, "documents"), tagger).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a copy of a benchmark item, and which item."""
    documents = read_table(spark, data_dir, "documents")
    matches = find_benchmark_matches(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return flag_contaminated(documents, matches)


def benchmark_item_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each benchmark item is searchable and how many documents contain it."""
    benchmark = read_table(spark, data_dir, "benchmark")
    index = index_benchmark(benchmark)
    matches = find_benchmark_matches(read_table(spark, data_dir, "documents"), index)
    return summarise_item_leakage(benchmark, index, matches)


def licence_report(
    spark: SparkSession,
    data_dir: str,
    notices: Sequence[LicenceTemplate] = NOTICE_TEMPLATES,
    counts_dir: str | None = None,
) -> DataFrame:
    """Label each document with the licences whose names or notices it contains.

    Licence word counts are written to ``counts_dir``, or reused if they already exist there.
    """
    documents = read_table(spark, data_dir, "documents")
    counts_path = resolve_output_dir(spark, counts_dir, "licence_word_counts")
    if not files.glob_exists(spark, counts_path):
        count_licence_words(documents, [*NAME_TEMPLATES, *notices]).write.parquet(
            counts_path
        )
    return scan_licences(
        documents, notices=notices, word_counts=spark.read.parquet(counts_path)
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal SimHash fingerprint and near-duplicate group id."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_file_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as binary token files, then read back each document's location."""
    output_path = resolve_output_dir(spark, output_dir, "token_files")
    documents = read_table(spark, data_dir, "documents")
    write_token_files(documents, default_tokenizer("byte_bpe_50k"), output_path)
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", checksum
    )


def document_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the Merkle manifest, with an inclusion proof for each document, and read it back."""
    output_path = resolve_output_dir(spark, output_dir, "manifest")
    build_manifest(read_table(spark, data_dir, "documents")).write.parquet(output_path)
    return spark.read.parquet(output_path)
