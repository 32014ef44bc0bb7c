"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve their input columns, including any extra ones. Every stage
returns an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.llm.contamination import find_benchmark_matches
from packlens.llm.language import (
    UNDETERMINED,
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from packlens.llm.packing import pack_documents
from packlens.llm.personal_data import find_personal_data, fit_tagger
from packlens.llm.personal_examples import generate_synthetic_examples
from packlens.llm.queries import default_tokenizer, read_table
from packlens.llm.simhash import (
    MAX_BROADCAST_IDS,
    deduplicate_by_group,
    find_near_duplicate_groups,
)
from packlens.operators.joins import broadcast_if_small
from packlens.session import materialize, resolve_output_dir

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Keep documents confidently classified as one of the model's languages.

    If no fitted ``model`` is given, one is trained on the documents' ``lang`` labels. Raises
    ValueError if there is text to classify but the model has no languages, since every document
    would be dropped.

    Null texts, empty texts and texts without letters are dropped. Long texts are not truncated,
    and duplicate rows get the same result. If a ``lang`` column exists, its nulls are filled with
    the predicted language.
    """
    labelled_df = (
        docs if "lang" in docs.columns else docs.withColumn("lang", F.lit(None))
    )
    model = model or fit_language_model(labelled_df)
    if not model.languages and not docs.filter(F.col("text").rlike(r"\p{L}")).isEmpty():
        raise ValueError(
            "no document has a lang label to learn from; pass a fitted language model"
        )
    predictions_df = identify_languages(_wrap_rows(docs), model, keep=["row"])
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return _unwrap_rows(
        predictions_df.filter(is_known),
        lang=F.when(F.isnull("row.lang"), F.col("lang_pred")),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest ID per SimHash group.

    Null and empty texts form one group, and long texts are not truncated. Rows with a null ID are
    dropped.
    """
    return deduplicate_by_group(
        docs, find_near_duplicate_groups(docs, shingle_words=3, radius=3)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or have a null ID.

    Null and empty texts count as uncontaminated, and long texts are not truncated. Rows with the
    same ID are kept or dropped together.
    """
    matches_df = find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    contaminated_ids_df = materialize(matches_df.select("doc_id").distinct())
    valid_df = _wrap_rows(docs).filter("doc_id IS NOT NULL")
    excluded_ids_df = broadcast_if_small(contaminated_ids_df, MAX_BROADCAST_IDS)
    return _unwrap_rows(valid_df.join(excluded_ids_df, "doc_id", "left_anti"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and update ``n_chars`` if that column exists.

    Rows without PII, including null and empty texts, are unchanged. Long texts are not truncated.
    No rows are dropped, and duplicate rows are redacted identically.
    """
    tagged_df = find_personal_data(
        _wrap_rows(docs), fit_tagger(generate_synthetic_examples(spark)), keep=["row"]
    )
    redacted_text = F.when(F.size("spans") > 0, F.col("redacted"))
    return _unwrap_rows(tagged_df, text=redacted_text, n_chars=F.length(redacted_text))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into 4096-token sequences, listing the document pieces in each.

    A null or empty text yields only the end token, and a long text spans several sequences. Every
    row is packed, including duplicates and rows with a null ID.
    """
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii_redaction", redact_personal_data),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    language_model: LanguageModel | None = None,
) -> DataFrame:
    """Run all stages on ``documents``, writing each output to Parquet for the next stage to read.

    Requires ``doc_id`` and ``text`` columns, and either ``lang`` labels or a ``language_model``.
    """
    output_root = resolve_output_dir(spark, output_dir, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    stages = dict(
        STAGES, language_id=partial(keep_known_languages, model=language_model)
    )
    for name, stage in stages.items():
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``row`` struct of all columns, to avoid name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _unwrap_rows(wrapped_df: DataFrame, **updates: Column) -> DataFrame:
    """Flatten the ``row`` struct, applying non-null ``updates`` cast to the original types."""
    row = F.col("row")
    for field in wrapped_df.schema["row"].dataType:
        if field.name in updates:
            value = F.coalesce(
                updates[field.name].cast(field.dataType), F.col("row")[field.name]
            )
            row = row.withField(field.name, value)
    return wrapped_df.select(row.alias("row")).select("row.*")
