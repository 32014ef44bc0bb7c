"""Licence detection with a positional inverted index of rare words, using only DataFrame operations.

Each template is indexed by the words of its first key phrase that have the highest inverse
document frequency (IDF) in the corpus, along with their offsets. Each index hit in a text implies
a start position for the template. A position implied by all of the template's indexed words is a
candidate, and its passage is then checked for the key phrases and scored.
"""

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packlens.llm.licence_templates import (
    KAPPA,
    KELVIN_SIGN,
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    WORD_PATTERN,
    LicenceTemplate,
)

INDEXED_WORDS = 3
# Sentinel added to every document to get the total document count. Real words are never empty.
ANY_WORD = ""

POSTINGS_SCHEMA = (
    "word: string, template: int, bit: int, offset: int, length: int, slack: int"
)
TEMPLATES_SCHEMA = """
    template: int, postings: int, label: string, is_base: boolean, slack: int, anchor: int,
    wording: array<struct<word: string, weight: double>>,
    phrases: array<string>, exclusions: array<string>
"""


def count_licence_words(
    documents: DataFrame,
    templates: Sequence[LicenceTemplate] = (*NAME_TEMPLATES, *NOTICE_TEMPLATES),
) -> DataFrame:
    """Count the ``documents`` containing each template ``word``; the empty word holds the total.

    Store this small table so that later scans of the same or a similar corpus need only one pass
    over the texts. Counts from several corpora can be unioned.
    """
    spark = documents.sparkSession
    words = sorted(_build_vocabulary(templates))
    vocabulary = _create_literal_df(
        spark, [{"word": word} for word in words], "word: string"
    )
    matched_words = F.array_append(F.array_intersect(_words(), F.lit(words)), ANY_WORD)
    occurrences = documents.select(
        F.explode(matched_words).alias("word"), F.lit(1).alias("documents")
    )
    counts = occurrences.union(vocabulary.select("word", F.lit(0)))
    return counts.groupBy("word").agg(F.sum("documents").alias("documents"))


def scan_licences(
    documents: DataFrame,
    *,
    base: Sequence[LicenceTemplate] = NAME_TEMPLATES,
    notices: Sequence[LicenceTemplate] = NOTICE_TEMPLATES,
    min_score: float = 0.5,
    word_counts: DataFrame | None = None,
) -> DataFrame:
    """Detect licence names and notices in the text of each ``doc_id``.

    A template is anchored at each occurrence of its first key phrase. It matches if that passage,
    extended by the template's slack, contains all key phrases, no exclusion phrases, and a
    subsequence of the template's words with at least ``min_score`` of its IDF weight. Weights come
    from ``word_counts``, the output of ``count_licence_words``, which is computed first if omitted.

    ``n_base`` counts the matches of the ``base`` templates, ``first_word`` and ``last_word`` are
    their minimum and maximum zero-based start positions among the text's ``n_words``, and
    ``base_labels`` lists their labels. ``labels`` also includes those of the ``notices``; both are
    deduplicated, sorted and comma-separated. ``score`` is the highest match score.

    Texts are never truncated. Unmatched texts, including null or empty ones, get null positions,
    empty labels and score 0. Rows are deduplicated by id and text, a null id is treated like any
    other id, and other columns are ignored. An empty input returns no rows.
    """
    spark = documents.sparkSession
    templates = [*base, *notices]
    if word_counts is None:
        word_counts = count_licence_words(documents, templates)
    idf = _compute_idf(word_counts, _build_vocabulary(templates))
    postings, template_rows = [], []
    for template_id, template in enumerate(templates):
        template_postings, total_weight = _build_postings(template, idf), sum(
            idf[word] for word in template.words
        )
        weighted_words = [
            {"word": word, "weight": idf[word] / total_weight}
            for word in template.words
        ]
        common_fields = {"template": template_id, "slack": template.slack}
        postings += [common_fields | posting for posting in template_postings]
        template_rows.append(
            common_fields
            | {
                "postings": sum(posting["bit"] for posting in template_postings),
                "label": template.label,
                "is_base": template_id < len(base),
                "anchor": template.anchor,
                "wording": weighted_words,
                "phrases": [f" {' '.join(phrase)} " for phrase in template.phrases],
                "exclusions": [
                    f" {' '.join(phrase)} " for phrase in template.exclusions
                ],
            }
        )

    texts = documents.select(
        "doc_id", F.xxhash64("text").alias("version"), _words().alias("words")
    )
    candidates = _find_candidate_passages(
        texts, F.broadcast(_create_literal_df(spark, postings, POSTINGS_SCHEMA))
    )
    template_lookup = F.broadcast(
        _create_literal_df(spark, template_rows, TEMPLATES_SCHEMA)
    )
    joined = candidates.join(template_lookup, ["template", "postings"], "left")
    is_base_match = F.col("is_match") & F.col("is_base")

    def collect_labels(condition: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ","
        )

    return (
        joined.withColumn("score", F.when(_has_phrases(), _weighted_lcs()))
        .withColumn("is_match", F.col("score") >= min_score)
        .groupBy("doc_id", "version", "n_words")
        .agg(
            F.count_if(is_base_match).alias("n_base"),
            F.min(F.when(is_base_match, F.col("start")))
            .cast("long")
            .alias("first_word"),
            F.max(F.when(is_base_match, F.col("start")))
            .cast("long")
            .alias("last_word"),
            collect_labels(is_base_match).alias("base_labels"),
            collect_labels(F.col("is_match")).alias("labels"),
            F.max(F.when(F.col("is_match"), F.col("score")).otherwise(0.0)).alias(
                "score"
            ),
        )
        .drop("version")
    )


def _words() -> Column:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lowercased = F.lower(F.replace(text, F.lit(KELVIN_SIGN), F.lit(KAPPA)))
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from literal template rows, whose count is independent of corpus size."""
    rows_array = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(F.inline(rows_array))


def _build_vocabulary(templates: Sequence[LicenceTemplate]) -> set[str]:
    return {ANY_WORD, *(word for template in templates for word in template.words)}


def _compute_idf(word_counts: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Compute the smoothed IDF of each word in the vocabulary."""
    vocabulary_counts = word_counts.filter(F.col("word").isin(sorted(vocabulary)))
    doc_freqs = dict(vocabulary_counts.groupBy("word").sum("documents").collect())
    if missing_words := vocabulary - doc_freqs.keys():
        raise ValueError(
            f"the word counts are for other templates: they lack {sorted(missing_words)}"
        )
    return {
        word: 1 + math.log((1 + doc_freqs[ANY_WORD]) / (1 + doc_freqs[word]))
        for word in vocabulary
    }


def _build_postings(template: LicenceTemplate, idf: Mapping[str, float]) -> list[dict]:
    """Build postings for the rarest words of the first key phrase, which every match contains."""
    words = template.words
    phrase_length = len(template.phrases[0])
    offsets = range(template.anchor, template.anchor + phrase_length)
    offsets_by_idf = sorted(offsets, key=lambda offset: -idf[words[offset]])
    indexed_offsets = offsets_by_idf[: min(INDEXED_WORDS, (phrase_length + 1) // 2)]
    return [
        {
            "word": words[offset],
            "bit": 1 << bit_index,
            "offset": offset,
            "length": len(words),
        }
        for bit_index, offset in enumerate(indexed_offsets)
    ]


def _find_candidate_passages(texts: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the ``passage`` and a bitmask of matched ``postings`` per text, template and ``start``.

    The passage spans the template's length plus ``slack`` words on each side. The row for each
    text's first word is always retained, so texts without candidates stay in the result.
    """
    start = F.col("place") - F.col("offset")
    passage_start = F.greatest(start - F.col("slack"), F.lit(0))
    passage = F.slice(
        "words",
        passage_start + 1,
        start + F.col("length") + F.col("slack") - passage_start,
    )
    return (
        texts.select("*", F.posexplode_outer("words").alias("place", "word"))
        .join(postings, "word", "left")
        .filter("template IS NOT NULL OR coalesce(place, 0) = 0")
        .select(
            "doc_id",
            "version",
            F.size("words").cast("long").alias("n_words"),
            "template",
            "bit",
            start.alias("start"),
            F.array_join(passage, " ").alias("passage"),
        )
        .repartition("doc_id", "version")
        .groupBy("doc_id", "version", "n_words", "template", "start", "passage")
        .agg(F.bit_or("bit").alias("postings"))
    )


def _pad_with_spaces(text: Column) -> Column:
    return F.concat(F.lit(" "), text, F.lit(" "))


def _has_phrases() -> Column:
    """Check that the passage has all key phrases, the first at the anchor, and no exclusions."""
    passage_words = F.split("passage", " ")
    padded_passage = _pad_with_spaces(F.col("passage"))
    anchor_pos = F.least("slack", "start") + F.col("anchor") + 1
    from_anchor = F.when(
        anchor_pos > 0,
        F.array_join(F.slice(passage_words, anchor_pos, F.size(passage_words)), " "),
    )
    return (
        _pad_with_spaces(from_anchor).startswith(F.get("phrases", 0))
        & F.forall("phrases", lambda phrase: padded_passage.contains(phrase))
        & ~F.exists("exclusions", lambda phrase: padded_passage.contains(phrase))
    )


def _weighted_lcs() -> Column:
    """Compute the weighted longest common subsequence (LCS) score of the template and passage.

    Uses the standard dynamic programming table, with one row per passage word.
    """
    weighted_words = F.col("wording")

    def compute_next_row(prev_row: Column, word: Column) -> Column:
        def append_cell(acc: Column, i: Column) -> Column:
            match_score = F.when(
                weighted_words[i].word == word, prev_row[i] + weighted_words[i].weight
            )
            return F.array_append(acc, F.greatest(prev_row[i + 1], acc[i], match_score))

        positions = F.sequence(F.lit(0), F.size(weighted_words) - 1)
        next_row = F.aggregate(positions, F.slice(prev_row, 1, 1), append_cell)
        return F.when(F.array_contains(weighted_words.word, word), next_row).otherwise(
            prev_row
        )

    initial_row = F.array_repeat(F.lit(0.0), F.size(weighted_words) + 1).cast(
        "array<double>"
    )
    last_row = F.aggregate(F.split("passage", " "), initial_row, compute_next_row)
    is_verbatim = _pad_with_spaces(F.col("passage")).contains(
        _pad_with_spaces(F.array_join(weighted_words.word, " "))
    )
    return F.when(is_verbatim, 1.0).otherwise(F.round(F.array_max(last_row), 6))
