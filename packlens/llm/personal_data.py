"""PII detection and redaction using regex patterns and a tagger trained on word shapes."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlens.llm.crf import ChainModel
from packlens.llm.personal_examples import CUE_WORDS
from packlens.llm.personal_patterns import PATTERNS, is_valid, find_pattern_spans
from packlens.llm.texts import Words, map_texts, sanitised_text
from packlens.llm.word_shapes import STRIP_CHARS, ShapedWords

REDACTION_SCHEMA = """
    spans array<struct<kind: string, start: long, end: long, tagged: boolean>>, redacted string
"""

KIND_ORDER = {kind: position for position, kind in enumerate(PATTERNS)}


class Span(NamedTuple):
    """A code point range ``[start, end)``; ``tagged`` if found by the tagger, not a pattern."""

    kind: str
    start: int
    end: int
    tagged: bool = False


@dataclass(frozen=True)
class Tagger:
    """A conditional random field (CRF) tagger whose labels 1 and up map to the PII ``kinds``."""

    kinds: Sequence[str]
    cues: Sequence[str]
    columns: dict[str, int]
    chain: ChainModel

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's spans of consecutive words tagged with the same PII kind."""
        words = Words(texts)
        word_shapes = ShapedWords.of(words, self.cues)
        emissions = self.chain.emissions(
            word_shapes.matrix(self.columns), word_shapes.context
        )
        labels = self.chain.decode(emissions, words.owners)
        run_keys = labels + (len(self.kinds) + 1) * words.owners
        first_indices = np.flatnonzero(
            (np.diff(run_keys, prepend=-1) != 0) & (labels > 0)
        )
        last_indices = np.flatnonzero(
            (np.diff(run_keys, append=-1) != 0) & (labels > 0)
        )
        spans_by_text = [[] for _ in range(len(texts))]
        for first, last in zip(first_indices, last_indices):
            span = Span(
                self.kinds[labels[first] - 1], *words.character_span(first, last), True
            )
            spans_by_text[words.owners[first]].append(span)
        return spans_by_text


def fit_tagger(
    examples: DataFrame, *, cues: Sequence[str] = CUE_WORDS, max_examples: int = 5000
) -> Tagger:
    """Train a tagger on at most ``max_examples`` rows of ``text`` and ``spans`` (kind, start, end).

    Each word is labelled with the kind of the last span it overlaps. Null texts and spans are
    treated as empty, and incomplete spans are skipped. A tagger trained without spans tags nothing.
    """
    shuffled_df = examples.select(sanitised_text(), "spans").orderBy(
        F.xxhash64("text"), "text", "spans"
    )
    table = shuffled_df.limit(max_examples).toArrow()
    labelled_spans = [
        [span for span in spans or [] if span and None not in span.values()]
        for spans in table["spans"].to_pylist()
    ]
    kinds = sorted({span["kind"] for spans in labelled_spans for span in spans})
    words = Words(pa.array(table["text"].to_pylist(), pa.string()))
    labels = np.zeros(len(words), int)
    for word_idx, text_idx in enumerate(words.owners):
        start, end = words.character_span(word_idx, word_idx)
        for span in labelled_spans[text_idx]:
            if span["start"] < end and start < span["end"]:
                labels[word_idx] = kinds.index(span["kind"]) + 1
    word_shapes = ShapedWords.of(words, cues)
    feature_index = word_shapes.common_features(min_words=3)
    crf = ChainModel.fit(
        word_shapes.matrix(feature_index), word_shapes.context, labels, words.counts
    )
    return Tagger(kinds, cues, feature_index, crf)


def find_personal_data(
    documents: DataFrame, tagger: Tagger, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the detected PII ``spans`` and the ``redacted`` text for each row.

    Every valid email, ip, card and phone pattern match becomes a span. The tagger adds spans the
    patterns do not cover, subject to the same validation. Offsets are in code points, end
    exclusive. Spans are sorted by kind (those four first, then the others) and then by start.
    Redaction inserts placeholders such as ``[EMAIL]``; overlapping spans are merged and take the
    kind of the first.

    Null or empty text has no spans and is redacted to an empty string. Results depend only on the
    text, so duplicate rows get identical results. Texts are never truncated, and empty input
    returns no rows. Columns in ``keep`` are passed through unless they clash with an output column.
    """

    def detect_and_redact(texts: pa.Array) -> tuple[list, list]:
        text_list = texts.to_pylist()
        spans = list(map(_merge_with_pattern_spans, text_list, tagger.spans(texts)))
        return spans, list(map(redact, text_list, spans))

    return map_texts(documents, detect_and_redact, REDACTION_SCHEMA, keep)


def evaluate_tagger(examples: DataFrame, tagger: Tagger) -> DataFrame:
    """Evaluate the patterns and tagger against the ``spans`` in ``examples``, per ``kind``.

    ``recall`` is the fraction of ``labelled`` spans fully covered by a single detected span, and
    therefore fully redacted. ``precision`` is the fraction of ``found`` spans that overlap a
    labelled span of the same kind. Each metric is null if its denominator is zero.
    """
    labelled_df = examples.select(
        "text", F.coalesce("spans", F.array()).alias("labelled")
    )
    outcomes_expr = """inline(concat(
        transform(labelled, wanted -> struct(wanted.kind, false AS is_found,
            exists(spans, span -> span.start <= wanted.start AND wanted.end <= span.end) AS hit)),
        transform(spans, span -> struct(span.kind, true AS is_found,
            exists(labelled, wanted -> wanted.kind = span.kind
                AND wanted.start < span.end AND span.start < wanted.end) AS hit))
    ))"""
    is_found = F.col("is_found")
    hit = F.col("hit").cast("double")
    return (
        find_personal_data(labelled_df, tagger, keep=["labelled"])
        .selectExpr(outcomes_expr)
        .groupBy("kind")
        .agg(
            F.count_if(~is_found).alias("labelled"),
            F.count_if(is_found).alias("found"),
            F.avg(F.when(is_found, hit)).alias("precision"),
            F.avg(F.when(~is_found, hit)).alias("recall"),
        )
    )


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace the spans in ``text`` with ``[KIND]`` placeholders."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _merge_with_pattern_spans(text: str, tagged: list[Span]) -> list[Span]:
    spans = [Span(*match) for match in find_pattern_spans(text)]
    if tagged:
        spans += list(_filter_tagged_spans(text, tagged, spans))
    return sorted(
        spans, key=lambda span: (KIND_ORDER.get(span.kind, len(KIND_ORDER)), span)
    )


def _filter_tagged_spans(
    text: str, tagged: list[Span], pattern_spans: list[Span]
) -> Iterator[Span]:
    """Trim tagged spans and yield the valid ones with a letter or digit that no pattern matched."""
    covered_mask = np.zeros(len(text), bool)
    for span in pattern_spans:
        covered_mask[span.start : span.end] = True
    for kind, start, end, _ in tagged:
        start = end - len(text[start:end].lstrip(STRIP_CHARS))
        value = text[start:end].rstrip(STRIP_CHARS)
        is_new = any(
            char.isalnum() and not is_covered
            for char, is_covered in zip(value, covered_mask[start:])
        )
        if is_new and is_valid(kind, value):
            yield Span(kind, start, start + len(value), True)
