"""Word shape features, such as ``Xxxx,`` or ``ddd-dddd``, for sequence tagging."""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from packlens.llm.crf import SparseMatrix
from packlens.llm.texts import Words, code_points, map_characters

# Context window: relative positions of the words whose features are used to tag a word.
CONTEXT_OFFSETS = (0, -1, -2, 1, 2)

# Surrounding punctuation and markup that is not part of the word itself.
STRIP_CHARS = "\"'`.,;:!?<>[]{}*#$%&"

LENGTH_BUCKETS = (2, 3, 4, 5, 7, 10, 13, 16, 20, 28, 40)

# A cue word is a single feature while a shape yields many, so cues get a higher weight.
CUE_WEIGHT = 6
BIAS_FEATURE = {"any word": 3}


@dataclass(frozen=True)
class ShapedWords:
    """Words encoded as types, with ``features`` per type and ``context`` type IDs per word.

    A type is a word shape, combined with the word itself if it is a cue word. The last type is
    padding for positions outside the text boundaries.
    """

    features: list[dict[str, int]]
    context: np.ndarray

    @classmethod
    def of(cls, words: Words, cues: Sequence[str]) -> "ShapedWords":
        vocabulary, word_ids = words.numbered()
        lowercased = pc.utf8_lower(vocabulary)
        cue_names = ["", *cues]
        variants = lowercased, pc.ascii_trim(lowercased, STRIP_CHARS + "()")
        matches = (
            pc.index_in(variant, pa.array(cue_names, lowercased.type))
            for variant in variants
        )
        cue_ids = pc.coalesce(*matches).fill_null(0).to_numpy()
        shapes = _compute_word_shapes(vocabulary).dictionary_encode()
        keys = shapes.indices.to_numpy().astype(np.int64) * len(cue_names) + cue_ids
        unique_keys, type_ids = np.unique(keys, return_inverse=True)
        shape_names = shapes.dictionary.to_pylist()
        features = [
            _extract_features(shape_names[shape_id], cue_names[cue_id])
            for shape_id, cue_id in zip(*np.divmod(unique_keys, len(cue_names)))
        ]
        padding = max(map(abs, CONTEXT_OFFSETS))
        positions = np.arange(len(words)) + padding * (words.owners + 1)
        padded_types = np.full(
            len(words) + padding * (len(words.counts) + 1), len(features)
        )
        padded_types[positions] = type_ids[word_ids]
        context = np.array(
            [padded_types.take(positions + offset) for offset in CONTEXT_OFFSETS]
        )
        return cls(
            [BIAS_FEATURE | values for values in [*features, {"edge": 1}]], context
        )

    def common_features(self, min_words: int) -> dict[str, int]:
        """Map features to column indices, grouping those under about ``min_words`` uses by family."""
        frequencies = Counter()
        for values, count in zip(self.features, np.bincount(self.context.ravel())):
            frequencies.update(dict.fromkeys(values, count / len(CONTEXT_OFFSETS)))
        names = {
            name if count >= min_words else _feature_family(name)
            for name, count in frequencies.items()
        }
        return {name: column for column, name in enumerate(sorted(names))}

    def matrix(self, columns: dict[str, int]) -> SparseMatrix:
        """Build a feature matrix with one row per type. Rare features fall back to their family."""
        entries = [
            (type_id, column, value)
            for type_id, values in enumerate(self.features)
            for name, value in values.items()
            if (column := columns.get(name, columns.get(_feature_family(name))))
            is not None
        ]
        shape = len(self.features), len(columns)
        return SparseMatrix(*np.array(entries, int).reshape(-1, 3).T, *shape)


def _feature_family(feature: str) -> str:
    return feature.partition(" ")[0]


def _compute_word_shapes(words: pa.Array) -> pa.Array:
    char_codes = code_points("".join(words.to_numpy(zero_copy_only=False)))
    symbols = map_characters(char_codes, _shape_symbol).astype(np.uint8)
    offsets = np.concatenate([[0], np.cumsum(pc.utf8_length(words).to_numpy())])
    return pa.LargeStringArray.from_buffers(
        len(words), *map(pa.py_buffer, (offsets, symbols))
    )


def _shape_symbol(character: str) -> int:
    if character.isalpha():
        return ord("X" if character.isupper() else "x")
    return ord(
        "d" if character.isdigit() else character if character.isascii() else "u"
    )


def _extract_features(shape: str, cue: str) -> dict[str, int]:
    """Return cue features for a cue word, and shape features otherwise.

    Cue words omit shape features, or the model would learn from a title that names follow any
    word with the same shape.
    """
    if cue:
        return {f"cue {cue}": CUE_WEIGHT, f"ending {cue} {shape[-1]}": 1}
    return dict.fromkeys(_shape_features(shape), 1)


def _shape_features(shape: str) -> tuple[str, ...]:
    stripped = shape.strip(STRIP_CHARS)
    short_shape = re.sub(r"(.)\1+", r"\1", stripped)
    if short_shape in ("x", "Xx"):
        return f"plain {short_shape}", f"ends {shape[-1]}"
    length_bucket = np.searchsorted(LENGTH_BUCKETS, len(stripped), "right")
    num_transitions = len(re.findall("d[xX]|[xX]d", short_shape))
    return (
        f"shape {stripped}",
        f"outline {short_shape}",
        f"begins {short_shape[:2]}",
        f"ends {shape[-1]}",
        f"made of {''.join(sorted(set(stripped)))} size {length_bucket}",
        f"digits {min(stripped.count('d'), 20)}",
        f"switches {min(num_transitions, 3)}",
        *(f"has {symbol}" for symbol in sorted(set(stripped))),
    )
