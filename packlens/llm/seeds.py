"""Seed-and-extend search for benchmark items in texts, using short word patterns as seeds.

Most seed hits between natural text and a large benchmark are coincidental. To filter them, nearby
hits on the same item and diagonal (the offset between text and item) are chained, and each chain
is extended once by banded alignment. Only chains that reach a minimum score become candidates.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from numpy.lib.stride_tricks import sliding_window_view

from packlens.llm.alignment import banded_scores
from packlens.llm.texts import SINGLE_CHAR_CLASS, Words, expand_ranges, slices_by_size

# Word offsets of each seed shape. Spaced seeds tolerate substitution of every third or second word.
# They hash like contiguous trigrams, so they also match across an inserted or deleted word. The
# long seed stays selective even for items with few distinct words.
SEED_SHAPES = ((0, 1, 2), (0, 1, 3), (0, 2, 4), (0, 1, 2, 3, 4, 5, 6, 7))
SHORT, LONG = 0, 3

# Approximate characters per word for scripts written without spaces.
UNSPACED_CHARS_PER_WORD = {
    r"\p{Han}": 2,
    r"[\p{Hiragana}\p{Katakana}ー]": 3,
    r"[\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]": 4,
}
UNSPACED_SCRIPT_PATTERN = regex.compile("|".join(UNSPACED_CHARS_PER_WORD))

# A chain covers STRETCH words of an item and is extended by MARGIN words over a band of diagonals.
STRETCH, MARGIN, BAND = 8, 14, 4
# Padding between adjacent texts or items, wide enough that no seed or extension crosses it.
GAP = 32
TEXT_GAP, ITEM_GAP = 0, 1
HITS_PER_STEP = 1 << 17


def split_words(texts: pa.Array) -> Words:
    """Tokenize into runs of letters, marks and digits, or single characters in unspaced scripts."""
    return Words(texts, _word_class)


def count_word_equivalents(words: Words) -> np.ndarray:
    """Count words per text, weighting characters of unspaced scripts as fractions of a word."""
    weights = np.ones(len(words))
    for script, chars_per_word in UNSPACED_CHARS_PER_WORD.items():
        weights[np.asarray(pc.match_substring_regex(words.strings, script))] = (
            1 / chars_per_word
        )
    return np.bincount(words.owners, weights, len(words.counts)).round(6)


def compute_seed_hashes(words: np.ndarray, shape: Sequence[int]) -> np.ndarray:
    """Compute the seed hash at every start position where ``shape`` fits."""
    count = max(len(words) - shape[-1], 0)
    hashes = np.zeros(count, np.uint64)
    for offset in shape:
        hashes += words[offset : offset + count]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def item_grams(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot and hash of each n-gram in an item. A slot encodes a position and a shape."""
    hashes = [compute_seed_hashes(words, shape) for shape in SEED_SHAPES]
    slots = [
        np.arange(len(grams)) * len(SEED_SHAPES) + shape_id
        for shape_id, grams in enumerate(hashes)
    ]
    return np.concatenate(slots), np.concatenate(hashes).view(np.int64)


def pad_sequences(
    words: np.ndarray, lengths: np.ndarray, pad_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad around each sequence of words, and return the padded array and the start offsets."""
    padded_lengths = (lengths + GAP + STRETCH - 1) // STRETCH * STRETCH
    starts = GAP + np.cumsum(padded_lengths) - padded_lengths
    padded = np.full(GAP + padded_lengths.sum(), pad_value, words.dtype)
    padded[expand_ranges(starts, lengths)[1]] = words
    return padded, starts


@dataclass(frozen=True)
class SeedTable:
    """Inverted index of seeds over the padded ``words`` of a set of benchmark items.

    A posting is a seed's hash with its low bits replaced by its position in ``words``. ``sieve`` is
    a bitmap prefilter on the postings' leading bits, so most of a text's n-grams skip the lookup.
    """

    words: np.ndarray
    starts: np.ndarray
    pass_marks: np.ndarray
    postings: np.ndarray
    sieve: np.ndarray

    @classmethod
    def of(
        cls, words: pa.ListArray, slots: pa.ListArray, min_scores: np.ndarray
    ) -> "SeedTable":
        """Build the index from each item's words, seed slots and minimum chain extension score."""
        hashes = words.flatten().to_numpy().view(np.uint64)
        lengths = words.value_lengths()
        padded, starts = pad_sequences(hashes, lengths.to_numpy(), ITEM_GAP)
        offsets, shape_ids = np.divmod(slots.flatten().to_numpy(), len(SEED_SHAPES))
        positions = offsets + starts.astype(np.int32).repeat(slots.value_lengths())
        position_bits = len(padded).bit_length()
        postings = positions.astype(np.uint64)
        for shape_id, shape in enumerate(SEED_SHAPES):
            mask = shape_ids == shape_id
            postings[mask] |= (
                compute_seed_hashes(padded, shape)[positions[mask]]
                >> position_bits
                << position_bits
            )
        postings.sort()
        prefilter = np.zeros(32 << position_bits, bool)
        prefilter[postings >> 59 - position_bits] = True
        return cls(
            padded,
            starts,
            min_scores,
            postings,
            np.packbits(prefilter, bitorder="little"),
        )

    def promising_places(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the item indices and padded text positions of passing chains, in sorted order."""
        candidates = [np.zeros(0, np.int64)]
        # The low 16 bits of each word hash are selective enough here, and faster to fetch.
        item_windows = sliding_window_view(
            self.words.view(np.uint16)[::4], STRETCH + 2 * MARGIN
        )
        text_windows = sliding_window_view(
            text.astype(np.uint16), STRETCH + 2 * (MARGIN + BAND)
        )
        for text_pos, item_pos in self._hits(text):
            chain_offsets = item_pos % STRETCH
            chains = _deduplicate(
                (item_pos - chain_offsets) << 32 | (text_pos - chain_offsets)
            )
            item_pos, text_pos = np.divmod(chains, 1 << 32)
            scores = banded_scores(
                item_windows[item_pos - MARGIN], text_windows[text_pos - MARGIN - BAND]
            )
            items = self.starts.searchsorted(item_pos, "right") - 1
            candidates.append(
                (items << 32 | text_pos + STRETCH - 1)[scores >= self.pass_marks[items]]
            )
        return np.divmod(_deduplicate(np.concatenate(candidates)), 1 << 32)

    def _hits(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of seed hits as (positions in the text, positions in the item words)."""
        position_bits = len(self.words).bit_length()
        position_mask = np.uint64((1 << position_bits) - 1)
        for start in range(0, len(text), HITS_PER_STEP):
            grams, text_pos = [], []
            for shape in SEED_SHAPES:
                hashes = compute_seed_hashes(
                    text[start : start + HITS_PER_STEP + shape[-1]], shape
                )
                buckets = (hashes >> 59 - position_bits).view(np.int64)
                candidates = np.flatnonzero(
                    self.sieve.take(buckets >> 3) >> (buckets.astype("u1") & 7) & 1
                )
                grams.append(hashes[candidates] | position_mask)
                text_pos.append(start + candidates)
            order = np.concatenate(grams).argsort()
            grams = np.concatenate(grams)[order]
            text_pos = np.concatenate(text_pos)[order]
            posting_starts = self.postings.searchsorted(grams - position_mask)
            hit_counts = self.postings.searchsorted(grams, "right") - posting_starts
            for batch in slices_by_size(hit_counts, HITS_PER_STEP):
                gram_idx, posting_idx = expand_ranges(
                    posting_starts[batch], hit_counts[batch]
                )
                yield text_pos[batch][gram_idx], (
                    self.postings[posting_idx] & position_mask
                ).view(np.int64)


def _deduplicate(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[np.diff(values, prepend=-1) != 0]


def _word_class(character: str) -> int:
    if unicodedata.category(character)[0] not in "LMN":
        return 0
    return SINGLE_CHAR_CLASS if UNSPACED_SCRIPT_PATTERN.match(character) else 1
