"""Smith-Waterman alignment of a short sequence of words with a passage."""

from typing import NamedTuple

import numpy as np

# Score for a matching word. Substitutions, insertions and deletions each have a penalty of 1.
MATCH = 2


class Alignment(NamedTuple):
    """A local alignment's score and its first and last word indices in the passage and item."""

    score: int
    first: int
    last: int
    item_first: int
    item_last: int


def align(item: np.ndarray, passage: np.ndarray, min_score: float) -> Alignment | None:
    """Return the best local alignment, or None if it scores less than ``min_score``.

    Ties are broken by earliest end position in the passage, then by shortest length.
    """
    if score_upper_bound(item, passage) < min_score:
        return None
    score, end, item_end = _find_best_end(item, passage)
    if score < max(min_score, 1):
        return None
    # A positive score needs matches to outweigh gap penalties, which bounds the alignment length.
    window = passage[max(0, end - (MATCH + 1) * len(item)) : end]
    _, length, item_suffix_length = _find_best_end(item[::-1], window[::-1])
    return Alignment(
        score,
        end - length,
        end - 1,
        *sorted([len(item) - item_suffix_length, item_end - 1])
    )


def banded_scores(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Compute the best banded alignment score for each pair of rows in ``items`` and ``passages``.

    Items must have fewer than 64 words. Item word ``i`` is compared only with passage words ``i``
    to ``i + d``, where ``d`` is the difference in length. The computation is vectorised across
    pairs, so each pair takes well under a microsecond.
    """
    items = np.ascontiguousarray(items.T)
    passages = np.ascontiguousarray(passages.T)
    band_width = len(passages) - len(items) + 1
    row, best_scores = np.zeros((2, band_width, items.shape[1]), np.int8)
    for position, words in enumerate(items):
        candidate_scores = row + (MATCH + 1) * (
            passages[position : position + band_width] == words
        ).view(np.int8)
        np.maximum(candidate_scores[:-1], row[1:], out=candidate_scores[:-1])
        row = np.maximum(candidate_scores - 1, 0)
        for step in range((band_width - 1).bit_length()):
            gap = 1 << step
            np.maximum(row[gap:], row[:-gap] - gap, out=row[gap:])
        np.maximum(best_scores, row, out=best_scores)
    return best_scores.max(axis=0)


def score_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Return an upper bound on the alignment score: the best span score ignoring word order.

    Most passages share a seed with an item only by chance. This bound prunes them in a single
    pass instead of one pass per item word.
    """
    prefix_sums = np.cumsum(np.where(np.isin(passage, item), MATCH, -1))
    return int(
        (prefix_sums - np.minimum.accumulate(np.minimum(prefix_sums, 0))).max(initial=0)
    )


def _find_best_end(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best score and its earliest end offsets (exclusive) in the passage and item."""
    columns = np.arange(len(passage))
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, -1)
        candidate_scores = np.maximum(np.maximum(diagonal, row[1:] - 1), 0)
        # Horizontal gaps cost 1 per column, so a cumulative maximum handles them in one pass.
        row[1:] = np.maximum.accumulate(candidate_scores + columns) - columns
        end = int(row.argmax())
        best = min(best, (-int(row[end]), end, item_end))
    return -best[0], best[1], best[2]
