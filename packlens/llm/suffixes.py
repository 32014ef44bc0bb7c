"""Sparse suffix sampling that detects every repeated byte window in a corpus.

Each window of a text is anchored at its minimizer: the start of its 16-byte substring with the
smallest hash. The minimizer depends only on the window's bytes, so equal windows have the same
relative anchor position. Adjacent windows usually share an anchor, which leaves about one suffix
to sort per forty 100-byte windows. Two windows are equal if and only if their anchors' suffixes
share a long enough prefix and the bytes before the anchors also match. This comparison uses the
bytes themselves, so hash collisions cannot cause false matches.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from packlens.llm.texts import splitmix64, slices_by_size

ANCHOR_BYTES = 16
CHUNK_BYTES = 1 << 17
REDISTRIBUTE_BATCH_SIZE = 1 << 14


def suffix_dtype(window: int) -> np.dtype:
    """Return the structured dtype for a suffix starting at byte ``start`` of document ``doc_id``.

    A suffix represents the windows that begin ``nearest`` to ``farthest`` bytes before it.
    ``ahead`` holds its bytes up to the end of those windows, and ``behind`` holds the preceding
    bytes in reverse order. ``settled`` marks a resolved suffix, whose windows are all known
    repeats. ``route`` is the partition key that determines where it is merged.
    """
    return np.dtype(
        [
            ("doc_id", "<i8"),
            ("route", "<u8"),
            ("start", "<i4"),
            ("nearest", "<i2"),
            ("farthest", "<i2"),
            ("settled", "?"),
            ("ahead", "u1", (window,)),
            ("behind", "u1", (window - ANCHOR_BYTES,)),
        ]
    )


class TextChunk:
    """Concatenated text pieces, with the anchors of all windows contained in a single piece."""

    def __init__(self, pieces: list[tuple[int, int, memoryview]], window: int):
        doc_ids, offsets, texts = zip(*pieces)
        self.window = window
        self.doc_ids = np.array(doc_ids)
        self.offsets = np.array(offsets)
        padding = bytes(window)
        self.data = np.frombuffer(b"".join([padding, *texts, padding]), np.uint8)
        self.bounds = window + np.cumsum([0, *map(len, texts)])

        words64 = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,)).copy()
        self.hashes = words64[:-8] * np.uint64(0x9E3779B97F4A7C15)
        self.hashes += words64[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
        positions = np.arange(len(self.hashes), dtype=np.uint64)
        sort_keys = self.hashes & np.uint64(0xFFFFFFFF00000000) | positions
        minimizers = _sliding_minimum(sort_keys, window - ANCHOR_BYTES + 1).astype(
            np.uint32
        )
        minimizers[0] = minimizers[-1] = 0
        minimizers[self.bounds[:, None] - np.arange(1, window)] = 0

        run_starts = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
        valid = np.flatnonzero(minimizers[run_starts])
        self.first_windows = run_starts[valid]
        self.last_windows = run_starts[valid + 1] - 1
        self.anchors = minimizers[self.first_windows].astype(np.int64)
        self.routes = splitmix64(self.hashes[self.anchors])

    def signatures(self) -> np.ndarray:
        """Return one hash per anchor, covering all bytes in its windows."""
        prefix_sums = np.cumsum(self.hashes * (self.hashes >> 32))
        ends = self.last_windows + self.window - ANCHOR_BYTES
        return splitmix64(prefix_sums[ends] - prefix_sums[self.first_windows - 1])

    def suffixes(self) -> np.ndarray:
        """Return one suffix per anchor, with a hash of its leading bytes as the partition key."""
        starts = self.anchors
        lookback = self.window - ANCHOR_BYTES
        piece_indices = self.bounds.searchsorted(starts, "right") - 1
        records = np.zeros(len(starts), suffix_dtype(self.window))
        records["doc_id"], records["route"] = self.doc_ids[piece_indices], self.routes
        records["start"] = (
            starts - self.bounds[piece_indices] + self.offsets[piece_indices]
        )
        records["nearest"] = starts - self.last_windows
        records["farthest"] = starts - self.first_windows
        ahead_lengths, behind_lengths = sizes(records)
        records["ahead"] = sliding_window_view(self.data, self.window)[starts]
        records["ahead"] *= prefix_mask(ahead_lengths, self.window)
        records["behind"] = sliding_window_view(self.data, lookback)[
            starts - lookback, ::-1
        ]
        records["behind"] *= prefix_mask(behind_lengths, lookback)
        return records


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[TextChunk]:
    """Split rows of ``doc_id`` and binary ``text`` into chunks, covering each window once."""
    for batch in batches:
        texts = (memoryview(text.as_buffer()) for text in batch["text"])
        pieces = [
            (doc_id, offset, text[offset : offset + CHUNK_BYTES + window - 1])
            for doc_id, text in zip(batch["doc_id"].to_pylist(), texts)
            for offset in range(0, len(text) - window + 1, CHUNK_BYTES)
        ]
        for chunk in slices_by_size(
            np.array([len(piece[2]) for piece in pieces]), CHUNK_BYTES
        ):
            yield TextChunk(pieces[chunk], window)


def sizes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the valid byte lengths of ``ahead`` and ``behind``, or 0 for resolved suffixes."""
    window = suffixes["ahead"].shape[1]
    is_unresolved = ~suffixes["settled"]
    return (window - suffixes["nearest"]) * is_unresolved, suffixes[
        "farthest"
    ] * is_unresolved


def prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a mask that selects the first ``lengths[i]`` columns of row ``i``."""
    return np.tri(width + 1, width, -1, dtype=bool).take(lengths, axis=0)


def as_byte_strings(rows: np.ndarray) -> np.ndarray:
    """Convert the rows of a byte matrix to byte strings that sort lexicographically."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def lcp_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the length of each row's longest common prefix (LCP) with the previous row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    mismatches[1:, :-1] = rows[1:] != rows[:-1]
    return mismatches.argmax(axis=1)


def mark_repeated_windows(suffixes: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return a mask where ``[i, d]`` marks a repeat starting ``d`` bytes before suffix ``i``.

    ``suffixes`` must be sorted, and ``lcp`` holds each suffix's LCP length with its predecessor. A
    window is a repeat if an equal window among these suffixes starts earlier in the corpus.
    """
    window = suffixes["ahead"].shape[1]
    lookback = suffixes["behind"].shape[1]
    owned = _owned_window_mask(suffixes)
    repeats = owned & suffixes["settled"][:, None]

    matches_previous = lcp >= ANCHOR_BYTES
    candidates = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
    behind = suffixes["behind"][candidates]
    ahead_lcp = lcp[candidates]
    behind_order = np.argsort(as_byte_strings(behind))
    behind_lcp = lcp_lengths(behind[behind_order])
    corpus_order = np.lexsort(
        (suffixes["start"][candidates], suffixes["doc_id"][candidates])
    )
    behind_rank = np.argsort(behind_order)
    owned = np.ascontiguousarray(owned[candidates[corpus_order]].T)
    for distance in range(lookback + 1):
        owners = corpus_order[owned[distance]]
        ahead_key = np.cumsum(ahead_lcp < window - distance)[owners]
        behind_key = np.cumsum(behind_lcp < distance)[behind_rank[owners]]
        _, earliest = np.unique(
            ahead_key * (len(candidates) + 1) + behind_key, return_index=True
        )
        repeats[candidates[np.delete(owners, earliest)], distance] = True
    return repeats


def resolve_repeated_suffixes(suffixes: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """For each suffix with repeated windows, return a resolved suffix covering those windows.

    The windows all contain the anchor, so they form one contiguous byte range.
    """
    indices = np.flatnonzero(repeats.any(axis=1))
    resolved = suffixes.take(indices)
    repeats = repeats[indices]
    resolved["settled"], resolved["nearest"] = True, repeats.argmax(axis=1)
    resolved["farthest"] = repeats.shape[1] - 1 - repeats[:, ::-1].argmax(axis=1)
    resolved["ahead"] = resolved["behind"] = 0
    return resolved


def find_redundant_suffixes(suffixes: np.ndarray) -> np.ndarray:
    """Return the indices of resolved suffixes covered by others, as in a long run of one letter.

    Ranges that start in the same window-sized bucket all overlap, so the first to start and the
    last to end cover their union.
    """
    resolved = np.flatnonzero(suffixes["settled"])
    window = suffixes["ahead"].shape[1]
    doc_ids = suffixes["doc_id"][resolved]
    starts = suffixes["start"][resolved]
    firsts = starts - suffixes["farthest"][resolved]
    lasts = starts - suffixes["nearest"][resolved]
    buckets, keep_indices = firsts // window, []
    for sort_key in (firsts, -lasts):
        order = np.lexsort((sort_key, buckets, doc_ids))
        is_new_bucket = (np.diff(buckets[order]) != 0) | (np.diff(doc_ids[order]) != 0)
        keep_indices += [order[:1], order[1:][is_new_bucket]]
    return np.delete(resolved, np.concatenate(keep_indices))


def redistribute_skewed_suffixes(
    suffixes: np.ndarray, lcp: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of replacements for sorted suffixes whose leading bytes form a hot key.

    Repeats among these suffixes are resolved. Every other window becomes its own suffix, keyed by
    a hash of all its bytes, so the contexts of a common phrase are distributed across all tasks.
    """
    repeats = mark_repeated_windows(suffixes, lcp)
    window = suffixes["ahead"].shape[1]
    yield resolve_repeated_suffixes(suffixes, repeats)
    unresolved = _owned_window_mask(suffixes) & ~repeats
    for batch_slice in slices_by_size(unresolved.sum(axis=1), REDISTRIBUTE_BATCH_SIZE):
        batch, (rows, distances) = suffixes[batch_slice], np.nonzero(
            unresolved[batch_slice]
        )
        context = np.hstack([batch["behind"][:, ::-1], batch["ahead"]])
        rekeyed = np.zeros(len(rows), suffixes.dtype)
        rekeyed["doc_id"] = batch["doc_id"][rows]
        rekeyed["start"] = batch["start"][rows] - distances
        rekeyed["ahead"] = sliding_window_view(context, window, axis=1)[
            rows, -1 - distances
        ]
        rekeyed["route"] = splitmix64(
            rekeyed["ahead"] @ splitmix64(np.arange(1, window + 1))
        )
        yield rekeyed


def _owned_window_mask(suffixes: np.ndarray) -> np.ndarray:
    width = suffixes["behind"].shape[1] + 1
    return prefix_mask(suffixes["farthest"] + 1, width) & ~prefix_mask(
        suffixes["nearest"], width
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of every ``width`` consecutive values by repeatedly doubling the span."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
