"""Sorted suffix runs: front coding for the shuffle, and k-way merging with a loser tree.

The merge uses longest common prefix (LCP) lengths, following Bingmann, Eberle and Sanders,
"Engineering Parallel String Sorting" (2017).
"""

from collections.abc import Iterator, Sequence
from io import BytesIO

import numpy as np
import zstandard

from packlens.llm.suffixes import (
    as_byte_strings,
    lcp_lengths,
    prefix_mask,
    sizes,
    suffix_dtype,
)

FrontCoded = Iterator[tuple[int, bytes]]

EXHAUSTED = (-1, b"")
COMPRESSION_LEVEL = 4


def sort_run(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes bytewise; also return each suffix's LCP length with its predecessor."""
    run = suffixes.take(
        np.lexsort((sizes(suffixes)[0], as_byte_strings(suffixes["ahead"])))
    )
    return run, _run_lcp_lengths(run)


def encode_run(run: np.ndarray) -> bytes:
    """Front-code a sorted run, omitting the prefix that each suffix shares with its predecessor."""
    ahead_lengths, behind_lengths = sizes(run)
    lcps = _run_lcp_lengths(run)
    window = run["ahead"].shape[1]
    numeric_bytes = (
        len(run).to_bytes(4)
        + _numeric_field_bytes(run).T.tobytes()
        + lcps.astype("<i2").tobytes()
    )
    left_context = run["behind"][:, ::-1][
        prefix_mask(behind_lengths, run["behind"].shape[1])[:, ::-1]
    ]
    tails = run["ahead"][
        prefix_mask(ahead_lengths, window) & ~prefix_mask(lcps, window)
    ]
    # Compress numbers and text as separate frames because their byte distributions differ.
    frames = numeric_bytes, left_context.tobytes() + tails.tobytes()
    return b"".join(zstandard.compress(frame, COMPRESSION_LEVEL) for frame in frames)


def merge_runs(
    encoded_runs: Sequence[bytes], window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge encoded runs and return the sorted suffixes and LCP lengths, as ``sort_run`` does."""
    runs, front_coded = zip(*(_decode_run(run, window) for run in encoded_runs))
    source_runs, lcps, strings = merge_front_coded(front_coded)
    merged = np.concatenate(runs).take(
        np.argsort(np.argsort(source_runs, kind="stable"))
    )
    merged["ahead"] = strings.astype(f"S{window}").view(np.uint8).reshape(-1, window)
    return merged, lcps


def merge_front_coded(
    runs: Sequence[FrontCoded],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted runs of (LCP length with the predecessor, remaining bytes) pairs.

    Returns the source run indices, LCP lengths and decoded strings, in merged order. Each tree
    node stores the loser of its last comparison and that string's LCP length with the winner. Of
    two strings, the one with the longer LCP with the last output sorts first. Bytes are compared
    only on a tie, starting after the common prefix.
    """
    n_runs = len(runs)
    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    loser_lcps = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = winners[2 * node], winners[2 * node + 1]
    paths = [
        [leaf >> level for level in range(1, leaf.bit_length())]
        for leaf in range(n_runs, 2 * n_runs)
    ]
    # Start each run with an empty sentinel string, so building the tree needs no comparisons.
    heads = [b""] * n_runs
    source_runs, lcps, strings = [], [], []
    winner, winner_lcp = winners[1], 0
    while winner_lcp >= 0:
        source_runs.append(winner)
        lcps.append(winner_lcp)
        strings.append(heads[winner])
        winner_lcp, tail = next(runs[winner], EXHAUSTED)
        heads[winner] = heads[winner][:winner_lcp] + tail
        for node in paths[winner]:
            lcp = loser_lcps[node]
            if lcp > winner_lcp:
                winner, losers[node] = losers[node], winner
                winner_lcp, loser_lcps[node] = lcp, winner_lcp
            elif lcp == winner_lcp >= 0:
                winner_head = heads[winner]
                loser_head = heads[losers[node]]
                try:
                    while winner_head[lcp] == loser_head[lcp]:
                        lcp += 1
                    should_swap = loser_head[lcp] < winner_head[lcp]
                except IndexError:
                    should_swap = len(loser_head) < len(winner_head)
                loser_lcps[node] = lcp
                if should_swap:
                    winner, losers[node] = losers[node], winner
    merged = np.array(source_runs), np.array(lcps), np.array(strings, object)
    _, sentinel_indices = np.unique(merged[0], return_index=True)
    return tuple(np.delete(column, sentinel_indices) for column in merged)


def _decode_run(encoded: bytes, window: int) -> tuple[np.ndarray, FrontCoded]:
    """Decode a run into records with ``ahead`` unset and an iterator of its front-coded values."""
    reader = zstandard.ZstdDecompressor().stream_reader(
        encoded, read_across_frames=True
    )
    read = BytesIO(reader.readall()).read
    run = np.zeros(int.from_bytes(read(4)), suffix_dtype(window))
    numeric_bytes = _numeric_field_bytes(run).T
    numeric_bytes[:] = np.frombuffer(read(numeric_bytes.size), np.uint8).reshape(
        numeric_bytes.shape
    )
    lcps = np.frombuffer(read(2 * len(run)), "<i2")
    ahead_lengths, behind_lengths = sizes(run)
    left_context = np.frombuffer(read(behind_lengths.sum()), np.uint8)
    run["behind"][:, ::-1][
        prefix_mask(behind_lengths, run["behind"].shape[1])[:, ::-1]
    ] = left_context
    return run, zip(lcps.tolist(), map(read, (ahead_lengths - lcps).tolist()))


def _numeric_field_bytes(run: np.ndarray) -> np.ndarray:
    """Return a byte view of each record's numeric fields."""
    return run.view(np.uint8).reshape(len(run), -1)[:, : run.dtype.fields["ahead"][1]]


def _run_lcp_lengths(run: np.ndarray) -> np.ndarray:
    lengths = sizes(run)[0]
    return np.minimum(
        lcp_lengths(run["ahead"]), np.minimum(lengths, np.roll(lengths, 1))
    )
