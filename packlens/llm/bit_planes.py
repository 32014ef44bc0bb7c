"""Bit-sliced search for 64-bit fingerprints within a small Hamming distance.

Fingerprints are stored transposed in blocks of 64: plane ``b`` of a block is one machine word
holding bit ``b`` of each. One XOR then compares a bit of a query with a whole block. The 64
distance counters are bit-sliced too, with one word per binary digit.
"""

from collections.abc import Iterator

import numpy as np

from packlens.llm.texts import expand_ranges, slices_by_size

ALL_LANES_MASK = np.uint64(2**64 - 1)
BLOCKS_PER_STEP = 1 << 14
PLANES_BETWEEN_CHECKS = 8


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose so that ``[b, k]`` holds bit ``b`` of fingerprints ``64 k`` to ``64 k + 63``."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % 64)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare each fingerprint ``i`` with those from ``starts[i]`` to ``ends[i]`` (exclusive).

    Yields bounded batches of index pairs whose Hamming distance is at most ``radius``.
    """
    planes = to_bit_planes(fingerprints)
    block_counts = np.where(ends > starts, (ends - 1) // 64 - starts // 64 + 1, 0)
    for batch in slices_by_size(block_counts, BLOCKS_PER_STEP):
        queries, blocks = expand_ranges(starts[batch] // 64, block_counts[batch])
        queries += batch.start
        skip_low = np.maximum(starts[queries] - 64 * blocks, 0).astype(np.uint64)
        skip_high = np.maximum(64 * (blocks + 1) - ends[queries], 0).astype(np.uint64)
        lanes = (ALL_LANES_MASK << skip_low) & (ALL_LANES_MASK >> skip_high)
        matched, lanes = _find_lanes_within_radius(
            planes, fingerprints[queries], blocks, lanes, radius
        )
        rows, lane = np.nonzero(_unpack_bits(lanes))
        yield queries[matched][rows], 64 * blocks[matched][rows] + lane


def _find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of the (query, block) pairs with a lane within ``radius``.

    The counters are initialised to overflow when a distance exceeds the radius, which deactivates
    that lane. A block is pruned once it has no active lanes.
    """
    width = max(1, radius.bit_length())
    bias = (1 << width) - 1 - radius
    digits = np.array(
        [np.full(len(lanes), ALL_LANES_MASK * (bias >> i & 1)) for i in range(width)]
    )
    indices = np.arange(len(lanes))
    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            planes[i].take(blocks) ^ -(queries >> i & 1) for i in (bit, bit + 1)
        )
        # A carry-save adder sums two planes with a single carry propagation.
        half_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (digits[0] & half_sum)
        digits[0] ^= half_sum
        for digit in digits[1:]:
            digit ^= carry
            carry &= ~digit
        lanes = lanes & ~carry
        if (bit + 2) % PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lanes)
            indices, queries, blocks, lanes = (
                indices[active],
                queries[active],
                blocks[active],
                lanes[active],
            )
            digits = digits.take(active, axis=1)
    return indices, lanes


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )
