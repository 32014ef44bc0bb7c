"""Byte-aligned variable-length encoding of 32-bit integers, with lengths stored separately.

Implements Stream VByte (Lemire, Kurz and Rupp, 2018). The data stream stores the one to four low
bytes of each integer. The control stream stores each length minus one in two bits, packed four per
byte starting at the low bits. The decoder therefore never branches on a data byte: each control
byte indexes a lookup table.
"""

import numpy as np

SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)

# Lookup tables by control byte: the lengths, byte offsets and bit masks of its four integers.
LENGTHS = (np.arange(256)[:, None] >> SHIFTS & 3) + 1
BYTE_OFFSETS = LENGTHS.cumsum(axis=1) - LENGTHS
MASKS = ((1 << 8 * LENGTHS) - 1).astype(np.uint32)
GROUP_LENGTHS = LENGTHS.sum(axis=1).astype(np.uint8)

# Keeps the working arrays in the CPU cache.
GROUPS_PER_STEP = 1 << 12


def control_length(count: int) -> int:
    """Return the number of control bytes needed for ``count`` integers."""
    return (count + 3) // 4


def encode_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Encode ``numbers`` as a control stream and a data stream."""
    starts = range(0, len(numbers), 4 * GROUPS_PER_STEP)
    chunks = [
        _encode_chunk(numbers[start : start + starts.step].astype("<u4"))
        for start in starts
    ]
    return b"".join(control for control, _ in chunks), b"".join(
        data for _, data in chunks
    )


def decode_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` integers, raising ``ValueError`` if the stream lengths are inconsistent."""
    codes = np.frombuffer(control, np.uint8)
    lengths = GROUP_LENGTHS.take(codes)
    unused_slots = 4 * len(codes) - count
    if len(codes) != control_length(count) or lengths.sum() != len(data) + unused_slots:
        raise ValueError(f"the streams do not hold {count} numbers")
    padded = bytes(data) + bytes(unused_slots + 3)
    # Zero-copy view of the four bytes starting at each offset.
    windows = np.ndarray(len(data) + unused_slots, "<u4", padded, strides=1)
    numbers = np.empty((len(codes), 4), np.uint32)
    start = 0
    for i in range(0, len(codes), GROUPS_PER_STEP):
        chunk = slice(i, i + GROUPS_PER_STEP)
        ends = start + lengths[chunk].cumsum(dtype=np.intp)
        offsets = (ends - lengths[chunk])[:, None] + BYTE_OFFSETS.take(
            codes[chunk], axis=0
        )
        numbers[chunk], start = (
            windows[offsets] & MASKS.take(codes[chunk], axis=0),
            ends[-1],
        )
    return numbers.ravel()[:count]


def _encode_chunk(numbers: np.ndarray) -> tuple[bytes, bytes]:
    byte_mask = np.ones((len(numbers), 4), bool)
    codes = np.zeros(4 * control_length(len(numbers)), np.uint8)
    for byte in range(1, 4):
        byte_mask[:, byte] = needs_byte = numbers >= 1 << 8 * byte
        codes[: len(numbers)] += needs_byte
    control = sum(codes[slot::4] << shift for slot, shift in enumerate(SHIFTS))
    return (
        control.tobytes(),
        numbers.view(np.uint8).compress(byte_mask.ravel()).tobytes(),
    )
