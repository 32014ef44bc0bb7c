"""Byte-level BPE tokenization that encodes each distinct pre-token only once.

Byte-level tokenizers preserve whitespace, so texts cannot simply be split into words. They do
pre-tokenize with a fixed regex, and no token crosses those splits. Two kinds of split can be found
from the raw bytes: after a run of letters, and before whitespace followed by a visible character.
"""

import json
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from packlens.llm.texts import ASCII_SPACE, text_bytes
from packlens.llm.tokens import ID_LIST_TYPE, TextEncoder

BYTES = np.arange(256)
IS_LETTER = ((BYTES | 0x20) >= ord("a")) & ((BYTES | 0x20) <= ord("z"))
IS_ASCII_NON_LETTER = (BYTES < 0x80) & ~IS_LETTER
IS_SPACE = np.isin(BYTES, list(ASCII_SPACE.encode()))
# Excludes the UTF-8 lead bytes of non-ASCII whitespace.
IS_VISIBLE_START = (BYTES > 0x20) & ~np.isin(BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
# Lookup tables for adjacent byte pairs: whether to split between them, or before the pair.
IS_SPLIT_BETWEEN = np.outer(IS_LETTER, IS_ASCII_NON_LETTER)
IS_SPLIT_BEFORE = np.outer(IS_SPACE, IS_VISIBLE_START)

# The vocabulary maps bytes with no Latin-1 glyph to code points starting at U+0100.
IS_INVISIBLE = (BYTES <= 0x20) | ((BYTES >= 0x7F) & (BYTES <= 0xA0)) | (BYTES == 0xAD)
BYTE_TO_UNICODE = np.where(IS_INVISIBLE, 0xFF + IS_INVISIBLE.cumsum(), BYTES).astype(
    "<u2"
)


class ByteLevelEncoder(TextEncoder):
    """Produces the same ids as ``Tokenizer.encode`` for tokenizers accepted by ``suits``."""

    # An optional space, then Latin or Cyrillic letters; the pre-tokenizer never splits these.
    plain_word = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"

    def __init__(self, definition: str):
        super().__init__(definition)
        self._by_word = self._by_model = True

    @staticmethod
    def suits(definition: str) -> bool:
        """Return whether the tokenizer's only preprocessing is the byte-level regex split."""
        config = json.loads(definition)
        expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        return not config["normalizer"] and (
            expected.items() <= (config["pre_tokenizer"] or {}).items()
        )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, starts = text_bytes(texts)
        raw = np.frombuffer(data, np.uint8)
        is_split = np.ones(len(raw) + 1, bool)
        pairs = raw[:-1].astype(np.intp) << 8 | raw[1:]
        is_split[1:-1] = IS_SPLIT_BETWEEN.take(pairs)
        # Ignore byte pairs that span two texts, so the next text cannot affect the splits.
        pairs[starts[(starts > 0) & (starts < len(raw))] - 1] = 0
        is_split[:-2] |= IS_SPLIT_BEFORE.take(pairs)
        # Special tokens are matched before pre-tokenization, so don't split texts containing them.
        for token in self._tokenizer.get_added_tokens_decoder().values():
            if token.content.encode() in data:
                for row in np.flatnonzero(pc.match_substring(texts, token.content)):
                    is_split[starts[row] : starts[row + 1]] = False
        is_split[starts] = True
        splits = np.flatnonzero(is_split)
        buffers = pa.py_buffer(splits), pa.py_buffer(data)
        return pa.LargeStringArray.from_buffers(
            len(splits) - 1, *buffers
        ), splits.searchsorted(starts)

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        tokenize, (data, starts) = self._tokenizer.model.tokenize, text_bytes(words)
        mapped = (
            BYTE_TO_UNICODE.take(np.frombuffer(data, np.uint8))
            .tobytes()
            .decode("utf-16-le")
        )
        tokens, offsets = [], [0]
        for start, end in pairwise(starts.tolist()):
            tokens += tokenize(mapped[start:end])
            offsets.append(len(tokens))
        ids = np.array([token.id for token in tokens], np.uint32)
        return pa.LargeListArray.from_arrays(np.array(offsets), ids)


@lru_cache(maxsize=1)
def fastest_encoder(definition: str) -> TextEncoder:
    """Return the fastest encoder for a tokenizer's JSON, cached across a Python worker's tasks."""
    return (ByteLevelEncoder if ByteLevelEncoder.suits(definition) else TextEncoder)(
        definition
    )
