"""Text tokenisation with a per-worker cache of encoded words."""

from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from packlens.llm.texts import BLOCK_BYTES, Words, slices_by_size

MAX_REMEMBERED_BYTES = 32 << 20
WORDS_PER_CALL = 256

ID_LIST_TYPE = pa.large_list(pa.uint32())

# Most words match this pattern, and many tokenizers only lowercase and split such words.
PLAIN_WORD_PATTERN = r"^(?P<letters>[A-Za-z]+)(?P<stop>[.,]?)$"

# Words in varied contexts, used to check which fast paths match the tokenizer's output.
PROBE_TEXT = (
    "One two,\tthree's\n\n4 5 . 's  e ́\r\nNew York.\v\fUSA, of the McKayxzq end. "
)


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode`` without special tokens.

    A tokenizer that discards whitespace encodes each word independently of its context. In that
    case each distinct word is encoded once and cached, which is several times faster.
    """

    plain_word = PLAIN_WORD_PATTERN

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], ID_LIST_TYPE)

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = PROBE_TEXT + " ".join(token.content for token in added_tokens)
        words = pa.array(probe.split())
        plain_words = words.filter(pc.match_substring_regex(words, PLAIN_WORD_PATTERN))
        self._by_word = (
            self._encode_texts([probe]).values == self._encode_words(words).values
        )
        self._by_model = self._encode_plain(plain_words) == self._encode_words(
            plain_words
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        if not self._by_word:
            return [
                ids.values.to_numpy() for ids in self._encode_texts(texts.to_pylist())
            ]
        word_blocks, block_bounds = [], []
        for rows in slices_by_size(pc.binary_length(texts).to_numpy(), BLOCK_BYTES):
            words, word_bounds = self._split(texts[rows])
            word_blocks.append(words)
            block_bounds.append(word_bounds)
        encoded = []
        for indices, word_bounds in zip(self._remember(word_blocks), block_bounds):
            ids = self._ids.take(indices)
            encoded += np.split(
                ids.values.to_numpy(), ids.offsets.to_numpy()[word_bounds[1:-1]]
            )
        # The worker is reused after the task, so release the large lookup table's memory.
        pa.default_memory_pool().release_unused()
        return encoded

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of words and the word offsets that delimit each text."""
        words = Words(texts)
        return words.strings, words.bounds

    def _remember(self, blocks: list[pa.Array]) -> list[np.ndarray]:
        """Encode and cache unseen words, and return each block's indices into the cache."""
        while self._words.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            # Frequent words tend to be cached early, so evict the newest entries.
            n_retained = len(self._words) * 3 // 4
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        n_cached = len(self._words)
        vocab = pa.concat_arrays([self._words, *blocks]).dictionary_encode()
        new_ids = self._encode_new(vocab.dictionary[n_cached:])
        self._words, self._ids = vocab.dictionary, pa.concat_arrays(
            [self._ids, new_ids]
        )
        return np.split(
            vocab.indices.to_numpy()[n_cached:], np.cumsum(list(map(len, blocks)))[:-1]
        )

    def _encode_new(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, self.plain_word).to_numpy(
            zero_copy_only=False
        )
        is_plain = is_plain & self._by_model
        parts = [pa.array([], ID_LIST_TYPE)]
        for mask, encode in (~is_plain, self._encode_words), (
            is_plain,
            self._encode_plain,
        ):
            subset = words.filter(mask)
            starts = range(0, len(subset), WORDS_PER_CALL)
            parts += [
                encode(subset[start : start + WORDS_PER_CALL]) for start in starts
            ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        """Encode plain words directly with the tokenizer's model, skipping costly preprocessing."""
        tokenize = self._tokenizer.model.tokenize
        letters, puncts = pc.extract_regex(
            pc.ascii_lower(words), PLAIN_WORD_PATTERN
        ).flatten()
        pairs = zip(
            letters.to_numpy(zero_copy_only=False),
            puncts.to_numpy(zero_copy_only=False),
        )
        token_lists = (
            tokenize(word) + (tokenize(punct) if punct else []) for word, punct in pairs
        )
        return pa.array(
            [[token.id for token in tokens] for tokens in token_lists], ID_LIST_TYPE
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.LargeListArray.from_arrays(offsets, np.array(encoding.ids, np.uint32))

    def _encode_texts(self, texts: Iterable[str]) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, np.uint32) for encoding in encodings], ID_LIST_TYPE
        )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> TextEncoder:
    """Return the encoder for a tokenizer's JSON, cached across tasks on the same Python worker."""
    return TextEncoder(definition)
