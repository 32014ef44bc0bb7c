"""Tests for sequence packing, using document round trips and a reference greedy assignment."""

import math
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from packlens.llm import tokens
from packlens.llm.packing import (
    assign_pieces,
    attention_cost,
    pack_documents,
    explode_sequence_pieces,
)
from packlens.llm.queries import default_tokenizer, packed_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    read_sample_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(default_tokenizer()))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=25))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(sizes):
    expected = [[] for _ in range(math.ceil(sum(sizes) / 16))]
    pending = [
        (d, s, min(16, n - s)) for d, n in enumerate(sizes) for s in range(0, n, 16)
    ]

    def free_capacity(sequence):
        return 16 - sum(length for *_, length in sequence)

    def cost(sequence):
        return round(sum(attention_cost(length, 4 / 3) for *_, length in sequence), 9)

    while pending:
        pending.sort(key=lambda piece: (-piece[2], piece))
        doc_index, start, length = pending.pop(0)
        target = min(
            expected,
            key=lambda sequence: (
                -min(free_capacity(sequence), length),
                cost(sequence),
            ),
        )
        if free_capacity(target) < length:
            pending.append(
                (
                    doc_index,
                    start + free_capacity(target),
                    length - free_capacity(target),
                )
            )
        target.append((doc_index, start, min(length, free_capacity(target))))
    assert assign_pieces(sizes, 16, 4 / 3) == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 3000)
    tokenizer_json = default_tokenizer().with_name(name).read_text()
    rng = random.Random(2)
    encoder = tokens.TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = [
        *"aZΣé1.,'!\n\t́ \x1c  ",
        "'s",
        "The",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "😀",
    ]
    for count in (0, 1, 300, 300):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(15))) for _ in range(count)
        ]
        texts += EDGE_CASE_TEXTS[1 : 2 + count]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


def test_pieces_are_contiguous_and_cover_all_documents(spark, sample_dir, ids_of):
    expected = {
        row["doc_id"]: ids_of(row["text"]) for row in read_sample_rows(sample_dir)
    }
    pieces = packed_pieces(spark, sample_dir).collect()
    doc_lengths = defaultdict(int)
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces):
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (doc_lengths[piece.doc_id], len(ids))
        assert piece.ids_crc32 == crc32(
            np.array(ids[piece.start :][: piece.length], "<u4")
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert max(seq_lengths.values()) == 4096 and len(seq_lengths) == math.ceil(
        sum(doc_lengths.values()) / 4096
    )


def test_packing_edge_cases_is_lossless_and_order_independent(spark, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_random_text(0, 100_000),
        *[generate_random_text(seed % 5, 30) for seed in range(40)],
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids=[None, *range(1, len(texts))])
    )
    packed_df, shuffled_packed_df = (
        pack_documents(df, default_tokenizer(), capacity=512, pool_bytes=200_000)
        for df in (docs_df, docs_df.repartition(3))
    )
    assert sorted(packed_df.collect()) == sorted(shuffled_packed_df.collect())
    reconstructed = defaultdict(list)
    for piece in explode_sequence_pieces(packed_df).orderBy("start").collect():
        reconstructed[piece.doc_id or 0] += np.frombuffer(piece.ids, "<u4").tolist()
    assert reconstructed == dict(enumerate(map(ids_of, texts)))


@pytest.mark.parametrize(
    "copies, ids", [(0, []), (3, [2, 2, 2, 9, 9, 9, 9, 9]), (4, [2, 2, 2, 2])]
)
def test_keeps_duplicate_rows_and_skips_padding_for_power_of_two_lengths(
    spark, copies, ids
):
    docs_df = documents(spark, [""] * copies, ids=[7] * copies)
    rows = pack_documents(docs_df, default_tokenizer(), capacity=8, pad_id=9).collect()
    assert np.frombuffer(b"".join(row.ids for row in rows), "<u4").tolist() == ids
