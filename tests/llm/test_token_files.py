"""Token files round-trip to the tokenizer's IDs. All texts and corruption are synthetic."""

import json
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from packlens.llm.byte_tokens import ByteLevelEncoder
from packlens.llm.queries import default_tokenizer, token_file_report
from packlens.llm.token_files import (
    ENTRY_DTYPE,
    Block,
    decode_blocks,
    read_token_files,
    write_token_files,
)
from packlens.llm.variable_bytes import decode_numbers, encode_numbers
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    read_sample_rows,
    with_conflicting_columns,
)

VOCABULARY = default_tokenizer("byte_bpe_50k")
NUMBERS = st.integers(0, 32).flatmap(lambda bits: st.integers(0, (1 << bits) - 1))
FRAGMENTS = [
    *" \n\t\r\v\x1c\x85\xa0 　'.<7é日Я",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(VOCABULARY))


@pytest.fixture(scope="module")
def encoder():
    return ByteLevelEncoder(VOCABULARY.read_text())


def encode_text(tokenizer, text, end_id=0):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


def read_back(spark, token_dir):
    rows = read_token_files(spark, str(token_dir)).orderBy("start").collect()
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


@settings(deadline=None, max_examples=300)
@given(st.lists(NUMBERS, max_size=30))
def test_variable_byte_encoding_matches_reference_and_round_trips(numbers):
    lengths = [max(1, (number.bit_length() + 7) // 8) for number in numbers]
    length_codes = sum(length - 1 << 2 * i for i, length in enumerate(lengths))
    control, data = encode_numbers(np.array(numbers, np.uint32))
    assert control == length_codes.to_bytes((len(numbers) + 3) // 4, "little")
    assert data == b"".join(
        n.to_bytes(length, "little") for n, length in zip(numbers, lengths)
    )
    assert decode_numbers(control, data, len(numbers)).tolist() == numbers
    with pytest.raises(ValueError, match="do not hold"):
        decode_numbers(control, data + b"\0", len(numbers))


@settings(deadline=None, max_examples=1500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join))
)
@example(["\n\n", "", "next"])
def test_byte_level_encoder_matches_tokenizer(tokenizer, encoder, texts):
    actual = encoder.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in actual] == [
        encode_text(tokenizer, text)[:-1] for text in texts
    ]


def test_letters_that_bypass_regex_match_tokenizer(tokenizer, encoder):
    texts = [f" a{chr(code_point)}b" for code_point in range(0x500)]
    actual = encoder.encode(pa.array(texts))
    assert [ids.tolist() for ids in actual] == [
        encode_text(tokenizer, text)[:-1] for text in texts
    ]


def test_report_matches_sequential_tokenization(spark, sample_dir, tokenizer):
    expected, start = [], 0
    for row in sorted(read_sample_rows(sample_dir), key=lambda row: row["doc_id"]):
        ids = np.array(encode_text(tokenizer, row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(token_file_report(spark, sample_dir).collect()) == expected


def test_files_decode_without_spark_in_filename_order(spark, tmp_path, tokenizer):
    texts = [generate_random_text(n, 1500 * (n % 100)) for n in range(0, 300, 11)]
    df = documents(spark, texts[::-1], range(len(texts), 0, -1)).repartition(3)
    write_token_files(
        df, VOCABULARY, f"{tmp_path}/ids", block_bytes=1000, blocks_per_file=2
    )

    summary = json.loads((tmp_path / "ids" / "_ranks.json").read_text())
    paths = sorted((tmp_path / "ids").glob("part-*"))
    id_of_rank = np.array(summary["id_of_rank"])
    blocks = [
        block
        for path in paths
        for block in decode_blocks(path.read_bytes(), id_of_rank)
    ]
    expected = [
        token
        for encoding in tokenizer.encode_batch(texts)
        for token in [*encoding.ids, 0]
    ]
    assert len(blocks) > len(paths) > 1
    assert np.concatenate([block.ids for block in blocks]).tolist() == expected
    assert (summary["n_documents"], summary["n_tokens"]) == (len(texts), len(expected))

    counts = Counter(expected)
    assert summary["id_of_rank"] == sorted(
        range(50_257), key=lambda token: -counts[token]
    )
    assert sum(path.stat().st_size for path in paths) < 1.3 * len(expected)


def test_writes_all_edge_case_and_duplicate_rows(sliced_spark, tmp_path, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_random_text(1, 200_000),
        "a <|endoftext|> b",
        "same",
        "same",
        "no id",
    ]
    ids = [*range(-5, 5), 2**63 - 1, -(2**63), 7, 7, None]
    df = with_conflicting_columns(documents(sliced_spark, texts, ids))
    write_token_files(
        df.selectExpr("*", "1 AS task", "2 AS ids"), VOCABULARY, f"{tmp_path}/a"
    )
    rows = sorted(zip(ids, texts), key=lambda row: (row[0] is not None, row[0]))
    assert read_back(sliced_spark, tmp_path / "a") == [
        (i, encode_text(tokenizer, t)) for i, t in rows
    ]


def test_supports_alternate_tokenizer_and_end_id_above_16_bits(spark, tmp_path):
    tokenizer_path = default_tokenizer()
    df = documents(spark, EDGE_CASE_TEXTS)
    write_token_files(df, tokenizer_path, f"{tmp_path}/ids", end_id=70_000)
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    expected = [encode_text(tokenizer, text, 70_000) for text in EDGE_CASE_TEXTS]
    assert read_back(spark, tmp_path / "ids") == list(enumerate(expected))


def test_empty_input_round_trips_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    write_token_files(documents(spark, []), VOCABULARY, f"{tmp_path}/ids")
    assert read_back(spark, tmp_path / "ids") == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, ["text"]), VOCABULARY, f"{tmp_path}/ids")


@pytest.mark.parametrize("copies", [0, 2])
def test_detects_missing_or_duplicate_blocks(spark, tmp_path, copies):
    write_token_files(
        documents(spark, ["one", "two", "three"]), VOCABULARY, f"{tmp_path}/ids"
    )
    part_file = max(
        (tmp_path / "ids").glob("part-*"), key=lambda path: path.stat().st_size
    )
    part_file.write_bytes(part_file.read_bytes() * copies)
    with pytest.raises(ValueError, match="were written"):
        read_token_files(spark, f"{tmp_path}/ids")


def test_detects_corrupted_or_truncated_blocks():
    ranks = np.arange(1000, dtype=np.uint32)
    content = Block(
        5, np.array([(1, 3, True)], ENTRY_DTYPE), np.array([7, 999, 0])
    ).encode(ranks)
    assert [block.ids.tolist() for block in decode_blocks(content + b"\n", ranks)] == [
        [7, 999, 0]
    ]
    for i in range(1, len(content)):
        for corrupted in (
            content[:i],
            content[:i] + bytes([content[i] ^ 1]) + content[i + 1 :],
        ):
            with pytest.raises(ValueError):
                list(decode_blocks(corrupted, ranks))
