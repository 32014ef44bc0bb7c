"""Round-trip tests for chat formatting. All conversations are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from packlens.llm.chat import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    format_conversations,
    parse_turns,
)
from packlens.llm.chat_digests import compute_conversation_digests
from packlens.llm.queries import read_table
from packlens.session import materialize, create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    read_sample_rows,
    with_conflicting_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def compute_expected_digests(turns):
    """Return the turn count, conversation digest, and length and digest of the assistant text."""
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    assistant_text = "".join(text or "" for role, text in turns if role == "assistant")
    digests = [
        sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
    ]
    return len(turns), digests[0], len(assistant_text), digests[1]


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    rows = [
        (1, 3, "assistant", "😀</s>"),
        (1, 0, "system", "a\\b"),
        (1, 2, "assistant", "yes"),
        (1, 4, "tool", None),
        (1, 1, "user", "[INST]?"),
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(create_local_dataframe(spark, rows, TURNS_SCHEMA))
    )
    (row,) = formatted_df.collect()
    assert row.text == (
        r"<s>[SYSTEM]a\\b[/SYSTEM][INST][\INST]?[/INST]"
        r"[ANSWER]yes[MORE]😀<\/s></s>[ROLE]tool[/ROLE][END]"
    )
    assert row.n_messages == 4
    assert [row.text[start:end] for start, end in row.loss_spans] == ["yes", r"😀<\/s>"]
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(formatted_df))


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_arbitrary_text_and_roles_round_trip(sliced_spark, turns_per_part):
    rng = random.Random(1)
    fragments = [
        *INSTRUCT_TEMPLATE.control_strings,
        "\\",
        "[",
        "INST]",
        "<",
        "/s>",
        "\n",
        "$0",
        "é",
        "😀",
        " ",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    roles = ["user", "assistant", "assistant", "system", None]
    conversations = {
        conv_id: [
            (
                rng.choice([*roles, generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(1 + conv_id % 9)
        ]
        for conv_id in range(150)
    }
    conversations[None] = [
        ("assistant", text) for text in [*EDGE_CASE_TEXTS, "[INST]\\" * 100_000]
    ]
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    turns_df = create_local_dataframe(
        sliced_spark, rng.sample(rows, len(rows)), TURNS_SCHEMA
    )
    digests_df = compute_conversation_digests(
        format_conversations(turns_df, turns_per_part=turns_per_part)
    )
    expected = {
        conv_id: compute_expected_digests(turns)
        for conv_id, turns in conversations.items()
    }
    assert {row.conv_id: row[1:5] for row in digests_df.collect()} == expected


def test_ties_sort_by_role_and_text_and_null_turn_numbers_sort_last(spark):
    turns = [
        (None, "user", "z"),
        *((0, "user", text) for text in "baa"),
        (0, None, "c"),
    ]
    formatted_df = format_conversations(
        create_local_dataframe(spark, [(1, *turn) for turn in turns], TURNS_SCHEMA)
    )
    (parsed_turns,) = formatted_df.select(parse_turns(F.col("text"))).first()
    assert parsed_turns == [
        ("", "c"),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "z"),
    ]


def test_oversized_conversation_is_split_into_bounded_parts(sliced_spark):
    turns_df = sliced_spark.range(9000).selectExpr(
        "IF(id % 3 = 0, -1, id) conv_id",
        "id * 1000 turn",
        "'assistant' role",
        "'a' text",
    )
    parts_df = (
        format_conversations(turns_df)
        .where("conv_id = -1")
        .select("part", F.size("loss_spans"))
    )
    assert sorted(parts_df.collect()) == [(0, 1024), (1, 1024), (2, 952)]


@pytest.mark.parametrize("turns_per_part", [1, 3])
def test_concatenated_parts_match_unsplit_conversation(sliced_spark, turns_per_part):
    rng = random.Random(2)
    roles = ["user", "assistant", "assistant", "to[END]ol", None]
    # Synthetic turns with same-role runs that end at a part boundary, cross it, or span several parts.
    rows = [
        (key or None, n, rng.choice(roles), rng.choice(["", "é😀", "<s>", "[MORE]"]))
        for key in range(30)
        for n in range(12 - key % 12)
    ]
    rows += [
        (-1 - key, n, role, "a") for key, role in enumerate(roles) for n in range(10)
    ]
    turns_df = create_local_dataframe(sliced_spark, rows, TURNS_SCHEMA)
    unsplit_df = materialize(format_conversations(turns_df))
    parts_df = materialize(
        format_conversations(turns_df, turns_per_part=turns_per_part)
    )

    def merge_parts(formatted_df):
        merged = {}
        for row in sorted(formatted_df.collect(), key=lambda row: row.part):
            text, spans, n_messages = merged.get(row.conv_id, ("", [], 0))
            spans += [
                (len(text) + start, len(text) + end) for start, end in row.loss_spans
            ]
            merged[row.conv_id] = text + row.text, spans, n_messages + row.n_messages
        return merged

    assert merge_parts(parts_df) == merge_parts(unsplit_df)
    assert set(compute_conversation_digests(parts_df).collect()) == set(
        compute_conversation_digests(unsplit_df).collect()
    )


def test_oversized_conversations_are_hashed_without_collecting_parts(sliced_spark):
    sliced_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    turns_df = sliced_spark.range(6000).selectExpr(
        "nullif(id % 3, 0) conv_id",
        "id turn",
        "IF(id % 4 = 0, 'user', 'assistant') role",
        "concat('é</s>', id) text",
    )
    formatted_df = materialize(format_conversations(turns_df, turns_per_part=50))
    digests_df = compute_conversation_digests(formatted_df)
    turns = [("assistant" if n % 4 else "user", f"é</s>{n}") for n in range(6000)]
    expected = {
        key or None: compute_expected_digests(turns[key::3]) for key in range(3)
    }
    rows = digests_df.collect()
    assert {row.conv_id: row[1:5] for row in rows} == expected
    lengths_df = formatted_df.groupBy("conv_id").agg(F.sum(F.length("text")))
    assert {row.conv_id: row.formatted_chars for row in rows} == dict(
        lengths_df.collect()
    )
    assert "collect_list" not in get_executed_plan(digests_df)


def test_empty_input_returns_no_conversations(spark):
    assert compute_conversation_digests(
        format_conversations(create_local_dataframe(spark, [], TURNS_SCHEMA))
    ).isEmpty()


@pytest.mark.parametrize(
    "markers", [("<u>", "<u>x"), ("##", "<e>"), ("<\\>", "<e>"), ("u", "<e>")]
)
def test_rejects_template_with_ambiguous_markers(markers):
    with pytest.raises(ValueError, match="told apart"):
        ChatTemplate("<s>", {"user": markers})


def test_sample_conversations_round_trip(spark, sample_dir):
    turns_by_conv_id = defaultdict(list)
    for row in sorted(
        read_sample_rows(sample_dir, "conversations"), key=lambda row: row["turn"]
    ):
        turns_by_conv_id[row["conv_id"]].append((row["role"], row["text"]))
    formatted_df = format_conversations(read_table(spark, sample_dir, "conversations"))
    actual = {
        row.conv_id: row[1:5]
        for row in compute_conversation_digests(formatted_df).collect()
    }
    assert actual == {
        conv_id: compute_expected_digests(turns)
        for conv_id, turns in turns_by_conv_id.items()
    }
