"""Chat formatting: convert turn rows to training texts with loss masks using Spark expressions."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.llm.texts import sanitised_text
from packlens.operators.joins import broadcast_if_small
from packlens.operators.ranking import with_row_number
from packlens.session import materialize


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format.

    ``roles`` maps each known role to its opening and closing markers. For any other role, the name
    is wrapped in the first two strings of ``other_role`` and the third closes the message.
    ``joiner`` separates turns that were merged into one message.
    """

    begin: str
    roles: Mapping[str, tuple[str, str]]
    other_role: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[END]")
    joiner: str = "[MORE]"

    def __post_init__(self):
        for marker, other in product(self.control_strings, repeat=2):
            overlaps = any(other.startswith(marker[i:]) for i in range(1, len(marker)))
            if (
                len(marker) < 2
                or "\\" in marker
                or overlaps
                or (marker != other and marker in other)
            ):
                raise ValueError(
                    f"the control string {marker!r} cannot be told apart from text"
                )

    @property
    def control_strings(self) -> list[str]:
        markers = [marker for pair in self.roles.values() for marker in pair]
        return [self.begin, self.joiner, *self.other_role, *markers]

    def escape(self, text: Column) -> Column:
        """Double every backslash and insert one into every control string: ``[\\INST]``."""
        patterns = [
            f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in self.control_strings
        ]
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def markers(self, role: Column) -> tuple[Column, Column]:
        """Return the opening and closing markers for a message from ``role``."""
        role_prefix, role_suffix, end = map(F.lit, self.other_role)
        opening = F.concat(role_prefix, self.escape(role), role_suffix)
        closing = end
        for name, (opener, closer) in self.roles.items():
            opening = F.when(role == name, opener).otherwise(opening)
            closing = F.when(role == name, closer).otherwise(closing)
        return opening, closing


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": ("[SYSTEM]", "[/SYSTEM]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ANSWER]", "</s>"),
    },
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    *,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one text per conversation.

    Returns ``conv_id``, ``part``, ``n_parts``, ``n_messages``, ``text``, ``loss_spans`` and
    ``continued_role``. The spans are the code point offsets of the trained roles' texts, end
    exclusive. Consecutive turns with the same role are merged into one message.

    A conversation with more than ``turns_per_part`` turns continues in parts 1, 2 and so on, so
    no task collects more turns than that into a row. Concatenating the parts' texts gives the full
    formatted conversation. A message is counted in the part where it starts; a part that starts
    mid-message has that message's role as ``continued_role``, which is null otherwise.

    A null text or role is treated as empty, null turn numbers sort last, and rows with a null
    ``conv_id`` form one conversation. Ties are broken by role and then text, and duplicate rows are
    kept as separate turns. Texts are never truncated, other columns are ignored, and empty input
    returns no rows.
    """
    turn = F.struct("unnumbered", "turn", "role", "text")
    side = F.col("side")
    sorted_turns = F.sort_array(F.collect_list(F.when(side == 0, turn)))
    grouped = (
        _assign_parts(turns, turns_per_part)
        .groupBy("conv_id", "part", "n_parts")
        .agg(
            _merge_same_role(sorted_turns, template).alias("messages"),
            F.max(F.when(side < 0, F.col("role"))).alias("role_before"),
            F.max(F.when(side > 0, F.col("role"))).alias("role_after"),
        )
    )
    starts_mid_message = F.element_at("messages", 1).role.eqNullSafe(
        F.col("role_before")
    )
    ends_mid_message = F.element_at("messages", -1).role.eqNullSafe(F.col("role_after"))
    begin = F.when(F.col("part") == 0, template.begin).otherwise("")

    def to_segments(message: Column, index: Column) -> Column:
        is_continuation = starts_mid_message & (index == 0)
        has_continuation = ends_mid_message & (index == F.size("messages") - 1)
        return _build_segments(
            message, template, trained_roles, is_continuation, has_continuation
        )

    return grouped.withColumn(
        "segments", F.flatten(F.transform("messages", to_segments))
    ).select(
        "conv_id",
        "part",
        "n_parts",
        (F.size("messages") - starts_mid_message.cast("long")).alias("n_messages"),
        F.concat(begin, F.array_join("segments.text", "")).alias("text"),
        _compute_loss_spans(F.col("segments"), F.length(begin)).alias("loss_spans"),
        F.when(starts_mid_message, F.col("role_before")).alias("continued_role"),
    )


def parse_turns(
    text: Column,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    continued_role: Column | None = None,
) -> Column:
    """Parse a formatted text back into the ``role`` and ``text`` of each turn.

    Pass ``continued_role`` for a part that starts mid-message, or those turns get a null role.
    """
    role_prefix, role_suffix, end = template.other_role
    openers = [(opener, name) for name, (opener, _) in template.roles.items()]
    openers.append((template.joiner, continued_role))
    closers = "|".join(
        re.escape(s) for s in [end, *(pair[1] for pair in template.roles.values())]
    )

    def strip_prefix(value: Column, prefix: str) -> Column:
        return F.substr(value, F.lit(len(prefix) + 1))

    def parse_message(message: Column) -> Column:
        role = template.unescape(
            F.substring_index(strip_prefix(message, role_prefix), role_suffix, 1)
        )
        body = F.substring_index(message, role_suffix, -1)
        for opener, name in openers:
            role = F.when(message.startswith(opener), name).otherwise(role)
            body = F.when(
                message.startswith(opener), strip_prefix(message, opener)
            ).otherwise(body)
        return F.transform(
            F.split(body, re.escape(template.joiner)),
            lambda escaped: F.struct(
                role.alias("role"), template.unescape(escaped).alias("text")
            ),
        )

    content = F.when(
        text.startswith(template.begin), strip_prefix(text, template.begin)
    ).otherwise(text)
    messages = F.array_remove(F.split(content, closers), "")
    return F.flatten(F.transform(messages, parse_message))


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped substrings covered by the loss mask of a formatted text."""
    return F.transform(
        loss_spans,
        lambda span: ChatTemplate.unescape(
            F.substr(text, span.start + 1, span.end - span.start)
        ),
    )


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign a part number to every turn. Only the turns of oversized conversations are ranked.

    Each part gets its own turns (``side`` 0), the preceding turn (-1) and the following turn (1).
    """
    rows = turns.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        sanitised_text(),
    )
    turn_counts = rows.groupBy(F.col("conv_id").alias("long_id")).count()
    oversized = materialize(turn_counts.filter(F.col("count") > turns_per_part))
    single_part = rows.withColumns(
        {"part": F.lit(0), "n_parts": F.lit(1), "side": F.lit(0)}
    )
    if oversized.isEmpty():
        return single_part
    oversized = broadcast_if_small(oversized)
    join_cond = F.expr("conv_id <=> long_id")
    sort_cols = ["unnumbered", "turn", "role", "text"]
    ranked = with_row_number(
        rows.join(oversized, join_cond, "left_semi"), ["conv_id"], sort_cols
    )
    preceding, current, following = (
        F.floor((F.col("position") - 1 + step) / turns_per_part).cast("int")
        for step in (-1, 0, 1)
    )
    multi_part = (
        ranked.withColumn(
            "part", F.explode(F.array_distinct(F.array(preceding, current, following)))
        )
        .select(
            *rows.columns,
            "part",
            F.ceil(F.col("group_size") / turns_per_part).cast("int").alias("n_parts"),
            (current - F.col("part")).alias("side"),
        )
        .filter("part >= 0 AND part < n_parts")
    )
    return single_part.join(oversized, join_cond, "left_anti").unionByName(multi_part)


def _merge_same_role(turns: Column, template: ChatTemplate) -> Column:
    """Merge consecutive same-role sorted turns into messages of ``role`` and escaped ``texts``."""

    def add_turn(messages: Column, turn: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        escaped = F.array(template.escape(turn.text))
        same_role = last.role == turn.role
        previous = F.when(
            same_role, F.slice(messages, 1, F.size(messages) - 1)
        ).otherwise(messages)
        texts = F.when(same_role, F.concat(last.texts, escaped)).otherwise(escaped)
        return F.concat(
            previous, F.array(F.struct(turn.role.alias("role"), texts.alias("texts")))
        )

    empty_messages = F.array().cast("array<struct<role: string, texts: array<string>>>")
    return F.aggregate(turns, empty_messages, add_turn)


def _build_segments(
    message: Column,
    template: ChatTemplate,
    trained_roles: Sequence[str],
    is_continuation: Column,
    has_continuation: Column,
) -> Column:
    """Build a message's ordered marker and text segments, each with a ``trained`` flag.

    The joiner replaces the opening marker if the message started in an earlier part
    (``is_continuation``). The closing marker is omitted if it extends into the next part
    (``has_continuation``).
    """
    opening, closing = template.markers(message.role)
    closing = F.when(has_continuation, "").otherwise(closing)

    def segment(text: Column, trained: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(trained).alias("trained"))

    def with_marker(text: Column, index: Column) -> Column:
        marker = F.when((index == 0) & ~is_continuation, opening).otherwise(
            template.joiner
        )
        return F.array(
            segment(marker), segment(text, message.role.isin(*trained_roles))
        )

    return F.concat(
        F.flatten(F.transform(message.texts, with_marker)), F.array(segment(closing))
    )


def _compute_loss_spans(segments: Column, offset: Column) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        end = acc.at + F.length(segment.text)
        span = F.array(F.struct(acc.at.alias("start"), end.alias("end")))
        spans = F.when(segment.trained, F.concat(acc.spans, span)).otherwise(acc.spans)
        return F.struct(end.alias("at"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial = F.struct(offset.alias("at"), empty_spans.alias("spans"))
    return F.aggregate(segments, initial, add_segment, lambda acc: acc.spans)
