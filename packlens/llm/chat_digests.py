"""Compute counts and digests of formatted conversations to reconcile them with their source."""

from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from packlens.llm.chat import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    extract_loss_texts,
    parse_turns,
)
from packlens.llm.tasks import map_batches

COUNT_COLUMNS = ["n_turns", "loss_chars", "formatted_chars", "n_messages"]


def compute_conversation_digests(
    formatted: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Compute per-conversation counts and digests from the output of ``format_conversations``.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline.
    ``loss_sha256`` hashes the text under the loss mask, which is empty without a trained turn.
    Parts with a null ``conv_id`` form one conversation. No row holds more than one part's text.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    loss_texts = extract_loss_texts(F.col("text"), F.col("loss_spans"))
    parts = (
        formatted.withColumn(
            "turns", parse_turns(F.col("text"), template, F.col("continued_role"))
        )
        .select(
            "conv_id",
            "part",
            "n_parts",
            F.array_join(lines, "").cast("binary").alias("said"),
            F.array_join(loss_texts, "").alias("trained"),
            F.size("turns").cast("long").alias("n_turns"),
            F.length("text").cast("long").alias("formatted_chars"),
            "n_messages",
        )
        .withColumn("loss_chars", F.length("trained").cast("long"))
    )
    single_part = parts.where("n_parts = 1").select(
        "conv_id",
        "n_turns",
        F.sha2("said", 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_messages",
    )
    return single_part.union(
        _hash_parts_in_order(parts.where("n_parts > 1"), single_part.schema)
    )


def _hash_parts_in_order(parts: DataFrame, output_schema: StructType) -> DataFrame:
    """Hash each conversation's parts incrementally and in order, since SHA-256 is sequential."""
    schema = to_arrow_schema(output_schema)

    def hash_conversations(batches):
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            turns_hash, loss_hash, counts = (
                sha256(),
                sha256(),
                dict.fromkeys(COUNT_COLUMNS, 0),
            )
            for part in conv_parts:
                turns_hash.update(part["said"])
                loss_hash.update(part["trained"].encode())
                counts = {name: count + part[name] for name, count in counts.items()}
            digests = {
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **counts, **digests}], schema
            )

    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return map_batches(sorted_parts, hash_conversations, output_schema)
