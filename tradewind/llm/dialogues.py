"""Chat training texts by rotating perspectives.

A conversation gives one text for each of its speakers. There that speaker is the
assistant, and the others are named users. The spans to train on cover
the speaker's own messages only. System messages stay what they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.llm.common import read_table, written

SYSTEM = "system"
UNNAMED = "unknown"  # speaker of messages without a role
BEGIN, END = "<|im_start|>", "<|im_end|>"
MESSAGES = 1024  # messages in one text; longer conversations continue in further ones


def render(messages: list[tuple[str | None, str | None]], speaker: str) -> tuple[str, list[tuple[int, int]]]:
    """The dialogue of (role, text) messages as ``speaker`` sees it, and the spans to train on.

    A span covers a message of the speaker and its end mark. Marks that a message
    itself contains are broken up by a space.
    """
    parts, spans, at = [], [], 0
    for role, text in messages:
        role = role or UNNAMED
        text = (text or "").replace("<|", "< |")
        own = role == speaker
        name = role.replace("<|", "< |").replace("\n", " ")
        head = "assistant" if own else SYSTEM if role == SYSTEM else f"user name={name}"
        head = f"{BEGIN}{head}\n"
        body = f"{text}{END}"
        if own:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "\n"]
        at += len(head) + len(body) + 1
    return "".join(parts), spans


def _parts(messages: DataFrame) -> DataFrame:
    """``messages`` with the part that each belongs to by its running position in the conversation.

    They are sorted across tasks, so that no task needs to hold a whole conversation.
    """
    order = ["conv_id", "turn", "role", "text"]
    ranged = messages.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = written(ranged.withColumn("row", F.monotonically_increasing_id()), "long-dialogues")
    rows = rows.withColumn("task", F.shiftright("row", 33))  # the upper bits of such an id count tasks
    earlier = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("conv_id", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    starts = starts.select("conv_id", "task", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    part = F.floor((F.col("row") - F.col("first") + F.col("before")) / MESSAGES)
    return rows.join(starts, ["conv_id", "task"]).select(*order, part.alias("part"))


def perspectives(conversations: DataFrame) -> DataFrame:
    """(conv_id, speaker, part, n_messages, text, spans) for every speaker of every conversation.

    ``conversations`` has conv_id, turn, role and text. Messages are in order
    of turn, then role and text, nulls first. ``part`` counts stretches of MESSAGES messages:
    the parts in order make up the whole dialogue. Later parts open with the first
    system message again, which ``n_messages`` leaves out.
    A repeated row is one message. Conversations of system messages only, and rows
    without conv_id, give nothing.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    messages = (
        conversations.select("conv_id", "turn", "role", "text")
        .filter(F.col("conv_id").isNotNull())
        .distinct()
    )
    speaker = F.coalesce(F.when(F.col("role") != "", F.col("role")), F.lit(UNNAMED))
    speakers = (
        conversations.filter(F.col("conv_id").isNotNull()).select("conv_id", speaker.alias("speaker"))
        .filter(F.col("speaker") != SYSTEM)
        .distinct()
    )
    long = messages.groupBy("conv_id").count().filter(F.col("count") > MESSAGES)
    divided = _parts(messages.join(long, "conv_id", "left_semi"))
    openings = (
        divided.filter(F.col("role") == SYSTEM)
        .groupBy("conv_id")
        .agg(F.min(F.struct("part", "turn", "role", "text")).alias("first"))
    )
    stretches = (
        messages.join(long, "conv_id", "left_anti").withColumn("part", F.lit(0).cast("long"))
        .unionByName(divided)
        .groupBy("conv_id", "part")
        .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("messages"))
        .join(openings, "conv_id", "left")
        .withColumn("opening", F.when(F.col("first.part") < F.col("part"), F.col("first.text")))
        .drop("first")
    )

    def rendered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [
                render([(SYSTEM, opening)] * bool(opening) + [(m["role"], m["text"]) for m in messages], speaker)
                for opening, messages, speaker in zip(batch["opening"], batch["messages"], batch["speaker"], strict=True)
            ]
            out = batch[["conv_id", "speaker", "part"]].copy()
            out["n_messages"] = [len(m) for m in batch["messages"]]
            out["text"] = [text for text, _ in done]
            out["spans"] = [[{"start": a, "end": b} for a, b in spans] for _, spans in done]
            yield out

    return stretches.join(speakers, "conv_id").mapInPandas(
        rendered,
        f"conv_id {kind}, speaker string, part bigint, n_messages bigint, text string, "
        "spans array<struct<start:bigint,end:bigint>>",
    )


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from every speaker's perspective."""
    return perspectives(read_table(spark, folder, "conversations"))
