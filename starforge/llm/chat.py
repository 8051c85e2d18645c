"""Render dialogues from the perspective of every participant.

For each speaker of a conversation there is one rendition in which that speaker is the assistant,
everyone else is a named user, and the training masks cover exactly the assistant's words.
Everything is built-in Spark functions.

A rendition is written in parts of at most ``part_turns`` turns, so a conversation of any length
is never gathered in one task. Positions inside a conversation come from range-partitioned
numbering and not from a window over the conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import assign_surrogate_keys
from starforge.session import materialise

SYSTEM = "system"
PART_TURNS = 64
_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>"


def rotate_perspectives(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """One row per conversation, participant and part, in the columns below.

    conversation and perspective (the speaker rendered as the assistant), part (from 0), n_turns,
    rendered (the text of the part), masks (half-open character ranges of ``rendered`` to train
    on: the assistant's words and their closing marker) and trained_turns.

    Turns are ordered by turn, nulls first, then by speaker and text. Turns of the speaker
    ``system`` stay system messages in every rendition; a conversation of such turns alone has no
    participant and no row. A null speaker takes part as ``unknown``, a null text is empty, and
    turns without a conversation id form one conversation with a null id. Repeated rows are turns
    of their own. Markers that occur inside a text are broken by a space. Other columns are not
    read. An empty table gives no rows.
    """
    rows = turns.select(
        F.col(f"`{conversation}`").alias("conversation"),
        F.col(f"`{turn}`").alias("turn"),
        F.coalesce(F.col(f"`{speaker}`"), F.lit("unknown")).alias("speaker"),
        F.replace(F.coalesce(F.col(f"`{text}`"), F.lit("")), F.lit("<|"), F.lit("< |")).alias("text"),
    ).withColumn("tie", F.xxhash64("text"))
    placed = assign_surrogate_keys(rows, ["conversation", "turn", "speaker", "tie"], "place")
    people = placed.groupBy("conversation", "speaker").agg(F.min("place").alias("first"))
    people = materialise(people, "participants")
    begins = materialise(people.groupBy("conversation").agg(F.min("first").alias("begin")), "begins")
    begins = begins.withColumnRenamed("conversation", "c")

    parts = (
        placed.join(begins, F.col("conversation").eqNullSafe(F.col("c")))
        .groupBy("conversation", F.floor((F.col("place") - F.col("begin")) / part_turns).alias("part"))
        .agg(F.array_sort(F.collect_list(F.struct("place", "speaker", "text"))).alias("turns"))
    )
    speakers = people.where(F.col("speaker") != SYSTEM).select(
        F.col("conversation").alias("c"), F.col("speaker").alias("perspective")
    )
    views = parts.join(speakers, F.col("conversation").eqNullSafe(F.col("c")))
    messages = views.withColumn("messages", F.transform("turns", lambda t: _message(t, F.col("perspective"))))
    ends = F.transform(
        "messages",
        lambda m, i: F.aggregate(
            F.slice("messages", F.lit(1), i + 1), F.lit(0), lambda n, x: n + F.length(x["head"]) + F.length(x["body"])
        ),
    )
    masks = F.transform(
        F.filter(F.arrays_zip("messages", "ends"), lambda z: z["messages"]["train"]),
        lambda z: F.struct(
            (z["ends"] - F.length(z["messages"]["body"])).alias("start"), (z["ends"] - 1).alias("end")
        ),
    )
    return messages.withColumn("ends", ends).select(
        "conversation",
        "perspective",
        "part",
        F.size("messages").alias("n_turns"),
        F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["body"])), "").alias("rendered"),
        masks.alias("masks"),
        F.size(masks).alias("trained_turns"),
    )


def _message(turn: Column, perspective: Column) -> Column:
    """Header and body of one turn, and whether the assistant says it."""
    own = turn["speaker"] == perspective
    role = (
        F.when(turn["speaker"] == SYSTEM, F.lit(SYSTEM))
        .when(own, F.lit("assistant"))
        .otherwise(F.concat(F.lit("user name="), turn["speaker"]))
    )
    return F.struct(
        F.concat(F.lit(_OPEN), role, F.lit("\n")).alias("head"),
        F.concat(turn["text"], F.lit(_CLOSE + "\n")).alias("body"),
        own.alias("train"),
    )
