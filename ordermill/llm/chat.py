"""Render conversations once from every participant's point of view.

For each participant of a conversation the whole dialogue is rendered with that
speaker as the assistant and all others as users with their names.  Only the
assistant's own words are to be learned: ``mask`` lists the character ranges
that they take in the rendered text.

A speaker's own turns must be known as such, so every message carries its
speaker's name: turns by the ``system`` stay system messages in every rendering
and get no rendering of their own.  Turns follow ``turn``, then the name, then the
text; a null turn comes first.  Null texts are empty messages, null or empty names
are ``unknown``, and repeated rows are one turn.  Border strings inside texts and
names get a backslash and line breaks in names become spaces, so nobody can forge a
message.  A rendering holds a whole conversation, so a conversation must fit into a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
SYSTEM = "system"


def harmless(text: Column) -> Column:
    """The text with a backslash (one more, if it has some) in everything that looks like a border."""
    return F.regexp_replace(text, r"<(\\*)\|im_", r"<$1\\|im_")


def header(name: Column, speaker: Column) -> Column:
    """What stands before a message."""
    return F.concat(
        F.lit(OPEN),
        F.when(name == SYSTEM, F.lit("system")).when(name == speaker, F.lit("assistant")).otherwise(
            F.concat(F.lit("user name="), name)
        ),
        F.lit("\n"),
    )


def message(turn: Column, speaker: Column) -> Column:
    return F.concat(header(turn["name"], speaker), turn["text"], F.lit(CLOSE))


def mask(turns: Column, speaker: Column) -> Column:
    """The character ranges of the speaker's own words, from a running length over the messages."""
    ranges = "array<struct<start:bigint,end:bigint>>"
    start = F.struct(F.lit(0).cast("bigint").alias("length"), F.array().cast(ranges).alias("ranges"))

    def add(so_far: Column, turn: Column) -> Column:
        begin = so_far["length"] + F.length(header(turn["name"], speaker))
        own = F.array(F.struct(begin.alias("start"), (begin + F.length(turn["text"])).alias("end")))
        return F.struct(
            (so_far["length"] + F.length(message(turn, speaker))).alias("length"),
            F.when(turn["name"] == speaker, F.concat(so_far["ranges"], own)).otherwise(so_far["ranges"]).alias("ranges"),
        )

    return F.aggregate(turns, start, add, lambda so_far: so_far["ranges"])


def render_perspectives(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each conversation and participant: ``speaker``, ``rendered``, ``mask`` and ``n_turns``."""
    name = F.when(F.trim(speaker) != "", harmless(F.regexp_replace(speaker, r"\R", " "))).otherwise("unknown")
    said = F.struct(F.col(turn).alias("turn"), name.alias("name"), harmless(F.coalesce(text, F.lit(""))).alias("text"))
    whole = turns.select(F.col(conversation).alias("_conversation"), said.alias("said"))
    whole = whole.groupBy("_conversation").agg(F.array_sort(F.collect_set("said")).alias("turns"))
    names = F.array_distinct(F.transform("turns", lambda t: t["name"]))
    views = whole.select("_conversation", "turns", F.explode(F.array_except(names, F.array(F.lit(SYSTEM)))).alias("speaker"))
    return views.select(
        F.col("_conversation").alias(conversation),
        "speaker",
        F.array_join(F.transform("turns", lambda t: message(t, F.col("speaker"))), "").alias("rendered"),
        mask(F.col("turns"), F.col("speaker")).alias("mask"),
        F.size("turns").alias("n_turns"),
    )


def perspectives_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as each of its participants would have it."""
    return render_perspectives(spark.read.parquet(f"{folder}/conversations.parquet"))
