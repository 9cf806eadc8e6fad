"""Chat texts from an event log: fold each conversation's events into messages, then render them.

The log of a message holds ``delta`` events (a piece of streamed text), ``edit`` events (a text
that replaces all before it) and ``regenerate`` events (start again from nothing). The template is

    ### role: text</turn>

with a line feed after every turn. Backslashes in texts are doubled, and a backslash is put into
``###`` and ``</turn>``, so a turn's end is unmistakable and taking each backslash away gives the
text back. The loss mask marks the assistant's texts by their place in the rendered string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</turn>"
LEARNED_ROLE = "assistant"


def _escaped(c: Column) -> Column:
    doubled = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit("###"), F.lit("\\###")), F.lit(END), F.lit("<\\/turn>"))


def _plain(c: Column) -> Column:
    return F.regexp_replace(c, r"(?s)\\(.)", "$1")


def fold(events: DataFrame) -> DataFrame:
    """One row per message: ``conv_id``, ``at`` (its first event's place), ``role`` and ``text``.

    ``events`` has ``conv_id``, ``message``, ``seq``, ``kind``, ``role`` and ``text``. Only what
    follows the last edit or regeneration counts. Null roles and texts are empty.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    restart = F.max(F.when(F.col("kind") != "delta", F.col("seq")))
    logs = events.groupBy("conv_id", "message").agg(
        F.min("seq").alias("at"), F.first("role", True).alias("role"), restart.alias("restart"), F.collect_list(event).alias("log")
    )
    last = F.filter(F.array_sort("log"), lambda e: F.col("restart").isNull() | (e["seq"] >= F.col("restart")))
    text = F.array_join(F.transform(last, lambda e: F.when(e["kind"] == "regenerate", "").otherwise(e["text"])), "")
    return logs.select("conv_id", "at", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted`` and ``loss_mask``, an array of (start, length) in characters."""
    head = F.concat(F.lit("### "), F.replace(_escaped(F.col("role")), F.lit(":"), F.lit("\\:")), F.lit(": "))
    body = _escaped(F.col("text"))
    pieces = messages.select("conv_id", "at", "role", head.alias("head"), body.alias("body"))
    turn = F.concat("head", "body", F.lit(END + "\n"))
    before = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.char_length(turn)).over(before), F.lit(0)) + F.char_length("head")
    placed = pieces.select("conv_id", "at", "role", turn.alias("turn"), start.alias("start"), F.char_length("body").alias("length"))
    turns = F.array_sort(F.collect_list(F.struct("at", "turn", "role", "start", "length")))
    whole = placed.groupBy("conv_id").agg(turns.alias("turns"))
    learned = F.filter("turns", lambda t: t["role"] == LEARNED_ROLE)
    return whole.select(
        "conv_id",
        F.array_join(F.col("turns.turn"), "").alias("formatted"),
        F.transform(learned, lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_mask"),
    )


def read_back(rendered: DataFrame) -> DataFrame:
    """What a rendered conversation says: ``turns`` (role, text) and ``loss_text``, the text under the mask."""
    head = r"(?s)^### ([^:\\]*+(?:\\.[^:\\]*+)*+): "
    parts = F.filter(F.split("formatted", END + "\n"), lambda x: x != "")
    turns = F.transform(
        parts,
        lambda x: F.struct(
            _plain(F.regexp_extract(x, head, 1)).alias("role"), _plain(F.regexp_replace(x, head, "")).alias("text")
        ),
    )
    masked = F.transform("loss_mask", lambda m: _plain(F.substring("formatted", m["start"] + 1, m["length"])))
    return rendered.select("*", turns.alias("turns"), F.array_join(masked, "").alias("loss_text"))


def digests(events: DataFrame) -> DataFrame:
    """Format all conversations of an event log and describe the result as read back from it.

    Per conversation: ``n_turns``, ``turns_sha256`` (role, line feed, text, line feed per turn),
    ``loss_chars`` and ``loss_sha256`` of the text under the mask, ``formatted_chars``.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(render(fold(events))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
