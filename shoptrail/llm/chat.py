"""Format conversations as training text with a loss mask, and read them back.

The template, for a user turn followed by two assistant turns::

    <|start|>user<|message|>Hi<|end|><|start|>assistant<|message|>Hello<|next|>How are you?<|end|>

Adjacent turns of one role share a message, with ``<|next|>`` between their
texts, so nothing is lost by merging. A text or role that holds ``<|`` itself is
escaped: a backslash goes between the two characters, and where there are
backslashes between them already, one more. No control string can then occur
inside a text, and removing one backslash gives the text back.

Conversations are formatted with Spark expressions only. All turns of one
conversation meet in one row, as its formatted text is one value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import running_sums

START, MESSAGE, NEXT, END = "<|start|>", "<|message|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _merged(turns: Column) -> Column:
    """Sorted turns as messages ``struct(role, texts)``, one for each run of turns of the same role."""
    n = F.size(turns)
    starts = F.filter(F.sequence(F.lit(1), n), lambda i: (i == 1) | (
        F.element_at(turns, i)["role"] != F.element_at(turns, F.greatest(i - 1, F.lit(1)))["role"]))
    bounds = F.zip_with(starts, F.slice(F.concat(starts, F.array(n + 1)), 2, n + 1),
                        lambda a, b: F.struct(a.alias("start"), b.alias("stop")))
    return F.transform(F.filter(bounds, lambda b: b["start"].isNotNull()), lambda b: F.struct(
        F.element_at(turns, b["start"])["role"].alias("role"),
        F.transform(F.slice(turns, b["start"], b["stop"] - b["start"]), lambda t: t["text"]).alias("texts")))


def _segments(message: Column) -> Column:
    """A message as ``struct(text, loss)`` pieces: its control strings, and each text on its own."""
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    off = F.lit(False)
    texts = F.flatten(F.transform(message["texts"], lambda t, i: F.array(
        piece(F.when(i == 0, F.concat(F.lit(START), message["role"], F.lit(MESSAGE))).otherwise(F.lit(NEXT)), off),
        piece(t, message["role"] == "assistant"))))
    return F.concat(texts, F.array(piece(F.lit(END), off)))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``, ``formatted`` and ``loss_spans``: for each assistant
    text, in order, the place of its first byte in the UTF-8 of ``formatted``
    (from 0) and its number of bytes. Turns go by ``turn``; where that is equal
    or NULL, by role and text. Repeated rows count each time, a NULL role or
    text is empty, and rows without ``conv_id`` form one conversation. Other
    columns are ignored.
    """
    # The sort key keeps the plain text, so escaping does not change the order of ties.
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    escaped = ordered.select("conv_id", F.transform("turns", lambda t: F.struct(
        escape(t["role"]).alias("role"), escape(t["text"]).alias("text"))).alias("turns"))
    merged = escaped.select("conv_id", _merged(F.col("turns")).alias("messages"))
    pieces = merged.select("conv_id", F.flatten(F.transform("messages", _segments)).alias("pieces"))
    ends = pieces.withColumn("ends", running_sums(F.transform("pieces", lambda p: F.octet_length(p["text"]))))
    spans = F.zip_with("pieces", "ends", lambda p, end: F.struct(
        p["loss"].alias("loss"), (end - F.octet_length(p["text"])).alias("start"), F.octet_length(p["text"]).alias("length")))
    return ends.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"),
        F.transform(F.filter(spans, lambda s: s["loss"]), lambda s: F.struct(s["start"], s["length"])).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns ``struct(role, text)`` of a formatted conversation, as they were before merging and escaping."""
    messages = F.filter(F.split(formatted, r"<\|end\|>"), lambda m: m != "")
    parts = F.transform(messages, lambda m: F.split(m, r"<\|message\|>"))
    return F.flatten(F.transform(parts, lambda p: F.transform(F.split(p[1], r"<\|next\|>"), lambda t: F.struct(
        unescape(F.substring(p[0], len(START) + 1, 2**31 - 1)).alias("role"), unescape(t).alias("text")))))


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped text under the loss mask, each assistant text once, with nothing between them."""
    raw = formatted.cast("binary")
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(raw, (s["start"] + 1).cast("int"), s["length"]).cast("string"))), "")


def digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and reduce each to counts and SHA-256 digests.

    ``turns_sha256`` covers role, newline, text, newline for each turn;
    ``loss_chars`` and ``loss_sha256`` the text under the loss mask.
    """
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                            loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
