"""Chat transcripts rebuilt from event logs, and rendered with a template and a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# Strings that this template or other common ones give a meaning to. None may occur in a text as it is.
CONTROLS = (OPEN, CLOSE, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
# The place after the first character of any control string.
INSIDE_CONTROL = "|".join(rf"(?<=\{c[0]})(?=\Q{c[1:]}\E)" for c in CONTROLS)


def escaped(text: Column) -> Column:
    """The text with backslashes doubled and one put inside every control string."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), INSIDE_CONTROL, r"\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold a log of events into the messages that remain: (conv_id, message, role, text).

    Events have ``conv_id``, ``message`` (its place in the conversation), ``seq`` (their order),
    ``kind``, ``role`` and ``text``. A ``delta`` adds its text to the message, an ``edit`` replaces
    all before it, and a ``regenerate`` discards all before it and starts again. An event that was
    delivered twice counts once; null texts are empty; the role is the last one given.
    Events are spread by message, so only final messages of a long conversation ever meet.
    """
    message = Window.partitionBy("conv_id", "message")
    restart = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq"))).over(message)
    role = F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).over(message)
    kept = events.select("conv_id", "message", "seq", "text", role.alias("role"), restart.alias("restart")).where(F.col("restart").isNull() | (F.col("seq") >= F.col("restart")))
    parts = F.array_sort(F.collect_set(F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))))
    return kept.groupBy("conv_id", "message").agg(F.coalesce(F.max("role"), F.lit("")).alias("role"), F.concat_ws("", parts["text"]).alias("text"))


def formatted_chats(messages: DataFrame, learned: str = "assistant") -> DataFrame:
    """Render conversations in order of ``message``: (conv_id, n_turns, formatted, loss).

    ``loss`` lists the spans (start, length), in characters, that training learns from: the
    texts of ``learned`` turns. Control strings inside texts and roles are escaped, and
    ``turns_of`` reads everything back. An empty table gives an empty result.
    """
    role = F.regexp_replace(escaped(F.col("role")), "\n", "\\\\\n")
    turn = messages.select("conv_id", "message", F.concat(F.lit(OPEN), role, F.lit("\n")).alias("head"), escaped(F.col("text")).alias("body"), (F.col("role") == learned).alias("learned"))
    rendered = turn.select("conv_id", "message", F.length("head").alias("before"), F.length("body").alias("size"), "learned", F.concat("head", "body", F.lit(f"{CLOSE}\n")).alias("turn"))
    earlier = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(earlier), F.lit(0)) + F.col("before")
    placed = rendered.withColumn("start", start)
    span = F.struct(F.col("start").cast("bigint").alias("start"), F.col("size").cast("bigint").alias("length"))
    return placed.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"), F.concat_ws("", F.array_sort(F.collect_list(F.struct("message", "turn")))["turn"]).alias("formatted"),
        F.array_sort(F.collect_list(F.when(F.col("learned"), span))).alias("loss"),
    )


def turns_of(formatted: Column) -> Column:
    """Read the turns back from a rendered conversation, as an array of (role, text)."""
    turns = F.filter(F.split(formatted, rf"\Q{CLOSE}\E\n"), lambda t: t != "")
    head = rf"(?s)^\Q{OPEN}\E((?:[^\\\n]++|\\.)*+)\n(.*)$"
    return F.transform(turns, lambda t: F.struct(unescaped(F.regexp_extract(t, head, 1)).alias("role"), unescaped(F.regexp_extract(t, head, 2)).alias("text")))


def loss_text(formatted: Column, loss: Column) -> Column:
    """The text under the loss mask, unescaped, with nothing between the spans."""
    return F.concat_ws("", F.transform(loss, lambda s: unescaped(F.substring(formatted, s["start"].cast("int") + 1, s["length"].cast("int")))))
