"""Conversations rebuilt from event logs and rendered as training text.

A log holds what happened to a conversation's messages: text that was
streamed in, edits, and regenerations. Events are grouped by conversation and
message, sorted by their sequence number and folded into the text that stands
at the end:

* ``delta`` appends its text to the message.
* ``edit`` puts its text in place of all before it.
* ``regenerate`` discards all before it; what follows is the new version.

A message keeps the place of its first event. The finished messages are
rendered with a template that marks each turn, and the spans of assistant text
are listed as the loss mask.

Control strings inside a role or text are escaped with a backslash after
their first character, and one more if some are there already, so reading back
gives every text unchanged. NULL roles and texts count as empty; events
without a kind are deltas. An event that comes twice counts twice, and an empty
log gives an empty result. A NULL conversation id is a conversation of its
own. A conversation is one value in the end and has to fit one row; messages
are folded before they meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Marks of a turn's start, of the end of its role, and of its end.
OPEN, TEXT, CLOSE = "<s>", "<m>", "</s>"
#: A control string in a text, with any number of backslashes from earlier escaping.
CONTROL = r"<(\\*/?[sm]>)"
ESCAPED = r"<\\(\\*/?[sm]>)"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """The text with its control strings made harmless."""
    return F.regexp_replace(text, CONTROL, r"<\\$1")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, ESCAPED, r"<$1")


def fold_events(events: DataFrame) -> DataFrame:
    """One row per message of ``events(conv_id, message, seq, kind, role, text)``: ``conv_id, place, message, role, text``.

    Of events with equal ``seq`` an edit or regeneration comes first.
    ``place`` is the ``seq`` of the message's first event.
    """
    resets = F.coalesce(F.col("kind").isin("edit", "regenerate"), F.lit(False))
    entry = F.struct(F.col("seq"), (~resets).alias("adds"), F.coalesce("text", F.lit("")).alias("text"))
    folded = events.groupBy("conv_id", "message").agg(
        F.min("seq").alias("place"),
        F.max("role").alias("role"),
        F.sort_array(F.collect_list(entry)).alias("entries"),
        # Of several resets at one seq, the last one in order stands.
        F.max(F.when(resets, F.struct("seq", F.coalesce("text", F.lit("")).alias("text")))).alias("reset"),
    )
    since = F.filter("entries", lambda e: e["adds"] & (F.col("reset").isNull() | (F.struct(e["seq"]) >= F.struct("reset.seq"))))
    text = F.concat(F.coalesce("reset.text", F.lit("")), F.array_join(F.transform(since, lambda e: e["text"]), ""))
    return folded.select("conv_id", "place", "message", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans``.

    ``loss_spans`` lists ``(start, length)`` in code points of ``formatted``,
    one for each assistant text, in order. Turns are ordered by ``place``,
    then by message.
    """
    head = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(TEXT))
    parts = messages.select("conv_id", "place", "message", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    shown = F.concat("head", "body", F.lit(CLOSE))
    # Each turn starts where the one before it ended.
    before = Window.partitionBy("conv_id").orderBy("place", "message").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length(shown)).over(before), F.lit(0)) + F.length("head")
    turn = F.struct(
        "place", "message", shown.alias("turn"), start.cast("long").alias("start"), F.length("body").cast("long").alias("length"), (F.col("role") == TRAINED_ROLE).alias("trained"),
    )
    whole = parts.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: F.struct(t["start"], t["length"]))
    return whole.select("conv_id", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"), spans.alias("loss_spans"))


def read_back(rendered: DataFrame) -> DataFrame:
    """Add ``turns``, an array of ``(role, text)`` parsed from ``formatted``, and ``loss_text``, the unescaped text under the mask."""
    pieces = F.filter(F.split("formatted", CLOSE), lambda p: p != "")
    turns = F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(F.substr(p, F.lit(len(OPEN) + 1)), TEXT, 1)).alias("role"),
        unescape(F.substring_index(p, TEXT, -1)).alias("text"),
    ))
    masked = F.transform("loss_spans", lambda s: unescape(F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return rendered.withColumns({"turns": turns, "loss_text": F.array_join(masked, "")})


def digests(rendered: DataFrame) -> DataFrame:
    """What the formatted conversations hold, as counts and SHA-256 digests of what is read back from them."""
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(rendered).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def format_conversations(events: DataFrame) -> DataFrame:
    """Fold an event log and render its conversations."""
    return render(fold_events(events))
