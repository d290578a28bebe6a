"""Chat conversations as training text, with an exact way back.

The template wraps each turn in ``<s>`` and ``</s>`` and puts the role on a line of its own::

    <s>user
    How are you?
    </s>

Control strings inside a text get a backslash in front. Every turn is rendered as it stands and read back
by the template's grammar; where the result differs from the source, the escaped form is used instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The template's own marks, and those of a common chat format that the text must not forge either.
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_CONTROL = r"(</?s>|\[/?INST\]|<</?SYS>>)"
_ESCAPED = r"\\(\\*" + _CONTROL + ")"
_OPEN, _CLOSE = "<s>", "\n</s>"
TRAINED_ROLE = "assistant"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"(\\*" + _CONTROL + ")", r"\\$1")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(_OPEN), role, F.lit("\n"), text, F.lit(_CLOSE))


def parse_turns(formatted: Column) -> Column:
    """The turns in a formatted text: an array of ``role, text``; ``text`` is null where a turn is malformed."""
    # A control string is one without a backslash in front; each turn ends with the closing one.
    pieces = F.filter(F.split(formatted, r"(?<=(?<!\\)</s>)"), lambda piece: piece != "")

    def turn(piece: Column) -> Column:
        head = F.instr(piece, "\n")
        text = F.substring(piece, head + 1, F.length(piece) - head - len(_CLOSE))
        return F.struct(
            F.try_url_decode(F.substring(piece, F.lit(len(_OPEN) + 1), head - len(_OPEN) - 1)).alias("role"),
            F.when(piece.startswith(_OPEN) & piece.endswith(_CLOSE) & ~text.rlike(r"(?<!\\)" + _CONTROL), _unescape(text)).alias("text"),
        )

    return F.transform(pieces, turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``): ``conv_id, n_turns, formatted, loss_spans``.

    Turns stand in the order of ``turn``, nulls first, equal numbers by role and text. Null roles and texts
    count as empty; rows without a ``conv_id`` form one conversation; repeated rows are repeated turns.
    ``loss_spans`` has the first character (from 1) and the length of each text that training counts, the
    assistant's. A conversation is one training example and becomes one string.
    """
    plain = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    as_is = _render(F.col("role"), F.col("text"))
    read_back = parse_turns(as_is)
    source = F.array(F.struct("role", "text"))
    rendered = plain.withColumn("kept", F.coalesce(read_back == source, F.lit(False))).select(
        "*",
        F.when(F.col("kept"), F.col("role")).otherwise(F.url_encode("role")).alias("head"),
        F.when(F.col("kept"), F.col("text")).otherwise(_escape(F.col("text"))).alias("body"),
    )
    rendered = rendered.withColumn("rendered", _render(F.col("head"), F.col("body")))
    earlier = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    starts = rendered.withColumn("start", F.coalesce(F.sum(F.length("rendered")).over(earlier), F.lit(0)))
    first = F.col("start") + len(_OPEN) + F.length("head") + 2
    span = F.when(
        F.col("role") == TRAINED_ROLE,
        F.struct(first.cast("int").alias("first"), F.length("body").alias("chars")),
    )
    ordered = starts.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "start", "rendered", span.alias("span")))).alias("turns")
    )
    return ordered.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.rendered", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
    )


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, as the conversation had it."""
    return F.array_join(
        F.transform(loss_spans, lambda s: _unescape(F.substring(formatted, s["first"], s["chars"]))), ""
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns``, read everything back from the formatted text, and return its digests.

    ``conv_id, n_turns, turns_sha256`` (each role and text followed by a line feed), ``loss_chars,
    loss_sha256`` (the text under the loss mask) and ``formatted_chars``. Equal to digests of the source
    exactly if formatting loses nothing.
    """
    found = format_conversations(turns).select(
        "conv_id",
        "formatted",
        parse_turns(F.col("formatted")).alias("turns"),
        trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
