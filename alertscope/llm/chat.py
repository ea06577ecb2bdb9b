"""Chat transcripts as single training strings with a loss mask, in DataFrame expressions only.

A conversation's turns are collected as structs and sorted. Neighbouring turns
of one role share a message; a message is written as

    <s>role[INST]text[/INST][INST]next text[/INST]</s>

A text that contains a control string gets a backslash after the string's
first character, and one more if it had some already, so `unescape` restores
every text exactly. Marks therefore never occur inside a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGE_START, TEXT_START, TEXT_END, MESSAGE_END = "<s>", "[INST]", "[/INST]", "</s>"

_REST = r"(/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """`text` with every control string broken by a backslash."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2$3")


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda total, n: total + n)


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans.

    `turns` has conv_id, turn, role and text. Turns are ordered by turn, then
    role, then text (NULL first); repeated rows are turns of their own. A NULL
    role or text counts as empty. `loss_spans` lists start (0-based) and length,
    in characters of `formatted`, of each text of `loss_role`.
    """
    pieces = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    )

    def piece(turn: Column, i: Column) -> Column:
        first = ~F.get("turns", i - 1)["role"].eqNullSafe(turn["role"])
        last = ~F.get("turns", i + 1)["role"].eqNullSafe(turn["role"])
        return F.struct(
            (turn["role"] == loss_role).alias("learned"),
            F.concat(
                F.when(first, F.concat(F.lit(MESSAGE_START), escape(turn["role"]))).otherwise(""), F.lit(TEXT_START)
            ).alias("head"),
            escape(turn["text"]).alias("text"),
            F.when(last, TEXT_END + MESSAGE_END).otherwise(TEXT_END).alias("tail"),
        )

    pieces = pieces.select("conv_id", F.transform("turns", piece).alias("pieces"))
    pieces = pieces.withColumn(
        "sizes", F.transform("pieces", lambda p: (F.length(p["head"]) + F.length(p["text"]) + F.length(p["tail"])).cast("bigint"))
    )
    spans = F.transform(
        "pieces",
        lambda p, i: F.struct(
            p["learned"].alias("learned"),
            (_total(F.slice("sizes", F.lit(1), i)) + F.length(p["head"])).alias("start"),
            F.length(p["text"]).cast("bigint").alias("length"),
        ),
    )
    return pieces.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["text"], p["tail"])), "").alias("formatted"),
        F.transform(
            F.filter(spans, lambda s: s["learned"]), lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length"))
        ).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    def turns(message: Column) -> Column:
        parts = F.split(F.regexp_replace(message, r"\[/INST\]\z", ""), r"(?:\[/INST\])?\[INST\]", -1)
        role = unescape(F.substr(F.get(parts, F.lit(0)), F.lit(len(MESSAGE_START) + 1)))
        return F.transform(
            F.slice(parts, F.lit(2), F.size(parts)), lambda text: F.struct(role.alias("role"), unescape(text).alias("text"))
        )

    messages = F.split(formatted, MESSAGE_END, -1)
    return F.flatten(F.transform(F.slice(messages, F.lit(1), F.size(messages) - 1), turns))


def text_under_loss(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped text that the loss mask covers, nothing between its spans."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), ""
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe what can be read back from each formatted string.

    conv_id; n_turns; turns_sha256 of role, newline, text, newline per turn;
    loss_chars and loss_sha256 of the text under the loss mask; formatted_chars.
    """
    back = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        text_under_loss(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
