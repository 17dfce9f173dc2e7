r"""Conversations as training text with a loss mask, in Spark expressions only.

    <|im_start|>user
    text<|im_end|>
    <|im_start|>assistant
    text<|im_sep|>text of the same role's next turn<|im_end|>

Control strings inside texts are escaped: a backslash goes before the bar of every <|,
and one more where there are some already. Reading back takes one away, so that every
text comes back exactly and none can end its turn or start another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
ROLE_BREAK = "<|nl|>"  # a line feed inside the name of a role
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _exactly(token: str) -> str:
    return token.replace("|", r"\|")


def formatted_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """One row per conversation: its id, `formatted`, and `loss_spans`, the (start, end)
    of each assistant text in it in code points, end exclusive.

    Turns go by number, then role, then text, nulls first; repeated rows are repeated
    turns. Adjacent turns of one role share a message. A null text or role is empty. A
    row without a conversation id is a conversation of its own. Other columns are
    ignored. No rows in, none out."""
    alone = F.when(F.col(conversation).isNull(), F.monotonically_increasing_id())
    one = F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    collected = (
        turns.select(F.col(conversation).alias(conversation), alone.alias("_alone"), one.alias("_turn"))
        .groupBy(conversation, "_alone").agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
    )

    def same_role(i: Column, j: Column) -> Column:
        other = F.get("_turns", j)["role"]
        return F.coalesce(F.get("_turns", i)["role"] == other, F.lit(False))

    def piece(t: Column, i: Column) -> Column:
        name = F.regexp_replace(escaped(t["role"]), "\n", ROLE_BREAK)
        return F.struct(
            F.when(same_role(i, i - 1), SEPARATOR).otherwise(F.concat(F.lit(START), name, F.lit("\n"))).alias("before"),
            escaped(t["text"]).alias("text"),
            F.when(same_role(i, i + 1), "").otherwise(END).alias("after"),
            (t["role"] == LEARNED_ROLE).alias("learned"),
        )

    def spanned(so_far: Column, p: Column) -> Column:
        start = so_far["length"] + F.length(p["before"])
        end = start + F.length(p["text"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(
            (end + F.length(p["after"])).alias("length"),
            F.when(p["learned"], F.array_append(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans"),
        )

    nothing = F.struct(F.lit(0).alias("length"), F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("spans"))
    return collected.withColumn("_pieces", F.transform("_turns", piece)).select(
        conversation,
        F.array_join(F.transform("_pieces", lambda p: F.concat(p["before"], p["text"], p["after"])), "").alias("formatted"),
        F.aggregate("_pieces", nothing, spanned)["spans"].alias("loss_spans"),
    )


def turns_of(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation was made of."""
    def turns(message: Column) -> Column:
        name = F.substring_index(message, "\n", 1)
        body = F.substring(message, F.length(name) + 2, F.length(message))
        plain = unescaped(F.regexp_replace(F.substring(name, len(START) + 1, F.length(name)), _exactly(ROLE_BREAK), "\n"))
        return F.transform(F.split(body, _exactly(SEPARATOR), -1), lambda t: F.struct(plain.alias("role"), unescaped(t).alias("text")))

    messages = F.filter(F.split(formatted, _exactly(END), -1), lambda m: m != "")
    return F.flatten(F.transform(messages, turns))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order, with nothing between."""
    cut = F.transform(loss_spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["end"] - s["start"])))
    return F.array_join(cut, "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What formatted conversations give when read back: turns and learned text, digested."""
    back = formatted_conversations(turns).select(
        "conv_id", "formatted", turns_of(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
