"""Chat conversations as training text, with Spark expressions only.

Turns are collected per conversation as structs and sorted; adjacent turns of one
role share a block.  The text is built as segments, each with its loss mark, so
the mask never has to be found again in the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>\n"

#: Stands for a line end in a role, which is written on one line.
LINE = "<|im_line|>"

#: What may not stand in a text as it is: this template's marks and those of other common
#: ones.  A caret after the first character disarms them; carets already there are kept.
_CONTROL = r"([<\[])(\^*)(\||/?s>|/?INST\])"
_DISARMED = r"([<\[])\^(\^*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, "$1^$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _DISARMED, "$1$2$3")


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                 loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_col``, ``formatted`` and ``segments``.

    ``segments`` are structs of ``text`` and ``loss`` that make up ``formatted`` in
    order; ``loss`` marks what ``loss_role`` says, which is what training learns.
    Turns are sorted by number, then role, then text, nulls first; repeated rows
    stay.  A null role or text counts as empty.  A row without a conversation is one of its
    own.  Other columns are not read.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    known = turns.where(F.col(conv_col).isNotNull()).groupBy(conv_col).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    sorted_ = known.union(turns.where(F.col(conv_col).isNull()).select(conv_col, F.array(turn)))

    def pieces(t: Column, i: Column) -> Column:
        new = (i == 0) | (F.get("turns", i - 1)["role"] != t["role"])
        opened = F.concat(F.when(i > 0, F.lit(END)).otherwise(""), F.lit(START), F.replace(escape(t["role"]), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
        return F.array(F.struct(F.when(new, opened).otherwise(NEXT).alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(t["text"]).alias("text"), (t["role"] == loss_role).alias("loss")))

    last = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    built = sorted_.select(conv_col, F.concat(F.flatten(F.transform("turns", pieces)), last).alias("segments"))
    return built.select(conv_col, F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as structs of ``role`` and ``text``."""
    blocks = F.split(F.substr(formatted, F.lit(1), F.length(formatted) - len(END)), r"<\|im_end\|>\n", -1)

    def turns(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        role = unescape(F.replace(F.substr(head, F.lit(len(START) + 1)), F.lit(LINE), F.lit("\n")))
        texts = F.split(F.substr(block, F.length(head) + 2), r"<\|im_next\|>", -1)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def digests(chats: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What a reader gets back from formatted conversations: the number of turns, the
    hash of their roles and texts, and length and hash of the text under the loss mask."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = chats.select(conv_col, "formatted", read_turns(F.col("formatted")).alias("turns"), learned.alias("learned"))
    return read.select(
        conv_col, F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
