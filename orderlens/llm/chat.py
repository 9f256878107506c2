"""Conversations as training text, with column expressions only.

A conversation's turns are collected as structs and sorted, neighbours with the same role
are merged into one block, and the blocks are joined:

    <|start|>user<|text|>first question<|turn|>second question<|end|><|start|>assistant<|text|>answer<|end|>

Control strings inside roles and texts, those of this template and of other common ones,
get a backslash after their first character (``<\\|end|>``, ``[\\/INST]``). A string that
already has backslashes there gets one more, so reading takes exactly one away again and
every text comes back as it was. The loss covers the assistant's texts alone; their spans
are given in code points of the formatted text.

Null texts and roles count as empty. Turns are ordered by number, then role, then text;
null numbers come first and repeated rows stay. A conversation without an id is one like
any other. Each conversation is one row of the result, so it must fit into a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, TURN, END = "<|start|>", "<|text|>", "<|turn|>", "<|end|>"

#: How control strings of common chat templates go on after their first character: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + _CONTROL, "$1$2")


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss): each conversation's text, and the spans (start, end) that the loss covers."""
    rows = turns.select("conv_id", F.struct(
        F.col("turn").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).alias("said"))
    sorted_turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))

    def add(blocks: Column, turn: Column) -> Column:
        last = F.element_at(blocks, -1)
        merged = F.concat(F.slice(blocks, 1, F.size(blocks) - 1),
                          F.array(F.struct(turn["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))))
        fresh = F.concat(blocks, F.array(F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))))
        return F.when((F.size(blocks) > 0) & (F.try_element_at(blocks, F.lit(-1))["role"] == turn["role"]), merged).otherwise(fresh)

    none = F.expr("cast(array() as array<struct<role: string, texts: array<string>>>)")
    blocks = sorted_turns.select("conv_id", F.aggregate("turns", none, add).alias("blocks"))
    # Pieces of the output in order, with whether the loss covers them.
    pieces = F.flatten(F.transform("blocks", lambda b: F.concat(
        F.array(_piece(F.concat(F.lit(START), escape(b["role"]), F.lit(TEXT)), F.lit(False))),
        F.flatten(F.transform(b["texts"], lambda text, i: F.array(
            _piece(F.when(i > 0, F.lit(TURN)).otherwise(""), F.lit(False)), _piece(escape(text), b["role"] == loss_role)))),
        F.array(_piece(F.lit(END), F.lit(False))))))
    laid = blocks.select("conv_id", pieces.alias("pieces"))
    begin = F.expr("cast(struct(0 as at, array() as spans) as struct<at: long, spans: array<struct<start: long, end: long>>>)")

    def lay(state: Column, piece: Column) -> Column:
        end = state["at"] + F.length(piece["text"])
        span = F.array(F.struct(state["at"].alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["loss"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return laid.select("conv_id", F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"),
                       F.aggregate("pieces", begin, lay, lambda s: s["spans"]).alias("loss"))


def _piece(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text was made of."""
    blocks = F.filter(F.split(formatted, r"<\|start\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        role, texts = F.split(block, r"<\|text\|>")[0], F.split(block, r"<\|text\|>")[1]
        texts = F.substring(texts, F.lit(1), F.length(texts) - F.lit(len(END)))
        return F.transform(F.split(texts, r"<\|turn\|>"), lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_loss_text(formatted: Column, loss: Column) -> Column:
    """All text that the loss covers, unescaped and joined."""
    return F.array_join(F.transform(loss, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def turn_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what is read back from formatted conversations, for comparison with the turns they came from."""
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                            read_loss_text(F.col("formatted"), F.col("loss")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
