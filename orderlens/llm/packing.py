"""Packing tokenised documents into training sequences.

Documents become token ids with an end mark. Only those longer than a sequence are cut:
into full sequences, with the remainder first. Full pieces are sequences of their own.
How many other pieces there are of each length is all that the packing plan needs, so
the plan is made once for the whole collection, from at most a thousand numbers, whatever
its size. Each piece then finds its place in the plan by its rank among the pieces of its
length, which it gets from counts by task; no pieces are gathered anywhere.

Null counts as an empty text, which is the end mark alone. Rows that repeat an id are
packed as documents of their own. An empty table gives no pieces.
"""

from __future__ import annotations

import os
import re
import struct
from base64 import b64decode
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.bin_completion import BRANCHES, Pattern, pack_lengths
from orderlens.llm.tables import stored

SEQUENCE_TOKENS, END_MARK = 1024, 2

#: How the byte-level vocabulary splits a text before merging, with classes of characters for letters and numbers.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letters}+| ?{numbers}+| ?[^\s{others}]+|\s+(?!\S)|\s+"

#: Letters and numbers up to U+017F. Python's own regular expressions have no classes for these properties.
LATIN_LETTERS, LATIN_NUMBERS = "A-Za-zªµºÀ-ÖØ-öø-ſ", "0-9²³¹¼½¾"

#: Words whose tokens a task remembers.
REMEMBERED = 500_000


class _Pieces(dict):
    """Token ids, as little-endian 32-bit numbers, of each piece of text split off so far."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        pattern = SPLIT.format(letters=r"\p{L}", numbers=r"\p{N}", others=r"\p{L}\p{N}")
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, piece: str) -> bytes:
        ids = self.encoding.encode_ordinary(piece)
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed


_pieces = cache(_Pieces)
_split_latin = re.compile(SPLIT.format(letters=f"[{LATIN_LETTERS}]", numbers=f"[{LATIN_NUMBERS}]",
                                       others=LATIN_LETTERS + LATIN_NUMBERS)).findall
#: The separators U+001C to U+001F are left out: the two kinds of regular expression disagree whether they are spaces.
_is_latin = re.compile("[\x00-\x1b\x20-ſ]*").fullmatch


def token_ids(text: str, vocabulary: str) -> bytes:
    """The text's token ids as little-endian 32-bit numbers; special tokens' names are ordinary text.

    ``vocabulary`` is a file of byte-level ranks. Words repeat, so their tokens are remembered.
    """
    pieces = _pieces(vocabulary)
    if _is_latin(text):
        return b"".join(map(pieces.__getitem__, _split_latin(text)))
    ids = pieces.encoding.encode_ordinary(text)
    return struct.pack(f"<{len(ids)}I", *ids)


def tokenised_pieces(docs: DataFrame, vocabulary: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids, task, place): ``place`` is the rank among the task's pieces of that length."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, task = np.zeros(tokens + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"].fillna("")):
                ids = token_ids(text, vocabulary) + struct.pack("<I", END_MARK)
                total = len(ids) // 4
                end = total % tokens or min(total, tokens)
                for piece, (low, high) in enumerate(zip([0, *range(end, total, tokens)], range(end, total + 1, tokens))):
                    rows.append((doc_id, piece, low, high - low, ids[4 * low:4 * high], task, seen[high - low]))
                    seen[high - low] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids", "task", "place"])

    return docs.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids binary, task int, place long")


def places(plan: list[Pattern], tokens: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: the ranks at which runs of pieces begin, and each run's first sequence and its offset there."""
    runs: list[list[tuple[int, int, int]]] = [[] for _ in range(tokens + 1)]
    used, sequence = [0] * (tokens + 1), 0
    for times, lengths in plan:
        offset = 0
        for length in lengths:
            runs[length].append((used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return [tuple(np.array(x, np.int64) for x in zip(*own)) if own else (np.zeros(0, np.int64),) * 3 for own in runs]


def pack_documents(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None,
                   tokens: int = SEQUENCE_TOKENS, branches: int = BRANCHES) -> DataFrame:
    """(doc_id, piece, start, length, ids, sequence_id, offset) of every piece, as few sequences as the search finds.

    ``ids`` are little-endian 32-bit numbers. ``vocabulary`` names a file of byte-level
    ranks, by default the 50k one in the folder ``TOKENIZER_DIR`` names; every executor needs it.
    After ``branches`` steps the search returns the best plan found so far.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = stored(spark, tokenised_pieces(docs, vocabulary, tokens), "token-pieces")
    by_task = stored(spark, pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-counts")
    counts = np.zeros(tokens + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    runs = places(pack_lengths(counts, tokens, branches), tokens)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        for own, at in length.groupby(length.to_numpy()).indices.items():
            begins, first, inside = runs[own]
            ranks = rank.to_numpy()[at]
            run = np.searchsorted(begins, ranks, side="right") - 1
            sequence[at], offset[at] = first[run] + ranks - begins[run], inside[run]
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"])
    return (ranked.withColumn("at", place("length", F.col("before") + F.col("place")))
            .select("doc_id", "piece", "start", "length", "ids", "at.sequence_id", "at.offset"))
