"""Labelled documents for fitting classifiers, all or a bounded sample, and folds by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a row, from 0: the CRC-32 of its doc_id as text, modulo ``folds``; null ids are in fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)).cast("int"), F.lit(0))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """(text, label) of all labelled documents that have a text.

    The labelled ids, some 40 bytes each, are broadcast, so that texts are not shuffled.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter("doc_id is not null and label in (0, 1)")
    return docs.select("doc_id", "text").filter("text != ''").join(F.broadcast(known), "doc_id").select("text", "label")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> DataFrame:
    """(text, size, label) of at most ``rows_per_class`` documents labelled 0 and as many labelled 1.

    The rows are those with the smallest hashed ids. The chosen ids, a few hundred
    kilobytes at most, are broadcast to the documents; documents without text and
    copies of a text are left out.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter("doc_id is not null")
    chosen = [known.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
              for value in (0, 1)]
    texts = docs.select("doc_id", "text", text_size(docs).alias("size")).filter("text != ''")
    return texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").dropDuplicates(["text", "label"]).drop("doc_id")


def text_size(docs: DataFrame) -> Column:
    """The recorded number of characters, or the text's own where none is recorded."""
    own = F.length(F.coalesce("text", F.lit(""))).cast("long")
    return F.coalesce(F.col("n_chars").cast("long"), own) if "n_chars" in docs.columns else own
