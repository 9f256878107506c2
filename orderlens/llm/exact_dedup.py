"""Exact duplicates through an extendible-hash index on shared files.

Every text has an entry: a 64-bit hash, which places it in the index, and the bytes of
its SHA-256 digest, which decide equality. Entries with equal bytes are counted together
before anything is shuffled by bucket, so a text with very many copies is one entry.

The index's directory looks at the leading bits of the hash. A bucket that holds more
entries than it should is split by one more bit, and the directory doubles where the
deepest bucket needs it. Owner tasks each take a range of buckets and write them to the
shared folder in order of hash; entries with the same hash but different bytes stand
next to each other there as a chain. A text is looked up in the bucket that the directory
names for it, by comparing the bytes along its chain.

Null counts as an empty text, and all empty texts are copies of each other. Texts are
equal only if identical, case and spaces included. The largest id of a group stays; a
null id is smaller than all others. Rows that repeat an id and its text share one fate;
``drop_copies`` returns one of them, and leaves rows without an id as they are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import attach_groups, stored

#: Entries of a bucket before it is split, and the deepest directory (65,536 cells, about 1 MB). Buckets of
#: collections with more than 400 million different texts are larger in proportion.
BUCKET_ENTRIES, MAX_DEPTH = 50_000, 16


def entries(docs: DataFrame) -> DataFrame:
    """(doc_id, hash, digest) of each document."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.xxhash64(text).alias("hash"), F.unhex(F.sha2(text, 256)).alias("digest"))


def directory(texts: DataFrame, distinct: int, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """(cell, bucket): which bucket owns each value of the leading hash bits.

    A cell is a value of the most leading bits that may be needed. Its bucket is the
    shallowest prefix with no more than ``bucket_entries`` entries, or the cell itself.
    """
    bucket_entries = max(bucket_entries, distinct >> (MAX_DEPTH - 3))
    depth = min(MAX_DEPTH, max(1, math.ceil(math.log2(max(2, distinct / bucket_entries))) + 3))
    cells = texts.groupBy(_cell(depth).alias("cell")).agg(F.count("*").alias("n"))
    prefixes = cells.select("cell", "n", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("bits"))
    start = F.col("cell") - F.pmod("cell", F.pow(F.lit(2), F.lit(depth) - F.col("bits")).cast("long"))
    prefixes = prefixes.withColumn("bucket", start)
    fits = (prefixes.groupBy("bits", "bucket").agg(F.sum("n").alias("held"))
            .filter((F.col("held") <= bucket_entries) | (F.col("bits") == depth)))
    return (prefixes.join(fits, ["bits", "bucket"]).groupBy("cell")
            .agg(F.min(F.struct("bits", "bucket")).alias("owner")).select("cell", "owner.bucket", F.lit(depth).alias("depth")))


def _cell(depth: int):
    return F.shiftrightunsigned("hash", 64 - depth)


def in_buckets(listed: DataFrame, owners: DataFrame) -> DataFrame:
    """``listed`` with the bucket that the directory names for each entry."""
    depth = owners.agg(F.max("depth")).first()[0] or 1
    return listed.withColumn("cell", _cell(depth)).join(F.broadcast(owners.drop("depth")), "cell").drop("cell")


def build_index(spark: SparkSession, listed: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> tuple[DataFrame, DataFrame]:
    """The stored index over ``entries`` and its directory.

    The index is (bucket, hash, digest, keep_id, group_size), a row for each distinct text.
    """
    texts = stored(spark, listed.groupBy("hash", "digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "text-entries")
    owners = stored(spark, directory(texts, texts.count(), bucket_entries), "index-directory")
    index = in_buckets(texts, owners).repartitionByRange("bucket", "hash").sortWithinPartitions("bucket", "hash", "digest")
    return stored(spark, index, "text-index"), owners


def duplicate_groups(spark: SparkSession, docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every document."""
    listed = stored(spark, entries(docs), "document-entries")
    index, owners = build_index(spark, listed, bucket_entries)
    found = attach_groups(in_buckets(listed, owners), index, ["bucket", "hash", "digest"], "group_size", listed.count())
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that stay, one of each group, with the columns of ``docs``.

    Different texts under one id all stay.
    """
    listed = stored(spark, entries(docs), "document-entries")
    keepers = build_index(spark, listed)[0].select("keep_id", F.col("digest").alias("keep_digest"))
    digest = F.unhex(F.sha2(F.coalesce(docs["text"], F.lit("")), 256))
    kept = docs.select(F.struct(*docs.columns).alias("doc"), docs["doc_id"].alias("own_id"), digest.alias("own_digest")).join(
        keepers, (F.col("own_id") == F.col("keep_id")) & (F.col("own_digest") == F.col("keep_digest")), "left_semi")
    return kept.dropDuplicates(["own_id", "own_digest"]).select("doc.*").unionByName(docs.filter(docs["doc_id"].isNull()))
