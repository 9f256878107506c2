"""A training corpus from raw documents: good texts, each once, mixed by source and packed into sequences.

Each stage takes the session, its predecessor's documents and the data folder, and works
on all of them. ``run`` stores every stage's result in the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import exact_dedup, mixing, near_dedup, packing, queries
from orderlens.llm.tables import stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = queries.scored_quality(docs, queries.table(spark, data_dir, "labels"))
    return scored.filter(scored["score"] >= queries.GOOD_FROM).select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_dedup.drop_near_duplicates(spark, docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents so that small sources weigh more."""
    return mixing.mix_sources(spark, docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids and places of all documents in the training sequences."""
    return packing.pack_documents(spark, docs)


STAGES = [("quality", keep_good), ("exact_dedup", drop_copies), ("near_dedup", drop_near_copies),
          ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = queries.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
