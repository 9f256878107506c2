"""The operators over the tables of one data folder: each takes the session and the folder.

The folder holds ``documents``, ``labels``, ``pages`` and ``conversations`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import exact_dedup, language_id, main_text, mixing, near_dedup, packing, quality, toxicity, warc
from orderlens.llm.labelled import fold, labelled_sample, labelled_texts, text_size

#: Classifiers learn from all folds but the first of five; language labels from all but the third of four.
LABEL_FOLDS, LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 5, 4, 2

#: Scores from which a document counts as toxic, and as good.
TOXIC_FROM, GOOD_FROM = 0.5, 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by language models of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").filter(fold(LABEL_FOLDS) != 0)
    model = toxicity.fit_toxicity(spark, labelled_texts(docs, labels, "toxic"))
    scored = docs.select("doc_id", (fold(LABEL_FOLDS) == 0).alias("held_out"), toxicity.toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents repeated or thinned out so that small sources weigh more, in random order."""
    return mixing.mix_sources(spark, table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_dedup.near_duplicates(spark, table(spark, data_dir, "documents"))


def scored_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc, score): each document as a struct and its quality, learned from the labelled documents not held out."""
    sample = labelled_sample(docs, labels.filter(fold(LABEL_FOLDS) != 0), "quality", quality.ROWS_PER_CLASS)
    score = quality.quality_score(quality.fit_quality(sample), "text", text_size(docs))
    return docs.select(F.struct(*docs.columns).alias("doc"), score.alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a factorisation machine fitted to the labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "n_chars")
    return scored_quality(docs, table(spark, data_dir, "labels")).select(
        "doc.doc_id", "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")).select(
        "doc_id", (fold(LABEL_FOLDS) == 0).alias("held_out"), "score", "predicted")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have identical texts, and which of them stays."""
    return exact_dedup.duplicate_groups(spark, table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones not held out."""
    docs = table(spark, data_dir, "documents")
    held_out = fold(LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT
    model = language_id.fit_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language(model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document's tokens lies in the training sequences, with a checksum of its ids."""
    return packing.pack_documents(spark, table(spark, data_dir, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is read back from archives of all pages: each record's type, payload digest and size."""
    archives = warc.write_archives(spark, table(spark, data_dir, "pages"))
    return warc.read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without menus, adverts and comments, and its length."""
    return table(spark, data_dir, "pages").select("page_id", "url", main_text.main_texts("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
