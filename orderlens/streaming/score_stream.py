"""Streaming risk scoring of the request feed.

The feed is read as a file stream, and each micro-batch is scored with the same
transform as the batch job. Scoring keeps no state, so a request is scored however
late it comes; repeated deliveries give equal rows, which reading counts once.

* ``start_scoring`` writes each micro-batch with ``foreachBatch`` into its own
  folder ``batch=<id>``: a batch replayed after a failure overwrites its own
  folder, and the checkpoint records finished batches, so a stop and restart
  neither loses nor repeats rows.
* ``start_tier_counts`` aggregates hourly windows of arrival time under a
  three-hour watermark in append mode, so each window is written once, when
  it can no longer change. ``close_windows`` completes the windows still open
  when a finite feed has been read to its end.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import scoring as sc
from orderlens.sources.tables import SCHEMAS

LATENESS = "3 hours"
SCORED_COLUMNS = ("request_id", "order_index", "error", "risk_probability", "risk_score", "risk_tier", "prediction")


def request_stream(spark: SparkSession, data_dir: str, table: str = "score_requests",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The request files of ``data_dir`` as a stream, in arrival order."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The pattern matches single files as well as tables stored as folders of part files.
    return reader.parquet(f"{data_dir}/{table}*.parquet")


def deduplicated(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Drop repeated deliveries of a request; state lives for ``lateness`` of event time.

    The watermark needs a zoned timestamp, so the wall-clock ``received_at`` is
    read as UTC into ``_event``.
    """
    return (stream.withColumn("_event", F.to_utc_timestamp(F.col("received_at").cast("timestamp"), "UTC"))
            .withWatermark("_event", lateness).dropDuplicatesWithinWatermark(["request_id"]))


def scored_stream(stream: DataFrame, predict: sc.Predictor) -> DataFrame:
    """Scored orders of a de-duplicated request stream, keeping ``received_at``."""
    parsed = sc.parse_envelopes(stream, keep=("received_at", "_event"), dedupe=False)
    return sc.score_requests(parsed, predict, keep=("received_at", "_event"))


def start_scoring(spark: SparkSession, data_dir: str, predict: sc.Predictor, out_dir: str, checkpoint_dir: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start (or resume from ``checkpoint_dir``) the scoring stream into ``out_dir``."""
    stream = request_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger)
    scored = sc.score_requests(sc.parse_envelopes(stream, dedupe=False), predict)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))

    writer = scored.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_scored(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stream's results; an order that was delivered twice is kept once."""
    return spark.read.parquet(out_dir).dropDuplicates(["request_id", "order_index"]).select(*SCORED_COLUMNS)


def tier_counts(scored: DataFrame) -> DataFrame:
    """High, medium, low, failed and all scored orders per hour of arrival (watermarked ``_event``)."""
    t = F.col("risk_tier")
    return (scored.groupBy(F.window("_event", "1 hour").alias("w"))
            .agg(F.count_if(t == "HIGH").alias("high"), F.count_if(t == "MEDIUM").alias("medium"),
                 F.count_if(t == "LOW").alias("low"), F.count_if(F.col("error").isNotNull()).alias("errors"),
                 F.count(F.lit(1)).alias("total"))
            .select(F.convert_timezone(F.lit("UTC"), F.lit("UTC"), F.col("w.start").cast("timestamp_ntz"))
                    .alias("window_start"), "high", "medium", "low", "errors", "total"))


def start_tier_counts(spark: SparkSession, data_dir: str, predict: sc.Predictor, out_dir: str,
                      checkpoint_dir: str, available_now: bool = True):
    """Start (or resume) the hourly tier counts; finished windows are appended to ``out_dir``."""
    scored = scored_stream(deduplicated(request_stream(spark, data_dir)), predict)
    writer = (tier_counts(scored).writeStream.outputMode("append").format("parquet").option("path", out_dir)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def close_windows(spark: SparkSession, emitted: DataFrame, requests: DataFrame, predict: sc.Predictor
                  ) -> DataFrame:
    """All windows of a finite feed: the ones the stream emitted, plus those still open at its end,
    counted from the same scoring of the requests that arrived in them."""
    last = emitted.agg(F.max("window_start").alias("last")).first()["last"]
    batch = sc.score_requests(sc.parse_envelopes(requests, keep=("received_at",)), predict, keep=("received_at",))
    counts = batch_tier_counts(batch)
    if last is not None:
        counts = counts.where(F.col("window_start") > F.lit(last))
    return emitted.unionByName(counts)


def batch_tier_counts(scored: DataFrame) -> DataFrame:
    t = F.col("risk_tier")
    return (scored.groupBy(F.window("received_at", "1 hour").alias("w"))
            .agg(F.count_if(t == "HIGH").alias("high"), F.count_if(t == "MEDIUM").alias("medium"),
                 F.count_if(t == "LOW").alias("low"), F.count_if(F.col("error").isNotNull()).alias("errors"),
                 F.count(F.lit(1)).alias("total"))
            .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "high", "medium", "low",
                    "errors", "total"))
