"""Mixing sources to target weights by Poisson replication.

Each source has a target repetition rate: its share of the mixture over its share of
the documents. A document's number of copies is a Poisson variable with that mean, read
off the inverse distribution at a uniform number hashed from the seed and its id, so a
rerun draws the same copies and no task needs to know about any other. Rates under one
thin a source out, rates over one repeat it.

Null sources form a source of their own. Rows with the same id get the same number of
copies. Null or empty texts count as one character. An empty table gives an empty
mixture. All columns are returned as they came, whatever their names.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.tables import same, stored


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def poisson_steps(rate: pd.Series) -> pd.Series:
    """P(copies <= 0), P(copies <= 1), ... of a Poisson distribution, up to the last that a double tells from 1."""
    def steps(mean: float) -> list[float]:
        out, total, n = [], 0.0, 0
        while mean > 0 and (n <= mean or 1 - total > 1e-16) and n <= mean + 40 * math.sqrt(mean) + 40:
            total += math.exp(n * math.log(mean) - mean - math.lgamma(n + 1))
            out.append(min(total, 1.0))
            n += 1
        return out

    return rate.map(steps)


def repetition_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, temperature: float = 0.7,
                     total: float = 1.0) -> DataFrame:
    """(source, rate, steps) for each source.

    ``weights`` gives sources their shares of the mixture's text, others get none. Without
    it, shares follow each source's text to the power ``temperature``, which favours small
    sources. ``total`` is the mixture's text as a multiple of the input's.
    """
    sizes = (docs.groupBy(F.col("source").alias("source"))
             .agg(F.sum(F.greatest(F.length("text"), F.lit(1))).cast("double").alias("chars")))
    if weights is None:
        share = F.pow("chars", F.lit(temperature))
    else:
        share = F.lit(0.0)
        for source, weight in weights.items():
            share = F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(weight))).otherwise(share)
    sizes = sizes.withColumn("share", share)
    sums = sizes.agg(F.sum("chars").alias("all_chars"), F.sum("share").alias("all_shares"))
    rate = F.try_divide(F.col("share") * F.col("all_chars") * F.lit(total), F.col("all_shares") * F.col("chars"))
    return (sizes.crossJoin(F.broadcast(sums)).select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))
            .withColumn("steps", poisson_steps("rate")))


def mix_sources(spark: SparkSession, docs: DataFrame, weights: dict[str | None, float] | None = None,
                temperature: float = 0.7, total: float = 1.0, seed: int = 17) -> DataFrame:
    """The mixture, in random order over all partitions: the columns of ``docs``, a row for each copy."""
    # Stored first, so that Spark knows its size: it broadcasts the rates only if they are few.
    rates = stored(spark, repetition_rates(docs, weights, temperature, total), "source-rates")
    # 53 bits of the hash make a uniform number in (0, 1).
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    copies = F.size(F.filter(rates["steps"], lambda step: step < uniform))
    columns = F.struct(*(docs[c].alias(f"c{i}") for i, c in enumerate(docs.columns)))
    drawn = (docs.join(rates, same(docs, rates, "source"))
             .select(columns.alias("row"), copies.alias("copies"), F.xxhash64(F.lit(seed + 1), docs["doc_id"]).alias("key"))
             .filter("copies > 0")
             .select("row", "key", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
             .select("row", F.xxhash64("key", "copy").alias("place")))
    return (drawn.repartition("place").sortWithinPartitions("place")
            .select(*(F.col("row")[f"c{i}"].alias(c) for i, c in enumerate(docs.columns))))
