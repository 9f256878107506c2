"""Toxicity by class-conditional Kneser-Ney language models.

One model is fitted to toxic documents and one to ordinary ones. A word's probability is
interpolated Kneser-Ney: how many different words follow its pair with the word before,
then how many different words it follows itself within the class, then the same over both
classes. A passage that many documents share has one continuation, so its copies don't
count as evidence. Words and pairs that are not clearly typical of one class say nothing
about it; both models take them from the shared counts, so rare words cancel out.

All labelled documents are counted, each text once. Words are 32-bit codes, so that three
words in a row travel as 12 bytes, and they travel once: where all that follow a pair have
met, only the sums of each word and the pairs frequent enough to be typical are kept.

A document's score is the probability of a logistic curve over the difference of the two
log-likelihoods, divided by the length and by its root. Null counts as an empty text;
texts without known expressions get the score of a difference of 0. Without labelled
rows of both classes every score is the share of toxic rows, or 0 without any.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import stored
from orderlens.llm.text_arrays import groups_of_texts, words_of

#: Absolute discount.
DISCOUNT = 0.75

#: An expression is typical of a class if it is this many times as frequent there, and more by so many standard deviations.
TIMES, DEVIATIONS = 3.0, 4.0

#: Codes in a pair that stand for the beginning of a text and for any word at all. Words have larger codes.
BEGINNING, ANY = 0, 1

#: Characters whose equal word triples are counted once before they are sent.
COUNTED_CHARS = 1 << 22


class ToxicityModel(NamedTuple):
    """Sorted codes of word pairs with their log-likelihood differences, and the logistic curve."""

    pairs: np.ndarray
    differences: np.ndarray
    curve: np.ndarray


def pair_codes(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's code, and that of the pair with the word before: the latter's code in the upper half."""
    words = np.maximum(hashes >> np.uint64(32), np.uint64(ANY + 1))
    before = np.append(np.uint64(BEGINNING), words[:-1])[:len(words)]
    before[first[:-1][first[:-1] < len(words)]] = BEGINNING
    return words, (before << np.uint64(32)) | words


def _followed_pairs(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(pair, after) of every three words in a row; the last bit of ``after`` is the label."""
    for batch in rows:
        for label, texts in batch.groupby("label")["text"]:
            for group in groups_of_texts(texts.tolist(), COUNTED_CHARS):
                found = words_of(group)
                words, pairs = pair_codes(found.hashes, found.first)
                after = np.append(words[1:], np.uint64(0))[:len(words)]
                after[np.append(pairs[1:] >> np.uint64(32) == BEGINNING, True)[:len(words)]] = 0
                after = ((after & np.uint64(0xFFFFFFFE)) | np.uint64(label)).astype(np.uint32)
                order = np.lexsort((after, pairs))
                pairs, after = pairs[order], after[order]
                new = np.append(True, (pairs[1:] != pairs[:-1]) | (after[1:] != after[:-1]))[:len(pairs)]
                yield pd.DataFrame({"pair": pairs[new].view(np.int64), "after": after[new].view(np.int32)})


def _typical(toxic: Column, ordinary: Column, toxic_total: float, ordinary_total: float) -> Column:
    """Whether one class has clearly more of an expression than the sum of both counts predicts."""
    share = toxic_total / (toxic_total + ordinary_total)
    expected = (toxic + ordinary) * F.lit(share)
    rates = toxic / F.lit(toxic_total), ordinary / F.lit(ordinary_total)
    return ((F.greatest(*rates) > F.lit(TIMES) * F.least(*rates))
            & (F.abs(toxic - expected) > F.lit(DEVIATIONS) * F.sqrt(expected * F.lit(1 - share) + F.lit(1.0))))


def _counts(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """(before, word, toxic, ordinary, toxic_next, ordinary_next) of frequent pairs, of words and of contexts.

    A pair has the number of different words after it in each class. A word, where ``before``
    is ``ANY``, has that of different words before it. A context, where ``word`` is ``ANY``, has
    the sum of its pairs' numbers and, as ``_next``, the number of different words after it.
    """
    followed = texts.select("text", "label").mapInPandas(_followed_pairs, "pair long, after int").repartition("pair").distinct()
    is_toxic = F.col("after").bitwiseAND(1)
    pairs = followed.groupBy("pair").agg(F.sum(is_toxic).alias("toxic"), F.sum(1 - is_toxic).alias("ordinary"))
    names = "toxic", "ordinary", "toxic_next", "ordinary_next"

    def part(pair: Column, *counts: Column) -> Column:
        return F.struct(pair.alias("pair"), *(c.cast("long").alias(name) for name, c in zip(names, counts)))

    sums, present, none = (F.col("toxic"), F.col("ordinary")), (F.col("toxic") > 0, F.col("ordinary") > 0), (F.lit(0), F.lit(0))
    before, word = F.shiftrightunsigned("pair", 32), F.col("pair").bitwiseAND(0xFFFFFFFF)
    # An expected count lies between 0 and the sum of both, so pairs that are rare in both classes can't be typical.
    parts = F.array(part(F.shiftleft(before, 32) + ANY, *sums, *present), part(word + F.lit(ANY << 32), *present, *none),
                    F.when(F.greatest(*sums) > DEVIATIONS, part(F.col("pair"), *sums, *none)))
    each = pairs.select(F.explode(parts).alias("part")).filter("part is not null").select("part.*")
    counts = each.groupBy("pair").agg(*(F.sum(c).cast("double").alias(c) for c in names))
    return stored(spark, counts.select(before.alias("before"), word.alias("word"), *names), "word-counts")


def fit_toxicity(spark: SparkSession, texts: DataFrame) -> ToxicityModel:
    """Fit the two models to labelled texts (text, label)."""
    rows = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    if not rows.get(0) or not rows.get(1):
        share = 1 - 1e-9 if rows.get(1) else 1e-9
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([np.log(share / (1 - share)), 0.0, 0.0]))
    kinds = ("toxic", "ordinary")
    counts = _counts(spark, texts)
    follows = counts.filter(F.col("before") == ANY).select("word", *kinds)
    contexts = counts.filter(F.col("word") == ANY).select(
        "before", *(F.col(c).alias(f"{c}_all") for c in kinds), *(f"{c}_next" for c in kinds))
    totals = follows.agg(*(F.sum(c).alias(c) for c in kinds),
                         *(F.sum((F.col(c) > 0).cast("double")).alias(f"{c}_words") for c in kinds)).first()
    all_contexts = totals["toxic"] + totals["ordinary"]
    # One weight of the shared counts for both classes: a word that neither knows then counts for neither.
    backoff = DISCOUNT * (totals["toxic_words"] + totals["ordinary_words"]) / all_contexts
    shared = (F.col("toxic") + F.col("ordinary")) / F.lit(all_contexts)
    chance = {c: F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / F.lit(totals[c]) + F.lit(backoff) * shared for c in kinds}
    words = follows.filter(_typical(F.col("toxic"), F.col("ordinary"), totals["toxic"], totals["ordinary"]))
    words = words.select("word", chance["toxic"].alias("p_toxic"), chance["ordinary"].alias("p_ordinary"))

    sums = contexts.agg(*(F.sum(f"{c}_all").alias(c) for c in kinds)).first()
    typical_pairs = counts.filter((F.col("before") != ANY) & (F.col("word") != ANY)).filter(
        _typical(F.col("toxic"), F.col("ordinary"), sums["toxic"], sums["ordinary"])).select("before", "word", *kinds)
    below = follows.select("word", *(p.alias(f"p_{c}") for c, p in chance.items()))
    joined = typical_pairs.join(contexts, "before").join(below, "word")

    def after(c: str) -> Column:
        count, left = F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)), F.lit(DISCOUNT) * F.col(f"{c}_next")
        # A context that the class never saw leaves all to the word alone.
        return F.when(F.col(f"{c}_all") > 0, (count + left * F.col(f"p_{c}")) / F.col(f"{c}_all")).otherwise(F.col(f"p_{c}"))

    found = words.select(F.lit(ANY).cast("long").alias("before"), "word", F.log(F.col("p_toxic") / F.col("p_ordinary")).alias("d"))
    found = found.union(joined.select("before", "word", F.log(after("toxic") / after("ordinary")).alias("d"))).toPandas()
    pairs = (found["before"].to_numpy(np.uint64) << np.uint64(32)) | found["word"].to_numpy(np.uint64)
    order = np.argsort(pairs)
    model = ToxicityModel(pairs[order], found["d"].to_numpy(float)[order], np.zeros(3))
    measured = texts.select("label", F.xxhash64("text").alias("copy"), _evidence(model)("text").alias("e"))
    measured = stored(spark, measured.select("label", "copy", "e.*").dropDuplicates(["label", "copy"]), "evidence")
    return model._replace(curve=fit_logistic(measured, ("by_length", "by_root")))


def fit_logistic(rows: DataFrame, inputs: tuple[str, ...], ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Intercept and weights of a ridge logistic regression of ``label``, by Newton's method.

    In each step every task sends the sums of its rows, a few numbers.
    """
    size = len(inputs) + 1
    weights, penalty = np.zeros(size), ridge * np.eye(size) * 1e-3
    for _ in range(steps):
        def sums(batches: Iterator[pd.DataFrame], weights: np.ndarray = weights) -> Iterator[pd.DataFrame]:
            total = np.zeros((size, size + 1))
            for batch in batches:
                x = np.column_stack((np.ones(len(batch)), batch[list(inputs)].to_numpy(float)))
                p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
                total += np.column_stack(((x * (p * (1 - p))[:, None]).T @ x, x.T @ (batch["label"].to_numpy(float) - p)))
            yield pd.DataFrame({"total": [total.ravel()]})

        total = sum(np.array(r["total"]) for r in rows.mapInPandas(sums, "total array<double>").collect()).reshape(size, size + 1)
        change = np.clip(np.linalg.solve(total[:, :-1] + penalty, total[:, -1] - penalty @ weights), -20, 20)
        weights = weights + change
        if np.abs(change).max() < 1e-10:
            break
    return weights


def evidence(model: ToxicityModel, texts: list[str]) -> np.ndarray:
    """Each text's log-likelihood difference over its number of words, and over the root of that number."""
    out = []
    for group in groups_of_texts(texts):
        words = words_of(group)
        total, count = np.zeros(len(group)), np.diff(words.first)
        text = np.repeat(np.arange(len(group)), count)
        codes, pairs = pair_codes(words.hashes, words.first)
        # A pair in the model replaces its word.
        value, known = _look_up(model, pairs)
        alone, _ = _look_up(model, codes | np.uint64(ANY << 32))
        total += np.bincount(text, np.where(known, value, alone), len(group))
        length = np.maximum(count, 1)
        out.append(np.column_stack((total / length, total / np.sqrt(length))))
    return np.concatenate(out) if out else np.zeros((0, 2))


def _look_up(model: ToxicityModel, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(model.pairs):
        return np.zeros(len(pairs)), np.zeros(len(pairs), bool)
    at = np.minimum(np.searchsorted(model.pairs, pairs), len(model.pairs) - 1)
    known = model.pairs[at] == pairs
    return np.where(known, model.differences[at], 0.0), known


def _evidence(model: ToxicityModel):
    @F.pandas_udf("by_length double, by_root double")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(evidence(model, texts.fillna("").tolist()), columns=["by_length", "by_root"])

    return of


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Column with the probability that a text is toxic."""
    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        x = evidence(model, texts.fillna("").tolist()) @ model.curve[1:] + model.curve[0]
        return pd.Series(1 / (1 + np.exp(-np.clip(x, -30, 30))), dtype=float)

    return of(text)
