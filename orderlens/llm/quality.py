"""Text quality by a factorisation machine.

Features are hashed words, statistics of the text's structure in steps, and the recorded
size. The model weighs each feature and, through low-rank factors, each pair of features.
Scoring takes time in proportion to the features present: the sum over all pairs is half
of the squared sum less the sum of squares, for each factor.

Null counts as an empty text, whose score rests on its structure alone. Without labelled
rows of both classes every score is 1 if the rows are good or there are none, else 0.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import FMClassifier
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text_arrays import code_points, groups_of_texts, split_words

#: Texts are scored in groups of about this many characters, which bounds a task's memory.
GROUP_CHARS = 1 << 17

#: Partitions of the sample: each sends its part of the gradient, as large as the model, in every step of the fit.
FIT_PARTITIONS = 4

#: Hashed word features, steps of each structure statistic, labelled rows a class, and the model's rank.
WORD_FEATURES, STEPS, ROWS_PER_CLASS, RANK = 4096, 16, 8_000, 4

STATISTICS = ("capitals", "digits", "spaces", "line ends", "marks", "symbols", "word length", "different words", "size")
FEATURES = WORD_FEATURES + STEPS * len(STATISTICS)


class QualityModel(NamedTuple):
    intercept: float
    linear: np.ndarray
    factors: np.ndarray


def _character_groups() -> np.ndarray:
    """For each code point: 0 letter, 1 capital, 2 digit, 3 space, 4 line end, 5 common mark, 6 symbol."""
    table = np.full(0x110000, 6, np.uint8)
    for code in range(0x32400):
        char = chr(code)
        if char.isalpha():
            table[code] = char.isupper()
        elif char.isdigit():
            table[code] = 2
        elif char.isspace():
            table[code] = 3
    table[[ord("\n"), ord("\r")]] = 4
    table[[ord(c) for c in ".,;:?!'\"()-"]] = 5
    return table


_TABLE: list[np.ndarray] = []


def features(texts: list[str], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, feature number and value of every feature present, by text and feature."""
    if not _TABLE:
        _TABLE.append(_character_groups())
    codes, bounds = code_points(texts)
    chars, n = np.diff(bounds), len(texts)
    owner = np.repeat(np.arange(n), chars)
    kinds = np.bincount(owner * 7 + _TABLE[0][codes], minlength=7 * n).reshape(n, 7)
    words = split_words(codes, bounds)
    count = np.diff(words.first)
    text = np.repeat(np.arange(n), count)
    distinct = np.unique((text.astype(np.uint64) << np.uint64(32)) | (words.hashes >> np.uint64(32)))
    bucket = np.unique((distinct >> np.uint64(32)).astype(np.int64) * WORD_FEATURES
                       + (distinct % np.uint64(WORD_FEATURES)).astype(np.int64))
    text_of, word = bucket // WORD_FEATURES, bucket % WORD_FEATURES
    different = np.bincount((distinct >> np.uint64(32)).astype(np.int64), minlength=n)
    value = 1 / np.sqrt(np.bincount(text_of, minlength=n)[text_of])
    letters, length = kinds[:, 0] + kinds[:, 1], np.maximum(chars, 1)
    levels = np.column_stack((
        kinds[:, 1] / np.maximum(letters, 1), *(kinds[:, k] / length for k in (2, 3, 4, 5, 6)),
        np.bincount(text, words.length, n) / np.maximum(count, 1) / 20, different / np.maximum(count, 1),
        np.log2(np.maximum(sizes, 1)) ** 2 / 400))
    # Roots give the small shares, where most texts lie, more steps.
    step = np.minimum(np.sqrt(np.clip(levels, 0, 1)) * STEPS, STEPS - 1).astype(np.int64)
    structure = WORD_FEATURES + np.arange(len(STATISTICS)) * STEPS + step
    rows = np.concatenate((text_of, np.repeat(np.arange(n), len(STATISTICS))))
    columns = np.concatenate((word, structure.ravel()))
    values = np.concatenate((value, np.ones(structure.size)))
    order = np.lexsort((columns, rows))
    return rows[order], columns[order], values[order]


def fit_quality(sample: DataFrame, seed: int = 5) -> QualityModel:
    """Fit the model to a bounded sample of labelled texts (text, size, label)."""
    known = {r["label"] for r in sample.select("label").distinct().collect()}
    if len(known) < 2:
        return QualityModel(-20.0 if known == {0} else 20.0, np.zeros(FEATURES), np.zeros((FEATURES, 1)))

    @F.udf(VectorUDT(), useArrow=False)
    def vector(text: str, size: int) -> SparseVector:
        _, columns, values = features([text], np.array([size]))
        return SparseVector(FEATURES, columns, values)

    # In a fixed order, so that a rerun sums the same parts.
    sample = sample.repartition(FIT_PARTITIONS, "text").sortWithinPartitions("text", "label")
    rows = sample.select(vector("text", "size").alias("features"), F.col("label").cast("double").alias("label")).cache()
    model = FMClassifier(factorSize=RANK, maxIter=80, stepSize=0.1, regParam=1e-4, initStd=0.05, seed=seed).fit(rows)
    rows.unpersist()
    return QualityModel(model.intercept, model.linear.toArray(), model.factors.toArray())


def quality_scores(model: QualityModel, texts: list[str], sizes: np.ndarray) -> np.ndarray:
    """The probability that each text is good."""
    out, done = [], 0
    for group in groups_of_texts(texts, GROUP_CHARS):
        row, column, value = features(group, sizes[done:done + len(group)])
        done += len(group)
        first = np.searchsorted(row, np.arange(len(group)))
        parts = model.factors[column] * value[:, None]
        pairs = np.add.reduceat(parts, first) ** 2 - np.add.reduceat(parts ** 2, first)
        raw = model.intercept + np.add.reduceat(model.linear[column] * value, first) + pairs.sum(axis=1) / 2
        out.append(1 / (1 + np.exp(-np.clip(raw, -30, 30))))
    return np.concatenate(out) if out else np.zeros(0)


def quality_score(model: QualityModel, text: Column | str, size: Column | str) -> Column:
    """Column with the probability that a text is good."""
    @F.pandas_udf("double")
    def of(texts: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series(quality_scores(model, texts.fillna("").tolist(), sizes.to_numpy(float)), dtype=float)

    return of(text, size)
