"""Passages that repeat themselves, found in one pass over a text's words.

A run is a longest possible stretch of words with a smallest period q (words q apart are
identical) that is at least ``PERIODS`` periods and ``LEAST_WORDS`` words long. The words
after its first period only repeat it.

Word by word, the pass keeps the lags at which the text currently repeats, as diagonals of
the matrix of all equal pairs of words. A lag whose word matches grows; one whose word
doesn't ends and is a run if it was long enough. New lags come from the word's earlier
occurrences. Long lags are looked up seldom: one of 2^k to 2^(k+1) words only at every 2^k-th
word. A run matches at three of these at least, so a lag is followed back from there and
becomes active if it matched since the one before. Lags that repeat a shorter one of the
same stretch are left out. So even a text of one word, repeated a million times, takes time
in proportion to its length (times its logarithm), and memory for its words alone.

Words are separated by ASCII white space and compared as they are. Null and empty texts have
no words and no runs.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

LEAST_WORDS, PERIODS = 6, 4

WORD = re.compile(r"[^\x20\x09-\x0D]+")

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def periodic_runs(words: list[str], least: int = LEAST_WORDS, periods: int = PERIODS) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run of a text, by start, then period."""
    runs: list[tuple[int, int, int]] = []
    active: dict[int, int] = {}  # lag -> first word of the stretch that repeats at it
    last_place: dict[str, int] = {}
    earlier: list[int] = []  # for each word, where it occurred before, or -1

    def end(lag: int, stop: int) -> None:
        start = active.pop(lag)
        if stop - start >= max(least, periods * lag):
            runs.append((start, stop - start, lag))

    def known(lag: int, i: int) -> bool:
        """Whether the lag is active, or only repeats a shorter one that is."""
        return lag in active or any(lag % shorter == 0 and i - start >= lag for shorter, start in active.items())

    for i, word in enumerate(words):
        place = last_place.get(word, -1)
        last_place[word] = i
        earlier.append(place)
        if active:
            for lag in [lag for lag in active if words[i - lag] != word]:
                end(lag, i)
        step = i & -i  # the largest power of two that divides i
        while place >= 0 and i - place < 2 * step:
            lag, place = i - place, earlier[place]
            if lag >= step and i > lag and words[i - 1 - lag] == words[i - 1] and not known(lag, i):
                start = i - lag - 1
                while start and words[start - 1] == words[start - 1 + lag]:
                    start -= 1
                if i - lag - start >= step:
                    active[lag] = start
    for lag in list(active):
        end(lag, len(words))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """The words that no run repeats: of each run only its first period stays, unless another run repeats that too."""
    kept, done = [], 0
    for low, high in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[done:low]
        done = max(done, high)
    return kept + words[done:]


@F.pandas_udf(StructType([StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())]))
def runs_and_rest(texts: pd.Series) -> pd.DataFrame:
    """The runs of each text, and its other words joined by single spaces."""
    found = []
    for text in texts:
        words = WORD.findall(text or "")
        runs = periodic_runs(words)
        found.append(([dict(zip(("start", "length", "period"), run)) for run in runs],
                      " ".join(without_repeats(words, runs))))
    return pd.DataFrame(found, columns=["runs", "collapsed"])


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document the number of runs, the longest one (ties: the first, then that of the shortest period),
    and SHA-256 of all runs, written ``start,length,period`` a line, and of the text without repeats."""
    found = docs.select("doc_id", runs_and_rest("text").alias("found")).select("doc_id", "found.*")
    best = F.array_max(F.transform("runs", lambda run: F.struct(run["length"], -run["start"], -run["period"])))
    written = F.array_join(F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]),
                                                                    F.lit("\n"))), "")
    found = found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.col2")).alias("start"),
        F.col("best.length"), (-F.col("best.col3")).alias("period"),
        F.sha2(written.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", "start", "length", "period",
                        F.expr("1000 * length div period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
