"""Language of texts and of the spans within mixed-language texts.

Each word's script, found by character ranges, narrows the languages it may belong to.
The word's letters, three at a time, give it a log-likelihood in each language that is
left. The Viterbi path through a text's words, with a penalty for every change of
language, labels spans; the language with most letters is the text's own.

Null counts as an empty text. A text without letters has language ``und``, score 0 and no
spans; so has every text if no language was learned. Ties go to the language first in
alphabetical order. Words without letters take the language around them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text_arrays import Words, character_tables, code_points, groups_of_texts, split_words

#: Hashed letter triples; log-likelihood lost at a change of language; least share of a script in its languages' texts.
TRIPLES, SWITCH_PENALTY, SCRIPT_SHARE = 1 << 15, 12.0, 0.01

#: Characters handled together, and languages learned at most.
GROUP_CHARS, MAX_LANGUAGES = 1 << 21, 400

#: Scripts and their ranges of code points; other letters count as one more script.
SCRIPTS = (
    ("Latin", 0x0041, 0x0250), ("Greek", 0x0370, 0x0400), ("Cyrillic", 0x0400, 0x0530), ("Armenian", 0x0530, 0x0590),
    ("Hebrew", 0x0590, 0x0600), ("Arabic", 0x0600, 0x0780), ("Devanagari", 0x0900, 0x0980), ("Bengali", 0x0980, 0x0A00),
    ("Tamil", 0x0B80, 0x0C00), ("Thai", 0x0E00, 0x0E80), ("Georgian", 0x10A0, 0x1100), ("Hangul", 0x1100, 0x1200),
    ("Latin", 0x1E00, 0x1F00), ("Greek", 0x1F00, 0x2000), ("Kana", 0x3040, 0x3100), ("Han", 0x3400, 0x4DC0),
    ("Han", 0x4E00, 0xA000), ("Hangul", 0xAC00, 0xD7B0), ("Han", 0x20000, 0x323B0))
SCRIPT_NAMES = ("none", "other", *dict.fromkeys(name for name, _, _ in SCRIPTS))


class LanguageModel(NamedTuple):
    languages: list[str]
    triples: np.ndarray  # log-likelihood of each hashed triple in each language
    scripts: np.ndarray  # whether each language uses each script


@cache
def script_table() -> np.ndarray:
    """The script of each code point, 0 for all but letters."""
    table = np.zeros(0x110000, np.uint8)
    letters = [code for code in range(0x32400) if chr(code).isalpha()]
    table[letters] = 1
    for name, low, high in SCRIPTS:
        table[low:high] = np.where(table[low:high] > 0, SCRIPT_NAMES.index(name), 0)
    return table


def _letters(texts: list[str]) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words, and for each character of a word: its word's number, its hashed triple and its script."""
    codes, bounds = code_points(texts)
    words = split_words(codes, bounds)
    if not len(words.start):
        none = np.zeros(0, np.int64)
        return words, none, none, none
    number = np.repeat(np.arange(len(words.start)), words.length)
    first = np.cumsum(words.length) - words.length
    at = np.arange(len(number)) - first[number] + words.start[number]
    small = character_tables()[1][codes[at]]
    before, after = np.append(0, small[:-1]), np.append(small[1:], 0)
    before[first] = 0
    after[first + words.length - 1] = 0
    triple = (before * 0x9E3779B1 + small.astype(np.int64) * 0x85EBCA6B + after * 0xC2B2AE35) >> 7
    return words, number, (triple ^ (triple >> 15)) % TRIPLES, script_table()[codes[at]]


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(lang, unit, n): counts of triples, and after them of scripts, over one task's texts."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            total = totals.setdefault(lang, np.zeros(TRIPLES + len(SCRIPT_NAMES), np.int64))
            for group in groups_of_texts(texts.tolist()):
                _, _, triple, script = _letters(group)
                total += np.bincount(np.append(triple[script > 0], script.astype(np.int64) + TRIPLES), minlength=len(total))
    for lang, total in totals.items():
        unit = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "unit": unit, "n": total[unit]})


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn the languages in ``lang`` from all texts of ``docs``; only counts reach the driver."""
    known = docs.select("lang", "text").filter("lang is not null and text != ''")
    counts = (known.mapInPandas(_counts, "lang string, unit int, n long")
              .groupBy("lang", "unit").agg(F.sum("n").alias("n")))
    languages = sorted(r["lang"] for r in known.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the labels name over {MAX_LANGUAGES} languages")
    table = np.zeros((TRIPLES + len(SCRIPT_NAMES), len(languages)))
    for lang, part in counts.toPandas().groupby("lang"):
        table[part["unit"], languages.index(lang)] = part["n"]
    triples, scripts = table[:TRIPLES] + 0.5, table[TRIPLES + 1:]
    uses = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
    uses = np.vstack((np.ones((1, len(languages)), bool), uses | ~uses.any(axis=1, keepdims=True)))
    return LanguageModel(languages, np.log(triples / triples.sum(axis=0)).astype(np.float32), uses)


def best_paths(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of each word along its text's path; all texts take each step together."""
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    begin, steps = first[:-1][order], count[order]
    going = np.searchsorted(-steps, -np.arange(steps[0] if len(steps) else 0), side="left")
    value = np.zeros((len(order), scores.shape[1]), np.float64)
    switched, origin = np.zeros(scores.shape, bool), np.zeros(len(scores), np.int16)
    for t, n in enumerate(going):
        at, now = begin[:n] + t, value[:n]
        best = now.argmax(axis=1)
        change = now[np.arange(n), best][:, None] - penalty
        switched[at], origin[at] = change > now, best
        value[:n] = np.maximum(now, change) + scores[at]
    path, current = np.zeros(len(scores), np.int16), value.argmax(axis=1)
    for t in range(len(going) - 1, -1, -1):
        n = going[t]
        at, now = begin[:n] + t, current[:n]
        path[at] = now
        current[:n] = np.where(switched[at, now], origin[at], now)
    return path


def detect(model: LanguageModel, texts: list[str]) -> list[tuple[str, float, list[dict]]]:
    """(language, its share of the letters, spans) of each text."""
    if not model.languages:
        return [("und", 0.0, [])] * len(texts)
    out = []
    for group in groups_of_texts(texts, GROUP_CHARS * 4 // max(4, len(model.languages))):
        words, number, triple, script = _letters(group)
        total = len(words.start)
        if not total:
            out += [("und", 0.0, [])] * len(group)
            continue
        begin = np.cumsum(words.length) - words.length
        is_letter = script > 0
        letters = np.add.reduceat(is_letter.astype(np.int64), begin)
        scores = np.add.reduceat(model.triples[triple] * is_letter[:, None], begin)
        main_script = np.maximum.reduceat(script, begin)
        scores = np.where(model.scripts[main_script], scores, scores.min(axis=1, keepdims=True) - 50.0)
        scores[letters == 0] = 0
        path = best_paths(scores, words.first)
        owner = np.repeat(np.arange(len(group)), np.diff(words.first))
        share = np.bincount(owner * len(model.languages) + path, letters, len(group) * len(model.languages))
        share = share.reshape(len(group), -1)
        _, bounds = code_points(group)
        starts = np.flatnonzero(np.append(True, (path[1:] != path[:-1]) | (owner[1:] != owner[:-1])))
        ends = np.append(starts[1:], total) - 1
        spans: list[list[dict]] = [[] for _ in group]
        for low, high in zip(starts, ends):
            text = owner[low]
            if share[text].any():
                spans[text].append({"start": int(words.start[low] - bounds[text]), "lang": model.languages[path[low]],
                                    "end": int(words.start[high] + words.length[high] - bounds[text])})
        for row, own in zip(share, spans):
            best = int(row.argmax())
            out.append((model.languages[best], float(row[best] / row.sum()), own) if row.any() else ("und", 0.0, []))
    return out


def language(model: LanguageModel, text: Column | str = "text") -> Column:
    """Column (lang, score, spans): the text's language, its share of the letters, and spans (start, end, lang)."""
    @F.pandas_udf("lang string, score double, spans array<struct<start: int, end: int, lang: string>>")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(detect(model, texts.fillna("").tolist()), columns=["lang", "score", "spans"])

    return of(text)
