"""Code points and words of many texts at once, as numpy arrays.

The text operators work on Arrow batches. Looping over words in Python would
dominate their cost, so a batch's texts are laid end to end as one array of code
points, and words are found and hashed with array operations. A word is a run of
letters, digits, underscores and combining marks, lower-cased; in scripts written
without spaces each character is a word of its own.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

#: Texts are handled in groups of about this many characters, which bounds the arrays' memory.
GROUP_CHARS = 1 << 20

#: Scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana and Han.
UNSPACED = ((0x0E00, 0x0F00), (0x1000, 0x10A0), (0x1780, 0x1800), (0x3040, 0x3100), (0x3400, 0x4DC0),
            (0x4E00, 0xA000), (0xF900, 0xFB00), (0x20000, 0x323B0))

_LAST = 0x32400
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of a group of texts, in order."""

    hashes: np.ndarray  # uint64, one for each word
    first: np.ndarray  # index of each text's first word, and the number of words at the end
    start: np.ndarray  # each word's first code point, counted over the whole group
    length: np.ndarray  # code points of each word


@cache
def character_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: its kind (0 no word character, 1 part of a word, 2 a word alone) and its lower case."""
    kind = np.zeros(0x110000, np.uint8)
    lower = np.arange(0x110000, dtype=np.uint32)
    for code in range(_LAST):
        char = chr(code)
        if char.isalnum() or char == "_" or unicodedata.category(char)[0] == "M":
            kind[code] = 1
            small = char.lower()
            if len(small) == 1:
                lower[code] = ord(small)
    for low, high in UNSPACED:
        kind[low:high] = np.minimum(kind[low:high], 1) * 2
    return kind, lower


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal inputs give equal outputs."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@cache
def _powers() -> np.ndarray:
    return np.multiply.accumulate(np.full(1 << 16, _MULTIPLIER, np.uint64))


def groups_of_texts(texts: list[str], chars: int = GROUP_CHARS) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``chars`` characters (at least one text each)."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > chars:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end as code points, and where each begins (with the total at the end)."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))


def split_words(codes: np.ndarray, bounds: np.ndarray) -> Words:
    """Find and hash the words of texts laid end to end; no word crosses a text's border."""
    kinds, lower = character_tables()
    kind = kinds[codes]
    inside = kind > 0
    begins = inside.copy()
    begins[1:] &= (kind[1:] == 2) | (kind[:-1] != 1)
    edges = bounds[:-1][bounds[:-1] < len(codes)]
    begins[edges] = inside[edges]
    start = np.flatnonzero(begins)
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64), none, none)
    at = np.flatnonzero(inside)
    first_char = np.searchsorted(at, start)
    length = np.diff(np.append(first_char, len(at)))
    place = np.arange(len(at)) - np.repeat(first_char, length)
    letters = lower[codes[at]].astype(np.uint64) + np.uint64(1)
    hashes = mix(np.add.reduceat(letters * _powers()[place & 0xFFFF], first_char))
    return Words(hashes, np.searchsorted(start, bounds), start, length)


def words_of(texts: list[str]) -> Words:
    return split_words(*code_points(texts))
