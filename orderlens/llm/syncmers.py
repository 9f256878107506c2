"""Document fingerprints from closed syncmers.

A closed syncmer is a k-mer whose smallest s-mer (by hash) is its first or its last.
Whether a k-mer is chosen depends on its own characters alone, so a passage yields the
same anchors wherever it stands, and any stretch of ``2k - s - 1`` characters has one.
The fingerprint keeps the smallest hashes of the distinct anchors, a fixed-size sample
from which the likeness of two texts is estimated.

Null counts as an empty text. Texts of under 80 characters have shorter anchors, or few
would be left after a small edit; one too short even for those is its own anchor. Longer
texts have a smaller sample of short anchors too, for comparison with short texts. An empty
text has an empty fingerprint, alike only to another empty one. Equal texts have
equal fingerprints. Other columns are left alone, whatever their names.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.llm.text_arrays import code_points, groups_of_texts, mix

#: Characters of an anchor, characters of the inner substrings, and anchors kept in a fingerprint.
K, S, KEPT = 16, 6, 128

#: Texts below this many characters have anchors of ``SHORT_K`` characters, chosen by substrings of ``SHORT_S``.
SHORT, SHORT_K, SHORT_S = 80, 6, 3

#: Short anchors kept for longer texts, and the mark before them.
SHORT_KEPT, MARK = 64, "."


def _runs_hashed(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` values, built from runs of doubling length."""
    if len(codes) < size:
        return np.zeros(0, np.uint64)
    part, done, out = codes.astype(np.uint64) + np.uint64(1), 0, None
    width, step = 1, 0x9E3779B97F4A7C15
    while True:
        if size & width:
            out = part if out is None else out[:len(codes) - done - width + 1] * np.uint64(step) + part[done:]
            done += width
        if done == size:
            return mix(out)
        part = part[:-width] * np.uint64(step) + part[width:]
        width, step = 2 * width, step * step % (1 << 64)


def _smallest(values: np.ndarray, window: int) -> np.ndarray:
    """The minimum of each run of ``window`` values."""
    width = 1
    while 2 * width <= window:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = window - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def closed_syncmers(codes: np.ndarray, k: int = K, s: int = S) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the closed syncmers in an array of code points."""
    if len(codes) < k or not k:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inner = _runs_hashed(codes, s)
    least = _smallest(inner, k - s + 1)
    at = np.flatnonzero((inner[:len(least)] == least) | (inner[k - s:] == least))
    return at, _runs_hashed(codes, k)[at]


def _sample(hashes: np.ndarray, kept: int) -> str:
    """The smallest distinct hashes in order, as base64 text."""
    own = np.unique((hashes >> np.uint64(32)).astype(np.uint32))[:kept]
    return base64.b64encode(own.astype("<u4").tobytes()).decode()


def fingerprints(texts: list[str], k: int = K, s: int = S, kept: int = KEPT) -> list[str]:
    """The fingerprint of each text: its smallest anchor hashes; those of short anchors follow a mark in longer texts."""
    out = []
    for group in groups_of_texts(texts):
        codes, bounds = code_points(group)
        anchors = []
        for size, inner in ((k, s), (SHORT_K, SHORT_S)):
            at, hashes = closed_syncmers(codes, size, inner)
            first, last = np.searchsorted(at, bounds[:-1]), np.searchsorted(at, np.maximum(bounds[1:] - size + 1, 0))
            anchors.append([hashes[low:high] for low, high in zip(first, last)])
        for begin, end, long, short in zip(bounds, bounds[1:], *anchors):
            if end - begin >= SHORT:
                out.append(_sample(long, kept) + MARK + _sample(short, SHORT_KEPT))
            elif end - begin >= SHORT_K:
                out.append(_sample(short, kept))
            else:
                out.append(_sample(closed_syncmers(codes[begin:end], end - begin, min(SHORT_S, end - begin))[1], kept))
    return out


def likeness(one: str, other: str, kept: int = KEPT) -> float:
    """Estimated share of common anchors (0 to 1); exact while both texts have at most as many as are kept."""
    if one == other:
        return 1.0
    if (MARK in one) != (MARK in other):
        kept = min(kept, SHORT_KEPT)
        one, other = (x.rpartition(MARK)[2] for x in (one, other))
    a, b = (np.frombuffer(base64.b64decode(x.partition(MARK)[0]), "<u4") for x in (one, other))
    both = np.sort(np.concatenate((a, b)))
    repeated = np.append(both[1:] == both[:-1], False)
    distinct = np.flatnonzero(~np.append(False, repeated[:-1]))[:kept]
    return float(repeated[distinct].sum() / max(1, len(distinct)))


def fingerprint(text: Column | str) -> Column:
    """Column with the fingerprint of a text column."""
    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprints(texts.fillna("").tolist()))

    return of(text)


def fingerprint_likeness(one: Column | str, other: Column | str) -> Column:
    """Column with the likeness of two fingerprint columns; null counts as the empty text's."""
    @F.pandas_udf("double")
    def of(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([likeness(a, b) for a, b in zip(left.fillna(""), right.fillna(""))], dtype=float)

    return of(one, other)
