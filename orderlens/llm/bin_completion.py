"""Packing pieces of few different lengths into as few equal bins as possible.

Lengths are whole numbers up to the capacity, so any number of pieces is described by how
many there are of each length, and a plan by patterns and how often each is used. The
search completes bins: it fills the bin around the largest piece left, tries all undominated
fillings of any number of pieces (least waste first, then fewest pieces), and repeats a
filling as often as pieces last. Only if that ends above the lower bound, a second search also
uses fillings once and goes on with others. Branches that waste more than the best plan so far
are cut. The best-fit plan is the first incumbent.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np


#: Fillings tried before the search ends.
BRANCHES = 20_000


class Pattern(NamedTuple):
    times: int
    lengths: tuple[int, ...]


def _largest(counts: np.ndarray, most: int) -> int:
    """The largest length present that is at most ``most``, or 0."""
    found = np.flatnonzero(counts[1:most + 1])
    return int(found[-1]) + 1 if len(found) else 0


def _tightest(counts: np.ndarray, room: int) -> tuple[int, ...]:
    """Fill the room with the largest piece that fits, again and again."""
    left, out = counts.copy(), []
    while room > 0 and (length := _largest(left, room)):
        out.append(length)
        left[length] -= 1
        room -= length
    return tuple(out)


def completions(counts: np.ndarray, room: int, waste: int) -> Iterator[tuple[int, ...] | None]:
    """All undominated fillings that leave at most ``waste`` of the room: fullest first, then those of fewest pieces.

    A filling is dominated if a piece left over could take the place of some of its own, or
    be added. None stands for each one passed over, so that the caller can bound the effort.
    """
    if room == 0 or counts[room]:
        yield (room,) if room else ()
        return
    left = counts[:room + 1].tolist()
    present = [n for n in range(room, 0, -1) if left[n]]
    # For each number of pieces, the totals they can have if no length runs out, as bits.
    totals, inside = [1], (1 << room + 1) - 1
    for total in range(room, max(0, room - waste) - 1, -1):
        for pieces in range(total // present[-1] + 1 if present else 1):
            if pieces == len(totals):
                sums = 0
                for n in present:
                    sums |= totals[-1] << n
                totals.append(sums & inside)
            if totals[pieces] >> total & 1:
                for filling in _exact(left, present, totals, total, pieces, 0):
                    yield None if filling is None or _dominated(left, filling, room - total) else filling


def _exact(left: list[int], present: list[int], totals: list[int], total: int, pieces: int,
           start: int) -> Iterator[tuple[int, ...] | None]:
    """Fillings of exactly ``pieces`` pieces and that total, from ``present[start]`` down; None for a dead end."""
    if not pieces:
        yield ()
        return
    found = False
    for at in range(start, len(present)):
        length = present[at]
        if length * pieces < total:
            break
        if length <= total and left[length] and totals[pieces - 1] >> (total - length) & 1:
            found = True
            left[length] -= 1
            for more in _exact(left, present, totals, total - length, pieces - 1, at):
                left[length] += 1
                yield None if more is None else (length, *more)
                left[length] -= 1
            left[length] += 1
    if not found:
        yield None


def _dominated(left: list[int], filling: tuple[int, ...], waste: int) -> bool:
    sums, several = 1, 0
    for i, length in enumerate(filling):
        several |= (several | sum(1 << n for n in set(filling[:i]))) << length
        sums |= sums << length
    spare = sum(1 << n for n in range(1, len(left)) if left[n] > filling.count(n))
    return bool(several & spare) or any(sums << more & spare for more in range(1, waste + 1))


def _apply(counts: np.ndarray, lengths: tuple[int, ...]) -> tuple[Pattern, np.ndarray]:
    times = min(int(counts[x]) // lengths.count(x) for x in set(lengths))
    left = counts.copy()
    for x in lengths:
        left[x] -= times
    return Pattern(times, lengths), left


def best_fit(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """The plan that fills each bin, from the largest piece on, with the largest pieces that still fit."""
    plan = []
    while largest := _largest(counts, capacity):
        rest = counts.copy()
        rest[largest] -= 1
        pattern, counts = _apply(counts, (largest, *_tightest(rest, capacity - largest)))
        plan.append(pattern)
    return plan


def fewest_bins(counts: np.ndarray, capacity: int) -> int:
    """A number of bins that no plan can go below.

    For each smallest length considered: pieces over half a bin need one each, and what
    the shorter ones exceed the room beside them needs more.
    """
    sizes, most = np.arange(len(counts)), 0
    lengths = counts * sizes
    half = capacity // 2
    for least in range(half + 1):
        alone, large = int(counts[capacity - least + 1:].sum()), slice(half + 1, capacity - least + 1)
        beside = int(counts[large].sum()) * capacity - int(lengths[large].sum())
        over = int(lengths[least:half + 1].sum()) - beside
        most = max(most, alone + int(counts[large].sum()) + max(0, ceil(over / capacity)))
    return most


def pack_lengths(counts: np.ndarray, capacity: int, branches: int = BRANCHES) -> list[Pattern]:
    """Patterns that hold every piece; ``counts[n]`` is the number of pieces of length n.

    The search stops at the lower bound, or after ``branches`` fillings; the best plan found by then is returned.
    """
    counts = np.asarray(counts, np.int64)
    best = best_fit(counts, capacity)
    bound = fewest_bins(counts, capacity)
    for once in (False, True):
        best, branches = _search(counts, capacity, best, bound, branches, once)
    return best


def _search(counts: np.ndarray, capacity: int, best: list[Pattern], bound: int, branches: int,
            once: bool) -> tuple[list[Pattern], int]:
    """The best plan found and the branches left; ``once`` also tries each filling a single time."""
    sizes, fewest = np.arange(len(counts)), sum(p.times for p in best)
    # Each entry: the steps still to try at that depth, the pieces left before it, and the bins used so far.
    plan: list[Pattern] = []
    stack = [(_steps(counts, capacity, fewest - 1, once), counts, 0)] if fewest > bound else []
    while stack and fewest > bound and branches > 0:
        steps, left, used = stack[-1]
        del plan[len(stack) - 1:]
        try:
            pattern = next(steps)
        except StopIteration:
            stack.pop()
            continue
        branches -= 1
        if pattern is None:
            continue
        after = left.copy()
        for length in pattern.lengths:
            after[length] -= pattern.times
        used += pattern.times
        plan.append(pattern)
        remaining = int(after @ sizes)
        if used + ceil(remaining / capacity) >= fewest:
            continue
        if remaining:
            stack.append((_steps(after, capacity, fewest - 1 - used, once), after, used))
        else:
            best, fewest = list(plan), used
    return best, branches


def _steps(counts: np.ndarray, capacity: int, bins: int, once: bool) -> Iterator[Pattern | None]:
    """Each filling as often as pieces last, and then a single time if ``once`` is set."""
    for lengths in _fillings(counts, capacity, bins):
        if lengths is None:
            yield None
            continue
        pattern, _ = _apply(counts, lengths)
        yield pattern
        if once and pattern.times > 1:
            yield Pattern(1, lengths)


def _fillings(counts: np.ndarray, capacity: int, bins: int) -> Iterator[tuple[int, ...] | None]:
    """Fillings of the bin around the largest piece that waste no more than ``bins`` bins for all pieces allow."""
    largest = _largest(counts, capacity)
    rest = counts.copy()
    rest[largest] -= 1
    waste = bins * capacity - int(counts @ np.arange(len(counts)))
    return (None if more is None else (largest, *more) for more in completions(rest, capacity - largest, waste))
