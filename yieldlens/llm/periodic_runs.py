"""Runs: stretches of words that repeat with a period, and texts without the repeats.

A run of period p and length L has L - p positions whose word returns p words later.  Points on a
grid as wide as the shortest such row therefore meet every run, and all periods together need about
n log n points.  From each point two longest common extensions, forwards and backwards, give the
whole run.

Extensions come from a difference cover: suffixes are sorted only at positions whose remainder lies
in ``COVER``.  Any two positions reach such a pair after the same few words, which are compared one
by one; from there the answer is a range minimum over common prefixes of neighbouring suffixes.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

# Every difference modulo 13 lies between two of these remainders.
MODULUS, COVER = 13, (0, 1, 3, 9)
_SHIFTS = np.array([next(r for r in COVER if (r + d) % MODULUS in COVER) for d in range(MODULUS)])

# Words of short texts searched together, and grid points looked at together.
BLOCK_WORDS = 100_000
BLOCK_POINTS = 1 << 20


class Extensions:
    """How many words from two positions on are the same.

    The last of ``words``, which are not negative, must occur nowhere else.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.words = np.concatenate((words, np.zeros(2 * MODULUS, np.int64)))

    @functools.cached_property
    def _sorted(self) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Number of each covered position, their ranks as sorted suffixes, and range minima of common prefixes."""
        n = len(self.words) - 2 * MODULUS
        at = np.concatenate([np.arange(r, n, MODULUS) for r in COVER if r < n])
        number = np.full(n + MODULUS, -1, np.int32)
        number[at] = np.arange(len(at))
        names = [_ranks([self.words[at + k] for k in range(MODULUS)])]
        # Names of twice as many words follow from two names; suffixes differ at the last word at the latest.
        while names[-1].max() + 1 < len(at):
            step = 1 << len(names) - 1
            names.append(_ranks([names[-1], np.concatenate((names[-1][step:], np.zeros(step, np.int64)))[:len(at)]]))
        order = np.argsort(names[-1])
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int64)
        for level in range(len(names) - 1, -1, -1):
            same = np.flatnonzero(names[level][a] == names[level][b])
            a[same] += 1 << level
            b[same] += 1 << level
            common[same] += MODULUS << level
        going = np.arange(len(a))
        for k in range(MODULUS):
            going = going[self.words[at[a[going]] + k] == self.words[at[b[going]] + k]]
            common[going] += 1
        minima = [common]
        while 2 << len(minima) - 1 <= len(common):
            half = 1 << len(minima) - 1
            minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))
        return number, names[-1], minima

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The lengths for each pair of unlike positions."""
        shift = (_SHIFTS[(j - i) % MODULUS] - i) % MODULUS
        length, going = shift.copy(), np.ones(len(i), bool)
        for k in range(MODULUS - 1):
            compared = np.flatnonzero(going & (shift > k))
            ends = compared[self.words[i[compared] + k] != self.words[j[compared] + k]]
            length[ends], going[ends] = k, False
        going = np.flatnonzero(going)
        if len(going):
            number, ranks, minima = self._sorted
            a, b = ranks[number[i[going] + shift[going]]], ranks[number[j[going] + shift[going]]]
            low, high = np.minimum(a, b), np.maximum(a, b)
            level = np.frexp(high - low)[1] - 1
            for k in np.unique(level):
                here = level == k
                length[going[here]] += np.minimum(minima[k][low[here]], minima[k][high[here] - (1 << int(k))])
        return length


def _ranks(columns: list[np.ndarray]) -> np.ndarray:
    """The rank of each row among the distinct rows, earlier columns counting first."""
    packed = [columns[0].astype(np.int64)]
    room = int(packed[0].max()) + 1
    for column in columns[1:]:
        width = int(column.max()) + 1
        if room * width < 1 << 63:
            packed[-1] = packed[-1] * width + column
            room *= width
        else:
            packed.append(column.astype(np.int64))
            room = width
    order = np.lexsort(packed[::-1])
    new = np.zeros(len(order), bool)
    for column in packed:
        new[1:] |= column[order[1:]] != column[order[:-1]]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def find_runs(texts: list[np.ndarray], least_words: int = 24, least_turns: int = 3) -> list[np.ndarray]:
    """The runs of each text, given as word numbers: rows of start, length and period, by start, then period.

    A run is a longest stretch that returns after ``period`` words, its shortest such distance, is at
    least ``least_words`` long and holds at least ``least_turns`` (two or more) periods.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    largest = max((int(t.max()) for t in texts if len(t)), default=0)
    # A mark of its own before, between and after the texts ends all extensions.
    marks = largest + 1 + np.arange(len(texts) + 1)
    words = np.concatenate([marks[:1], *(part for t, mark in zip(texts, marks[1:]) for part in (t, [mark]))]).astype(np.int64)
    begins = np.cumsum(lengths + 1) - lengths
    forwards, backwards = Extensions(words), Extensions(words[::-1])
    found = []
    for i, p, row in _grid(words, begins, lengths, least_words, least_turns):
        before, after = backwards(len(words) - i, len(words) - i - p), forwards(i, i + p)
        length = before + after + p
        long_enough = length >= np.maximum(least_words, least_turns * p)
        found.append(np.stack([row, i - before - begins[row], length, p], 1)[long_enough])
    runs = np.unique(np.concatenate(found or [np.zeros((0, 4), np.int64)]), axis=0)
    # A multiple of the period spans the same stretch.
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :3] != runs[:-1, :3]).any(1)
    runs = runs[first]
    runs = runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]
    return np.split(runs[:, 1:], np.searchsorted(runs[:, 0], np.arange(1, len(texts)))) if texts else []


def _grid(words: np.ndarray, begins: np.ndarray, lengths: np.ndarray, least_words: int, least_turns: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(position, period, text) of the grid points whose word returns after the period."""
    periods = np.where(lengths >= least_words, lengths // least_turns, 0)
    row = np.repeat(np.arange(len(lengths)), periods)
    p = np.arange(len(row)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = np.maximum(least_words, least_turns * p) - p
    points = -((p - lengths[row]) // step)
    ends = np.cumsum(points)
    start = 0
    while start < len(p):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + BLOCK_POINTS, "right")))
        n = points[start:stop]
        which = np.repeat(np.arange(start, stop), n)
        i = begins[row[which]] + (np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)) * step[which]
        again = words[i] == words[i + p[which]]
        yield i[again], p[which][again], row[which][again]
        start = stop


def repeated_runs(least_words: int = 24, least_turns: int = 3):
    """A column function that gives whole texts a struct of ``runs`` and ``collapsed``.

    Words are separated by spaces, tabs and line ends.  ``runs`` lists the start (a word number from
    0), length and period of every run, by start, then period; see ``find_runs``.  ``collapsed`` is
    the text with each run's first period alone, its words joined by one space.  Null, empty and
    blank texts have no runs and collapse to an empty text.
    """
    @F.arrow_udf("runs array<struct<start long, length long, period long>>, collapsed string")
    def search(texts: pa.Array) -> pa.Array:
        offsets, runs, collapsed = [0], [], []
        for words, found in _searched(texts, least_words, least_turns):
            kept = np.ones(len(words), bool)
            for start, length, period in found:
                kept[start + period:start + length] = False
            runs.append(found)
            offsets.append(offsets[-1] + len(found))
            collapsed.append(b" ".join(words if kept.all() else [words[k] for k in np.flatnonzero(kept)]))
        columns = np.concatenate(runs or [np.zeros((0, 3), np.int64)]).T
        rows = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["start", "length", "period"])
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows), pa.array(collapsed, pa.binary()).cast(pa.string())],
                                          ["runs", "collapsed"])

    return search


def _searched(texts: pa.Array, least_words: int, least_turns: int) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """The words and runs of each text, short texts searched in blocks."""
    waiting, numbers, n, seen = [], [], 0, {}
    for text in texts.cast(pa.large_binary()):
        # Bytes are split at the six white-space characters of ASCII alone.
        words = (text.as_py() or b"").split()
        waiting.append(words)
        numbers.append(np.array([seen.setdefault(w, len(seen)) for w in words], np.int64))
        n += len(words)
        if n >= BLOCK_WORDS:
            yield from zip(waiting, find_runs(numbers, least_words, least_turns))
            waiting, numbers, n, seen = [], [], 0, {}
    yield from zip(waiting, find_runs(numbers, least_words, least_turns))
