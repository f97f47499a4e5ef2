"""Vectorised hashing of words, word windows and byte ranges of text columns.

Everything works on 64-bit wrap-around arithmetic over numpy arrays, a block of texts at a time.
The hash of a range is a polynomial over its members, read from prefix sums, so ranges of any
length cost the same.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = 0x9E3779B97F4A7C15
# Text hashed at a time; arrays over it take some hundred times as much memory.
BLOCK_BYTES = 1 << 18
SKETCH_BITS = 19
SKETCH_SLICES = 32

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(seed: int, lower: bool = False) -> np.ndarray:
    """A pseudo-random 64-bit value for each byte; ``lower`` gives A-Z the values of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE) + np.uint64(seed))
    if lower:
        values[65:91] = values[97:123]
    return values


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(BLOCK_BYTES >> 2, 2 * n + 1)
        up = np.full(size, BASE, np.uint64)
        down = np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _powers, _inverses = np.cumprod(up), np.cumprod(down)
    return _powers, _inverses


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each range; equal content gives equal hashes."""
    powers, inverses = _power_tables(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive whole texts, about ``block_bytes`` at a time.

    A null text is empty.  A longer text forms a block of its own.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of the words of a block, and the index of each text's first word.

    ``word_bytes`` says for each byte value whether it belongs to words.
    """
    inside = word_bytes[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def window_ranges(text_words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word ranges of all windows of ``size`` words inside each text, and each text's first window.

    A text of fewer words, but not none, has one window that holds them all.
    """
    words = np.diff(text_words)
    windows = np.where(words >= size, words - size + 1, np.minimum(words, 1))
    first = np.concatenate(([0], np.cumsum(windows)))
    starts = np.arange(first[-1]) + np.repeat(text_words[:-1] - first[:-1], windows)
    return starts, np.minimum(starts + size, np.repeat(text_words[1:], windows)), first


def frequency_sketch(df: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
                     bits: int = SKETCH_BITS) -> np.ndarray:
    """How often the hashes made from all rows of ``df`` fall into each of ``2**bits`` buckets.

    The table's size is fixed, whatever the input.  Tasks count locally and slices are summed on
    the executors; the driver gets only the final slices.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, np.int64)
        waiting, n = [], 0
        for found in itertools.chain((x for batch in batches for x in hashes(batch)), [None]):
            if found is not None:
                waiting.append(found)
                n += len(found)
            if waiting and (found is None or n > 1 << bits):
                buckets = np.concatenate(waiting) & np.uint64((1 << bits) - 1)
                total += np.bincount(buckets.astype(np.int64), minlength=1 << bits)
                waiting, n = [], 0
        if total.any():
            slices = np.split(total, SKETCH_SLICES)
            yield pa.RecordBatch.from_pydict({"slice": np.arange(SKETCH_SLICES, dtype=np.int32),
                                              "counts": [x.tobytes() for x in slices]})

    def add(pieces: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.int64) for x in pieces["counts"])
        return pa.table({"slice": pieces["slice"][:1], "counts": [total.tobytes()]})

    schema = "slice int, counts binary"
    result = np.zeros((SKETCH_SLICES, (1 << bits) // SKETCH_SLICES), np.int64)
    for row in df.mapInArrow(count, schema).groupBy("slice").applyInArrow(add, schema).collect():
        result[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    return result.ravel()


def text_hash(column: str):
    """Tells texts apart where rows share an id; null and empty texts agree."""
    return F.xxhash64(F.coalesce(F.col(column), F.lit("")))
