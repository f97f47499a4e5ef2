"""Removal of passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the bytes of a text.  A chunk ends before a word whose preceding bytes hash
lower than those of the words around it, so cuts follow the content: text inserted anywhere moves
the chunks of the lines around it only.  Equal chunks have equal digests; the document with the
smallest id keeps its copy and the others lose theirs, where enough of them follow one another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlens.llm.hashing import byte_values, range_hashes, text_blocks, text_hash
from yieldlens.llm.storage import small_batches

SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
GEAR = (byte_values(1) >> np.uint64(32)).astype(np.uint32)
CONTENT = byte_values(2)
NEIGHBOURS = 3
MOST_WORDS = 32
LONG_WORD = 64


def dedup_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 80) -> DataFrame:
    """``docs`` with repeated passages cut from its text column, plus removed_chars and removed_spans.

    A run of repeated chunks is cut if it is at least ``min_bytes`` long.  The document with the
    smallest id keeps each chunk, so nothing vanishes from the corpus; what repeats only inside
    one document stays.  Rows that share an id count as one document.  Documents without an id
    lose what any document with an id has.  Null and empty texts stay as they are.  ``removed_spans``
    are character ranges of the old text.  All columns of ``docs`` are kept; added ones replace
    columns of the same name.
    """
    keyed = small_batches(docs).select(F.struct(*docs.columns).alias("doc"), F.col(id_col).alias("id"), F.col(text_col).alias("text"), text_hash(text_col).alias("hash"))

    chunks = keyed.select("id", "hash", "text").mapInArrow(
        _chunk_rows, f"id {docs.schema[id_col].dataType.simpleString()}, hash long, chunk long, start int, end int")
    owners = chunks.groupBy("chunk").agg(F.min("id").alias("owner"), F.max("id").alias("last"), F.count_if(F.col("id").isNull()).alias("nameless"))
    owners = owners.where("owner != last or owner is not null and nameless > 0").select("chunk", "owner")
    repeated = (chunks.join(owners, "chunk").where("id is null or id != owner").groupBy("id", "hash")
                .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("repeated"))
                .toDF("other_id", "other_hash", "repeated"))

    @F.pandas_udf("text string, removed_chars long, removed_spans array<struct<start: int, end: int>>")
    def cut(text: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut(*x, min_bytes) for x in zip(text, repeated)], columns=["text", "removed_chars", "removed_spans"])

    joined = keyed.join(repeated, keyed.id.eqNullSafe(repeated.other_id) & (keyed.hash == repeated.other_hash), "left")
    changed = joined.where("repeated is not null").select("doc", cut("text", "repeated").alias("cut"))
    same = joined.where("repeated is null").select("doc", F.struct(
        "text", F.lit(0).cast("long").alias("removed_chars"),
        F.array().cast("array<struct<start: int, end: int>>").alias("removed_spans")).alias("cut"))
    added = {text_col: "cut.text", "removed_chars": "cut.removed_chars", "removed_spans": "cut.removed_spans"}
    kept = [F.col(added.pop(c)).alias(c) if c in added else F.col(f"doc.`{c}`").alias(c) for c in docs.columns]
    return changed.union(same).select(*kept, *(F.col(v).alias(k) for k, v in added.items()))


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Ends of the chunks of one text's bytes."""
    if not len(data):
        return np.empty(0, np.int64)
    gear = GEAR[data]
    for step in (1, 2, 4, 8):
        rolled = gear.copy()
        rolled[step:] += gear[:-step] << np.uint32(step)
        gear = rolled
    space = SPACES[data]
    places = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    edges = np.concatenate(([0], places, [len(data)]))
    if (np.diff(edges) > LONG_WORD).any():
        # Scripts without spaces, and long codes: any character may start a chunk there.
        open_ = np.repeat(np.diff(edges) > LONG_WORD, np.diff(edges)) & ((data & 0xC0) != 0x80)
        open_[0] = False
        places = np.union1d(places, np.flatnonzero(open_))
    if not len(places):
        return np.array([len(data)])
    before = np.pad(gear[places - 1].astype(np.int64), NEIGHBOURS, constant_values=1 << 32)
    here = before[NEIGHBOURS:-NEIGHBOURS]
    low = np.ones(len(places), bool)
    for k in range(1, NEIGHBOURS + 1):
        low &= (here < before[NEIGHBOURS - k:-NEIGHBOURS - k]) & (here <= before[NEIGHBOURS + k:len(before) - NEIGHBOURS + k])
    at = np.flatnonzero(low)
    gaps = np.diff(np.concatenate(([0], at, [len(places)])))
    if (gaps > MOST_WORDS).any():
        # One word again and again has no lowest place: cut it evenly.
        first = np.concatenate(([0], at))
        at = np.union1d(at, np.concatenate([np.arange(f + MOST_WORDS, f + g, MOST_WORDS) for f, g in zip(first, gaps) if g > MOST_WORDS]))
    return np.append(places[at], len(data))


def _chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column("text")):
            ends = [chunk_ends(data[a:b]) for a, b in zip(offsets, offsets[1:])]
            counts = np.array([len(e) for e in ends])
            if not counts.any():
                continue
            base = np.repeat(offsets[:-1], counts)
            stop = np.concatenate(ends).astype(np.int64)
            start = np.concatenate(([0], stop[:-1]))
            start[np.concatenate(([0], np.cumsum(counts)))[:-1][counts > 0]] = 0
            rows = pa.array(np.repeat(np.arange(row, row + len(counts)), counts))
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").take(rows), "hash": batch.column("hash").take(rows),
                "chunk": range_hashes(CONTENT[data], base + start, base + stop).view(np.int64),
                "start": start.astype(np.int32), "end": stop.astype(np.int32)})


def _cut(text: str, repeated: list, min_bytes: int) -> tuple[str, int, list]:
    """``text`` without the long enough runs of its repeated chunks, and what was removed."""
    runs: list[list[int]] = []
    for chunk in repeated:
        if runs and runs[-1][1] == chunk["start"]:
            runs[-1][1] = chunk["end"]
        else:
            runs.append([chunk["start"], chunk["end"]])
    runs = [r for r in runs if r[1] - r[0] >= min_bytes]
    data, kept, spans, last, chars = text.encode(), [], [], 0, 0
    for start, end in runs:
        kept.append(data[last:start])
        chars += len(kept[-1].decode())
        gone = len(data[start:end].decode())
        spans.append((chars, chars + gone))
        chars += gone
        last = end
    return b"".join([*kept, data[last:]]).decode(), sum(b - a for a, b in spans), spans
