"""Finds benchmark passages inside documents: a prefix-filtered containment join.

An item of a benchmark is cut into windows of consecutive words.  A document contains a window
only if it has all its words, so it is enough to join on one necessary word of each: its rarest in
the documents.  The word's place in the window and the document's length bound where the window
could lie; the words there are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlens.llm.hashing import byte_values, find_words, frequency_sketch, range_hashes, text_blocks, text_hash, window_ranges
from yieldlens.llm.storage import saved, small_batches

# Words are runs of digits, letters and all characters beyond ASCII.
_BYTES = np.arange(256)
WORD_BYTES = (_BYTES >= 0x80) | np.isin(_BYTES, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
LOWER = bytes(range(256)).lower()
VALUES = byte_values(6, lower=True)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, text_hash, n_words, spans, items.

    ``spans`` are the distinct word ranges [start, end) of all occurrences of item windows, and
    ``items`` the sorted distinct ids, as text, of the items they belong to.  An item of fewer
    than ``window`` words, but not none, is one window.  A-Z are lower-cased.  Null and blank texts
    have no words.  Items without an id mark words but are not named.  Repeated rows of either
    table change nothing but the number of rows returned.
    """
    rows = small_batches(docs).select(F.col(id_col).alias("doc_id"), text_hash(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    spread = docs.sparkSession.sparkContext.broadcast
    common = spread(frequency_sketch(rows.select("text"), lambda batch: (h for _, _, _, _, _, h in _word_blocks(batch))))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, data, starts, ends, text_words, hashes in _word_blocks(batch):
                counts = common.value[(hashes & np.uint64(len(common.value) - 1)).astype(np.int64)]
                first, last, of = window_ranges(text_words, window)
                for k in range(len(of) - 1):
                    for a, b in zip(first[of[k]:of[k + 1]], last[of[k]:of[k + 1]]):
                        rare = a + np.lexsort((hashes[a:b], counts[a:b]))[0]
                        out.append((row + k, hashes[rare].view(np.int64), rare - a, b - a, _text(data, starts[a:b], ends[a:b])))
            if out:
                item, word, place, size, words = zip(*out)
                yield pa.RecordBatch.from_pydict({"item": batch.column("item").take(pa.array(item)), "word": np.array(word),
                                                  "place": np.array(place, np.int32), "size": np.array(size, np.int32), "words": words})

    wanted = saved(benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
                   .mapInArrow(windows, "item string, word long, place int, size int, words string"))
    marked = spread(frequency_sketch(wanted.select("word"), lambda batch: iter([batch.column("word").to_numpy(zero_copy_only=False).view(np.uint64)])) > 0)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, found = np.zeros(len(batch), np.int64), [[] for _ in range(len(batch))]
            for row, data, starts, ends, text_words, hashes in _word_blocks(batch):
                n_words[row:row + len(text_words) - 1] = np.diff(text_words)
                hits = np.flatnonzero(marked.value[(hashes & np.uint64(len(marked.value) - 1)).astype(np.int64)])
                for at, k in zip(hits, np.searchsorted(text_words, hits, "right") - 1):
                    a, b = max(text_words[k], at - window + 1), min(text_words[k + 1], at + window)
                    found[row + k].append({"word": int(hashes[at].view(np.int64)), "at": int(at - text_words[k]), "before": int(at - a),
                                           "around": _text(data, starts[a:b], ends[a:b])})
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(n_words), pa.array(found, around)],
                                             ["doc_id", "text_hash", "n_words", "found"])

    around = pa.list_(pa.struct({"word": pa.int64(), "at": pa.int32(), "before": pa.int32(), "around": pa.string()}))
    kind = docs.schema[id_col].dataType.simpleString()
    scanned = saved(rows.mapInArrow(scan, f"doc_id {kind}, text_hash long, n_words long, "
                                          "found array<struct<word: long, at: int, before: int, around: string>>"))
    places = scanned.select("doc_id", "text_hash", F.inline("found"))
    hits = (places.join(wanted, "word").where("before >= place")
            .where("slice(split(around, ' '), before - place + 1, size) = split(words, ' ')")
            .groupBy(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"))
            .agg(F.collect_set(F.struct((F.col("at") - F.col("place")).alias("start"), (F.col("at") - F.col("place") + F.col("size")).alias("end"))).alias("spans"),
                 F.array_sort(F.collect_set("item")).alias("items")))
    documents = scanned.drop("found")
    none = F.array().cast("array<struct<start: int, end: int>>")
    return documents.join(hits, documents.doc_id.eqNullSafe(hits.hit_id) & (documents.text_hash == hits.hit_hash), "left").select(
        "doc_id", "text_hash", "n_words", F.coalesce("spans", none).alias("spans"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def words_hit(spans: str = "spans"):
    """How many words lie in at least one of the spans."""
    ends_so_far = F.aggregate(
        F.sort_array(spans), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, x: F.struct((done.n + F.greatest(F.lit(0), x.end - F.greatest(x.start, done.end))).alias("n"), F.greatest(done.end, x.end).alias("end")))
    return ends_so_far.n.cast("long")


def _word_blocks(batch: pa.RecordBatch) -> Iterator[tuple]:
    """(first row, bytes, word starts, word ends, first word of each text, word hashes)."""
    for row, data, offsets in text_blocks(batch.column("text")):
        starts, ends, text_words = find_words(data, offsets, WORD_BYTES)
        yield row, data, starts, ends, text_words, range_hashes(VALUES[data], starts, ends)


def _text(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> str:
    return b" ".join(data[a:b].tobytes() for a, b in zip(starts, ends)).translate(LOWER).decode()
