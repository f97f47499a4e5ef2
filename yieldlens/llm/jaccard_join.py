"""Near-duplicate documents by an exact Jaccard join over word shingles.

A set's shingles are ordered by how common they are, rarest first; two sets can only reach the
similarity if they share a shingle of their prefixes.  Documents with the same prefix and size
form one group, and each group's prefix is listed once.  Shingles that join no groups of fitting
sizes are filtered out; the rest are expanded to the groups' members, the distinct sets.  Size and
position bounds and a sketch of each set drop most pairs of members, the others are verified on the
whole texts.

Large families of near copies are not turned into all their pairs.  First passes compare each
set with a few others that share a prefix shingle with it; afterwards only pairs that lie in
different components are still of interest, and all of those are judged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldlens.llm.components import components
from yieldlens.llm.hashing import (byte_values, find_words, frequency_sketch, mix, range_hashes, text_blocks,
                                   text_hash, window_ranges)
from yieldlens.llm.storage import saved, small_batches, small_side

# Words are separated by white space only: space, tab, line feed, vertical tab, form feed, return.
WORD_BYTES = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

# Each token first compares its groups with one of them; there are so many ways to choose it, and rounds.
LEADERS = 8
STAR_ROUNDS = 2

# Fewest bits of a set's sketch, and the parts of a large component that get its name apart from each other.
SKETCH = 512
PARTS = 16

# A task that lists prefixes remembers so many groups, to skip their other members.
MOST_REMEMBERED = 500_000
# A shingle is frequent if its bucket of the frequency table holds so many times the usual count.
FREQUENT = 16


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                       similarity: tuple[int, int] = (3, 4)) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, component_key, text_hash.

    Texts are compared by their sets of ``words``-word shingles, with A-Z lower-cased; a text of
    fewer words is one shingle.  Two link if their Jaccard similarity is at least the fraction
    ``similarity``.  ``component_id`` is the smallest id reachable over links.  Null, empty and
    blank texts have no shingles and link with nothing.  Repeated rows each get a row.  Rows
    without an id join groups but never name them; a group of such rows alone has a null id.
    ``component_key`` tells all groups apart, also those without an id or with the same one; it is
    null for rows without shingles.
    ``text_hash`` (see ``hashing.text_hash``) tells rows apart that share an id.
    """
    num, den = similarity
    rows = small_batches(docs).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), text_hash(text_col).alias("text_hash"))
    common = frequency_sketch(rows.select("text"), lambda batch: (s for _, s in shingle_sets(batch.column("text"), words)))
    common = docs.sparkSession.sparkContext.broadcast(common)

    def prefix(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """The rarest shingles of which similar sets share one, how common each is, and the key of the set's group."""
        counts, n = common.value, len(shingles)
        frequency = counts[(shingles & np.uint64(len(counts) - 1)).astype(np.int64)]
        rare = np.lexsort((shingles, frequency))[:n - -(-num * n // den) + 1]
        return shingles[rare], frequency[rare], set_key(np.append(shingles[rare], np.uint64(n)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, groups, sizes = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int32)
            sketches = [np.empty(0, np.int64)] * len(batch)
            for row, shingles in shingle_sets(batch.column("text"), words):
                keys[row], groups[row], sizes[row], sketches[row] = set_key(shingles), prefix(shingles)[2], len(shingles), sketch(shingles)
            offsets = pa.array(np.cumsum([0, *map(len, sketches)]).astype(np.int32))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"),
                                              "n_shingles": sizes, "set_key": pa.array(keys, mask=sizes == 0), "group_key": groups,
                                              "sketch": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.empty(0, np.int64), *sketches])))})

    members = saved(rows.mapInArrow(describe, "doc_id long, text_hash long, n_shingles int, set_key long, group_key long, sketch array<long>"))
    sets = saved(members.where("set_key is not null").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("one"), F.min("doc_id").alias("doc_id"),
        F.min(F.struct("group_key", "n_shingles", "sketch")).alias("of")).select("set_key", "one", "doc_id", "of.*"))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = set()
        frequent = FREQUENT * (1 + common.value.mean())
        for batch in batches:
            out, waiting = [], 0
            for _, shingles in shingle_sets(batch.column("text"), words):
                rare, frequency, group = prefix(shingles)
                if group in listed:
                    continue
                if len(listed) == MOST_REMEMBERED:
                    listed.clear()
                listed.add(group)
                key = set_key(shingles)
                out.append((rare.view(np.int64), np.where(frequency > frequent, key, 0), key, len(shingles), len(rare)))
                waiting += len(rare)
                if waiting > 200_000:
                    yield _prefix_rows(out)
                    out, waiting = [], 0
            if out:
                yield _prefix_rows(out)

    def possible(a_n: Column, a_pos: Column, b_n: Column, b_pos: Column) -> Column:
        """Whether sets of these sizes can be similar enough, their first common shingle being at these positions."""
        most = F.least(a_n - a_pos, b_n - b_pos)
        return ((a_n * den >= b_n * num) & (b_n * den >= a_n * num) & (most * (num + den) >= (a_n + b_n) * num))

    tokens = rows.select("text").mapInArrow(prefixes, "token long, part long, set_key long, n int, pos int")
    # A token stays with a set only if it has another of fitting size: a larger one, or a smaller one whose position allows a larger partner.
    # Frequent ones all stay, each set in a part of its own, so that their sets need not meet in one task.
    by_size = Window.partitionBy("token", "part").orderBy("n", "set_key")
    n, pos, start = F.col("n"), F.col("pos"), F.lit(0)
    smaller = F.last(F.when(possible(n, pos, n, start), n), ignorenulls=True).over(by_size.rowsBetween(Window.unboundedPreceding, -1))
    shared = saved(
        tokens.withColumn("previous", F.lag("set_key").over(by_size)).where("previous is null or previous != set_key")
        .withColumn("smaller", smaller).withColumn("larger", F.lead("n").over(by_size))
        .where((F.col("part") != 0) | (F.col("smaller") * den >= n * num) | possible(n, pos, F.col("larger"), start))
        .select("token", "set_key", "n", "pos"))
    # Most groups have one member, which stands for itself.  The others are expanded, and their members also meet at the group's own key.
    several = sets.groupBy("group_key").count().where("count > 1").select("group_key")
    several = saved(sets.join(several, "group_key").select("group_key", "set_key", "n_shingles"))
    listed = shared.join(several.drop("n_shingles"), "set_key", "left")
    expanded = listed.where("group_key is not null").select("token", "group_key", "n", "pos").distinct().join(several.drop("n_shingles"), "group_key")
    shared = (listed.where("group_key is null").select("token", "set_key", "n", "pos").union(expanded.select("token", "set_key", "n", "pos"))
              .union(several.select(F.col("group_key").alias("token"), "set_key", F.col("n_shingles").alias("n"), F.lit(0).alias("pos"))))

    def alike(a_n: Column, a_sketch: Column, b_n: Column, b_sketch: Column) -> Column:
        """Whether the sketches allow the similarity: sets differ in at least as many members as their sketches in bits."""
        for _ in range((-(-den // num) - 1).bit_length()):
            a_sketch, b_sketch = _halved(a_sketch, b_sketch), _halved(b_sketch, a_sketch)
        apart = F.aggregate(F.zip_with(a_sketch, b_sketch, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
        return apart * (num + den) <= (a_n + b_n) * (den - num)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = np.zeros(len(batch), bool)
            for (row, x), (_, y) in zip(shingle_sets(batch.column("left"), words), shingle_sets(batch.column("right"), words)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                similar[row] = both * (num + den) >= (len(x) + len(y)) * num
            yield batch.select(["a", "b"]).filter(pa.array(similar))

    def verified(pairs: DataFrame) -> DataFrame:
        """Those of the ``pairs`` (a, b) whose whole sets are similar enough."""
        x, y = (sets.select(F.col("set_key").alias(k), F.struct(F.lit(k).alias("side"), "one").alias(f"{k}_side")) for k in "ab")
        sides = pairs.distinct().join(x, "a").join(y, "b").select("a", "b", F.explode(F.array("a_side", "b_side")).alias("of"))
        wanted = small_side(saved(sides.select("a", "b", "of.side", "of.one.*")))
        texts = rows.join(wanted, rows.doc_id.eqNullSafe(wanted.doc_id) & (rows.text_hash == wanted.text_hash))
        # Repeated rows have the same text.
        beside = texts.groupBy("a", "b").agg(*(F.max(F.when(F.col("side") == k, F.col("text"))).alias(c) for k, c in (("a", "left"), ("b", "right"))))
        return saved(beside.mapInArrow(judge, "a long, b long"))

    def apart(placed: DataFrame, links: DataFrame) -> DataFrame:
        """``placed`` with each group's component by now, without tokens that lie inside one component."""
        found = small_side(components(links).toDF("set_key", "found"))
        placed = placed.join(found, "set_key", "left").withColumn("component", F.coalesce("found", "set_key")).drop("found")
        spread = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
        return saved(placed.join(spread.select("token"), "token"))

    placed, links = shared.withColumn("component", F.col("set_key")), None
    for turn in range(STAR_ROUNDS):
        order = F.xxhash64(F.lit(turn), "set_key", F.pmod("token", F.lit(LEADERS)))
        first = placed.groupBy("token").agg(F.min(F.struct(order.alias("order"), "set_key", "n", "pos", "component")).alias("first"))
        stars = (placed.join(first, "token").where("component != first.component")
                 .where(possible(F.col("first.n"), F.col("first.pos"), F.col("n"), F.col("pos")))
                 .select(F.least("set_key", "first.set_key").alias("a"), F.greatest("set_key", "first.set_key").alias("b")).distinct())
        x, y = (sets.select(F.col("set_key").alias(k), F.struct("n_shingles", "sketch").alias(f"{k}_set")) for k in "ab")
        stars = stars.join(x, "a").join(y, "b").where(alike(*(F.col(f"{k}_set.{c}") for k in "ab" for c in ("n_shingles", "sketch"))))
        stars = verified(stars.select("a", "b"))
        links = stars if links is None else links.union(stars)
        placed = apart(placed, links)
    placed = saved(placed.join(sets.select("set_key", "sketch"), "set_key"))
    x, y = placed.alias("x"), placed.alias("y")
    rest = verified(
        x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.set_key") < F.col("y.set_key"))
               & (F.col("x.component") != F.col("y.component"))
               & possible(F.col("x.n"), F.col("x.pos"), F.col("y.n"), F.col("y.pos"))
               & alike(F.col("x.n"), F.col("x.sketch"), F.col("y.n"), F.col("y.sketch")))
        .select(F.col("x.set_key").alias("a"), F.col("y.set_key").alias("b")))
    linked = components(links.union(rest)).withColumnRenamed("node", "set_key")

    # A large component gets its name in several parts, so that its members need not meet in one task.
    linked = saved(linked.join(sets.select("set_key", "doc_id"), "set_key").withColumn("part", F.pmod("set_key", F.lit(PARTS)).cast("int")))
    names = linked.groupBy("component").agg(F.min("doc_id").alias("component_id")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    linked = linked.select("set_key", "component", "part").join(names, ["component", "part"]).select("set_key", "component", "component_id")
    names = sets.select("set_key", "doc_id").join(linked, "set_key", "left").select(
        "set_key", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("component", "set_key").alias("component_key"))
    return members.select("doc_id", "text_hash", "n_shingles", "set_key").join(names, "set_key", "left").select(
        "doc_id", F.col("n_shingles").cast("long").alias("n_shingles"),
        F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "component_key", "text_hash")


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of each text that has words."""
    values = byte_values(5, lower=True)
    for row, data, offsets in text_blocks(column):
        starts, ends, text_words = find_words(data, offsets, WORD_BYTES)
        hashes = range_hashes(values[data], starts, ends)
        starts, ends, first = window_ranges(text_words, words)
        hashes = range_hashes(hashes, starts, ends)
        for k in np.flatnonzero(np.diff(first)):
            found = np.sort(hashes[first[k]:first[k + 1]])
            yield row + int(k), found[np.concatenate(([True], found[1:] != found[:-1]))]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Bits as 64-bit numbers: whether an odd number of shingles falls on each.

    There are more bits than shingles, a power of two and at least ``SKETCH``; with fewer, the
    sketches of large sets would hardly differ more than similar sets may.
    """
    bits = max(SKETCH, 1 << len(shingles).bit_length())
    counts = np.bincount((shingles >> np.uint64(32) & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits(counts & 1).view(np.int64)


def _halved(sketch: Column, other: Column) -> Column:
    """``sketch`` as it would be with half its bits if it has more than the ``other``."""
    half = (F.size(sketch) / 2).cast("int")
    halves = F.zip_with(F.slice(sketch, 1, half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(sketch) > F.size(other), halves).otherwise(sketch)


def set_key(shingles: np.ndarray) -> int:
    """A fingerprint of a whole set."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _prefix_rows(found: list[tuple]) -> pa.RecordBatch:
    tokens, parts, keys, sizes, lengths = zip(*found)
    return pa.RecordBatch.from_pydict({
        "token": np.concatenate(tokens), "part": np.concatenate(parts), "set_key": np.repeat(np.array(keys, np.int64), lengths),
        "n": np.repeat(np.array(sizes, np.int32), lengths), "pos": np.concatenate([np.arange(n, dtype=np.int32) for n in lengths])})
