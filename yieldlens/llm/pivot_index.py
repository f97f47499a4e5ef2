"""Near-duplicate vectors through a pivot-permutation index.

A vector is described by the order of its nearest pivots, a thinned sample of the vectors
themselves.  Near vectors see nearly the same pivots first.  The inverted lists are kept for pairs
of pivots, so a list holds the vectors that share at least two of their first pivots.  Members of
a list are compared block by block, and a pair counts in the first list that both are in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlens.llm.components import components
from yieldlens.llm.storage import saved

MAX_PIVOTS = 4096
BLOCK = 512


def near_vectors(vectors: DataFrame, similarity: float = 0.98, nearest: int = 6, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per row of ``vectors``: vec_id, n_links, component_id, kept.

    Vectors with the same label and length link if their cosine, in double precision, is at least
    ``similarity``.  Null labels, and vectors that are null, empty, zero or hold null or
    non-finite components, link with nothing.  Found links are always right; a few can be missed
    where two vectors share fewer than two of their ``nearest`` pivots.  The number of pivots is
    the square root of the number of vectors, 64 to ``MAX_PIVOTS``, drawn by a hash of the ids.
    ``component_id`` is the smallest id reachable over links.  Rows that share an id stand for one
    vector, the smallest of theirs.  Rows without an id link with nothing.
    """
    valid = F.col("vector").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
    usable = rows.where(valid & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    usable = saved(usable.groupBy("vec_id").agg(F.min(F.struct("vector", "label")).alias("one")).select("vec_id", "one.*"))
    wanted = int(min(MAX_PIVOTS, max(64, usable.count() ** 0.5)))
    sample = usable.select("vector", F.xxhash64("vec_id").alias("draw")).orderBy("draw").limit(2 * wanted).collect()
    pivots = vectors.sparkSession.sparkContext.broadcast(thinned([np.array(r.vector) for r in sample], wanted))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 1000):
                part = batch.slice(k, 1000)
                keys = pivot_pairs(part.column("vector").to_pylist(), pivots.value, nearest)
                yield part.append_column("lists", pa.array(keys, pa.list_(pa.int64())))

    kind = vectors.schema[label_col].dataType.simpleString()
    described = usable.mapInArrow(describe, f"vec_id long, vector array<double>, label {kind}, lists array<long>")
    listed = described.withColumn("code", F.explode("lists")).withColumn("list", F.xxhash64("label", F.size("vector"), "code"))
    sizes = listed.groupBy("list").count().where("count > 1")
    # A long list is cut into blocks, and each two blocks meet in a task of their own.
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.hash("vec_id"), F.col("blocks"))
    met = (listed.join(sizes, "list").withColumn("blocks", blocks).withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .withColumn("meeting", F.xxhash64("list", F.least("own", "other"), F.greatest("own", "other")))
           .select("meeting", "own", F.col("own").eqNullSafe(F.col("other")).alias("alone"), "vec_id", "vector", "code", "lists"))
    partitions = max(1, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    met = met.repartition(partitions, "meeting").sortWithinPartitions("meeting")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _runs(batches, "meeting"):
            if len(group) > 1:
                yield compare_meeting(group, similarity)

    found = saved(met.mapInArrow(compare, "vec_id long, links long, smallest long"))
    known = components(found.select(F.col("vec_id").alias("a"), F.col("smallest").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return (rows.select("vec_id").join(links, "vec_id", "left").join(known.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")))


def thinned(vectors: list[np.ndarray], wanted: int, apart: float = 0.8) -> dict[int, np.ndarray]:
    """By length, unit vectors no two of which have a cosine over ``apart``, up to ``wanted``."""
    chosen: dict[int, list[np.ndarray]] = {}
    for v in vectors:
        unit, others = _units(v[None])[0], chosen.setdefault(len(v), [])
        if len(others) < wanted and not (others and (np.array(others) @ unit).max() > apart):
            others.append(unit)
    return {n: np.array(v) for n, v in chosen.items()}


def pivot_pairs(vectors: list[list[float]], pivots: dict[int, np.ndarray], nearest: int) -> list[list[int]]:
    """For each vector, the sorted codes of all pairs of its nearest pivots."""
    out: list[list[int]] = [[0]] * len(vectors)
    for n in {len(v) for v in vectors}:
        at = [k for k, v in enumerate(vectors) if len(v) == n]
        if len(points := pivots.get(n, ())) > 2:
            order = np.sort(np.argsort(-(_units(np.array([vectors[k] for k in at])) @ points.T), axis=1, kind="stable")[:, :nearest], axis=1)
            one, two = np.triu_indices(order.shape[1], 1)
            for k, pairs in zip(at, np.sort(order[:, one] * MAX_PIVOTS + order[:, two], axis=1).tolist()):
                out[k] = pairs
    return out


def compare_meeting(group: pa.Table, similarity: float) -> pa.RecordBatch:
    """For each vector with links here: how many are counted here, and the smallest id linked to it in any number of steps."""
    units = _units(np.array(group["vector"].to_pylist()))
    linked = units @ units.T >= similarity
    np.fill_diagonal(linked, False)
    near = np.flatnonzero(linked.any(1))
    linked = linked[np.ix_(near, near)]
    group = group.take(pa.array(near))
    ids = group["vec_id"].to_numpy()
    smallest = ids.copy()
    while len(ids):
        lower = np.minimum(np.where(linked, smallest, np.iinfo(np.int64).max).min(1), smallest)
        if (lower == smallest).all():
            break
        smallest = lower

    # A pair counts in the first list that both are in, and there in one meeting only.
    counted = linked
    if len(ids):
        lists = np.array(group["lists"].to_pylist())
        earlier = np.unique(lists[lists < group["code"][0].as_py()])
        if len(earlier):
            holds = np.zeros((len(ids), len(earlier) + 1), np.float32)
            holds[np.arange(len(ids))[:, None], np.where(lists <= earlier[-1], np.searchsorted(earlier, lists), len(earlier))] = 1
            holds = holds[:, :-1]
            counted = counted & (holds @ holds.T == 0)
        if not group["alone"][0].as_py():
            own = group["own"].to_numpy()
            counted = counted & (own[:, None] != own)
    return pa.RecordBatch.from_pydict({"vec_id": ids, "links": counted.sum(1), "smallest": smallest})


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of the rows that share a key, from batches sorted by it."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(edges, edges[1:]):
            if waiting and a < b and waiting[-1].column(key)[0].as_py() != keys[a]:
                yield pa.Table.from_batches(waiting)
                waiting = []
            if a < b:
                waiting.append(batch.slice(a, b - a))
    if waiting:
        yield pa.Table.from_batches(waiting)
