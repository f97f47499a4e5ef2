"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlens.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b: long); component: smallest node reachable.

    Each round hangs all neighbours of a node below its smallest one, first the larger ones, then
    the smaller, until nothing moves.  The number of rounds grows with the logarithm of the
    longest path.  Minima are combined before the shuffle, so a node with very many links does
    not gather them in one task.
    """
    edges = saved(_downward(links.select("a", "b")))
    state = _fingerprint(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        low = low.select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
        large = _downward(both.join(low, both.a == low.node).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        least = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        small = large.join(least, large.a == least.node).select("b", "low").union(least.select("node", "low"))
        edges = saved(_downward(small.toDF("a", "b")))
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _downward(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller end, without loops."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
