"""A Merkle manifest of a dataset: one digest for everything, and for each row the proof that it belongs.

Each group of rows has a binary tree over its row digests, and one more tree joins the groups' roots.
Positions in a group are cut into aligned blocks.  A block keeps each level of its part of the tree as
one string of digests: SQL takes fixed-width substrings of a level and hashes each pair into the
next one, and the digest beside a node is the substring before or after it.  The blocks' own roots
are then treated like rows, until one block holds a whole tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldlens.llm.storage import saved

# Characters of a digest, and levels that a block climbs: it holds 2**LEVELS nodes.
WIDTH, LEVELS = 64, 10
BLOCK = 1 << LEVELS

_PATH = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column) -> Column:
    """Hex SHA-256 of values as text, each led by its number of UTF-8 bytes and a colon; a null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def merkle_manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), id_col: str = "doc_id",
                    group_col: str = "lang", keep: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, the columns ``keep``, leaf, subroot, root and path.

    ``leaf`` is the digest of the row's ``columns``.  Rows of a group stand in the order of their ids;
    those without an id come first, rows that share one stand in the order of their digests.  Two
    neighbouring nodes become the digest of both, a last one without a partner becomes its own digest,
    until one node, ``subroot``, remains; a single row is its own subroot.  Subroots, in the order
    of their groups with null first, join in the same way into ``root``.  ``path`` lists for each step
    from the leaf to the root the digest before and after the node, or empty texts.  No rows give no rows.
    """
    leaves = docs.select(F.struct(F.col(id_col).alias("id"), *(F.col(c).alias(f"kept{k}") for k, c in enumerate(keep))).alias("row"),
                         F.col(group_col).alias("tree"), row_digest(*(F.col(c) for c in columns)).alias("digest"))
    leaves = saved(leaves.withColumn("turn", F.monotonically_increasing_id()))
    blocks = _blocks(_numbered(leaves, "row.id", "digest", "turn"))
    subroots = _roots(blocks)
    groups = subroots.select("tree", "subroot", "path").where("place = 0").select(
        F.lit(0).alias("tree"), F.struct(F.col("tree").alias("group")).alias("row"), F.col("subroot").alias("digest"))
    top = _blocks(_numbered(saved(groups), "row.group"))
    top = _members(top, _roots(top)).select(F.col("row.group").alias("_tree"), F.col("path").alias("_above"), F.col("subroot").alias("root"))
    rooted = subroots.join(saved(top), F.col("tree").eqNullSafe(F.col("_tree"))).select("tree", "place", "subroot", F.concat("path", "_above").alias("path"), "root")
    found = _members(blocks, saved(rooted), "root")
    return found.select(F.col("row.id").alias(id_col), *(F.col(f"row.kept{k}").alias(c) for k, c in enumerate(keep)), F.col("digest").alias("leaf"), "subroot", "root", "path")


def siblings(path: Column) -> Column:
    """All digests of a path in one text, from the leaf upwards."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to; it differs from the manifest's if either was changed."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their place in their tree from 0, and the tree's size.

    All trees are sorted together, so a tree of any size is spread over many tasks.  Only the
    count of each task's rows by tree is summed up in order.
    """
    slot = saved(nodes.orderBy("tree", *order).withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    pieces = slot.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    pieces = saved(pieces.select(F.col("tree").alias("_tree"), "part", "first", F.sum("n").over(whole).alias("size"),
                                 (F.sum("n").over(whole.orderBy("part")) - F.col("n")).alias("before")))
    joined = slot.join(pieces, F.col("tree").eqNullSafe(F.col("_tree")) & (part == F.col("part")))
    return joined.select("tree", "row", "digest", (F.col("at") - F.col("first") + F.col("before")).alias("place"), "size")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Aligned blocks of nodes with the levels of their subtrees: tree, size, place, members, levels.

    In a tree of several blocks each climbs ``LEVELS`` levels; a block alone climbs to its root.
    """
    place = F.floor(F.col("place") / BLOCK).cast("long")
    grouped = nodes.groupBy("tree", "size", place.alias("block")).agg(F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("members"))
    height = F.when(F.col("size") > BLOCK, LEVELS).otherwise(F.ceil(F.log2("size"))).cast("int")

    def parents(level: Column) -> Column:
        pairs = F.sequence(F.lit(0), F.ceil(F.octet_length(level) / (2 * WIDTH)).cast("int") - 1)
        return F.array_join(F.transform(pairs, lambda k: F.sha2(F.substring(level, k * 2 * WIDTH + 1, F.lit(2 * WIDTH)), 256)), "").cast("binary")

    # Substrings of binary values are found without counting characters.
    lowest = F.array(F.array_join("members.digest", "").cast("binary"))
    steps = F.slice(F.array(*(F.lit(k) for k in range(LEVELS))), F.lit(1), height)
    levels = F.aggregate(steps, lowest, lambda levels, _: F.concat(levels, F.array(parents(F.element_at(levels, -1)))))
    return saved(grouped.select("tree", "size", F.col("block").alias("place"), "members", levels.alias("levels")))


def _roots(blocks: DataFrame) -> DataFrame:
    """For each block its tree's root, and the path there from the root of the block: tree, place, subroot, path."""
    top = F.element_at("levels", -1).cast("string")
    alone = blocks.where(F.col("size") <= BLOCK).select("tree", "place", top.alias("subroot"), F.array().cast(_PATH).alias("path"))
    several = blocks.where(F.col("size") > BLOCK)
    if several.isEmpty():
        return saved(alone)
    upper = _blocks(several.select("tree", F.struct("place").alias("row"), top.alias("digest"), "place", F.ceil(F.col("size") / BLOCK).alias("size")))
    return saved(alone.union(_members(upper, _roots(upper)).select("tree", "place", "subroot", "path")))


def _members(blocks: DataFrame, roots: DataFrame, *more: str) -> DataFrame:
    """The nodes of the blocks with their whole paths: tree, place, row, digest, subroot, path."""
    above = roots.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), "subroot", F.col("path").alias("_above"), *more)
    joined = blocks.join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("place") == F.col("_place")))

    def beside(level: Column, k: Column) -> Column:
        """The flanks of node ``k`` in its pair."""
        first = F.shiftright(k, 1) * 2
        before = F.substring(level, first * WIDTH + 1, (k - first) * WIDTH)
        after = F.substring(level, (k + 1) * WIDTH + 1, (first + 1 - k) * WIDTH)
        return F.struct(before.cast("string").alias("before"), after.cast("string").alias("after"))

    def own(at: Column) -> Column:
        """The steps of member ``at`` inside its block."""
        climbed = F.slice("levels", F.lit(1), F.size("levels") - 1)
        return F.transform(climbed, lambda level, up: beside(level, F.call_function("shiftright", at, up)))

    nodes = F.transform("members", lambda node, at: F.struct(node["place"].alias("place"), node["digest"].alias("digest"), node["row"].alias("row"),
                                                             F.concat(own(at), F.col("_above")).alias("path")))
    return joined.select("tree", "subroot", *more, F.explode(nodes).alias("node")).select("tree", "subroot", *more, "node.*")
