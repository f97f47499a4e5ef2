"""Mixes sources to target weights by Pareto order sampling, in DataFrame operations only.

Each source gets a target in words.  A document's expected copies are its source's target over its
size, times the document's own weight if there is one.  Whole copies are certain.  For the
fractions, documents are ordered by the odds of a random number over the odds of their inclusion,
and taken in that order until the source's target is met: a sample of fixed size with unequal
probabilities.  The place to stop is found by counting words in ever finer ranges of the order, so
no source is sorted as a whole, however large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldlens.llm.hashing import text_hash
from yieldlens.llm.storage import saved, small_side

STEPS = 1024
LEVELS = 3
WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, share: float = 1.5, weights: Sequence[float] = (5, 2, 1), most: float = 2.0) -> DataFrame:
    """source, source_size, target for rows (source, size).

    Sources in code point order, null last, weigh ``weights``, repeating, and share ``share`` times
    all sizes.  No target exceeds ``most`` times its source's size; what is over goes to the
    others by weight.  One row per source is all that is ever brought together.
    """
    everything = Window.partitionBy()
    order = everything.orderBy(F.col("source").asc_nulls_last())
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(order) - 1) % len(weights) + 1)
    totals = totals.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # A source is full if an equal level of words per weight would exceed its cap.  Going from the
    # source that fills first, the level is what the others leave, over the weights still open.
    by_level = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_level.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    totals = totals.withColumn("level", level)
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    return totals.withColumn("level", level).select(
        "source", "source_size", F.coalesce(F.least("cap", F.col("level") * F.col("weight")), "cap").alias("target"))


def mix_sources(docs: DataFrame, share: float = 1.5, weights: Sequence[float] = (5, 2, 1), most: int = 2, seed: int = 7,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weight_col: str | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_hash, size, source_size, target, copies.

    ``size`` is the number of words; null, empty and blank texts have none and get no copies.
    ``copies`` is 0 to ``most``.  Within its source a document is taken with odds in proportion to
    ``weight_col`` (null or negative: 0), or without it to the square root of its size, which favours
    long texts a little.  The random numbers come
    from id, text and ``seed``, so reruns agree and repeated rows rank alike.
    """
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORDS)), F.lit(0)).cast("long")
    own = F.sqrt(size) if weight_col is None else F.greatest(F.coalesce(F.col(weight_col).cast("double"), F.lit(0.0)), F.lit(0.0))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), text_hash(text_col)), F.lit(1 << 52))
    sized = saved(docs.select(
        F.col(id_col).alias("doc_id"), text_hash(text_col).alias("text_hash"), F.col(source_col).cast("string").alias("source"),
        size.alias("size"), own.alias("own"),
        ((draw + 0.5) / float(1 << 52)).alias("u")))
    targets = source_targets(sized, share, weights, float(most))
    targets = _beside(targets, _copies_per_odds(sized, targets, float(most)), "source")

    expected = F.least(F.lit(float(most)), F.coalesce(F.col("own") * F.col("scale"), F.lit(float(most))))
    ranked = (_beside(sized, small_side(saved(targets)), "source")
              .withColumn("expected", F.when((F.col("size") > 0) & (F.col("own") > 0), expected).otherwise(0.0))
              .withColumn("whole", F.floor("expected")).withColumn("part", F.col("expected") - F.col("whole")))
    odds = F.col("u") / (1 - F.col("u")) * (1 - F.col("part")) / F.col("part")
    place = F.least(F.floor(odds / (1 + odds) * F.lit(float(STEPS ** LEVELS))), F.lit(STEPS ** LEVELS - 1))
    ranked = saved(ranked.withColumn("place", F.when(F.col("part") > 0, place)))

    # stop: the first range of the order that would exceed the target; left: words still to take from it on.
    stops = ranked.groupBy("source").agg((F.first("target") - F.sum(F.col("size") * F.col("whole"))).alias("left")).withColumn("stop", F.lit(0).cast("long"))
    for level in range(LEVELS):
        finer = STEPS ** (LEVELS - 1 - level)
        inside = _beside(ranked.where("place is not null").select("source", "size", F.floor(F.col("place") / finer).alias("range")), small_side(saved(stops)), "source")
        if level:
            inside = inside.where(F.floor(F.col("range") / STEPS) == F.col("stop"))
        counted = inside.groupBy("source", "range").agg(F.sum("size").alias("words"), F.first("left").alias("left"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
        counted = counted.withColumn("upto", upto).withColumn("over", F.col("upto") > F.col("left"))
        stops = counted.groupBy("source").agg(
            F.coalesce(F.min(F.when(F.col("over"), F.struct("range", (F.col("left") - F.col("upto") + F.col("words")).alias("left")))),
                       F.struct(F.max(F.col("range") + 1).alias("range"), F.lit(0.0).alias("left"))).alias("at"))
        stops = stops.select("source", F.col("at.left").alias("left"), F.col("at.range").alias("stop"))
    chosen = _beside(ranked, small_side(saved(stops)), "source")
    # What shares the last range is taken while it fits.
    last = chosen.where("place = stop")
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("u", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = last.withColumn("extra", (upto <= F.col("left")).cast("long"))
    others = chosen.where("place is null or stop is null or place != stop").withColumn("extra", F.coalesce((F.col("place") < F.col("stop")).cast("long"), F.lit(0)))
    taken = saved(last.union(others).drop("left", "stop"))

    # One more document, the one that best fits what is left, tops up each source.
    missing = taken.groupBy("source").agg((F.first("target") - F.sum(F.col("size") * (F.col("whole") + F.col("extra")))).alias("left"))
    once = taken.where("place is not null and extra = 0").groupBy("source", "doc_id", "text_hash").agg(F.min("size").alias("size"), F.count("*").alias("rows")).where("rows = 1")
    best = (_beside(once, small_side(saved(missing)), "source").where("size < 2 * left").groupBy("source")
            .agg(F.min(F.struct(F.abs(F.col("left") - F.col("size")), "doc_id", "text_hash")).alias("best")))
    taken = _beside(taken, small_side(saved(best)), "source")
    tops_up = F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("text_hash") == F.col("best.text_hash")) & (F.col("extra") == 0)
    copies = F.col("whole") + F.col("extra") + F.coalesce(tops_up.cast("long"), F.lit(0))
    return taken.select("doc_id", "text_hash", "size", "source_size", "target", copies.alias("copies"))


def _copies_per_odds(sized: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """scale per source: with ``own * scale`` copies of each document, ``most`` at most, a source reaches its target.

    Documents of nearly the same odds form a class, so only a bounded number of classes per source is put
    in order.  Those with the highest odds are filled up first; null means that all are.
    """
    classes = sized.where("size > 0 and own > 0").groupBy("source", F.floor(F.log2("own") * 32).alias("class")).agg(
        F.sum("size").alias("words"), F.sum(F.col("size") * F.col("own")).alias("weighed"), F.max("own").alias("top"))
    order = Window.partitionBy("source").orderBy(F.col("class").desc())
    full = F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weighed").over(order.rowsBetween(0, Window.unboundedFollowing))
    scaled = _beside(classes, targets, "source").withColumn("scale", (F.col("target") - most * full) / rest)
    return scaled.groupBy("source").agg(F.max(F.when(F.col("scale") * F.col("top") <= most, F.col("scale"))).alias("scale"))


def _beside(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left`` with the columns of ``right`` for its ``key``; null matches null."""
    right = right.withColumnRenamed(key, "_key")
    return left.join(right, left[key].eqNullSafe(right["_key"]), "left").drop("_key")
