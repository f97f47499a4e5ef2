"""Reproducible one-dimensional k-means, fitted for many features at once.

Each feature is clustered on its own.  The work is split so that only
centres and per-cluster sums ever reach the driver:

1. Values are reduced to one row per distinct (feature, value) with a count
   and additive sums of the raw measure (``compress``), and that table is
   checkpointed because every round reads it.
2. Starting centres are exact order statistics of the distinct values
   (``kth_smallest``), found by counting ever smaller ranges of values, so no
   feature's values are ever sorted or gathered in one task.
3. Each round assigns every value to its nearest centre with a CASE
   expression built from the centres (ties go to the lower centre) and runs
   one aggregation over all features.  At most ``k`` rows per feature come
   back; new centres are computed exactly on the driver.

With integer values and floored means every step is exact, so the fit does
not depend on row order, partitioning or the number of executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from fractions import Fraction
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Starting centres sit at these tenths of the sorted distinct values.
INITIAL_TENTHS = (1, 3, 5, 7, 9)
# Fits stop after this many rounds even without reaching a fixed point.
MAX_ROUNDS = 30
# Parts of value ranges that are counted in one round of the search for exact ranks.
MOST_COUNTS = 50_000
# With more features than this, centres are looked up instead of written out as a CASE.
MOST_BRANCHES = 12
# Counts multiply sums as this type, which leaves a sum of up to 24 digits all its decimal places.
COUNT_TYPE = "decimal(13,0)"


def compress(values: DataFrame, value: str = "v", raw: str | None = "raw", by: Sequence[str] = ()) -> DataFrame:
    """One row per distinct (feature, value): count and sums of the raw measure; ``by`` adds grouping columns."""
    aggs = [F.count(F.lit(1)).alias("cnt")]
    if raw is not None:
        aggs += [F.sum(raw).alias("raw_sum"), F.sum(F.abs(F.col(raw))).alias("raw_abs_sum")]
    return values.groupBy("feature", *by, value).agg(*aggs)


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and cut its lineage.

    The input is persisted while the checkpoint is written, so it is computed
    once rather than once for the count and again for the files.
    """
    df = df.persist()
    try:
        return df.checkpoint()
    finally:
        df.unpersist()


def initial_ranks(n: int, tenths: Sequence[int] = INITIAL_TENTHS) -> list[int]:
    """ceil(p * n) for p = tenths / 10, in exact integer arithmetic."""
    return [(t * n + 9) // 10 for t in tenths]


def kth_smallest(distinct: DataFrame, value: str, ranks_for: Callable[[int], Sequence[int]]) -> dict[str, dict[int, int]]:
    """Exact r-th smallest distinct value per feature, for the ranks wanted.

    ``distinct`` holds one row per distinct (feature, value), whole numbers;
    ``ranks_for(n)`` gives the 1-based ranks wanted among a feature's n
    values.
    """
    stats = distinct.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi")).collect()
    return ranked_values(distinct, value, {(r["feature"], r["lo"], r["hi"]): [(k, k) for k in sorted(set(ranks_for(r["n"])))] for r in stats})


def ranked_values(distinct: DataFrame, value: str, ranges: dict[tuple, list[tuple[int, int]]]) -> dict[str, dict[int, int]]:
    """The values of wanted ranks, by feature and rank.

    ``ranges`` has them by the range they lie in: (feature, lowest, highest value) -> [(rank, rank inside the range)].
    Each round cuts the ranges into equal parts and counts
    the values of each part, until the value is the first or last of its part.  No values are
    sorted or brought together; at most ``MOST_COUNTS`` counts come back per round.
    """
    result: dict[str, dict[int, int]] = {feature: {} for feature, _, _ in ranges}
    while ranges:
        parts = max(2, MOST_COUNTS // len(ranges))
        rows = [(*key, (key[2] - key[1]) // parts + 1) for key in ranges]
        cut = distinct.sparkSession.createDataFrame(rows, "feature string, lo long, hi long, width long")
        inside = distinct.select("feature", value).join(F.broadcast(cut), "feature").where(F.col(value).between(F.col("lo"), F.col("hi")))
        part = F.expr(f"(`{value}` - lo) div width")
        counts = inside.groupBy("feature", "lo", "hi", part.alias("part")).agg(
            F.count(F.lit(1)).alias("n"), F.min(value).alias("first"), F.max(value).alias("last")).collect()
        counts.sort(key=lambda r: (r["feature"], r["lo"], r["hi"], r["part"]))
        narrower: dict[tuple, list[tuple[int, int]]] = {}
        for key, found in groupby(counts, key=lambda r: (r["feature"], r["lo"], r["hi"])):
            below, wanted = 0, list(ranges[key])
            for r in found:
                while wanted and wanted[0][1] <= below + r["n"]:
                    rank, at = wanted.pop(0)
                    if at - below in (1, r["n"]):
                        result[r["feature"]][rank] = r["first"] if at - below == 1 else r["last"]
                    else:
                        narrower.setdefault((r["feature"], r["first"], r["last"]), []).append((rank, at - below))
                below += r["n"]
        ranges = narrower
    return result


@dataclass
class Cluster:
    number: int
    centre: object
    members: int = 0
    raw_sum: Decimal = Decimal(0)
    raw_abs_sum: Decimal = Decimal(0)

    def raw_mean(self) -> Fraction | None:
        return Fraction(self.raw_sum) / self.members if self.members else None

    def raw_abs_mean(self) -> Fraction | None:
        return Fraction(self.raw_abs_sum) / self.members if self.members else None


@dataclass
class Fit:
    """Final centres per feature (ascending) with member counts and raw sums."""

    clusters: dict[str, list[Cluster]]
    rounds: dict[str, int] = field(default_factory=dict)

    def centres(self, feature: str) -> list:
        return [c.centre for c in self.clusters[feature]]

    def cluster_of(self, value_sql: str, feature: str) -> Column:
        return nearest_centre(value_sql, self.centres(feature))


def _literal(x) -> str:
    """An exact SQL literal: whole numbers as bigint, others as a double parsed from text."""
    if isinstance(x, int):
        return f"{x}L"
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def nearest_centre_sql(value_sql: str, centres: Sequence) -> str:
    """SQL for the 1-based index of the nearest ascending centre; ties go lower."""
    terms = [f"CAST(2 * ({value_sql}) > {_literal(a + b)} AS INT)" for a, b in zip(centres, centres[1:])]
    return " + ".join(["1", *terms])


def nearest_centre(value_sql: str, centres: Sequence) -> Column:
    """1-based index of the nearest of the ascending centres, as one expression.

    The expression is built as SQL text so a round costs one parse rather
    than a call per boundary; values are compared exactly with the literals.
    """
    return F.expr(nearest_centre_sql(value_sql, centres))


def nearest_centre_by_key_sql(value_sql: str, key_sql: str, centres: dict[str, list]) -> str:
    """Like ``nearest_centre_sql`` with the centres of the row's key, looked up in a constant map."""
    bounds = ", ".join(f"'{k}', array({', '.join(_literal(a + b) for a, b in zip(cs, cs[1:])) or 'CAST(NULL AS BIGINT)'})"
                       for k, cs in centres.items())
    return f"1 + size(filter(element_at(map({bounds}), {key_sql}), b -> 2 * ({value_sql}) > b))"


def _cluster_column(value_sql: str, centres: dict[str, list]) -> Column:
    if len(centres) > MOST_BRANCHES:
        return F.expr(nearest_centre_by_key_sql(value_sql, "feature", centres))
    branches = " ".join(f"WHEN '{f}' THEN {nearest_centre_sql(value_sql, cs)}" for f, cs in centres.items())
    return F.expr(f"CASE feature {branches} END")


def floor_mean(vsum: Decimal, members: int) -> int:
    return int(vsum) // members


def exact_mean(vsum: Decimal, members: int) -> float:
    return float(Fraction(vsum) / members)


def lloyd(distinct: DataFrame, value: str, centres: dict[str, list],
          update: Callable[[Decimal, int], object] = floor_mean,
          max_rounds: int = MAX_ROUNDS, sum_type: str = "decimal(38,0)",
          with_raw: bool = True) -> Fit:
    """Lloyd rounds over distinct values from the given ascending centres until no centre changes."""
    return lloyd_rounds(lambda active: _round_stats(distinct, value, active, sum_type, with_raw), centres, update, max_rounds)


def lloyd_rounds(stats_for: Callable[[dict[str, list]], dict[str, dict[int, tuple]]], centres: dict[str, list],
                 update: Callable[[Decimal, int], object] = floor_mean, max_rounds: int = MAX_ROUNDS) -> Fit:
    """Lloyd rounds, with each cluster's sum, members and raw sums around given centres told by ``stats_for``.

    A centre without members keeps its value.  Features that reached a fixed
    point drop out of later rounds.
    """
    centres = {f: list(cs) for f, cs in centres.items()}
    done: dict[str, list[Cluster]] = {}
    rounds = {f: 0 for f in centres}
    active = set(centres)
    while active:
        stats = stats_for({f: centres[f] for f in active})
        for f in sorted(active):
            clusters = stats.get(f, {})
            new = [update(clusters[i][0], clusters[i][1]) if i in clusters else c
                   for i, c in enumerate(centres[f], start=1)]
            if new == centres[f] or rounds[f] >= max_rounds:
                done[f] = [Cluster(i, c, *(clusters[i][1:] if i in clusters else ()))
                           for i, c in enumerate(centres[f], start=1)]
                active.discard(f)
            else:
                centres[f] = new
                rounds[f] += 1
    return Fit(done, rounds)


def weighted_sum(value: str, sum_type: str = "decimal(38,0)") -> Column:
    """The exact sum of the values, each as often as it was counted."""
    return F.sum(F.col(value).cast(sum_type) * F.col("cnt").cast(COUNT_TYPE))


def _round_stats(distinct, value, centres, sum_type, with_raw):
    cluster = _cluster_column(f"`{value}`", centres)
    aggs = [weighted_sum(value, sum_type).alias("vsum"), F.sum("cnt").alias("members")]
    if with_raw:
        aggs += [F.sum("raw_sum").alias("raw_sum"), F.sum("raw_abs_sum").alias("raw_abs_sum")]
    rows = (distinct.where(F.col("feature").isin(list(centres)))
            .groupBy("feature", cluster.alias("cluster")).agg(*aggs).collect())
    out: dict[str, dict[int, tuple]] = {}
    for r in rows:
        raw = (r["raw_sum"], r["raw_abs_sum"]) if with_raw else (Decimal(0), Decimal(0))
        out.setdefault(r["feature"], {})[r["cluster"]] = (r["vsum"], r["members"], *raw)
    return out


def fit_kmeans(distinct: DataFrame, value: str = "v", with_raw: bool = True) -> Fit:
    """The reproducible fit: exact starting centres, then integer Lloyd rounds."""
    distinct = distinct.persist()
    try:
        picked = kth_smallest(distinct, value, initial_ranks)
        centres = {f: sorted(set(by_rank.values())) for f, by_rank in picked.items()}
        return lloyd(distinct, value, centres, with_raw=with_raw)
    finally:
        distinct.unpersist()


def rating_order(clusters: Iterable[Cluster], by: str) -> dict[int, int]:
    """Ratings 1..m over non-empty clusters.

    ``by``: 'abs_mean' sorts by the absolute raw mean, descending (steadier
    price rates higher); 'mean_abs' by the mean absolute raw value,
    descending; 'mean' by the raw mean, ascending (larger value rates higher).
    Ties go by ascending centre.
    """
    filled = [c for c in clusters if c.members]
    if by == "abs_mean":
        key = lambda c: (-abs(c.raw_mean()), c.centre)
    elif by == "mean_abs":
        key = lambda c: (-c.raw_abs_mean(), c.centre)
    elif by == "mean":
        key = lambda c: (c.raw_mean(), c.centre)
    else:
        raise ValueError(f"unknown rating order {by!r}")
    return {c.number: i for i, c in enumerate(sorted(filled, key=key), start=1)}


def rating_of(value_sql: str, clusters: Sequence[Cluster], ratings: dict[int, int]) -> Column:
    """Rating of the cluster a value joins, as one JVM-side expression."""
    idx = nearest_centre_sql(value_sql, [c.centre for c in clusters])
    table = ", ".join("CAST(NULL AS SMALLINT)" if ratings.get(c.number) is None
                      else f"CAST({ratings[c.number]} AS SMALLINT)" for c in clusters)
    return F.expr(f"element_at(array({table}), {idx})")


def rating_by_key(value_sql: str, key_sql: str, clusters: dict[str, Sequence[Cluster]], by: str) -> Column:
    """Like ``rating_of`` with the clusters of the row's key, ranked as ``rating_order`` does."""
    idx = nearest_centre_by_key_sql(value_sql, key_sql, {k: [c.centre for c in cs] for k, cs in clusters.items()})
    tables = []
    for key, cs in clusters.items():
        ratings = rating_order(cs, by)
        tables.append(f"'{key}', array({', '.join(f'CAST({ratings.get(c.number, "NULL")} AS SMALLINT)' for c in cs)})")
    return F.expr(f"element_at(element_at(map({', '.join(tables)}), {key_sql}), {idx})")
