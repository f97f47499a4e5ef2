"""The reproducible k-means for values that grow from run to run, fitted for every run at once.

A run clusters all values seen so far, so a value takes part in its first run and in every later
one.  It is stored once, with that first run, and never repeated for the others: values are cut
where any run's clusters meet, each part is summed once per first run, and running totals of
these sums give every run its own clusters.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldlens.operators import kmeans

# Parts of about equal size in which the starting centres are looked for first.
SHARES = 200


def fit_growing(values: DataFrame, runs: Sequence[str]) -> kmeans.Fit:
    """For each run what ``kmeans.fit_kmeans`` finds among its values, under the name "run feature"; runs have no spaces.

    ``values`` has feature, v, raw and ``since``, the position in ``runs`` of the first run that counts the row.
    """
    # A value is new where it is counted first; a run's different values are the new ones up to it.
    first = F.min("since").over(Window.partitionBy("feature", "v"))
    rows = kmeans.checkpointed(kmeans.compress(values, by=["since"]).withColumn("new", (F.col("since") == first).cast("int"))).persist()
    try:
        centres = _starting_centres(rows, runs)
        keys = {f"{run} {feature}": (k, feature) for k, run in enumerate(runs) for feature in {key.partition(" ")[2] for key in centres}}

        def by_cluster(centres: dict[str, list], *sums) -> dict[str, dict[int, tuple]]:
            bounds = {key: [(a + b) // 2 for a, b in zip(cs, cs[1:])] for key, cs in centres.items()}
            cuts: dict[str, set] = {}
            for key, between in bounds.items():
                cuts.setdefault(keys[key][1], set()).update(between)
            ordered = {feature: sorted(c) for feature, c in cuts.items()}
            totals = _running_totals(rows, ordered, len(runs), *sums)
            out = {}
            for key, between in bounds.items():
                run, feature = keys[key]
                upto = totals[feature][run][[*np.searchsorted(ordered[feature], between), -1]]
                inside = np.diff(upto, axis=0, prepend=np.zeros((1, upto.shape[1]), dtype=object))
                out[key] = {i: tuple(s) for i, s in enumerate(inside, start=1) if s[1]}
            return out

        vsum, members = kmeans.weighted_sum("v"), F.sum("cnt")
        fit = kmeans.lloyd_rounds(lambda active: by_cluster(active, vsum, members), centres)
        final = by_cluster({key: fit.centres(key) for key in fit.clusters}, vsum, members, F.sum("raw_sum"), F.sum("raw_abs_sum"))
        return kmeans.Fit({key: [kmeans.Cluster(c.number, c.centre, *final[key].get(c.number, ())[1:]) for c in cs]
                           for key, cs in fit.clusters.items()}, fit.rounds)
    finally:
        rows.unpersist()


def _running_totals(rows: DataFrame, cuts: dict[str, list[int]], runs: int, *sums) -> dict[str, np.ndarray]:
    """Per feature the sums [run, p] over the run's values up to the p-th of the ascending ``cuts``; the last p has all."""
    steps = [2 ** k for k in reversed(range(max(map(len, cuts.values()), default=0).bit_length()))] or [1]
    # A binary search: how many cuts are below the value.
    part = F.expr(f"aggregate(array({', '.join(map(str, steps))}), 0, (p, step) -> p + IF(try_element_at(cuts, p + step) < v, step, 0))")
    table = rows.sparkSession.createDataFrame(list(cuts.items()), "feature string, cuts array<long>")
    found = rows.join(F.broadcast(table), "feature").groupBy("feature", "since", part.alias("part")).agg(*sums).collect()
    totals = {feature: np.zeros((runs, len(c) + 1, len(sums)), dtype=object) for feature, c in cuts.items()}
    for feature, since, p, *values in found:
        totals[feature][since, p] = values
    return {feature: t.cumsum(axis=0).cumsum(axis=1) for feature, t in totals.items()}


def _starting_centres(rows: DataFrame, runs: Sequence[str]) -> dict[str, list[int]]:
    """Each run's exact order statistics: parts are counted first, then only values in the parts wanted are searched."""
    shares = F.percentile_approx("v", [k / SHARES for k in range(1, SHARES)])
    found = {r["feature"]: r for r in rows.groupBy("feature").agg(shares.alias("cuts"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect()}
    cuts = {feature: sorted(set(r["cuts"])) for feature, r in found.items()}
    ranges: dict[tuple, list[tuple[int, int]]] = {}
    wanted = set()
    for feature, counts in _running_totals(rows, cuts, len(runs), F.sum("new")).items():
        lows, highs = [found[feature]["lo"], *(c + 1 for c in cuts[feature])], [*cuts[feature], found[feature]["hi"]]
        for k, run in enumerate(runs):
            upto = [int(n) for n in counts[k, :, 0]]
            for rank in sorted(set(kmeans.initial_ranks(upto[-1]))) if upto[-1] else ():
                p = int(np.searchsorted(upto, rank))
                ranges.setdefault((f"{run} {feature}", lows[p], highs[p]), []).append((rank, rank - (upto[p - 1] if p else 0)))
                wanted.add((feature, f"{run} {feature}", k, lows[p], highs[p]))
    if not wanted:
        return {}
    table = rows.sparkSession.createDataFrame(sorted(wanted), "feature string, key string, run int, lo long, hi long")
    near = rows.where("new = 1").join(F.broadcast(table), "feature").where("since <= run AND v BETWEEN lo AND hi")
    near = near.select(F.col("key").alias("feature"), "v").persist()
    try:
        return {key: sorted(set(by_rank.values())) for key, by_rank in kmeans.ranked_values(near, "v", ranges).items()}
    finally:
        near.unpersist()
