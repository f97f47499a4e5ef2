"""Upkeep of a warehouse that lives for many days: corrected history and fewer files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlens.functions.imputation import impute_yields
from yieldlens.functions.numeric import to_apy, to_bigint
from yieldlens.operators.dedup import first_per_key
from yieldlens.operators.numeric_checks import history_point_is_valid
from yieldlens.plans.concurrency import run_together
from yieldlens.sources.landed import Landing, history_points
from yieldlens.sources.warehouse import EXTRA_TABLES, PARTITIONED, TABLES, Warehouse

HISTORY = ("dds", "pool_daily_history")
HISTORY_KEYS = ["pool_id", "date_"]
HISTORY_VALUES = ["tvlusd", "apy", "apybase", "apyreward"]
# Files of about this size keep scans fast without making tasks large.
FILE_BYTES = 128 << 20


def newest_history(landing: Landing, since: dt.date | None = None) -> DataFrame:
    """Each pool's days as the source now tells them: the day's first point, in its latest landing.

    With ``since``, only days of which something landed on that day or later.
    """
    points = history_points(landing).where(history_point_is_valid())
    if since is not None:
        fresh = history_points(landing, since).where(F.to_date("fetched_at") >= F.lit(since))
        points = points.join(fresh.select("pool_id", "day").distinct(), ["pool_id", "day"], "left_semi")
    # Landings are compared newest first by their negated time.
    latest_first = -F.unix_micros(F.col("fetched_at").cast("timestamp"))
    best = first_per_key(points, ["pool_id", "day"], ["point_ts", latest_first, "tvlUsd", "apy", "apyBase", "apyReward"],
                         payload=["tvlUsd", "apy", "apyBase", "apyReward"])
    return impute_yields(best.select("pool_id", F.col("day").alias("date_"), to_bigint("tvlUsd").alias("tvlusd"), to_apy("apy").alias("apy"),
                                     to_apy("apyBase").alias("apybase"), to_apy("apyReward").alias("apyreward")))


def correct_history(landing: Landing, wh: Warehouse, since: dt.date | None = None) -> DataFrame:
    """Give stored history the values that the source has revised since; returns the changed rows.

    Every change has the stored values as ``old_...`` and the new ones.  They are also kept in the
    table ``audit.history_corrections``, written before the history changes: a run stopped between
    the two repeats them.  Rows without a change stay as they are and no key is added.
    ``since`` looks only at days of which something landed on that day or later, as after each
    daily run.
    """
    stored = wh.read(*HISTORY)
    newest = newest_history(landing, since)
    same = F.lit(True)
    for c in HISTORY_VALUES:
        same = same & stored[c].eqNullSafe(newest[c])
    pairs = stored.join(newest, HISTORY_KEYS).where(~same)
    run = F.lit(wh.next_number("audit", "history_corrections", "correction"))
    wh.append("audit", "history_corrections", pairs.select(
        run.alias("correction"), *HISTORY_KEYS, *[x for c in HISTORY_VALUES for x in (stored[c].alias(f"old_{c}"), newest[c])]))
    changes = wh.read("audit", "history_corrections").where(F.col("correction") == run).drop("correction")
    wh.update(*HISTORY, changes.select(*HISTORY_KEYS, *HISTORY_VALUES), HISTORY_KEYS)
    return changes


def compact(wh: Warehouse, file_bytes: int = FILE_BYTES) -> None:
    """Merge small files until no table, or partition of a table, has more than its size needs.

    Only crowded partitions are written again, each table by ``Warehouse.replace``.
    """
    # A table that needs few files is written by few tasks, so tables are merged side by side.
    run_together(*[(lambda table=table: _compact_table(wh, *table, file_bytes)) for table in [*TABLES, *EXTRA_TABLES] if wh.exists(*table)])


def _compact_table(wh: Warehouse, layer: str, name: str, file_bytes: int) -> None:
    sizes = wh.files(layer, name).groupBy("partition").agg(F.count("*").alias("n"), F.sum("length").alias("length"))
    crowded = sizes.withColumn("needed", F.ceil(F.greatest("length", F.lit(1)) / file_bytes)).where("n > needed").collect()
    if not crowded:
        return
    if (layer, name) in PARTITIONED:
        rows = wh.read(layer, name, [r["partition"] for r in crowded])
        # Adaptive execution gives each day's rows to one task, or to more if they are many; months are always written so.
        if PARTITIONED[layer, name] == "date_":
            rows = rows.hint("rebalance", F.col("date_"))
    else:
        rows = wh.read(layer, name).coalesce(int(crowded[0]["needed"]))
    wh.replace(layer, name, rows)
