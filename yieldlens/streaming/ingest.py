"""Streams from a landing folder into insert-once tables.

New landed files, alone or in folders named ``<table>*.parquet``, are read as
a file stream with a declared schema.  Each micro-batch picks one winner per
key inside the batch and inserts only keys the target does not hold yet
(an anti-join restricted to the batch's days, which the day partitioning of
the target prunes).  Progress lives in the checkpoint folder, so a stopped
stream resumes with the next unread files; a micro-batch replayed after a
failure finds its keys already stored and adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yieldlens.functions.imputation import impute_yields
from yieldlens.functions.numeric import apy_in_range, to_apy, to_bigint
from yieldlens.functions.points import point_day, point_time
from yieldlens.operators.dedup import first_per_key
from yieldlens.operators.pools import is_stable_pool
from yieldlens.operators.tokens import PRICE_CHANGES
from yieldlens.sources import schemas
from yieldlens.sources.landed import landed_files


@dataclass(frozen=True)
class StreamTarget:
    """An insert-once table fed by a stream."""

    path: str
    keys: Sequence[str]
    day_column: str
    schema: StructType


def read_landed_stream(spark: SparkSession, landing_dir: str, table: str, schema: StructType,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landed_files(landing_dir, table))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_target(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """The stored rows; an absent folder means nothing is stored yet, other errors surface."""
    if not _exists(spark, target.path):
        return spark.createDataFrame([], target.schema)
    stored = spark.read.schema(target.schema).option("basePath", target.path).parquet(target.path)
    return stored.select(*target.schema.fieldNames())


def insert_new_keys(batch: DataFrame, target: StreamTarget) -> None:
    """Append the batch rows whose key the target does not hold yet."""
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        days = [r[0] for r in batch.select(target.day_column).distinct().collect()]
        if not days:
            return
        stored = read_target(spark, target).where(F.col(target.day_column).isin(days)).select(*target.keys)
        new = batch.join(stored, list(target.keys), "left_anti")
        # Rebalance by day: files group by partition, and adaptive execution
        # splits a day holding a large share of the batch across tasks.
        (new.select(*target.schema.fieldNames()).hint("rebalance", target.day_column)
         .write.mode("append").partitionBy(target.day_column).parquet(target.path))
    finally:
        batch.unpersist()


def run_stream(stream: DataFrame, reduce_batch: Callable[[DataFrame], DataFrame], target: StreamTarget,
               checkpoint: str, timeout_s: float | None = None) -> None:
    """Process every available landed file, then stop (restartable)."""
    def handle(df: DataFrame, _batch_id: int) -> None:
        insert_new_keys(reduce_batch(df), target)

    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


# -- history points ---------------------------------------------------------

HISTORY_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in [
        ("pool_id", "string"), ("point_ts", "timestamp_ntz"), ("fetched_at", "timestamp_ntz"),
        ("tvlusd", "long"), ("apy", "decimal(8,5)"), ("apybase", "decimal(8,5)"),
        ("apyreward", "decimal(8,5)"), ("day", "date")]]})


def history_batch(points: DataFrame) -> DataFrame:
    """One point per (pool, day) of a batch: earliest landing, then written time, then values."""
    usable = points.where((F.col("status") == "success") & F.col("timestamp").isNotNull()).select(
        "pool_id", point_time("timestamp").alias("point_ts"), point_day("timestamp").alias("day"),
        "fetched_at", "tvlUsd", "apy", "apyBase", "apyReward")
    best = first_per_key(usable, ["pool_id", "day"],
                         ["fetched_at", "point_ts", "tvlUsd", "apy", "apyBase", "apyReward"])
    return best.select("pool_id", "point_ts", "fetched_at", to_bigint("tvlUsd").alias("tvlusd"),
                       to_apy("apy").alias("apy"), to_apy("apyBase").alias("apybase"),
                       to_apy("apyReward").alias("apyreward"), "day")


def stream_history_points(spark: SparkSession, landing_dir: str, out_dir: str,
                          max_files_per_trigger: int | None = None) -> StreamTarget:
    target = StreamTarget(f"{out_dir}/history_points", ["pool_id", "day"], "day", HISTORY_SCHEMA)
    stream = read_landed_stream(spark, landing_dir, "pool_points", schemas.POOL_POINTS, max_files_per_trigger)
    run_stream(stream, history_batch, target, f"{out_dir}/_checkpoints/history_points")
    return target


# -- pool snapshots ---------------------------------------------------------

POOL_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in [
        ("pool_id", "string"), ("chain", "string"), ("project", "string"), ("symbol", "string"),
        ("tvlusd", "long"), ("apy", "decimal(8,5)"), ("apybase", "decimal(8,5)"),
        ("apyreward", "decimal(8,5)"), ("date_", "date")]]})


def pool_batch(feed: DataFrame) -> DataFrame:
    """Kept listing rows of a batch as imputed daily snapshots, one per (pool, day)."""
    kept = feed.where(is_stable_pool()).withColumn("date_", F.to_date("fetched_at"))
    fits = apy_in_range("apy")
    for c in ("apyBase", "apyReward"):
        fits = fits & (F.col(c).isNull() | apy_in_range(c))
    rows = kept.where(fits).select(
        F.col("pool").alias("pool_id"), "date_", "fetched_at", "chain", "project", "symbol",
        to_bigint("tvlUsd").alias("tvlusd"), to_apy("apy").alias("apy"),
        to_apy("apyBase").alias("apybase"), to_apy("apyReward").alias("apyreward"))
    best = first_per_key(rows, ["pool_id", "date_"], ["fetched_at", "tvlusd", "apy", "apybase", "apyreward",
                                                      "chain", "project", "symbol"])
    return impute_yields(best).select(*POOL_SCHEMA.fieldNames())


def stream_pool_snapshots(spark: SparkSession, landing_dir: str, out_dir: str,
                          max_files_per_trigger: int | None = None) -> StreamTarget:
    target = StreamTarget(f"{out_dir}/pool_snapshots", ["pool_id", "date_"], "date_", POOL_SCHEMA)
    stream = read_landed_stream(spark, landing_dir, "pool_feed", schemas.POOL_FEED, max_files_per_trigger)
    run_stream(stream, pool_batch, target, f"{out_dir}/_checkpoints/pool_snapshots")
    return target


# -- token snapshots --------------------------------------------------------

TOKEN_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in [
        ("platform", "string"), ("address", "string"), ("symbol", "string"), ("tvl", "long"),
        ("mcap_to_tvl", "float"), ("fdv_to_tvl", "float"), ("mcap", "long"), ("market_cap_rank", "long"),
        ("fdv", "long"), *[(c, "float") for c in PRICE_CHANGES], ("date_", "date")]]})


def token_batch(market: DataFrame) -> DataFrame:
    """Readable replies of a batch, one typed snapshot per (platform, address, day)."""
    md = F.col("market_data")
    readable = market.where(F.col("error").isNull() & F.col("status").isNull() & md.isNotNull())

    def whole(c) -> F.Column:
        return F.coalesce(to_bigint(c), F.lit(-1).cast("bigint"))

    def ratio(c) -> F.Column:
        return F.coalesce(c.cast("float"), F.lit(-1.0).cast("float"))

    rows = readable.select(
        "platform", "address", F.to_date("fetched_at").alias("date_"), "fetched_at", "symbol",
        whole(md["total_value_locked"]["usd"]).alias("tvl"), ratio(md["mcap_to_tvl_ratio"]).alias("mcap_to_tvl"),
        ratio(md["fdv_to_tvl_ratio"]).alias("fdv_to_tvl"), whole(md["market_cap"]["usd"]).alias("mcap"),
        whole(md["market_cap_rank"]).alias("market_cap_rank"),
        whole(md["fully_diluted_valuation"]["usd"]).alias("fdv"),
        *[F.coalesce(md[f"price_change_percentage_{c[len('price_change_'):]}"].cast("float"),
                     F.lit(0.0).cast("float")).alias(c) for c in PRICE_CHANGES])
    best = first_per_key(rows, ["platform", "address", "date_"], ["fetched_at"])
    return best.select(*TOKEN_SCHEMA.fieldNames())


def stream_token_snapshots(spark: SparkSession, landing_dir: str, out_dir: str,
                           max_files_per_trigger: int | None = None) -> StreamTarget:
    target = StreamTarget(f"{out_dir}/token_snapshots", ["platform", "address", "date_"], "date_", TOKEN_SCHEMA)
    stream = read_landed_stream(spark, landing_dir, "token_market", schemas.TOKEN_MARKET, max_files_per_trigger)
    run_stream(stream, token_batch, target, f"{out_dir}/_checkpoints/token_snapshots")
    return target
