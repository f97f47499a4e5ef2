"""The layered Parquet warehouse: staging, detail and marts.

Tables are folders of Parquet files below one root, read with declared
schemas.  Writes go through Spark's commit protocol, so a lost executor only
retries tasks.  Detail tables grow by insert-if-absent (an anti-join on the
key before an append), which makes every load repeatable: rerunning a batch
adds nothing.  Daily snapshot tables are partitioned by ``date_`` and the
history of pools by month, so the key probe of a daily insert reads only the
partitions it may add to.

Stored rows change only through ``replace``: new rows are complete beside the
table before any old file goes, and readers use them from then on, so a run
stopped at any time loses nothing.  A warehouse has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DateType, DecimalType, DoubleType, FloatType, LongType, ShortType,
    StringType, StructField, StructType, TimestampNTZType,
)

from yieldlens.plans.concurrency import run_together

APY = DecimalType(8, 5)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])


MARKET = (("tvl", LongType()), ("mcap_to_tvl", FloatType()), ("fdv_to_tvl", FloatType()),
          ("mcap", LongType()), ("market_cap_rank", ShortType()), ("fdv", LongType()),
          ("price_change_24h", FloatType()), ("price_change_7d", FloatType()),
          ("price_change_30d", FloatType()), ("price_change_60d", FloatType()),
          ("price_change_200d", FloatType()))
SCORES = (("rew_token_id", LongType()), ("stability_24h", ShortType()), ("stability_7d", ShortType()),
          ("stability_30d", ShortType()), ("stability_60d", ShortType()), ("stability_200d", ShortType()),
          ("mcap_rating", ShortType()), ("rew_token_coef", FloatType()))

# Staging and detail tables, as (layer, name) -> schema.
TABLES: dict[tuple[str, str], StructType] = {
    ("stg", "pools"): _schema(("ts", TimestampNTZType()), ("chain", StringType()), ("project", StringType()),
                              ("symbol", StringType()), ("tvlusd", LongType()), ("apybase", APY),
                              ("apyreward", APY), ("apy", APY), ("rewardtokens", ArrayType(StringType())),
                              ("pool_id", StringType())),
    ("stg", "pool_history"): _schema(("pool_id", StringType()), ("ts", TimestampNTZType()),
                                     ("fetched_at", TimestampNTZType()), ("tvlusd", LongType()),
                                     ("apy", APY), ("apybase", APY), ("apyreward", APY)),
    ("stg", "reward_tokens"): _schema(("symbol", StringType()), ("chain", StringType()),
                                      ("contract_addr", StringType()), *MARKET),
    ("dds", "stable_symbols"): _schema(("id", LongType()), ("symbol", StringType())),
    ("dds", "chains"): _schema(("id", LongType()), ("chain", StringType())),
    ("dds", "projects"): _schema(("id", LongType()), ("project_name", StringType())),
    ("dds", "pools"): _schema(("id", LongType()), ("pool_id", StringType()), ("chain_id", LongType()),
                              ("project_id", LongType()), ("symbol_id", LongType()), ("tvlusd", LongType()),
                              ("apybase", APY), ("apyreward", APY), ("apy", APY), ("date_", DateType())),
    ("dds", "pool_history"): _schema(("pool_id", LongType()), ("date_", DateType()), ("tvlusd", LongType()),
                                     ("apy", APY), ("apybase", APY), ("apyreward", APY)),
    ("dds", "reward_tokens"): _schema(("id", LongType()), ("symbol", StringType()), ("chain", LongType()),
                                      ("contract_addr", StringType()), *MARKET, ("date_", DateType())),
    ("dds", "pools_rewtokens_rel"): _schema(("pool_id", StringType()), ("rew_token_addr", StringType())),
    ("dds", "reward_tokens_clusters"): _schema(*SCORES, ("date_", DateType())),
}

# Tables outside the eleven core ones: marts and the quarantine of rejected rows.
EXTRA_TABLES: dict[tuple[str, str], StructType] = {
    ("cdm", "main_datamart"): _schema(
        ("pool_id", StringType()), ("project_name", StringType()), ("symbol", StringType()),
        ("chain", StringType()), ("tvlusd", LongType()), ("apy", APY), ("apybase", APY),
        ("apyreward", APY), ("apyreward_coef", DoubleType()), ("apyreward_weighted", DoubleType()),
        ("apy_weighted", DoubleType()), ("date_", DateType()), ("tvllag7d", LongType()),
        ("apylag7d", APY), ("tvllag30d", LongType()), ("apylag30d", APY), ("tvllag90d", LongType()),
        ("apylag90d", APY)),
    ("cdm", "reward_tokens_datamart"): _schema(
        ("id", LongType()), ("symbol", StringType()), ("chain", LongType()), ("contract_addr", StringType()),
        *MARKET, ("date_", DateType()), *SCORES),
    ("audit", "rejected_rows"): _schema(("run_date", DateType()), ("table_name", StringType()),
                                        ("ref", StringType()), ("column_name", StringType()),
                                        ("reason", StringType())),
    ("dds", "pool_daily_history"): _schema(("pool_id", StringType()), ("date_", DateType()),
                                           ("tvlusd", LongType()), ("apy", APY), ("apybase", APY),
                                           ("apyreward", APY)),
    ("audit", "run_log"): _schema(("run_date", DateType()), ("finished_at", TimestampNTZType())),
    ("audit", "history_log"): _schema(("run_date", DateType()), ("landed_upto", TimestampNTZType())),
    ("audit", "history_corrections"): _schema(
        ("correction", LongType()), ("pool_id", StringType()), ("date_", DateType()), ("old_tvlusd", LongType()), ("tvlusd", LongType()),
        ("old_apy", APY), ("apy", APY), ("old_apybase", APY), ("apybase", APY), ("old_apyreward", APY), ("apyreward", APY)),
    ("audit", "restored_pools"): _schema(
        ("pool_id", StringType()), ("date_", DateType()), ("listed_on", DateType()), ("chain", StringType()), ("project", StringType()),
        ("symbol", StringType()), ("tvlusd", LongType()), ("apy", APY), ("apybase", APY), ("apyreward", APY), ("rewardtokens", ArrayType(StringType()))),
}

# Tables partitioned on disk: by their date, or by the first day of its month.
PARTITIONED = {("dds", "pools"): "date_", ("dds", "reward_tokens"): "date_", ("dds", "reward_tokens_clusters"): "date_",
               ("dds", "pool_daily_history"): "month"}

STAGING = [("stg", "pools"), ("stg", "pool_history"), ("stg", "reward_tokens")]


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def schema(self, layer: str, name: str) -> StructType:
        return TABLES.get((layer, name)) or EXTRA_TABLES[(layer, name)]

    def _fs(self, path: str):
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _is_there(self, path: str) -> bool:
        fs, hpath = self._fs(path)
        return fs.exists(hpath)

    def exists(self, layer: str, name: str) -> bool:
        return self._is_there(self.path(layer, name))

    def create_table(self, layer: str, name: str) -> bool:
        """Create an empty table unless it exists; rows are never touched.

        Its one file holds no rows but the columns, so other Parquet readers see them too.
        """
        if self.exists(layer, name):
            return False
        self.spark.createDataFrame([], self.schema(layer, name)).coalesce(1).write.mode("append").parquet(self.path(layer, name))
        return True

    def create_layers(self, with_marts: bool = False) -> list[str]:
        """Create the staging and detail tables (and marts) that are missing."""
        wanted = list(TABLES) + ([k for k in EXTRA_TABLES if k[0] == "cdm"] if with_marts else [])
        missing = [k for k in wanted if not self.exists(*k)]
        if missing:
            run_together(*[(lambda k=k: self.create_table(*k)) for k in missing])
        return [f"{layer}.{name}" for layer, name in missing]

    def partition(self, layer: str, name: str) -> Column | None:
        """The value by which a row of the table is put into a partition."""
        by = PARTITIONED.get((layer, name))
        return F.trunc("date_", "month") if by == "month" else F.col(by) if by else None

    def _stored(self, layer: str, name: str, path: str) -> DataFrame:
        """Rows below ``path``, with the partition column of the table."""
        schema, by = self.schema(layer, name), PARTITIONED.get((layer, name))
        if by and by not in schema.fieldNames():
            schema = StructType([*schema.fields, StructField(by, DateType())])
        return self.spark.read.schema(schema).option("basePath", path).parquet(path)

    def read(self, layer: str, name: str, partitions: Sequence | None = None) -> DataFrame:
        """A table's rows; ``partitions`` limits them to those of a partitioned table."""
        schema, by = self.schema(layer, name), PARTITIONED.get((layer, name))
        if not self.exists(layer, name):
            return self.spark.createDataFrame([], schema)
        df = self._stored(layer, name, self.path(layer, name))
        pending = self._pending(layer, name)
        if pending:
            newer = self._stored(layer, name, pending)
            df = df.where(~F.col(by).isin(_values(newer, by))).unionByName(newer) if by else newer
        if partitions is not None:
            df = df.where(F.col(by).isin(list(partitions)))
        return df.select(*schema.fieldNames())

    def _write(self, df: DataFrame, layer: str, name: str, path: str, mode: str, only_own_partitions: bool = False) -> None:
        by = PARTITIONED.get((layer, name))
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema(layer, name).fields])
        if by == "month":
            # Rows of many months arrive together; without this each task would write a file for every month.
            out = out.withColumn(by, self.partition(layer, name)).hint("rebalance", F.col(by))
        writer = out.write.mode(mode).option("partitionOverwriteMode", "dynamic" if only_own_partitions else "static")
        (writer.partitionBy(by) if by else writer).parquet(path)

    def append(self, layer: str, name: str, df: DataFrame) -> None:
        self.finish_replacement(layer, name)
        self._write(df, layer, name, self.path(layer, name), "append")

    def overwrite(self, layer: str, name: str, df: DataFrame) -> None:
        self.finish_replacement(layer, name)
        self._write(df, layer, name, self.path(layer, name), "overwrite")

    def replace_days(self, layer: str, name: str, df: DataFrame) -> None:
        """Overwrite the days that ``df`` has rows for; other days of the date-partitioned table stay."""
        self.finish_replacement(layer, name)
        self._write(df, layer, name, self.path(layer, name), "overwrite", only_own_partitions=True)

    def truncate(self, layer: str, name: str) -> None:
        self.overwrite(layer, name, self.spark.createDataFrame([], self.schema(layer, name)))

    def insert_if_absent(self, layer: str, name: str, batch: DataFrame, keys: Sequence[str],
                         dates: Sequence | None = None) -> None:
        """Append the rows of ``batch`` whose key is not yet stored.

        ``batch`` must already hold one row per key.  ``dates`` narrows the key
        probe of a partitioned table to the partitions of these dates.
        """
        if dates is not None and PARTITIONED[layer, name] == "month":
            dates = {d.replace(day=1) for d in dates}
        stored = self.read(layer, name, dates).select(*keys)
        self.append(layer, name, batch.join(stored, list(keys), "left_anti"))

    def count(self, layer: str, name: str) -> int:
        return self.read(layer, name).count()

    def next_number(self, layer: str, name: str, column: str) -> int:
        """One more than the largest number in the column."""
        return (self.read(layer, name).agg(F.max(column)).first()[0] or 0) + 1

    # -- changing stored rows -------------------------------------------------

    def replace(self, layer: str, name: str, rows: DataFrame) -> None:
        """Replace a table's rows, or in a partitioned table those of the partitions that ``rows`` has.

        ``rows`` may be read from the table itself.  They are written beside it first; once they
        are complete, ``read`` gives them, whether or not they have reached the table.
        """
        self.finish_replacement(layer, name)
        path = f"{self._replacements(layer, name)}/{uuid.uuid4().hex[:12]}"
        self._write(rows, layer, name, path, "append")
        self.finish_replacement(layer, name)
        fs, hpath = self._fs(path)
        fs.delete(hpath, True)

    def update(self, layer: str, name: str, changes: DataFrame, keys: Sequence[str]) -> None:
        """Give stored rows the other columns of the row of ``changes`` with the same keys.

        Keys that are not stored are left out.  Only partitions with a change are written again.
        """
        touched = _values(changes.select(self.partition(layer, name).alias("p")), "p") if (layer, name) in PARTITIONED else None
        if touched == []:
            return
        stored = self.read(layer, name, touched)
        values = [c for c in stored.columns if c not in keys]
        new = changes.select(*keys, F.struct(*values).alias("_new"))
        rows = stored.join(new, list(keys), "left")
        kept = [F.when(F.col("_new").isNull(), F.col(c)).otherwise(F.col(f"_new.{c}")).alias(c) for c in values]
        self.replace(layer, name, rows.select(*keys, *kept))

    def _replacements(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/_replacements/{layer}.{name}"

    def _pending(self, layer: str, name: str) -> str | None:
        """The folder of new rows that are complete but perhaps not yet in the table."""
        fs, hpath = self._fs(self._replacements(layer, name))
        for status in fs.listStatus(hpath) if fs.exists(hpath) else ():
            path = status.getPath().toString()
            if self._is_there(f"{path}/_SUCCESS") and not self._is_there(f"{path}/_IN_PLACE"):
                return path
        return None

    def finish_replacement(self, layer: str, name: str) -> None:
        """Put complete new rows into the table, also those that a stopped run left; no-op without any."""
        path = self._pending(layer, name)
        if path is not None:
            self._write(self._stored(layer, name, path), layer, name, self.path(layer, name), "overwrite", (layer, name) in PARTITIONED)
            fs, done = self._fs(f"{path}/_IN_PLACE")
            fs.createNewFile(done)

    # -- files ------------------------------------------------------------------

    def files(self, layer: str, name: str) -> DataFrame:
        """The table's files that may hold rows: partition (null without), path, length."""
        by = PARTITIONED.get((layer, name))
        found = (self.spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
                 .load(self.path(layer, name)).select("path", "length"))
        value = F.regexp_extract("path", f"/{by}=([^/]+)/", 1)
        named = found.select((F.when(value != "", value.cast("date")) if by else F.lit(None).cast("date")).alias("partition"), "path", "length")
        return named.where("partition is not null") if by else named


def _values(df: DataFrame, column: str) -> list:
    """The partitions that rows fall into, one per day or month at most."""
    return [r[0] for r in df.select(column).distinct().collect()]
