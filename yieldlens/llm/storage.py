"""Reading corpus tables, cutting lineage, size-checked broadcasts, and batches of texts for Python."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlens.session import fresh_folder

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once into a compressed table below the shared checkpoint folder, without its lineage."""
    path = f"{fresh_folder(df.sparkSession, 'step')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(df: DataFrame) -> DataFrame:
    """``df``, whose texts reach Python a few megabytes at a time; a limit that the session has already stays.

    Executor and worker each hold a batch several times over and keep much of that memory; Spark's
    own limit is 64 MB.  The setting stays in the session, as plans use it when they run.
    """
    conf = df.sparkSession.conf
    if not conf.get(BATCH_BYTES, None):
        conf.set(BATCH_BYTES, "2m")
    return df


def small_side(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """A saved table of narrow rows, broadcast in joins only if it has at most ``max_rows``.

    A larger one is left to a shuffled join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
