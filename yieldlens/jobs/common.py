"""Helpers shared by the jobs: landing, default run day, fresh warehouses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlens.session import fresh_folder
from yieldlens.sources.landed import Landing
from yieldlens.sources.warehouse import Warehouse


def landing(spark: SparkSession, landing_dir: str) -> Landing:
    return Landing(spark, landing_dir)


def latest_run_day(land: Landing) -> dt.date:
    """The latest day with a landed pool listing (one small aggregate)."""
    row = land.pool_feed().agg(F.max("fetched_at").alias("m")).first()
    if row is None or row["m"] is None:
        raise ValueError("the pool listing is empty")
    return row["m"].date()


def run_day(land: Landing, as_of: dt.date | None) -> dt.date:
    return as_of if as_of is not None else latest_run_day(land)


def fresh_warehouse(spark: SparkSession) -> Warehouse:
    wh = Warehouse(spark, fresh_folder(spark, "warehouse"))
    wh.create_layers()
    return wh


def with_chain_names(df: DataFrame, wh: Warehouse, id_col: str = "chain") -> DataFrame:
    names = wh.read("dds", "chains").select(F.col("id").alias(id_col), F.col("chain").alias("_chain_name"))
    return df.join(names, id_col, "left").withColumn(id_col, F.col("_chain_name")).drop("_chain_name")

