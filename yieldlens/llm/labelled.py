"""Bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column, most_rows: int = 20_000) -> DataFrame:
    """(text, label) of documents whose ``labels`` row has a ``label`` and satisfies ``learn_from``.

    About ``most_rows`` labels at most are used, drawn by a hash of their doc_id, so the sample, and
    what is broadcast to the documents, stays bounded while the corpus grows.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & learn_from).groupBy("doc_id").agg(F.max(label).alias("_label"))
    share = min(1.0, most_rows / max(1, usable.count()))
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < int(share * (1 << 40))).withColumnRenamed("doc_id", "_id")
    return docs.join(F.broadcast(drawn), docs.doc_id == drawn["_id"]).select("text", F.col("_label").alias(label))


def fold(doc_id: str, folds: int) -> Column:
    """crc32 of the id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds
