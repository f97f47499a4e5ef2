"""Prepares a training corpus in five stages; each works on all documents that the one before kept.

``run(spark, folder)`` applies them to ``<folder>/documents.parquet``.  Every stage's result is
written below ``spark.checkpoint.dir`` and read again by the next.  Stages keep the columns of the
documents they get; the last adds ``copy``.  Null and empty texts pass all stages but the mix, which
takes words and so has no use for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlens.llm.decontaminate import benchmark_hits
from yieldlens.llm.hashing import text_hash
from yieldlens.llm.jaccard_join import jaccard_components
from yieldlens.llm.labelled import labelled_documents
from yieldlens.llm.mixing import mix_sources
from yieldlens.llm.storage import table
from yieldlens.llm.substring_dedup import dedup_passages
from yieldlens.llm.toxicity import fit_toxicity, toxicity_score
from yieldlens.session import fresh_folder

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below ``TOXIC``."""
    model = fit_toxicity(docs, labelled_documents(docs, table(spark, folder, "labels"), "toxic", F.lit(True)))
    return docs.where(toxicity_score(model, spark)("text") < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each family of near copies.

    Of repeated rows one stays.  Texts without words are no copies of each other.
    """
    found = jaccard_components(docs)
    rows = found.groupBy("doc_id", "text_hash").agg(F.count("*").alias("rows"), F.min("component_key").alias("family"))
    alone = F.col("family").isNull()
    best = rows.groupBy("family", F.when(alone, F.col("doc_id")).alias("id"), F.when(alone, F.col("text_hash")).alias("hash")).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "rows")).alias("best"))
    kept = best.select(F.col("best.doc_id").alias("_id"), F.col("best.text_hash").alias("_hash"), ((F.col("best.rows") > 1) & ~alone).alias("_repeated"))
    chosen = _of(docs, kept)
    repeated = chosen.where("_repeated").dropDuplicates(["_id", "_hash"])
    return chosen.where("not _repeated").union(repeated).select("doc.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those with nothing else go."""
    cut = dedup_passages(docs).where("removed_chars = 0 or trim(text) != ''")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    hits = benchmark_hits(docs, table(spark, folder, "benchmark")).where("size(spans) > 0")
    hits = hits.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    return docs.join(hits, docs.doc_id.eqNullSafe(hits["_id"]) & (text_hash("text") == hits["_hash"]), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: each document as often as it is taken, ``copy`` counting from 1 in place of a column of that name."""
    taken = mix_sources(docs).where("copies > 0").groupBy("doc_id", "text_hash").agg(F.sum("copies").alias("copies"), F.count("*").alias("rows"))
    # Repeated rows rank alike; together they stand for all their copies.
    taken = taken.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.ceil(F.col("copies") / F.col("rows")).cast("int").alias("_copies"))
    columns = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() != "copy"]
    return _of(docs, taken).select(*columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"))


def _of(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``doc``, a struct of each document that ``rows`` names by _id and _hash, beside their columns."""
    keyed = docs.select(F.struct(*docs.columns).alias("doc"))
    return keyed.join(rows, F.col("doc.doc_id").eqNullSafe(F.col("_id")) & (text_hash("doc.text") == F.col("_hash")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The mix made from the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    out = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
