"""Jobs over corpus tables: each takes (spark, folder) and returns one operator's result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlens.llm.decontaminate import benchmark_hits, words_hit
from yieldlens.llm.jaccard_join import jaccard_components
from yieldlens.llm.labelled import fold, labelled_documents
from yieldlens.llm.language_id import fit_languages, predict_language
from yieldlens.llm.license_scan import scan_licenses
from yieldlens.llm.mixing import mix_sources
from yieldlens.llm.pivot_index import near_vectors
from yieldlens.llm.rule_ensemble import fit_rules, text_statistics
from yieldlens.llm.storage import table
from yieldlens.llm.substring_dedup import dedup_passages
from yieldlens.llm.toxicity import fit_toxicity, toxicity_score
from yieldlens.llm.url_filter import Rule, judge_url, url_host, url_path

SITE_RULES = (
    Rule("org", "/", allow=True),
    Rule("example.org", "/es/", allow=False),
    Rule("example.org", "/en/1", allow=False),
    Rule("com", "/fr/", allow=True),
    Rule("com", "/de/", allow=False),
)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's address, with the rule or the term counts behind it."""
    pages = table(spark, folder, "pages").select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = pages.withColumn("judged", judge_url(F.col("url"), F.col("host"), F.col("path"), SITE_RULES))
    return judged.select("page_id", "host", "path", "judged.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the passages cut that an earlier document has."""
    return dedup_passages(table(spark, folder, "documents")).select("doc_id", "text", "removed_chars", "removed_spans")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and whose."""
    hits = benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    n_hit = words_hit()
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    mix = mix_sources(table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's family of near copies, named by its smallest id."""
    return jaccard_components(table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is never learned from."""
    docs, held_out = table(spark, folder, "documents"), F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    model = fit_toxicity(docs, labelled_documents(docs, table(spark, folder, "labels"), "toxic", ~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(model, spark)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a quarter of the ids is never learned from."""
    docs, held_out = table(spark, folder, "documents"), F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    rules = fit_rules(labelled_documents(docs, table(spark, folder, "labels"), "quality", ~held_out))
    measured = docs.select("doc_id", held_out.alias("held_out"), *(c.alias(n) for n, c in text_statistics(F.col("text")).items()))
    scored = measured.select("doc_id", "held_out", rules.score({n: F.col(n) for n in measured.columns[2:]}).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of the ids is never learned from."""
    docs, held_out = table(spark, folder, "documents"), F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    predicted = docs.select("doc_id", held_out.alias("held_out"), predict_language(model, spark)("text").alias("found"))
    return predicted.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in every document."""
    return scan_licenses(table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's links to near copies, and the smallest id of its family."""
    return near_vectors(table(spark, folder, "embeddings"))
