"""Language of a text by multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased and every character that is no letter counts as one blank, so n-grams may
hold the edge of a word but never reach over more than one blank.  Each n-gram falls into one of
``2**bits`` buckets.  A model is one row of bucket log-probabilities per language; scoring adds up
the entries of a text's buckets.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlens.llm.hashing import mix

# The name given to texts in which nothing can be read.
UNDETERMINED = "und"

MOST_LETTERS = 3
BLANK = 32
# Characters hashed at a time, whatever the length of the texts.
STEP = 1 << 19
# Entries of a model at most: 64 MB of single floats.
MOST_ENTRIES = 1 << 24
MOST_BITS, LEAST_BITS = 16, 12


@dataclass
class LanguageModel:
    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of each text (rows) under each language, and the texts' numbers of letters."""
        letters = np.zeros(len(texts), np.int64)
        found = np.tile(self.prior, (len(texts), 1))
        for rows, buckets, lettered in ngram_buckets(texts, int(self.weights.shape[1]).bit_length() - 1):
            letters += np.bincount(lettered, minlength=len(texts))
            for k, row in enumerate(self.weights):
                found[:, k] += np.bincount(rows, row[buckets], len(texts))
        return found, letters


@functools.cache
def _is_letter() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_buckets(texts: pa.Array, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row of each n-gram, its bucket, row of each letter), about ``STEP`` characters at a time."""
    for rows, pieces in _pieces(texts):
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        lengths = np.array([len(x) for x in pieces])
        owner = np.repeat(rows, lengths)
        letter = _is_letter()[codes]
        codes = np.where(letter, codes, BLANK).astype(np.uint64)
        # The first two characters of a piece only precede others.
        ends = np.ones(len(codes), bool)
        first = np.cumsum(lengths) - lengths
        ends[first] = ends[first + 1] = False
        # An n-gram has no two blanks in a row and is no blank alone.
        pair = letter.copy()
        pair[1:] |= letter[:-1]
        kept, value = ends & letter, codes
        owners, buckets = [], []
        for size in range(1, MOST_LETTERS + 1):
            if size > 1:
                kept = ends & pair if size == 2 else kept & np.roll(pair, size - 2)
                value = value | np.roll(codes, size - 1) << np.uint64(21 * (size - 1))
            owners.append(owner[kept])
            buckets.append(mix(value[kept] + np.uint64(size)) & np.uint64((1 << bits) - 1))
        yield np.concatenate(owners), np.concatenate(buckets).astype(np.int64), owner[letter & ends]


def _pieces(texts: pa.Array) -> Iterator[tuple[list[int], list[str]]]:
    """Rows and lower-cased pieces of their texts, each after the two characters before it, blanks at the start."""
    rows, pieces, waiting = [], [], 0
    for row, text in enumerate(texts):
        text = "  " + (text.as_py() or "").lower()
        for k in range(2, len(text), STEP):
            rows.append(row)
            pieces.append(text[k - 2:k + STEP])
            waiting += len(pieces[-1])
            if waiting >= STEP:
                yield rows, pieces
                rows, pieces, waiting = [], [], 0
    if pieces:
        yield rows, pieces


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most_rows: int = 20_000, smoothing: float = 0.1) -> LanguageModel:
    """A model of the languages named in ``docs``.

    How common a language is comes from all rows.  Its n-grams come from about ``most_rows`` of its
    rows at most, drawn by a hash of their text, so that learning stays bounded while a corpus
    grows, and rare languages are learned from all they have.  Rows without a language or a text are
    not used.  A model of very many languages has fewer buckets for each, so its size stays bounded;
    more than 4096 of them are refused.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().limit(MOST_ENTRIES >> LEAST_BITS | 1).collect()}
    if len(sizes) > MOST_ENTRIES >> LEAST_BITS:
        raise ValueError(f"column {lang_col} names too many languages to learn")
    languages = sorted(sizes)
    bits = min(MOST_BITS, (MOST_ENTRIES // max(1, len(languages))).bit_length() - 1)
    number = {name: k for k, name in enumerate(languages)}
    shares = docs.sparkSession.createDataFrame([(k, number[k], int(min(1.0, most_rows / n) * (1 << 30))) for k, n in sizes.items()], "lang string, language int, share long")
    drawn = rows.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.col("share"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = batch.column("language").to_numpy().astype(np.int64)
            for owners, buckets, _ in ngram_buckets(batch.column("text"), bits):
                entries, n = np.unique(language[owners] << bits | buckets, return_counts=True)
                yield pa.RecordBatch.from_pydict({"entry": entries, "n": n})

    counts = np.zeros((len(languages), 1 << bits))
    counted = drawn.select("text", "language").mapInArrow(count, "entry long, n long").groupBy("entry").agg(F.sum("n").alias("n")).toPandas()
    counts.ravel()[counted["entry"].to_numpy(np.int64)] = counted["n"]
    weights = np.log(counts + smoothing) - np.log(counts.sum(1, keepdims=True) + smoothing * (1 << bits))
    prior = np.array([sizes[name] for name in languages], float)
    return LanguageModel(languages, np.log(prior / max(1.0, prior.sum())), weights.astype(np.float32))


def predict_language(model: LanguageModel, spark: SparkSession):
    """A column function that gives whole texts a struct of ``lang`` and ``score``.

    ``score`` is the probability of that language among the learned ones.  Null texts, texts
    without a letter, and all texts where no language was learned, are ``und`` with score 0.  Of
    equally likely languages the first by name is given.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        model = shared.value
        best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        readable = np.zeros(len(texts), bool)
        if model.languages and len(texts):
            found, letters = model.scores(texts)
            best, readable = found.argmax(1), letters > 0
            score = np.where(readable, 1 / np.exp(found - found.max(1, keepdims=True)).sum(1), 0.0)
        names = pa.array([*model.languages, UNDETERMINED], pa.string())
        return pa.StructArray.from_arrays([names.take(pa.array(np.where(readable, best, len(model.languages)))), pa.array(score)], ["lang", "score"])

    return predict
