"""Toxicity of texts that may be written to dodge word lists: a noisy-channel decoder, then a learned lexicon.

Digits and signs that stand for letters, stretched letters and letters set apart are read as a
lattice of the words they may mean.  The Viterbi path under a character language model, counted
over the whole corpus, is the restored word.  Restored words are scored by word beginnings that
labelled toxic documents have and clean ones lack.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlens.llm.hashing import frequency_sketch, text_blocks
from yieldlens.llm.storage import small_batches

# What may be written for a letter.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou"}
SYMBOLS = 28  # between words, a-z, any other letter
CODE_BITS = 15
SHORTEST, LONGEST_STEM, LONGEST_KNOWN = 3, 10, 40
PUNCTUATION = ".,;:?'\"-)[]{}<>/"  # never a letter
NO_SEPARATORS = {ord(c): None for c in ".-_*·"}
MOST_KNOWN = 100_000  # words of up to LONGEST_KNOWN characters whose weights a task remembers

_CODES = np.zeros(256, np.uint64)
_CODES[97:123] = _CODES[65:91] = np.arange(1, 27)
_CODES[128:] = 27
_ODD = re.compile(r"[^\W\d_]*(?:[\d@$!|+(€*.\-_·]|(.)\1\1)")
_EDGES = re.compile(r"^[^\w@$€]+|(?:[^\w@$€]|([^\w])\1\1*)+$")
_END = re.compile(r"(?:[^\w@$€]|([^\w])\1\1*)+$")
_NO_LETTERS = re.compile(r"^[^\w@$!|+(€*]+|[^\w@$!|+(€*]+$")
_TWICE = re.compile(r"(.)\1")
_APART = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
_LETTERS_APART = re.compile(r"\w(?:[.\-_*·]\w){2,}")


def letter_sequences(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each three symbols follow one another in all texts of ``docs``."""
    def codes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, data, _ in text_blocks(batch.column(0)):
            c = _CODES[data]
            yield (c[:-2] * np.uint64(SYMBOLS) + c[1:-1]) * np.uint64(SYMBOLS) + c[2:]

    counts = frequency_sketch(docs.select(text_col), codes, CODE_BITS)
    return counts[:SYMBOLS ** 3].reshape(SYMBOLS, SYMBOLS, SYMBOLS)


NOTHING: dict[str, float] = {}  # shared by all words without weight


class Decoder:
    """Restores disguised words under a character language model."""

    def __init__(self, counts: np.ndarray):
        smooth = counts + 0.1
        self.costs = (np.log(smooth.sum(2, keepdims=True)) - np.log(smooth)).tolist()

    def restore(self, written: str, apart: bool = False, stretched: int = 2) -> str:
        """The likeliest plain word for a disguised one; for letters set ``apart``, words with spaces between them.

        A letter written at least ``stretched`` times in a row may stand for one.
        """
        paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        for run in re.finditer(r"(.)\1*", written, re.DOTALL):
            ahead: dict[tuple[int, int], tuple[float, tuple]] = {}
            for meant in STANDS_FOR.get(run[1], run[1]):
                for form in _forms(meant, len(run[0]), apart, stretched):
                    symbols = [_symbol(c) for c in form]
                    for (x, y), (total, before) in paths.items():
                        for c in symbols:
                            total += self.costs[x][y][c]
                            x, y = y, c
                        if (x, y) not in ahead or total < ahead[x, y][0]:
                            ahead[x, y] = (total, (before, form))
            paths = ahead
        _, path = min(((cost + (self.costs[a][b][0] if b else 0.0), path) for (a, b), (cost, path) in paths.items()), key=lambda p: p[0])
        forms = []
        while path:
            path, form = path
            forms.append(form)
        return "".join(reversed(forms)).strip()

    def spaced_words(self, text: str, written: set[str]) -> set[str]:
        """Words of a text whose letters stand apart; ``written`` is all that white space separates."""
        if any(len(w) == 1 for w in written):
            return {w for m in _APART.finditer(text) for w in self._joined(m[0].replace(" ", ""))}
        return set()

    def words(self, text: str | None) -> set[str]:
        """The different words of a text, disguised ones restored."""
        text = (text or "").lower()
        written = set(text.split())
        return self.spaced_words(text, written).union(*map(self.readings, written))

    def readings(self, written: str) -> set[str]:
        """All words that a written one may hold: signs at its edges may be letters or punctuation."""
        bare = written.strip(PUNCTUATION)
        if bare.isalpha() and not _ODD.match(bare):
            return {bare}
        letters = _NO_LETTERS.sub("", written)
        found = set()
        for form in {_EDGES.sub("", written), _END.sub("", letters), letters}:
            if _LETTERS_APART.fullmatch(form):
                found |= self._joined(form.translate(NO_SEPARATORS))
            elif word := self._plain(form):
                found |= {word, self.restore(form, stretched=3)} if _TWICE.search(form) and _ODD.match(form) else {word}
        return found

    def _joined(self, letters: str) -> set[str]:
        """Words that letters set apart may spell, as one word and as several."""
        return {self.restore(letters), *self.restore(letters, True).split(), *self.restore(letters, True, 3).split()}

    def word(self, written: str) -> str:
        """The plain form of a written word, without the signs at its edges."""
        if written.isalpha() and not _ODD.match(written):
            return written
        return self._plain(_EDGES.sub("", written))

    def _plain(self, written: str) -> str:
        if not written or written.isdigit() or not any(map(str.isalpha, written)):
            return ""
        if _LETTERS_APART.fullmatch(written):
            return self.restore(written.translate(NO_SEPARATORS))
        return self.restore(written) if _ODD.match(written) else written


@lru_cache(maxsize=10_000)
def _forms(letter: str, length: int, apart: bool, stretched: int) -> tuple[str, ...]:
    """What a letter written ``length`` times may mean; set ``apart``, a word may end after each."""
    forms = [letter * n for n in (1, 2) if n == length or n < length >= stretched or n == 2 < length]
    if apart and length > 1:
        forms += [f"{letter * a} {letter * b}" for a in (1, 2) for b in (1, 2) if a + b <= length]
    if apart:
        forms += [f + " " for f in forms]
    return tuple(forms)


def _symbol(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27 if letter.isalpha() else 0


def stems(word: str) -> Iterator[str]:
    """Beginnings of a word, and the word itself with a full stop."""
    for n in range(SHORTEST, min(len(word), LONGEST_STEM) + 1):
        yield word[:n]
    if word:
        yield word + "."


@dataclass
class ToxicityModel:
    """Scores texts from 0 to 1; 0.7 or more counts as toxic."""
    decoder: Decoder
    weights: dict[str, float]
    bias: float = 0.0
    slope: float = 0.0
    known: dict[str, dict[str, float]] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def evidence(self, text: str | None) -> float:
        """How much the different words of a text point to toxicity; strong ones count most."""
        text = (text or "").lower()
        written = set(text.split())
        if len(self.known) > MOST_KNOWN:
            self.known.clear()
        found: dict[str, float] = {}
        for new in written.difference(self.known):
            weights = self.weighed(self.decoder.readings(new))
            if len(new) <= LONGEST_KNOWN:
                self.known[new] = weights or NOTHING
            else:
                found |= weights
        for weights in filter(None, map(self.known.get, written)):
            found |= weights
        found |= self.weighed(self.decoder.spaced_words(text, written))
        return math.log1p(sum(w * w for w in found.values()))

    def weighed(self, words: Iterable[str]) -> dict[str, float]:
        return {w: weight for w in words if (weight := self.weight(w))}

    def weight(self, word: str) -> float:
        return max((self.weights.get(s, 0.0) for s in stems(word)), default=0.0)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.bias + self.slope * evidence))))


def fit_toxicity(docs: DataFrame, labelled: DataFrame, most_stems: int = 50_000, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """A model from the letters of all ``docs`` and the marks (1: toxic, 0: not) of ``labelled``.

    ``labelled`` is a bounded sample chosen by the caller; only counts of its stems and one number
    per row reach the driver.  At most ``most_stems`` stems, those in most toxic documents, are
    weighed.  Without toxic or without clean examples all texts get the same score, at
    most 0.5, as nothing tells them apart.
    """
    decoder = Decoder(letter_sequences(small_batches(docs), text_col))
    labelled = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).where("label is not null")
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    model = ToxicityModel(decoder, {}, min(0.0, math.log((toxic + 0.5) / (clean + 0.5))))
    if not toxic or not clean:
        return model

    def counted(rows: DataFrame, wanted: set[str] | None) -> DataFrame:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: Counter[str] = Counter()
            for batch in batches:
                for text in batch.column(0).to_pylist():
                    here = {s for w in decoder.words(text) for s in stems(w)}
                    found.update(here if wanted is None else here & wanted)
            yield pa.RecordBatch.from_pydict({"stem": pa.array(list(found), pa.string()), "n": pa.array(list(found.values()), pa.int64())})

        return rows.select("text").mapInArrow(count, "stem string, n long").groupBy("stem").agg(F.sum("n").alias("n"))

    in_toxic = {r["stem"]: r["n"] for r in counted(labelled.where("label = 1"), None).where("n > 1").orderBy(F.desc("n"), "stem").limit(most_stems).collect()}
    in_clean = {r["stem"]: r["n"] for r in counted(labelled.where("label = 0"), set(in_toxic)).collect()}
    for stem, n in in_toxic.items():
        m = in_clean.get(stem, 0)
        rate, other = (n + 0.1) / (toxic + 0.2), (m + 0.1) / (clean + 0.2)
        both = (n + m + 0.2) / (toxic + clean + 0.4)
        surprise = 2 * (n * math.log(rate / both) + m * math.log(other / both))
        if rate > 5 * other and surprise > 18:
            model.weights[stem] = math.log(rate / other)

    @F.arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        return pa.array([model.evidence(t.as_py()) for t in texts], pa.float64())

    seen = labelled.select(evidence("text").alias("x"), "label").groupBy("x", "label").count().toPandas()
    model.bias, model.slope = _logistic(seen["x"].to_numpy(float), seen["label"].to_numpy(float), seen["count"].to_numpy(float))
    return model


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray, penalty: float = 0.1) -> tuple[float, float]:
    """Bias and slope of a logistic regression with a small penalty on both, by damped Newton steps."""
    rows, w = np.stack([np.ones_like(x), x], 1), np.zeros(2)

    def loss(w: np.ndarray) -> float:
        return float((n * (np.logaddexp(0, rows @ w) - y * (rows @ w))).sum() + penalty * (w @ w) / 2)

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -500, 500)))
        slope = rows.T @ (n * (p - y)) + penalty * w
        step = np.linalg.solve((rows * (n * p * (1 - p))[:, None]).T @ rows + penalty * np.eye(2), slope)
        size = 1.0
        while size > 1e-9 and loss(w - size * step) > loss(w) - 1e-4 * size * (slope @ step):
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def toxicity_score(model: ToxicityModel, spark):
    """A column function that scores whole texts; null and empty texts get the score of no evidence."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        # Texts become Python strings one at a time, so a batch is held once.
        model = shared.value
        return pa.array([model.probability(model.evidence(t.as_py())) for t in texts], pa.float64())

    return score
