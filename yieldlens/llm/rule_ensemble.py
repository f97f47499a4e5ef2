"""Quality classifier: a sparse ensemble of rules over text statistics.

Small decision trees are grown on bootstrap samples of labelled documents.  Every path from a root
to a node is a conjunction of thresholds: a rule.  A logistic regression with a lasso penalty keeps
the few rules that matter, and these are compiled into one Spark column expression, so scoring a
corpus runs no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Condition = tuple[str, bool, float]  # statistic, True: above the threshold, threshold
Rule = tuple[Condition, ...]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text by name; all are 0 for a null or empty one."""
    text = F.coalesce(text, F.lit(""))
    length = F.length(text)
    words = F.split(text, r"[ \n\r\t]+")
    lines = F.split(text, "\n")

    def share(kept: str) -> Column:
        """The part of the characters outside the class ``kept``."""
        return F.coalesce(F.try_divide(F.length(F.regexp_replace(text, f"[{kept}]+", "")), length), F.lit(0.0))

    return {
        "letters": share(r"^\p{L}"),
        "capitals": share(r"^\p{Lu}"),
        "digits": share(r"^0-9"),
        "signs": share(r"\p{L}\p{N}\s.,"),
        "word_length": length / F.size(words),
        "different_words": F.size(F.array_distinct(words)) / F.size(words),
        "different_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "words": F.log1p(F.size(words)),
    }


@dataclass(frozen=True)
class RuleEnsemble:
    bias: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self, statistics: dict[str, Column]) -> Column:
        """The probability of label 1, from 0 to 1, as a column expression."""
        total = F.lit(self.bias)
        for rule, weight in self.rules:
            holds = F.lit(True)
            for name, above, threshold in rule:
                holds = holds & ((statistics[name] > threshold) if above else (statistics[name] <= threshold))
            total = total + F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_rules(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", trees: int = 60, depth: int = 3,
              penalty: float = 0.002, seed: int = 11, tree_rows: int = 4000) -> RuleEnsemble:
    """Rules learned from ``labelled``, a bounded sample chosen by the caller.

    Its statistics, eight numbers a row, are fitted on the driver.  Each tree grows from
    ``tree_rows`` rows drawn from the sample at most; the weights come from all of it.  With one label
    only, with too few rows to split, or with none, the ensemble has no rules and scores everything by
    the share of label 1, or 0.5.
    """
    statistics = text_statistics(F.col(text_col))
    rows = labelled.where(F.col(label_col).isNotNull()).select(*(c.cast("double").alias(n) for n, c in statistics.items()), F.col(label_col).cast("double").alias("_label")).toPandas()
    rows = rows.sort_values(list(rows.columns))
    x, y, names = rows[list(statistics)].to_numpy(float), rows["_label"].to_numpy(float), list(statistics)
    start = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    if len(set(y)) < 2:
        return RuleEnsemble(start, ())
    random, found = np.random.default_rng(seed), {}
    for _ in range(trees):
        drawn = random.integers(0, len(y), min(len(y), tree_rows))
        for rule in _tree_paths(x[drawn], y[drawn], names, depth, random):
            found[rule] = None
    if not found:
        return RuleEnsemble(start, ())
    rules = list(found)
    holds = np.stack([_holds(rule, x, names) for rule in rules], 1)
    bias, weights = lasso_logistic(holds.astype(float), y, penalty)
    return RuleEnsemble(bias, tuple((r, float(w)) for r, w in zip(rules, weights) if w))


def _holds(rule: Rule, x: np.ndarray, names: list[str]) -> np.ndarray:
    return np.all([(x[:, names.index(n)] > t) == above for n, above, t in rule], axis=0)


def _tree_paths(x: np.ndarray, y: np.ndarray, names: list[str], depth: int, random: np.random.Generator, path: Rule = ()) -> list[Rule]:
    """The paths to all nodes of a tree grown by Gini impurity, each split choosing from some of the statistics."""
    if depth == 0 or len(y) < 10 or y.min() == y.max():
        return []
    best = (y.var() * len(y) - 1e-9, None)
    for k in random.choice(len(names), max(2, len(names) // 2), replace=False):
        order = np.argsort(x[:, k], kind="stable")
        values, labels = x[order, k], y[order]
        n, ones = np.arange(1, len(y)), np.cumsum(labels)[:-1]
        impurity = ones * (1 - ones / n) + (labels.sum() - ones) * (1 - (labels.sum() - ones) / (len(y) - n))
        impurity[(values[1:] <= values[:-1]) | (n < 3) | (len(y) - n < 3)] = np.inf
        at = int(impurity.argmin())
        if impurity[at] < best[0]:
            best = (impurity[at], (k, float(f"{(values[at] + values[at + 1]) / 2:.4g}")))
    if best[1] is None:
        return []
    k, threshold = best[1]
    paths: list[Rule] = []
    for above in (False, True):
        side = (x[:, k] > threshold) == above
        rule = (*path, (names[k], above, threshold))
        if side.any():
            paths += [rule, *_tree_paths(x[side], y[side], names, depth - 1, random, rule)]
    return paths


def lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, rounds: int = 600) -> tuple[float, np.ndarray]:
    """Bias and weights that minimise mean log loss plus ``penalty`` times the sum of absolute weights (accelerated proximal gradient)."""
    x = np.column_stack([np.ones(len(y)), x])
    shrink = np.full(x.shape[1], penalty)
    shrink[0] = 0
    step = 4 / np.linalg.eigvalsh(x.T @ x / len(y))[-1]
    w = ahead = np.zeros(x.shape[1])
    for k in range(1, rounds + 1):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y) / len(y)
        moved = ahead - step * slope
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * shrink, 0)
        ahead = moved + (k - 1) / (k + 2) * (moved - w)
        w = moved
    return float(w[0]), w[1:]
