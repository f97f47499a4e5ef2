"""Runs of repeated words against brute force over all periods and starts."""

import random

import numpy as np
from pyspark.sql import functions as F

from yieldlens.llm.periodic_runs import Extensions, find_runs, repeated_runs


def brute_force(words: list, least_words: int = 24, least_turns: int = 3) -> list[tuple[int, int, int]]:
    found = {}
    for p in range(1, len(words) // least_turns + 1):
        start = 0
        for k in range(len(words) - p + 1):
            if k + p == len(words) or words[k] != words[k + p]:
                if k - start + p >= max(least_words, least_turns * p):
                    found.setdefault((start, k - start + p), p)
                start = k + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def repetitive(seed: int) -> list[int]:
    """Word numbers with some stretches made periodic, a few of them nested."""
    r = random.Random(seed)
    n, kinds = r.choice([0, 1, 5, 23, 24, 25, 60, 200, 400]), r.choice([1, 2, 3, 50])
    words = [r.randrange(kinds) for _ in range(n)]
    for _ in range(r.randrange(4) if n > 5 else 0):
        start, p = r.randrange(n), r.randrange(1, n // 4 + 2)
        for k in range(start + p, min(n, start + r.randrange(2 * p, 6 * p + 30))):
            words[k] = words[k - p]
    return words


def test_runs_equal_brute_force():
    texts = [repetitive(k) for k in range(300)]
    for least_words, least_turns in ((24, 3), (2, 2), (9, 4)):
        found = find_runs([np.array(t, np.int64) for t in texts], least_words, least_turns)
        assert [[tuple(run) for run in runs.tolist()] for runs in found] == [brute_force(t, least_words, least_turns) for t in texts]
    assert find_runs([]) == [] and [len(x) for x in find_runs([np.array([], np.int64)])] == [0]


def test_extensions_equal_word_by_word_comparison():
    r = random.Random(4)
    words = [r.randrange(2) for _ in range(40)] * 6 + [9]
    i, j = np.array([(a, b) for a in range(0, 241, 3) for b in range(241) if a != b]).T
    expected = [next(k for k in range(len(words)) if words[a + k] != words[b + k] or max(a, b) + k == 240) for a, b in zip(i, j)]
    assert Extensions(np.array(words))(i, j).tolist() == expected


def test_texts(spark):
    turn = "one two three".split()
    texts = {1: "a  b\n" + " ".join(turn * 9) + "\tz", 2: None, 3: "", 4: " \n ", 5: " ".join(turn * 7), 6: "ß x " * 30, 7: " ".join(str(k % 9000) for k in range(30_000)), 8: "ß x " * 30}
    # Extra columns may have any names.
    rows = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "id int, text string, runs string")
    found = {r.id: ([tuple(x) for x in r.f.runs], r.f.collapsed) for r in rows.select("id", repeated_runs()("text").alias("f")).collect()}
    assert found[1] == ([(2, 27, 3)], "a b one two three z")
    assert [found[k] for k in (2, 3, 4)] == [([], "")] * 3
    assert found[5] == ([], texts[5])
    assert found[6] == found[8] == ([(0, 30, 1)], "ß x")
    assert found[7] == ([(0, 30_000, 9000)], " ".join(map(str, range(9000))))
    assert rows.limit(0).select(repeated_runs()("text").alias("f")).isEmpty()
    assert rows.where("id = 5").select(repeated_runs(least_words=21)("text").alias("f")).where(F.size("f.runs") == 1).count() == 1
