"""The Merkle manifest against trees built node by node."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from yieldlens.llm import manifest
from yieldlens.llm.manifest import fold_path, merkle_manifest, row_digest, siblings

SCHEMA = "doc_id long, text string, lang string, n_chars int, source string, tree int, digest string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[4], row[2], row[3], row[1])))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, at):
            path.append(("".join(nodes[k // 2 * 2:k]), "".join(nodes[k + 1:k // 2 * 2 + 2])))
        nodes, at = [digest(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)], [k // 2 for k in at]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((row[0] is not None, row[0] or 0, leaf(row)))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = [tree([x[2] for x in sorted(groups[n])]) for n in names]
    root, above = tree([t[0] for t in trees])
    return sorted((str(x[1] if x[0] else None), x[2], subroot, root, str(path + up))
                  for n, (subroot, paths), up in zip(names, trees, above) for x, path in zip(sorted(groups[n]), paths))


@pytest.mark.parametrize("levels", [10, 2])
def test_manifest_equals_trees_built_node_by_node(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 1 << levels)
    r = random.Random(2)
    rows = [(k, r.choice(["é x", "", None, "abc"]), r.choice([None, "a", "é", "B"]), r.choice([None, 3, k]), r.choice([None, "s"]), 1, "x") for k in range(120)]
    rows += [(7, "x", "a", 1, None, 1, "x")] * 2 + [(None, "y", "a", 1, None, 1, "x"), (1000, "long " * 20_000, "alone", 1, "s", 1, "x")]
    found = merkle_manifest(spark.createDataFrame(rows, SCHEMA), keep=["tree", "digest"])
    assert found.columns == ["doc_id", "tree", "digest", "leaf", "subroot", "root", "path"]
    found = found.collect()
    assert sorted((str(x.doc_id), x.leaf, x.subroot, x.root, str([tuple(s) for s in x.path])) for x in found) == expected(rows)


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    rows = spark.createDataFrame([(k, f"text {k}", "ab"[k % 2], k, None, 1, "x") for k in range(9)], SCHEMA)
    found = merkle_manifest(rows).select("*", fold_path(F.col("leaf"), F.col("path")).alias("good"), siblings(F.col("path")).alias("beside"))
    changed = rows.select("doc_id", row_digest(*(F.col(c) for c in ("doc_id", "source", "lang")), F.col("n_chars") + 1, F.col("text")).alias("changed"))
    for row in found.join(changed, "doc_id").withColumn("bad", fold_path(F.col("changed"), F.col("path"))).collect():
        assert row.good == row.root != row.bad
        assert row.beside == "".join(s.before + s.after for s in row.path)


def test_few_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert merkle_manifest(none).isEmpty()
    one = merkle_manifest(spark.createDataFrame([(None,) * 7], SCHEMA)).collect()
    assert [(r.doc_id, r.leaf, r.subroot, r.root, r.path) for r in one] == [(None, digest("-----"), digest("-----"), digest("-----"), [])]
