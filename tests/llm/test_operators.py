"""Corpus operators against brute force on small made-up rows, odd ones among them."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from yieldlens.llm.chat_template import CONTROL, TemplateError, compile_template, escape, fold, format_conversations, parse, read_turns, Text, unescape
from yieldlens.llm.decontaminate import benchmark_hits, words_hit
from yieldlens.llm import jaccard_join
from yieldlens.llm.jaccard_join import jaccard_components
from yieldlens.llm.license_scan import align, scan_licenses
from yieldlens.llm.mixing import mix_sources, source_targets
from yieldlens.llm.pivot_index import near_vectors
from yieldlens.llm.rule_ensemble import fit_rules, text_statistics
from yieldlens.llm.storage import saved, small_batches
from yieldlens.llm.substring_dedup import dedup_passages
from yieldlens.llm.toxicity import Decoder, fit_toxicity, letter_sequences, toxicity_score
from yieldlens.llm.url_filter import Rule, count_terms, judge_url, url_host, url_path, SPAM

DOCS = "doc_id long, text string, source string, chunk int"
WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "so", "ti") for b in ("den", "fer", "gal", "hum", "jor", "kis", "lop", "mek", "")]


def prose(seed: int, n: int) -> str:
    """Invented words."""
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    base, passage = prose(1, 120), prose(2, 60)
    near = base.split()
    near[7] = "changed"
    rows = [(1, base, "a", 0), (2, base.upper(), "a", 0), (3, " ".join(near), "b", 0), (4, prose(3, 80) + " " + passage + " " + prose(4, 80), "b", 0),
            (5, prose(5, 90) + "\n" + passage + "\n" + prose(6, 70), None, 0), (6, None, "a", 0), (7, "", None, 0), (8, " \n", "b", 0), (9, "one two", "a", 0),
            (10, "one  TWO", "b", 0), (10, "one  TWO", "b", 0), (None, prose(7, 50), "a", None), (11, "x" * 5000, "b", 0), (12, prose(8, 3000), "a", 0)]
    return spark.createDataFrame(rows, DOCS)


def test_jaccard_components_equal_brute_force(docs):
    sets = []
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (row.text or "").lower())
        sets.append((row.doc_id, {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()))
    smallest = {k: k for k, _ in enumerate(sets)}
    for _ in sets:
        for i, (_, a) in enumerate(sets):
            for j, (_, b) in enumerate(sets):
                if a and b and 4 * len(a & b) >= 3 * len(a | b):
                    smallest[i] = min(smallest[i], smallest[j])
    expected = sorted((str(i), len(s), str(sets[smallest[k]][0])) for k, (i, s) in enumerate(sets))
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in jaccard_components(docs).collect()) == expected


@pytest.fixture
def steps(monkeypatch):
    """The tables that the join saves on its way."""
    found = []
    monkeypatch.setattr(jaccard_join, "saved", lambda df: found.append(saved(df)) or found[-1])
    return found


def with_common_words(*rare: str) -> list[tuple[int, str]]:
    """Texts that end with ``rare`` ones after 1800 words each that other, shorter texts hold too."""
    parts = [[prose(100 * k + n, 450) for n in range(4)] for k, _ in enumerate(rare)]
    rows = [(k, " ".join([*of, end])) for k, (of, end) in enumerate(zip(parts, rare))]
    return rows + [(10 + k, part) for k, part in enumerate([part for of in parts for part in of] * 2)]


def test_shingles_shared_by_texts_of_unlike_sizes_only_are_left_out(spark, steps):
    rows = with_common_words(prose(900, 300)) + [(5, prose(900, 300))]
    found = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {0: 0, 5: 5} | {k: 10 + k % 10 % 4 for k in range(10, 18)}
    shared = [t for t in steps if t.columns == ["token", "set_key", "n", "pos"]]
    assert len(shared) == 1 and shared[0].isEmpty()


def test_long_texts_with_a_common_passage_are_told_apart_by_their_sketches(spark, steps):
    docs = spark.createDataFrame(with_common_words(*[prose(900, 300)] * 2), "doc_id long, text string")
    assert sorted(r.doc_id for r in drop_near_duplicates(spark, docs, "").collect()) == [0, 1, *range(10, 18)]
    assert all(t.isEmpty() for t in steps if {"a", "b"} <= set(t.columns))


def test_near_duplicates_hand_texts_to_python_in_small_batches(spark, docs):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(limit)
    jaccard_components(docs.limit(0))
    long = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("word "), 100_000).alias("text"))
    assert max(r.bytes for r in long.mapInArrow(sizes, "bytes long").collect()) < 4_000_000
    spark.conf.set(limit, "8m")
    small_batches(docs)
    assert spark.conf.get(limit) == "8m"
    spark.conf.unset(limit)


def test_one_document_stays_of_each_family_whatever_its_ids(spark):
    near = prose(24, 120).split()
    near[7] = "changed"
    unlike = [(None, prose(20, 60)), (None, prose(21, 60)), (1, prose(22, 60)), (1, prose(23, 60)), (2, prose(24, 120)), (None, None), (3, "")]
    copies = [(None, prose(20, 60)), (1, prose(22, 60)), (5, " ".join(near)), (None, prose(23, 60).upper())]
    kept = drop_near_duplicates(spark, spark.createDataFrame(unlike + copies, "doc_id long, text string"), "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, unlike))


def test_passages_are_cut_once_and_other_text_stays(docs):
    before = {r.doc_id: r.text for r in docs.collect()}
    after = {r.doc_id: r for r in dedup_passages(docs).collect()}
    passage = prose(2, 60)
    assert after[4].text == before[4] and after[4].removed_chars == 0
    assert len(after[5].text) < len(before[5]) - len(passage) / 2
    assert before[5].startswith(after[5].text[:300]) and after[5].text.endswith(before[5][-300:])
    for same in (1, 2, 6, 7, 8, 9, 10, 11, 12, None):
        assert after[same].text == before[same]
    assert dedup_passages(docs).columns == [*docs.columns, "removed_chars", "removed_spans"]


def test_benchmark_hits_equal_brute_force(spark, docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    items = [(1, " ".join(texts[4].split()[5:25])), (2, "One, two!"), (3, None), (4, "never seen here"), (2, "one two"), (5, prose(99, 30))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = {(i, tuple(w[k:k + 10])) for i, t in items if (w := cut(t)) for k in range(max(1, len(w) - 9))}
    for row in benchmark_hits(docs, benchmark).withColumn("n_hit", words_hit()).collect():
        words = cut(texts[row.doc_id])
        found = [(k, len(w), i) for i, w in windows for k in range(len(words)) if tuple(words[k:k + len(w)]) == w]
        assert (row.n_words, row.n_hit) == (len(words), len({x for k, n, _ in found for x in range(k, k + n)}))
        assert row["items"] == sorted({str(i) for _, _, i in found})


def test_targets_and_copies_of_a_mix(spark, docs):
    targets = {r.source: r.target for r in source_targets(spark.createDataFrame([("a", 10), ("b", 100), (None, 90)], "source string, size long")).collect()}
    assert targets == pytest.approx({"a": 20, "b": 280 * 2 / 3, None: 280 / 3})
    many = spark.createDataFrame([(i, prose(i, 20 + i % 50), "abc"[i % 3], 0) for i in range(900)], DOCS)
    mixed = mix_sources(many)
    sums = mixed.withColumn("source", F.col("doc_id") % 3).groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert all(abs(r.taken - r.target) < 0.01 * r.target for r in sums)
    assert sorted(mixed.collect(), key=str) == sorted(mix_sources(many).collect(), key=str)
    assert mix_sources(docs).count() == docs.count() and mix_sources(docs).where("copies > 2 or size = 0 and copies > 0").isEmpty()


def test_near_vectors_equal_brute_force(spark):
    r = random.Random(3)
    base = [r.gauss(0, 1) for _ in range(16)]
    rows = [(i, [x + r.gauss(0, 0.05) for x in base], 1) for i in range(40)] + [(i, [r.gauss(0, 1) for _ in range(16)], i % 2) for i in range(40, 120)]
    rows += [(200, None, 1), (201, [0.0] * 16, 1), (202, [None] * 16, 1), (203, [float("nan")] * 16, 1), (204, base, None), (205, [], 1), (206, [2.0] * 3, 1)]
    found = {x.vec_id: x for x in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / (sum(x * x for x in a) * sum(y * y for y in b)) ** 0.5
    links = {i: sum(i != j and k == m and cosine(a, b) >= 0.98 for j, b, m in rows[:120]) for i, a, k in rows[:120]}
    assert all(found[i].n_links <= n for i, n in links.items())
    assert sum(found[i].n_links for i in links) >= 0.9 * sum(links.values())
    assert len(found) == len(rows) and all(found[i].n_links == 0 and found[i].kept for i in range(200, 207))


def test_urls(spark):
    urls = [("https://A.b.Org/es/x?y", "a.b.org", "/es/x"), (None, "", ""), ("no scheme/porn", "", ""), ("http://cheap-pills.net", "cheap-pills.net", ""), ("x://h#/p", "h", "")]
    rules = (Rule("org", "/", True), Rule("b.org", "/es/", False))
    df = spark.createDataFrame(urls, "url string, host string, path string")
    rows = df.select("*", url_host(F.col("url")).alias("h"), url_path(F.col("url")).alias("p"), judge_url(F.col("url"), F.col("host"), F.col("path"), rules).alias("j")).collect()
    assert [(r.h, r.p) for r in rows] == [u[1:] for u in urls]
    assert [(r.j.rule, r.j.verdict) for r in rows] == [("b.org/es/", "block"), (None, "allow"), (None, "block"), (None, "block"), (None, "allow")]
    assert count_terms("http://alphabet.com/free-freed", SPAM) == (0, 1)
    # Made-up addresses.
    spam = ["http://best-betting-bonuses.test", "http://adult-films.test", "http://ad-tracker.test/p", "http://sportwetten.test", "http://x.test/казино"]
    plain = ["http://essex.test/classic-cars", "http://news.test/2024/free-press", "http://shop.test/sale", "http://cooking.test/shiitake"]
    assert [min(2, 2 * strict + soft) == 2 for strict, soft in (count_terms(u, SPAM) for u in spam + plain)] == [True] * 5 + [False] * 4


def test_templates_round_trip(spark):
    # Made-up turns whose texts look like the marks between turns.
    texts = [*CONTROL, "\\", "<s>\\</s>[INST", "<<s>s>", "a\\\\[INST]", "", "é\n"]
    assert all(unescape(escape(t)) == t and not any(c in escape(t) for c in CONTROL) for t in texts)
    turns = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(texts)] + [(2, None, None, None), (None, 1, "user", "x"), (2, None, None, None)]
    for row in format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect():
        said = [(r or "", t or "") for c, _, r, t in turns if c == row.conv_id]
        assert read_turns(row.formatted) == said
        assert [unescape(row.formatted[g.start:g.end]) for g in row.generated] == [t for r, t in said if r == "assistant"]
    assert fold(parse('{% if "a" == "a" %}x{{ "y" | upper }}{% else %}z{% endif %}!')) == (Text("xY!"),)
    assert compile_template("{{ m.__class__ }}")({"m": {}})[0] == ""
    for wrong in ("{% for x %}", "{% if a %}", "{{ a() }}", "{% endif %}", "{{ a | system }}"):
        with pytest.raises(TemplateError):
            compile_template(wrong)


def test_licences(spark):
    rows = [(1, "Text.\nreleased under the MIT License. More. Released under the MIT licence, ok"), (2, None), (3, "under the license"), (4, "Licensed under CC BY-NC 4.0.")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.license) for r in found] == [(1, "MIT"), (1, "MIT"), (4, "CC-BY-NC-4.0")]
    assert rows[0][1][found[0].start:found[0].end] == "released under the MIT License"
    standard = {
        "GPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "GPL-2.0": "This work is licensed under the GNU General Public License, version 2", "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0",
        "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Unlicense": "This is free and unencumbered software released into the public domain."}
    found = scan_licenses(spark.createDataFrame(list(standard.items()), "doc_id string, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == sorted((n, n) for n in standard)
    assert align("a x b c".split(), "a b y c".split()) == [(0, 0), (2, 1), (3, 3)]


def test_disguised_words_and_held_out_toxicity(spark):
    # Made-up texts; "grobnik" and "fulmert" play the insults.
    def text(i: int) -> str:
        return prose(i, 40) + (" grobnik" if i % 10 == 0 else " fulmert" if i % 10 == 5 else "") + " " + prose(i + 9999, 20)
    corpus = spark.createDataFrame([(text(i), int(i % 5 == 0)) for i in range(400)], "text string, toxic int")
    decoder = Decoder(letter_sequences(corpus))
    assert [decoder.word(w) for w in ("gr0bn1k", "g.r.o.b.n.i.k", "fuuuulmert!", "plain", "2024")] == ["grobnik", "grobnik", "fulmert", "plain", ""]
    model = fit_toxicity(corpus, corpus)
    odd = [prose(5000, 50) + " gr0bn1k", prose(5001, 50) + " f u l m e r t", prose(5002, 50), "", None]
    scores = [r.s for r in spark.createDataFrame([(t,) for t in odd], "text string").coalesce(1).select(toxicity_score(model, spark)("text").alias("s")).collect()]
    assert [s >= 0.7 for s in scores] == [True, True, False, False, False]
    written = {"b a d e n g r o b n i k": "grobnik", "x " + "b a d e n " * 9 + "f u l m e r t": "fulmert", "+iden": "tiden", "g g o": "ggo", "gr" + "0" * 50 + "bnik": "grobnik"}
    assert {text: word for text, word in written.items() if word not in decoder.words(text)} == {}
    hidden = [f"{prose(k, 30)} {' '.join(prose(k + 50, 2).replace(' ', ''))} g r o b n i k" for k in range(6000, 6010)]
    assert all(model.probability(model.evidence(t)) >= 0.7 for t in hidden)


def test_labels_of_one_kind_make_no_text_toxic(spark):
    rows = spark.createDataFrame([(prose(i, 20), 1) for i in range(9)], "text string, toxic int")
    model = fit_toxicity(rows, rows)
    assert all(model.probability(model.evidence(t)) < 0.7 for t in (prose(1, 20), "", None))


def test_held_out_quality(spark):
    rows = [(prose(i, 60).upper() if i % 4 == 0 else prose(i, 60), int(i % 4 != 0)) for i in range(400)]
    frame = spark.createDataFrame(rows + [(None, None)], "text string, quality int")
    rules = fit_rules(frame.limit(300))
    scored = frame.select("quality", rules.score(text_statistics(F.col("text"))).alias("score")).collect()
    assert all((r.score >= 0.7) == bool(r.quality) for r in scored[300:400]) and 0 <= scored[400].score <= 1


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert [f.isEmpty() for f in (jaccard_components(none), dedup_passages(none), mix_sources(none), scan_licenses(none),
                                  benchmark_hits(none, none.select(F.col("doc_id").alias("item_id"), "text")))] == [True] * 5
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).isEmpty()
    assert benchmark_hits(docs, none.select(F.col("doc_id").alias("item_id"), "text")).where("size(spans) > 0").isEmpty()
    model = fit_toxicity(none, none.withColumn("toxic", F.lit(1)))
    assert docs.select(toxicity_score(model, spark)("text").alias("s")).where("s > 0.5").isEmpty()
