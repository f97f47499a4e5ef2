"""Ordinary addresses, missing labels, unequal odds, families of near copies, and every pipeline stage on odd rows."""

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from yieldlens.llm.jaccard_join import jaccard_components
from yieldlens.llm.mixing import mix_sources
from yieldlens.llm.queries import judged_urls
from yieldlens.llm.rule_ensemble import fit_rules, text_statistics
from yieldlens.llm.url_filter import SPAM, count_terms

SYLLABLES = ["ba", "den", "fer", "gal", "hum", "jor", "kis", "lop", "mek", "nu", "ra", "so", "ti"]


def prose(seed: int, words: int) -> list[str]:
    """Invented words."""
    r = random.Random(seed)
    return ["".join(r.choices(SYLLABLES, k=r.randint(2, 4))) for _ in range(words)]


def rejected(url: str) -> bool:
    strict, soft = count_terms(url, SPAM)
    return strict > 0 or soft >= SPAM.soft_limit


def test_ordinary_addresses_pass():
    # Made-up addresses; the last ones are spam.
    plain = ["ravi-kumar", "judi-dench", "wire-strippers", "guerre-de-troie", "phishing-awareness", "ford-escort", "adult-education",
             "girls-win-track-title", "special-offer-offers", "young-adult_fiction", "anti-malware", "mortgage-advice"]
    assert [p for p in plain if rejected(f"https://news.test/{p}")] == []
    spam = ["adult-videos", "escort-berlin", "free-bets", "ads-track", "casino-online", "cheap-pills", "adult-education-porn", "judi-online"]
    assert [s for s in spam if not rejected(f"https://{s}.test/")] == []


def test_every_site_rule_gives_its_own_verdict(spark, tmp_path):
    # Made-up addresses; casino alone would be rejected.
    expected = {"http://a.org/casino": ("org/", "allow"), "http://www.example.org/es/x": ("example.org/es/", "block"),
                "http://example.org/en/12": ("example.org/en/1", "block"), "http://example.org/en/2": ("org/", "allow"),
                "http://b.com/fr/casino": ("com/fr/", "allow"), "http://b.com/de/x": ("com/de/", "block"), "http://b.com/x": (None, "allow")}
    spark.createDataFrame(list(enumerate(expected)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    judged = {r.page_id: (r.rule, r.verdict) for r in judged_urls(spark, str(tmp_path)).collect()}
    assert [judged[k] for k in range(len(expected))] == list(expected.values())


@pytest.mark.parametrize("labels", [[], [1, 1], [0], [0, 1, 0, 1], [None, None]])
def test_few_labels_give_one_score(spark, labels):
    rows = spark.createDataFrame([(" ".join(prose(k, 9)), y) for k, y in enumerate(labels)], "text string, quality int")
    ensemble = fit_rules(rows)
    assert ensemble.rules == ()
    texts = spark.createDataFrame([("some text",), (None,), ("",)], "text string")
    scores = {r.s for r in texts.select(ensemble.score(text_statistics(F.col("text"))).alias("s")).collect()}
    assert len(scores) == 1 and 0 <= scores.pop() <= 1


def test_documents_are_taken_in_proportion_to_their_odds(spark):
    rows = spark.createDataFrame([(k, " ".join(["w"] * 20), "a", 1.0 + 2 * (k % 2)) for k in range(4000)], "doc_id long, text string, source string, odds double")
    taken = mix_sources(rows, share=0.3, weight_col="odds").groupBy(F.col("doc_id") % 2).agg(F.avg("copies")).orderBy("(doc_id % 2)").collect()
    assert [r[1] for r in taken] == pytest.approx([0.15, 0.45], abs=0.03)
    long = spark.createDataFrame([(k, " ".join(["w"] * (10 if k % 2 else 90)), "a") for k in range(4000)], "doc_id long, text string, source string")
    short, longer = (r[1] for r in mix_sources(long, share=0.3).groupBy("size").agg(F.avg("copies")).orderBy("size").collect())
    assert longer == pytest.approx(3 * short, rel=0.2)


def test_a_family_of_near_copies_with_stragglers_and_repeated_rows(spark):
    r, base, rows = random.Random(6), prose(1, 100), []
    for k in range(90):
        words = list(base)
        # From untouched copies to ones too different to link with most others.
        for at in r.sample(range(100), k % 9):
            words[at] = f"changed{r.randrange(3) if k % 2 else k}"
        rows.append((k, " ".join(words)))
    rows += rows[:5] + rows[:1] * 5 + [(None, rows[3][1]), (500, " ".join(prose(2, 100)))]
    sets = [{tuple(words[k:k + 5]) for k in range(96)} for _, text in rows if (words := text.split())]
    root = list(range(len(rows)))

    def find(k: int) -> int:
        while root[k] != k:
            k = root[k]
        return k

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 4 * len(a & b) >= 3 * len(a | b):
                root[find(i)] = find(j)
    smallest = {}
    for k, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            smallest[find(k)] = min(doc_id, smallest.get(find(k), doc_id))
    expected = sorted((str(doc_id), smallest[find(k)]) for k, (doc_id, _) in enumerate(rows))
    found = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(x.doc_id), x.component_id) for x in found) == expected and len(set(smallest.values())) > 3


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents, nulls, repeats and clashing column names among them; "grobnik" plays an insult."""
    item, passage = " ".join(prose(70, 30)), " ".join(prose(71, 80))
    texts = {k: " ".join(prose(k, 60) + ["grobnik"] * (k % 10 == 0) + prose(k + 5000, 30)) for k in range(100, 300)}
    texts |= {1: " ".join(prose(1, 80)), 2: " ".join(prose(1, 80)), 3: " ".join([*prose(3, 40), item, *prose(4, 40)]),
              4: " ".join([*prose(5, 90), passage]), 5: " ".join([*prose(6, 90), passage, *prose(7, 20)]), 6: None, 7: "", 8: " \n", 9: " ".join(prose(8, 20_000))}
    rows = [(k, t, "en", "ab"[k % 2] if k % 5 else None, len(t or ""), 0, "x", 1) for k, t in texts.items()]
    rows += [rows[0]] * 3 + [(None, " ".join(prose(9, 50)), None, None, None, None, None, None)] * 2
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, copy int, size string, component int").write.parquet(f"{path}/documents.parquet")
    marks = [(k, 1, int(k % 10 == 0)) for k in texts if 100 <= k < 280] + [(6, None, None)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_every_stage_of_the_pipeline(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, folder)
        assert sorted(after.columns) == sorted(docs.columns)
        kept[name] = sorted(str(r.doc_id) for r in after.collect())
        assert stage(spark, docs.limit(0), folder).isEmpty()
    everything = sorted(str(r.doc_id) for r in docs.collect())
    without = lambda *gone: [k for k in everything if k not in map(str, gone)]
    assert kept["toxicity"] == without(*range(100, 300, 10))
    assert kept["near duplicates"] == sorted(set(without(2)))
    assert kept["repeated passages"] == without(2)
    assert kept["benchmark decontamination"] == without(3)
    assert set(kept["source mix"]) <= set(without(6, 7, 8))
    cut = {r.doc_id: r for r in dict(corpus_pipeline.STAGES)["repeated passages"](spark, docs, folder).where("doc_id in (4, 5)").collect()}
    texts = {r.doc_id: r.text for r in docs.where("doc_id in (4, 5)").collect()}
    assert cut[4].text == texts[4] and len(cut[5].text) < len(texts[5]) - 200 and cut[5].n_chars == len(cut[5].text)


def test_the_whole_pipeline(spark, folder):
    mixed = corpus_pipeline.run(spark, folder)
    found = {re.sub(r"\D", "", str(r.doc_id)) for r in mixed.collect()}
    assert not found & {"2", "3", "6", "7", "8", *map(str, range(100, 300, 10))} and len(found) > 50
    assert mixed.where("copy < 1 or copy > 2").isEmpty()
