"""Language identification: held-out texts of invented languages, and odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from yieldlens.llm import language_id
from yieldlens.llm.language_id import fit_languages, predict_language

SYLLABLES = {"north": ["ska", "fjo", "rün", "vik"], "south": ["lia", "sco", "ñet", "rra"], "east": ["жда", "ово", "чка", "ни"]}


def text(language: str, seed: int, words: int = 12) -> str:
    """Words invented for a language."""
    r = random.Random(f"{language}{seed}")
    return " ".join("".join(r.choices(SYLLABLES[language], k=r.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(text(name, k), name) for name in SYLLABLES for k in range(60 if name == "north" else 30)]
    return fit_languages(spark.createDataFrame([*rows, (None, "south"), ("lost", None), ("", "east")], "text string, lang string"))


def test_held_out_texts(spark, model):
    rows = [(name, text(name, k).upper() if k % 2 else text(name, k)) for name in SYLLABLES for k in range(1000, 1060)]
    found = spark.createDataFrame(rows, "name string, text string").select("name", predict_language(model, spark)("text").alias("p")).collect()
    assert all(r.p.lang == r.name and 0.5 < r.p.score <= 1 for r in found)


def test_odd_texts(spark, model):
    rows = [None, "", " \n", "123, 45!", "x", text("east", 5, 300_000), text("south", 5), text("south", 5)]
    # Extra columns may have any names.
    frame = spark.createDataFrame([(k, t, "a", 1.0) for k, t in enumerate(rows)], "id int, text string, lang string, score double").coalesce(1)
    found = [tuple(r.p) for r in frame.select("*", predict_language(model, spark)("text").alias("p")).orderBy("id").collect()]
    assert found[:4] == [("und", 0.0)] * 4
    assert found[4][0] in SYLLABLES and [f[0] for f in found[5:]] == ["east", "south", "south"]


def test_pieces_of_long_texts_count_like_whole_ones(model, monkeypatch):
    import pyarrow as pa
    texts = pa.array([text("north", 1), None, text("east", 2, 40), "a"])
    whole = model.scores(texts)
    monkeypatch.setattr(language_id, "STEP", 7)
    pieces = model.scores(texts)
    assert abs(whole[0] - pieces[0]).max() < 1e-3 and list(whole[1]) == list(pieces[1])


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "text string, lang string")
    model = fit_languages(none)
    some = spark.createDataFrame([("some text",), (None,)], "text string")
    assert {tuple(r.p) for r in some.select(predict_language(model, spark)("text").alias("p")).collect()} == {("und", 0.0)}
    assert none.select(predict_language(model, spark)("text").alias("p")).isEmpty()


def test_a_bounded_sample_still_counts_every_row_of_rare_languages(spark):
    rows = [(text("north", k), "north") for k in range(2000)] + [(text("east", k), "east") for k in range(20)]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"), most_rows=100)
    assert model.languages == ["east", "north"] and model.prior[1] == pytest.approx(-0.00995, abs=1e-4)
    found = spark.createDataFrame([(text("east", 5000),)], "text string").select(predict_language(model, spark)("text").alias("p")).first()
    assert found.p.lang == "east"
