"""Language models on made-up languages: sums of chances, held-out accuracy, rejection and odd rows."""

from __future__ import annotations

import random

import numpy as np

from cardlake.llm.language_id import ORDER, Languages, characters, fit, fit_on_documents, identify_language, model

RNG = random.Random(9)
SYLLABLES = {"aa": ["ka", "ro", "mi", "tu"], "bb": ["ké", "rö", "mi", "stu"], "cc": ["東", "京", "大", "山"]}


def made_up(lang, most=40):
    return " ".join("".join(RNG.choices(SYLLABLES[lang], k=RNG.randint(1, 4))) for _ in range(RNG.randint(5, most)))


def test_chances_sum_to_one():
    codes = characters("abra cadabra abracadabra")
    tables = model(codes, np.arange(len(codes)) >= ORDER - 1)
    gram, chance, context, weight = tables[0]
    assert np.isclose(np.exp(chance).sum() + np.exp(weight[0]) * (1 - len(gram) / 1000), 1)


def test_held_out_accuracy(spark, documents):
    rows = [(i, made_up(lang), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    labelled = spark.createDataFrame([*rows, (500, None, "aa"), (501, "x", None), (None, "x", "dd")], "doc_id long, text string, lang string")
    languages = fit_on_documents(labelled, most=50)
    assert languages.names == ["aa", "bb", "cc"]
    held_out = [(i, made_up(list(SYLLABLES)[i % 3])) for i in range(90)]
    out = identify_language(documents(held_out).withColumnRenamed("source", "lang_pred"), languages, reject=False).collect()
    assert np.mean([r["lang_pred"] == list(SYLLABLES)[r["doc_id"] % 3] for r in out]) > 0.95
    assert all(0 <= r["lang_score"] <= 1 for r in out)
    strange = identify_language(documents([(1, "zzqx wvv jjyy " * 9), (2, made_up("aa"))]), languages).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in strange} == {1: "und", 2: "aa"}


def test_odd_rows(documents):
    languages = fit(["ka ro mi", "ké rö", "??"], ["aa", "bb", "cc"])
    rows = [(1, None), (2, ""), (3, "12 !?"), (None, "ka"), (5, "ka ro " * 50_000), (5, "\x00é")]
    out = [(r["doc_id"], r["lang_pred"]) for r in identify_language(documents(rows), languages, reject=False).collect()]
    assert out == [(1, "und"), (2, "und"), (3, "und"), (None, "aa"), (5, "aa"), (5, "bb")]
    assert identify_language(documents([]), languages).count() == 0
    assert {r["lang_pred"] for r in identify_language(documents(rows), fit([], [])).collect()} == {"und"}
    assert Languages([], [], []).predict(["x"], True) == [("und", 0.0)]
