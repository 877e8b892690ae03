"""Benchmark overlap against a plain scan of every window."""

from __future__ import annotations

import re

import pytest

from cardlake.llm.decontaminate import WORD, contamination, decontaminate

ITEM = "The quick brown fox, jumps over the lazy dog near River 7 Étang"
ITEMS = [("a", ITEM), ("b", ITEM.upper() + " twice"), ("c", "short One"), ("d", None), ("e", "!!!"), (None, "lonely")]
TEXTS = [
    f"Before. {ITEM}! After {ITEM}", ITEM.replace(" ", "\n--"), "short, one; short one", "short\x80one", "", None, "clean words only",
    ITEM[10:], "filler " * 20_000 + ITEM, "short one", "short one", "🙂 quick 🙂",
]


def split(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain(text, items, n=10):
    w, hit, ids = split(text), set(), set()
    for item, words in items:
        v = split(words)
        size = min(n, len(v))
        windows = {tuple(v[i : i + size]) for i in range(len(v) - size + 1)} if v else set()
        for i in range(len(w) - size + 1):
            if tuple(w[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                ids |= {item} - {None}
    return len(w), sorted(hit), sorted(ids)


@pytest.mark.parametrize("max_set", [0, 1000])
def test_same_as_scanning_every_window(spark, documents, max_set):
    docs, items = documents(enumerate(TEXTS)), spark.createDataFrame(ITEMS, "item_id string, text string")
    rows = {r["doc_id"]: (r["n_words"], sorted(r["positions"]), r["item_ids"]) for r in contamination(docs, items, max_set=max_set).collect()}
    assert rows == {i: plain(text, ITEMS) for i, text in enumerate(TEXTS)}


def test_removal(spark, documents):
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    docs = documents([*enumerate(TEXTS), (None, "clean")])
    kept = decontaminate(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == [i for i, t in enumerate(TEXTS) if not plain(t, ITEMS)[1]]
    cut = {r["doc_id"]: r["text"] for r in decontaminate(docs, items, spans_only=True).collect()}
    assert cut[2] == ", ; " + " " and cut[6] == "clean words only" and cut[5] is None and cut[None] == "clean"
    assert split(cut[0]) == ["before", "after"]


def test_empty_tables(spark, documents):
    docs, items = documents([(1, "some text")]), spark.createDataFrame([], "item_id string, text string")
    assert [tuple(r) for r in contamination(docs, items).collect()] == [(1, 2, [], [])]
    assert contamination(docs.limit(0), items).count() == 0 and decontaminate(docs, items).count() == 1
