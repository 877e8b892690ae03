"""Toxicity scores on made-up documents: held-out accuracy, spans and odd rows. The insults are placeholders."""

from __future__ import annotations

import itertools
import random

import numpy as np

from cardlake.llm.toxicity import fit, fit_on_labels, marginals, score_toxicity

RNG = random.Random(8)


def made_up(toxic):
    words = ["".join(RNG.choices("aeioklmnst", k=RNG.randint(2, 8))) for _ in range(RNG.randint(20, 120))]
    if toxic:
        for _ in range(RNG.randint(3, 6)):
            words.insert(RNG.randrange(len(words)), RNG.choice(["Badword", "badwordish", "nasty"]))
    return " ".join(words)


def test_marginals_equal_all_taggings():
    rng = np.random.default_rng(1)
    toxic, steps = rng.normal(size=(1, 6)), rng.normal(size=(2, 2))
    weight = {}
    for tags in itertools.product((0, 1), repeat=5):
        weight[tags] = np.exp(sum(toxic[0, i] * t for i, t in enumerate(tags)) + sum(steps[a, b] for a, b in zip(tags, tags[1:])))
    total = sum(weight.values())
    chance, pairs = marginals(toxic, np.array([[True] * 5 + [False]]), steps)
    assert np.allclose(chance[0, :5], [sum(w for t, w in weight.items() if t[i]) / total for i in range(5)])
    both = sum(w * sum(a == b == 1 for a, b in zip(t, t[1:])) for t, w in weight.items()) / total
    assert np.isclose(pairs[1, 1], both)


def test_held_out_documents_and_spans(spark, documents):
    texts = [(i, made_up(i % 4 == 0)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (301, None), (302, 7), (9999, 1)], "doc_id long, toxic int")
    tagger = fit_on_labels(documents([*texts, (None, None)]), labels)
    out = score_toxicity(documents(texts[300:]).withColumnRenamed("source", "toxicity"), tagger).collect()
    assert np.mean([(r["toxicity"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in out]) > 0.95
    found = {r["text"][a:b].lower() for r in out for a, b in r["toxic_spans"]}
    assert {"badword", "nasty"} <= found and len(found) < 8


def test_odd_rows(spark, documents):
    tagger = fit([made_up(i % 2) for i in range(60)], [i % 2 for i in range(60)])
    rows = [(1, None), (2, ""), (3, "?!"), (None, "İ badword"), (5, "nasty " * 30_000), (5, "nasty " * 30_000)]
    out = {r["text"]: r for r in score_toxicity(documents(rows), tagger).collect()}
    assert len({out[t]["toxicity"] for t in (None, "", "?!")}) == 1 and all(0 <= r["toxicity"] <= 1 for r in out.values())
    assert [tuple(s) for s in out["İ badword"]["toxic_spans"]] == [(2, 9)]
    assert score_toxicity(documents([]), tagger).count() == 0
    empty = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_toxicity(documents(rows), fit_on_labels(documents(rows), empty)).where("toxicity >= 0.5").count() == 0
